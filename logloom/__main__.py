"""Command line: run one numbered analysis over a folder of stored tables.

    python -m logloom -q 4 --tables /data/logs [--machines web-01,db-02] [--out DIR]
    python -m logloom -q 6 --logs web01=/logs/web01 --logs db02=/logs/db02
    python -m logloom --job top_error_templates --tables /data/logs

``--tables`` names a folder of stored Parquet tables; ``--logs`` names raw
syslog directories (or globs), one per machine.  ``-q`` prints the report
rows (analysis, source, item, value) of a numbered analysis; analysis 9
writes the anonymized logs to ``--out`` (which must not exist yet).
``--job`` runs any job of :mod:`logloom.plans.jobs` over ``--tables`` and
prints its rows tab-separated.
"""

from __future__ import annotations

import argparse

from logloom.plans import jobs
from logloom.plans.analyses import NAMES, run_analysis
from logloom.session import build_session
from logloom.sources import tables
from logloom.sources.text import read_log_dirs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__.splitlines()[0])
    what = parser.add_mutually_exclusive_group(required=True)
    what.add_argument("-q", type=int, choices=sorted(NAMES), help="analysis number")
    what.add_argument("--job", help="name of a job over stored tables, e.g. late_lines")
    inputs = parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--tables", help="folder of the stored tables")
    inputs.add_argument("--logs", action="append", metavar="MACHINE=PATH",
                        help="raw log directory or glob of one machine (repeatable)")
    parser.add_argument("--machines", default="", help="comma-separated machines (default all)")
    parser.add_argument("--user", default="deploy", help="user name of analysis 2")
    parser.add_argument("--out", default=None, help="output folder of analysis 9")
    parser.add_argument("--force", action="store_true",
                        help="let analysis 9 write session lines whose user cannot be read")
    parser.add_argument("--keyword", default="error", help="word that analyses 5 and 6 look for")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.job:
        if not args.tables:
            parser.error("--job needs --tables")
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"no job named {args.job}")
        _print_rows(job(spark, args.tables))
        return 0
    machines = [m for m in args.machines.split(",") if m] or None
    if args.logs:
        paths = dict(item.split("=", 1) for item in args.logs)
        lines, registry = read_log_dirs(spark, paths), None
    else:
        lines = tables.log_lines(spark, args.tables)
        registry = tables.log_sources(spark, args.tables)
    _print_rows(run_analysis(args.q, lines, registry, machines, args.user, args.out,
                             args.force, args.keyword))
    return 0


def _print_rows(df) -> None:
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


if __name__ == "__main__":
    raise SystemExit(main())
