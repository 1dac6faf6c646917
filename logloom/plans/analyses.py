"""The nine numbered analyses behind one entry point, with a uniform report.

====  ==============================================================
 1    lines per machine
 2    session starts mentioning one user name, per machine
 3    distinct session users per machine
 4    session starts per user and machine, by user name
 5    error lines per machine
 6    five most frequent error messages per machine
 7    users with session starts on every machine
 8    users on exactly one machine, with the host names they used
 9    anonymize session users, write the logs, reconcile the counts
====  ==============================================================

Every report row is ``analysis, source, item, value``: the machine (NULL
for results across machines), the thing counted or listed (user, message,
host) and its number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators import anonymize, compare, counts, errors, sessions

REPORT_COLUMNS = ["analysis", "source", "item", "value"]

NAMES = {
    1: "line_counts", 2: "user_session_count", 3: "session_users", 4: "sessions_per_user",
    5: "error_counts", 6: "top_error_messages", 7: "users_on_all_sources",
    8: "users_on_one_source", 9: "anonymize_logs",
}


def _report(number: int, df: DataFrame, source, item, value) -> DataFrame:
    def as_col(c, cast):
        return (F.col(c) if isinstance(c, str) else c).cast(cast)
    return df.select(F.lit(number).alias("analysis"), as_col(source, "string").alias("source"),
                     as_col(item, "string").alias("item"), as_col(value, "bigint").alias("value"))


def run_analysis(number: int, lines: DataFrame, sources: DataFrame | None = None,
                 machines: Sequence[str] | None = None, user: str = "deploy",
                 out_path: str | None = None, force: bool = False,
                 keyword: str = "error") -> DataFrame:
    """Run analysis ``number`` over ``machines`` (all when None) and return its report.

    Analysis 9 refuses to write session lines without a readable user unless
    ``force``; 5 and 6 look for ``keyword``.
    """
    if machines:
        lines = lines.where(F.col("source").isin(list(machines)))
        sources = None if sources is None else sources.where(F.col("source").isin(list(machines)))
    none = F.lit(None)
    runners: dict[int, Callable[[], DataFrame]] = {
        1: lambda: _report(1, counts.line_counts(lines, sources), "source", none, "n_lines"),
        2: lambda: _report(2, counts.user_session_count(lines, user, sources=sources), "source",
                           F.lit(user), "n_sessions"),
        3: lambda: _report(3, sessions.session_users(lines), "source", "user_name", F.lit(1)),
        4: lambda: _report(4, sessions.sessions_per_user(lines), "source", "user_name",
                           "n_sessions"),
        5: lambda: _report(5, counts.error_counts(lines, sources, keyword), "source", none, "n_errors"),
        6: lambda: _report(6, errors.top_error_messages(lines, keyword=keyword), "source", "message", "n"),
        7: lambda: _report(7, compare.users_on_all_sources(lines), none, "user_name", F.lit(1)),
        8: lambda: _report(8, compare.users_on_one_source(lines), "source",
                           F.concat_ws(" ", "user_name", "host"), F.lit(1)),
        9: lambda: _anonymize_report(lines, out_path, force),
    }
    if number not in runners:
        raise ValueError(f"no analysis {number}; choose one of {sorted(runners)}")
    return runners[number]()


def _anonymize_report(lines: DataFrame, out_path: str | None, force: bool) -> DataFrame:
    if out_path is None:
        audit = anonymize.anonymization_audit(lines)
    else:
        audit = anonymize.anonymize_logs(lines, out_path, force=force).counts
    rows = audit.select("source", F.explode(F.create_map(
        F.lit("n_input"), "n_input", F.lit("n_output"), "n_output",
        F.lit("n_rewritten"), "n_rewritten", F.lit("n_unparsed"), "n_unparsed")))
    return _report(9, rows, "source", "key", "value")


def run_all(lines: DataFrame, sources: DataFrame | None = None,
            machines: Sequence[str] | None = None, out_path: str | None = None) -> DataFrame:
    """Reports of all nine analyses in one table."""
    reports = [run_analysis(n, lines, sources, machines,
                            out_path=out_path if n == 9 else None) for n in sorted(NAMES)]
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result
