"""The numbered entry point reports what the operators compute."""

from __future__ import annotations

import pytest

from logloom.operators import compare, counts, sessions
from logloom.plans.analyses import run_analysis
from tests.compare import bag, spark_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = f"{data_root}/odd"
    return (spark.read.parquet(f"{base}/log_lines.parquet"),
            spark.read.parquet(f"{base}/log_sources.parquet"))


def test_line_counts_report(tables):
    lines, sources = tables
    report = spark_rows(run_analysis(1, lines, sources).select("source", "value"))
    assert bag(report) == bag(spark_rows(counts.line_counts(lines, sources)))


def test_sessions_report_limited_to_machines(tables):
    lines, sources = tables
    machines = ["bastion-01", "web-00005"]
    report = run_analysis(4, lines, sources, machines).select("source", "item", "value")
    want = [r for r in spark_rows(sessions.sessions_per_user(lines)) if r[0] in machines]
    assert bag(spark_rows(report)) == bag(want)


def test_users_on_one_source_report(tables):
    lines, sources = tables
    report = spark_rows(run_analysis(8, lines, sources).select("source", "item"))
    want = [(s, f"{u} {h}") for u, h, s in spark_rows(compare.users_on_one_source(lines))]
    assert bag(report) == bag(want)


def test_unknown_number(tables):
    with pytest.raises(ValueError):
        run_analysis(10, *tables)
