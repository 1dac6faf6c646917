"""Approximate analyses stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logloom.operators import approx, compare, errors, sessions
from logloom.operators.parse import unique_lines


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lines(request, spark, data_root):
    return spark.read.parquet(f"{data_root}/{request.param}/log_lines.parquet")


def _close(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_users(lines):
    exact = {r["source"]: r["n"] for r in sessions.session_users(lines)
             .groupBy("source").agg(F.count("*").alias("n")).collect()}
    got = {r["source"]: r["n_users_est"] for r in approx.approx_distinct_users(lines).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[s], exact[s]) for s in exact)


def test_user_source_counts(lines):
    exact = {r["user_name"]: r["n_sources"] for r in compare.user_source_counts(lines).collect()}
    got = {r["user_name"]: r["n_sources_est"]
           for r in approx.approx_user_source_counts(lines).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[u], exact[u]) for u in exact)


def test_top_error_messages(lines):
    counts = (errors.error_messages(lines).groupBy("source", "message")
              .agg(F.count("*").alias("c")).collect())
    by_source: dict[str, dict[str, int]] = {}
    for r in counts:
        by_source.setdefault(r["source"], {})[r["message"]] = r["c"]
    got: dict[str, dict[str, int]] = {}
    for r in approx.approx_top_error_messages(lines).collect():
        got.setdefault(r["source"], {})[r["message"]] = r["n_est"]
    for source, c in by_source.items():
        total = sum(c.values())
        ranked = sorted(c.values(), reverse=True)
        c5 = ranked[4] if len(ranked) >= 5 else 0
        reported = got.get(source, {})
        assert len(reported) <= 5
        for m, est in reported.items():
            assert abs(est - c[m]) <= 0.01 * total
            assert c[m] >= c5 - 0.02 * total
        for m, n in c.items():
            if n > c5 + 0.02 * total:
                assert m in reported


def test_hourly_quantiles(lines):
    per_hour = approx.hourly_error_counts(lines).collect()
    hours: dict[str, list[int]] = {}
    for r in per_hour:
        hours.setdefault(r["source"], []).append(r["n_errors"])
    # every hour with a timed line appears, also hours without errors
    timed = (unique_lines(lines, "source", "event_ts").where(F.col("event_ts").isNotNull())
             .select("source", F.date_trunc("hour", "event_ts")).distinct().count())
    assert sum(len(v) for v in hours.values()) == timed
    for r in approx.approx_hourly_error_quantiles(lines).collect():
        h = sorted(hours[r["source"]])
        assert r["n_hours"] == len(h)
        tol = max(1, 0.01 * len(h))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            want = math.ceil(q * len(h))
            ranks = [i + 1 for i, x in enumerate(h) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= tol
