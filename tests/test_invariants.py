"""Invariants across analyses, write/read round trips and the shape of the plans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logloom.operators import anonymize, compare, lines as sel, parse, sessions
from logloom.operators.numbering import number_within
from tests.compare import bag, spark_rows


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/log_lines.parquet")


def test_session_and_other_lines_partition_the_lines(lines):
    ids = {r[0] for r in lines.select("line_id").distinct().collect()}
    session = [r[0] for r in sel.session_lines(lines).select("line_id").collect()]
    other = [r[0] for r in sel.non_session_lines(lines).select("line_id").collect()]
    assert len(session) + len(other) == len(ids)
    assert set(session) | set(other) == ids and not set(session) & set(other)


def test_sessions_per_user_sums_and_order(lines):
    rows = spark_rows(sessions.sessions_per_user(lines))
    assert rows == sorted(rows, key=lambda r: (r[0].encode(), r[1].encode()))
    starts = (parse.parse_logs(lines).where("is_start AND user_name IS NOT NULL").count())
    assert sum(r[2] for r in rows) == starts
    assert bag([(s, u) for s, u, _ in rows]) == bag(spark_rows(sessions.session_users(lines)))


def test_shared_and_single_users_are_disjoint(lines):
    single = {r[0] for r in compare.users_on_one_source(lines).collect()}
    shared = {r[0] for r in compare.shared_users(lines).collect()}
    assert not single & shared


def test_pseudonyms_are_one_to_one_and_gap_free(lines):
    rows = anonymize.pseudonym_map(lines).collect()
    by_source: dict[str, list[int]] = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(int(r["pseudonym"].split("-")[1]))
    for numbers in by_source.values():
        assert sorted(numbers) == list(range(len(numbers)))


def test_numbering_matches_a_window_on_a_skewed_group(spark):
    # one hot group with most rows, many small ones
    rows = [("hot", f"u{i:05d}", i % 3 == 0) for i in range(5000)]
    rows += [(f"g{i}", f"u{j}", j == 0) for i in range(200) for j in range(3)]
    df = spark.createDataFrame(rows, "grp STRING, name STRING, flag BOOLEAN")
    order = [F.desc("flag"), F.asc("name")]
    got = number_within(df, "grp", order, slices=16)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("grp").orderBy(*order)).cast("bigint") - 1)
    assert bag(spark_rows(got.select("grp", "name", "position"))) == \
        bag(spark_rows(want.select("grp", "name", "position")))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("build", [
    sessions.sessions_per_user, compare.users_on_one_source, compare.users_on_all_sources,
    sel.non_session_lines, anonymize.anonymize_lines,
])
def test_plans_stay_in_the_jvm_without_products(lines, build):
    plan = _plan(build(lines))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_filters_reach_the_scan(lines):
    plan = _plan(sel.session_start_lines(lines))
    assert "PushedFilters" in plan or "DataFilters" in plan
    assert "path" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_case_folding_is_one_to_one(spark):
    from logloom.functions.parsing import fold_case
    # made-up names with a dotted capital I and a word-final capital sigma
    df = spark.createDataFrame([("İnci",), ("ΟΔΟΣ",), ("Root",)],
                               "name STRING")
    got = [r[0] for r in df.select(fold_case("name")).collect()]
    assert got == ["inci", "οδοσ", "root"]
