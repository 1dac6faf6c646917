"""Stored tables and text keep machines, lines and hours as they were.  All lines are made up."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators import anonymize, counts, parse, quality
from tests.compare import spark_rows

SCHEMA = "line_id BIGINT, source STRING, path STRING, line STRING, received_at TIMESTAMP_NTZ"


@pytest.fixture(scope="module")
def lines(spark):
    texts = ["Dec  1 10:05:00 h1 systemd: Starting Session 1 of user zoe.",
             "Dec  1 10:06:00 h1 systemd: Starting Session 2 of user yan.", "x\ry", "end\r", ""]
    rows = [(i, f"00{i % 2 + 1}", "p", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id BIGINT, source STRING, path STRING, line STRING").withColumn(
        "received_at", F.lit("2026-12-01 11:00:00").cast("timestamp_ntz"))


def test_machines_named_like_numbers_stay_text(spark, lines, tmp_path):
    stored = parse.store_by_source(parse.dedupe_lines(lines), str(tmp_path / "t"))
    assert {r["source"] for r in stored.collect()} == {"001", "002"}


def test_hours_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        ts = F.lit("2026-03-29 02:15:10.25").cast("timestamp_ntz")
        row = spark.range(1).select(P.hour_of(ts).cast("string").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["h"] == "2026-03-29 02:00:00"


def test_no_name_is_left_in_the_anonymized_folder(spark, lines, tmp_path):
    result = anonymize.anonymize_logs(lines, str(tmp_path / "out"))
    assert {r["user_name"] for r in result.mapping.collect()} == {"zoe", "yan"}
    files = [f for f in Path(tmp_path / "out").rglob("*") if f.is_file()]
    assert files and not any(name in f.read_bytes() for f in files for name in (b"zoe", b"yan"))


def test_merging_under_another_prefix_stays_one_to_one(spark, lines):
    first = anonymize.merge_pseudonyms(lines.where("line_id = 0"), spark.createDataFrame(
        [("001", "old", "acct-0")], "source STRING, user_name STRING, pseudonym STRING"), prefix="acct-")
    assert sorted(r["pseudonym"] for r in first.collect()) == ["acct-0", "acct-1"]


@pytest.mark.parametrize("count", [
    lambda d: counts.user_session_count(d, "zoe"), counts.process_tag_counts, counts.error_counts,
    quality.unparsed_line_report, quality.redelivery_report, anonymize.anonymization_audit])
def test_counters_shuffle_no_text(lines, count):
    plan = count(lines)._jdf.queryExecution().executedPlan().toString()
    keys = [row for row in plan.splitlines() if "Exchange hashpartitioning" in row]
    assert keys and not any("message#" in row for row in keys)
    if count is not quality.redelivery_report:  # its key is the digest of the line
        assert not any(" line#" in row or "(line#" in row for row in keys)


def test_keyword_counts(lines):
    assert {r["source"]: r["n_errors"] for r in counts.error_counts(lines, keyword="SESSION").collect()} == {"001": 1, "002": 1}
    assert len(spark_rows(counts.error_counts(lines))) == 2
