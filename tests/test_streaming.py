"""Streams fed in slices, stopped and restarted, end in the same state as the batch analyses."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.operators import anonymize, compare, counts, parse, sessions
from logloom.operators.sessions import top_k_per_group
from logloom.plans import jobs
from logloom.streaming import core, queries
from tests.compare import assert_same_bag, spark_rows


@pytest.fixture(scope="module")
def arrivals(data_root, tmp_path_factory):
    """The odd line table cut, in row order, into three files that arrive one by one."""
    table = pq.read_table(f"{data_root}/odd/log_lines.parquet")
    folder = tmp_path_factory.mktemp("arrivals")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    return folder, parts


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/log_lines.parquet")


def run_in_slices(spark, arrivals, tmp_path, start, **kw):
    """Start the stream after each new file lands, always from the same checkpoint."""
    folder, parts = arrivals
    feed = tmp_path / "feed"
    feed.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for i, part in enumerate(parts):
        pq.write_table(part, feed / f"part-{i}.parquet")
        start(core.line_stream(spark, str(feed), files_per_batch=1), out, cp, **kw)
    return out


def on_time(parsed):
    delay = F.col("received_at") - F.col("event_ts")
    return parsed.where(F.col("event_ts").isNotNull() & F.col("received_at").isNotNull()
                        & (delay <= F.expr("INTERVAL 1 day")))


def test_line_counts(spark, arrivals, tmp_path, lines):
    out = run_in_slices(spark, arrivals, tmp_path, queries.start_line_counts)
    assert_same_bag(queries.read_line_counts(spark, out), spark_rows(counts.line_counts(lines)))


def test_sessions_per_user(spark, arrivals, tmp_path, lines):
    out = run_in_slices(spark, arrivals, tmp_path, queries.start_sessions_per_user)
    assert_same_bag(queries.read_sessions_per_user(spark, out),
                    spark_rows(sessions.sessions_per_user(lines)))


def test_shared_users(spark, arrivals, tmp_path, lines):
    out = run_in_slices(spark, arrivals, tmp_path, queries.start_shared_users)
    assert_same_bag(queries.read_shared_users(spark, out), spark_rows(compare.shared_users(lines)))


def test_first_sessions(spark, arrivals, tmp_path, lines):
    out = run_in_slices(spark, arrivals, tmp_path, queries.start_first_sessions)
    starts = (parse.parse_logs(lines)
              .where("is_start AND user_name IS NOT NULL AND event_ts IS NOT NULL"))
    want = starts.groupBy("source", "user_name").agg(F.min(F.struct("event_ts", "line_id")).alias("f"))
    assert_same_bag(queries.read_first_sessions(spark, out),
                    spark_rows(want.select("source", "user_name", "f.event_ts", "f.line_id")))


def test_error_counts_hourly(spark, arrivals, tmp_path, lines):
    out = run_in_slices(spark, arrivals, tmp_path, queries.start_error_counts_hourly)
    want = (on_time(parse.parse_logs(lines))
            .groupBy("source", F.date_trunc("hour", "event_ts"))
            .agg(F.count("*"), F.count_if("is_error")))
    assert_same_bag(queries.read_error_counts_hourly(spark, out), spark_rows(want))


def test_error_bursts(spark, arrivals, tmp_path, lines):
    out = run_in_slices(spark, arrivals, tmp_path, queries.start_error_bursts, threshold=3)
    want = (on_time(parse.parse_logs(lines)).where("is_error")
            .groupBy("source", F.window("event_ts", "5 minutes").start.alias("w"))
            .agg(F.count("*").alias("n")).where("n >= 3"))
    got = queries.read_error_bursts(spark, out)
    assert got.count() > 0
    assert_same_bag(got, spark_rows(want))
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == got.count()  # each alert once, in whichever batch completed it


def test_top_error_messages_daily(spark, arrivals, tmp_path, lines):
    out = run_in_slices(spark, arrivals, tmp_path, queries.start_top_error_messages_daily)
    daily = (on_time(parse.parse_logs(lines)).where("is_error")
             .groupBy("source", F.to_date("event_ts").alias("day"), "message")
             .agg(F.count("*").alias("n")))
    want = top_k_per_group(daily, ["source", "day"], [F.desc("n"), F.asc("message")], 5,
                           ["source", "day", "rank", "message", "n"])
    assert_same_bag(queries.read_top_error_messages_daily(spark, out), spark_rows(want))


def test_parse_and_dedupe_sinks(spark, arrivals, tmp_path, lines):
    (tmp_path / "p").mkdir()
    out = run_in_slices(spark, arrivals, tmp_path / "p", queries.start_parse_logs)
    assert_same_bag(queries.read_table(spark, out, parse.PARSED_COLUMNS),
                    spark_rows(parse.parse_logs(lines)))
    (tmp_path / "d").mkdir()
    out = run_in_slices(spark, arrivals, tmp_path / "d", queries.start_dedupe_sink)
    clean = queries.read_table(spark, out, ["line_id", "source", "path", "line", "received_at"])
    assert_same_bag(clean, spark_rows(parse.dedupe_lines(lines)))


def test_anonymize_keeps_pseudonyms_and_grows_without_gaps(spark, arrivals, tmp_path, data_root,
                                                           lines):
    seed = (spark.read.parquet(f"{data_root}/odd/user_pseudonyms.parquet")
            .select("source", "user_name", "pseudonym", "assigned_at")
            .dropDuplicates(["source", "user_name"]))
    dictionary = str(tmp_path / "dictionary")
    seed.write.parquet(dictionary)

    def start(stream, out, cp):
        queries.start_anonymize_logs(stream, dictionary, out, cp)

    out = run_in_slices(spark, arrivals, tmp_path, start)
    got = queries.read_anonymized(spark, out)
    final = spark.read.parquet(dictionary)
    # one row per line, every earlier pseudonym kept, numbers one-to-one and gap-free
    assert got.count() == got.select("line_id").distinct().count() == \
        lines.select("line_id").distinct().count()
    assert_same_bag(final.join(seed.select("source", "user_name"), ["source", "user_name"],
                               "left_semi").select("source", "user_name", "pseudonym"),
                    spark_rows(seed.select("source", "user_name", "pseudonym")))
    numbers = final.select("source", F.regexp_extract("pseudonym", r"(\d+)$", 1)
                           .cast("int").alias("i"))
    per_source = numbers.groupBy("source").agg(F.count("*").alias("n"),
                                               F.countDistinct("i").alias("d"),
                                               F.max("i").alias("top")).collect()
    assert all(r["n"] == r["d"] == r["top"] + 1 for r in per_source)
    # every line is rewritten with the final dictionary
    want = anonymize.rewrite_session_lines(anonymize.session_line_fields(lines),
                                           final.select("source", "user_name", "pseudonym"))
    assert_same_bag(got, spark_rows(want))


def test_a_line_read_late_still_counts(spark, tmp_path):
    """Only a line's own two times decide whether it is on time, not when it is read."""
    # made-up lines: two on-time errors for 10:00, then a line arriving three days
    # later moves the arrival clock, then a disordered on-time line for 10:00
    rows = [
        (1, "web-1", "/var/log/syslog", "Dec  1 10:05:00 web1 app: error one",
         "2026-12-01 10:06:00"),
        (2, "web-1", "/var/log/syslog", "Dec  1 10:07:00 web1 app: error two",
         "2026-12-01 10:08:00"),
        (3, "web-1", "/var/log/syslog", "Dec  4 12:00:00 web1 app: ok", "2026-12-04 12:00:01"),
        (4, "web-1", "/var/log/syslog", "Dec  1 10:09:00 web1 app: error three",
         "2026-12-01 10:10:00"),
    ]
    frame = pd.DataFrame(rows, columns=["line_id", "source", "path", "line", "received_at"])
    frame["received_at"] = pd.to_datetime(frame["received_at"]).astype("datetime64[us]")
    feed = tmp_path / "feed"
    feed.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for i, part in enumerate([[0, 1], [2], [3]]):
        table = pa.Table.from_pandas(frame.iloc[part], preserve_index=False)
        pq.write_table(table, feed / f"part-{i}.parquet")
        queries.start_error_counts_hourly(core.line_stream(spark, str(feed)), out, cp)
    got = {(r["window_start"].day, r["window_start"].hour, r["n_lines"], r["n_errors"])
           for r in queries.read_error_counts_hourly(spark, out).collect()}
    assert got == {(1, 10, 3, 3), (4, 12, 1, 0)}
    final = {r["window_start"].day: r["is_final"]
             for r in queries.read_error_counts_hourly(spark, out, with_final=True).collect()}
    assert final == {1: True, 4: False}


def test_stream_jobs_read_a_file_or_a_folder(spark, data_root, tmp_path):
    table = pq.read_table(f"{data_root}/sf0.001/log_lines.parquet")
    (tmp_path / "log_lines.parquet").mkdir()
    for i in range(3):
        pq.write_table(table.slice(i * 3000, 3000 if i < 2 else None), tmp_path / f"log_lines.parquet/part-{i}.parquet")
    for job in (jobs.stream_line_counts, jobs.stream_error_counts_hourly):
        assert_same_bag(job(spark, str(tmp_path)), spark_rows(job(spark, f"{data_root}/sf0.001")))
