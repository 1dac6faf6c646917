"""Streaming analyses over delivered lines.

Each ``start_*`` function wires a stream of delivered lines (see
:func:`logloom.streaming.core.line_stream`) to its sink and runs it until it
has caught up with the input, resuming from ``checkpoint`` when it exists;
the matching ``read_*`` function returns the current result from the sink.
Redelivered copies are dropped with keyed state, so they count once however
far apart they arrive.

A line is *on time* for the event-time windows when both its header time
and its arrival time are known and it arrived at most a day after its
header time; other lines are left out of those windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions import parsing as P

from logloom.operators.anonymize import PREFIX, pseudonym_number, rewrite_session_lines
from logloom.operators.numbering import number_within
from logloom.operators.parse import PARSED_COLUMNS, PARSED_LINES_SQL, parse
from logloom.operators.quality import late_only
from logloom.operators.sessions import top_k_per_group
from logloom.operators.timelines import CLOSE_NUMBER, SESSIONS_SQL, START_NUMBER, numbered_lines
from logloom.streaming.core import dedupe_lines, run_until_caught_up
from logloom.streaming.levels import BatchLog, newest, totals

MAX_DELAY = "1 day"
#: Columns of stored lines.  Machines named like numbers must stay text when read from folder names.
STORED_SCHEMA = ("line_id BIGINT, source STRING, path STRING, line STRING, host STRING, user_name STRING, "
                 "message STRING, is_start BOOLEAN, is_started BOOLEAN, is_error BOOLEAN, "
                 "event_ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, delay_s BIGINT")


def _timed(stream: DataFrame) -> DataFrame:
    """Each line once, parsed, with ``on_time``."""
    delay = F.col("received_at") - F.col("event_ts")
    on_time = F.coalesce(delay <= F.expr(f"INTERVAL {MAX_DELAY}"), F.lit(False))
    return (parse(dedupe_lines(stream), ["source", "message", "is_error", "event_ts", "received_at"])
            .withColumn("on_time", on_time))


def _upsert(df: DataFrame, out: str, checkpoint: str, *keys: str) -> None:
    """Log the rows that each batch changes; the newest row of each of ``keys`` counts."""
    log = BatchLog(out, newest(*keys))
    run_until_caught_up(df.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: log.write(batch.withColumn("epoch", F.lit(epoch)), epoch)), checkpoint)


def _current(spark: SparkSession, out: str, *keys: str) -> DataFrame:
    return BatchLog(out, newest(*keys)).read(spark).drop("epoch")


# ------------------------------------------------------------ append sinks

def start_parse_logs(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append each new line, parsed, to a Parquet table partitioned by source."""
    parsed = parse(dedupe_lines(stream)).select(*PARSED_COLUMNS)
    run_until_caught_up(parsed.writeStream.format("parquet").option("path", out)
                        .partitionBy("source"), checkpoint)


def start_dedupe_sink(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append each line id once to a clean Parquet table partitioned by source."""
    clean = dedupe_lines(stream).select("line_id", "source", "path", "line", "received_at")
    run_until_caught_up(clean.writeStream.format("parquet").option("path", out)
                        .partitionBy("source"), checkpoint)


def start_late_lines(stream: DataFrame, out: str, checkpoint: str, threshold_s: int = 3600) -> None:
    """Append each line that arrives over ``threshold_s`` seconds after its header time, once.

    Only ids of late lines are kept in state.
    """
    late = late_only(parse(stream, ["line_id", "source", "event_ts", "received_at"]), threshold_s)
    run_until_caught_up(dedupe_lines(late).writeStream.format("parquet").option("path", out), checkpoint)


def read_table(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """Rows committed by a file sink (uncommitted files of a stopped batch are ignored)."""
    return spark.read.schema(STORED_SCHEMA).parquet(out).select(*columns)


# ------------------------------------------------------------ running aggregates

def start_line_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running line count per machine."""
    counts = dedupe_lines(stream).groupBy("source").agg(F.count("*").alias("n_lines"))
    _upsert(counts, out, checkpoint, "source")


def read_line_counts(spark: SparkSession, out: str) -> DataFrame:
    return _current(spark, out, "source")


def start_sessions_per_user(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running session-start count per machine and user."""
    starts = (parse(dedupe_lines(stream), ["source", "user_name", "is_start"])
              .where(F.col("is_start") & F.col("user_name").isNotNull()))
    _upsert(starts.groupBy("source", "user_name").agg(F.count("*").alias("n_sessions")),
            out, checkpoint, "source", "user_name")


def read_sessions_per_user(spark: SparkSession, out: str) -> DataFrame:
    return _current(spark, out, "source", "user_name")


def start_first_sessions(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Each user's first session start per machine; an earlier late line replaces it.

    The minimum is unaffected by copies, so no de-duplication state is needed.
    """
    starts = (parse(stream).where(F.col("is_start") & F.col("user_name").isNotNull()
                                  & F.col("event_ts").isNotNull()))
    first = (starts.groupBy("source", "user_name")
             .agg(F.min(F.struct("event_ts", "line_id")).alias("first")))
    _upsert(first.select("source", "user_name", F.col("first.event_ts").alias("first_ts"),
                         F.col("first.line_id").alias("first_line_id")), out, checkpoint,
            "source", "user_name")


def read_first_sessions(spark: SparkSession, out: str) -> DataFrame:
    return _current(spark, out, "source", "user_name")


def start_shared_users(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Number of machines each user started sessions on, as lines arrive.

    Distinct (user, machine) pairs are kept in state; copies of a line add
    no new pair, so no line-id state is needed.
    """
    pairs = (parse(stream, ["source", "user_name", "is_start"])
             .where(F.col("is_start") & F.col("user_name").isNotNull())
             .select("user_name", "source").dropDuplicates(["user_name", "source"]))
    _upsert(pairs.groupBy("user_name").agg(F.count("*").alias("n_sources")), out, checkpoint,
            "user_name")


def read_shared_users(spark: SparkSession, out: str) -> DataFrame:
    return (_current(spark, out, "user_name")
            .where(F.col("n_sources") >= 2).select("user_name", "n_sources"))


# Event-time windows stay right however late lines are read: each batch adds the
# counts of its own new lines, so no watermark has to guess when a window is over.
HOURLY = totals(["source", "window_start"], ["n_lines", "n_errors"], ("latest_arrival",))
BURSTS = totals(["source", "window_start"], ["n_errors"])
DAILY_MESSAGES = totals(["source", "day", "message"], ["n"])


def _add_up(stream: DataFrame, count: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
            out: str, checkpoint: str) -> None:
    """Log ``count`` of each batch."""
    log = BatchLog(out, merge)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, epoch: log.write(count(batch), epoch)), checkpoint)


def start_error_counts_hourly(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Lines and errors per machine and event-time hour, on-time lines only."""
    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("source", P.hour_of("event_ts").alias("window_start"))
                .agg(F.count_if("on_time").alias("n_lines"),
                     F.count_if(F.col("on_time") & F.col("is_error")).alias("n_errors"),
                     F.max("received_at").alias("latest_arrival")))

    _add_up(_timed(stream), count, HOURLY, out, checkpoint)


def read_error_counts_hourly(spark: SparkSession, out: str, with_final: bool = False) -> DataFrame:
    """The counts so far; ``is_final`` marks hours that ended a day before the latest arrival.

    A line that is on time but read later still corrects a final hour.
    """
    partials = BatchLog(out, HOURLY).read(spark)
    counts = partials.where("n_lines > 0").drop("latest_arrival")
    if not with_final:
        return counts
    latest = partials.agg(F.max("latest_arrival").alias("latest"))
    over = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {MAX_DELAY}")
    return (counts.join(F.broadcast(latest))  # one row
            .withColumn("is_final", F.col("latest") >= over).drop("latest"))


def start_error_bursts(stream: DataFrame, out: str, checkpoint: str, threshold: int = 20) -> None:
    """Alert once on each machine and five-minute window with ``threshold`` errors or more.

    ``out/counts`` holds each batch's error counts, ``out/alerts`` the windows
    that reached the threshold with it.
    """
    def count(batch: DataFrame) -> DataFrame:
        return (batch.where("on_time AND is_error")
                .groupBy("source", F.window("event_ts", "5 minutes").start.alias("window_start"))
                .agg(F.count("*").alias("n_errors")))

    log, keys = BatchLog(f"{out}/counts", BURSTS), ["source", "window_start"]

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        log.write(count(batch), epoch_id)
        spark = batch.sparkSession
        over = lambda batches: log.read(spark, batches).where(F.col("n_errors") >= threshold).select(*keys)
        reached = over(epoch_id + 1)
        (reached.join(over(epoch_id), keys, "left_anti") if epoch_id else reached
         ).write.mode("overwrite").parquet(f"{out}/alerts/epoch={epoch_id}")

    run_until_caught_up(_timed(stream).writeStream.foreachBatch(per_batch), checkpoint)


def read_error_bursts(spark: SparkSession, out: str) -> DataFrame:
    """Every window alerted on, with its error count so far."""
    alerts = spark.read.schema("source STRING, window_start TIMESTAMP_NTZ").parquet(f"{out}/alerts")
    return BatchLog(f"{out}/counts", BURSTS).read(spark).join(alerts, ["source", "window_start"], "left_semi")


def start_top_error_messages_daily(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Error-message counts per machine and event day (ranked when read)."""
    def count(batch: DataFrame) -> DataFrame:
        return (batch.where("on_time AND is_error")
                .groupBy("source", F.to_date("event_ts").alias("day"), "message")
                .agg(F.count("*").alias("n")))

    _add_up(_timed(stream), count, DAILY_MESSAGES, out, checkpoint)


def read_top_error_messages_daily(spark: SparkSession, out: str, k: int = 5) -> DataFrame:
    counts = BatchLog(out, DAILY_MESSAGES).read(spark)
    return top_k_per_group(counts, ["source", "day"], [F.desc("n"), F.asc("message")], k,
                           ["source", "day", "rank", "message", "n"])


# ------------------------------------------------------------ open sessions

#: A row without a user is the latest close of that machine and session number.
LATEST = totals(["source", "session_no", "user_name"], [], ("at",))


def start_open_sessions(lines: DataFrame, login_lines: DataFrame, folder: str) -> None:
    """Follow session starts in ``lines`` and closes in ``login_lines``, keeping all state in ``folder``.

    Only the latest start of each user and the latest close are kept for a
    machine and session number, so copies, lines in any order and a close
    read before its start change nothing.  A later call on the same folder
    goes on where the last one stopped.
    """
    starts = (numbered_lines(lines, START_NUMBER).where("is_start AND user_name IS NOT NULL")
              .select("source", "session_no", "user_name", F.col("event_ts").alias("at")))
    closes = numbered_lines(login_lines, CLOSE_NUMBER).select(
        "source", "session_no", F.lit(None).cast("string").alias("user_name"), F.col("event_ts").alias("at"))
    _add_up(starts.unionByName(closes), LATEST, LATEST, f"{folder}/state", f"{folder}/checkpoint")


def read_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """``source, session_no, user_name, started_at`` of sessions that are open now."""
    last = Window.partitionBy("source", "session_no")
    return (BatchLog(f"{folder}/state", LATEST).read(spark)
            .withColumn("_start", F.max(F.when(F.col("user_name").isNotNull(), F.col("at"))).over(last))
            .withColumn("_close", F.max(F.when(F.col("user_name").isNull(), F.col("at"))).over(last))
            .where("user_name IS NOT NULL AND at = _start AND (_close IS NULL OR _close < at)")
            .select("source", "session_no", "user_name", F.col("at").alias("started_at")))


# ------------------------------------------------------------ anonymization

def start_anonymize_logs(stream: DataFrame, dictionary: str, out: str, checkpoint: str,
                         prefix: str = PREFIX) -> None:
    """Anonymize lines as they arrive with a dictionary that only grows.

    Per micro-batch: new session users get the next free numbers of their
    machine and are appended to the dictionary *before* the batch's lines
    are written; then the lines are rewritten with the dictionary and
    written to ``out/epoch=<id>``.  A retried batch finds its users already
    numbered and overwrites its own line folder, so nothing is numbered or
    written twice.  ``dictionary`` must hold a table (possibly empty) of
    ``source, user_name, pseudonym, assigned_at``.
    """
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        parsed = (parse(batch, ["line_id", "source", "line", "user_name", "is_start",
                                "is_started"])
                  .withColumn("is_session", F.col("is_start") | F.col("is_started"))
                  .select("line_id", "source", "line", "user_name", "is_start",
                          "is_session")).checkpoint(eager=True)
        known = spark.read.parquet(dictionary).select("source", "user_name", "pseudonym")
        users = (parsed.where(F.col("is_session") & F.col("user_name").isNotNull())
                 .groupBy("source", "user_name").agg(F.bool_or("is_start").alias("has_start"))
                 .join(known, ["source", "user_name"], "left_anti"))
        top = (known.groupBy("source").agg(F.max(F.regexp_extract(
            "pseudonym", pseudonym_number(prefix), 1).try_cast("bigint")).alias("top")))
        new = (number_within(users, "source", [F.desc("has_start"), F.asc("user_name")])
               .join(top, "source", "left")
               .select("source", "user_name",
                       F.concat(F.lit(prefix), (F.coalesce("top", F.lit(-1))
                                                + F.col("position") + 1).cast("string"))
                       .alias("pseudonym"),
                       F.localtimestamp().alias("assigned_at")))
        new.write.mode("append").parquet(dictionary)
        mapping = spark.read.parquet(dictionary).select("source", "user_name", "pseudonym")
        (rewrite_session_lines(parsed, mapping)
         .write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}"))

    run_until_caught_up(dedupe_lines(stream).writeStream.foreachBatch(per_batch), checkpoint)


def read_anonymized(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("line_id", "source", "line")


# Reference SQL (DuckDB dialect) of the final states, over the parsed lines
# of PARSED_LINES_SQL: a stream that has read the whole table ends here.
_ON_TIME = """, on_time AS (
  SELECT * FROM parsed
  WHERE event_ts IS NOT NULL AND received_at IS NOT NULL
    AND received_at - event_ts <= INTERVAL 1 DAY
)"""

STREAM_PARSE_LOGS_SQL = PARSED_LINES_SQL + """
SELECT line_id, source, line, host, user_name, message, is_start, is_started, is_error,
       event_ts, received_at FROM parsed
"""

STREAM_DEDUPE_SINK_SQL = """
SELECT DISTINCT line_id, source, path, line, received_at FROM log_lines
"""

STREAM_LINE_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT source, count(*) AS n_lines FROM parsed GROUP BY source
"""

STREAM_SESSIONS_PER_USER_SQL = PARSED_LINES_SQL + """
SELECT source, user_name, count(*) AS n_sessions FROM parsed
WHERE is_start AND user_name IS NOT NULL GROUP BY ALL
"""

STREAM_FIRST_SESSIONS_SQL = PARSED_LINES_SQL + """
SELECT source, user_name, min(event_ts) AS first_ts,
       arg_min(line_id, (event_ts, line_id)) AS first_line_id
FROM parsed WHERE is_start AND user_name IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
"""

STREAM_SHARED_USERS_SQL = PARSED_LINES_SQL + """
SELECT user_name, count(DISTINCT source) AS n_sources FROM parsed
WHERE is_start AND user_name IS NOT NULL GROUP BY user_name
HAVING count(DISTINCT source) >= 2
"""

STREAM_ERROR_COUNTS_HOURLY_SQL = PARSED_LINES_SQL + _ON_TIME + """
SELECT source, date_trunc('hour', event_ts) AS window_start, count(*) AS n_lines,
       count(*) FILTER (WHERE is_error) AS n_errors
FROM on_time GROUP BY ALL
"""

STREAM_ERROR_BURSTS_SQL = PARSED_LINES_SQL + _ON_TIME + """
SELECT source, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
       count(*) AS n_errors
FROM on_time WHERE is_error GROUP BY ALL HAVING count(*) >= 20
"""

STREAM_TOP_ERROR_MESSAGES_DAILY_SQL = PARSED_LINES_SQL + _ON_TIME + """
, c AS (SELECT source, CAST(event_ts AS DATE) AS day, message, count(*) AS n
        FROM on_time WHERE is_error GROUP BY ALL)
SELECT source, day, rank, message, n FROM (
  SELECT *, row_number() OVER (PARTITION BY source, day ORDER BY n DESC, message) AS rank
  FROM c) WHERE rank <= 5
"""

STREAM_OPEN_SESSIONS_SQL = SESSIONS_SQL + """
SELECT source, session_no, user_name, started_at FROM sessions s
WHERE ended_at IS NULL AND NOT EXISTS (
  SELECT * FROM sessions l WHERE l.source = s.source AND l.session_no = s.session_no AND l.started_at > s.started_at)
"""
