"""Analyses of what follows what: silence, session lengths, moves between machines.

Neighbouring rows are found day by day and then across days, so that a busy
machine or account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.parse import PARSED_LINES_SQL, parse

START_NUMBER = r"Starting Session ([0-9]+)"
CLOSE_NUMBER = r"Removed session ([0-9]+)\."


def seconds_between(a: Column | str, b: Column | str) -> Column:
    return F.timestamp_diff("SECOND", F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def with_previous(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``previous``: the ``order`` columns of the row before, among rows of equal ``key``.

    The first of ``order`` is a time; neither it nor ``key`` may be null.
    """
    rows = rows.withColumn("_day", F.to_date(order[0]))
    here = F.struct(*order)
    within = Window.partitionBy(key, "_day").orderBy(*order)
    earlier = (rows.groupBy(key, "_day").agg(F.max(here).alias("_last"))
               .select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_before")))
    return (rows.withColumn("previous", F.lag(here).over(within)).join(earlier, [key, "_day"])
            .withColumn("previous", F.coalesce("previous", "_before")).drop("_day", "_before"))


def silent_periods(lines: DataFrame, min_gap_s: int = 600) -> DataFrame:
    """Periods of over ``min_gap_s`` seconds without a line, per machine.

    A machine that stopped has a last period with ``resumed_at`` null, which
    lasts up to the latest line of any machine.
    """
    times = parse(lines, ["source", "event_ts"]).where("event_ts IS NOT NULL").distinct()
    gaps = (with_previous(times, "source", ["event_ts"])
            .select("source", F.col("previous.event_ts").alias("silent_from"), F.col("event_ts").alias("resumed_at"),
                    seconds_between("previous.event_ts", "event_ts").alias("silent_s")))
    last = times.groupBy("source").agg(F.max("event_ts").alias("silent_from"))
    stopped = last.select("source", "silent_from", F.lit(None).cast("timestamp_ntz").alias("resumed_at"),
                          seconds_between("silent_from", last.agg(F.max("silent_from")).scalar()).alias("silent_s"))
    return gaps.unionByName(stopped).where(F.col("silent_s") > min_gap_s)


def user_machine_hops(lines: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Moves of a user from one machine to another within ``max_gap_s`` seconds of two session starts."""
    starts = (parse(lines, ["line_id", "source", "user_name", "is_start", "event_ts"])
              .where("is_start AND user_name IS NOT NULL AND event_ts IS NOT NULL").drop("is_start").distinct())
    hops = (with_previous(starts, "user_name", ["event_ts", "line_id", "source"])
            .where((F.col("previous.source") != F.col("source"))
                   & (seconds_between("previous.event_ts", "event_ts") <= max_gap_s)))
    return (hops.groupBy("user_name", F.col("previous.source").alias("from_source"), F.col("source").alias("to_source"))
            .agg(F.count("*").alias("n_hops"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))


def numbered_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines with an event time in which ``pattern`` finds a session number."""
    number = F.regexp_extract("line", pattern, 1).try_cast("bigint")
    numbered = lines.where(F.col("line").rlike(pattern))  # before parsing, as few lines have a number
    return (parse(numbered, ["source", "line", "user_name", "is_start", "event_ts"])
            .select("source", number.alias("session_no"), "user_name", "is_start", "event_ts")
            .where("session_no IS NOT NULL AND event_ts IS NOT NULL"))


def session_durations(lines: DataFrame, login_lines: DataFrame) -> DataFrame:
    """Each session start with the time of its close and the seconds between.

    A close belongs to the latest start of its machine and session number
    that is not after it, since numbers are used again.
    """
    starts = (numbered_lines(lines, START_NUMBER).where("is_start AND user_name IS NOT NULL")
              .select("source", "session_no", "user_name", F.col("event_ts").alias("at")))
    closes = (numbered_lines(login_lines, CLOSE_NUMBER).where("source IS NOT NULL")  # an unknown machine's close ends nothing
              .select("source", "session_no", F.lit(None).cast("string").alias("user_name"), F.col("event_ts").alias("at")))
    is_close = F.col("user_name").isNull()
    so_far = (Window.partitionBy("source", "session_no").orderBy("at", is_close)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (starts.unionByName(closes).distinct()
            .withColumn("started_at", F.max(F.when(~is_close, F.col("at"))).over(so_far))
            .withColumn("ended_at", F.min(F.when(is_close, F.col("at"))).over(
                Window.partitionBy("source", "session_no", "started_at")))
            .where(~is_close)
            .select("source", "session_no", "user_name", "started_at", "ended_at",
                    seconds_between("started_at", "ended_at").alias("duration_s")))


def user_error_exposure(lines: DataFrame, login_lines: DataFrame) -> DataFrame:
    """Errors written on a machine while each user was logged in there.

    A user's overlapping sessions are merged first.  Errors inside a period
    are the difference of two running totals, so errors never meet sessions
    in a join.  Periods and errors are stored, as several steps read them.
    """
    closed = (session_durations(lines, login_lines).where("ended_at IS NOT NULL")
              .groupBy("source", "user_name", "started_at").agg(F.max("ended_at").alias("ended_at")))
    own = Window.partitionBy("source", "user_name").orderBy("started_at")
    reach = F.max("ended_at").over(own.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("started_at") > F.col("_reach"), F.lit(True)).cast("int")
    periods = (closed.withColumn("_reach", reach).withColumn("_no", F.sum(fresh).over(own))
               .groupBy("source", "user_name", "_no")
               .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")).checkpoint())

    errors = (parse(lines, ["line_id", "source", "is_error", "event_ts"]).where("is_error AND event_ts IS NOT NULL")
              .distinct().groupBy("source", F.col("event_ts").alias("at")).agg(F.count("*").alias("n")).checkpoint())
    edges = periods.select("source", "user_name", F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.col("ended_at").alias("at"), F.lit(1).alias("sign")))))
    moments = (errors.unionByName(edges.select("source", "at", F.lit(0).cast("bigint").alias("n")).distinct())
               .groupBy("source", "at").agg(F.sum("n").alias("n")).withColumn("_day", F.to_date("at")))
    days = (moments.groupBy("source", "_day").agg(F.sum("n").alias("n"))
            .select("source", "_day", F.sum("n").over(
                Window.partitionBy("source").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_days")))
    in_day = Window.partitionBy("source", "_day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    totals = (moments.withColumn("_today", F.sum("n").over(in_day)).join(days, ["source", "_day"])
              .select("source", "at", (F.coalesce("_today", F.lit(0)) + F.coalesce("_days", F.lit(0))).alias("earlier")))
    seen = (edges.join(totals, ["source", "at"]).groupBy("source", "user_name")
            .agg(F.sum(F.col("sign") * F.col("earlier")).alias("n_errors")))
    online = periods.groupBy("source", "user_name").agg(F.sum(seconds_between("started_at", "ended_at")).alias("online_s"))
    every = errors.groupBy("source").agg(F.sum("n").alias("_all"))
    return (online.join(seen, ["source", "user_name"]).join(every, "source", "left")
            .select("source", "user_name", "online_s", "n_errors", (F.col("n_errors") / F.col("_all")).alias("error_share")))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
SILENT_PERIODS_SQL = PARSED_LINES_SQL + """
, times AS (SELECT DISTINCT source, event_ts FROM parsed WHERE event_ts IS NOT NULL),
gaps AS (SELECT source, event_ts AS silent_from,
                lead(event_ts) OVER (PARTITION BY source ORDER BY event_ts) AS resumed_at FROM times)
SELECT source, silent_from, resumed_at,
       date_diff('second', silent_from, coalesce(resumed_at, (SELECT max(event_ts) FROM times))) AS silent_s
FROM gaps WHERE silent_s > 600
"""

USER_MACHINE_HOPS_SQL = PARSED_LINES_SQL + """
, steps AS (
  SELECT user_name, source, event_ts, lag(source) OVER w AS from_source, lag(event_ts) OVER w AS from_ts
  FROM parsed WHERE is_start AND user_name IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY event_ts, line_id))
SELECT user_name, from_source, source AS to_source, count(*), min(event_ts), max(event_ts)
FROM steps WHERE from_source <> source AND date_diff('second', from_ts, event_ts) <= 3600
GROUP BY ALL
"""

SESSIONS_SQL = PARSED_LINES_SQL + r"""
, starts AS (
  SELECT DISTINCT source, TRY_CAST(regexp_extract(line, 'Starting Session ([0-9]+)', 1) AS BIGINT) AS session_no,
         user_name, event_ts AS started_at
  FROM parsed WHERE is_start AND user_name IS NOT NULL AND event_ts IS NOT NULL),
closes AS (
  SELECT source, TRY_CAST(regexp_extract(line, 'Removed session ([0-9]+)\.', 1) AS BIGINT) AS session_no, event_ts
  FROM (""" + PARSED_LINES_SQL.replace("FROM log_lines", "FROM logind_lines") + r""" SELECT * FROM parsed)),
owned AS (
  SELECT c.source, c.session_no, c.event_ts, max(s.started_at) AS started_at
  FROM closes c JOIN starts s ON s.source = c.source AND s.session_no = c.session_no AND s.started_at <= c.event_ts
  GROUP BY ALL),
sessions AS (
  SELECT s.source, s.session_no, s.user_name, s.started_at, min(o.event_ts) AS ended_at
  FROM starts s LEFT JOIN owned o USING (source, session_no, started_at)
  WHERE s.session_no IS NOT NULL GROUP BY ALL)
"""

SESSION_DURATIONS_SQL = SESSIONS_SQL + """
SELECT *, date_diff('second', started_at, ended_at) FROM sessions
"""

# Counts second by second, without merging sessions.
USER_ERROR_EXPOSURE_SQL = SESSIONS_SQL + """
, closed AS (SELECT * FROM sessions WHERE ended_at IS NOT NULL),
online AS (
  SELECT source, user_name, count(DISTINCT second) AS online_s
  FROM (SELECT source, user_name, unnest(range(epoch(started_at)::BIGINT, epoch(ended_at)::BIGINT)) AS second
        FROM closed) GROUP BY ALL),
errors AS (SELECT source, line_id, event_ts FROM parsed WHERE is_error AND event_ts IS NOT NULL),
seen AS (
  SELECT c.source, c.user_name, count(DISTINCT e.line_id) AS n
  FROM closed c JOIN errors e ON e.source = c.source AND e.event_ts >= c.started_at AND e.event_ts < c.ended_at
  GROUP BY ALL)
SELECT u.source, u.user_name, coalesce(online_s, 0), coalesce(n, 0),
       coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM errors e WHERE e.source = u.source)
FROM (SELECT DISTINCT source, user_name FROM closed) u
LEFT JOIN online USING (source, user_name) LEFT JOIN seen USING (source, user_name)
"""
