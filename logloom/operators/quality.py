"""Data-quality reports: unparsed lines, redeliveries, late arrivals, silent or misnamed machines.

These describe the delivered data itself, so some of them read the raw rows
(with their redelivered copies) rather than one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.parse import PARSED_LINES_SQL, parse, unique_lines

# lines longer than this many characters count as very long
LONG_LINE_CHARS = 8192

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c):
    """Lower-case ASCII letters only; other characters are kept as written."""
    return F.translate(c, _UPPER, _LOWER)


def unparsed_line_report(lines: DataFrame, long_line_chars: int = LONG_LINE_CHARS) -> DataFrame:
    """Per machine: lines without header, blank lines, session lines without user, very long lines."""
    session = F.col("is_start") | F.col("is_started")
    base = parse(lines, ["line_id", "source", "line", "host", "user_name", "is_start", "is_started"]).select(
        "line_id", "source", F.col("host").isNull().alias("no_header"),
        (F.btrim("line", F.lit(P.CONTROL_AND_SPACE)) == "").alias("blank"),
        (session & F.col("user_name").isNull()).alias("no_user"),
        (F.length("line") > long_line_chars).alias("long")).distinct()
    return (base.groupBy("source")
            .agg(F.count("*").alias("n_lines"),
                 F.count_if("no_header").cast("bigint").alias("n_no_header"),
                 F.count_if("blank").cast("bigint").alias("n_blank"),
                 F.count_if("no_user").cast("bigint")
                 .alias("n_session_no_user"),
                 F.count_if("long").cast("bigint").alias("n_long")))


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Per machine: table rows, distinct lines, redelivered copies and lines with repeated text.

    Three narrowing aggregations: copies per line, lines per text, totals per
    machine.  Texts are shuffled as their digests.  A text repeated very often (blank lines) is pre-aggregated on
    each task before it is shuffled.
    """
    text = F.unhex(F.sha2(F.col("line").cast("binary"), 256)).alias("line")
    per_line = lines.groupBy("source", "line_id", text).agg(F.count("*").alias("copies"))
    per_text = (per_line.groupBy("source", "line")
                .agg(F.count("*").alias("ids"), F.sum("copies").alias("rows")))
    return (per_text.groupBy("source")
            .agg(F.sum("rows").cast("bigint").alias("n_rows"),
                 F.sum("ids").cast("bigint").alias("n_lines"),
                 F.sum(F.when(F.col("ids") >= 2, F.col("ids")).otherwise(0)).cast("bigint")
                 .alias("n_repeated"))
            .select("source", "n_rows", "n_lines",
                    (F.col("n_rows") - F.col("n_lines")).alias("n_redelivered"), "n_repeated"))


def late_lines(lines: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Lines received more than ``threshold_s`` seconds after their header time."""
    return late_only(unique_lines(lines, "source", "event_ts", "received_at"), threshold_s)


def late_only(parsed: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """The late ones among parsed lines, with their delay; works on streams too."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_at"))
    return (parsed
            .where(F.col("event_ts").isNotNull() & F.col("received_at").isNotNull())
            .withColumn("_us", delay_us)
            .where(F.col("_us") > F.lit(threshold_s * 1_000_000))
            .select("line_id", "source", "event_ts", "received_at",
                    F.floor(F.col("_us") / 1_000_000).cast("bigint").alias("delay_s")))


def source_activity_span(lines: DataFrame) -> DataFrame:
    """First and last event and arrival times and line count per machine."""
    return (unique_lines(lines, "source", "event_ts", "received_at")
            .groupBy("source")
            .agg(F.count("*").alias("n_lines"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def silent_sources(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Registered machines that delivered no line."""
    return (sources.join(lines.select("source").distinct(), "source", "left_anti")
            .select("source", "site", "role", "retired_at"))


def known_host_names(sources: DataFrame) -> DataFrame:
    """``source, name``: each machine's registered hostname and aliases, ASCII lower-cased."""
    names = F.concat(F.array("hostname"), F.coalesce("aliases", F.array().cast("array<string>")))
    return (sources.select("source", F.explode(names).alias("name"))
            .where(F.col("name").isNotNull())
            .select("source", ascii_lower(F.col("name")).alias("name"))
            .distinct())


def host_mismatch_lines(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Host names written in a machine's lines that are not its own names nor localhost.

    Lines are counted per (machine, host) first; only those few rows meet
    the registry in the anti join.
    """
    per_host = (unique_lines(lines, "source", "host")
                .where(F.col("host").isNotNull())
                .groupBy("source", "host").agg(F.count("*").alias("n_lines")))
    folded = per_host.withColumn("name", ascii_lower(F.col("host")))
    return (folded.where(~F.col("name").contains(P.LOCALHOST))
            .join(known_host_names(sources), ["source", "name"], "left_anti")
            .select("source", "host", "n_lines"))


# Reference SQL (DuckDB dialect) over the parsed lines of PARSED_LINES_SQL.
UNPARSED_LINE_REPORT_SQL = PARSED_LINES_SQL + r"""
SELECT source, count(*) AS n_lines,
       count(*) FILTER (WHERE host IS NULL) AS n_no_header,
       count(*) FILTER (WHERE regexp_matches(line, '^[\x00-\x20]*$')) AS n_blank,
       count(*) FILTER (WHERE (is_start OR is_started) AND user_name IS NULL)
         AS n_session_no_user,
       count(*) FILTER (WHERE length(line) > 8192) AS n_long
FROM parsed GROUP BY source
"""

REDELIVERY_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT source, line_id, line FROM log_lines),
rep AS (SELECT source, line, count(*) AS c FROM ids GROUP BY ALL)
SELECT r.source, r.n_rows, i.n_lines, r.n_rows - i.n_lines AS n_redelivered,
       coalesce(p.n_repeated, 0) AS n_repeated
FROM (SELECT source, count(*) AS n_rows FROM log_lines GROUP BY source) r
JOIN (SELECT source, count(*) AS n_lines FROM ids GROUP BY source) i USING (source)
LEFT JOIN (SELECT source, sum(c)::BIGINT AS n_repeated FROM rep WHERE c >= 2 GROUP BY source) p
  USING (source)
"""

LATE_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, source, event_ts, received_at,
       CAST(floor(date_diff('microsecond', event_ts, received_at) / 1000000) AS BIGINT)
         AS delay_s
FROM parsed
WHERE event_ts IS NOT NULL AND received_at IS NOT NULL
  AND date_diff('microsecond', event_ts, received_at) > 3600000000
"""

SOURCE_ACTIVITY_SPAN_SQL = PARSED_LINES_SQL + """
SELECT source, count(*) AS n_lines, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM parsed GROUP BY source
"""

SILENT_SOURCES_SQL = """
SELECT source, site, role, retired_at FROM log_sources
WHERE source NOT IN (SELECT source FROM log_lines)
"""

HOST_MISMATCH_LINES_SQL = PARSED_LINES_SQL + """
, known AS (
  SELECT source, lower(hostname) AS name FROM log_sources WHERE hostname IS NOT NULL
  UNION
  SELECT source, lower(a) FROM (SELECT source, unnest(aliases) AS a FROM log_sources)
  WHERE a IS NOT NULL
)
SELECT p.source, p.host, count(*) AS n_lines FROM parsed p
WHERE p.host IS NOT NULL AND NOT contains(lower(p.host), 'localhost')
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.source = p.source AND k.name = lower(p.host))
GROUP BY p.source, p.host
"""
