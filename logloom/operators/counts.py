"""Per-machine counters: lines, errors, session starts of one user, hourly and daily rollups.

All counters aggregate with partial (map-side) aggregation, so a machine
holding a third of all lines costs one small row per task in the shuffle.
Counts over "every registered machine" add the registry with a union and a
second tiny aggregation instead of a join, so machines without any line
report 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.parse import PARSED_LINES_SQL, parse, unique_lines


def _with_registered(counts: DataFrame, sources: DataFrame | None,
                     count_cols: list[str]) -> DataFrame:
    """Add registered machines missing from ``counts`` with zero counts."""
    if sources is None:
        return counts
    zeros = sources.select("source", *[F.lit(0).cast("bigint").alias(c) for c in count_cols])
    return (counts.unionByName(zeros)
            .groupBy("source")
            .agg(*[F.max(c).alias(c) for c in count_cols]))


def line_counts(lines: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Lines per machine; blank, malformed and repeated-text lines all count."""
    counts = (unique_lines(lines, "source")
              .groupBy("source").agg(F.count("*").alias("n_lines")))
    return _with_registered(counts, sources, ["n_lines"])


def user_session_count(lines: DataFrame, name: str, exact: bool = False,
                       sources: DataFrame | None = None) -> DataFrame:
    """Session-start lines per machine that mention ``name``.

    By default ``name`` may occur anywhere in the line, so a name also
    counts the lines of longer names that contain it and lines where it is
    only part of the host.  With ``exact`` the parsed user must equal it.
    """
    if exact:
        hit = F.col("is_start") & (F.col("user_name") == F.lit(name))
        fields = parse(lines, ["line_id", "source", "is_start", "user_name"])
    else:
        hit = F.col("line").contains(P.START_MARK) & F.col("line").contains(name)
        fields = lines
    # matched before the copies are dropped, so that no text is shuffled
    base = fields.select("line_id", "source", hit.alias("hit")).distinct()
    counts = base.groupBy("source").agg(F.count_if("hit").cast("bigint").alias("n_sessions"))
    return _with_registered(counts, sources, ["n_sessions"])


def error_counts(lines: DataFrame, sources: DataFrame | None = None,
                 keyword: str = "error") -> DataFrame:
    """Lines per machine that mention ``keyword`` in any letter case; 0 when none."""
    hit = P.contains_ignoring_ascii_case("line", keyword)
    counts = (lines.select("line_id", "source", hit.alias("hit")).distinct()
              .groupBy("source")
              .agg(F.count_if("hit").cast("bigint").alias("n_errors")))
    return _with_registered(counts, sources, ["n_errors"])


def error_ratio_per_source(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Share of error lines of every machine, with its site and role."""
    counts = (unique_lines(lines, "source", "is_error")
              .groupBy("source")
              .agg(F.count("*").alias("n_lines"),
                   F.count_if("is_error").cast("bigint").alias("n_errors")))
    counts = _with_registered(counts, sources, ["n_lines", "n_errors"])
    registry = sources.select("source", "site", "role")
    return (counts.join(registry, "source", "left")
            .select("source", "site", "role", "n_lines", "n_errors",
                    F.when(F.col("n_lines") > 0,
                           F.col("n_errors") / F.col("n_lines")).alias("error_ratio")))


def error_counts_hourly(lines: DataFrame) -> DataFrame:
    """Lines and error lines per machine and hour of event time."""
    return (unique_lines(lines, "source", "event_ts", "is_error")
            .where(F.col("event_ts").isNotNull())
            .groupBy("source", P.hour_of("event_ts").alias("hour"))
            .agg(F.count("*").alias("n_lines"),
                 F.count_if("is_error").cast("bigint").alias("n_errors")))


def daily_source_activity(lines: DataFrame) -> DataFrame:
    """Per machine and event day: lines, session starts, distinct start users, errors."""
    base = (unique_lines(lines, "source", "event_ts", "is_start", "user_name", "is_error")
            .where(F.col("event_ts").isNotNull())
            .withColumn("day", F.to_date("event_ts")))
    return daily_activity_from(base)


def daily_activity_from(base: DataFrame) -> DataFrame:
    """Daily summary from unique lines carrying ``source, day, is_start, user_name, is_error``."""
    start_user = F.when(F.col("is_start"), F.col("user_name"))
    return (base.groupBy("source", "day")
            .agg(F.count("*").alias("n_lines"),
                 F.count_if("is_start").cast("bigint").alias("n_starts"),
                 F.count_distinct(start_user).alias("n_users"),
                 F.count_if("is_error").cast("bigint").alias("n_errors")))


def process_tag_counts(lines: DataFrame) -> DataFrame:
    """Lines and error lines per process tag (``sshd``, ``kernel``, ...), pids removed."""
    return (parse(lines, ["line_id", "source", "host", "message", "is_error"])
            .where(F.col("host").isNotNull())
            .select("line_id", "source", P.process_tag("message").alias("tag"), "is_error").distinct()
            .groupBy("source", "tag")
            .agg(F.count("*").alias("n_lines"),
                 F.count_if("is_error").cast("bigint").alias("n_errors")))


def site_rollup(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Lines, errors, session starts, users and machines per data centre.

    Unregistered machines and machines without a site form one group with
    site NULL.  Per-machine partial results are computed first, so the
    join with the registry sees one row per machine.
    """
    base = unique_lines(lines, "source", "is_error", "is_start", "user_name")
    per_source = (base.groupBy("source")
                  .agg(F.count("*").alias("n_lines"),
                       F.count_if("is_error").cast("bigint").alias("n_errors"),
                       F.count_if("is_start").cast("bigint").alias("n_starts")))
    registry = sources.select("source", "site")
    all_sources = (per_source.select("source").unionByName(registry.select("source"))
                   .distinct().join(registry, "source", "left"))
    totals = (all_sources.join(per_source, "source", "left")
              .groupBy("site")
              .agg(F.count("*").alias("n_sources"),
                   F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                   F.coalesce(F.sum("n_errors"), F.lit(0)).cast("bigint").alias("n_errors"),
                   F.coalesce(F.sum("n_starts"), F.lit(0)).cast("bigint").alias("n_starts")))
    users = (base.where(F.col("is_start") & F.col("user_name").isNotNull())
             .select("source", "user_name").distinct()
             .join(registry, "source", "left")
             .groupBy("site").agg(F.count_distinct("user_name").alias("n_users")))
    return (totals.join(users, totals["site"].eqNullSafe(users["site"]), "left")
            .select(totals["site"], "n_sources", "n_lines", "n_errors", "n_starts",
                    F.coalesce(users["n_users"], F.lit(0)).cast("bigint").alias("n_users")))


# Reference SQL (DuckDB dialect) of the counters, each over the parsed
# lines of PARSED_LINES_SQL; views log_lines and log_sources.
_ALL_SOURCES = """, all_sources AS (
  SELECT source FROM parsed UNION SELECT source FROM log_sources
)"""

LINE_COUNTS_SQL = PARSED_LINES_SQL + _ALL_SOURCES + """
SELECT a.source, coalesce(c.n, 0) AS n_lines
FROM all_sources a LEFT JOIN (SELECT source, count(*) AS n FROM parsed GROUP BY source) c
USING (source)
"""

USER_SESSION_COUNT_SQL = PARSED_LINES_SQL + _ALL_SOURCES + """
SELECT a.source, coalesce(c.n, 0) AS n_sessions
FROM all_sources a LEFT JOIN (
  SELECT source, count(*) AS n FROM parsed
  WHERE contains(line, 'Starting Session') AND contains(line, 'deploy') GROUP BY source
) c USING (source)
"""

ERROR_COUNTS_SQL = PARSED_LINES_SQL + _ALL_SOURCES + """
SELECT a.source, coalesce(c.n, 0) AS n_errors
FROM all_sources a LEFT JOIN (
  SELECT source, count(*) AS n FROM parsed WHERE is_error GROUP BY source
) c USING (source)
"""

ERROR_RATIO_PER_SOURCE_SQL = PARSED_LINES_SQL + _ALL_SOURCES + """
, c AS (SELECT source, count(*) AS n_lines, count(*) FILTER (WHERE is_error) AS n_errors
        FROM parsed GROUP BY source)
SELECT a.source, s.site, s.role, coalesce(c.n_lines, 0) AS n_lines,
       coalesce(c.n_errors, 0) AS n_errors,
       CASE WHEN c.n_lines > 0 THEN c.n_errors / c.n_lines END AS error_ratio
FROM all_sources a LEFT JOIN c USING (source) LEFT JOIN log_sources s USING (source)
"""

ERROR_COUNTS_HOURLY_SQL = PARSED_LINES_SQL + """
SELECT source, date_trunc('hour', event_ts) AS hour, count(*) AS n_lines,
       count(*) FILTER (WHERE is_error) AS n_errors
FROM parsed WHERE event_ts IS NOT NULL GROUP BY ALL
"""

DAILY_SOURCE_ACTIVITY_SQL = PARSED_LINES_SQL + """
SELECT source, CAST(event_ts AS DATE) AS day, count(*) AS n_lines,
       count(*) FILTER (WHERE is_start) AS n_starts,
       count(DISTINCT CASE WHEN is_start THEN user_name END) AS n_users,
       count(*) FILTER (WHERE is_error) AS n_errors
FROM parsed WHERE event_ts IS NOT NULL GROUP BY ALL
"""

PROCESS_TAG_COUNTS_SQL = PARSED_LINES_SQL + r"""
SELECT source, regexp_extract(message, '^([^\[:]*)', 1) AS tag, count(*) AS n_lines,
       count(*) FILTER (WHERE is_error) AS n_errors
FROM parsed WHERE host IS NOT NULL GROUP BY ALL
"""

SITE_ROLLUP_SQL = PARSED_LINES_SQL + _ALL_SOURCES + """
, sited AS (SELECT a.source, s.site FROM all_sources a LEFT JOIN log_sources s USING (source))
SELECT t.site, count(DISTINCT t.source) AS n_sources, count(p.line_id) AS n_lines,
       count(*) FILTER (WHERE p.is_error) AS n_errors,
       count(*) FILTER (WHERE p.is_start) AS n_starts,
       count(DISTINCT CASE WHEN p.is_start THEN p.user_name END) AS n_users
FROM sited t LEFT JOIN parsed p USING (source) GROUP BY t.site
"""
