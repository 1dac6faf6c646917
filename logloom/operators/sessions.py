"""Login-session statistics per machine and user.

A session start is a line with ``Starting Session`` and ``user``; its user is
the parsed ``user_name``.  Results keyed by user leave lines without a
readable user out.  Names compare exactly: ``Root`` and ``root`` differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.matching import name_occurrences, words_to_search
from logloom.operators.parse import PARSED_LINES_SQL, parse, unique_lines


def start_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Unique session-start lines with a readable user, with ``source, user_name`` and ``columns``."""
    cols = ["source", "user_name", "is_start"] + [
        c for c in columns if c not in ("source", "user_name", "is_start")]
    return (unique_lines(lines, *cols)
            .where(F.col("is_start") & F.col("user_name").isNotNull()))


def session_users(lines: DataFrame) -> DataFrame:
    """Distinct users who started a session, per machine."""
    return start_lines(lines).select("source", "user_name").distinct()


def sessions_per_user(lines: DataFrame) -> DataFrame:
    """Session-start lines per machine and user, ordered by machine then user.

    Counts lines, not distinct session numbers.
    """
    return (start_lines(lines)
            .groupBy("source", "user_name").agg(F.count("*").alias("n_sessions"))
            .orderBy("source", "user_name"))


def top_session_users(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most session starts per machine (ties by name)."""
    counts = start_lines(lines).groupBy("source", "user_name").agg(
        F.count("*").alias("n_sessions"))
    return top_k_per_group(counts, "source", [F.desc("n_sessions"), F.asc("user_name")], k,
                           ["source", "rank", "user_name", "n_sessions"])


def top_k_per_group(df: DataFrame, group: str | list[str], order: list, k: int,
                    columns: list[str]) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``.

    ``row_number`` with a filter on it is planned as a per-group limit that
    runs before the shuffle as well as after it, so each task sends at most
    ``k`` rows per group however large a group is.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select(*columns))


def sessions_per_user_daily(lines: DataFrame) -> DataFrame:
    """Session-start lines per machine, user and event day."""
    return (start_lines(lines, "event_ts")
            .where(F.col("event_ts").isNotNull())
            .groupBy("source", "user_name", F.to_date("event_ts").alias("day"))
            .agg(F.count("*").alias("n_sessions")))


def user_first_last_session(lines: DataFrame) -> DataFrame:
    """First and last session-start time and number of starts per machine and user."""
    return (start_lines(lines, "event_ts")
            .groupBy("source", "user_name")
            .agg(F.count("*").alias("n_sessions"),
                 F.min("event_ts").alias("first_ts"),
                 F.max("event_ts").alias("last_ts")))


def localhost_only_users(lines: DataFrame) -> DataFrame:
    """Users whose session starts on a machine were all written under a localhost name."""
    local = F.coalesce(P.is_localhost("host"), F.lit(False))
    return (start_lines(lines, "host")
            .groupBy("source", "user_name")
            .agg(F.count("*").alias("n_sessions"), F.bool_and(local).alias("all_local"))
            .where("all_local")
            .select("source", "user_name", "n_sessions"))


def user_case_collisions(lines: DataFrame) -> DataFrame:
    """User names on one machine that differ only in letter case, such as Root and root.

    Names are counted per exact spelling first, so the folding step sees
    one row per distinct spelling.
    """
    per_name = (start_lines(lines)
                .groupBy("source", "user_name").agg(F.count("*").alias("n")))
    return (per_name.withColumn("folded", P.fold_case("user_name"))
            .groupBy("source", "folded")
            .agg(F.sort_array(F.collect_list("user_name")).alias("user_names"),
                 F.sum("n").cast("bigint").alias("n_sessions"))
            .where(F.size("user_names") >= 2))


def unmatched_sessions(lines: DataFrame) -> DataFrame:
    """Sessions with a start line but no started notice, or the reverse, per machine.

    The session number is the run of digits right after the marker of the
    line's kind; a session is (machine, number, user).
    """
    base = (unique_lines(lines, "source", "line", "user_name", "is_start", "is_started")
            .where((F.col("is_start") | F.col("is_started")) & F.col("user_name").isNotNull()))
    start_no = F.regexp_extract("line", r"Starting Session ([0-9]+)", 1)
    started_no = F.regexp_extract("line", r"Started Session ([0-9]+)", 1)
    events = (base.select("source", "user_name",
                          F.when(F.col("is_start") & (start_no != ""), start_no)
                          .try_cast("bigint").alias("start_no"),
                          F.when(F.col("is_started") & (started_no != ""), started_no)
                          .try_cast("bigint").alias("started_no")))
    starts = events.where(F.col("start_no").isNotNull()).select(
        "source", "user_name", F.col("start_no").alias("session_no"),
        F.lit(True).alias("s"), F.lit(False).alias("d"))
    starteds = events.where(F.col("started_no").isNotNull()).select(
        "source", "user_name", F.col("started_no").alias("session_no"),
        F.lit(False).alias("s"), F.lit(True).alias("d"))
    return (starts.unionByName(starteds)
            .groupBy("source", "session_no", "user_name")
            .agg(F.bool_or("s").alias("has_start"), F.bool_or("d").alias("has_started"))
            .where(F.col("has_start") != F.col("has_started"))
            .select("source", "session_no",
                    "user_name", "has_start", "has_started"))


def substring_session_counts(lines: DataFrame) -> DataFrame:
    """Per machine and session user: start lines mentioning the name anywhere, and exact starts.

    ``n_substring`` counts lines with ``Starting Session`` whose text holds
    the name anywhere (so ``ops`` also counts ``opsbot`` lines and hosts that
    contain it); ``n_exact`` counts session starts of exactly that user.
    Most lines of a user differ only in time and session number.  Such lines
    are counted first, so that the names are searched in each text once.
    """
    starts = (parse(lines, ["line_id", "source", "line", "is_start", "user_name"])
              .where(F.col("line").contains(P.START_MARK))
              .select("line_id", "source", F.when(F.col("is_start"), F.col("user_name")).alias("user_name"),
                      F.col("line").alias("text")))
    names = (starts.where(F.col("user_name").isNotNull())
             .select("source", F.col("user_name").alias("name")).distinct().checkpoint())
    texts = (starts.withColumn("text", words_to_search("text", names)).distinct()
             .groupBy("source", "user_name", "text").agg(F.count("*").alias("n"))
             .withColumn("line_id", F.monotonically_increasing_id()).checkpoint())
    exact = (texts.where(F.col("user_name").isNotNull())
             .groupBy("source", "user_name").agg(F.sum("n").alias("n_exact")))
    found = (name_occurrences(texts.select("source", "line_id", "text"), names)
             .join(texts.select("source", "line_id", "n"), ["source", "line_id"])
             .groupBy("source", F.col("name").alias("user_name"))
             .agg(F.sum("n").alias("n_substring")))
    return (exact.join(found, ["source", "user_name"], "left")
            .select("source", "user_name",
                    F.coalesce("n_substring", F.lit(0)).cast("bigint").alias("n_substring"),
                    "n_exact"))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
_STARTS = """, starts AS (
  SELECT * FROM parsed WHERE is_start AND user_name IS NOT NULL
)"""

SESSION_USERS_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT DISTINCT source, user_name FROM starts
"""

SESSIONS_PER_USER_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT source, user_name, count(*) AS n_sessions FROM starts GROUP BY ALL ORDER BY 1, 2
"""

TOP_SESSION_USERS_SQL = PARSED_LINES_SQL + _STARTS + """
, c AS (SELECT source, user_name, count(*) AS n_sessions FROM starts GROUP BY ALL)
SELECT source, rank, user_name, n_sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n_sessions DESC, user_name) AS rank
  FROM c) WHERE rank <= 10
"""

SESSIONS_PER_USER_DAILY_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT source, user_name, CAST(event_ts AS DATE) AS day, count(*) AS n_sessions
FROM starts WHERE event_ts IS NOT NULL GROUP BY ALL
"""

USER_FIRST_LAST_SESSION_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT source, user_name, count(*) AS n_sessions, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts
FROM starts GROUP BY ALL
"""

LOCALHOST_ONLY_USERS_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT source, user_name, count(*) AS n_sessions FROM starts GROUP BY ALL
HAVING bool_and(coalesce(contains(host, 'localhost'), false))
"""

USER_CASE_COLLISIONS_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT source, lower(user_name) AS folded, list_sort(list(DISTINCT user_name)) AS user_names,
       count(*) AS n_sessions
FROM starts GROUP BY ALL HAVING count(DISTINCT user_name) >= 2
"""

UNMATCHED_SESSIONS_SQL = PARSED_LINES_SQL + """
, ev AS (
  SELECT source, user_name,
         CAST(nullif(regexp_extract(line, 'Starting Session ([0-9]+)', 1), '') AS BIGINT) AS no,
         true AS s, false AS d
  FROM parsed WHERE is_start AND user_name IS NOT NULL
  UNION ALL
  SELECT source, user_name,
         CAST(nullif(regexp_extract(line, 'Started Session ([0-9]+)', 1), '') AS BIGINT),
         false, true
  FROM parsed WHERE is_started AND user_name IS NOT NULL
)
SELECT source, no AS session_no, user_name, bool_or(s) AS has_start, bool_or(d) AS has_started
FROM ev WHERE no IS NOT NULL GROUP BY source, no, user_name
HAVING bool_or(s) <> bool_or(d)
"""

SUBSTRING_SESSION_COUNTS_SQL = PARSED_LINES_SQL + _STARTS + """
, names AS (SELECT source, user_name, count(*) AS n_exact FROM starts GROUP BY ALL)
SELECT n.source, n.user_name,
       (SELECT count(*) FROM parsed p WHERE p.source = n.source
          AND contains(p.line, 'Starting Session') AND contains(p.line, n.user_name))
         AS n_substring,
       n.n_exact
FROM names n
"""
