"""Comparisons across machines: shared users, single-machine users, host names.

A *source* is the machine a line came from; a *host* is the name written in
the line's header, which may differ (``localhost``, an FQDN, a failover
name).  Every comparison starts from the distinct (source, user) or
(source, user, host) sets of session-start lines, which are small next to
the lines themselves, and keys the cross-machine step by user with partial
aggregation, so a user such as ``root`` on every machine costs one row per
task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.parse import PARSED_LINES_SQL, unique_lines
from logloom.operators.sessions import start_lines


def _source_users(lines: DataFrame) -> DataFrame:
    return start_lines(lines).select("source", "user_name").distinct()


def _not_local(host_col: str = "host"):
    return F.col(host_col).isNotNull() & ~P.is_localhost(host_col)


def user_source_counts(lines: DataFrame) -> DataFrame:
    """Per user: number of machines with a session start, and one of them."""
    return (_source_users(lines).groupBy("user_name")
            .agg(F.count("*").alias("n_sources"), F.min("source").alias("source")))


def users_on_all_sources(lines: DataFrame) -> DataFrame:
    """Users who started a session on every machine that has any line.

    Machines without session lines still count, so one such machine makes
    the result empty.
    """
    n_all = lines.select(F.count_distinct("source")).scalar()
    return (user_source_counts(lines)
            .where(F.col("n_sources") == n_all)
            .select("user_name"))


def shared_users(lines: DataFrame) -> DataFrame:
    """Users with session starts on two or more machines, with the number of machines."""
    return (user_source_counts(lines).where(F.col("n_sources") >= 2)
            .select("user_name", "n_sources"))


def session_hosts(lines: DataFrame) -> DataFrame:
    """Host names of each machine's session-start lines, without localhost names."""
    return (unique_lines(lines, "source", "host", "is_start")
            .where(F.col("is_start") & _not_local())
            .select("source", "host").distinct())


def user_host_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (machine, user, host) of session-start lines, without localhost names."""
    return (start_lines(lines, "host").where(_not_local())
            .select("source", "user_name", "host").distinct())


def users_on_one_source(lines: DataFrame) -> DataFrame:
    """Users with session starts on exactly one machine, with each non-localhost host they wrote.

    A localhost line still makes a user shared, and a user whose start lines
    all carry localhost names gives no row.  Written as a semi join with the
    single-machine users, never as a product of users and hosts.  Both sides
    come from one distinct (source, user, host) set, so the lines are
    scanned and shuffled once.
    """
    triples = start_lines(lines, "host").select("source", "user_name", "host").distinct()
    single = (triples.groupBy("user_name")
              .agg(F.count_distinct("source").alias("n_sources"))
              .where(F.col("n_sources") == 1).select("user_name"))
    return (triples.where(_not_local()).join(single, "user_name", "left_semi")
            .select("user_name", "host", "source"))


def host_user_counts(lines: DataFrame) -> DataFrame:
    """Per host name written in start lines: machines, distinct users and starts."""
    base = (unique_lines(lines, "source", "host", "user_name", "is_start")
            .where(F.col("is_start") & F.col("host").isNotNull()))
    return (base.groupBy("host")
            .agg(F.count_distinct("source").alias("n_sources"),
                 F.count_distinct("user_name").alias("n_users"),
                 F.count("*").alias("n_starts")))


def user_reach(lines: DataFrame) -> DataFrame:
    """Per user: machines and host names with session starts, and the number of starts."""
    return (start_lines(lines, "host").groupBy("user_name")
            .agg(F.count_distinct("source").alias("n_sources"),
                 F.count_distinct("host").alias("n_hosts"),
                 F.count("*").alias("n_sessions")))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
_STARTS = """, starts AS (
  SELECT * FROM parsed WHERE is_start AND user_name IS NOT NULL
)"""

USERS_ON_ALL_SOURCES_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT user_name FROM starts GROUP BY user_name
HAVING count(DISTINCT source) = (SELECT count(DISTINCT source) FROM log_lines)
"""

SHARED_USERS_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT user_name, count(DISTINCT source) AS n_sources FROM starts GROUP BY user_name
HAVING count(DISTINCT source) >= 2
"""

USERS_ON_ONE_SOURCE_SQL = PARSED_LINES_SQL + _STARTS + """
, single AS (SELECT user_name FROM starts GROUP BY user_name HAVING count(DISTINCT source) = 1)
SELECT DISTINCT user_name, host, source FROM starts
WHERE user_name IN (SELECT user_name FROM single)
  AND host IS NOT NULL AND NOT contains(host, 'localhost')
"""

SESSION_HOSTS_SQL = PARSED_LINES_SQL + """
SELECT DISTINCT source, host FROM parsed
WHERE is_start AND host IS NOT NULL AND NOT contains(host, 'localhost')
"""

USER_HOST_PAIRS_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT DISTINCT source, user_name, host FROM starts
WHERE host IS NOT NULL AND NOT contains(host, 'localhost')
"""

HOST_USER_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT host, count(DISTINCT source) AS n_sources, count(DISTINCT user_name) AS n_users,
       count(*) AS n_starts
FROM parsed WHERE is_start AND host IS NOT NULL GROUP BY host
"""

USER_REACH_SQL = PARSED_LINES_SQL + _STARTS + """
SELECT user_name, count(DISTINCT source) AS n_sources, count(DISTINCT host) AS n_hosts,
       count(*) AS n_sessions
FROM starts GROUP BY user_name
"""
