"""Error statistics: most frequent error messages per machine and overall.

Messages are the line without its syslog header; they compare exactly, so
case, process ids and inner white space are kept.  Templates mask every run
of digits, so messages that differ only in ids, counters or sectors group
together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.parse import PARSED_LINES_SQL, parse, unique_lines
from logloom.operators.sessions import top_k_per_group

#: Words that are watched for in all lines.
WATCHED = ("error", "failed", "denied", "deferred", "broken pipe")


def error_messages(lines: DataFrame, keyword: str = "error") -> DataFrame:
    """Unique lines that mention ``keyword`` in any letter case, with ``source, message``."""
    return unique_lines(lines.where(P.contains_ignoring_ascii_case("line", keyword)), "source", "message")


def top_error_messages(lines: DataFrame, k: int = 5, keyword: str = "error") -> DataFrame:
    """The ``k`` most frequent messages with ``keyword`` per machine, ties by message."""
    counts = error_messages(lines, keyword).groupBy("source", "message").agg(F.count("*").alias("n"))
    return top_k_per_group(counts, "source", [F.desc("n"), F.asc("message")], k,
                           ["source", "rank", "message", "n"])


def top_error_messages_overall(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent error messages over all machines, with how many show each.

    Counts are taken per (message, machine) first, which is also the
    partial result the global ranking needs; the final top-k is a bounded
    ordered take.
    """
    per_source = error_messages(lines).groupBy("message", "source").agg(F.count("*").alias("n"))
    overall = per_source.groupBy("message").agg(
        F.sum("n").cast("bigint").alias("n"), F.count("*").alias("n_sources"))
    order = [F.desc("n"), F.asc("message")]
    ranked = overall.orderBy(*order).limit(k)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                         "message", "n", "n_sources")


def top_error_templates(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent error templates per machine (digit runs masked)."""
    per_message = (error_messages(lines)
                   .groupBy("source", "message").agg(F.count("*").alias("n")))
    per_template = (per_message.groupBy("source", P.mask_digits("message").alias("template"))
                    .agg(F.sum("n").cast("bigint").alias("n"),
                         F.count("*").alias("n_messages")))
    return top_k_per_group(per_template, "source", [F.desc("n"), F.asc("template")], k,
                           ["source", "rank", "template", "n", "n_messages"])


def keyword_top_messages(lines: DataFrame, keywords: Sequence[str] = WATCHED, k: int = 5) -> DataFrame:
    """The ``k`` most frequent messages among each machine's lines with each keyword.

    A line counts for every keyword it contains as literal text, ASCII letter
    case ignored.  ``n_lines`` counts all of the machine's lines with the keyword.
    """
    hits = F.array_compact(F.array(*[
        F.when(P.contains_ignoring_ascii_case("line", word), F.lit(word)) for word in dict.fromkeys(keywords)]))
    counted = (parse(lines, ["line_id", "source", "line", "message"])
               .select("line_id", "source", "message", hits.alias("hits")).where(F.size("hits") > 0).distinct()
               .select("source", "message", F.explode("hits").alias("keyword"))
               .groupBy("source", "keyword", "message").agg(F.count("*").alias("n")))
    totals = counted.groupBy("source", "keyword").agg(F.sum("n").alias("n_lines"))
    order = Window.partitionBy("source", "keyword").orderBy(F.desc("n"), "message")
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(totals, ["source", "keyword"])
            .select("source", "keyword", F.col("rank").cast("bigint").alias("rank"), "message", "n", "n_lines"))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
TOP_ERROR_MESSAGES_SQL = PARSED_LINES_SQL + """
, c AS (SELECT source, message, count(*) AS n FROM parsed WHERE is_error GROUP BY ALL)
SELECT source, rank, message, n FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, message) AS rank FROM c
) WHERE rank <= 5
"""

TOP_ERROR_MESSAGES_OVERALL_SQL = PARSED_LINES_SQL + """
, c AS (SELECT message, count(*) AS n, count(DISTINCT source) AS n_sources
        FROM parsed WHERE is_error GROUP BY ALL)
SELECT rank, message, n, n_sources FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, message) AS rank FROM c
) WHERE rank <= 10
"""

TOP_ERROR_TEMPLATES_SQL = PARSED_LINES_SQL + """
, c AS (SELECT source, regexp_replace(message, '[0-9]+', '#', 'g') AS template,
               count(*) AS n, count(DISTINCT message) AS n_messages
        FROM parsed WHERE is_error GROUP BY ALL)
SELECT source, rank, template, n, n_messages FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, template) AS rank FROM c
) WHERE rank <= 5
"""

KEYWORD_TOP_MESSAGES_SQL = PARSED_LINES_SQL + """
, hits AS (
  SELECT source, keyword, message, count(*) AS n
  FROM parsed JOIN (SELECT unnest(['error', 'failed', 'denied', 'deferred', 'broken pipe']) AS keyword)
    ON contains(lower(line), keyword) GROUP BY ALL)
SELECT source, keyword, row_number() OVER (PARTITION BY source, keyword ORDER BY n DESC, message) AS rank,
       message, n, sum(n) OVER (PARTITION BY source, keyword)::BIGINT AS n_lines
FROM hits QUALIFY rank <= 5
"""
