"""What machines log now and did not log before, or the other way round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.parse import PARSED_LINES_SQL, parse, unique_lines


def message_changes(lines: DataFrame, days: int = 7) -> DataFrame:
    """Kinds of message of the last ``days`` days beside those of as many days before.

    A kind is a message whose words with digits are masked.  ``ratio``
    compares the kind's shares of all lines of each period; it is null for a
    new kind and 0 for one that is gone.  ``first_line_id`` is the kind's first
    line in the later period.  Lines without an event time do not count.
    """
    latest = parse(lines, ["event_ts"]).agg(F.max("event_ts")).scalar()
    age = F.timestamp_diff("SECOND", F.col("event_ts"), latest)
    length = days * 86400
    dated = (unique_lines(lines, "source", "message", "event_ts")
             .where(F.col("event_ts").isNotNull() & (age < 2 * length))
             .select("line_id", "source", "event_ts", P.mask_numbered_words("message").alias("kind"),
                     (age < length).alias("later")))
    # one row per kind and machine first, so that neither is counted in one task
    per_source = (dated.groupBy("kind", "source")
                  .agg(F.count_if(~F.col("later")).alias("before"), F.count_if("later").alias("after"),
                       F.min(F.when(F.col("later"), F.struct("event_ts", "line_id"))).alias("first")))
    kinds = (per_source.groupBy("kind")
             .agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"),
                  F.count_if(F.col("before") > 0).alias("sources_before"),
                  F.count_if(F.col("after") > 0).alias("sources_after"),
                  F.min("first").alias("first")))
    totals = kinds.agg(F.sum("n_before").alias("_before"), F.sum("n_after").alias("_after"))
    ratio = (F.col("n_after") / F.col("_after")) / (F.col("n_before") / F.col("_before"))
    return (kinds.join(F.broadcast(totals))
            .select("kind", "n_before", "n_after", "sources_before", "sources_after",
                    F.when(F.col("n_before") > 0, ratio).alias("ratio"), F.col("first.line_id").alias("first_line_id")))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
MESSAGE_CHANGES_SQL = PARSED_LINES_SQL + """
, dated AS (
  SELECT line_id, source, event_ts, regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS kind,
         event_ts > (SELECT max(event_ts) FROM parsed) - INTERVAL 7 DAY AS later
  FROM parsed WHERE event_ts > (SELECT max(event_ts) FROM parsed) - INTERVAL 14 DAY)
SELECT kind, count(*) FILTER (NOT later) AS n_before, count(*) FILTER (later) AS n_after,
       count(DISTINCT source) FILTER (NOT later), count(DISTINCT source) FILTER (later),
       (n_after / (SELECT count(*) FROM dated WHERE later))
         / (nullif(n_before, 0) / (SELECT count(*) FROM dated WHERE NOT later)),
       first(line_id ORDER BY event_ts, line_id) FILTER (later)
FROM dated GROUP BY kind
"""
