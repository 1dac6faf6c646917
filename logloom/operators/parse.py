"""Parse delivered lines into the typed line table every analysis reads.

The delivered table holds redelivered copies: rows with the same ``line_id``
are identical in every column.  Analyses count each ``line_id`` once.

Dropping copies needs one shuffle on the line.  :func:`unique_lines` keeps
that shuffle narrow: it parses first (a map-side step), projects only the
fields the analysis needs, and then drops copies with a hash aggregation,
which also removes copies inside each input partition before the shuffle.
Because copies are equal in every column, ``distinct`` over the projected
fields is the same as keeping one row per ``line_id``.

For repeated analyses, :func:`store_parsed` writes the parsed table once,
partitioned by ``source``; its rows are already unique per ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P

PARSED_COLUMNS = ["line_id", "source", "line", "host", "user_name", "message",
                  "is_start", "is_started", "is_error", "event_ts", "received_at"]


def _materialize(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` through a one-row generator.

    The optimizer inlines projected expressions into every filter pushed
    below them; a filter cannot pass the generator that produces the
    columns it uses, so it sees the finished fields instead of a copy of
    the header regex per reference.
    """
    row = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))


HEADER_FIELDS = {"host", "message", "event_ts"}


def parse(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add the parsed fields to delivered lines; copies are kept.

    The header is read once per line (see ``header_stages``) and only when
    one of ``fields`` (all by default) needs it; host, message and event
    time are derived from its pieces.
    """
    wanted = list(PARSED_COLUMNS) if fields is None else list(fields)
    staged = lines
    keep = list(lines.columns)
    header = HEADER_FIELDS & set(wanted)
    if header:
        for stage in P.header_stages("line"):
            staged = _materialize(staged, keep, stage)
            keep = [c for c in keep if c not in stage]
    line = F.col("line")
    derived = {
        "user_name": lambda: P.user_name(line),
        "is_start": lambda: P.is_start(line),
        "is_started": lambda: P.is_started(line),
        "is_error": lambda: P.is_error(line),
        "host": lambda: F.nullif(F.col("_h_host"), F.lit("")),
        "message": lambda: F.btrim(F.substring(line, F.col("_h_len") + 1, 1 << 30),
                                   F.lit(P.CONTROL_AND_SPACE)),
        "event_ts": lambda: P.event_ts_from(F.col("_h_month"), F.col("_h_day"),
                                            F.col("_h_time"), F.col("received_at")),
    }
    if fields is None:
        cols = [derived[c]().alias(c) if c in derived else F.col(c) for c in PARSED_COLUMNS]
        extra = [c for c in lines.columns if c not in PARSED_COLUMNS]
        return staged.select(*cols, *extra)
    return staged.select(*[derived[c]().alias(c) if c in derived else F.col(c)
                           for c in wanted])


def unique_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per ``line_id`` with ``line_id`` and the named parsed fields.

    Filters applied to the result on these fields are pushed below the
    de-duplication by the optimizer, so only matching lines are shuffled.
    """
    return parse(lines, _with_id(columns)).distinct()


def unique_long_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """As :func:`unique_lines`, for whole texts or very many rows: memory stays small."""
    return once_by_id(parse(lines, _with_id(columns)))


def _with_id(columns: tuple[str, ...]) -> list[str]:
    return ["line_id"] + [c for c in columns if c != "line_id"]


def once_by_id(rows: DataFrame) -> DataFrame:
    """``rows`` without copies, which share their ``line_id``.

    Rows are dealt by id before copies are dropped.  Dropping them in each
    input split first would hold the whole split in memory and save little,
    as few lines are delivered twice.  The number of partitions is fixed, so
    that small ones are not merged into some that need much memory.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "line_id").distinct()


def parse_logs(lines: DataFrame) -> DataFrame:
    """The parsed line table: one row per distinct ``line_id``."""
    raw = lines.select("line_id", "source", "line", "received_at").distinct()  # before parsing doubles the text
    return parse(raw, PARSED_COLUMNS)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines without redelivered copies, all columns kept."""
    return once_by_id(lines.select("line_id", "source", "path", "line", "received_at"))


def store_by_source(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a line table as Parquet partitioned by ``source``; return the stored table.

    The rebalance hint clusters rows by source so each task writes few
    files, while adaptive execution splits a large machine's rows over many
    tasks and merges small ones.
    """
    df.hint("rebalance", "source").write.mode(mode).partitionBy("source").parquet(path)
    # with its schema: a machine named 001 would be read as the number 1 otherwise
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


# Reference SQL (DuckDB dialect) of the parsed line table, over a view named
# log_lines; it states the field rules independently of the Spark expressions.
PARSED_LINES_SQL = r"""
WITH unique_lines AS (
  SELECT DISTINCT line_id, source, line, received_at FROM log_lines
), headed AS (
  SELECT *,
    regexp_extract(line, '^([^ ]+) +([0-9]{1,2}) ([^ ]+) ([^ ]+) ', 0) AS hdr,
    regexp_extract(line, '^([^ ]+) +([0-9]{1,2}) ([^ ]+) ([^ ]+) ', 1) AS h_mon,
    regexp_extract(line, '^([^ ]+) +([0-9]{1,2}) ([^ ]+) ([^ ]+) ', 2) AS h_day,
    regexp_extract(line, '^([^ ]+) +([0-9]{1,2}) ([^ ]+) ([^ ]+) ', 3) AS h_time,
    regexp_extract(line, '^([^ ]+) +([0-9]{1,2}) ([^ ]+) ([^ ]+) ', 4) AS h_host
  FROM unique_lines
), timed AS (
  SELECT *,
    list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                  h_mon) AS h_month,
    regexp_matches(h_time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') AS time_ok
  FROM headed
), parsed AS (
  SELECT line_id, source, line,
    nullif(h_host, '') AS host,
    nullif(regexp_extract(line, ' user (\S+)\.(?:\s|$)', 1), '') AS user_name,
    regexp_replace(substr(line, length(hdr) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      AS message,
    contains(line, 'Starting Session') AND contains(line, 'user') AS is_start,
    contains(line, 'Started Session') AS is_started,
    contains(lower(line), 'error') AS is_error,
    CASE WHEN h_month IS NOT NULL AND time_ok AND received_at IS NOT NULL
          AND CAST(substr(h_time, 1, 2) AS INT) < 24
          AND CAST(substr(h_time, 4, 2) AS INT) < 60
          AND CAST(substr(h_time, 7, 2) AS INT) < 60
         THEN TRY(make_timestamp(
                year(received_at) - CASE WHEN h_month > month(received_at) THEN 1 ELSE 0 END,
                h_month, CAST(h_day AS INT), CAST(substr(h_time, 1, 2) AS INT),
                CAST(substr(h_time, 4, 2) AS INT), CAST(substr(h_time, 7, 2) AS DOUBLE)))
    END AS event_ts,
    received_at
  FROM timed
)
"""

PARSE_LOGS_SQL = PARSED_LINES_SQL + """
SELECT line_id, source, line, host, user_name, message, is_start, is_started, is_error,
       event_ts, received_at FROM parsed
"""

DEDUPE_LOG_LINES_SQL = """
SELECT DISTINCT line_id, source, path, line, received_at FROM log_lines
"""
