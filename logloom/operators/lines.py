"""Selections of whole lines: session starts, session lines, the rest, keyword lines.

Each returns ``line_id, source, line`` with one row per distinct line, so
the selections of one table partition it exactly (a line holding both
session markers appears once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.parse import PARSED_LINES_SQL, unique_lines

LINE_COLUMNS = ["line_id", "source", "line"]


def lines_containing_all(lines: DataFrame, a: str = P.START_MARK,
                         b: str = P.USER_MARK) -> DataFrame:
    """Lines containing both ``a`` and ``b`` (case-sensitive, any order)."""
    line = F.col("line")
    return (unique_lines(lines, "source", "line")
            .where(line.contains(a) & line.contains(b))
            .select(*LINE_COLUMNS))


def session_start_lines(lines: DataFrame, a: str = P.START_MARK,
                        b: str = P.USER_MARK) -> DataFrame:
    """Session-start lines, whether or not a user name can be read from them."""
    return lines_containing_all(lines, a, b)


def session_lines(lines: DataFrame) -> DataFrame:
    """Session starts and started notices; a line with both markers appears once."""
    return (unique_lines(lines, "source", "line", "is_start", "is_started")
            .where(F.col("is_start") | F.col("is_started"))
            .select(*LINE_COLUMNS))


def non_session_lines(lines: DataFrame) -> DataFrame:
    """Every other line, repeated texts kept.

    A negated predicate on the same table, not a set difference: a text
    that also occurs as a session line elsewhere is still kept.
    """
    return (unique_lines(lines, "source", "line", "is_start", "is_started")
            .where(~(F.col("is_start") | F.col("is_started")))
            .select(*LINE_COLUMNS))


def keyword_lines(lines: DataFrame, keyword: str = P.ERROR_WORD) -> DataFrame:
    """Lines containing ``keyword`` as literal text, ASCII letter case ignored."""
    return (unique_lines(lines, "source", "line")
            .where(P.contains_ignoring_ascii_case("line", keyword))
            .select(*LINE_COLUMNS))


# Reference SQL (DuckDB dialect) of the selections, over the parsed lines of PARSED_LINES_SQL.
SESSION_START_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, source, line FROM parsed
WHERE contains(line, 'Starting Session') AND contains(line, 'user')
"""

SESSION_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, source, line FROM parsed WHERE is_start OR is_started
"""

NON_SESSION_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, source, line FROM parsed WHERE NOT (is_start OR is_started)
"""

ERROR_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, source, line FROM parsed WHERE regexp_matches(line, '(?i)error')
"""
