"""Column expressions that read the fields of a BSD syslog line.

A line looks like ``Mon dd HH:MM:SS host tag[pid]: message``.  The day may be
space-padded (``Dec  3``) or not (``Dec 3``); there is no year and no time
zone.  Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python on the executors.

Field rules:

* header: at the line start, a token of non-space characters, one or more
  spaces, a 1-2 digit day, a space, a token, a space, the host token, a space;
* host: the header's host token, else NULL;
* message: the line without its header, with characters U+0000-U+0020
  stripped at both ends (the whole line when there is no header);
* user_name: ``S`` of the leftmost `` user S.`` where ``S`` is the longest run
  of non-whitespace such that the dot is followed by whitespace or the end;
* is_start: contains ``Starting Session`` and ``user``; is_started: contains
  ``Started Session`` (both case-sensitive);
* is_error: contains ``error`` in any ASCII letter case, also inside words;
* event_ts: month, day and time of the header in the year of ``received_at``,
  one year earlier when the month lies after the arrival month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four header tokens (month, day, time, host) followed by a space.
HEADER_PATTERN = r"^([^ ]+) +([0-9]{1,2}) ([^ ]+) ([^ ]+) "
# ' user NAME.' with the dot followed by whitespace or the end of the line.
USER_PATTERN = r" user (\S+)\.(?:\s|\z)"
# Time-of-day token of the header.
TIME_PATTERN = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
# Characters stripped from both ends of a message: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# English month abbreviations as written in syslog headers, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

START_MARK = "Starting Session"
STARTED_MARK = "Started Session"
USER_MARK = "user"
ERROR_WORD = "error"
LOCALHOST = "localhost"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header(line: Column | str = "line") -> Column:
    """The header including its final space, or '' when the line has none."""
    return F.regexp_extract(_col(line), HEADER_PATTERN, 0)


def host(line: Column | str = "line") -> Column:
    return F.nullif(F.regexp_extract(_col(line), HEADER_PATTERN, 4), F.lit(""))


def message(line: Column | str = "line") -> Column:
    line = _col(line)
    rest = F.substring(line, F.length(header(line)) + 1, 1 << 30)
    return F.btrim(rest, F.lit(CONTROL_AND_SPACE))


def user_name(line: Column | str = "line") -> Column:
    line = _col(line)
    found = F.nullif(F.regexp_extract(line, USER_PATTERN, 1), F.lit(""))
    # the regex only runs on the few lines that can hold the marker
    return F.when(line.contains(" user "), found)


def is_start(line: Column | str = "line") -> Column:
    line = _col(line)
    return line.contains(START_MARK) & line.contains(USER_MARK)


def is_started(line: Column | str = "line") -> Column:
    return _col(line).contains(STARTED_MARK)


def is_session(line: Column | str = "line") -> Column:
    return is_start(line) | is_started(line)


def is_error(line: Column | str = "line") -> Column:
    # only ASCII letters lower-case to the ASCII letters of 'error'
    return F.lower(_col(line)).contains(ERROR_WORD)


def contains_ignoring_ascii_case(text: Column | str, keyword: str) -> Column:
    """``keyword`` as literal text anywhere in ``text``, ASCII case ignored."""
    quoted = "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.regexp(_col(text), F.lit("(?i)" + quoted))


def _month_numbers() -> Column:
    """Literal map from month abbreviation to month number."""
    return F.create_map(*[x for i, name in enumerate(MONTHS, start=1)
                          for x in (F.lit(name), F.lit(i))])


def header_stages(line: Column | str = "line") -> list[dict[str, Column]]:
    """Projections that read the header once: the header text, its tokens, the pieces.

    Each regex call decodes the whole line, so the header is matched once
    and its short text split into tokens; month number, day, time token,
    host and header length come from those.  Apply the stages as successive
    ``select``s: each stage uses the previous one's columns more than once,
    so the optimizer keeps them apart instead of repeating the regex.
    """
    line = _col(line)
    # split at single spaces, as a longer pattern would be compiled for every line;
    # several may follow the month, so the other tokens are taken from the end
    from_end = lambda n: F.get(F.col("_h_tokens"), F.size("_h_tokens") - n - 1)
    return [
        {"_h_text": F.regexp_extract(line, HEADER_PATTERN, 0)},
        {"_h_tokens": F.split(F.col("_h_text"), " "), "_h_len": F.length("_h_text")},
        {"_h_month": _month_numbers()[F.get(F.col("_h_tokens"), 0)],
         "_h_day": from_end(3).try_cast("int"),
         "_h_time": from_end(2),
         "_h_host": from_end(1),
         "_h_len": F.col("_h_len")},
    ]


def header_fields(line: Column | str = "line") -> dict[str, Column]:
    """The header pieces as self-contained expressions (for single-column use)."""
    line = _col(line)
    return {
        "_h_month": _month_numbers()[F.regexp_extract(line, HEADER_PATTERN, 1)],
        "_h_day": F.regexp_extract(line, HEADER_PATTERN, 2).try_cast("int"),
        "_h_time": F.regexp_extract(line, HEADER_PATTERN, 3),
        "_h_host": F.regexp_extract(line, HEADER_PATTERN, 4),
        "_h_len": F.length(F.regexp_extract(line, HEADER_PATTERN, 0)),
    }


def event_ts_from(month: Column, day: Column, time: Column, received_at: Column) -> Column:
    """Event time from header pieces; the year is the arrival year, one less when the
    month lies after the arrival month.  NULL for an invalid date or time.

    Validity is checked up front (the day against the month's length), and
    the time is added to midnight as whole seconds, which avoids the
    decimal arithmetic of building a timestamp from fractional seconds.
    """
    well_formed = time.rlike(TIME_PATTERN)
    hh = F.substring(time, 1, 2).try_cast("int")
    mi = F.substring(time, 4, 2).try_cast("int")
    ss = F.substring(time, 7, 2).try_cast("int")
    year = F.year(received_at) - (month > F.month(received_at)).cast("int")
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = (well_formed & (hh < 24) & (mi < 60) & (ss < 60)
             & (day >= 1) & (day <= month_days))
    midnight = F.make_date(year, month, day).cast("timestamp_ntz")
    return F.when(valid, F.timestamp_add("SECOND", hh * 3600 + mi * 60 + ss, midnight))


def event_ts(line: Column | str = "line",
             received_at: Column | str = "received_at") -> Column:
    """Event time from the header, its year taken from the arrival time."""
    h = header_fields(line)
    return event_ts_from(h["_h_month"], h["_h_day"], h["_h_time"], _col(received_at))


def process_tag(message_col: Column | str = "message") -> Column:
    """Leading part of a message before the first '[' or ':' (whole message if neither)."""
    return F.regexp_extract(_col(message_col), r"^([^\[:]*)", 1)


def mask_digits(text: Column | str) -> Column:
    """Replace every maximal run of ASCII digits by '#'."""
    return F.regexp_replace(_col(text), "[0-9]+", "#")


def mask_numbered_words(text: Column | str) -> Column:
    """Replace every maximal run of ASCII letters and digits that holds a digit by '#'."""
    # possessive and only tried where a run begins, so that long runs are read once
    return F.regexp_replace(_col(text), "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")


def is_localhost(host_col: Column | str = "host") -> Column:
    """Host names containing 'localhost' (case-sensitive), such as localhost.localdomain."""
    return _col(host_col).contains(LOCALHOST)


def hour_of(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour, still TIMESTAMP_NTZ (a wall-clock hour)."""
    # date_trunc would go through the session's time zone, where an hour can be missing
    return _col(ts) - F.make_dt_interval(mins=F.minute(_col(ts)), secs=F.date_part(F.lit("SECOND"), _col(ts)))


def fold_case(text: Column | str) -> Column:
    """Lower-case by the simple (one code point to one) Unicode mapping.

    Spark's ``lower`` applies the full mapping, which differs in two places:
    capital I with dot above becomes two code points, and a capital sigma at
    the end of a word becomes the final form.  Mapping those two letters
    first leaves nothing for the full mapping to do differently.
    """
    return F.lower(F.translate(_col(text), "İΣ", "iσ"))
