"""The Spark parser agrees with a plain-Python statement of the field rules on generated lines."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logloom.operators.parse import parse

HEADER = re.compile(r"^([^ ]+) +([0-9]{1,2}) ([^ ]+) ([^ ]+) ")
WS = " \t\n\x0b\f\r"
USER = re.compile(r" user ([^" + WS + r"]+)\.(?:[" + WS + r"]|\Z)")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
STRIP = "".join(chr(c) for c in range(0x21))
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(line: str, received: dt.datetime | None) -> dict:
    m = HEADER.match(line)
    u = USER.search(line) if " user " in line else None
    event = None
    if m and received is not None and m.group(1) in MONTHS:
        month = MONTHS.index(m.group(1)) + 1
        t = re.fullmatch(r"([0-9]{2}):([0-9]{2}):([0-9]{2})", m.group(3))
        if t and int(t.group(1)) < 24 and int(t.group(2)) < 60 and int(t.group(3)) < 60:
            year = received.year - (1 if month > received.month else 0)
            try:
                event = dt.datetime(year, month, int(m.group(2)), int(t.group(1)),
                                    int(t.group(2)), int(t.group(3)))
            except ValueError:
                event = None
    return {
        "host": m.group(4) if m else None,
        "user_name": u.group(1) if u else None,
        "message": line[len(m.group(0)) if m else 0:].strip(STRIP),
        "is_start": "Starting Session" in line and "user" in line,
        "is_started": "Started Session" in line,
        "is_error": "error" in line.translate(ASCII_LOWER),
        "event_ts": event,
    }


# made-up syslog pieces, well formed and not
months = st.sampled_from(MONTHS + ["DEC", "Foo", "", "Feb"])
days = st.sampled_from(["1", "01", "3", "29", "30", "31", "00", "123", "x"])
times = st.sampled_from(["10:00:00", "23:59:59", "24:00:00", "9:00:00", "23:59:60", "ab:cd:ef"])
hosts = st.sampled_from(["alpha", "localhost", "web01.corp.example", "x\ty", "ÉCOLE"])
bodies = st.sampled_from([
    "systemd: Starting Session 7 of user ann.", "systemd[1]: Started Session 7 of user ann.",
    "systemd: Starting Session 8 of user john.doe.", "sshd[1]: Accepted for root",
    "app: ERROR queue full", "fsck: 0 errors found", "web: TypeError in handler",
    "systemd: Starting Session 9 of user cut", " user a.b. c", "user z. ", " user q.\t",
    "app: error detail", "\tat java.Foo(Foo.java:1)\r", "", "   ", "\x00\x1b x \x7f",
])
free = st.lists(st.sampled_from(list("ab .:[]\u00c9e\t\r ") + [" user ", "rror", "\u2028"]),
                max_size=12).map("".join)


@st.composite
def line_and_arrival(draw):
    if draw(st.booleans()):
        line = (draw(months) + " " * draw(st.integers(1, 2)) + draw(days) + " " + draw(times)
                + " " + draw(hosts) + " " + draw(bodies) + draw(free))
    else:
        line = draw(free) + draw(bodies) + draw(free)
    received = draw(st.sampled_from([
        None, dt.datetime(2027, 1, 5, 12, 0, 0), dt.datetime(2028, 3, 1, 0, 0, 1),
        dt.datetime(2026, 12, 31, 23, 59, 59), dt.datetime(2029, 2, 28, 8, 0, 0)]))
    return line, received


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_and_arrival(), min_size=1, max_size=40))
def test_parser_matches_plain_rules(spark, rows):
    df = spark.createDataFrame(
        [(i, "m", "/var/log/syslog", line, rec) for i, (line, rec) in enumerate(rows)],
        "line_id BIGINT, source STRING, path STRING, line STRING, received_at TIMESTAMP_NTZ")
    got = {r["line_id"]: r.asDict() for r in parse(df).collect()}
    for i, (line, rec) in enumerate(rows):
        want = expected(line, rec)
        have = {k: got[i][k] for k in want}
        assert have == want, (line, rec)
