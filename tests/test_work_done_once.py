"""Plans of heavy analyses: the log is read and parsed once, and whole texts are not held in memory or sent around."""

from __future__ import annotations

import datetime as dt

import pytest

from logloom.operators import access, anonymize, incidents, matching, parse, sessions, timelines
from logloom.sources import tables
from logloom.streaming import core


@pytest.fixture
def plan(capsys):
    def explained(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return explained


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return tables.log_lines(spark, f"{data_root}/sf0.001")


def test_copies_are_dropped_after_lines_are_dealt_by_id(lines, plan):
    shown = plan(parse.dedupe_lines(lines))
    assert shown.rindex("HashAggregate") < shown.index("Exchange")


def test_precursors_store_what_they_counted(lines, plan):
    assert "FileScan" not in plan(incidents.burst_precursors(lines))


def test_sudo_commands_and_sessions_are_stored(spark, data_root, lines, plan):
    assert "FileScan" not in plan(access.sudo_audit(lines, tables.logind_lines(spark, f"{data_root}/sf0.001")))


def test_lines_without_a_session_number_are_not_parsed(lines, plan):
    shown = plan(timelines.numbered_lines(lines, timelines.START_NUMBER))
    assert shown.upper().rindex("RLIKE") > shown.rindex("Generate")  # what comes first is printed last


def test_words_of_lines_are_not_shuffled_to_meet_names(spark, plan):
    texts = spark.createDataFrame([("a", 1, "for ann, not anna")], "source STRING, line_id BIGINT, text STRING")
    names = spark.createDataFrame([("a", "ann"), ("b", "not")], "source STRING, name STRING")
    for search, found in ((matching.whole_token_occurrences, [("a", 1, "ann")]), (matching.name_occurrences, [("a", 1, "ann")])):
        hits = search(texts, names)
        shown = plan(hits)
        assert "BroadcastHashJoin" in shown and "SortMergeJoin" not in shown
        assert shown.count("Exchange hashpartitioning") == 1
        assert [tuple(r) for r in hits.collect()] == found


def test_stored_stream_keys_are_not_counted(spark):
    core.use_rocksdb_state(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"


def test_a_name_written_twice_in_a_line_counts_once(spark):
    rows = spark.sql("""SELECT 1L AS line_id, 'a' AS source, TIMESTAMP_NTZ'2026-01-02 00:00:00' AS received_at,
                        'Jan  1 00:00:00 ann ann systemd: Starting Session 1 of user ann.' AS line""")
    assert [tuple(r) for r in sessions.substring_session_counts(rows).collect()] == [("a", "ann", 1, 1)]


def test_headers_are_split_without_a_pattern_to_compile(spark, plan):
    # made up for this test: several spaces after the month, and a line without a header
    rows = spark.sql("""SELECT id AS line_id, 'a' AS source, line, TIMESTAMP_NTZ'2026-03-02 00:00:00' AS received_at
                        FROM VALUES (1L, 'Jan    7 01:02:03 h1 x: y  z'), (2L, 'no header') AS t(id, line)""")
    parsed = parse.parse(rows, ["host", "message", "event_ts"])
    assert " +, -1)" not in plan(parsed)
    assert [(r.host, r.message, str(r.event_ts)) for r in parsed.collect()] == [
        ("h1", "x: y  z", "2026-01-07 01:02:03"), (None, "no header", "None")]


def test_names_are_searched_once_in_lines_that_differ_in_time_and_number(spark, monkeypatch):
    # made up for this test; copies, a name inside another, one with a digit inside and a start without a user
    rows = spark.sql("""SELECT id % 90 AS line_id, 'a' AS source, TIMESTAMP_NTZ'2026-01-02 00:00:00' AS received_at,
                        concat('Jan  1 00:00:', 10 + id % 45, ' ops1 systemd: Starting Session ', id % 90,
                               CASE id % 3 WHEN 0 THEN ' of user ops.' WHEN 1 THEN ' of user x1-ops.' ELSE ' of ops' END) AS line
                        FROM range(180)""")
    searched = []
    monkeypatch.setattr(sessions, "name_occurrences", lambda texts, names: (
        searched.append(texts.count()), matching.name_occurrences(texts, names))[1])
    found = sessions.substring_session_counts(rows)
    assert sorted(map(tuple, found.collect())) == [("a", "ops", 90, 30), ("a", "x1-ops", 30, 30)]
    assert searched == [3]


def test_names_that_begin_with_a_digit_or_sign_are_found(spark):
    rows = spark.sql("""SELECT id AS line_id, 'a' AS source, TIMESTAMP_NTZ'2026-01-02 00:00:00' AS received_at,
                        concat('Jan  1 00:00:00 h systemd: Starting Session 7', id, ' of user ', u, '.') AS line
                        FROM VALUES (1L, '71'), (2L, ']^'), (3L, '\\\\-') AS t(id, u)""")
    assert {tuple(r)[1:] for r in sessions.substring_session_counts(rows).collect()} == {
        ("71", 1, 1), ("]^", 1, 1), ("\\-", 1, 1)}


def test_lines_with_kept_pseudonyms_are_read_from_a_table(lines, plan, tmp_path):
    done = anonymize.anonymize_logs_stable(lines, f"{tmp_path}/dictionary", f"{tmp_path}/out")
    assert "Aggregate" not in plan(done)
    assert done.count() == lines.select("line_id").distinct().count()


def test_errors_during_sessions_are_found_with_one_read_for_each_kind_of_line(spark):
    # made up for this test: copies, a session number used again, two users with one number, and no machine
    start = "systemd: Starting Session"
    lines = [(1, "a", f"Jan  1 00:00:10 h {start} 7 of user ann."), (1, "a", f"Jan  1 00:00:10 h {start} 7 of user ann."),
             (2, "a", f"Jan  1 00:00:10 h {start} 7 of user bob."), (3, "a", "Jan  1 00:00:15 h app: error"),
             (4, "a", "Jan  1 00:00:20 h app: error"), (5, "a", f"Jan  1 00:00:20 h {start} 7 of user ann."),
             (6, None, f"Jan  1 00:00:10 h {start} 7 of user eve."), (7, "a", f"Jan  1 00:00:40 h {start} 8 of user cat.")]
    closes = [(1, "a", "Jan  1 00:00:19 h systemd-logind: Removed session 7."),
              (2, "a", "Jan  1 00:00:20 h systemd-logind: Removed session 7."),
              (3, None, "Jan  1 00:00:20 h systemd-logind: Removed session 7.")]
    read = {"lines": spark.sparkContext.accumulator(0), "closes": spark.sparkContext.accumulator(0)}

    def table(name, rows):
        count = read[name]

        def counted(row):
            count.add(1)
            return (*row, dt.datetime(2026, 1, 2))

        return spark.createDataFrame(spark.sparkContext.parallelize(rows).map(counted),
                                     "line_id LONG, source STRING, line STRING, received_at TIMESTAMP_NTZ")

    at = lambda second: second and dt.datetime(2026, 1, 1, 0, 0, second)
    found = timelines.session_durations(table("lines", lines), table("closes", closes)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a", 7, "ann", at(10), at(19), 9), ("a", 7, "bob", at(10), at(19), 9), ("a", 7, "ann", at(20), at(20), 0),
         (None, 7, "eve", at(10), None, None), ("a", 8, "cat", at(40), None, None)], key=str)
    assert (read["lines"].value, read["closes"].value) == (len(lines), len(closes))

    found = timelines.user_error_exposure(table("lines", lines), table("closes", closes)).collect()
    assert sorted(map(tuple, found)) == [("a", "ann", 9, 1, 0.5), ("a", "bob", 9, 1, 0.5)]
    assert (read["lines"].value, read["closes"].value) == (3 * len(lines), 2 * len(closes))
