"""Raw-file decoding against a plain byte-by-byte reading of the same files."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from logloom.plans import jobs
from logloom.sources import files as raw_files
from tests.compare import assert_same_bag

SCHEMA = ("file_id BIGINT, source STRING, path STRING, modified_at TIMESTAMP_NTZ, "
          "size BIGINT, content BINARY")


def reference_lines(path: str, content: bytes):
    """Status and lines of one file, read one byte at a time."""
    name = path.split("/")[-1]
    if name[:1] in ("_", "."):
        return "skipped", None
    if name.endswith(".gz"):
        try:
            content = gzip.decompress(content)
        except Exception:
            return "unreadable", None
    lines, cur, i = [], bytearray(), 0
    while i < len(content):
        b = content[i]
        if b in (10, 13):
            lines.append(bytes(cur))
            cur = bytearray()
            if b == 13 and i + 1 < len(content) and content[i + 1] == 10:
                i += 1
        else:
            cur.append(b)
        i += 1
    if cur:
        lines.append(bytes(cur))
    return "read", lines


def _file(fid, path, content):
    ts = dt.datetime(2026, 12, 1, 0, 0, fid)
    return (fid, path.split("/")[0], path, ts, len(content), content)


@pytest.fixture(scope="module")
def odd_files(spark):
    # made-up file contents for the test: line ends, bad bytes, markers, broken gzip
    good = b"Dec  1 10:00:00 web01 app: ok\nDec  1 10:00:01 web01 app: ERROR x\n"
    rows = [
        _file(1, "web-01/part-00000", good),
        _file(2, "web-01/part-00001", b"a\r\nb\rc\n\nd"),
        _file(3, "web-01/part-00002.gz", gzip.compress(good + b"tail")),
        _file(4, "web-01/part-00003.gz", gzip.compress(good)[:-9]),
        _file(5, "web-01/_SUCCESS", b""),
        _file(6, "web-01/.part-00000.crc", b"\x00\xff\x10"),
        _file(7, "db-02/part-00000", b""),
        _file(8, "db-02/part-00001", b"bad \xff\xfe byte\nkept \xef\xbf\xbd mark\n\xe2\x82\n"),
        _file(9, "db-02/part-00002", b"\n\n"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_lines_match_byte_reading(odd_files):
    want = []
    for fid, src, path, _, _, content in odd_files.collect():
        status, lines = reference_lines(path, bytes(content))
        for no, raw in enumerate(lines or [], start=1):
            want.append((src, path, no, raw.decode("utf-8", "replace")))
    assert_same_bag(raw_files.ingest_log_files(odd_files), want)


def test_file_report(odd_files):
    got = {r["file_id"]: r for r in raw_files.ingest_file_report(odd_files).collect()}
    assert got[4]["status"] == "unreadable" and got[4]["n_lines"] is None
    assert got[5]["status"] == "skipped" and got[6]["status"] == "skipped"
    assert got[7]["status"] == "read" and got[7]["n_lines"] == 0
    assert got[2]["n_lines"] == 5
    assert got[9]["n_lines"] == 2
    # the line that already held U+FFFD needed no repair
    assert got[8]["n_lines"] == 3 and got[8]["n_repaired"] == 2
    assert got[3]["n_lines"] == 3


def test_replacement_is_one_per_invalid_subsequence(odd_files):
    lines = {r["line"] for r in raw_files.ingest_log_files(odd_files).collect()}
    assert "bad �� byte" in lines
    assert "�" in lines


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_files_match_byte_reading(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    files = spark.read.parquet(f"{base}/log_files.parquet")
    want = []
    for r in files.select("source", "path", "content").collect():
        status, lines = reference_lines(r["path"], bytes(r["content"]))
        for no, raw in enumerate(lines or [], start=1):
            want.append((r["source"], r["path"], no, raw.decode("utf-8", "replace")))
    assert_same_bag(jobs.ingest_log_files(spark, base), want)
    assert_same_bag(jobs.ingest_new_files(spark, base), want)
    assert_same_bag(jobs.read_logs(spark, base), [(s, line) for s, _, _, line in want])


def test_incremental_ingest_resumes_without_duplicates(spark, odd_files, tmp_path):
    from logloom.plans import incremental
    state = str(tmp_path / "state")
    first = odd_files.where("file_id <= 4")
    incremental.ingest_new_files(first, state)
    # a run that stopped after writing its lines but before its commit
    raw_files.decode_files(odd_files).write.partitionBy("source").parquet(
        f"{state}/lines/run_id=stopped")
    incremental.ingest_new_files(odd_files, state)
    incremental.ingest_new_files(odd_files, state)
    got = incremental.ingested_lines(spark, state)
    assert_same_bag(got, [tuple(r) for r in raw_files.ingest_log_files(odd_files).collect()])
    quarantined = [r["path"] for r in incremental.ingested_quarantine(spark, state).collect()]
    assert quarantined == ["web-01/part-00003.gz"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_file_report_matches_byte_reading(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    files = spark.read.parquet(f"{base}/log_files.parquet")
    want = []
    for r in files.select("file_id", "source", "path", "content").collect():
        status, lines = reference_lines(r["path"], bytes(r["content"]))
        if status != "read":
            want.append((r["file_id"], r["source"], r["path"], status, None, None))
            continue
        repaired = 0
        for raw in lines:
            try:
                raw.decode("utf-8")
            except UnicodeDecodeError:
                repaired += 1
        want.append((r["file_id"], r["source"], r["path"], status, len(lines), repaired))
    assert_same_bag(jobs.ingest_file_report(spark, base), want)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100])
def test_pieces_end_where_lines_end(size):
    data = b"a\r\nbc\r\rd\n\n\r\nlast"
    pieces = list(raw_files.cut_between_lines(data, size))
    assert b"".join(piece for _, piece in pieces) == data
    lines = [line for _, piece in pieces for line in reference_lines("x", piece)[1]]
    assert lines == reference_lines("x", data)[1]
    assert [before for before, _ in pieces] == [
        len(reference_lines("x", b"".join(p for _, p in pieces[:i]))[1]) for i in range(len(pieces))]
    assert list(raw_files.cut_between_lines(b"", size)) == [(0, b"")]


def test_plain_files_meet_no_python(odd_files):
    plan = raw_files.decode_files(odd_files)._jdf.queryExecution().executedPlan().toString()
    python = [line for line in plan.splitlines() if "Python" in line or "MapInPandas" in line]
    assert len(python) == 1
