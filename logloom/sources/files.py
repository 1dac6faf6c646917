"""Raw log files: decode, decompress and split stored files into lines.

The ``log_files`` table holds each machine's files as bytes (``content``)
with ``source`` and ``path`` (``SOURCE/NAME``).  Reading rules:

* names starting with ``_`` or ``.`` (``_SUCCESS``, ``.part-*.crc``) are skipped;
* names ending ``.gz`` are gzip-decompressed first; a file that cannot be
  decompressed to its end yields no lines and is reported unreadable;
* content is split at LF, CRLF or a lone CR; a final terminator does not
  start another line; an empty file yields no lines; blank lines are kept;
* bytes that are not valid UTF-8 become U+FFFD, one per maximal invalid
  subsequence (Unicode's recommended substitution).

Spark splits and repairs the text.  Only decompression has no Spark built-in:
one small Python step unpacks the ``.gz`` files and hands their text back in
pieces of bounded size, cut between lines.  Plain files meet no Python.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECODED_SCHEMA = ("file_id BIGINT, source STRING, path STRING, modified_at TIMESTAMP_NTZ, "
                  "status STRING, reason STRING, line_no BIGINT, line STRING, repaired BOOLEAN")
PIECES_SCHEMA = ("file_id BIGINT, source STRING, path STRING, modified_at TIMESTAMP_NTZ, "
                 "status STRING, reason STRING, lines_before BIGINT, content BINARY")

READ, SKIPPED, UNREADABLE = "read", "skipped", "unreadable"
LINE_BREAK = r"\r\n|\r|\n"
PIECE_BYTES = 8 << 20


def cut_between_lines(data: bytes, size: int = PIECE_BYTES) -> Iterator[tuple[int, bytes]]:
    """``data`` in pieces of about ``size`` bytes, each with the number of lines before it; at least one piece."""
    line_break = re.compile(LINE_BREAK.encode())
    start = lines = 0
    while start < len(data) or not start:
        found = line_break.search(data, start + size)
        end = found.end() if found else len(data)
        piece = data[start:end]
        yield lines, piece
        if not piece:
            return
        lines += piece.count(b"\n") + piece.count(b"\r") - piece.count(b"\r\n")
        start = end


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i, packed in enumerate(batch["content"]):
            row = batch.iloc[[i]]
            try:
                data = gzip.decompress(packed or b"")
            except (EOFError, OSError, zlib.error) as err:
                yield row.assign(status=UNREADABLE, reason=f"gzip: {err}", lines_before=0, content=None)
                continue
            for lines, piece in cut_between_lines(data):
                yield row.assign(status=READ, reason=None, lines_before=lines, content=piece)


def decode_files(files: DataFrame) -> DataFrame:
    """One status row per file (``line_no`` NULL) plus one row per line of each readable file."""
    files = files.select("file_id", "source", "path", "modified_at", "content")
    name = F.substring_index("path", "/", -1)
    marker = name.startswith("_") | name.startswith(".")
    packed = ~marker & name.endswith(".gz")
    plain = files.where(~packed).select(
        "file_id", "source", "path", "modified_at", F.when(marker, SKIPPED).otherwise(READ).alias("status"),
        F.when(marker, "marker or hidden file").alias("reason"), F.lit(0).cast("bigint").alias("lines_before"),
        F.when(~marker, F.col("content")).alias("content"))
    pieces = plain.unionByName(files.where(packed).mapInPandas(_unpack, PIECES_SCHEMA))

    # text with invalid bytes is split with one character per byte, and each line put together again
    file = ["file_id", "source", "path", "modified_at", "status", "reason", "lines_before"]
    text = F.when(F.col("clean"), F.col("content").cast("string")).otherwise(F.decode("content", "ISO-8859-1"))
    split = (pieces.select(*file, "content", F.is_valid_utf8(F.col("content").cast("string")).alias("clean"))
             .select(*file, "clean", F.split(F.coalesce(text, F.lit("")), LINE_BREAK).alias("parts")))
    ended = F.size("parts") - (F.element_at("parts", -1) == "").cast("int")
    rows = split.select(*file, "clean", F.posexplode(F.concat(F.array(F.lit("")), F.slice("parts", F.lit(1), ended))))
    raw = F.encode("col", "ISO-8859-1").cast("string")
    is_line = F.col("pos") > 0
    return (rows.where(is_line | (F.col("lines_before") == 0))
            .select("file_id", "source", "path", "modified_at", "status", F.when(~is_line, F.col("reason")).alias("reason"),
                    F.when(is_line, F.col("lines_before") + F.col("pos")).alias("line_no"),
                    F.when(is_line, F.when(F.col("clean"), F.col("col")).otherwise(F.make_valid_utf8(raw))).alias("line"),
                    F.when(is_line, ~F.col("clean") & ~F.is_valid_utf8(raw)).alias("repaired")))


def file_lines(decoded: DataFrame) -> DataFrame:
    """``source, path, line_no, line`` of readable files."""
    return (decoded.where(F.col("line_no").isNotNull())
            .select("source", "path", "line_no", "line"))


def ingest_log_files(files: DataFrame) -> DataFrame:
    """The line table of all readable files: ``source, path, line_no, line``."""
    return file_lines(decode_files(files))


def read_logs(files: DataFrame) -> DataFrame:
    """All machines' files as one bag of ``source, line`` rows."""
    return ingest_log_files(files).select("source", "line")


def ingest_file_report(files: DataFrame) -> DataFrame:
    """Per file: read, skipped or unreadable, with its lines and lines that needed byte repair."""
    decoded = decode_files(files)
    is_read = F.col("status") == READ
    return (decoded.groupBy("file_id", "source", "path", "status")
            .agg(F.count("line_no").alias("n"),
                 F.count_if(F.coalesce("repaired", F.lit(False))).cast("bigint").alias("r"))
            .select("file_id", "source", "path", "status",
                    F.when(is_read, F.col("n")).alias("n_lines"),
                    F.when(is_read, F.col("r")).alias("n_repaired")))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Files that could not be read, with the reason."""
    return (decoded.where((F.col("status") == UNREADABLE) & F.col("line_no").isNull())
            .select("file_id", "source", "path", "modified_at", "reason"))


def store_ingested(files: DataFrame, path: str) -> tuple[str, str]:
    """Decode ``files`` once and store the line table and the quarantine list.

    The decoded rows (lines plus one status row per file) are written once,
    partitioned by source; the line table and the quarantine are views of
    that store, so files are decompressed a single time.
    """
    store = f"{path}/decoded"
    decode_files(files).hint("rebalance", "source").write.partitionBy("source").parquet(store)
    decoded = files.sparkSession.read.schema(DECODED_SCHEMA).parquet(store)
    quarantine(decoded).write.parquet(f"{path}/quarantine")
    return store, f"{path}/quarantine"
