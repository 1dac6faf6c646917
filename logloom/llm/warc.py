"""Write web pages to WARC archives and read archives back record by record.

An archive is a sequence of gzip members, one per record.  A page whose
payload equals that of an earlier page is stored as a revisit record, which
has the HTTP header but not the payload.  Archives are files in a folder that
all executors share; a table of the archives written, stored by Spark, leaves
out what a lost or repeated task attempt may have written besides.

The reader inflates a member in small steps, follows the lengths that its
headers give, and checks the payload's digest on the way, so that memory does
not grow with a record's length unless payloads are asked for.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.bounded import broadcast_if_small
from logloom.session import fresh_dir, shared_dir

#: Payloads under this length are always stored in full.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
STEP = 1 << 16
#: Digests that are checked, as archives name them.
DIGESTS = {"md5", "sha1", "sha256", "sha512"}

ARCHIVES = "path string, n_records long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, intact boolean, payload binary")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: the last is set where an equal payload is stored.

    Of pages with equal payloads the smallest page_id is stored.  Rows that
    repeat that page_id, and rows without one, are stored too.
    """
    shared_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    long = rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    stored = (long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Repeats go first: after the join, nothing then keeps Spark from splitting a payload that many pages share.
    revisits = long.distinct().join(stored, "digest").where("page_id <> refers_to").checkpoint()
    return rows.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")


def _header(*fields: tuple[str, object]) -> bytes:
    return b"".join(f"{k}: {v}\r\n".encode() for k, v in fields if v is not None) + b"\r\n"


def record_bytes(page_id: str | None, url: str | None, payload: bytes, digest: str,
                 refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member."""
    head = b"HTTP/1.1 200 OK\r\n" + _header(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload)))
    block = head if refers_to is not None else head + payload
    uri = None if url is None else "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    warc = b"WARC/1.1\r\n" + _header(
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else
         "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block)))
    return gzip.compress(warc + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(marked: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the rows of ``mark_revisits`` under ``folder``; ``path, n_records`` per archive.

    Each task writes archives of its own and starts a new one after
    ``archive_bytes``.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        done, out, path, n = [], None, "", 0
        for frame in frames:
            for page_id, url, html, digest, ref in zip(*[frame[c] for c in ("page_id", "url", "html", "digest", "refers_to")]):
                if out is None:
                    path, n = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(record_bytes(page_id, url, html.encode(), digest, ref, date))
                n += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((path, n))
                    out = None
        if out is not None:
            out.close()
            done.append((path, n))
        yield pd.DataFrame(done, columns=["path", "n_records"])

    # Ids go as text: beside nulls, pandas would round large numbers.
    columns = marked.select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string"))
    columns.mapInPandas(write, ARCHIVES).write.parquet(f"{folder}/archives.parquet")
    return marked.sparkSession.read.schema(ARCHIVES).parquet(f"{folder}/archives.parquet")


class _Members:
    """The plain bytes of one gzip member after another, a step at a time."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.raw, self.plain = stream, b"", b""

    def next_member(self) -> bool:
        """Skip what is left of this member; false at the end of the archive."""
        while self.plain or self._inflate():
            self.plain = b""
        self.raw = self.raw or self.stream.read(STEP)
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        return bool(self.raw)

    def _inflate(self) -> bool:
        if not hasattr(self, "inflater") or self.inflater.eof:
            return False
        self.raw = self.raw or self.stream.read(STEP)
        if not self.raw:
            raise EOFError("the archive ends inside a record")
        self.plain += self.inflater.decompress(self.raw, STEP)
        self.raw = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        return True

    def header(self) -> dict[str, str]:
        """Fields up to an empty line, by lower-case name; the first line under ''."""
        while b"\r\n\r\n" not in self.plain:
            if not self._inflate():
                raise EOFError("a record ends inside its header")
        head, _, self.plain = self.plain.partition(b"\r\n\r\n")
        first, *lines = head.decode("utf-8", "replace").split("\r\n")
        pairs = (line.partition(":") for line in lines)
        self.header_bytes = len(head) + 4
        return {"": first} | {k.strip().lower(): v.strip() for k, _, v in pairs}

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in steps."""
        while length:
            if not self.plain and not self._inflate():
                raise EOFError("a record is shorter than its header says")
            part, self.plain = self.plain[:length], self.plain[length:]
            length -= len(part)
            yield part


def _page(urn: str | None) -> int | None:
    """The page_id in a record's id; none in ids that other writers give."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _matches(seen: hashlib._Hash, digest: str) -> bool:
    """Whether a digest field, in hex or base32, has the value of ``seen``."""
    value = digest.rpartition(":")[2].rstrip("=")
    return value.lower() == seen.hexdigest() or value.upper() == base64.b32encode(seen.digest()).decode().rstrip("=")


def read_records(stream: BinaryIO, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one archive in order, of every type, as tuples of the RECORDS columns.

    The payload is what follows the HTTP header, or all of a record without
    one.  ``intact`` is false where a payload does not match its digest; a
    record need not have one.  A record that cannot be followed to its end
    gives a last row with ``record_type`` 'damaged', and the rest of the
    archive is not read.
    """
    members = _Members(stream)
    try:
        while members.next_member():
            warc, http = members.header(), {}
            kind, size, digest = warc["warc-type"], int(warc["content-length"]), warc.get("warc-payload-digest")
            if size and warc.get("content-type", "").lower().startswith("application/http"):
                http = members.header()
                size -= members.header_bytes
                if size < 0:
                    raise ValueError("an HTTP header is longer than its record")
            intact, payload = True, None
            if kind == "revisit":
                length = http.get("content-length", "")
                size = int(length) if length.isdecimal() else None
            else:
                name = (digest or "").partition(":")[0].lower().replace("-", "")
                seen, parts = hashlib.new(name) if name in DIGESTS else None, []
                for part in members.take(size):
                    if seen:
                        seen.update(part)
                    if with_payload:
                        parts.append(part)
                intact = seen is None or _matches(seen, digest)
                payload = b"".join(parts) if with_payload else None
            yield (_page(warc.get("warc-record-id")), warc.get("warc-target-uri"), kind, size,
                   digest and digest.removeprefix("sha256:"), _page(warc.get("warc-refers-to")), intact, payload)
    except (EOFError, KeyError, ValueError, zlib.error):
        yield (None, None, "damaged", None, None, None, False, None)


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True,
                  batch_bytes: int = 32 << 20) -> DataFrame:
    """All records of the archives listed in ``path``, with the columns of RECORDS."""
    columns = [c.split() for c in RECORDS.split(",")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        # With its type given from the start, a number beside a null is not rounded.
        return pd.DataFrame({name: pd.Series([row[i] for row in rows], dtype="Int64" if kind == "long" else object)
                             for i, (name, kind) in enumerate(columns)})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for paths in frames:
            for path in paths["path"]:
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for row in read_records(stream, with_payload):
                        rows.append(row)
                        held += 500 + len(row[-1] or b"")
                        if held >= batch_bytes:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    spread = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(spread).mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every page in the shared folder and list the records read back.

    A null html is an empty payload.  Returns ``page_id, payload_bytes,
    payload_digest, record_type, refers_to, url, intact``.
    """
    folder = fresh_dir(pages.sparkSession, "warc")
    archives = write_archives(mark_revisits(pages), folder)
    return read_archives(archives, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")
