"""Remove text that repeats an earlier stretch of 100 bytes or more.

All suffixes of all texts are sorted by their first 100 bytes only, from the
most significant digit on.  Suffixes that are alone in their group drop out
after each pass; the groups left after 100 bytes are the repeated windows,
and all but the earliest window of a group are removed.

The first digit is chosen by content, so that neighbouring windows share it:
of the 69 runs of 32 bytes inside a window, the one with the least hash, its
*anchor*.  Equal windows have equal anchors, and a text has one anchor for
about 35 windows.  The second digit is the whole stretch of windows with one
anchor.  If an anchor has only one such stretch, all its windows are settled.
Only where stretches differ are single windows sorted byte by byte.

Each task first settles what repeats within its own texts and passes on one
copy, so a passage that a third of all texts share costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.word_sets import mixed, powers
from logloom.session import shared_dir

LENGTH, ANCHOR = 100, 32
WINDOW = LENGTH - ANCHOR + 1
#: A text is read in pieces of this length, which overlap by a window.
PIECE = 1 << 24
#: Stretches that a task sorts at once, and stretches of one anchor from which on windows are dealt singly.
SORTED, CROWDED = 2_000_000, 1000
#: Bytes of window lists that may be broadcast.
BROADCAST_BYTES = 64 << 20

STRETCH = np.dtype([("anchor", "u8"), ("content", "u8"), ("doc", "i8"), ("start", "u4"), ("n", "u1")])
#: Windows ``start .. start + n - 1`` of a document: to remove, or, with an anchor, to sort.
RUNS = "doc_id long, start long, n long, anchor long, crowded boolean"
_BYTE = np.random.default_rng(100).integers(1, 1 << 63, 256, dtype=np.uint64)


class Hasher:
    """Hashes of any stretch of a text in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` bytes."""
        n = len(self.sums) - length
        return self.of(slice(0, n), slice(length, length + n))


def stretches(doc: int, text: bytes) -> Iterator[np.ndarray]:
    """The text's windows as STRETCH rows, one for each run of windows with the same anchor."""
    for offset in range(0, max(1, len(text) - LENGTH + 1), PIECE - LENGTH + 1):
        data = np.frombuffer(text, np.uint8)[offset:offset + PIECE]
        if len(data) < LENGTH:
            continue
        hashes = Hasher(data)
        runs = hashes.every(ANCHOR)
        place = np.uint64(PIECE - 1)
        least, width = (runs & ~place) | np.arange(len(runs), dtype=np.uint64), 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        end = np.r_[start[1:], len(least)]
        out = np.empty(len(start), STRETCH)
        out["anchor"], out["content"] = runs[least[start] & place], hashes.of(start, end + LENGTH - 1)
        out["doc"], out["start"], out["n"] = doc, start + offset, end - start
        yield out


def settle(rows: np.ndarray, by: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows; return the earliest of each group of equals, and the others."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], *(rows[b] for b in reversed(by))))]
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for b in by:
        new[1:] |= rows[b][1:] != rows[b][:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (rows["doc"] != rows["doc"][first]) | (rows["start"] != rows["start"][first])
    return rows[new], rows[later]


def _batch(rows: np.ndarray, anchor: np.ndarray | None = None, crowded: np.ndarray | None = None) -> pa.RecordBatch:
    n = len(rows)
    return pa.RecordBatch.from_arrays([
        pa.array(rows["doc"]), pa.array(rows["start"].astype(np.int64)), pa.array(rows["n"].astype(np.int64)),
        pa.nulls(n, pa.int64()) if anchor is None else pa.array(anchor.view(np.int64)),
        pa.nulls(n, pa.bool_()) if crowded is None else pa.array(crowded),
    ], ["doc_id", "start", "n", "anchor", "crowded"])


def _deal(key: np.ndarray, buckets: int) -> list[np.ndarray]:
    """The rows of each bucket.  Anchors are least values, so only a new hash spreads them evenly."""
    bucket = mixed(key) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets, dtype=np.uint64)))


def _joined(rows: np.ndarray) -> np.ndarray:
    """Runs of windows that follow each other in a document made one; ``n`` grows beyond a byte."""
    rows = np.sort(rows[["doc", "start", "n"]].astype([("doc", "i8"), ("start", "i8"), ("n", "i8")]), order=["doc", "start"])
    end = rows["start"] + rows["n"]
    new = np.r_[True, (rows["doc"][1:] != rows["doc"][:-1]) | (rows["start"][1:] > end[:-1])][:len(rows)]
    out = rows[new]
    out["n"] = np.maximum.reduceat(end, np.flatnonzero(new)) - out["start"] if len(rows) else 0
    return out


def _find_stretches(texts: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``bucket`` with packed STRETCH rows, or with windows already known to repeat."""
    def packed(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first, later = settle(np.concatenate(parts), ("anchor", "content"))
        blobs = [first[rows].tobytes() for rows in _deal(first["anchor"], buckets)]
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(range(buckets), pa.int32()), "packed": pa.array(blobs, pa.binary())})
        repeats = _joined(later)
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array(np.arange(len(repeats), dtype=np.int32) % buckets),
            "packed": pa.array([r.tobytes() for r in repeats], pa.binary())})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for part in stretches(doc, text.as_py()):
                    parts.append(part)
                    held += len(part)
                if held >= SORTED:
                    yield from packed(parts)
                    parts, held = [], 0
        if parts:
            yield from packed(parts)

    return texts.mapInArrow(find, "bucket int, packed binary")


def _settle_stretches(found: DataFrame, buckets: int) -> DataFrame:
    """RUNS: windows to remove, and those whose anchor stands in differing stretches."""
    run = np.dtype([("doc", "i8"), ("start", "i8"), ("n", "i8")])

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known = [np.empty(0, STRETCH)], [np.empty(0, run)]
        for batch in batches:
            for blob in batch["packed"]:
                blob = blob.as_py()
                if len(blob) == run.itemsize:
                    known.append(np.frombuffer(blob, run))
                else:
                    parts.append(np.frombuffer(blob, STRETCH))
        yield _batch(np.concatenate(known))
        first, later = settle(np.concatenate(parts), ("anchor", "content"))
        yield _batch(later)
        if len(first):
            _, which, count = np.unique(first["anchor"], return_inverse=True, return_counts=True)
            open_ = count[which] > 1
            yield _batch(first[open_], first["anchor"][open_], count[which][open_] > CROWDED)

    return found.repartition(buckets, "bucket").mapInArrow(settled, RUNS)


def sort_windows(key: np.ndarray, at: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort of windows, given as positions in ``content``, within groups of equal ``key``.

    Each pass sorts by the next 8 bytes and drops windows left alone.
    Returns the indices of windows that have an equal and their groups.
    """
    words = np.lib.stride_tricks.sliding_window_view(content, 8)
    left, group = np.arange(len(at)), key
    for depth in [None, *range(0, LENGTH - 8, 8), LENGTH - 8]:
        digit = np.zeros(len(left), np.uint64) if depth is None else (
            np.ascontiguousarray(words[at[left] + depth]).view(np.uint64).ravel())
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])][:len(left)]
        number = np.cumsum(new) - 1
        keep = np.bincount(number)[number] > 1 if len(left) else new
        left, group = left[keep], number[keep]
    return left, group


def _compare_windows(texts: DataFrame, open_: DataFrame, buckets: int) -> DataFrame:
    """RUNS to remove among the windows that ``open_`` lists per document."""
    item = np.dtype([("key", "u8"), ("doc", "i8"), ("start", "u4"), ("n", "u1")])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, contents, single = [], [], []
            for doc, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
                text, values = text.as_py(), runs.values
                start, n, anchor, crowded = (values.field(f).to_numpy(zero_copy_only=False) for f in range(4))
                inside = start + n + LENGTH - 1 <= len(text)
                hashes = Hasher(np.frombuffer(text, np.uint8)).every(LENGTH) if crowded.any() else None
                for s, k, a, many in zip(start[inside].tolist(), n[inside].tolist(), anchor[inside], crowded[inside]):
                    if many:
                        rows = np.empty(k, item)
                        rows["key"], rows["doc"], rows["start"], rows["n"] = hashes[s:s + k], doc, np.arange(s, s + k), 1
                        single.append((rows, [text[i:i + LENGTH] for i in range(s, s + k)]))
                    else:
                        items.append((a.view(np.uint64), doc, s, k))
                        contents.append(text[s:s + k + LENGTH - 1])
            rows = np.array(items, item)
            if single:
                windows = np.concatenate([r for r, _ in single])
                texts_ = np.array([t for _, ts in single for t in ts], dtype=f"V{LENGTH}")
                order = np.lexsort((windows["start"], windows["doc"], windows["key"]))
                first, later = settle(windows, ("key",))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(np.arange(1, dtype=np.int32)), "items": [_joined(later).tobytes()],
                    "content": pa.array([None], pa.binary())})
                new = np.r_[True, windows["key"][order][1:] != windows["key"][order][:-1]]
                rows = np.concatenate([rows, first])
                contents += [t.tobytes() for t in texts_[order[new]]]
            dealt = _deal(rows["key"], buckets)
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(range(buckets), pa.int32()),
                "items": pa.array([rows[part].tobytes() for part in dealt], pa.binary()),
                "content": pa.array([b"".join(contents[i] for i in part) for part in dealt], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, contents = [np.empty(0, item)], []
        for batch in batches:
            for rows, content in zip(batch["items"], batch["content"]):
                if content.as_py() is None:
                    yield _batch(np.frombuffer(rows.as_py(), [("doc", "i8"), ("start", "i8"), ("n", "i8")]))
                else:
                    items.append(np.frombuffer(rows.as_py(), item))
                    contents.append(content.as_py())
        rows = np.concatenate(items)
        if not len(rows):
            return
        n = rows["n"].astype(np.int64)
        begins = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
        of, step = np.repeat(np.arange(len(rows)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        left, group = sort_windows(rows["key"][of], begins[of] + step, np.frombuffer(b"".join(contents), np.uint8))
        equal = np.empty(len(left), [("group", "i8"), ("doc", "i8"), ("start", "i8"), ("n", "i8")])
        equal["group"], equal["doc"], equal["n"] = group, rows["doc"][of[left]], 1
        equal["start"] = rows["start"][of[left]] + step[left]
        yield _batch(_joined(settle(equal, ("group",))[1]))

    return (_with_runs(texts, open_, ["start", "n", "anchor", "crowded"], "inner")
            .mapInArrow(fetch, "bucket int, items binary, content binary")
            .repartition(buckets, "bucket").mapInArrow(compare, RUNS))


def _with_runs(texts: DataFrame, runs: DataFrame, fields: list[str], how: str) -> DataFrame:
    """``texts`` with each document's ``runs``, broadcast if they are few enough."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("runs")).checkpoint()
    size = listed.agg(F.sum(F.size("runs") * 8 * len(fields) + 32)).first()[0] or 0
    return texts.join(F.broadcast(listed) if size <= BROADCAST_BYTES else listed, "doc_id", how)


def find_repeats(docs: DataFrame) -> DataFrame:
    """RUNS of windows to remove: those equal to one with a smaller doc_id, or earlier in the text."""
    shared_dir(docs.sparkSession)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (docs.where("doc_id IS NOT NULL AND octet_length(text) >= " + str(LENGTH))
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")))
    runs = _settle_stretches(_find_stretches(texts, buckets), buckets).checkpoint()
    more = _compare_windows(texts, runs.where("anchor IS NOT NULL"), buckets)
    return runs.where("anchor IS NULL").unionByName(more)


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every row of ``docs`` without its repeated stretches.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked
    for, the bytes left as ``kept``.  A null text is empty.  Rows without a
    doc_id are left as they are and repeat nothing.  Equal rows are one
    document; if rows with one doc_id differ in text, each loses what any of
    them repeats.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
                text, kept, at, removed, spans = text.as_py(), [], 0, 0, 0
                if runs.is_valid:
                    start = runs.values.field(0).to_numpy()
                    order = np.argsort(start)
                    end = np.minimum(start + runs.values.field(1).to_numpy() + LENGTH - 1, len(text))[order]
                    last = -1
                    for s, e in zip(start[order].tolist(), end.tolist()):
                        if e <= at and last >= 0 or s >= len(text):
                            continue
                        if s > last:
                            spans += 1
                            kept.append(text[at:s])
                        removed += e - max(s, at)
                        at = last = e
                whole = b"".join([*kept, text[at:]])
                rows.append((doc, len(text), removed, spans, hashlib.sha256(whole).hexdigest(), whole if with_text else None))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names) if rows else (
                pa.RecordBatch.from_arrays([pa.array([], k) for k in kinds], names))

    out = _with_runs(texts, find_repeats(docs), ["start", "n"], "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out if with_text else out.drop("kept")
