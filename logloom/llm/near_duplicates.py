"""Link near-duplicate documents and keep one of each group.

Documents are compared as sets of word shingles.  A set's signature has
32 values of 16 bits; sets with a similarity of 0.8 or more differ in at most
15 of them (but for about 3 in 10,000 at exactly 0.8).  The signature is cut
into 8 chunks of 4 values: two signatures that differ in at most 15 places
differ in at most one place within some chunk, so an index on each chunk with
each one value left out holds every such pair in a common bucket.

Pairs are never listed.  Documents that agree are first gathered into
clusters through their signatures, each bucket giving at most a spanning
forest; then the full sets of a cluster meet, and links are confirmed from
one document to those not reached yet.  Equal sets count once throughout.
Buckets and clusters beyond a fixed size are cut into blocks, and every two
blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.bounded import broadcast_if_small
from logloom.llm.components import connected_components
from logloom.llm.word_sets import SHINGLE, SIGNATURE, shingle_set, signature
from logloom.session import shared_dir

MIN_PERCENT = 80
#: Words in a shingle where near duplicates are dropped: as many as in the search for benchmark items.
DROP_SHINGLE = 5
CHUNK = 4
RADIUS = 2 * SIGNATURE // CHUNK - 1
#: Documents in a block of a bucket, and shingles in a block of a cluster.
BUCKET_BLOCK, CLUSTER_BLOCK = 4096, 2_000_000
#: Buckets up to this size are compared all at once.
SMALL = 16


def index_keys(sign: np.ndarray) -> np.ndarray:
    """One key for each chunk of each signature with each of its values left out."""
    parts = sign.reshape(len(sign), -1, CHUNK).astype(np.int64)
    keys = []
    for out in range(CHUNK):
        a, b, c = (parts[:, :, i] for i in range(CHUNK) if i != out)
        place = np.arange(parts.shape[1]) * CHUNK + out
        keys.append((place << 48) | (a << 32) | (b << 16) | c)
    return np.concatenate(keys, axis=1)


def sketch(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, sign``; the two numbers identify the set."""
    # Only texts go to Python: beside nulls, pandas would round large ids.
    @F.pandas_udf("n_shingles long, set_a long, set_b long, sign binary")
    def measure(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, width) for t in texts]
        return pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            "set_a": [s.sum(dtype=np.uint64).astype(np.int64) for s in sets],
            "set_b": [(s * (s >> np.uint64(7))).sum(dtype=np.uint64).astype(np.int64) for s in sets],
            "sign": [signature(s).tobytes() for s in sets]})
    return docs.select("doc_id", measure("text").alias("_set")).select("doc_id", "_set.*")


def reach(sign: np.ndarray, size: np.ndarray,
          confirm: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the links among documents.

    A document is only compared with those that no other has reached.
    """
    left, links = np.arange(len(sign)), []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.count_nonzero(sign[left] != sign[x], axis=1) <= RADIUS
            near &= 100 * np.minimum(size[left], size[x]) >= MIN_PERCENT * np.maximum(size[left], size[x])
            if confirm:
                near[near] = [confirm(x, int(y)) for y in left[near]]
            links += [(x, int(y)) for y in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The links ``a, b`` without those that close a circle."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in np.unique(np.stack([a, b], axis=1), axis=0).tolist() if len(a) else []:
        x, y = top(x), top(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((max(x, y), min(x, y)))
    return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted frames so that none ends inside a group."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) if not last.any() else int(np.argmax(last))
        if cut or (held and not (held[-1][keys].iloc[-1] == frame[keys].iloc[-1]).all()):
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _lanes(of: Column, blocks: Column) -> Column:
    """The pairs of blocks that a row's block takes part in; one lane if there is one block."""
    own = F.pmod(F.xxhash64(of), blocks)
    others = F.sequence(F.lit(0).cast("long"), blocks - 1)
    return F.transform(others, lambda o: F.least(o, own) * blocks + F.greatest(o, own))


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all documents of ``sets`` whose signatures are within RADIUS."""
    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sign = np.frombuffer(b"".join(frame["sign"]), np.uint16).reshape(-1, SIGNATURE)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "keys": list(index_keys(sign))})

    keyed = (sets.select("doc_id", "sign").mapInPandas(keys, "doc_id long, keys array<long>")
             .select("doc_id", F.explode("keys").alias("key")))
    full = (keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
            .select("key", F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")))
    members = (keyed.join(full, "key")
               .select("doc_id", "key", F.explode(_lanes(F.col("doc_id"), F.col("blocks"))).alias("lane"))
               .join(sets.select("doc_id", "n_shingles", "sign"), "doc_id")
               .repartition("key", "lane").sortWithinPartitions("key", "lane"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for frame in _whole_groups(frames, ["key", "lane"]):
            doc, size = frame["doc_id"].to_numpy(), frame["n_shingles"].to_numpy()
            sign = np.frombuffer(b"".join(frame["sign"]), np.uint16).reshape(-1, SIGNATURE)
            key, lane = frame["key"].to_numpy(), frame["lane"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (lane[1:] != lane[:-1])])
            counts = np.diff(np.r_[starts, len(key)])
            group = np.repeat(np.arange(len(starts)), counts)
            small = np.flatnonzero((counts <= SMALL)[group])
            for lag in range(1, SMALL):
                x, y = small[:-lag], small[lag:]
                same = group[x] == group[y]
                x, y = x[same], y[same]
                if not len(x):
                    break
                near = np.count_nonzero(sign[x] != sign[y], axis=1) <= RADIUS
                near &= 100 * np.minimum(size[x], size[y]) >= MIN_PERCENT * np.maximum(size[x], size[y])
                found.append((doc[x[near]], doc[y[near]]))
            for start, n in zip(starts[counts > SMALL], counts[counts > SMALL]):
                links = np.array(reach(sign[start:start + n], size[start:start + n]), np.int64).reshape(-1, 2) + start
                found.append((doc[links[:, 0]], doc[links[:, 1]]))
        if found:
            yield _forest(*(np.concatenate(x) for x in zip(*found)))

    return members.mapInPandas(link, "a long, b long")


def confirmed_links(docs: DataFrame, clusters: DataFrame, width: int = SHINGLE) -> DataFrame:
    """Links ``a, b`` between documents of a cluster whose full sets are similar enough.

    ``clusters`` has ``doc_id, cluster, blocks``.
    """
    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_groups(frames, ["cluster", "lane"]):
            found = []
            for _, part in frame.groupby(["cluster", "lane"], sort=False):
                part = part.drop_duplicates(["doc_id", "text"])
                doc, sets = part["doc_id"].to_numpy(), [shingle_set(t, width) for t in part["text"]]
                size = np.array([len(s) for s in sets])

                def similar(x: int, y: int, sets: list[np.ndarray] = sets) -> bool:
                    small, large = sorted((sets[x], sets[y]), key=len)
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    shared = np.count_nonzero(large[at] == small)
                    return 100 * shared >= MIN_PERCENT * (len(small) + len(large) - shared)

                links = np.array(reach(np.stack([signature(s) for s in sets]), size, similar), np.int64).reshape(-1, 2)
                found.append((doc[links[:, 0]], doc[links[:, 1]]))
            yield _forest(*(np.concatenate(x) for x in zip(*found)))

    lanes = clusters.select("doc_id", "cluster", F.explode(_lanes(F.col("doc_id"), F.col("blocks"))).alias("lane"))
    return (docs.select("doc_id", "text").join(broadcast_if_small(lanes.checkpoint()), "doc_id")
            .repartition("cluster", "lane").sortWithinPartitions("cluster", "lane")
            .mapInPandas(confirm, "a long, b long"))


def group_documents(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to; only that
    document is kept.  Shingles have ``width`` words; texts with fewer are one
    shingle.  Texts without words have none and are linked with nothing, as
    are rows without a doc_id, which are kept.  Rows that repeat a doc_id are
    one document.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sketches = sketch(docs, width).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    sets = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same)
            .agg(F.min("doc_id").alias("doc_id"), F.first("sign").alias("sign")).checkpoint())
    clusters = connected_components(candidate_links(sets)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster")).checkpoint()
    sizes = (clusters.join(sets.select("doc_id", "n_shingles"), "doc_id").groupBy("cluster")
             .agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("blocks")))
    links = confirmed_links(docs, clusters.join(sizes, "cluster"), width)
    groups = connected_components(links).select(F.col("node").alias("least"), "component").checkpoint()
    named = (sets.select(*same, F.col("doc_id").alias("least")).join(broadcast_if_small(groups), "least", "left")
             .select(*same, F.coalesce("component", "least").alias("component_id")).checkpoint())
    return (sketches.drop("sign").join(named, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = DROP_SHINGLE) -> DataFrame:
    """``docs`` with one document of each group, all columns unchanged: that with the smallest doc_id, if any has one.

    Rows are told apart by doc_id and text together, so rows that share a
    doc_id but not their text stay, and rows without a doc_id are compared
    like all others.  Of rows equal in both, one is left.  Texts without words
    are no duplicates of each other.
    """
    row = F.xxhash64("doc_id", "text").alias("_row")
    groups = group_documents(docs.select(row.alias("doc_id"), "text"), width).checkpoint()
    members = groups.where("n_shingles > 0").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = (members.join(docs.select(row, "doc_id").distinct(), "_row").groupBy("component_id")
             .agg(F.min(rank).alias("first")).select("first._row"))
    gone = members.join(first, "_row", "left_anti").select("_row").checkpoint()
    twice = groups.groupBy(F.col("doc_id").alias("_row")).count().where("count > 1").select("_row").checkpoint()
    left = docs.withColumn("_row", row).join(broadcast_if_small(gone), "_row", "left_anti")
    repeated = left.join(broadcast_if_small(twice), "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(broadcast_if_small(twice), "_row", "left_anti").unionByName(repeated).select(docs.columns)
