"""Mix document sources to target weights.

Each source's words are packed, in a hashed order of its documents, into
blocks of a fixed length.  The mix is a numbered list of slots, cut into
output shards; a pseudorandom permutation deals the sources' slots over the
list, so that the counts a shard gets of each source are a multinomial draw
whose totals are fixed to the targets.  A second permutation per source
turns the source's slots into block numbers: every block is used once before
any is used twice.  Slots and blocks meet in a join on (source, block).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logloom.llm.text_stats import SPACES, WORD_CHARACTER, let, words
from logloom.session import fresh_dir, shared_dir

WEIGHTS = (3.0, 1.0, 2.0)
#: Words taken in all, as a multiple of the words there are.
TOTAL = 1.5
#: Most times that a word may be taken.
MOST = 2
#: Words in a block, and blocks in an output shard.
BLOCK = 64
SHARD_BLOCKS = 4096
#: Parts that a source's documents are dealt into, to add up their sizes in parallel.
PARTS = 1024


@dataclass(frozen=True)
class Source:
    """A source's place in the mix: its number, words, target, blocks and slots."""

    name: str | None
    number: int
    size: int
    target: float
    blocks: int
    slots: int


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
            most: float = MOST) -> list[float]:
    """Words to take from each source; weights repeat along the list.

    Sources share ``total`` times all words by weight.  Where a share exceeds
    ``most`` times the source, it stops there and the others share the rest.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    out, left = [0.0] * len(sizes), total * sum(sizes)
    open_ = [i for i, s in enumerate(sizes) if s]
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = [i for i in open_ if unit * weight[i] > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weight[i]
            break
        for i in full:
            out[i] = float(most * sizes[i])
            left -= out[i]
        open_ = [i for i in open_ if i not in set(full)]
    return out


def plan_sources(sizes: dict[str | None, int], block: int) -> list[Source]:
    """Sources in code point order, null last, each with its number of slots."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    plan = []
    for i, (name, target) in enumerate(zip(names, targets([sizes[n] for n in names]))):
        blocks = math.ceil(sizes[name] / block)
        slots = min(MOST * blocks, round(target * blocks / sizes[name])) if blocks else 0
        plan.append(Source(name, i, sizes[name], target, blocks, slots))
    return plan


def permute(index: np.ndarray, length: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. length-1`` for each key, applied to ``index``.

    Four Feistel rounds shuffle the smallest even-bit range that holds
    ``length``; results beyond it are shuffled again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(length, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, size, key = index.astype(np.uint64), length.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = value[todo] >> h, value[todo] & m
        for turn in range(4):
            x = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & m)
        value[todo] = (left << h) | right
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def slot_table(docs: DataFrame, plan: list[Source], seed: int) -> DataFrame:
    """``shard, slot, source_no, round, block``: the source block in each slot of the mix."""
    total = sum(s.slots for s in plan)
    ends = np.cumsum([s.slots for s in plan])
    begins, lengths = ends - [s.slots for s in plan], np.array([max(1, s.blocks) for s in plan])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            slot = frame["id"].to_numpy()
            at = permute(slot, np.full(len(slot), total), np.full(len(slot), seed))
            source = np.searchsorted(ends, at, side="right")
            turn, block = np.divmod(at - begins[source], lengths[source])
            yield pd.DataFrame({
                "shard": slot // SHARD_BLOCKS, "slot": slot % SHARD_BLOCKS, "source_no": source,
                "round": turn, "block": permute(block, lengths[source], seed + 1 + source * MOST + turn)})

    return docs.sparkSession.range(total).mapInPandas(
        deal, "shard long, slot long, source_no int, round int, block long")


def pack(sized: DataFrame, plan: list[Source]) -> DataFrame:
    """``sized`` with ``source_no`` and ``first``, where a document begins among its source's words."""
    names = sized.sparkSession.createDataFrame(
        [(s.name, s.number) for s in plan], "name string, source_no int")
    rows = (sized.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS))))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
             .select("source_no", "part",
                     F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset")))
    within = (Window.partitionBy("source_no", "part").orderBy("doc_id", "text_hash", "copy")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(parts, ["source_no", "part"])
            .withColumn("first", F.col("offset") + F.col("earlier")).drop("part", "offset", "earlier"))


def measure(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``doc_id, source, size, text_hash, copy``: one narrow row per document, stored once.

    ``copy`` tells rows apart that are equal in all else; it is ``row``, if given.
    """
    shared_dir(docs.sparkSession)
    row = F.monotonically_increasing_id() if row is None else row
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                       F.xxhash64("text").alias("text_hash"),
                       row.alias("copy")).checkpoint()


def mix(docs: DataFrame, block: int = BLOCK, seed: int = 7, row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it was made from.

    First the mix: ``shard, slot, round, source_no, first, from_word,
    n_words``, one row for each piece of a document in a slot.  Then the
    documents with ``source_size, target, source_no, first``; the last two
    identify a document that has words.  ``copy`` is the document's ``row``,
    a column of numbers that do not repeat, if one is given.

    A null text has no words and null is a source of its own.  One row per
    source is held on the driver.  Other columns are ignored.
    """
    sized = measure(docs, row)
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    plan = plan_sources(sizes, block)
    packed = pack(sized, plan)
    cut = (packed.where("size > 0").select(
        "source_no", "first", "size", F.explode(F.sequence(
            F.floor(F.col("first") / block), F.floor((F.col("first") + F.col("size") - 1) / block))).alias("block")))
    start = F.greatest(F.col("first"), F.col("block") * block)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block)
    pieces = cut.select("source_no", "first", "block", (start - F.col("first")).alias("from_word"),
                        (end - start).alias("n_words"))
    mixed = slot_table(docs, plan, seed).join(pieces, ["source_no", "block"]).drop("block")
    about = docs.sparkSession.createDataFrame(
        [(s.number, s.size, float(s.target)) for s in plan], "source_no int, source_size long, target double")
    return mixed, packed.join(F.broadcast(about), "source_no")


def words_taken(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``."""
    mixed, sized = mix(docs)
    taken = mixed.groupBy("source_no", "first").agg(F.sum("n_words").alias("taken")).withColumn("has", F.lit(True))
    return (sized.withColumn("has", F.col("size") > 0).join(taken, ["source_no", "first", "has"], "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _text_of(text: Column, spans: Column) -> Column:
    """The words of ``text`` in the given spans, with the white space after each; the text itself if they are all."""
    def cut(ws: Column) -> Column:
        parts = F.transform(spans, lambda s: F.array_join(
            F.slice(ws, (s["from_word"] + 1).cast("int"), s["n_words"].cast("int")), ""))
        whole = F.aggregate(spans, F.lit(0).cast("long"), lambda a, s: a + s["n_words"]) >= F.size(ws)
        return F.when(whole, text).otherwise(F.regexp_replace(F.array_join(parts, ""), SPACES + r"\z", ""))
    return let(F.regexp_extract_all(text, F.lit(WORD_CHARACTER + "+" + SPACES[:-1] + "*"), F.lit(0)), cut)


def mixed_documents(docs: DataFrame, block: int = 1024) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document appears once for each time the mix goes through its source,
    with the words it takes then; documents without words are left out.  Rows
    are told apart by a number, not by their doc_id, which may be null or
    repeat; for that, ``docs`` is stored once in the shared folder.
    ``n_chars`` is brought up to date where there is such a column.
    """
    folder = fresh_dir(docs.sparkSession, "mix")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    mixed, sized = mix(rows, block, row=F.col("_row"))
    spans = (mixed.groupBy("source_no", "first", "round")
             .agg(F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("_spans"))
             .join(sized.where("size > 0").select("source_no", "first", F.col("copy").alias("_row")),
                   ["source_no", "first"]).select("_row", "_spans"))
    out = rows.join(spans, "_row").withColumn("text", _text_of(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select([F.col(f"`{c}`") for c in docs.columns])
