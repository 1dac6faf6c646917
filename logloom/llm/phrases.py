"""Find words that stand together more often than chance would have it.

Texts are parsed into chunks that begin where the text's own words say so,
hence equal passages give equal chunks.  A chunk reaches OVERLAP words into
the next one, so every phrase lies within the chunk that holds its first
word, and is counted there only.  Phrases are then counted once in each
distinct chunk and weighted with the chunk's frequency.

A phrase can only be frequent if all shorter phrases in it are, so only those
are spelled out and counted.  Which words and pairs are frequent is first found
from counts of their hashes alone, and looked up in bit tables of fixed size.
Phrases that share a hash can only raise each other's count there, so nothing
is missed; what is counted in vain is dropped afterwards.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.bounded import broadcast_if_small
from logloom.llm.word_sets import hashed_words, mixed
from logloom.operators.numbering import number_within
from logloom.session import fresh_dir, shared_dir

MIN_COUNT, MAX_WORDS, TOP_PHRASES = 100, 5, 2000
OVERLAP = MAX_WORDS - 1
#: One word in so many begins a chunk.
CHUNK_WORDS = 32
#: Distinct chunks that a task holds before it passes them on.
MAX_CHUNKS = 200_000
#: Bits of a phrase's hash that are counted, and those that pick its place in a bit table of 8 MB.
KEY_BITS, TABLE_BITS = 32, 26

_BLANKS, _BREAKS = re.compile(rb"[ \t]+"), re.compile(rb" ?[.,;:!?\n\v\f\r][ .,;:!?\n\v\f\r]*")
_SPACE = np.isin(np.arange(256), list(b" \n."))


def chunks(text: str) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, each with the number of its words that do not belong to the next chunk.

    One space stands between words, and a line end where phrases end.
    """
    data = _BREAKS.sub(b"\n", _BLANKS.sub(b" ", text.encode().lower()))
    starts, ends, words = hashed_words(np.frombuffer(data, np.uint8), _SPACE)
    if not len(words):
        return
    called = mixed(words[:-1] + mixed(words[1:])) % np.uint64(CHUNK_WORDS) == 0
    begin = np.flatnonzero(np.r_[True, called[1:], False][:len(words)])
    stop = np.r_[begin[1:], len(words)]
    until = np.minimum(stop + OVERLAP, len(words))
    for a, b, n in zip(starts[begin].tolist(), ends[until - 1].tolist(), (stop - begin).tolist()):
        yield data[a:b], n


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: Counter[tuple[str, bytes, int]] = Counter()

    def spill() -> pd.DataFrame:
        rows = [(lang, chunk.decode(), own, n) for (lang, chunk, own), n in found.items()]
        found.clear()
        return pd.DataFrame(rows, columns=["lang", "chunk", "own", "n"])

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            found.update((lang, chunk, own) for chunk, own in chunks(text))
            if len(found) >= MAX_CHUNKS:
                yield spill()
    yield spill()


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """``lang, chunk, own, n``: each distinct chunk, how many of its words it owns, and its frequency."""
    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(_parse, "lang string, chunk string, own int, n long")
            .groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")))


def _listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Phrases:
    """All phrases of a frame of chunks, each in the chunk that owns its first word."""

    def __init__(self, frame: pd.DataFrame) -> None:
        self.data = ".".join(frame["chunk"]).encode()
        codes = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends, self.words = hashed_words(codes, _SPACE)
        self.chunk = np.cumsum(codes == ord("."))[self.starts]
        self.lang, self.weight = frame["lang"].to_numpy(), frame["n"].to_numpy()
        at = np.arange(len(self.words))
        self.owned = at < (np.searchsorted(self.chunk, np.arange(len(frame))) + frame["own"].to_numpy())[self.chunk]
        piece = np.cumsum((codes == ord(".")) | (codes == ord("\n")))[self.starts]
        self.left = np.searchsorted(piece, piece, side="right") - at
        seeds = frame["lang"].map({lang: zlib.crc32(lang.encode()) for lang in frame["lang"].unique()})
        self.hashes = [seeds.to_numpy(np.uint64)[self.chunk]]
        for i in range(MAX_WORDS):
            self.hashes.append(mixed(self.hashes[-1] + np.r_[self.words[i:], self.words[:i]]))

    def counted(self, size: int, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One place, the hash and the weighted count of each phrase of ``size`` words whose parts ``tables`` lists."""
        at = np.flatnonzero(self.owned & (self.left >= size))
        if part := max((k for k in tables if k <= size), default=0):
            for i in range(size - part + 1):
                at = at[_listed(tables[part], self.hashes[part][at + i])]
        at = at[np.argsort(self.hashes[size][at], kind="stable")]
        found = self.hashes[size][at]
        new = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        counts = np.add.reduceat(self.weight[self.chunk[at]], new) if len(new) else new
        return at[new], found[new], counts


def bit_table(dictionary: DataFrame, size: int, tables: dict[int, np.ndarray], min_count: int) -> np.ndarray:
    """One bit for each value of the first TABLE_BITS bits of a hash, set if a phrase there may be frequent."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                _, hashes, n = Phrases(frame).counted(size, tables)
                yield pd.DataFrame({"key": (hashes >> np.uint64(64 - KEY_BITS)).astype(np.uint32).view(np.int32), "n": n})

    place = F.shiftrightunsigned("key", KEY_BITS - TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    found = (dictionary.mapInPandas(count, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count).groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
             .toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[found["at"].to_numpy(np.int64)] = found["bits"]
    return table.view(np.uint64)


def count_phrases(dictionary: DataFrame, sizes: list[int], tables: dict[int, np.ndarray], min_count: int) -> DataFrame:
    """``lang, phrase, size, n`` of phrases found ``min_count`` times or more."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                phrases = Phrases(frame)
                for size in sizes:
                    at, _, n = phrases.counted(size, tables)
                    if not len(at):
                        continue
                    spans = zip(phrases.starts[at].tolist(), phrases.ends[at + size - 1].tolist())
                    yield pd.DataFrame({"lang": phrases.lang[phrases.chunk[at]], "size": size, "n": n,
                                        "phrase": [phrases.data[a:b].decode() for a, b in spans]})

    return (dictionary.mapInPandas(count, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint())


def frequent_phrases(dictionary: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of up to MAX_WORDS words found ``min_count`` times or more."""
    tables = {1: bit_table(dictionary, 1, {}, min_count)}
    tables[2] = bit_table(dictionary, 2, tables, min_count)
    short = count_phrases(dictionary, [1, 2, 3], tables, min_count)
    triples = short.where("size = 3").select("lang", F.col("phrase").alias("chunk"), F.lit(1).alias("own"), "n")
    tables = {3: bit_table(triples, 3, {}, min_count)}
    return short.unionByName(count_phrases(dictionary, [4, 5], tables, min_count))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language that chance explains least.

    Phrases have two to five words, with A-Z in lower case, and do not reach
    over punctuation or line ends.  ``a`` counts the phrase, ``n`` all words of
    the language, ``l`` and ``r`` the two parts of the phrase at the cut where
    they explain it best; ``score`` is ``1000 * a * n / (l * r)`` without its
    fraction.  A phrase that only ever occurs inside a longer one is left out.

    Null languages are ``und``; null texts and texts without words add
    nothing.  Repeated rows each count.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    folder = fresh_dir(spark, "chunks")
    chunk_dictionary(docs).write.parquet(folder)
    dictionary = spark.read.parquet(folder)
    frequent = frequent_phrases(dictionary, min_count)
    parts = broadcast_if_small(frequent.select("lang", "phrase", "n"))
    longer = (frequent.where("size > 2")
              .select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"),
                                                F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    alone = (frequent.where("size > 1").join(longer, ["lang", "phrase"], "left")
             .where("within IS NULL OR within < n").drop("within"))
    cuts = (alone.withColumnRenamed("n", "a").withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    words = broadcast_if_small(dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("words")).checkpoint())
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * words) div (CAST(l AS DECIMAL(20, 0)) * r)")
    scored = (cuts.join(words, "lang").withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "l", "r", "a", "words")).alias("cut")))
    ranked = number_within(scored.select("lang", "phrase", "cut.*"), "lang", [F.desc("score"), F.desc("a"), "phrase"])
    return (ranked.where(F.col("position") < top)
            .select("lang", (F.col("position") + 1).alias("rank"), "phrase", "a", "l", "r",
                    F.col("words").alias("n"), "score"))
