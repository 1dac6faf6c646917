"""Find benchmark items inside documents.

A document window of an item's length is compared with items through 64-bit
SimHash fingerprints.  Fingerprints are indexed in four blocks of 16 bits:
two that differ in at most 15 bits differ in at most 3 within some block, so
listing each item's blocks with up to 3 bits flipped finds every such pair.
The exact similarity of the two shingle multisets then decides.

A window that shares no shingle with the benchmark cannot be similar to it;
only windows aligned to a shared shingle are fingerprinted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.bounded import broadcast_if_small
from logloom.llm.text_stats import let, window_hashes
from logloom.session import shared_dir

SHINGLE = 5
MIN_SIMILARITY = 0.8
BITS, BLOCKS, BLOCK_ERRORS = 64, 4, 3
WIDTH = BITS // BLOCKS
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1


def shingles(text: Column, width: int = SHINGLE) -> Column:
    """Hashes of all runs of ``width`` words, in order; case and punctuation do not count."""
    return let(_tokens(text), lambda ws: window_hashes(ws, width))


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def find_short_items(docs: DataFrame, benchmark: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, item_id, similarity, first_shingle`` of items too short for a shingle, found word for word.

    Documents are only searched for the lengths that such items have.
    """
    items = (benchmark.select("item_id", "text", F.size(_tokens(F.col("text"))).alias("n"))
             .where(F.col("n").between(min_words, SHINGLE - 1)).checkpoint())
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, first_shingle int")
    for (n,) in items.select("n").distinct().collect():
        known = items.where(F.col("n") == n).select("item_id", shingles(F.col("text"), n)[0].alias("words")).distinct()
        found = found.unionByName(
            docs.select("doc_id", F.posexplode(shingles(F.col("text"), n)).alias("first_shingle", "words"))
            .join(broadcast_if_small(known.checkpoint()), "words")
            .select("doc_id", "item_id", F.lit(1.0).alias("similarity"), "first_shingle"))
    return found


def simhash(hashes: Column) -> Column:
    """Each bit is the majority of that bit over all hashes, repeats counted."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)
                      ).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"),
                       lambda a, b: a.bitwiseOR(bit(b)))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint's blocks as ``no, bits``."""
    return F.array(*[F.struct(F.lit(i).alias("no"), F.shiftrightunsigned(fingerprint, i * WIDTH)
                              .bitwiseAND(F.lit((1 << WIDTH) - 1)).cast("int").alias("bits"))
                     for i in range(BLOCKS)])


def flips() -> list[int]:
    """All patterns of at most BLOCK_ERRORS changed bits in a block."""
    return [sum(1 << b for b in bits) for n in range(BLOCK_ERRORS + 1)
            for bits in combinations(range(WIDTH), n)]


def occurrences(hashes: Column) -> Column:
    """A multiset as a set: equal hashes are told apart by their number."""
    return let(F.sort_array(hashes), lambda s: F.transform(
        s, lambda h, i: F.xxhash64(h, i + 1 - F.array_position(s, h))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle multisets given as ``occurrences``."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def find_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
               min_words: int = 1) -> DataFrame:
    """``doc_id, item_id, similarity, first_shingle``: each item found in each document, at its best place.

    Items of under five words are found where all their words stand in a row;
    those of under ``min_words`` words, and null texts, never.  Rows that
    repeat a doc_id or item_id count as one; rows without a doc_id cannot be
    named and are left out.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    items = (benchmark.select("item_id", shingles(F.col("text")).alias("hashes"))
             .where(F.size("hashes") > 0).distinct().checkpoint())
    known = (items.select(F.size("hashes").alias("n"), F.posexplode("hashes").alias("at", "shingle"))
             .groupBy("shingle").agg(F.collect_set(F.struct("n", "at")).alias("uses")).checkpoint())
    found = docs.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("place", "shingle"))
    windows = (found.join(broadcast_if_small(known), "shingle")
               .select("doc_id", "place", F.inline("uses"))
               .select("doc_id", F.greatest(F.lit(0), F.col("place") - F.col("at")).alias("start"), "n")
               .distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("windows"))
               .checkpoint())
    cut = (docs.select("doc_id", "text").join(broadcast_if_small(windows), "doc_id")
           .select("doc_id", let(shingles(F.col("text")), lambda s: F.transform("windows", lambda w: F.struct(
               w["start"].alias("start"), w["n"].alias("n"),
               F.slice(s, w["start"] + 1, w["n"]).alias("hashes")))).alias("cut"))
           .select("doc_id", F.inline("cut")).where(F.size("hashes") > 0))
    printed = cut.select("doc_id", "start", "n", simhash(F.col("hashes")).alias("print"),
                         occurrences(F.col("hashes")).alias("window"))
    prints = items.select("item_id", "hashes", F.size("hashes").alias("n"), simhash(F.col("hashes")).alias("item_print"))
    index = (prints.drop("hashes")
             .withColumn("block", F.explode(blocks(F.col("item_print"))))
             .withColumn("flip", F.explode(F.array(*[F.lit(f) for f in flips()])))
             .select("item_id", "n", "item_print", F.col("block.no").alias("no"),
                     F.col("block.bits").bitwiseXOR(F.col("flip")).alias("bits")))
    # The index has thousands of rows for each item, which size estimates miss: never broadcast it.
    close = (printed.withColumn("block", F.explode(blocks(F.col("print"))))
             .select("doc_id", "start", "n", "print", "window", "block.no", "block.bits")
             .join(index.hint("merge"), ["n", "no", "bits"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    known_items = items.select("item_id", occurrences(F.col("hashes")).alias("item"))
    scored = close.join(broadcast_if_small(known_items), "item_id").select("doc_id", "item_id", similarity(F.col("window"), F.col("item")).alias("similarity"),
                          F.col("start").alias("first_shingle"))
    best = F.max(F.struct("similarity", (-F.col("first_shingle")).alias("place")))
    short = find_short_items(docs.where("doc_id IS NOT NULL"), benchmark, min_words)
    return (scored.where(F.col("similarity") >= min_similarity).unionByName(short).groupBy("doc_id", "item_id")
            .agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_shingle")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = SHINGLE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, in which no benchmark item is found.

    Items of under ``min_words`` words do not count: an item such as ``What is
    it?`` stands in many clean documents.  Texts are searched and dropped by their hash, so a row's doc_id may be null or repeat.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    hit = find_items(texts, benchmark, min_words=min_words).select(F.col("doc_id").alias("_text")).distinct().checkpoint()
    return docs.join(broadcast_if_small(hit), F.xxhash64(docs["text"]) == F.col("_text"), "left_anti").select(docs.columns)
