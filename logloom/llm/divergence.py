"""Audit how the vocabulary of each source differs from the other sources of its language.

Tasks fold whole documents into stripes: for each term, the number of
documents with it and its occurrences in each source.  A task that holds
MAX_STRIPES terms passes them on and starts afresh, so its memory is bounded;
stripes of one term are then merged by language and term.  A merged stripe
holds all that a term adds to any divergence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.bounded import broadcast_if_small
from logloom.session import shared_dir

#: Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Stripes that a task holds before it passes them on.
MAX_STRIPES = 400_000
#: Occurrences added to every count, so that no share is zero.
PRIOR = 5

#: Lower-cases A-Z and blanks every other ASCII character that is no letter.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stripes as ``lang, term, source, n``; the row without a source counts documents."""
    stripes: dict[tuple[str, bytes], dict[str | None, int]] = {}

    def spill() -> pd.DataFrame:
        rows = [(lang, term.decode(), source, n) for (lang, term), uses in stripes.items() for source, n in uses.items()]
        stripes.clear()
        return pd.DataFrame(rows, columns=["lang", "term", "source", "n"])

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            for term, n in Counter(text.encode().translate(_LETTERS).split()).items():
                uses = stripes.setdefault((lang, term), {None: 0})
                uses[None] += 1
                uses[source] = uses.get(source, 0) + n
            if len(stripes) >= MAX_STRIPES:
                yield spill()
    yield spill()


def merged_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, uses`` of terms in at least ``min_documents`` documents; ``uses`` maps sources to counts."""
    # Dealing rows by language and term serves both groupings: of one source, then of all.
    return (docs.mapInPandas(_fold, "lang string, term string, source string, n long")
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
            .groupBy("lang", "term").agg(
                F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"),
                F.map_from_entries(F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n")))).alias("uses"))
            .where(F.col("documents") >= min_documents).drop("documents"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)`` by long division, exact for totals below 9 * 10**15."""
    quotient, rest = counts // totals, counts % totals
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // totals, rest % totals
    return quotient + 1


def _diverge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, source, other, term, value``: sums for pairs of sources, and terms that a source overuses."""
    sums: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, part in frame.groupby("lang"):
            counts, totals = np.stack(part["counts"]), part["totals"].iloc[0]
            prior = PRIOR * part["n_terms"].iloc[0]
            own = shares(counts + PRIOR, totals + prior)
            usual = shares(counts.sum(axis=1, keepdims=True) + PRIOR, totals.sum(keepdims=True) + prior)
            apart = np.stack([np.abs(own - own[:, [i]]).sum(axis=0) for i in range(len(totals))])
            sums[lang] = sums.get(lang, 0) + apart
            term, source = np.nonzero((counts > 0) & (own > usual))
            yield pd.DataFrame({"lang": lang, "source": source, "other": -1, "term": part["term"].to_numpy()[term],
                                "value": (own - usual)[term, source]})
    for lang, apart in sums.items():
        source, other = np.nonzero(~np.eye(len(apart), dtype=bool))
        yield pd.DataFrame({"lang": lang, "source": source, "other": other, "term": "", "value": apart[source, other]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs from the others.

    Terms are runs of letters, with A-Z in lower case; characters beyond
    ASCII count as letters.  A share is a term's part of all kept terms in a
    source, in billionths.  Part ``pair`` adds up the differences of all
    shares between a source and each other one (``item``); part ``term`` lists
    the ``top_terms`` terms whose share lies farthest above the language's.

    Null texts, languages and sources count as empty ones.  A source without
    kept terms still has its pairs; a language with one source has none.
    Repeated rows each count.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = merged_stripes(docs, min_documents).checkpoint()
    totals = stripes.select("lang", F.explode("uses").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")).checkpoint())
    langs = (groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups"))
             .join(stripes.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
             .select("lang", F.col("groups.source").alias("sources"), F.col("groups.n").alias("totals"), "n_terms"))
    # The lists hold one entry for each row of ``groups``, so its size decides whether they are small.
    small = groups.count() <= 100_000
    langs = F.broadcast(langs.checkpoint()) if small else langs.checkpoint()
    counts = F.transform("sources", lambda s: F.coalesce(F.try_element_at("uses", s), F.lit(0).cast("long")))
    found = (stripes.join(langs, "lang").select("lang", "term", "n_terms", "totals", counts.alias("counts"))
             .mapInPandas(_diverge, "lang string, source int, other int, term string, value long").checkpoint())
    sums = found.where("other >= 0").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("source", "name"))
             .select("lang", "source", "name", F.posexplode("sources").alias("other", "item")).where("source <> other")
             .join(broadcast_if_small(sums), ["lang", "source", "other"], "left")
             .select("lang", F.col("name").alias("source"), F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    terms = (found.where("other < 0").join(langs, "lang")
             .select("lang", F.element_at("sources", F.col("source") + 1).alias("source"), F.lit("term").alias("part"),
                     F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)))
