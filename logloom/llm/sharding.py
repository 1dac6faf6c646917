"""Assign documents to output shards on a consistent-hash ring with bounded loads.

The ring is cut into a fixed number of small arcs.  A document's id picks its
arc, and an arc belongs to the shard whose virtual node comes next clockwise.
A shard takes no more than its share of the bytes: an arc that does not fit
goes on clockwise to the next shard with room.  Sizes therefore stay near
equal whatever the documents, and adding a shard moves only the arcs it takes
and those that overflow differently.

Only the arcs' total sizes, a table of fixed length, reach the driver.
"""

from __future__ import annotations

import hashlib
import json
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

ARCS = 8192
VIRTUAL_NODES = 64


def arc_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(ARCS)).cast("int")


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``(arc, shard)`` of each virtual node, clockwise.  A shard's nodes never depend on the others."""
    def spot(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % ARCS
    return sorted((spot(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_arcs(sizes: dict[int, int], shards: int, slack: float = 0.0005) -> dict[int, int]:
    """The shard of each arc: at most ``1 + slack`` times the mean size each, if any way is left.

    Large arcs choose first, so that small ones fill the gaps.  If no shard
    has room for an arc, the emptiest takes it.
    """
    nodes = ring(shards)
    limit = math.ceil((1 + slack) * sum(sizes.values()) / shards)
    load, placed = [0] * shards, {}
    for arc, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        first = bisect_left(nodes, (arc, -1))
        turn = (nodes[(first + k) % len(nodes)][1] for k in range(len(nodes)))
        shard = next((s for s in turn if load[s] + size <= limit), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (load[s], s))
        placed[arc] = shard
        load[shard] += size
    return placed


def size_of(text: Column) -> Column:
    """Bytes a text takes in a shard: its UTF-8 bytes and a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def arc_table(spark: SparkSession, docs: DataFrame, shards: int) -> DataFrame:
    """``arc, shard, first_slot`` for every arc with documents; at most ARCS rows."""
    found = (docs.select(arc_of(F.col("doc_id")).alias("arc"), size_of(F.col("text")).alias("size"))
             .groupBy("arc").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    placed = place_arcs({r["arc"]: r["size"] for r in found}, shards)
    used, rows = [0] * shards, []
    for r in sorted(found, key=lambda r: r["arc"]):
        shard = placed[r["arc"]]
        rows.append({"arc": r["arc"], "shard": shard, "first_slot": used[shard]})
        used[shard] += r["n"]
    kind = "array<struct<arc:int,shard:int,first_slot:bigint>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``slot`` numbers a shard's documents from 0 without gaps.  A null text
    has size 1; rows that repeat a doc_id, and all rows without one, share an
    arc.  An empty table gives an empty result.  Other columns are ignored.
    """
    arcs = arc_table(docs.sparkSession, docs, shards)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", size_of(F.col("text")).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       arc_of(F.col("doc_id")).alias("arc"))
    order = Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(arcs), "arc")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("place")).alias("slot")))


def with_shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The rows of ``docs`` with their ``shard``, which replaces a column of that name."""
    arcs = arc_table(docs.sparkSession, docs, shards).select(
        F.col("arc").alias("_arc"), F.col("shard").alias("_shard"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "shard"]
    return (docs.join(F.broadcast(arcs), arc_of(docs["doc_id"]) == F.col("_arc"))
            .select(*kept, F.col("_shard").alias("shard")))
