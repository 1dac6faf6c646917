"""The machines whose session users overlap most, without comparing every two machines.

A few users, such as ``root``, are found nearly everywhere, so nearly every two
machines share someone.  Users on more than COMMON machines are therefore kept
as a list on each machine.  Machines that share a rarer user meet through that
user.  Of those that share common users only, machines with equal lists differ
in nothing but their number of users: the fewer, the more similar.  So the few
smallest machines of each list stand for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.parse import PARSED_LINES_SQL, unique_lines
from logloom.session import shared_dir

#: Machines that a user may be on before it counts as common.
COMMON = 200


def source_similarity_top(lines: DataFrame, k: int = 5, common: int = COMMON) -> DataFrame:
    """``source, rank, other_source, n_shared, jaccard``: the ``k`` most similar machines of each.

    Machines are compared by the users who started sessions there; those that
    share none are never listed.  ``common`` changes the work, not the result.
    """
    shared_dir(lines.sparkSession)
    users = (unique_lines(lines, "source", "user_name", "is_start").where("is_start AND user_name IS NOT NULL")
             .select("source", "user_name").distinct())
    spread = users.groupBy("user_name").agg((F.count("*") > common).alias("everywhere"))
    users = users.join(spread, "user_name").checkpoint()
    machines = users.groupBy("source").agg(
        F.count("*").alias("size"), F.array_sort(F.collect_list(F.when(F.col("everywhere"), F.col("user_name")))).alias("common")).checkpoint()

    rare = users.where("NOT everywhere")
    met = (rare.join(rare.select("user_name", F.col("source").alias("other")), "user_name").where("source <> other")
           .groupBy("source", "other").agg(F.count("*").alias("n_rare"))
           .join(machines, "source").join(machines.select(F.col("source").alias("other"), F.col("size").alias("other_size"),
                                                          F.col("common").alias("other_common")), "other")
           .select("source", "other", "size", "other_size",
                   (F.col("n_rare") + F.size(F.array_intersect("common", "other_common"))).alias("n_shared")))

    # A machine may be its own best match, hence one more than k.
    smallest = Window.partitionBy("common").orderBy("size", "source")
    heads = (machines.where(F.size("common") > 0).withColumn("_no", F.row_number().over(smallest)).where(F.col("_no") <= k + 1)
             .select(F.col("source").alias("other"), F.col("size").alias("other_size"), F.explode("common").alias("user_name")))
    jaccard = F.col("n_shared") / (F.col("size") + F.col("other_size") - F.col("n_shared"))
    alike = Window.partitionBy("common", "size").orderBy(F.desc("jaccard"), "other")
    partners = (machines.select("common", "size").distinct().withColumn("user_name", F.explode("common"))
                .join(heads, "user_name").groupBy("common", "size", "other", "other_size").agg(F.count("*").alias("n_shared"))
                .withColumn("jaccard", jaccard).withColumn("_no", F.row_number().over(alike)).where(F.col("_no") <= k + 1))
    through_common = (machines.join(partners, ["common", "size"]).where("source <> other")
                      .select("source", "other", "size", "other_size", "n_shared"))

    best = Window.partitionBy("source").orderBy(F.desc("jaccard"), "other")
    return (met.unionByName(through_common).groupBy("source", "other", "size", "other_size").agg(F.max("n_shared").alias("n_shared"))
            .withColumn("jaccard", jaccard).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("source", F.col("rank").cast("bigint").alias("rank"), F.col("other").alias("other_source"), "n_shared", "jaccard"))


# Reference SQL (DuckDB dialect): every two machines with a user in common.
SOURCE_SIMILARITY_TOP_SQL = PARSED_LINES_SQL + """
, users AS (SELECT DISTINCT source, user_name FROM parsed WHERE is_start AND user_name IS NOT NULL),
sizes AS (SELECT source, count(*) AS size FROM users GROUP BY source),
pairs AS (
  SELECT a.source, b.source AS other_source, count(*) AS n_shared
  FROM users a JOIN users b ON a.user_name = b.user_name AND a.source <> b.source GROUP BY ALL),
scored AS (
  SELECT p.*, n_shared / (a.size + b.size - n_shared) AS jaccard
  FROM pairs p JOIN sizes a ON a.source = p.source JOIN sizes b ON b.source = p.other_source)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY jaccard DESC, other_source) AS rank,
       other_source, n_shared, jaccard
FROM scored QUALIFY rank <= 5
"""
