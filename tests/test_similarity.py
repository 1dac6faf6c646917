"""The most similar machines do not depend on which users count as common."""

from __future__ import annotations

import pytest

from logloom.operators import similarity
from logloom.sources import tables
from tests.compare import assert_same_bag
from tests.conftest import duck_for


@pytest.mark.parametrize("common", [0, 2, 10])
def test_common_users_change_nothing(spark, data_root, common):
    folder = f"{data_root}/sf0.01"
    got = similarity.source_similarity_top(tables.log_lines(spark, folder), common=common)
    assert_same_bag(got, duck_for(folder).execute(similarity.SOURCE_SIMILARITY_TOP_SQL).fetchall())


def test_machines_sharing_a_common_user_are_not_paired(spark):
    """2,000 made-up machines with root and one user of their own: rows stay in proportion to machines."""
    lines = spark.range(4000).selectExpr(
        "id AS line_id", "concat('m', id div 2) AS source", "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
        "concat('Starting Session 1 of user ', if(id % 2 = 0, 'root', concat('u', id)), '.') AS line")
    rows = similarity.source_similarity_top(lines).collect()
    assert len(rows) == 10_000 and {r["jaccard"] for r in rows} == {1 / 3}
    assert [r["other_source"] for r in sorted(rows, key=lambda r: r["rank"]) if r["source"] == "m7"] == ["m0", "m1", "m10", "m100", "m1000"]
