"""The log of batches: what is read, what a stop leaves, and open sessions over any split into runs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from logloom.streaming import core, levels, queries
from tests.compare import assert_same_bag
from tests.conftest import duck_for


def test_reads_stay_few_however_many_batches():
    assert levels.level_folders(347) == (
        [f"level-0/{i}" for i in range(340, 347)] + [f"level-1/{i}" for i in range(30, 34)] + [f"level-2/{i}" for i in range(3)])
    assert max(len(levels.level_folders(n)) for n in range(1, 1001)) == 27 and levels.level_folders(1000) == ["level-3/0"]


def test_merged_batches_and_a_stop_during_a_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(levels, "MERGED", 3)
    log = levels.BatchLog(str(tmp_path / "log"), levels.totals(["k"], ["n"]))
    state = lambda: {r["k"]: r["n"] for r in log.read(spark).collect()}
    batch = lambda i: spark.createDataFrame([(i % 4, i), (9, 1)], "k long, n long")
    for i in range(8):
        log.write(batch(i), i)
    before = {0: 4, 1: 6, 2: 8, 3: 10, 9: 8}
    assert state() == before

    def stop(rows):
        raise InterruptedError

    broken = levels.BatchLog(log.path, stop)
    with pytest.raises(InterruptedError):
        broken.write(batch(8), 8)
    assert state() == before
    log.write(batch(8), 8)
    assert state() == before | {0: 12, 9: 9} and levels.level_folders(9) == ["level-2/0"]


def test_the_newest_row_counts_even_if_its_values_are_null(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("b", 1, 7)], "k string, epoch int, n int")
    assert {tuple(r) for r in levels.newest("k")(rows).select("k", "n").collect()} == {("a", None), ("b", 7)}


@pytest.mark.parametrize("order", [["starts", "closes"], ["closes", "starts"], ["starts", "closes", "starts", "closes"]])
def test_open_sessions_do_not_depend_on_the_split_into_runs(spark, data_root, tmp_path, order):
    """Each run finds new files of one table only: all closes first, all starts first, or by turns."""
    names = {"starts": "log_lines", "closes": "logind_lines"}
    tables = {kind: pq.read_table(f"{data_root}/odd/{name}.parquet") for kind, name in names.items()}
    for kind in names:
        (tmp_path / kind).mkdir()
    for i, kind in enumerate(order):
        runs = order.count(kind)
        size = -(-tables[kind].num_rows // runs)
        pq.write_table(tables[kind].slice(order[:i].count(kind) * size, size), tmp_path / kind / f"{i}.parquet")
        queries.start_open_sessions(*[core.line_stream(spark, str(tmp_path / k)) for k in names], str(tmp_path / "state"))
    want = duck_for(f"{data_root}/odd").execute(queries.STREAM_OPEN_SESSIONS_SQL).fetchall()
    assert want
    assert_same_bag(queries.read_open_sessions(spark, str(tmp_path / "state")), want)
