"""Incidents at other thresholds, and precursors of bursts that were planted in made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logloom.operators import incidents
from tests.compare import assert_same_bag
from tests.conftest import duck_for


@pytest.mark.parametrize("gap_s, min_errors", [(600, 2), (3600, 1), (7200, 3)])
def test_overlapping_bursts(spark, data_root, gap_s, min_errors):
    folder = f"{data_root}/sf0.01"
    sql = incidents.ERROR_INCIDENTS_SQL.replace("> 120", f"> {gap_s}").replace(">= 20", f">= {min_errors}")
    want = duck_for(folder).execute(sql).fetchall()
    assert len(want) > 1
    got = incidents.error_incidents(spark.read.parquet(f"{folder}/log_lines.parquet"), gap_s, min_errors)
    assert_same_bag(got, want)


def made_up_logs(spark, warned: bool):
    """Three machines with 8 bursts each over ten days; a disk warning stands before each burst, or anywhere."""
    rng = random.Random(5)
    begin, rows = dt.datetime(2026, 3, 1), []

    def write(source, second, text):
        at = begin + dt.timedelta(seconds=second)
        rows.append((len(rows), source, f"{at:%b %d %H:%M:%S} {source} {text}", dt.datetime(2026, 3, 20)))

    for source in ("a1", "b2", "c3"):
        for second in range(0, 864_000, 500):
            write(source, second, f"cron[{second}]: run job {rng.choice(['mail', 'backup', 'index'])}")
        for start in rng.sample(range(10_000, 860_000, 20_000), 8):
            for i in range(6):
                write(source, start + 10 * i, f"app: error {i}")
            write(source, start - rng.randint(20, 590) if warned else rng.randrange(864_000), f"raid: disk {start} slow")
    return spark.createDataFrame(rows, "line_id long, source string, line string, received_at timestamp_ntz")


def test_a_planted_precursor_is_found(spark):
    found = incidents.burst_precursors(made_up_logs(spark, warned=True)).collect()
    assert [(r["kind"], r["n_bursts"], r["n_preceded"], r["n_sources"]) for r in found] == [("raid: disk # slow", 24, 24, 3)]


def test_nothing_precedes_bursts_in_shuffled_logs(spark):
    assert incidents.burst_precursors(made_up_logs(spark, warned=False)).isEmpty()


def test_no_lines(spark):
    lines = made_up_logs(spark, warned=True).where("false")
    assert incidents.burst_precursors(lines).isEmpty() and incidents.error_incidents(lines).isEmpty()
