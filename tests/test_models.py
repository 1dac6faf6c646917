"""Learned analyses: brute-force checks, invariants and a held-out forecast."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom.operators import approx, errors, graph, models
from logloom.operators.parse import parse_logs


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/log_lines.parquet")


def test_components_match_union_find(lines):
    edges = graph.access_edges(lines).collect()
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(e["src"]), find(e["dst"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {}
    for nodes in members.values():
        smallest = min(nodes)
        for n in nodes:
            want[n] = (smallest, len(nodes))
    got = {("u:" if r["node_kind"] == "user" else "h:") + r["name"]: (r["component"], r["n_nodes"])
           for r in graph.user_host_components(lines).collect()}
    assert got == want


def test_templates_with_optional_words_are_joined(spark):
    """Made-up messages of three kinds, two of them with words that some messages lack."""
    texts = ([f"app: error while saving file f{i} to disk" for i in range(5)]
             + [f"app: error while saving file f{i} to disk after {i} retries" for i in range(4)]
             + [f"app: error while saving file f{i} to local disk after {i} retries" for i in range(3)]
             + [f"app: error in mail queue of host h{i}" for i in range(2)] + ["app: error", "app: error again"])
    lines = spark.createDataFrame([(i, "a" if i % 2 else "b", f"Mar 01 10:00:00 h {text}", None)
                                   for i, text in enumerate(texts)],
                                  "line_id long, source string, line string, received_at timestamp_ntz")
    found = {}
    for r in models.error_template_mining(lines, min_share=0.05).collect():
        n, optional = found.get(r["template"], (0, None))
        found[r["template"]] = n + r["n_lines"], r["optional"]
    assert found == {
        "app: error while saving file <*> to local disk after <*> retries": (12, ["after <*> retries", "local"]),
        "app: error in mail queue of host <*>": (2, []), "app: error": (1, []), "app: error again": (1, [])}


def test_templates_cover_every_error_line_once(lines):
    got = models.error_template_mining(lines)
    per_source = {r["source"]: r["n"] for r in got.groupBy("source")
                  .agg(F.sum("n_lines").alias("n")).collect()}
    want = {r["source"]: r["n"] for r in errors.error_messages(lines).groupBy("source")
            .agg(F.count("*").alias("n")).collect()}
    assert per_source == want
    for r in got.collect():
        pattern = "^" + r" +".join(r"\S+" if t == "<*>" else re.escape(t)
                                  for t in r["template"].split(" ")) + "$"
        assert re.match(pattern, r["example"].strip(" ")), (r["template"], r["example"])


def test_error_rate_baseline_is_all_earlier_hours(lines):
    got = models.error_rate_anomalies(lines).toPandas()
    hourly = approx.hourly_error_counts(lines).toPandas()
    assert len(got) == len(hourly)
    source = got["source"].iloc[0]
    mine = got[got["source"] == source].sort_values("hour").reset_index(drop=True)
    for i in range(0, len(mine), max(1, len(mine) // 25)):
        hour = mine.loc[i, "hour"]
        past = mine[mine["hour"] < hour]
        assert mine.loc[i, "baseline_hours"] == len(past)
        if len(past):
            assert math.isclose(mine.loc[i, "baseline_mean"], past["n_errors"].mean())


def test_login_scores_are_probabilities(lines):
    got = models.login_time_anomalies(lines).toPandas()
    starts = (parse_logs(lines).where("is_start AND user_name IS NOT NULL "
                                      "AND event_ts IS NOT NULL").count())
    assert len(got) == starts
    assert ((got["p_hour"] > 0) & (got["p_hour"] <= 1)).all()
    assert ((got["p_source"] > 0) & (got["p_source"] <= 1)).all()


def test_forecast_beats_zero_on_held_out_week(spark, lines):
    daily = models.daily_error_counts(lines).toPandas()
    last = daily["day"].max()
    cut = last - pd.Timedelta(days=7)
    train = parse_logs(lines).where(F.to_date("event_ts") <= F.lit(cut)).select("line_id")
    fc = models.error_count_forecast(lines.join(train, "line_id", "left_semi"))
    fc = fc.toPandas()
    assert (fc["lower"] <= fc["forecast"]).all() and (fc["forecast"] <= fc["upper"]).all()
    actual = daily[daily["day"] > cut]
    merged = fc.merge(actual, on=["source", "day"])
    assert len(merged) > 0
    model_err = (merged["forecast"] - merged["n_errors"]).abs().mean()
    zero_err = merged["n_errors"].abs().mean()
    assert model_err < zero_err


def test_components_settle_on_a_long_chain(spark):
    # a path of 300 nodes needs many rounds without label jumping
    names = [f"n{i:04d}" for i in range(300)]
    pairs = list(zip(names[:-1], names[1:]))
    rows = pairs + [(b, a) for a, b in pairs] + [("x1", "x2"), ("x2", "x1")]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING")
    got = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert all(got[n] == "n0000" for n in names)
    assert got["x1"] == got["x2"] == "x1"
