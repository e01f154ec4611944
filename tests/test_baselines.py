"""Baselines, forecasts and sketches: plain-Python versions, guarantees and held-out accuracy."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railwatch import jobs
from railwatch.plans import baselines
from tests.conftest import data_root
from tests.oracle import assert_matches

FOLDERS = ["sf0.01", "odd"]


def _clip(values: list[float]) -> tuple:
    kept, rounds = list(values), 0
    for _ in range(20):
        if len(kept) < 2:
            break
        mean, sd = statistics.fmean(kept), statistics.stdev(kept)
        if sd == 0:
            break
        nxt = [v for v in kept if abs(v - mean) <= 3 * sd]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    mean = statistics.fmean(kept) if kept else None
    sd = statistics.stdev(kept) if len(kept) >= 2 else None
    return mean, sd, len(kept), len(values) - len(kept), rounds


@pytest.mark.parametrize("folder", FOLDERS)
def test_sigma_clipping_matches_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    groups = defaultdict(list)
    for r in pq.read_table(os.path.join(base, "headway_metrics.parquet")).to_pylist():
        if r["headway_mins"] is not None:
            groups[(r["station_uri"], r["route_uri"])].append(r["headway_mins"])
    want = {k: _clip(v) for k, v in groups.items()}
    got = {(r.station_uri, r.route_uri): (r.mean, r.sd, r.kept, r.dropped, r.rounds)
           for r in jobs.sigma_clipped_headway_baseline(spark, base).collect()}
    assert got.keys() == want.keys()
    assert any(w[4] > 0 for w in want.values())
    for k, w in want.items():
        g = got[k]
        assert g[2:] == w[2:], (k, g, w)
        assert math.isclose(g[0], w[0], rel_tol=1e-9, abs_tol=1e-9)
        assert (g[1] is None) == (w[1] is None) and (g[1] is None or math.isclose(g[1], w[1], rel_tol=1e-7, abs_tol=1e-9))


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_guarantees(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(base, "departures.parquet"), columns=["station_uri", "route_uri"]).to_pylist()
    true = Counter((r["station_uri"], r["route_uri"]) for r in rows)
    n, phi, eps = len(rows), 0.01, 0.001
    got = {(r.station_uri, r.route_uri): r.est_count for r in jobs.approx_top_pairs(spark, base).collect()}
    for key, c in true.items():
        if c >= phi * n:
            assert key in got
    for key, est in got.items():
        assert true[key] >= (phi - eps) * n
        assert true[key] - eps * n <= est <= true[key]


def test_heavy_hitters_on_many_keys_with_a_hot_key(spark):
    # Made up for the test: one key with a third of the rows and thousands of rare keys.
    rows = [("hot", "r")] * 3000 + [(f"s{i}", "r") for i in range(6000)] + [("warm", None)] * 150
    df = spark.createDataFrame(rows, "station_uri string, route_uri string").repartition(7)
    from railwatch.operators.heavy_hitters import heavy_hitters

    got = {(r.station_uri, r.route_uri): r.est_count for r in heavy_hitters(df, ["station_uri", "route_uri"], 0.01, 0.001).collect()}
    n = len(rows)
    assert ("hot", "r") in got and ("warm", None) in got
    assert 3000 - 0.001 * n <= got[("hot", "r")] <= 3000
    assert all(k in (("hot", "r"), ("warm", None)) for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_historical_baseline_matches_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_matches(jobs.historical_headway_baseline(spark, base), baselines.HISTORICAL_HEADWAY_BASELINE_SQL, base)


def test_historical_baseline_stores_the_fit(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path / "baseline")
    jobs.historical_headway_baseline(spark, base, baseline_out=out).count()
    stored = spark.read.parquet(out)
    assert set(stored.columns) == {"station_uri", "route_uri", "hour", "base_mean", "base_sd"}
    assert stored.count() > 0


def test_forecast_beats_a_flat_baseline_on_held_out_days(spark):
    """Per-headway absolute error over two 3-day folds, each fitted on the history before it."""
    base = os.path.join(data_root(), "sf0.1")
    met = spark.read.parquet(os.path.join(base, "headway_metrics.parquet")).where(
        F.col("headway_mins").isNotNull() & F.col("dep_ts").isNotNull()
    )
    newest = met.agg(F.max("snapshot_ts")).first()[0]
    model_err, flat_err = [], []
    for cutoff in (newest - 6 * 86400, newest - 3 * 86400):
        fc = jobs.headway_forecast(spark, base, cutoff=cutoff, horizon_hours=72)
        held = met.where((F.col("dep_ts") >= cutoff) & (F.col("dep_ts") < cutoff + 3 * 86400)).withColumn(
            "hour_start", F.col("dep_ts") - F.col("dep_ts") % 3600
        )
        flat = met.where(F.col("dep_ts") < cutoff).groupBy("station_uri", "route_uri").agg(
            F.median("headway_mins").alias("flat")
        )
        joined = held.join(fc, ["station_uri", "route_uri", "hour_start"]).join(flat, ["station_uri", "route_uri"])
        errs = joined.agg(
            F.avg(F.abs(F.col("headway_mins") - F.col("expected_headway_mins"))).alias("model"),
            F.avg(F.abs(F.col("headway_mins") - F.col("flat"))).alias("flat"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        assert errs.n > 1000
        model_err.append(errs.model)
        flat_err.append(errs.flat)
    assert sum(model_err) <= sum(flat_err)
