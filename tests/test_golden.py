"""Golden cases on small rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from railwatch.functions.columns import local_wallclock
from railwatch.operators.headways import departure_headways
from railwatch.plans.alerts import gap_alert
from railwatch.schemas import DEPARTURES, HEADWAY_METRICS

T0 = 1704110400

NESTED = {
    "snapshot_ts": 1704110400, "station_uri": "central_station",
    "payload": {"uri": "central_station", "time": 1704110400, "extra": "ignored", "stops": [
        {"uri": "platform_1", "routes": [
            {"uri": "line1_subway", "name": "Line 1", "stop_times": [
                {"departure_timestamp": 1704110520, "shape": "north"},
                {"departure_timestamp": 1704110820, "shape": "south"}]},
            {"uri": "97_bus", "stop_times": [{"departure_timestamp": 1704110600}]},
            {"uri": "xsubway", "stop_times": [{"departure_timestamp": 1704110601}]},
            {"uri": "line4_SUBWAY", "stop_times": [{"departure_timestamp": 1704110602}]},
            {"uri": None, "stop_times": [{"departure_timestamp": 1704110603}]},
            {"uri": "line3_subway", "stop_times": []}]},
        {"uri": "platform_2", "routes": [
            {"uri": "line2_subway", "name": "Line 2", "stop_times": [
                {"departure_timestamp": 1704110700, "shape": "east"}]}]},
        {"uri": "platform_3", "routes": []},
        {"uri": "platform_4", "routes": None}]},
}


def messages(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def _envelope(stop_times, snapshot_ts=T0):
    return json.dumps({"snapshot_ts": snapshot_ts, "station_uri": "s", "payload": {"stops": [
        {"uri": "p", "routes": [{"uri": "a_subway", "name": "A", "stop_times": stop_times}]}]}})


def series(spark, gaps_minutes, station="s", route="r_subway"):
    times, t = [T0], T0
    for g in gaps_minutes:
        t += int(g * 60)
        times.append(t)
    rows = [(None, None, t - 30, None, station, "p1", route, "R", t, "north", None) for t in times]
    return spark.createDataFrame(rows, DEPARTURES)


def metrics_of(spark, gaps):
    return departure_headways(series(spark, gaps)).orderBy("dep_ts")


def test_repolled_departures_give_zero_headways(spark):
    rows = []
    for k, t in enumerate([T0, T0 + 300, T0 + 600]):
        for poll in (0, 1):
            rows.append((None, None, t - 300 + poll * 60, None, "s", "p1", "r_subway", "R", t, "north", None))
    out = departure_headways(spark.createDataFrame(rows, DEPARTURES)).orderBy("dep_ts", "snapshot_ts").collect()
    assert [r.headway_mins for r in out] == [None, 0.0, 5.0, 0.0, 5.0, 0.0]


def _metric_rows(spark, values):
    rows = [("s", "r", T0 + i, v, None, None, None, None, T0, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, HEADWAY_METRICS)


def _pairs_case(spark, hits_on=("A", "r1")):
    deps = []
    for (st, rt), n in {("A", "r1"): 5, ("B", "r2"): 4, ("A", "r2"): 2, ("C", "r1"): 1}.items():
        deps += [(None, None, T0, None, st, "p", rt, "R", T0 + 60 * i, None, None) for i in range(n)]
    met = []
    for st, rt in [("A", "r1"), ("B", "r2"), ("A", "r2"), ("C", "r1"), ("B", "r1")]:
        met.append((st, rt, T0 + 100, 30.0, 5.0, 1.0, 25.0, True, T0, None))
    return spark.createDataFrame(deps, DEPARTURES), spark.createDataFrame(met, HEADWAY_METRICS)


def test_pair_selection(spark):
    deps, met = _pairs_case(spark)
    as_of = T0 + 3600
    assert gap_alert(deps, met, as_of, top_n_pairs=2).first().alerts == 4
    assert gap_alert(deps, met, as_of, top_n_pairs=2, exact_pairs=True).first().alerts == 2
    assert gap_alert(deps, met, as_of, top_n_pairs=2, station="C").first().alerts == 1
    assert gap_alert(deps, met, as_of + 10 * 86400, top_n_pairs=2, minutes=1440).first().alerts == 0
    empty_window = gap_alert(deps.where("false"), met, as_of, top_n_pairs=2).first()
    assert empty_window.alerts == 5


def test_digest_keeps_the_latest_ten_oldest_first(spark):
    met = spark.createDataFrame(
        [("A", "r1", T0 + 60 * i, 30.0, 5.0, 1.0, 25.0, True, T0, None) for i in range(12)], HEADWAY_METRICS
    )
    deps = spark.createDataFrame([(None, None, T0, None, "A", "p", "r1", "R", T0, None, None)], DEPARTURES)
    r = gap_alert(deps, met, T0 + 3600).first()
    assert (r.ok, r.alerts) == (False, 12)
    lines = r.digest.split("\n")
    assert len(lines) == 11 and "12 hits" in lines[0]
    assert lines[1].startswith("• `2024-01-01T12:02:00+00:00`") and lines[-1].startswith("• `2024-01-01T12:11:00+00:00`")
    none = gap_alert(deps, met.where("false"), T0 + 3600).first()
    assert (none.ok, none.alerts, none.digest) == (True, 0, None)


def test_daylight_saving(spark):
    df = spark.createDataFrame([(1710053999,), (1710054000,), (1730611800,), (1730615400,)], "t long")
    got = [r.d for r in df.select(local_wallclock("t").alias("d")).orderBy("t").collect()]
    assert got == [dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 3, 0, 0),
                   dt.datetime(2024, 11, 3, 1, 30, 0), dt.datetime(2024, 11, 3, 1, 30, 0)]


def test_plans_use_no_python_udfs(spark):
    deps = series(spark, [4, 6, 5])
    plan = departure_headways(deps)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    exchanges = departure_headways(deps).select(F.col("z"))._jdf.queryExecution().executedPlan().toString()
    assert exchanges.count("Exchange hashpartitioning") >= 1


def test_alert_jobs_write_the_outbox(spark, tmp_path):
    import os

    from railwatch import jobs
    from tests.conftest import data_root

    base = os.path.join(data_root(), "sf0.01")
    outbox = str(tmp_path / "outbox")
    stale = jobs.freshness_alert(spark, base, as_of=1742770800 + 86400, outbox=outbox).first()
    assert stale.status == "stale"
    jobs.freshness_alert(spark, base, as_of=1742740000, outbox=outbox).first()
    rows = spark.read.parquet(outbox).collect()
    assert len(rows) == 1 and rows[0].kind == "freshness" and "STALE" in rows[0].text
    assert json.loads(rows[0].payload)["text"] == rows[0].text
    gap_box = str(tmp_path / "gap_outbox")
    hits = jobs.gap_alert(spark, base, minutes=1440, outbox=gap_box).first()
    if hits.alerts:
        assert spark.read.parquet(gap_box).first().text == hits.digest
    rejected = str(tmp_path / "rejected")
    jobs.run_gap_checks(spark, base, rejected=rejected).count()
    reasons = {r.reason for r in spark.read.parquet(rejected).collect()}
    assert reasons and all(r.startswith("out of range") for r in reasons)


def test_command_line_runs_a_job(spark, tmp_path):
    import os

    from railwatch.__main__ import available_jobs, main
    from tests.conftest import data_root

    assert "departure_headways" in available_jobs() and "gap_alert" in available_jobs()
    out = str(tmp_path / "gap")
    base = os.path.join(data_root(), "sf0.001")
    assert main(["gap_alert", base, "--out", out, "--param", "minutes=1440", "--param", "z=2.5"], spark=spark) == 0
    row = spark.read.parquet(out).first()
    assert row.alerts >= 0 and isinstance(row.ok, bool)
