"""Streaming jobs: equality with the batch queries, resume after a stop, batch-boundary behaviour."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railwatch import jobs
from railwatch.operators import headways
from railwatch.operators.dedup import dedup_departures
from railwatch.plans.alerts import gap_alert
from railwatch.sources.tables import read_table
from railwatch.streaming import jobs as stream_jobs
from railwatch.streaming import metrics as stream_metrics
from railwatch.streaming import volume
from railwatch.streaming.sources import read_stream_table
from tests.conftest import data_root
from tests.oracle import assert_matches

ONCE = {"availableNow": True}


def land_parts(src_file: str, folder: str, name: str, parts: int, sort_by: list[str] | None = None) -> list[str]:
    """Copy a table into ``parts`` files under ``<folder>/<name>.parquet/``, in ``sort_by`` order."""
    table = pq.read_table(src_file)
    if sort_by:
        table = table.sort_by([(c, "ascending") for c in sort_by])
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(folder, f"part-{i:03d}.parquet.staged")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def publish(staged: str, folder: str, name: str) -> None:
    """Move one staged part into the landing folder, as a collector would land a file."""
    os.rename(staged, os.path.join(folder, f"{name}.parquet", os.path.basename(staged)[: -len(".staged")]))


@pytest.fixture()
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_volume_stream_resumes_and_matches_sql(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    staged = land_parts(os.path.join(sf001, "departures.parquet"), land, "departures", 3)
    work = str(tmp_path / "work")
    publish(staged[0], land, "departures")
    publish(staged[1], land, "departures")
    q = volume.start_volume_stream(read_stream_table(spark, land, "departures", 1), f"{work}/u", f"{work}/c", ONCE)
    stream_jobs.run_until_idle([q])
    publish(staged[2], land, "departures")
    q = volume.start_volume_stream(read_stream_table(spark, land, "departures", 1), f"{work}/u", f"{work}/c", ONCE)
    stream_jobs.run_until_idle([q])
    assert spark.read.parquet(f"{work}/u").select("batch_id").distinct().count() == 3
    assert_matches(volume.current_volume(spark, f"{work}/u"), volume.DEPARTURES_PER_15MIN_SQL, sf001)


def test_volume_job_matches_sql(spark, sf001):
    assert_matches(jobs.departures_per_15min_stream(spark, sf001), volume.DEPARTURES_PER_15MIN_SQL, sf001)


def test_microbatch_metrics_one_batch_equals_batch_query(spark, sf001):
    assert_matches(jobs.headway_metrics_microbatch(spark, sf001), headways.DEPARTURE_HEADWAYS_SQL, sf001)


def test_microbatch_metrics_restart_with_batch_boundaries(spark, tmp_path):
    # Made up for the test: one series with gaps 4, 6, 5, 8, 20 minutes, delivered as two batches.
    t0 = 1704110400
    times = [t0, t0 + 240, t0 + 600, t0 + 900, t0 + 1380, t0 + 2580]
    rows = [("s", "r_subway", t, t - 60, "p1", "north") for t in times]
    df = spark.createDataFrame(rows, "station_uri string, route_uri string, dep_ts long, snapshot_ts long, stop_uri string, shape string")
    df = df.withColumn("snapshot_dt", F.lit(None).cast("timestamp_ntz"))
    first = stream_metrics.batch_metrics(df.where(F.col("dep_ts") < t0 + 900)).orderBy("dep_ts").collect()
    second = stream_metrics.batch_metrics(df.where(F.col("dep_ts") >= t0 + 900)).orderBy("dep_ts").collect()
    assert [r.headway_mins for r in first] == [None, 4.0, 6.0]
    assert [r.headway_mins for r in second] == [None, 8.0, 20.0]
    assert all(r.z is None for r in first + second)
    whole = stream_metrics.batch_metrics(df).orderBy("dep_ts").collect()
    assert [r.anomaly for r in whole] == [None, None, None, False, False, True]
    assert round(whole[-1].z, 6) == 8.343946


def _continuous_reference(rows: list[dict]) -> list[tuple]:
    """The continuous rule applied to the whole input at once, in arrival order."""
    from railwatch.streaming.metrics import _mean_std, _minutes

    key = lambda r: tuple((v is not None, v) for v in (r["ts"], r["snapshot_ts"], r["station_uri"], r["route_uri"], r["dep_ts"], r["stop_uri"], r["shape"], r["snapshot_dt"]))
    state, out = {}, []
    for r in sorted(rows, key=key):
        if r["dep_ts"] is None:
            continue
        s = state.setdefault((r["route_uri"], r["station_uri"]), {"last": None, "listed": set(), "recent": []})
        ident = (r["stop_uri"], r["shape"])
        if s["last"] is not None and (r["dep_ts"] < s["last"] or (r["dep_ts"] == s["last"] and ident in s["listed"])):
            continue
        hw = None if s["last"] is None else _minutes(r["dep_ts"], s["last"])
        mean, std = _mean_std([v for v in s["recent"][-10:] if v is not None])
        z = None if hw is None or mean is None or std is None or std == 0 else (hw - mean) / std
        out.append((r["station_uri"], r["route_uri"], r["dep_ts"], hw, mean, std, z, None if z is None else abs(z) > 3))
        s["recent"] = (s["recent"] + [hw])[-10:]
        if s["last"] is None or r["dep_ts"] > s["last"]:
            s["listed"] = set()
        s["last"] = r["dep_ts"]
        s["listed"].add(ident)
    return out


def _rounded(rows):
    def cell(v):
        return (v is not None, round(v, 6) if isinstance(v, float) else v)

    return sorted(tuple(cell(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_continuous_metrics_independent_of_batches(spark, tmp_path, folder):
    src = os.path.join(data_root(), folder, "departures.parquet")
    table = pq.read_table(src)
    want = _rounded(_continuous_reference(table.to_pylist()))
    land = str(tmp_path / "land")
    staged = land_parts(src, land, "departures", 4, sort_by=["ts"])
    for p in staged:
        publish(p, land, "departures")
    work = str(tmp_path / "work")
    q = stream_metrics.start_continuous_metrics(read_stream_table(spark, land, "departures", 1), f"{work}/m", f"{work}/c", ONCE)
    stream_jobs.run_until_idle([q])
    got = spark.read.parquet(f"{work}/m").select(
        "station_uri", "route_uri", "dep_ts", "headway_mins", "roll_mean", "roll_std", "z", "anomaly"
    ).collect()
    assert _rounded([tuple(r) for r in got]) == want


def test_continuous_equals_batch_over_dedup_for_ordered_input(spark, tmp_path):
    # Made up for the test: departures listed by several polls, arriving in departure-time order.
    rows = []
    t0 = 1704110400
    for i in range(40):
        dep = t0 + i * 300 + (i % 3) * 17
        for poll in range(3):
            seen = dep - 900 + poll * 120
            rows.append(("st", "p1", "L1_subway", "Line 1", dep, "north", "st", None, seen, seen))
    schema = (
        "station_uri string, stop_uri string, route_uri string, route_name string, dep_ts long, shape string, "
        "uri string, time long, snapshot_ts long, seen long"
    )
    df = spark.createDataFrame(rows, schema)
    # Arrival order follows departure order; the repeats of a departure arrive right after it.
    poll = ((F.col("seen") - F.col("dep_ts") + 900) / 120).cast("long")
    df = df.withColumn("ts", F.timestamp_seconds(F.col("dep_ts") + poll))
    df = df.withColumn("snapshot_dt", F.lit(None).cast("timestamp_ntz")).drop("seen")
    land = str(tmp_path / "land" / "departures.parquet")
    df.select(*read_table(spark, data_root() + "/sf0.01", "departures").columns).orderBy("ts").write.parquet(land)
    work = str(tmp_path / "work")
    q = stream_metrics.start_continuous_metrics(
        read_stream_table(spark, str(tmp_path / "land"), "departures"), f"{work}/m", f"{work}/c", ONCE
    )
    stream_jobs.run_until_idle([q])
    got = spark.read.parquet(f"{work}/m").select("dep_ts", "headway_mins", "roll_mean", "z").collect()
    batch = headways.departure_headways(dedup_departures(spark.read.parquet(land))).select(
        "dep_ts", "headway_mins", "roll_mean", "z"
    ).collect()
    assert _rounded([tuple(r) for r in got]) == _rounded([tuple(r) for r in batch])


def test_snapshot_job_resumes_without_loss_or_duplicates(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    staged = land_parts(os.path.join(sf001, "feed_messages.parquet"), land, "feed_messages", 3,
                        sort_by=["kafka_partition", "kafka_offset"])
    work = str(tmp_path / "work")
    for i, p in enumerate(staged):
        publish(p, land, "feed_messages")
        stream = read_stream_table(spark, land, "feed_messages", 1)
        stream_jobs.run_until_idle(stream_jobs.start_snapshot_job(stream, f"{work}/t", f"{work}/c", ONCE))
    deps = spark.read.parquet(f"{work}/t/departures")
    want = jobs.flatten_snapshot_messages(spark, sf001)
    cols = [c for c in want.columns if c != "ts"]
    assert deps.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(deps.select(*cols)).count() == 0
    raw = spark.read.parquet(f"{work}/t/raw").select("raw_json")
    want_raw = jobs.archive_raw_messages(spark, sf001).select("raw_json")
    assert raw.exceptAll(want_raw).count() == 0 and want_raw.exceptAll(raw).count() == 0
    metrics = spark.read.parquet(f"{work}/t/metrics")
    assert metrics.count() == deps.count()
    assert metrics.select("batch_id").distinct().count() == 3


def test_poll_publisher_resumes_without_duplicates(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    staged = land_parts(os.path.join(sf001, "feed_polls.parquet"), land, "feed_polls", 2)
    work = str(tmp_path / "work")
    for p in staged:
        publish(p, land, "feed_polls")
        q = stream_jobs.start_poll_publisher(read_stream_table(spark, land, "feed_polls"), f"{work}/topic", f"{work}/c", trigger=ONCE)
        stream_jobs.run_until_idle([q])
    got = spark.read.parquet(f"{work}/topic")
    want = jobs.wrap_feed_documents(spark, sf001)
    assert got.count() == want.count() == got.select("poll_id").distinct().count()
    assert got.select("poll_id", "value").exceptAll(want.select("poll_id", "value")).count() == 0


def test_recurring_gap_check_answers_every_tick(spark, tiny, tmp_path):
    res = sorted(jobs.recurring_gap_stream(spark, tiny, work=str(tmp_path / "w")).collect(), key=lambda r: r.as_of)
    dep, met = read_table(spark, tiny, "departures"), read_table(spark, tiny, "headway_metrics")
    lo, hi = dep.agg(F.min(F.unix_seconds("ts")), F.max(F.unix_seconds("ts"))).first()
    assert [r.as_of for r in res] == list(range(lo // 300 * 300, hi + 1, 300))
    hits = [r for r in res if r.alerts]
    for r in (res[0], hits[0], hits[-1]):
        seen = dep.where(F.unix_micros("ts") <= r.as_of * 1_000_000), met.where(F.col("snapshot_ts") <= r.as_of)
        direct = gap_alert(*seen, r.as_of).collect()[0]
        assert (r.ok, r.alerts, r.digest) == (direct.ok, direct.alerts, direct.digest)
    assert spark.read.parquet(str(tmp_path / "w" / "outbox")).count() == len(hits)


def test_recurring_check_catches_up_after_a_stop(spark, tiny, tmp_path):
    start = jobs.departures_now(read_table(spark, tiny, "departures"))
    for due in (start + 400, start + 400, start + 2000):
        q = stream_jobs.start_recurring_check(
            spark, stream_jobs.freshness_check_at(spark, tiny), "freshness", f"{tmp_path}/r", f"{tmp_path}/o",
            f"{tmp_path}/c", "3 minutes", start_ms=start * 1000, trigger=ONCE, due=lambda: due,
        )
        stream_jobs.run_until_idle([q])
    found = sorted(r.as_of for r in spark.read.parquet(f"{tmp_path}/r").collect())
    assert found == list(range(start, start + 2001, 180))


def test_recurring_freshness_writes_one_outbox_row_per_stale_tick(spark, tmp_path):
    from railwatch.streaming.jobs import freshness_check_at, start_recurring_check

    base = os.path.join(data_root(), "sf0.01")
    work = str(tmp_path)
    newest = jobs.departures_now(read_table(spark, base, "departures"))
    start_ms = (newest + 3600) * 1000
    for _ in range(2):
        q = start_recurring_check(spark, freshness_check_at(spark, base), "freshness", f"{work}/r", f"{work}/o",
                                  f"{work}/c", "3 minutes", start_ms=start_ms, trigger=ONCE)
        stream_jobs.run_until_idle([q])
    results = spark.read.parquet(f"{work}/r").collect()
    outbox = spark.read.parquet(f"{work}/o").collect()
    assert all(r.status == "stale" for r in results)
    assert len(outbox) == len(results) >= 1
    assert all(o.kind == "freshness" and "STALE" in o.text for o in outbox)


def test_continuous_metrics_resume_state_after_a_stop(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01", "departures.parquet")
    want = _rounded(_continuous_reference(pq.read_table(src).to_pylist()))
    land = str(tmp_path / "land")
    staged = land_parts(src, land, "departures", 4, sort_by=["ts"])
    work = str(tmp_path / "work")
    for group in (staged[:2], staged[2:]):
        for p in group:
            publish(p, land, "departures")
        q = stream_metrics.start_continuous_metrics(
            read_stream_table(spark, land, "departures", 1), f"{work}/m", f"{work}/c", ONCE
        )
        stream_jobs.run_until_idle([q])
    got = spark.read.parquet(f"{work}/m").select(
        "station_uri", "route_uri", "dep_ts", "headway_mins", "roll_mean", "roll_std", "z", "anomaly"
    ).collect()
    assert _rounded([tuple(r) for r in got]) == want


def test_a_job_ends_when_any_output_ends(spark, sf001, tmp_path):
    work = str(tmp_path)
    stream = read_stream_table(spark, sf001, "feed_polls")
    short = stream_jobs.start_poll_publisher(stream, f"{work}/a", f"{work}/ca", trigger=ONCE)
    long_running = stream_jobs.start_poll_publisher(
        read_stream_table(spark, sf001, "feed_polls"), f"{work}/b", f"{work}/cb", trigger={"processingTime": "1 hour"}
    )
    stream_jobs.await_any(spark, [short, long_running])
    assert not short.isActive and not long_running.isActive


def test_microbatch_metrics_can_collapse_repolls(spark):
    # Made up for the test: three departures, each listed by two polls.
    t0 = 1704110400
    rows = []
    for t in (t0, t0 + 300, t0 + 600):
        for poll in (0, 1):
            rows.append((None, None, t - 300 + 60 * poll, None, "s", "p1", "r_subway", "R", t, "north", None))
    from railwatch.schemas import DEPARTURES

    df = spark.createDataFrame(rows, DEPARTURES)
    plain = [r.headway_mins for r in stream_metrics.batch_metrics(df).orderBy("dep_ts", "snapshot_ts").collect()]
    collapsed = [r.headway_mins for r in stream_metrics.batch_metrics(df, dedup=True).orderBy("dep_ts").collect()]
    assert plain == [None, 0.0, 5.0, 0.0, 5.0, 0.0]
    assert collapsed == [None, 5.0, 5.0]
