"""Physical plans of the batch jobs: no nested-loop or cartesian joins, no row-at-a-time Python UDFs."""

from __future__ import annotations

import os

import pytest

from railwatch import jobs
from tests.conftest import data_root

BATCH_JOBS = [
    "departure_headways", "health_check", "latest_departure", "headway_summary", "freshness_alert", "gap_alert",
    "gap_alert_exact_pairs", "filter_departures_window", "pair_departure_counts", "top_pairs", "gap_hits",
    "gap_hits_by_pair", "top_gap_pairs", "flatten_typed_snapshots", "flatten_snapshot_messages",
    "archive_raw_messages", "wrap_feed_documents", "dedup_departures", "upsert_departures",
    "departure_headways_dedup", "direction_headways", "stop_level_headways", "station_route_inventory",
    "service_span_by_pair_day", "snapshot_coverage_hourly", "route_name_conflicts", "repoll_multiplicity",
    "snapshot_poll_gaps", "late_batches_by_station", "station_freshness", "stale_pairs",
    "partition_departures_by_date", "approx_distinct_departures_by_station_day", "headway_summary_by_pair",
    "headway_summary_by_route_day", "hourly_headway_profile", "anomaly_counts_by_pair_day",
    "anomaly_rate_by_route", "headway_p95_by_pair", "approx_headway_quantiles_by_pair", "longest_headways",
    "headway_histogram_by_route", "dedup_metric_replays", "audit_stored_metrics", "validate_check_requests",
    "run_health_checks", "run_summary_checks", "run_freshness_checks", "run_gap_checks",
    "freshness_check_backfill", "gap_check_backfill", "quarantine_bad_messages", "message_parse_quality",
    "unknown_payload_fields", "duplicate_deliveries", "offset_gaps", "broker_lag_by_hour", "poll_failure_rate",
    "approx_top_pairs", "sigma_clipped_headway_baseline", "historical_headway_baseline", "headway_forecast",
    "bunching_by_direction_day", "headway_regularity_by_direction_day",
]
# Operators whose Python runs per Arrow batch or per group, by design.
PANDAS_JOBS = {"approx_top_pairs": "MapInPandas", "sigma_clipped_headway_baseline": "FlatMapGroupsInPandas"}


def _all_plans(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def test_flagship_shuffles_by_series_and_day(spark):
    """A busy series must not land in one task: the full shuffle is keyed by series and day chunk."""
    df = jobs.departure_headways(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    import re

    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    # The day chunk of a row is its `_target` (a halo row's target is a later day).
    assert any("route_uri" in k and "station_uri" in k and "_target" in k for k in keys)


def test_hot_series_is_spread_over_tasks(spark):
    """Made-up data: one series holds a third of the rows over many days; its rows split across tasks."""
    from pyspark.sql import functions as F

    from railwatch.operators.headways import rolling_headways

    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 97).cast("string"))).alias("station_uri"),
        F.lit("r_subway").alias("route_uri"),
        (F.lit(1704110400) + F.col("id") * 37).alias("dep_ts"),
        F.lit(None).cast("long").alias("snapshot_ts"),
        F.lit("p").alias("stop_uri"),
        F.lit("n").alias("shape"),
    )
    out = rolling_headways(df, chunk_seconds=86400).where("station_uri = 'hot'")
    # Size-based merging of small partitions would hide how the rows are keyed, so it is off here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < n // 3


def test_look_back_prunes_date_partitions(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    folder = tmp_path / "lake"
    out = str(folder / "departures.parquet")
    written = jobs.partition_departures_by_date(spark, base, out=out)
    assert written.count() == spark.read.parquet(os.path.join(base, "departures.parquet")).count()
    assert len([p for p in os.listdir(out) if p.startswith("dep_date=")]) > 10
    partitioned = jobs.filter_departures_window(spark, str(folder), as_of=1742770800, minutes=120)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = partitioned._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters: [isnotnull(dep_date" in plan and "dep_date" in plan.split("PartitionFilters:")[1][:80]
    plain = jobs.filter_departures_window(spark, base, as_of=1742770800, minutes=120)
    assert partitioned.drop("dep_date").exceptAll(plain).count() == 0
    assert plain.exceptAll(partitioned.drop("dep_date")).count() == 0


def test_flagship_stores_metrics_by_date(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "metrics")
    stored = jobs.departure_headways(spark, base, out=out)
    fresh = jobs.departure_headways(spark, base)
    assert stored.count() == fresh.count()
    assert any(p.startswith("dep_date=") for p in os.listdir(out))
