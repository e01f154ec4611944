"""Inventory, de-duplication and metrics analytics queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from railwatch import jobs
from railwatch.operators import dedup, headways
from railwatch.plans import analytics, inventory
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    ("dedup_departures", jobs.dedup_departures, dedup.DEDUP_DEPARTURES_SQL),
    ("upsert_departures", jobs.upsert_departures, dedup.UPSERT_DEPARTURES_SQL),
    ("direction_headways", jobs.direction_headways, headways.DIRECTION_HEADWAYS_SQL),
    ("stop_level_headways", jobs.stop_level_headways, headways.STOP_LEVEL_HEADWAYS_SQL),
    ("station_route_inventory", jobs.station_route_inventory, inventory.STATION_ROUTE_INVENTORY_SQL),
    ("service_span_by_pair_day", jobs.service_span_by_pair_day, inventory.SERVICE_SPAN_BY_PAIR_DAY_SQL),
    ("snapshot_coverage_hourly", jobs.snapshot_coverage_hourly, inventory.SNAPSHOT_COVERAGE_HOURLY_SQL),
    ("route_name_conflicts", jobs.route_name_conflicts, inventory.ROUTE_NAME_CONFLICTS_SQL),
    ("repoll_multiplicity", jobs.repoll_multiplicity, inventory.REPOLL_MULTIPLICITY_SQL),
    ("snapshot_poll_gaps", jobs.snapshot_poll_gaps, inventory.SNAPSHOT_POLL_GAPS_SQL),
    ("late_batches_by_station", jobs.late_batches_by_station, inventory.LATE_BATCHES_BY_STATION_SQL),
    ("station_freshness", jobs.station_freshness, inventory.STATION_FRESHNESS_SQL),
    ("stale_pairs", jobs.stale_pairs, inventory.STALE_PAIRS_SQL),
    ("partition_departures_by_date", jobs.partition_departures_by_date, inventory.PARTITION_DEPARTURES_BY_DATE_SQL),
    ("headway_summary_by_pair", jobs.headway_summary_by_pair, analytics.HEADWAY_SUMMARY_BY_PAIR_SQL),
    ("headway_summary_by_route_day", jobs.headway_summary_by_route_day, analytics.HEADWAY_SUMMARY_BY_ROUTE_DAY_SQL),
    ("hourly_headway_profile", jobs.hourly_headway_profile, analytics.HOURLY_HEADWAY_PROFILE_SQL),
    ("anomaly_counts_by_pair_day", jobs.anomaly_counts_by_pair_day, analytics.ANOMALY_COUNTS_BY_PAIR_DAY_SQL),
    ("anomaly_rate_by_route", jobs.anomaly_rate_by_route, analytics.ANOMALY_RATE_BY_ROUTE_SQL),
    ("headway_p95_by_pair", jobs.headway_p95_by_pair, analytics.HEADWAY_P95_BY_PAIR_SQL),
    ("longest_headways", jobs.longest_headways, analytics.LONGEST_HEADWAYS_SQL),
    ("headway_histogram_by_route", jobs.headway_histogram_by_route, analytics.HEADWAY_HISTOGRAM_BY_ROUTE_SQL),
    ("dedup_metric_replays", jobs.dedup_metric_replays, analytics.DEDUP_METRIC_REPLAYS_SQL),
    ("audit_stored_metrics", jobs.audit_stored_metrics, analytics.AUDIT_STORED_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_matches(job(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_headways_match_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_matches(jobs.departure_headways_dedup(spark, base), headways.DEPARTURE_HEADWAYS_DEDUP_SQL, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bunching_matches_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_matches(jobs.bunching_by_direction_day(spark, base), inventory.BUNCHING_BY_DIRECTION_DAY_SQL, base)


def test_upsert_in_batches_equals_one_merge_and_reruns_are_safe(spark, tmp_path):
    from pyspark.sql import functions as F

    from railwatch.operators.dedup import read_merged, upsert_batch
    from railwatch.sources.tables import read_table

    base = os.path.join(data_root(), "odd")
    dep = read_table(spark, base, "departures")
    bounds = dep.agg(F.expr("percentile_approx(unix_micros(ts), array(0.33, 0.66))")).first()[0]
    parts = [
        dep.where(F.unix_micros("ts") <= bounds[0]),
        dep.where((F.unix_micros("ts") > bounds[0]) & (F.unix_micros("ts") <= bounds[1])),
        dep.where(F.unix_micros("ts") > bounds[1]),
    ]
    table = str(tmp_path / "merged")
    for i, part in enumerate(parts, start=1):
        upsert_batch(spark, table, part, i)
    upsert_batch(spark, table, parts[1], 2)
    upsert_batch(spark, table, parts[2], 3)
    assert_matches(read_merged(spark, table), dedup.UPSERT_DEPARTURES_SQL, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regularity_matches_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    n = assert_matches(
        jobs.headway_regularity_by_direction_day(spark, base), inventory.HEADWAY_REGULARITY_BY_DIRECTION_DAY_SQL, base
    )
    assert n > 0
