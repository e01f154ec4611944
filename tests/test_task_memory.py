"""Sorts run on rows that were dealt over all partitions, not on whole file splits or merged partitions."""

from __future__ import annotations

import pytest

from railwatch import jobs
from railwatch.operators import dedup, headways
from railwatch.sources.tables import read_table
from railwatch.streaming.metrics import batch_metrics


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def test_listings_are_dealt_before_they_are_sorted(spark, tiny):
    dep = read_table(spark, tiny, "departures")
    for df in (dedup.dedup_departures(dep), dedup.merge_departures(dedup.empty_merged(spark), dep)):
        plan = _plan(df)
        dealt = max(i for i, line in enumerate(plan) if "Exchange" in line)
        assert not [line for line in plan[dealt:] if "Sort" in line]
        assert sum("Exchange" in line for line in plan) == 1


def test_series_keep_all_their_partitions(spark, tiny):
    plan = _plan(headways.departure_headways(read_table(spark, tiny, "departures")))
    dealt = [line for line in plan if "Exchange" in line and "_target" in line]
    assert dealt and all("REPARTITION_BY_NUM" in line for line in dealt)


def micro_batch(spark, base):
    return batch_metrics(read_table(spark, base, "departures"))


SORTING_JOBS = [
    micro_batch,
    jobs.direction_headways,
    jobs.stop_level_headways,
    jobs.bunching_by_direction_day,
    jobs.dedup_departures,
    jobs.departure_headways_dedup,
    jobs.headway_regularity_by_direction_day,
]


@pytest.mark.parametrize("job", SORTING_JOBS)
def test_no_job_sorts_a_file_split_or_merged_partitions(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert not [line for line in plan if "REPARTITION_BY_COL" in line]
    for scan in (i for i, line in enumerate(plan) if "Scan parquet" in line):
        above = plan[:scan][::-1]
        until_dealt = above[: next(i for i, line in enumerate(above) if "Exchange" in line)]
        assert not [line for line in until_dealt if "Sort" in line]


# The tests' session has 8 shuffle partitions.
LONG_TABLE_JOBS = [
    micro_batch,
    jobs.direction_headways,
    jobs.stop_level_headways,
    jobs.bunching_by_direction_day,
    jobs.dedup_departures,
    jobs.departure_headways_dedup,
    jobs.headway_regularity_by_direction_day,
]


@pytest.mark.parametrize("job", LONG_TABLE_JOBS)
def test_few_shuffle_partitions_do_not_fill_tasks(spark, tiny, job):
    dealt = [line for line in _plan(job(spark, tiny)) if "REPARTITION_BY_NUM" in line]
    assert dealt and all(", 200)" in line for line in dealt)


WIDE_SESSION_JOBS = [
    jobs.direction_headways,
    jobs.stop_level_headways,
    jobs.bunching_by_direction_day,
    jobs.dedup_departures,
    jobs.departure_headways_dedup,
    jobs.headway_regularity_by_direction_day,
]


@pytest.mark.parametrize("job", WIDE_SESSION_JOBS)
def test_many_shuffle_partitions_do_not_gather_file_splits(spark, tiny, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    try:
        dealt = [line for line in _plan(job(spark, tiny)) if "REPARTITION_BY_NUM" in line]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert dealt and all(", 200)" in line for line in dealt)
