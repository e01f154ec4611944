"""Ingest jobs store what they make, and a repeated run replaces its own rows."""

from __future__ import annotations

import json

import pytest

from railwatch import jobs


def counts(spark, path):
    return {r["batch_id"]: r["count"] for r in spark.read.parquet(path).groupBy("batch_id").count().collect()}


@pytest.mark.parametrize("job", [jobs.archive_raw_messages, jobs.flatten_snapshot_messages, jobs.quarantine_bad_messages])
def test_a_second_run_adds_and_a_repeated_one_replaces(spark, tiny, tmp_path, job):
    out, expected = str(tmp_path / "table"), job(spark, tiny).count()
    for run in (1, 2, 1):
        stored = job(spark, tiny, out=out, run=run)
        assert stored.count() == expected and stored.columns == job(spark, tiny).columns
    assert expected and counts(spark, out) == {1: expected, 2: expected}


def test_flattening_archives_every_message(spark, tiny, tmp_path):
    archive, out = str(tmp_path / "raw"), str(tmp_path / "departures")
    for _ in range(2):
        jobs.flatten_snapshot_messages(spark, tiny, archive=archive, out=out)
    assert counts(spark, archive) == {0: spark.read.parquet(f"{tiny}/feed_messages.parquet").count()}


def test_envelopes_are_published_under_the_key(spark, tiny, tmp_path):
    topic = str(tmp_path / "topic")
    for _ in range(2):
        envelopes = jobs.wrap_feed_documents(spark, tiny, topic=topic, key="collector").collect()
    records = spark.read.parquet(topic).collect()
    assert {bytes(r["key"]) for r in records} == {b"collector"}
    assert sorted(bytes(r["value"]).decode() for r in records) == sorted(r["value"] for r in envelopes)
    assert {"snapshot_ts", "station_uri", "payload"} == set(json.loads(records[0]["value"]))
