"""Exact alert messages and their payloads; the hits here are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from railwatch import jobs
from railwatch.sources import sinks

HITS = "check_id long, dep_ts long, station_uri string, route_uri string, headway_mins double, roll_mean double, z double, _w long, minutes int"


def test_posts_of_all_requests(spark, odd, tmp_path):
    posts = jobs.alert_outbox(spark, odd, outbox=str(tmp_path / "box")).collect()
    fresh = jobs.run_freshness_checks(spark, odd).where("status in ('stale', 'empty')").count()
    gaps = jobs.run_gap_checks(spark, odd).where("alerts > 0").count()
    assert len(posts) == fresh + gaps == spark.read.parquet(str(tmp_path / "box")).count()
    for post in posts:
        payload = json.loads(post["payload"])
        assert payload["text"] == post["text"] == "".join(b["text"]["text"] for b in payload["blocks"])


def test_long_texts_take_several_blocks(spark):
    text = "é" * 7000
    payload = json.loads(spark.createDataFrame([(text,)], "t string").select(sinks.post_payload(F.col("t"))).first()[0])
    assert [len(b["text"]["text"]) for b in payload["blocks"]] == [3000, 3000, 1000]


def test_a_replayed_batch_without_rows_clears_its_old_ones(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = spark.range(3)
    sinks.write_batch(rows, path, 1)
    sinks.write_batch(rows, path, 2)
    sinks.write_batch(rows.limit(0), path, 1)
    assert [r["batch_id"] for r in spark.read.parquet(path).collect()] == [2, 2, 2]
