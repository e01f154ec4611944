"""Live service volume: departure rows and distinct departures per pair and 15-minute window.

A streaming aggregation keyed by (station, route, window start) keeps, per
key, the row count and the set of distinct departures seen (a window of one
route at one station holds a few dozen departures, so the set stays small).
There is no watermark: late rows update their window whenever they arrive.
In update mode each micro-batch emits only the keys it changed; the sink
stores those updates per batch (replay-safe) and the current board is the
latest update of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.sources.sinks import write_batch

WINDOW_SECONDS = 900
KEY = ["station_uri", "route_uri", "window_start"]
STORED = "station_uri string, route_uri string, window_start bigint, rows bigint, departures bigint, batch_id bigint"


def windowed_volume(departures: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Rows and distinct (stop, shape, dep_ts) per station, route and window; batch or streaming."""
    rows = departures.where(F.col("dep_ts").isNotNull()).withColumn(
        "window_start", F.col("dep_ts") - F.pmod(F.col("dep_ts"), F.lit(int(window_seconds)))
    )
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set(F.struct("stop_uri", "shape", "dep_ts"))).cast("long").alias("departures"),
    )


def start_volume_stream(departures_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the windowed-volume stream, storing each batch's updated keys under ``out``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    writer = (
        windowed_volume(departures_stream)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()


def current_volume(spark: SparkSession, out: str) -> DataFrame:
    """The latest stored value of every window key."""
    updates = spark.read.schema(STORED).parquet(out)
    latest = F.max_by(F.struct("rows", "departures"), F.col("batch_id"))
    agg = updates.groupBy(*KEY).agg(latest.alias("_v"))
    return agg.select(*KEY, F.col("_v.rows").alias("rows"), F.col("_v.departures").alias("departures"))


# Reference SQL: rows and distinct departures per station, route and 15-minute window.
DEPARTURES_PER_15MIN_SQL = """
SELECT station_uri, route_uri, dep_ts - dep_ts % 900 AS window_start, count(*) AS rows,
       count(DISTINCT {'a': stop_uri, 'b': shape, 'c': dep_ts}) AS departures
FROM departures WHERE dep_ts IS NOT NULL GROUP BY ALL
"""
