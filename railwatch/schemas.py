"""Explicit schemas for every table boundary.

The snapshot schema is applied on read with no inference, so unknown payload
fields survive only in the raw archive.
"""

from pyspark.sql import types as T

STOP_TIME = T.StructType(
    [
        T.StructField("departure_timestamp", T.LongType(), True),
        T.StructField("shape", T.StringType(), True),
    ]
)

ROUTE = T.StructType(
    [
        T.StructField("uri", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("stop_times", T.ArrayType(STOP_TIME, True), True),
    ]
)

STOP = T.StructType(
    [
        T.StructField("uri", T.StringType(), True),
        T.StructField("routes", T.ArrayType(ROUTE, True), True),
    ]
)

# One station's departure board at one poll.
FEED_DOCUMENT = T.StructType(
    [
        T.StructField("uri", T.StringType(), True),
        T.StructField("time", T.LongType(), True),
        T.StructField("stops", T.ArrayType(STOP, True), True),
    ]
)

# The envelope published on the snapshot topic.
SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_ts", T.LongType(), True),
        T.StructField("station_uri", T.StringType(), True),
        T.StructField("payload", FEED_DOCUMENT, True),
    ]
)

RAW_ARCHIVE = T.StructType(
    [
        T.StructField("raw_json", T.StringType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
    ]
)

DEPARTURES = T.StructType(
    [
        T.StructField("uri", T.StringType(), True),
        T.StructField("time", T.LongType(), True),
        T.StructField("snapshot_ts", T.LongType(), True),
        T.StructField("snapshot_dt", T.TimestampNTZType(), True),
        T.StructField("station_uri", T.StringType(), True),
        T.StructField("stop_uri", T.StringType(), True),
        T.StructField("route_uri", T.StringType(), True),
        T.StructField("route_name", T.StringType(), True),
        T.StructField("dep_ts", T.LongType(), True),
        T.StructField("shape", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)

HEADWAY_METRICS = T.StructType(
    [
        T.StructField("station_uri", T.StringType(), True),
        T.StructField("route_uri", T.StringType(), True),
        T.StructField("dep_ts", T.LongType(), True),
        T.StructField("headway_mins", T.DoubleType(), True),
        T.StructField("roll_mean", T.DoubleType(), True),
        T.StructField("roll_std", T.DoubleType(), True),
        T.StructField("z", T.DoubleType(), True),
        T.StructField("anomaly", T.BooleanType(), True),
        T.StructField("snapshot_ts", T.LongType(), True),
        T.StructField("snapshot_dt", T.TimestampNTZType(), True),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
    ]
)

FEED_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), True),
        T.StructField("station_uri", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

ALERT_CHECKS = T.StructType(
    [
        T.StructField("check_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("station", T.StringType(), True),
        T.StructField("route", T.StringType(), True),
        T.StructField("minutes", T.IntegerType(), True),
        T.StructField("z", T.DoubleType(), True),
        T.StructField("factor", T.DoubleType(), True),
        T.StructField("top_n_pairs", T.IntegerType(), True),
        T.StructField("thresh_min", T.IntegerType(), True),
    ]
)

# Alert outbox: one row per message that a check wants delivered.
OUTBOX = T.StructType(
    [
        T.StructField("as_of", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "departures": DEPARTURES,
    "headway_metrics": HEADWAY_METRICS,
    "feed_messages": FEED_MESSAGES,
    "feed_polls": FEED_POLLS,
    "alert_checks": ALERT_CHECKS,
    "snapshots": SNAPSHOT,
}

DEPARTURE_COLUMNS = [f.name for f in DEPARTURES.fields]
METRIC_COLUMNS = [f.name for f in HEADWAY_METRICS.fields]
