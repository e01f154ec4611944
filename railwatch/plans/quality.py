"""Feed and broker quality: bad messages, parse yield, unknown fields, redeliveries, lost offsets.

A record is identified by (topic, kafka_partition, kafka_offset); a
redelivered record repeats the whole row, so per-record questions first
collapse copies with a partial aggregation on that key.  How many departures
a message yields is computed with higher-order functions over the parsed
arrays (no explode), which equals the row count of the flattening job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.functions import sql
from railwatch.functions.columns import epoch_seconds, utc_date, utc_hour_start
from railwatch.operators.sequence import with_previous
from railwatch.sources.messages import SUBWAY_SUFFIX, decode, is_json_object, parse_snapshot

RECORD = ["topic", "kafka_partition", "kafka_offset"]
KNOWN_PAYLOAD_FIELDS = ("uri", "time", "stops")
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def departures_in(snapshot: Column, route_suffix: str = SUBWAY_SUFFIX) -> Column:
    """Number of departure rows that flattening a parsed snapshot struct yields."""
    def per_route(r):
        keep = F.coalesce(r["uri"].endswith(route_suffix), F.lit(False))
        return F.when(keep, F.coalesce(F.size(r["stop_times"]), F.lit(0))).otherwise(F.lit(0))

    def per_stop(s):
        counts = F.transform(F.coalesce(s["routes"], F.array()), per_route)
        return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + F.greatest(x, F.lit(0)))

    stops = F.coalesce(snapshot["payload"]["stops"], F.array())
    per = F.transform(stops, lambda s: F.when(s.isNull(), F.lit(0).cast("long")).otherwise(per_stop(s)))
    return F.aggregate(per, F.lit(0).cast("long"), lambda acc, x: acc + x)


def with_message_status(messages: DataFrame) -> DataFrame:
    """Messages with ``raw_json``, ``is_object`` and ``n_departures``."""
    text = decode("value")
    return messages.select(
        "*",
        text.alias("raw_json"),
        is_json_object(text).alias("is_object"),
        departures_in(parse_snapshot(text)).alias("n_departures"),
    )


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record; redelivered copies are identical, so any copy stands for the record."""
    return messages.dropDuplicates(RECORD)


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Records that yield no departures, with the reason: ``null``, ``not_json`` or ``no_departures``."""
    # Copies are removed last, so that the texts of good messages are never shuffled.
    bad = distinct_records(with_message_status(messages).where(F.col("n_departures") == 0))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .otherwise(F.lit("no_departures"))
    )
    return bad.select(*RECORD, reason.alias("reason"), "raw_json")


def message_parse_quality(messages: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: rows, records, unusable and empty records, departures yielded."""
    status = with_message_status(messages).withColumn("hour_start", utc_hour_start("broker_ts"))
    record = F.struct(*RECORD)
    unusable = F.when(F.col("value").isNull() | ~F.col("is_object"), record)
    empty = F.when(F.col("value").isNotNull() & F.col("is_object") & (F.col("n_departures") == 0), record)
    return status.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(record).alias("records"),
        F.count_distinct(unusable).alias("unusable"),
        F.count_distinct(empty).alias("empty"),
        F.sum("n_departures").cast("long").alias("departures"),
    )


def unknown_payload_fields(messages: DataFrame) -> DataFrame:
    """Payload fields outside the fixed schema: distinct records carrying each, and largest size.

    The size is the length in characters of the value re-written as compact
    JSON (Spark's ``to_json`` of the parsed value, non-ASCII kept as is).
    """
    recs = messages.select(*RECORD, F.try_parse_json(decode("value")).alias("v"))
    payload = F.try_variant_get(F.col("v"), "$.payload", "variant")
    objects = recs.where(F.schema_of_variant(F.col("v")).startswith("OBJECT")).select(
        *RECORD, payload.alias("p")
    ).where(F.schema_of_variant(F.col("p")).startswith("OBJECT"))
    fields = objects.select(
        *RECORD, F.explode(F.try_variant_get(F.col("p"), "$", "map<string,variant>")).alias("field", "val")
    ).where(~F.col("field").isin(*KNOWN_PAYLOAD_FIELDS))
    sizes = fields.select(*RECORD, "field", F.length(F.to_json(F.col("val"))).alias("chars"))
    return sizes.dropDuplicates([*RECORD, "field"]).groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("chars").cast("long").alias("max_chars"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Records delivered two or more times, with their number of copies."""
    counts = messages.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def offset_gaps(messages: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Maximal runs of offsets missing between the least and greatest offset of each partition."""
    offsets = messages.select("topic", "kafka_partition", "kafka_offset").where(
        F.col("kafka_offset").isNotNull()
    ).distinct()
    seq = with_previous(offsets, ["topic", "kafka_partition"], "kafka_offset", chunk, "_prev")
    gaps = seq.where(F.col("kafka_offset") - F.col("_prev") > 1)
    return gaps.select(
        "topic",
        "kafka_partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("kafka_offset") - 1).alias("gap_end"),
        (F.col("kafka_offset") - F.col("_prev") - 1).alias("missing"),
    )


def broker_lag_by_hour(messages: DataFrame, late_sec: int = 300) -> DataFrame:
    """Per UTC hour of arrival: records with an integer snapshot time and their broker lag."""
    recs = messages.select(*RECORD, "broker_ts", F.try_parse_json(decode("value")).alias("v"))
    snap = F.try_variant_get(F.col("v"), "$.snapshot_ts", "variant")
    typed = recs.where(F.schema_of_variant(F.col("v")).startswith("OBJECT")).select(
        *RECORD,
        "broker_ts",
        F.when(F.schema_of_variant(snap).isin(*_INTEGER_VARIANTS), F.try_variant_get(snap, "$", "bigint")).alias(
            "snapshot_ts"
        ),
    ).where(F.col("snapshot_ts").isNotNull())
    lagged = distinct_records(typed).select(
        utc_hour_start("broker_ts").alias("hour_start"),
        (epoch_seconds("broker_ts") - F.col("snapshot_ts")).alias("lag_sec"),
    )
    return lagged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag_sec").alias("avg_lag_sec"),
        F.max("lag_sec").alias("max_lag_sec"),
        F.count(F.when(F.col("lag_sec") > F.lit(int(late_sec)), F.lit(1))).alias("late_records"),
    )


def poll_failure_rate(polls: DataFrame) -> DataFrame:
    """Daily share of polls per station that failed or returned an unusable document."""
    rows = polls.select(
        "station_uri",
        utc_date(epoch_seconds("fetched_at")).alias("day"),
        (F.col("http_status") != 200).alias("failed"),
        ((F.col("http_status") == 200) & ~is_json_object("body")).alias("unusable"),
    )
    agg = rows.groupBy("station_uri", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("failed"),
        F.count(F.when(F.col("unusable"), F.lit(1))).alias("unusable"),
    )
    return agg.withColumn("rate", (F.col("failed") + F.col("unusable")) / F.col("polls"))


# Reference SQL: records delivered more than once.
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS copies FROM feed_messages
GROUP BY ALL HAVING count(*) >= 2
"""

# Reference SQL: runs of missing offsets per partition.
OFFSET_GAPS_SQL = """
SELECT topic, kafka_partition, prev + 1 AS gap_start, kafka_offset - 1 AS gap_end, kafka_offset - prev - 1 AS missing
FROM (
  SELECT topic, kafka_partition, kafka_offset,
         lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS prev
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM feed_messages WHERE kafka_offset IS NOT NULL)
) WHERE kafka_offset - prev > 1
"""

# Reference SQL: daily poll failure share per station.
POLL_FAILURE_RATE_SQL = f"""
SELECT station_uri, {sql.utc_date(sql.epoch_floor("fetched_at"))} AS day, count(*) AS polls,
       count(*) FILTER (WHERE http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(
         regexp_matches(body, '^\\s*\\{{') AND json_valid(body), false)) AS unusable,
       (count(*) FILTER (WHERE http_status <> 200) + count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(
         regexp_matches(body, '^\\s*\\{{') AND json_valid(body), false)))::DOUBLE / count(*) AS rate
FROM feed_polls GROUP BY ALL
"""
