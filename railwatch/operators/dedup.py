"""Collapsing repeated listings of one departure, and merging batches into a de-duplicated table.

A departure's identity is (station_uri, stop_uri, route_uri, shape, dep_ts),
nulls equal to nulls.  Both operations are single ``groupBy`` aggregations
over rows dealt by identity first: ``min_by``/``max_by`` over a struct sort
their input, and a whole file split sorted before the shuffle takes far more
memory than a partition after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.session import hadoop_fs, spread

IDENTITY = ["station_uri", "stop_uri", "route_uri", "shape", "dep_ts"]
CARRIED = ["route_name", "uri", "time", "snapshot_ts", "snapshot_dt", "ts"]


def _nulls_last(*cols: str) -> list:
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def _nulls_low(*cols: str) -> list:
    out = []
    for c in cols:
        out += [F.col(c).isNotNull(), F.col(c)]
    return out


def earliest_listing_key():
    """Order of listings from the earliest: least snapshot_ts (nulls last), then least ts.

    The remaining columns break ties so that the choice is reproducible.
    Every field is preceded by its null flag, so the order of nulls is
    explicit rather than left to the engine's struct comparison.
    """
    return F.struct(*_nulls_last("snapshot_ts", "ts", "route_name", "uri", "time", "snapshot_dt"))


def latest_listing_key():
    """Order of listings from the latest: greatest ts, then greatest snapshot_ts (nulls lowest)."""
    return F.struct(*_nulls_low("ts", "snapshot_ts", "route_name"))


def dedup_departures(departures: DataFrame) -> DataFrame:
    """One row per departure: its earliest listing, with ``listings`` counting all of them."""
    chosen = F.min_by(F.struct(*CARRIED), earliest_listing_key())
    agg = spread(departures, *IDENTITY).groupBy(*IDENTITY).agg(chosen.alias("_row"), F.count(F.lit(1)).alias("listings"))
    return agg.select(*IDENTITY, *[F.col(f"_row.{c}").alias(c) for c in CARRIED], "listings")


# Columns of the merged (upserted) departures table.
MERGED_COLUMNS = IDENTITY + ["route_name", "snapshot_ts", "first_snapshot_ts", "ts", "listings"]


def as_merge_state(departures: DataFrame) -> DataFrame:
    """Departure rows in the merged-table layout, each counting as one listing."""
    return departures.select(
        *IDENTITY,
        "route_name",
        "snapshot_ts",
        F.col("snapshot_ts").alias("first_snapshot_ts"),
        "ts",
        F.lit(1).cast("long").alias("listings"),
    )


def merge_departures(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new departure rows into the merged table: the latest listing wins.

    Per identity the row with the greatest ``ts``, then greatest
    ``snapshot_ts`` (nulls lowest) is kept; ``first_snapshot_ts`` is the least
    non-null snapshot time seen; ``listings`` adds up.  The combination is
    associative and commutative, so the result does not depend on how rows
    are split into batches, and re-merging a batch changes only ``listings``.
    """
    both = table.select(*MERGED_COLUMNS).unionByName(as_merge_state(batch))
    latest_key = latest_listing_key()
    merged = spread(both, *IDENTITY).groupBy(*IDENTITY).agg(
        F.max_by(F.struct("route_name", "snapshot_ts", "ts"), latest_key).alias("_row"),
        F.min("first_snapshot_ts").alias("first_snapshot_ts"),
        F.sum("listings").cast("long").alias("listings"),
    )
    return merged.select(
        *IDENTITY,
        F.col("_row.route_name").alias("route_name"),
        F.col("_row.snapshot_ts").alias("snapshot_ts"),
        "first_snapshot_ts",
        F.col("_row.ts").alias("ts"),
        "listings",
    )


def empty_merged(spark) -> DataFrame:
    """An empty merged departures table."""
    schema = (
        "station_uri string, stop_uri string, route_uri string, shape string, dep_ts bigint, "
        "route_name string, snapshot_ts bigint, first_snapshot_ts bigint, ts timestamp, listings bigint"
    )
    return spark.createDataFrame([], schema)


# Reference SQL: one row per departure, earliest listing kept.
DEDUP_DEPARTURES_SQL = """
SELECT station_uri, stop_uri, route_uri, shape, dep_ts,
       r.route_name, r.uri, r.time, r.snapshot_ts, r.snapshot_dt, r.ts, listings
FROM (
  SELECT station_uri, stop_uri, route_uri, shape, dep_ts, count(*) AS listings,
         arg_min({'route_name': route_name, 'uri': uri, 'time': time, 'snapshot_ts': snapshot_ts,
                  'snapshot_dt': snapshot_dt, 'ts': ts},
                 {'a': snapshot_ts IS NULL, 'b': snapshot_ts, 'c': ts IS NULL, 'd': ts,
                  'e': route_name IS NULL, 'f': route_name, 'g': uri IS NULL, 'h': uri, 'i': time IS NULL,
                  'j': time, 'k': snapshot_dt IS NULL, 'l': snapshot_dt}) AS r
  FROM departures GROUP BY station_uri, stop_uri, route_uri, shape, dep_ts
)
"""

# Reference SQL: the merged table after merging every departure row, latest listing winning.
UPSERT_DEPARTURES_SQL = """
SELECT station_uri, stop_uri, route_uri, shape, dep_ts, r.route_name, r.snapshot_ts,
       first_snapshot_ts, r.ts, listings
FROM (
  SELECT station_uri, stop_uri, route_uri, shape, dep_ts, count(*) AS listings,
         min(snapshot_ts) AS first_snapshot_ts,
         arg_max({'route_name': route_name, 'snapshot_ts': snapshot_ts, 'ts': ts},
                 {'a': ts IS NOT NULL, 'b': ts, 'c': snapshot_ts IS NOT NULL, 'd': snapshot_ts,
                  'e': route_name IS NOT NULL, 'f': route_name}) AS r
  FROM departures GROUP BY station_uri, stop_uri, route_uri, shape, dep_ts
)
"""


def _versions(spark, table: str) -> list[int]:
    """Version numbers stored under ``table``, listed through Hadoop's file system API."""
    fs, path = hadoop_fs(spark, table)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[len("version="):].isdigit():
            out.append(int(name[len("version="):]))
    return sorted(out)


def read_merged(spark, table: str, before: int | None = None) -> DataFrame:
    """The stored merged table: its newest version, or the newest below ``before``."""
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return empty_merged(spark)
    return spark.read.parquet(f"{table}/version={versions[-1]}").select(*MERGED_COLUMNS)


def upsert_batch(spark, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of departures into the stored table as version ``batch_id``.

    The new version is computed from the newest version below ``batch_id``,
    so re-running a batch rewrites the same version with the same rows
    instead of counting its listings twice.  Versions are whole tables; a
    reader takes the newest (:func:`read_merged`).
    """
    merged = merge_departures(read_merged(spark, table, before=int(batch_id)), batch)
    merged.write.mode("overwrite").parquet(f"{table}/version={int(batch_id)}")
