"""Headway metrics: gap to the previous departure, rolling statistics, z-score.

A *series* is the rows sharing the series key (by default route and station),
ordered by scheduled departure with tie-breakers.  For each row:

* ``headway_mins`` - minutes since the previous row of the series, rounded
  half up to 2 decimals (null on the first row or when a ``dep_ts`` is null);
* ``roll_mean`` / ``roll_std`` - mean and sample standard deviation of the
  non-null ``headway_mins`` among the ``frame`` rows before this one;
* ``z`` - ``(headway_mins - roll_mean) / roll_std``, null when a term is null
  or the deviation is 0;
* ``anomaly`` - ``abs(z) > threshold``, null when ``z`` is.

Scale design.  A plain ``Window.partitionBy(series)`` sorts each series in a
single task, so one busy route at one station would bound the whole job.
Instead every series is cut into time chunks (``dep_ts`` days by default) and
the window is partitioned by ``(series, chunk)``: one full shuffle, and no
task ever holds more than one chunk of one series.  Only the first
``frame + 1`` rows of a chunk can see rows of earlier chunks, so each chunk
also receives a *halo*: copies of the last ``frame + 1`` rows that precede it
in its series, ordered before the chunk's own rows and dropped after the
window.  The halo comes from the tails of earlier chunks (at most
``frame + 1`` rows per chunk, taken from the already shuffled rows), so the
result is exact whatever the chunk sizes are, including chunks with fewer
rows than the frame.  Rows and halo are hash-partitioned the same way, so
their union keeps the partitioning and the window adds no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railwatch.functions import sql
from railwatch.functions.columns import minutes_between
from railwatch.session import spread

# Default series key and ordering of the stored metrics.
SERIES_KEYS = ("route_uri", "station_uri")
ORDER_COLUMNS = ("dep_ts", "snapshot_ts", "stop_uri", "shape")
FRAME_ROWS = 10
ANOMALY_Z = 3.0
CHUNK_SECONDS = 86400

# Chunk number given to rows without a departure time; they sort first.
_NULL_CHUNK = -(1 << 62)


def _with_stats(df: DataFrame, w: Window, frame: int, threshold: float) -> DataFrame:
    prev = F.lag("dep_ts").over(w)
    frame_w = w.rowsBetween(-frame, -1)
    out = df.withColumn("headway_mins", minutes_between(F.col("dep_ts"), prev, 2))
    out = out.withColumn("roll_mean", F.avg("headway_mins").over(frame_w)).withColumn(
        "roll_std", F.stddev_samp("headway_mins").over(frame_w)
    )
    return with_z_and_flag(out, threshold)


def with_z_and_flag(df: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Add the guarded z-score and the anomaly flag from headway, mean and deviation."""
    z = F.when(F.col("roll_std") != 0, (F.col("headway_mins") - F.col("roll_mean")) / F.col("roll_std"))
    return df.withColumn("z", z).withColumn("anomaly", F.abs(F.col("z")) > F.lit(threshold))


def rolling_headways(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = ORDER_COLUMNS,
    frame: int = FRAME_ROWS,
    threshold: float = ANOMALY_Z,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add ``headway_mins``, ``roll_mean``, ``roll_std``, ``z`` and ``anomaly`` to ``df``.

    ``df`` must hold ``dep_ts`` and every column of ``keys`` and ``order``;
    all its columns are carried through.  One output row per input row.
    Null keys form their own series; ordering is ascending with nulls first.
    """
    keys = list(keys)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    data_cols = list(df.columns)
    chunk = F.coalesce(F.floor(F.col("dep_ts") / F.lit(chunk_seconds)).cast("long"), F.lit(_NULL_CHUNK))
    base = df.withColumn("_chunk", chunk).withColumn("_target", F.col("_chunk"))
    edge = frame + 1

    # One full shuffle: rows hash-partitioned by (series, chunk).  The tails are
    # taken from the same shuffled rows, and the halo is shuffled the same way,
    # so the union keeps that partitioning and the window needs no further exchange.
    shuffled = base.select(*data_cols, "_chunk", "_target")
    shuffled = spread(shuffled, *keys, "_target")
    rows = shuffled.withColumn("_halo", F.lit(False))
    # `_target` equals `_chunk` on these rows; naming it keeps the shuffle's partitioning usable.
    from_end = Window.partitionBy(*keys, "_target").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    tails = shuffled.withColumn("_from_end", F.row_number().over(from_end)).where(F.col("_from_end") <= edge)
    # A tail row belongs to the halo of every later chunk whose first tail row
    # lies within the next `edge` tail rows of its series.
    per_series = Window.partitionBy(*keys).orderBy("_chunk", *order_cols).rowsBetween(1, edge)
    halo = spread(tails.withColumn("_later", F.collect_set("_chunk").over(per_series)).select(
        *data_cols,
        "_chunk",
        F.explode(F.filter("_later", lambda c: c > F.col("_chunk"))).alias("_target"),
        F.lit(True).alias("_halo"),
    ), *keys, "_target")
    w = Window.partitionBy(*keys, "_target").orderBy("_chunk", *order_cols)
    out = _with_stats(rows.unionByName(halo), w, frame, threshold).where(~F.col("_halo"))
    return out.select(*data_cols, "headway_mins", "roll_mean", "roll_std", "z", "anomaly")


def rolling_headways_single_window(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = ORDER_COLUMNS,
    frame: int = FRAME_ROWS,
    threshold: float = ANOMALY_Z,
) -> DataFrame:
    """The same metrics with one window per whole series.

    Simple and fast for one micro-batch or a small table; every series is
    sorted in one task, so prefer :func:`rolling_headways` for full history.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return _with_stats(df, w, frame, threshold)


METRIC_OUTPUT = (
    "station_uri",
    "route_uri",
    "dep_ts",
    "headway_mins",
    "roll_mean",
    "roll_std",
    "z",
    "anomaly",
    "snapshot_ts",
    "snapshot_dt",
)


def departure_headways(
    departures: DataFrame,
    frame: int = FRAME_ROWS,
    threshold: float = ANOMALY_Z,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Headway metrics for every departure row, in the stored metrics layout.

    Series are (route_uri, station_uri); repeated listings are kept and give
    zero headways.
    """
    cols = ["station_uri", "route_uri", "dep_ts", "snapshot_ts", "snapshot_dt", "stop_uri", "shape"]
    # snapshot_dt is copied to the output, so it also breaks the remaining ties.
    order = ORDER_COLUMNS + ("snapshot_dt",)
    out = rolling_headways(departures.select(*cols), SERIES_KEYS, order, frame, threshold, chunk_seconds)
    return out.select(*METRIC_OUTPUT)


def direction_headways(departures: DataFrame, frame: int = FRAME_ROWS, threshold: float = ANOMALY_Z) -> DataFrame:
    """Headway metrics with one series per route, station and direction (``shape``)."""
    cols = ["station_uri", "route_uri", "shape", "dep_ts", "snapshot_ts", "stop_uri"]
    out = rolling_headways(
        departures.select(*cols),
        ("route_uri", "station_uri", "shape"),
        ("dep_ts", "snapshot_ts", "stop_uri"),
        frame,
        threshold,
    )
    return out.select(
        "station_uri", "route_uri", "shape", "dep_ts", "headway_mins", "roll_mean",
        "roll_std", "z", "anomaly", "snapshot_ts",
    )


def stop_level_headways(departures: DataFrame, frame: int = FRAME_ROWS, threshold: float = ANOMALY_Z) -> DataFrame:
    """Headway metrics with one series per route, station and platform (``stop_uri``)."""
    cols = ["station_uri", "route_uri", "stop_uri", "dep_ts", "snapshot_ts", "shape"]
    out = rolling_headways(
        departures.select(*cols),
        ("route_uri", "station_uri", "stop_uri"),
        ("dep_ts", "snapshot_ts", "shape"),
        frame,
        threshold,
    )
    return out.select(
        "station_uri", "route_uri", "stop_uri", "dep_ts", "headway_mins", "roll_mean",
        "roll_std", "z", "anomaly", "snapshot_ts",
    )


def _headway_sql(keys: str, order: str, extra: str, select: str) -> str:
    return f"""
WITH ordered AS (
  SELECT *, row_number() OVER w AS rn, lag(dep_ts) OVER w AS prev_dep_ts
  FROM departures
  WINDOW w AS (PARTITION BY {keys} ORDER BY {order})
), gaps AS (
  SELECT *, {sql.minutes("dep_ts", "prev_dep_ts", 2)} AS headway_mins FROM ordered
), rolled AS (
  SELECT *, avg(headway_mins) OVER f AS roll_mean, stddev_samp(headway_mins) OVER f AS roll_std
  FROM gaps
  WINDOW f AS (PARTITION BY {keys} ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
), scored AS (
  SELECT *, CASE WHEN roll_std <> 0 THEN (headway_mins - roll_mean) / roll_std END AS z FROM rolled
)
SELECT {select} FROM scored
"""


# Reference SQL: headway metrics of every departure row, series (route, station).
DEPARTURE_HEADWAYS_SQL = _headway_sql(
    "route_uri, station_uri",
    "dep_ts NULLS FIRST, snapshot_ts NULLS FIRST, stop_uri NULLS FIRST, shape NULLS FIRST, snapshot_dt NULLS FIRST",
    "",
    "station_uri, route_uri, dep_ts, headway_mins, roll_mean, roll_std, z, abs(z) > 3 AS anomaly, "
    "snapshot_ts, snapshot_dt",
)

# Reference SQL: headway metrics with one series per direction.
DIRECTION_HEADWAYS_SQL = _headway_sql(
    "route_uri, station_uri, shape",
    "dep_ts NULLS FIRST, snapshot_ts NULLS FIRST, stop_uri NULLS FIRST",
    "",
    "station_uri, route_uri, shape, dep_ts, headway_mins, roll_mean, roll_std, z, abs(z) > 3 AS anomaly, "
    "snapshot_ts",
)

# Reference SQL: headway metrics with one series per platform.
STOP_LEVEL_HEADWAYS_SQL = _headway_sql(
    "route_uri, station_uri, stop_uri",
    "dep_ts NULLS FIRST, snapshot_ts NULLS FIRST, shape NULLS FIRST",
    "",
    "station_uri, route_uri, stop_uri, dep_ts, headway_mins, roll_mean, roll_std, z, abs(z) > 3 AS anomaly, "
    "snapshot_ts",
)


# Reference SQL: headway metrics over departures collapsed to their earliest listing.
DEPARTURE_HEADWAYS_DEDUP_SQL = DEPARTURE_HEADWAYS_SQL.replace(
    "FROM departures\n",
    "FROM (\n  SELECT station_uri, stop_uri, route_uri, shape, dep_ts,\n"
    "         arg_min({'snapshot_ts': snapshot_ts, 'snapshot_dt': snapshot_dt},\n"
    "                 {'a': snapshot_ts IS NULL, 'b': snapshot_ts, 'c': ts IS NULL, 'd': ts,\n"
    "                  'e': route_name IS NULL, 'f': route_name, 'g': uri IS NULL, 'h': uri, 'i': time IS NULL,\n"
    "                  'j': time, 'k': snapshot_dt IS NULL, 'l': snapshot_dt}) AS first\n"
    "  FROM departures GROUP BY station_uri, stop_uri, route_uri, shape, dep_ts\n"
    ") d0, LATERAL (SELECT d0.first.snapshot_ts AS snapshot_ts, d0.first.snapshot_dt AS snapshot_dt) f\n",
    1,
)
