"""Analytics over the stored headway metrics: summaries, profiles, anomaly counts, rankings.

Exact lower-rank percentiles go through the value histogram of
:mod:`railwatch.operators.quantiles`; approximate ones use Spark's
``percentile_approx`` (a mergeable quantile summary per group) and
HyperLogLog++ sketches, which keep a fixed amount of state per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railwatch.functions import sql
from railwatch.functions.columns import local_date, local_hour
from railwatch.operators.headways import with_z_and_flag
from railwatch.operators.quantiles import headway_stats, lower_rank_quantiles, summarize_histogram, value_histogram
from railwatch.operators.selection import since

PAIR = ["station_uri", "route_uri"]
METRIC_COLUMNS = [
    "station_uri", "route_uri", "dep_ts", "headway_mins", "roll_mean", "roll_std", "z", "anomaly",
    "snapshot_ts", "snapshot_dt",
]


def _timed(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("dep_ts").isNotNull() & F.col("headway_mins").isNotNull())


def headway_summary_by_pair(metrics: DataFrame, as_of: int, minutes: int = 180) -> DataFrame:
    """The headway summary (count, avg, lower-rank p95, gap rate) of every pair in the window."""
    return headway_stats(since(metrics, as_of, minutes), PAIR)


def headway_summary_by_route_day(metrics: DataFrame) -> DataFrame:
    """Daily headway statistics per route and local calendar day, with the number of stations."""
    rows = _timed(metrics).withColumn("day", local_date("dep_ts"))
    groups = ["route_uri", "day"]
    hist = value_histogram(rows, groups, "headway_mins")
    stats = summarize_histogram(
        hist, groups, "headway_mins", {"p95": 0.95}, gap_factor=2.0, extra=[F.max("headway_mins").alias("max")]
    )
    stations = rows.groupBy(*groups).agg(F.count_distinct("station_uri").alias("stations"))
    return stats.join(stations, groups).select(*groups, "count", "avg", "max", "p95", "gap_rate", "stations")


def hourly_headway_profile(metrics: DataFrame) -> DataFrame:
    """Count, mean and lower-rank p95 of headways per station, route and local hour of day."""
    rows = _timed(metrics).withColumn("hour", local_hour("dep_ts"))
    groups = PAIR + ["hour"]
    out = summarize_histogram(value_histogram(rows, groups, "headway_mins"), groups, "headway_mins", {"p95": 0.95})
    return out.select(*groups, "count", "avg", "p95")


def anomaly_counts_by_pair_day(metrics: DataFrame) -> DataFrame:
    """Rows, flagged rows and anomalies per station, route and local day."""
    rows = metrics.where(F.col("dep_ts").isNotNull()).withColumn("day", local_date("dep_ts"))
    return rows.groupBy(*PAIR, "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("anomaly").alias("flagged"),
        F.count(F.when(F.col("anomaly"), F.lit(1))).alias("anomalies"),
    )


def anomaly_rate_by_route(metrics: DataFrame) -> DataFrame:
    """Share of flagged headways that are anomalies per route, with the largest ``abs(z)``."""
    agg = metrics.groupBy("route_uri").agg(
        F.count("anomaly").alias("flagged"),
        F.count(F.when(F.col("anomaly"), F.lit(1))).alias("anomalies"),
        F.max(F.abs("z")).alias("max_abs_z"),
    )
    rate = F.when(F.col("flagged") > 0, F.col("anomalies") / F.col("flagged"))
    return agg.select("route_uri", "flagged", "anomalies", rate.alias("rate"), "max_abs_z")


def headway_p95_by_pair(metrics: DataFrame) -> DataFrame:
    """Exact lower-rank median and 95th percentile of headways per pair."""
    return lower_rank_quantiles(metrics, PAIR, "headway_mins", {"p50": 0.5, "p95": 0.95})


def approx_headway_quantiles_by_pair(metrics: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p95 of headways per pair, with the exact count.

    ``percentile_approx`` with accuracy ``A`` returns a value whose rank is
    within ``n / A`` of the wanted one, inside the allowed ``ceil(0.01 n)``.
    """
    rows = metrics.where(F.col("headway_mins").isNotNull())
    agg = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("headway_mins", [0.5, 0.9, 0.95], accuracy).alias("_q"),
    )
    return agg.select(*PAIR, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p95"))


def longest_headways(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest distinct recorded headways of each route, with station and time.

    The per-route ranking is a ``row_number() <= k`` filter, which Spark turns
    into a group limit applied before the shuffle, so a busy route sends at
    most ``k`` rows per task.
    """
    rows = _timed(metrics).select("route_uri", "station_uri", "dep_ts", "headway_mins").distinct()
    w = Window.partitionBy("route_uri").orderBy(
        F.col("headway_mins").desc(), F.col("dep_ts").asc(), F.col("station_uri").asc_nulls_first()
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
    return ranked.select("route_uri", "rank", "station_uri", "dep_ts", "headway_mins")


def headway_histogram_by_route(metrics: DataFrame, width: float = 2.0) -> DataFrame:
    """Row counts of headways per route in buckets of ``width`` minutes."""
    rows = metrics.where(F.col("headway_mins").isNotNull())
    bucket = F.floor(F.col("headway_mins") / F.lit(float(width))) * F.lit(float(width))
    return rows.groupBy("route_uri", bucket.cast("double").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def dedup_metric_replays(metrics: DataFrame) -> DataFrame:
    """One row per distinct metrics row, with the number of copies."""
    return metrics.groupBy(*METRIC_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def audit_stored_metrics(metrics: DataFrame, threshold: float = 3.0, rel_tol: float = 1e-9) -> DataFrame:
    """Rows whose stored ``z`` or ``anomaly`` disagrees with their stored headway, mean and deviation."""
    stored = metrics.select(
        "station_uri", "route_uri", "dep_ts", "snapshot_ts", "headway_mins", "roll_mean", "roll_std",
        F.col("z").alias("z_stored"), F.col("anomaly").alias("anomaly_stored"),
    )
    expected = with_z_and_flag(stored, threshold)
    z_diff = F.abs(F.col("z") - F.col("z_stored")) > F.lit(rel_tol) * F.greatest(
        F.abs("z"), F.abs("z_stored"), F.lit(1e-300)
    )
    z_bad = (F.col("z").isNull() != F.col("z_stored").isNull()) | F.coalesce(z_diff, F.lit(False))
    flag_bad = ~F.col("anomaly").eqNullSafe(F.col("anomaly_stored"))
    reason = F.when(z_bad, F.lit("z")).when(flag_bad, F.lit("anomaly"))
    return expected.select("station_uri", "route_uri", "dep_ts", "snapshot_ts", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Reference SQL: headway summary per pair over the last 180 minutes at the table's own "now".
HEADWAY_SUMMARY_BY_PAIR_SQL = f"""
WITH vals AS (
  SELECT station_uri, route_uri, headway_mins AS v FROM headway_metrics
  WHERE dep_ts >= {sql.METRICS_NOW} - 180 * 60 AND headway_mins IS NOT NULL
), stats AS (
  SELECT station_uri, route_uri, count(*) AS n, avg(v) AS a, list_sort(list(v)) AS l
  FROM vals GROUP BY station_uri, route_uri
)
SELECT s.station_uri, s.route_uri, s.n AS count, s.a AS avg, {sql.lower_rank("s.l", "s.n", 95, 100)} AS p95,
  {sql.half_up_ratio("count(*) FILTER (WHERE v.v >= 2 * greatest(1e-9, s.a))", "s.n", 3)} AS gap_rate
FROM stats s JOIN vals v ON v.station_uri IS NOT DISTINCT FROM s.station_uri AND v.route_uri = s.route_uri
GROUP BY s.station_uri, s.route_uri, s.n, s.a, s.l
"""

# Reference SQL: daily headway statistics per route and local day.
HEADWAY_SUMMARY_BY_ROUTE_DAY_SQL = f"""
WITH vals AS (
  SELECT route_uri, {sql.local_date("dep_ts")} AS day, station_uri, headway_mins AS v FROM headway_metrics
  WHERE dep_ts IS NOT NULL AND headway_mins IS NOT NULL
), stats AS (
  SELECT route_uri, day, count(*) AS n, avg(v) AS a, max(v) AS mx, list_sort(list(v)) AS l,
         count(DISTINCT station_uri) AS stations
  FROM vals GROUP BY route_uri, day
)
SELECT s.route_uri, s.day, s.n AS count, s.a AS avg, s.mx AS max, {sql.lower_rank("s.l", "s.n", 95, 100)} AS p95,
  {sql.half_up_ratio("count(*) FILTER (WHERE v.v >= 2 * greatest(1e-9, s.a))", "s.n", 3)} AS gap_rate,
  s.stations
FROM stats s JOIN vals v ON v.route_uri = s.route_uri AND v.day = s.day
GROUP BY s.route_uri, s.day, s.n, s.a, s.mx, s.l, s.stations
"""

# Reference SQL: headway profile per station, route and local hour.
HOURLY_HEADWAY_PROFILE_SQL = f"""
SELECT station_uri, route_uri, CAST(hour({sql.local_wallclock("dep_ts")}) AS INTEGER) AS hour,
       count(*) AS count, avg(headway_mins) AS avg,
       {sql.lower_rank("list_sort(list(headway_mins))", "count(*)", 95, 100)} AS p95
FROM headway_metrics WHERE dep_ts IS NOT NULL AND headway_mins IS NOT NULL GROUP BY ALL
"""

# Reference SQL: anomaly counts per station, route and local day.
ANOMALY_COUNTS_BY_PAIR_DAY_SQL = f"""
SELECT station_uri, route_uri, {sql.local_date("dep_ts")} AS day, count(*) AS rows,
       count(anomaly) AS flagged, count(*) FILTER (WHERE anomaly) AS anomalies
FROM headway_metrics WHERE dep_ts IS NOT NULL GROUP BY ALL
"""

# Reference SQL: anomaly rate per route.
ANOMALY_RATE_BY_ROUTE_SQL = """
SELECT route_uri, count(anomaly) AS flagged, count(*) FILTER (WHERE anomaly) AS anomalies,
       CASE WHEN count(anomaly) > 0 THEN (count(*) FILTER (WHERE anomaly))::DOUBLE / count(anomaly) END AS rate,
       max(abs(z)) AS max_abs_z
FROM headway_metrics GROUP BY route_uri
"""

# Reference SQL: exact lower-rank median and p95 per pair.
HEADWAY_P95_BY_PAIR_SQL = f"""
SELECT station_uri, route_uri, count(*) AS n,
       {sql.lower_rank("list_sort(list(headway_mins))", "count(*)", 1, 2)} AS p50,
       {sql.lower_rank("list_sort(list(headway_mins))", "count(*)", 95, 100)} AS p95
FROM headway_metrics WHERE headway_mins IS NOT NULL GROUP BY station_uri, route_uri
"""

# Reference SQL: the five longest distinct headways per route.
LONGEST_HEADWAYS_SQL = """
SELECT route_uri, CAST(rank AS INTEGER) AS rank, station_uri, dep_ts, headway_mins FROM (
  SELECT *, row_number() OVER (PARTITION BY route_uri ORDER BY headway_mins DESC, dep_ts ASC,
                                station_uri ASC NULLS FIRST) AS rank
  FROM (SELECT DISTINCT route_uri, station_uri, dep_ts, headway_mins FROM headway_metrics
        WHERE dep_ts IS NOT NULL AND headway_mins IS NOT NULL)
) WHERE rank <= 5
"""

# Reference SQL: 2-minute headway histogram per route.
HEADWAY_HISTOGRAM_BY_ROUTE_SQL = """
SELECT route_uri, floor(headway_mins / 2.0) * 2.0 AS bucket_start, count(*) AS count
FROM headway_metrics WHERE headway_mins IS NOT NULL GROUP BY ALL
"""

# Reference SQL: distinct metrics rows with their number of copies.
DEDUP_METRIC_REPLAYS_SQL = """
SELECT station_uri, route_uri, dep_ts, headway_mins, roll_mean, roll_std, z, anomaly, snapshot_ts, snapshot_dt,
       count(*) AS copies
FROM headway_metrics GROUP BY ALL
"""

# Reference SQL: stored rows whose z or flag disagrees with their inputs.
AUDIT_STORED_METRICS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN roll_std <> 0 THEN (headway_mins - roll_mean) / roll_std END AS z_exp FROM headway_metrics
), c AS (
  SELECT *, abs(z_exp) > 3 AS anomaly_exp,
    ((z IS NULL) <> (z_exp IS NULL))
      OR coalesce(abs(z - z_exp) > 1e-9 * greatest(abs(z), abs(z_exp), 1e-300), false) AS z_bad
  FROM e
)
SELECT station_uri, route_uri, dep_ts, snapshot_ts,
       CASE WHEN z_bad THEN 'z' ELSE 'anomaly' END AS reason
FROM c WHERE z_bad OR (anomaly IS DISTINCT FROM anomaly_exp)
"""
