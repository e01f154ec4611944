"""Catalogue and coverage queries over the departures table.

All are grouped aggregations.  Distinct counts over a key with nulls use a
struct, so null fields compare equal; Spark plans them as a two-level
aggregation (first by group and value, then by group), which spreads a busy
group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.functions import sql
from railwatch.functions.columns import epoch_seconds, local_date, minutes_between, utc_date
from railwatch.operators.dedup import dedup_departures
from railwatch.operators.headways import rolling_headways
from railwatch.operators.sequence import with_previous

IDENTITY = ("station_uri", "stop_uri", "route_uri", "shape", "dep_ts")


def distinct_departures(*cols: str):
    """Count of distinct ``cols`` tuples, nulls equal to nulls."""
    return F.count_distinct(F.struct(*cols))


def station_route_inventory(departures: DataFrame) -> DataFrame:
    """Every observed station-route pair with volume, platforms and time coverage."""
    return departures.groupBy("station_uri", "route_uri").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_departures("stop_uri", "shape", "dep_ts").alias("departures"),
        F.count_distinct("stop_uri").alias("stops"),
        F.min("dep_ts").alias("first_dep_ts"),
        F.max("dep_ts").alias("last_dep_ts"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def service_span_by_pair_day(departures: DataFrame) -> DataFrame:
    """First and last departure and distinct departures per station, route and local day."""
    rows = departures.where(F.col("dep_ts").isNotNull()).withColumn("day", local_date("dep_ts"))
    return rows.groupBy("station_uri", "route_uri", "day").agg(
        F.min("dep_ts").alias("first_dep_ts"),
        F.max("dep_ts").alias("last_dep_ts"),
        distinct_departures("stop_uri", "shape", "dep_ts").alias("departures"),
    )


def snapshot_coverage_hourly(departures: DataFrame) -> DataFrame:
    """Polls, rows and distinct departures per station and UTC hour of the snapshot."""
    rows = departures.where(F.col("snapshot_ts").isNotNull()).withColumn(
        "hour_start", F.col("snapshot_ts") - F.pmod(F.col("snapshot_ts"), F.lit(3600))
    )
    return rows.groupBy("station_uri", "hour_start").agg(
        F.count_distinct("snapshot_ts").alias("snapshots"),
        F.count(F.lit(1)).alias("rows"),
        distinct_departures("stop_uri", "route_uri", "shape", "dep_ts").alias("departures"),
    )


def route_name_conflicts(departures: DataFrame) -> DataFrame:
    """Routes seen under two or more distinct display names (exact comparison)."""
    names = departures.where(F.col("route_name").isNotNull()).select("route_uri", "route_name").distinct()
    per_route = names.groupBy("route_uri").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("route_name")).alias("names")
    )
    return per_route.where(F.col("n_names") >= 2)


def repoll_multiplicity(departures: DataFrame) -> DataFrame:
    """How many departures were listed once, twice, ...: ``(listings, departures)``."""
    per_departure = departures.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("listings"))
    return per_departure.groupBy("listings").agg(F.count(F.lit(1)).alias("departures"))


def snapshot_poll_gaps(departures: DataFrame, min_gap: int = 600, chunk_seconds: int = 86400) -> DataFrame:
    """Periods longer than ``min_gap`` seconds in which a station produced no snapshot."""
    polls = departures.where(F.col("snapshot_ts").isNotNull()).select("station_uri", "snapshot_ts").distinct()
    seq = with_previous(polls, ["station_uri"], "snapshot_ts", chunk_seconds, "gap_start")
    gaps = seq.where(F.col("snapshot_ts") - F.col("gap_start") > F.lit(int(min_gap)))
    return gaps.select(
        "station_uri",
        "gap_start",
        F.col("snapshot_ts").alias("gap_end"),
        (F.col("snapshot_ts") - F.col("gap_start")).alias("gap_sec"),
    )


def late_batches_by_station(departures: DataFrame, late_sec: int = 600) -> DataFrame:
    """Rows processed more than ``late_sec`` after their poll, per station and UTC day of processing."""
    rows = departures.where(F.col("snapshot_ts").isNotNull()).select(
        "station_uri",
        utc_date(epoch_seconds("ts")).alias("day"),
        (epoch_seconds("ts") - F.col("snapshot_ts")).alias("delay"),
    )
    return rows.groupBy("station_uri", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > F.lit(int(late_sec)), F.lit(1))).alias("late_rows"),
        F.max("delay").alias("max_delay_sec"),
    )


def station_freshness(departures: DataFrame, as_of: int, thresh_min: int = 10) -> DataFrame:
    """Latest departure, lag and verdict for every station, with its number of routes."""
    per_station = departures.where(F.col("dep_ts").isNotNull()).groupBy("station_uri").agg(
        F.max("dep_ts").alias("latest_dep_ts"), F.count_distinct("route_uri").alias("routes")
    )
    now = F.lit(int(as_of))
    return per_station.select(
        "station_uri",
        "latest_dep_ts",
        minutes_between(now, F.col("latest_dep_ts"), 1).alias("lag_min"),
        (now - F.col("latest_dep_ts") <= F.lit(60 * int(thresh_min))).alias("healthy"),
        "routes",
    )


def stale_pairs(departures: DataFrame, as_of: int, threshold: int = 15) -> DataFrame:
    """Station-route pairs whose newest departure is more than ``threshold`` minutes before ``as_of``."""
    per_pair = departures.where(F.col("dep_ts").isNotNull()).groupBy("station_uri", "route_uri").agg(
        F.max("dep_ts").alias("latest_dep_ts")
    )
    now = F.lit(int(as_of))
    stale = per_pair.where(now - F.col("latest_dep_ts") > F.lit(60 * int(threshold)))
    return stale.select(
        "station_uri", "route_uri", "latest_dep_ts", minutes_between(now, F.col("latest_dep_ts"), 1).alias("lag_min")
    )


def partition_by_departure_date(departures: DataFrame) -> DataFrame:
    """Every departure row unchanged plus ``dep_date``, the UTC date of ``dep_ts``."""
    return departures.withColumn("dep_date", utc_date("dep_ts"))


def approx_distinct_departures_by_station_day(departures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct departures per station and UTC day (HyperLogLog++), exact row counts.

    With ``rsd`` 0.01 the standard error is 1%, so a 5% error bound sits five
    standard errors out.  Each task keeps one fixed-size sketch per group.
    """
    rows = departures.where(F.col("dep_ts").isNotNull()).withColumn("day", utc_date("dep_ts"))
    return rows.groupBy("station_uri", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("stop_uri", "route_uri", "shape", "dep_ts"), rsd)
        .cast("double")
        .alias("departures_est"),
    )


_DISTINCT3 = "count(DISTINCT {'a': stop_uri, 'b': shape, 'c': dep_ts})"

# Reference SQL: catalogue of station-route pairs.
STATION_ROUTE_INVENTORY_SQL = f"""
SELECT station_uri, route_uri, count(*) AS rows, {_DISTINCT3} AS departures,
       count(DISTINCT stop_uri) AS stops, min(dep_ts) AS first_dep_ts, max(dep_ts) AS last_dep_ts,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM departures GROUP BY station_uri, route_uri
"""

# Reference SQL: service span per station, route and local day.
SERVICE_SPAN_BY_PAIR_DAY_SQL = f"""
SELECT station_uri, route_uri, {sql.local_date("dep_ts")} AS day, min(dep_ts) AS first_dep_ts,
       max(dep_ts) AS last_dep_ts, {_DISTINCT3} AS departures
FROM departures WHERE dep_ts IS NOT NULL GROUP BY ALL
"""

# Reference SQL: hourly collection coverage per station.
SNAPSHOT_COVERAGE_HOURLY_SQL = """
SELECT station_uri, snapshot_ts - snapshot_ts % 3600 AS hour_start, count(DISTINCT snapshot_ts) AS snapshots,
       count(*) AS rows, count(DISTINCT {'a': stop_uri, 'b': route_uri, 'c': shape, 'd': dep_ts}) AS departures
FROM departures WHERE snapshot_ts IS NOT NULL GROUP BY ALL
"""

# Reference SQL: routes with several display names.
ROUTE_NAME_CONFLICTS_SQL = """
SELECT route_uri, count(*) AS n_names, list_sort(list(route_name)) AS names
FROM (SELECT DISTINCT route_uri, route_name FROM departures WHERE route_name IS NOT NULL)
GROUP BY route_uri HAVING count(*) >= 2
"""

# Reference SQL: distribution of listings per departure.
REPOLL_MULTIPLICITY_SQL = """
SELECT listings, count(*) AS departures FROM (
  SELECT count(*) AS listings FROM departures GROUP BY station_uri, stop_uri, route_uri, shape, dep_ts
) GROUP BY listings
"""

# Reference SQL: snapshot outages longer than 600 s per station.
SNAPSHOT_POLL_GAPS_SQL = """
SELECT station_uri, prev AS gap_start, snapshot_ts AS gap_end, snapshot_ts - prev AS gap_sec FROM (
  SELECT station_uri, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY station_uri ORDER BY snapshot_ts) AS prev
  FROM (SELECT DISTINCT station_uri, snapshot_ts FROM departures WHERE snapshot_ts IS NOT NULL)
) WHERE snapshot_ts - prev > 600
"""

# Reference SQL: late-processed rows per station and UTC day.
LATE_BATCHES_BY_STATION_SQL = f"""
SELECT station_uri, {sql.utc_date(sql.epoch_floor("ts"))} AS day, count(*) AS rows,
       count(*) FILTER (WHERE {sql.epoch_floor("ts")} - snapshot_ts > 600) AS late_rows,
       max({sql.epoch_floor("ts")} - snapshot_ts) AS max_delay_sec
FROM departures WHERE snapshot_ts IS NOT NULL GROUP BY ALL
"""

# Reference SQL: freshness of every station at the table's own "now", threshold 10 minutes.
STATION_FRESHNESS_SQL = f"""
SELECT station_uri, latest_dep_ts, {sql.minutes("n.as_of", "latest_dep_ts", 1)} AS lag_min,
       n.as_of - latest_dep_ts <= 600 AS healthy, routes
FROM (SELECT station_uri, max(dep_ts) AS latest_dep_ts, count(DISTINCT route_uri) AS routes
      FROM departures WHERE dep_ts IS NOT NULL GROUP BY station_uri) s,
     (SELECT {sql.DEPARTURES_NOW} AS as_of) n
"""

# Reference SQL: pairs quiet for more than 15 minutes at the table's own "now".
STALE_PAIRS_SQL = f"""
SELECT station_uri, route_uri, latest_dep_ts, {sql.minutes("n.as_of", "latest_dep_ts", 1)} AS lag_min
FROM (SELECT station_uri, route_uri, max(dep_ts) AS latest_dep_ts
      FROM departures WHERE dep_ts IS NOT NULL GROUP BY station_uri, route_uri) s,
     (SELECT {sql.DEPARTURES_NOW} AS as_of) n
WHERE n.as_of - latest_dep_ts > 900
"""

# Reference SQL: departures with their UTC departure date.
PARTITION_DEPARTURES_BY_DATE_SQL = f"""
SELECT *, {sql.utc_date("dep_ts")} AS dep_date FROM departures
"""


def _direction_gaps(departures: DataFrame) -> DataFrame:
    """Minutes between consecutive distinct departures of one direction of a route at a station."""
    one = dedup_departures(departures).where(F.col("dep_ts").isNotNull()).select(
        "station_uri", "route_uri", "shape", "dep_ts", "stop_uri", "snapshot_ts"
    )
    gaps = rolling_headways(one, ("route_uri", "station_uri", "shape"), ("dep_ts", "stop_uri", "snapshot_ts"))
    return gaps.withColumn("day", local_date("dep_ts"))


def headway_regularity_by_direction_day(departures: DataFrame) -> DataFrame:
    """How regular service is, per station, route, direction and local day.

    Over the gaps between consecutive distinct departures that end on the
    day: their number, mean and sample deviation, the coefficient of
    variation, and the expected wait of a passenger arriving at a random
    time, ``sum(h^2) / (2 sum(h))`` minutes - equal to half the mean headway
    only when service is perfectly even.
    """
    gaps = _direction_gaps(departures).where(F.col("headway_mins").isNotNull())
    h = F.col("headway_mins")
    agg = gaps.groupBy("station_uri", "route_uri", "shape", "day").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg(h).alias("mean_mins"),
        F.stddev_samp(h).alias("sd_mins"),
        F.sum(h * h).alias("_s2"),
        F.sum(h).alias("_s1"),
    )
    cv = F.when(F.col("mean_mins") != 0, F.col("sd_mins") / F.col("mean_mins"))
    wait = F.when(F.col("_s1") != 0, F.col("_s2") / (F.lit(2.0) * F.col("_s1")))
    return agg.select(
        "station_uri", "route_uri", "shape", "day", "gaps", "mean_mins", "sd_mins", cv.alias("cv"),
        wait.alias("expected_wait_mins"),
    )


def bunching_by_direction_day(departures: DataFrame, bunched_minutes: float = 2.0) -> DataFrame:
    """Train bunching per station, route, direction and local day.

    Departures are first collapsed to one row per departure (re-polls would
    otherwise look like zero gaps), then ordered per (route, station,
    direction).  ``bunched`` counts departures that follow the previous one
    by less than ``bunched_minutes``; ``longest_gap_mins`` is the longest gap
    that ends on that day.  The series window is the skew-safe chunked one.
    """
    days = _direction_gaps(departures)
    return days.groupBy("station_uri", "route_uri", "shape", "day").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(F.col("headway_mins") < F.lit(float(bunched_minutes)), F.lit(1))).alias("bunched"),
        F.max("headway_mins").alias("longest_gap_mins"),
    )


# Reference SQL: bunching per station, route, direction and local day (2-minute threshold).
BUNCHING_BY_DIRECTION_DAY_SQL = f"""
WITH one AS (
  SELECT DISTINCT station_uri, stop_uri, route_uri, shape, dep_ts FROM departures WHERE dep_ts IS NOT NULL
), gaps AS (
  SELECT *, {sql.minutes("dep_ts", "lag(dep_ts) OVER (PARTITION BY route_uri, station_uri, shape ORDER BY dep_ts, stop_uri NULLS FIRST)", 2)} AS h
  FROM one
)
SELECT station_uri, route_uri, shape, {sql.local_date("dep_ts")} AS day, count(*) AS departures,
       count(*) FILTER (WHERE h < 2.0) AS bunched, max(h) AS longest_gap_mins
FROM gaps GROUP BY ALL
"""


# Reference SQL: headway regularity per station, route, direction and local day.
HEADWAY_REGULARITY_BY_DIRECTION_DAY_SQL = f"""
WITH one AS (
  SELECT DISTINCT station_uri, stop_uri, route_uri, shape, dep_ts FROM departures WHERE dep_ts IS NOT NULL
), gaps AS (
  SELECT *, {sql.minutes("dep_ts", "lag(dep_ts) OVER (PARTITION BY route_uri, station_uri, shape ORDER BY dep_ts, stop_uri NULLS FIRST)", 2)} AS h
  FROM one
)
SELECT station_uri, route_uri, shape, {sql.local_date("dep_ts")} AS day, count(*) AS gaps, avg(h) AS mean_mins,
       stddev_samp(h) AS sd_mins, CASE WHEN avg(h) <> 0 THEN stddev_samp(h) / avg(h) END AS cv,
       CASE WHEN sum(h) <> 0 THEN sum(h * h) / (2.0 * sum(h)) END AS expected_wait_mins
FROM gaps WHERE h IS NOT NULL GROUP BY ALL
"""
