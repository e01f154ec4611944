"""Gap alerts: abnormal recent headways on the busiest or requested pairs.

Plan shape: the look-back filter reaches both Parquet scans; the busiest
pairs come from a partial aggregation plus a top-n (``TakeOrderedAndProject``)
and are broadcast into semi-joins, which is safe because their number is at
most ``top_n_pairs`` (<= 20); the hit rule is a filter; counting and the digest
are global aggregates of the hits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.functions import sql
from railwatch.operators.gaps import GAP_FACTOR, GAP_Z, digest, gap_hits, is_gap_hit
from railwatch.operators.selection import (
    as_list,
    pair_counts,
    restrict_to_pairs,
    since,
    top_n,
    where_in,
)
from railwatch.plans.monitoring import check_range

GAP_MINUTES = 120
TOP_N_PAIRS = 5
PAIR_MINUTES = 120

# Allowed parameter ranges of the gap check, inclusive.
GAP_RANGES = {
    "minutes": (5, 1440),
    "z": (2.0, 5.0),
    "factor": (1.2, 5.0),
    "top_n_pairs": (1, 20),
}


def check_gap_parameters(minutes: int, z: float, factor: float, top_n_pairs: int) -> None:
    """Raise ``ValueError`` for any gap parameter outside its allowed range."""
    for name, value in (("minutes", minutes), ("z", z), ("factor", factor), ("top_n_pairs", top_n_pairs)):
        check_range(name, value, *GAP_RANGES[name])


def filter_departures_window(
    departures: DataFrame,
    as_of: int,
    minutes: int,
    stations: str | Iterable[str] | None = None,
    routes: str | Iterable[str] | None = None,
) -> DataFrame:
    """Departures in the look-back window, optionally on listed stations and routes."""
    return where_in(since(departures, as_of, minutes), station_uri=stations, route_uri=routes)


def pair_departure_counts(departures: DataFrame, as_of: int, minutes: int = PAIR_MINUTES) -> DataFrame:
    """Departure rows per (station_uri, route_uri) in the look-back window."""
    return pair_counts(since(departures, as_of, minutes))


def top_pairs(departures: DataFrame, as_of: int, minutes: int = PAIR_MINUTES, n: int = TOP_N_PAIRS) -> DataFrame:
    """The ``n`` busiest pairs of the window, ranked from 1."""
    return top_n(pair_departure_counts(departures, as_of, minutes), n)


def gap_candidates(
    departures: DataFrame,
    metrics: DataFrame,
    as_of: int,
    minutes: int = GAP_MINUTES,
    top_n_pairs: int = TOP_N_PAIRS,
    station: str | Iterable[str] | None = None,
    route: str | Iterable[str] | None = None,
    exact_pairs: bool = False,
) -> DataFrame:
    """Metrics in the window on the requested pairs, or on the busiest pairs if none are requested."""
    stations, routes = as_list(station), as_list(route)
    window = since(metrics, as_of, minutes)
    if stations or routes:
        return where_in(window, station_uri=stations, route_uri=routes)
    busiest = top_pairs(departures, as_of, minutes, top_n_pairs)
    return restrict_to_pairs(window, busiest, exact=exact_pairs)


def gap_alert(
    departures: DataFrame,
    metrics: DataFrame,
    as_of: int,
    minutes: int = GAP_MINUTES,
    z: float = GAP_Z,
    factor: float = GAP_FACTOR,
    top_n_pairs: int = TOP_N_PAIRS,
    station: str | Iterable[str] | None = None,
    route: str | Iterable[str] | None = None,
    exact_pairs: bool = False,
) -> DataFrame:
    """``(ok, alerts, digest)`` for recent abnormal headways.

    Raises ``ValueError`` for out-of-range parameters.  ``exact_pairs`` keeps
    only the busiest (station, route) pairs themselves instead of every
    combination of their stations and routes.
    """
    check_gap_parameters(minutes, z, factor, top_n_pairs)
    cand = gap_candidates(departures, metrics, as_of, minutes, top_n_pairs, station, route, exact_pairs)
    return digest(cand.where(is_gap_hit(z, factor)), minutes)


def gap_hit_rows(metrics: DataFrame, z: float = GAP_Z, factor: float = GAP_FACTOR) -> DataFrame:
    """Every gap hit of the whole metrics table, with its alert line."""
    return gap_hits(metrics, z, factor)


def gap_hits_by_pair(metrics: DataFrame, z: float = GAP_Z, factor: float = GAP_FACTOR) -> DataFrame:
    """Gap-hit counts per pair over the whole history; pairs without hits are absent."""
    hits = metrics.where(is_gap_hit(z, factor))
    z_part = F.coalesce(F.abs(F.col("z")) >= F.lit(float(z)), F.lit(False))
    return hits.groupBy("station_uri", "route_uri").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(z_part, F.lit(1))).alias("z_hits"),
        F.min("dep_ts").alias("first_dep_ts"),
        F.max("dep_ts").alias("last_dep_ts"),
    )


def top_gap_pairs(metrics: DataFrame, k: int = 10, z: float = GAP_Z, factor: float = GAP_FACTOR) -> DataFrame:
    """The ``k`` pairs with the most gap hits, ranked from 1."""
    counts = gap_hits_by_pair(metrics, z, factor).select("station_uri", "route_uri", "hits")
    return top_n(counts, k, "hits")


def _gap_alert_sql(exact: bool) -> str:
    if exact:
        restrict = "EXISTS (SELECT 1 FROM pairs p WHERE p.station_uri IS NOT DISTINCT FROM m.station_uri AND p.route_uri IS NOT DISTINCT FROM m.route_uri)"
    else:
        restrict = (
            "EXISTS (SELECT 1 FROM pairs p WHERE p.station_uri IS NOT DISTINCT FROM m.station_uri) AND "
            "EXISTS (SELECT 1 FROM pairs p WHERE p.route_uri IS NOT DISTINCT FROM m.route_uri)"
        )
    return f"""
WITH now AS (SELECT {sql.DEPARTURES_NOW} AS as_of),
pairs AS (
  SELECT station_uri, route_uri, count(*) AS cnt FROM departures
  WHERE dep_ts >= (SELECT as_of FROM now) - 7200 GROUP BY station_uri, route_uri
  ORDER BY cnt DESC, station_uri NULLS FIRST, route_uri NULLS FIRST LIMIT 5
),
hits AS (
  SELECT * FROM headway_metrics m
  WHERE dep_ts >= (SELECT as_of FROM now) - 7200
    AND ((SELECT count(*) FROM pairs) = 0 OR ({restrict}))
    AND {sql.gap_hit()}
),
latest AS (
  SELECT {sql.gap_line()} AS line, dep_ts FROM hits ORDER BY dep_ts DESC, line DESC LIMIT 10
),
body AS (SELECT string_agg(line, chr(10) ORDER BY dep_ts, line) AS lines FROM latest)
SELECT (SELECT count(*) FROM hits) = 0 AS ok, (SELECT count(*) FROM hits) AS alerts,
  CASE WHEN (SELECT count(*) FROM hits) > 0 THEN
    '🔔 *Headway anomalies* last 120m — ' || (SELECT count(*) FROM hits) || ' hits' || chr(10) || (SELECT lines FROM body)
  END AS digest
"""


# Reference SQL: gap alert with default parameters at the departures table's own "now".
GAP_ALERT_SQL = _gap_alert_sql(exact=False)
# Reference SQL: gap alert restricted to the exact busiest pairs.
GAP_ALERT_EXACT_PAIRS_SQL = _gap_alert_sql(exact=True)

# Reference SQL: departures of the last 120 minutes, no lists.
FILTER_DEPARTURES_WINDOW_SQL = f"""
SELECT * FROM departures WHERE dep_ts >= {sql.DEPARTURES_NOW} - 7200
"""

# Reference SQL: departure rows per pair over the last 120 minutes.
PAIR_DEPARTURE_COUNTS_SQL = f"""
SELECT station_uri, route_uri, count(*) AS cnt FROM departures
WHERE dep_ts >= {sql.DEPARTURES_NOW} - 7200 GROUP BY station_uri, route_uri
"""

# Reference SQL: the five busiest pairs over the last 120 minutes.
TOP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, station_uri NULLS FIRST, route_uri NULLS FIRST) AS INTEGER) AS rank,
       station_uri, route_uri, cnt
FROM ({PAIR_DEPARTURE_COUNTS_SQL}) c
ORDER BY cnt DESC, station_uri NULLS FIRST, route_uri NULLS FIRST LIMIT 5
"""

# Reference SQL: every gap hit of the metrics table with its alert line.
GAP_HITS_SQL = f"""
SELECT station_uri, route_uri, dep_ts, headway_mins, nullif(roll_mean, 0) AS typical, z,
       {sql.iso_utc("dep_ts")} AS dep_iso, {sql.gap_line()} AS line
FROM headway_metrics WHERE {sql.gap_hit()}
"""

# Reference SQL: gap-hit counts per pair.
GAP_HITS_BY_PAIR_SQL = f"""
SELECT station_uri, route_uri, count(*) AS hits, count(*) FILTER (WHERE abs(z) >= 3) AS z_hits,
       min(dep_ts) AS first_dep_ts, max(dep_ts) AS last_dep_ts
FROM headway_metrics WHERE {sql.gap_hit()} GROUP BY station_uri, route_uri
"""

# Reference SQL: the ten pairs with the most gap hits.
TOP_GAP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, station_uri NULLS FIRST, route_uri NULLS FIRST) AS INTEGER) AS rank,
       station_uri, route_uri, hits
FROM (SELECT station_uri, route_uri, count(*) AS hits FROM headway_metrics WHERE {sql.gap_hit()}
      GROUP BY station_uri, route_uri) c
ORDER BY hits DESC, station_uri NULLS FIRST, route_uri NULLS FIRST LIMIT 10
"""
