"""Typical headways: robust per-pair baselines, hour-of-day baselines, and forecasts.

* **Sigma clipping** repeatedly drops headways more than three standard
  deviations from the mean of the values still kept, on each pair's value
  histogram (one row per distinct value, built by a partial aggregation),
  for at most 20 rounds.
* **Historical baseline**: mean and deviation per pair and local hour from
  metrics before a split time, then a z-score for every later headway.
* **Forecast**: for the coming hours of every station-route pair, the
  average of the pair's median headway and its route's median at that local
  hour, both exact lower-rank medians of the history before a cutoff.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.functions import sql
from railwatch.functions.columns import local_hour
from railwatch.operators.quantiles import lower_rank_quantiles, value_histogram

PAIR = ["station_uri", "route_uri"]
CLIP_SIGMAS = 3.0
MAX_ROUNDS = 20


CLIP_SCHEMA = (
    "station_uri string, route_uri string, mean double, sd double, kept bigint, dropped bigint, rounds int"
)


def clip_histogram(values: np.ndarray, counts: np.ndarray, sigmas: float = CLIP_SIGMAS, max_rounds: int = MAX_ROUNDS):
    """Sigma clipping of a weighted value histogram: ``(mean, sd, kept, dropped, rounds)``."""
    keep = np.ones(len(values), dtype=bool)
    total = int(counts.sum())
    rounds = 0

    def stats(mask):
        n = int(counts[mask].sum())
        if n == 0:
            return 0, None, None
        mean = float((values[mask] * counts[mask]).sum() / n)
        if n < 2:
            return n, mean, None
        var = float((counts[mask] * (values[mask] - mean) ** 2).sum() / (n - 1))
        return n, mean, math.sqrt(var)

    for _ in range(int(max_rounds)):
        n, mean, sd = stats(keep)
        if n < 2 or sd is None or sd == 0:
            break
        nxt = keep & (np.abs(values - mean) <= sigmas * sd)
        if int(counts[nxt].sum()) == n:
            break
        keep, rounds = nxt, rounds + 1
    n, mean, sd = stats(keep)
    return mean, sd, n, total - n, rounds


def sigma_clipped_baseline(
    spark: SparkSession, metrics: DataFrame, sigmas: float = CLIP_SIGMAS, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Per pair: mean and deviation after iterative sigma clipping, with kept, dropped and rounds.

    The values kept after any number of rounds always form an interval, and
    a pair's headways take few distinct values (minutes to 2 decimals), so
    each pair is reduced to its value histogram with a partial aggregation
    and the rounds run on that histogram inside one task per pair group.
    """
    hist = value_histogram(metrics, PAIR, "headway_mins")

    def clip(pdf: pd.DataFrame) -> pd.DataFrame:
        mean, sd, kept, dropped, rounds = clip_histogram(
            pdf["headway_mins"].to_numpy(dtype="float64"), pdf["_c"].to_numpy(dtype="int64"), sigmas, max_rounds
        )
        return pd.DataFrame(
            [[pdf["station_uri"].iloc[0], pdf["route_uri"].iloc[0], mean, sd, kept, dropped, rounds]],
            columns=["station_uri", "route_uri", "mean", "sd", "kept", "dropped", "rounds"],
        )

    return hist.groupBy(*PAIR).applyInPandas(clip, CLIP_SCHEMA)


def historical_baseline(metrics: DataFrame, split: int) -> tuple[DataFrame, DataFrame]:
    """``(baseline, scored)``: per pair and local hour statistics before ``split``, and later rows scored."""
    rows = metrics.where(F.col("dep_ts").isNotNull() & F.col("headway_mins").isNotNull()).withColumn(
        "hour", local_hour("dep_ts")
    )
    keys = PAIR + ["hour"]
    baseline = rows.where(F.col("dep_ts") < F.lit(int(split))).groupBy(*keys).agg(
        F.avg("headway_mins").alias("base_mean"), F.stddev_samp("headway_mins").alias("base_sd")
    )
    later = rows.where(F.col("dep_ts") >= F.lit(int(split)))
    b = baseline.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "base_mean", "base_sd")
    cond = [later[k].eqNullSafe(b[f"_b_{k}"]) for k in keys]
    scored = later.join(b, cond, "left")
    z = F.when(F.col("base_sd") != 0, (F.col("headway_mins") - F.col("base_mean")) / F.col("base_sd"))
    scored = scored.select(
        "station_uri", "route_uri", "dep_ts", "hour", "headway_mins", "base_mean", "base_sd", z.alias("z_hist"),
        (F.abs(z) > F.lit(3.0)).alias("unusual"),
    )
    return baseline, scored


def headway_forecast(spark: SparkSession, metrics: DataFrame, cutoff: int, horizon_hours: int = 24) -> DataFrame:
    """Expected headway per pair for each of the ``horizon_hours`` hours after ``cutoff``.

    The model averages two exact lower-rank medians from the history before
    ``cutoff``: the pair's own median, and the route's median at the same
    local hour pooled over its stations (one pair's hour alone has too few
    values to be stable).  Without route history at that hour the pair's
    median stands alone.  ``basis`` is the number of headways behind the
    hour figure (or behind the pair's median when there is none).
    """
    hist = metrics.where(
        F.col("dep_ts").isNotNull() & F.col("headway_mins").isNotNull() & (F.col("dep_ts") < F.lit(int(cutoff)))
    ).withColumn("hour", local_hour("dep_ts"))
    profile = lower_rank_quantiles(hist, ["route_uri", "hour"], "headway_mins", {"median": 0.5})
    overall = lower_rank_quantiles(hist, PAIR, "headway_mins", {"median": 0.5})
    first_hour = (int(cutoff) // 3600 + 1) * 3600
    last_hour = first_hour + (int(horizon_hours) - 1) * 3600
    hours = F.sequence(F.lit(first_hour).cast("long"), F.lit(last_hour).cast("long"), F.lit(3600).cast("long"))
    slots = overall.select(
        *PAIR, F.col("median").alias("_m_all"), F.col("n").alias("_n_all"), F.explode(hours).alias("hour_start")
    ).withColumn("hour", local_hour("hour_start"))
    joined = slots.join(profile, ["route_uri", "hour"], "left")
    return joined.select(
        "station_uri",
        "route_uri",
        "hour_start",
        "hour",
        F.coalesce((F.col("median") + F.col("_m_all")) / F.lit(2.0), F.col("_m_all")).alias("expected_headway_mins"),
        F.coalesce(F.col("n"), F.col("_n_all")).alias("basis"),
        F.col("median").isNotNull().alias("from_hour_profile"),
    )


# Reference SQL: hour-of-day baseline from metrics before the split, scoring later rows.
def historical_headway_baseline_sql(split: str) -> str:
    """The scored rows for a split given as a SQL expression."""
    hour = f"CAST(hour({sql.local_wallclock('dep_ts')}) AS INTEGER)"
    return f"""
WITH rows AS (
  SELECT station_uri, route_uri, dep_ts, {hour} AS hour, headway_mins FROM headway_metrics
  WHERE dep_ts IS NOT NULL AND headway_mins IS NOT NULL
), base AS (
  SELECT station_uri, route_uri, hour, avg(headway_mins) AS base_mean, stddev_samp(headway_mins) AS base_sd
  FROM rows WHERE dep_ts < {split} GROUP BY ALL
), scored AS (
  SELECT r.*, b.base_mean, b.base_sd,
         CASE WHEN b.base_sd <> 0 THEN (r.headway_mins - b.base_mean) / b.base_sd END AS z_hist
  FROM rows r LEFT JOIN base b ON r.station_uri IS NOT DISTINCT FROM b.station_uri
    AND r.route_uri = b.route_uri AND r.hour = b.hour
  WHERE r.dep_ts >= {split}
)
SELECT station_uri, route_uri, dep_ts, hour, headway_mins, base_mean, base_sd, z_hist, abs(z_hist) > 3 AS unusual
FROM scored
"""


# The split used when none is given: the start of the last 7 days of observed metrics.
DEFAULT_SPLIT_SQL = "((SELECT max(snapshot_ts) FROM headway_metrics) - 7 * 86400)"
HISTORICAL_HEADWAY_BASELINE_SQL = historical_headway_baseline_sql(DEFAULT_SPLIT_SQL)
