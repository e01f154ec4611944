"""Exact lower-rank quantiles and the headway summary statistics.

The lower-rank ``q`` quantile of ``n`` values is the value at zero-based index
``floor(q * (n - 1))`` of the ascending values, with no interpolation.  No
built-in Spark percentile has that definition, so it is computed from a
value histogram: rows are first reduced to ``(group, value, count)`` with a
partial (map-side) aggregation, then a running count over the distinct values
of each group locates the wanted index.  A busy group therefore costs one
row per distinct value, not one row per input row.

The index uses exact rational arithmetic, ``(num * (n - 1)) div den`` with
``q = num / den``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railwatch.functions.columns import round_half_up


def rank_index(q: float, n: Column) -> Column:
    """Zero-based index ``floor(q * (n - 1))`` in exact integer arithmetic."""
    frac = Fraction(str(q))
    scaled = (F.lit(frac.numerator) * (n - F.lit(1))).cast("decimal(38,0)")
    return F.floor(scaled / F.lit(frac.denominator)).cast("long")


def value_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``(groups..., value, _c)`` counts of the non-null ``value`` of ``df``."""
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))


def summarize_histogram(
    hist: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    gap_factor: float | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count, mean, lower-rank quantiles and optional gap rate per group of a histogram.

    ``hist`` is the output of :func:`value_histogram`.  ``gap_rate`` is the
    share of values ``>= gap_factor * max(1e-9, mean)``, rounded half up to 3
    decimals.  ``extra`` holds further aggregate expressions over ``hist``.
    """
    groups = list(groups)
    whole = Window.partitionBy(*groups)
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (
        hist.withColumn("_n", F.sum("_c").over(whole))
        .withColumn("_s", F.sum(F.col(value) * F.col("_c")).over(whole))
        .withColumn("_cum", F.sum("_c").over(running))
    )
    mean = F.col("_s") / F.col("_n")
    aggs = [
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("count"),
        F.first(mean, ignorenulls=True).alias("avg"),
    ]
    for name, q in quantiles.items():
        idx = rank_index(q, F.col("_n"))
        hit = (F.col("_cum") - F.col("_c") <= idx) & (idx < F.col("_cum"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    if gap_factor is not None:
        thr = F.lit(gap_factor) * F.greatest(F.lit(1e-9), mean)
        gaps = F.sum(F.when(F.col(value) >= thr, F.col("_c")).otherwise(F.lit(0)))
        share = gaps.cast("decimal(20,0)") / F.sum("_c").cast("decimal(20,0)")
        aggs.append(round_half_up(share, 3).alias("gap_rate"))
    aggs.extend(extra)
    return h.groupBy(*groups).agg(*aggs)


def lower_rank_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """``(groups..., n, <name>...)``: exact lower-rank quantiles of ``value`` per group."""
    hist = value_histogram(df, groups, value)
    out = summarize_histogram(hist, groups, value, quantiles)
    return out.withColumnRenamed("count", "n").select(*groups, "n", *quantiles.keys())


def headway_stats(
    df: DataFrame, groups: Sequence[str] = (), value: str = "headway_mins", gap_factor: float = 2.0
) -> DataFrame:
    """The headway summary per group: ``count``, ``avg``, ``p95`` and ``gap_rate``.

    With no groups the result is one row even for empty input (count 0 and
    null statistics).
    """
    hist = value_histogram(df, groups, value)
    out = summarize_histogram(hist, groups, value, {"p95": 0.95}, gap_factor)
    return out.select(*groups, "count", "avg", "p95", "gap_rate")
