"""Heavy hitters in one bounded-memory pass: mergeable Misra-Gries summaries.

Each partition keeps at most ``2k`` counters while it scans its rows and
reduces them to ``k`` by subtracting the ``(k+1)``-th largest count, which
underestimates every count by at most ``n / (k + 1)``.  The per-partition
summaries (at most ``k`` rows each) are summed per key and reduced once more
in the same way; the combined error stays below ``N / (k + 1)`` (mergeable
summaries, Agarwal et al., 2012).  With ``k = ceil(1 / eps)`` the estimate lies
in ``[true - eps N, true]``, so reporting estimates ``>= (phi - eps) N`` finds
every key with ``true >= phi N`` and none with ``true < (phi - eps) N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _partition_summary(keys: Sequence[str], k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            grouped = pdf.groupby(list(keys), dropna=False, sort=False).size()
            for key, c in grouped.items():
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in key)
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > 2 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        rows = [dict(zip(keys, key), _c=c) for key, c in counts.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_c"])

    return summarize


def heavy_hitters(df: DataFrame, keys: Sequence[str], phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Keys with at least ``phi`` of the rows, with an estimate never above the true count."""
    keys = list(keys)
    k = math.ceil(1 / eps)
    schema = T.StructType([df.schema[c] for c in keys] + [T.StructField("_c", T.LongType())])
    summaries = df.select(*keys).mapInPandas(_partition_summary(keys, k), schema)
    summed = summaries.groupBy(*keys).agg(F.sum("_c").alias("_c"))
    kth = summed.orderBy(F.col("_c").desc()).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("_c")).otherwise(F.lit(0)).alias("_cut")
    )
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    est = (F.col("_c") - kth.scalar()).alias("est_count")
    reported = summed.select(*keys, est).where(F.col("est_count") >= F.lit(phi - eps) * total.scalar())
    return reported.where(F.col("est_count") > 0)
