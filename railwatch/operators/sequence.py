"""Previous value within a key, without sorting a whole key in one task.

``Window.partitionBy(key).orderBy(v)`` with ``lag`` sorts every key in a
single task.  Here each key's values are cut into chunks of ``chunk`` units;
the lag is taken inside ``(key, chunk)`` and the first row of every chunk
takes the greatest value of the earlier chunks instead, found from one row
per chunk.  The result equals the plain lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], value: str, chunk: int, out: str = "prev"
) -> DataFrame:
    """Add ``out``: the greatest ``value`` below this row's within its key (rows sorted by ``value``).

    ``df`` should hold distinct non-null ``(keys, value)`` rows; null keys are
    a key of their own.
    """
    keys = list(keys)
    staged = df.withColumn("_chunk", F.floor(F.col(value) / F.lit(chunk)).cast("long"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(value)
    staged = staged.withColumn(out, F.lag(value).over(inner))
    last_of_chunk = staged.groupBy(*keys, "_chunk").agg(F.max(value).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_chunk")
    carried = last_of_chunk.withColumn("_carry", F.lag("_last").over(per_key)).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_chunk").alias("_kc"), "_carry"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("_chunk") == F.col("_kc")]
    joined = staged.join(carried, cond, "left")
    return joined.select(
        *[c for c in staged.columns if c not in (out, "_chunk")],
        F.coalesce(F.col(out), F.col("_carry")).alias(out),
    )
