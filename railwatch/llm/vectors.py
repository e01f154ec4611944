"""Shared reading of vector tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, zero: bool = True) -> DataFrame:
    """vec_id and ``vector`` (doubles) of the rows that can be compared.

    Rows without an id or whose vector is null, empty or holds a null or
    non-finite component are left out, and so are zero vectors unless ``zero``.
    Exact repeats of a row count once.
    """
    big = F.lit(float("inf"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big))
    kept = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    if not zero:
        kept = kept.where(F.exists("embedding", lambda x: x != 0))
    return kept.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).dropDuplicates(["vec_id", "vector"])


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of ``column``, all of one length, as rows."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(values, pa.ChunkedArray):
        values = values.chunk(0)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
