"""Stored-table scans.

Tables are read with their explicit schema; filters and projections applied
afterwards reach the Parquet scan through Catalyst (``PushedFilters`` and a
pruned ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from railwatch.schemas import TABLE_SCHEMAS
from railwatch.session import hadoop_fs, is_directory


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


# Partition columns a stored table may be laid out by, with their types.
PARTITION_COLUMNS = {"departures": [T.StructField("dep_date", T.DateType(), True)]}


def _partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    if not is_directory(spark, path):
        return False
    fs, p = hadoop_fs(spark, path)
    return any(
        st.isDirectory() and st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(p)
    )


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan stored table ``name`` under ``base`` with its fixed schema.

    A table laid out in partitions of one of its known partition columns
    (departures by ``dep_date``) is read with that column, so filters on it
    prune whole partitions.
    """
    path = table_path(base, name)
    reader = spark.read.format(fmt)
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        extra = [f for f in PARTITION_COLUMNS.get(name, []) if _partitioned_by(spark, path, f.name)]
        reader = reader.schema(T.StructType(list(schema.fields) + extra))
    return reader.load(path)
