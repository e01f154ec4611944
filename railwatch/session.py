"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render instants in UTC, as the stored tables assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def take_repeated_keys(spark: SparkSession) -> None:
    """Parse JSON objects that repeat a key, the last value counting, instead of rejecting them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Fewest partitions for rows that are sorted, so that a long table does not fill a task's memory.
SPREAD_PARTITIONS = 200


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over ``spark.sql.shuffle.partitions``, but 200 at least and no more than are written directly.

    With the number named, Spark does not merge partitions up to a size on
    disk, at which well-compressed rows would fill a task's memory when
    sorted. A session's lower number, chosen for its cores, would do the same
    to long tables. Over more partitions than
    ``spark.shuffle.sort.bypassMergeThreshold`` (200 unless set), the shuffle
    first gathers a whole file split in memory; a cluster that needs more of
    them for its tables raises that setting too.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    direct = int(df.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(max(min(partitions, direct), SPREAD_PARTITIONS), *keys)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: lineage cuts and streaming checkpoints must live
    on storage that every executor and a restarted driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "railwatch", f"{name}-{uuid.uuid4().hex}")


def hadoop_fs(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` for ``path`` on whatever storage it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory."""
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
