"""Streaming sources: the snapshot topic (Kafka) or folders where records are landed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railwatch.schemas import TABLE_SCHEMAS
from railwatch.session import is_directory

# Columns of a Kafka record as Spark's Kafka source presents them, renamed to the landed layout.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "key": "msg_key",
    "value": "value",
    "timestamp": "broker_ts",
}


def read_stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` landed under ``base`` with its fixed schema.

    ``<base>/<name>.parquet`` may be a folder that new files are landed in, or
    a single file; a single file is read through a file-name filter on its
    folder.
    """
    path = os.path.join(base, f"{name}.parquet")
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    **extra: str,
) -> dict[str, str]:
    """Options of a Kafka subscription: one topic, start offsets, and tolerance of lost offsets."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    opts.update(extra)
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The snapshot topic as a stream, in the landed-record layout (needs the Kafka connector)."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(*[raw[k].alias(v) for k, v in KAFKA_COLUMNS.items()])


def kafka_sink_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options of an idempotent, fully acknowledged Kafka sink."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    opts.update(extra)
    return opts
