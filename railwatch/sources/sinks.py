"""Table sinks: appends, replay-safe batch writes, date-partitioned rewrites, the alert outbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that one block of a chat message may hold.
BLOCK_CHARACTERS = 3000


def append(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.format(fmt).options(**options).mode("append").save(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch so that replaying it replaces rather than duplicates it.

    The batch's own ``batch_id`` partition is overwritten as a whole, so a
    replayed batch leaves exactly one copy, also when it is empty now and was
    not before.
    """
    df.write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Rewrite only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def post_payload(text: Column) -> Column:
    """A chat message as JSON: ``text`` for notifications, and ``blocks`` that show the whole text.

    A block takes up to 3000 characters, so a longer text gets several.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(BLOCK_CHARACTERS))
    blocks = F.transform(
        starts,
        lambda at: F.struct(
            F.lit("section").alias("type"),
            F.struct(F.lit("mrkdwn").alias("type"), F.substring(text, at, F.lit(BLOCK_CHARACTERS)).alias("text")).alias("text"),
        ),
    )
    return F.to_json(F.struct(text.alias("text"), blocks.alias("blocks")))


def outbox_rows(results: DataFrame, kind: str, as_of: int | Column, text: str = "text") -> DataFrame:
    """Outbox rows ``(as_of, kind, text, payload)`` for results whose ``text`` is set.

    ``payload`` is the JSON message a chat webhook would receive, see :func:`post_payload`.
    """
    when = as_of if isinstance(as_of, Column) else F.lit(int(as_of))
    msgs = results.where(F.col(text).isNotNull())
    return msgs.select(
        when.cast("long").alias("as_of"),
        F.lit(kind).alias("kind"),
        F.col(text).alias("text"),
        post_payload(F.col(text)).alias("payload"),
    )


def append_outbox(results: DataFrame, path: str, kind: str, as_of: int | Column, text: str = "text") -> None:
    """Append one outbox row per result with a message; none when there is no message."""
    append(outbox_rows(results, kind, as_of, text), path)
