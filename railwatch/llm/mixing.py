"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal word count. Slot numbers are points of
the van der Corput sequence: the point of slot k, read through the cumulative
weights of the sources, names the source that fills it, so every stretch of
the sequence holds the sources in nearly their final shares. Each source's
documents, shuffled and laid end to end, form its stream of words; the r-th
slot of a source takes the r-th block of that stream, which starts over when a
source is taken more than once.

Everything is DataFrame work. Ranks and positions inside a source are built in
two levels (within buckets, then over bucket totals), so a source with a third
of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railwatch.llm.storage import read, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 1024
MOST_REPEATS = 3
_BUCKETS = 4096
_RUN = 65536


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """One row per source of ``sizes`` (source, size): ``source_size`` and ``target`` in words.

    Sources in code-point order (null last) take the weights in turn. Targets
    share the total size by weight; one that would pass ``most_repeats`` times
    its source's size stops there and the others share the excess by weight.
    The windows below run over one row per source.
    """
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_n") % len(weights) + 1).cast("int")))
        .withColumn("_most", F.col("source_size") * most_repeats)
    )
    # Sources reach their limit in order of limit per weight. What is left for
    # the rest, per weight, grows until the first source that stays below its own.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), "_n")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("_most").over(order) - F.col("_most"))
    weight_left = F.sum("_weight").over(everything) - (F.sum("_weight").over(order) - F.col("_weight"))
    share = F.max(F.col("_share")).over(everything)
    return ranked.withColumn("_share", left / weight_left).select(
        "source", "source_size", F.least(F.col("_most").cast("double"), share * F.col("_weight")).alias("target")
    )


def _before(df: DataFrame, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same source that come earlier by (bucket, order)."""
    totals = (
        df.groupBy("source", bucket)
        .agg(F.sum(value).alias("_total"))
        .withColumn("_base", F.sum("_total").over(Window.partitionBy("source").orderBy(bucket)) - F.col("_total"))
        .select(F.col("source").alias("_source"), F.col(bucket).alias("_bucket"), "_base")
    )
    within = F.sum(value).over(Window.partitionBy("source", bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col(bucket) == F.col("_bucket"))
    return (
        df.withColumn("_within", within - value)
        .join(totals, same)
        .withColumn(name, F.col("_base") + F.col("_within"))
        .drop("_source", "_bucket", "_base", "_within")
    )


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``source``, ``slot`` (place in the mix; not all numbers occur) and ``block`` of that source."""
    needs = (
        targets.withColumn("_slots", F.ceil(F.round("target").cast("long") / block_words))
        .withColumn("_last", F.sum("_slots").over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("_bits", F.greatest(F.lit(1), F.ceil(F.log2(F.sum("_slots").over(Window.partitionBy()) + 1)).cast("int")))
        .where("_slots > 0")
        .withColumn("_first", F.col("_last") - F.col("_slots"))
    )
    runs = needs.select("source", "_bits", "_last", F.explode(F.sequence("_first", F.col("_last") - 1, F.lit(_RUN))).alias("_from"))
    points = runs.select(
        "source", "_bits", F.explode(F.sequence("_from", F.least(F.col("_from") + _RUN, F.col("_last")) - 1)).alias("_point")
    )
    # A point's slot is its number with the bits in reverse, and the other way round.
    bits = F.reverse(F.lpad(F.bin("_point"), F.col("_bits"), F.lit("0")))
    slots = points.select("source", F.conv(bits, 2, 10).cast("long").alias("slot"))
    slots = slots.withColumn("_bin", F.shiftright("slot", 12))
    return _before(slots, "_bin", ["slot"], F.lit(1), "block").select("source", "slot", "block")


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns
    a row per document and slot that uses it: ``row_id`` (one per input row,
    so repeated rows stay apart), doc_id, size (words), source_size, target,
    ``slot``, ``start`` (first word taken, from 0) and ``length``. A document
    that the mix leaves out, such as one without words, has one row with null
    slot and start and length 0. An empty table gives an empty result.
    """
    sizes = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = stored(source_targets(sizes, weights), "targets")
    shuffled = sizes.withColumn("_order", F.xxhash64("doc_id", "size", F.lit("mix"))).withColumn(
        "_bucket_no", F.pmod("_order", F.lit(_BUCKETS))
    )
    placed = _before(shuffled, "_bucket_no", ["_order", "row_id"], F.col("size"), "_at").drop("_order", "_bucket_no")
    known = targets.withColumnRenamed("source", "_source")
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    quota = F.round("target").cast("long")
    copies = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda i: F.col("_at") + i * F.col("source_size"))
    used = F.filter(copies, lambda at: (at < quota) & (F.col("size") > 0))
    runs = placed.withColumn("_from", F.explode_outer(used)).withColumn("_to", F.least(F.col("_from") + F.col("size"), quota))
    blocks = F.sequence(F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words))
    pieces = runs.withColumn("_block", F.explode_outer(F.when(F.col("_from").isNotNull(), blocks)))
    slots = slot_schedule(targets, block_words).withColumnRenamed("source", "_source")
    begin = F.greatest("_from", F.col("_block") * block_words)
    return pieces.join(
        slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("block")), "left"
    ).select(
        "row_id", "doc_id", "size", "source_size", "target", "slot",
        (begin - F.col("_from")).alias("start"),
        F.when(F.col("slot").isNull(), 0).otherwise(F.least("_to", (F.col("_block") + 1) * block_words) - begin).alias("length"),
    )


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of ``folder``; a row per document with the words taken of it, repeats counted."""
    taken = mix(read(spark, folder, "documents")).groupBy("row_id", "doc_id", "size", "source_size", "target")
    return taken.agg(F.sum("length").alias("taken")).drop("row_id")
