"""Long-running streaming jobs: the snapshot job, the poll publisher and recurring checks.

Every output has its own checkpoint, so each resumes from its own offsets
after a stop.  File sinks are exactly once: Spark's file sink commits a batch
together with its checkpoint, and ``foreachBatch`` sinks write each batch to
its own ``batch_id`` partition, so a replayed batch replaces itself.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.operators.selection import as_list
from railwatch.plans.alerts import GAP_FACTOR, GAP_MINUTES, GAP_Z, TOP_N_PAIRS, check_gap_parameters
from railwatch.plans.checks import freshness_at_ticks, gap_check_results, gap_digests_at_ticks, ticks
from railwatch.plans.monitoring import FRESHNESS_RANGE, check_range
from railwatch.sources.messages import flatten_messages, raw_archive, wrap_feed_documents
from railwatch.sources.sinks import outbox_rows, write_batch
from railwatch.sources.tables import read_table
from railwatch.streaming.metrics import batch_metrics


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, fmt: str = "parquet"):
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_snapshot_job(
    messages_stream: DataFrame,
    out: str,
    checkpoints: str,
    trigger: dict | None = None,
) -> list:
    """Start the three outputs of the snapshot stream: raw archive, departures and per-batch metrics.

    ``out`` receives ``raw``, ``departures`` and ``metrics`` folders;
    ``checkpoints`` one checkpoint folder per output.  Returns the three
    streaming queries; wait on them with :func:`await_any` so that the job
    ends when any output stops.
    """
    raw = _file_sink(
        raw_archive(messages_stream), os.path.join(out, "raw"), os.path.join(checkpoints, "raw"), trigger
    )
    departures = flatten_messages(messages_stream)
    deps = _file_sink(departures, os.path.join(out, "departures"), os.path.join(checkpoints, "departures"), trigger)

    metrics_path = os.path.join(out, "metrics")

    def store_metrics(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_metrics(batch), metrics_path, batch_id)

    writer = departures.writeStream.foreachBatch(store_metrics).option(
        "checkpointLocation", os.path.join(checkpoints, "metrics")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return [raw, deps, writer.start()]


def await_any(spark: SparkSession, queries: list) -> None:
    """Block until any of ``queries`` ends, then stop the others; re-raise the first failure.

    This is how a multi-output job ends as a whole when one output stops.
    """
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_until_idle(queries: list) -> None:
    """Wait for queries started with ``availableNow`` to finish; the first failure stops the others and is re-raised."""
    try:
        running = list(queries)
        while running:
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            running[0].awaitTermination(1)
            running = [q for q in running if q.isActive]
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def start_poll_publisher(
    polls_stream: DataFrame,
    out: str | None,
    checkpoint: str,
    kafka: dict[str, str] | None = None,
    key: str | None = None,
    trigger: dict | None = None,
):
    """Wrap newly landed feed responses into envelopes and publish them.

    With ``kafka`` options the envelopes go to the snapshot topic under one
    configured ``key``; otherwise to a Parquet folder ``out``.  Unusable polls
    are skipped without stopping the stream.
    """
    envelopes = wrap_feed_documents(polls_stream)
    if kafka:
        records = envelopes.select(
            (F.lit(key).cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
            F.col("value").cast("binary").alias("value"),
        )
        writer = records.writeStream.format("kafka").options(**kafka).option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
    return _file_sink(envelopes, out, checkpoint, trigger)


def start_recurring_check(
    spark: SparkSession,
    check: Callable[[DataFrame], DataFrame],
    kind: str,
    results: str,
    outbox: str,
    checkpoint: str,
    every: str,
    start_ms: int | None = None,
    text_column: str = "text",
    trigger: dict | None = None,
    due: Callable[[], int] = lambda: int(time.time()),
):
    """Run ``check`` for every tick from ``start_ms`` (default: now) to ``due()``, the epoch second up to which ticks are due.

    A ``rate-micro-batch`` timer wakes the query; each micro-batch answers all
    ticks that came due since the last one answered, in one call of ``check``
    with a table of ``tick_ts``.  So none is left out after a slow run or an
    outage.  Each tick's result row (with ``as_of``) is stored under
    ``results`` and its message, if any, under ``outbox``, both in the
    micro-batch's ``batch_id`` partition so that a replayed one replaces its
    own rows; alerts of consecutive ticks are not suppressed.  A stream over
    departures would run no batch when data stops, which is exactly when a
    freshness alert must fire, hence the timer source.
    """
    step = _interval_ms(every) // 1000
    # The timer fires at whole multiples of the interval, so ticks lie there too.
    start = int(time.time()) // step * step if start_ms is None else int(start_ms) // 1000
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("advanceMillisPerBatch", 0)
    # The source's time stands still at the first tick; a restarted query takes it from its checkpoint, whatever start is given.
    timer = reader.option("startTimestamp", start * 1000).load()
    answered: int | None = None

    def run(batch: DataFrame, batch_id: int) -> None:
        nonlocal answered
        first = batch.agg(F.min(F.unix_seconds("timestamp"))).first()[0]
        if first is None:
            return
        if answered is None and batch_id > 0:
            stored = spark.read.schema("as_of long, batch_id long").parquet(results)
            answered = stored.where(F.col("batch_id") < batch_id).agg(F.max("as_of")).first()[0]
        begin, end = int(first) if answered is None else answered + step, int(due())
        res = check(ticks(spark, begin, end, step)).persist()
        write_batch(res, results, batch_id)
        # The outbox entries of a batch are replaced, not duplicated, when it is replayed.
        write_batch(outbox_rows(res, kind, F.col("as_of"), text=text_column), outbox, batch_id)
        res.unpersist()
        if end >= begin:
            answered = begin + (end - begin) // step * step

    writer = timer.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": every}))
    return writer.start()


def _interval_ms(every: str) -> int:
    amount, unit = every.split()
    scale = {"second": 1000, "seconds": 1000, "minute": 60_000, "minutes": 60_000}[unit]
    return int(float(amount) * scale)


def freshness_check_at(spark: SparkSession, base: str, minutes_threshold: int = 15) -> Callable[[DataFrame], DataFrame]:
    """The freshness check over the departures stored under ``base``, as a function of a table of ``tick_ts``."""
    check_range("minutes_threshold", minutes_threshold, *FRESHNESS_RANGE)

    def check(tick_times: DataFrame) -> DataFrame:
        res = freshness_at_ticks(read_table(spark, base, "departures"), tick_times, minutes_threshold)
        return res.select("status", "ok", "lag_min", "text", "as_of")

    return check


def gap_check_at(
    spark: SparkSession,
    base: str,
    minutes: int = GAP_MINUTES,
    z: float = GAP_Z,
    factor: float = GAP_FACTOR,
    top_n_pairs: int = TOP_N_PAIRS,
    station: str | Iterable[str] | None = None,
    route: str | Iterable[str] | None = None,
    exact_pairs: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """The gap check over the tables stored under ``base``, as a function of a table of ``tick_ts``."""
    check_gap_parameters(minutes, z, factor, top_n_pairs)

    def names(values: str | Iterable[str] | None) -> Column:
        return F.array(*map(F.lit, as_list(values))).cast("array<string>")

    stations, routes = names(station), names(route)
    unrestricted = not (as_list(station) or as_list(route) or exact_pairs)

    def check(tick_times: DataFrame) -> DataFrame:
        dep, met = read_table(spark, base, "departures"), read_table(spark, base, "headway_metrics")
        if unrestricted:
            # All ticks in one pass over the tables; texts are written only for ticks with hits.
            first, last, count = tick_times.agg(F.min("tick_ts"), F.max("tick_ts"), F.count("*")).first()
            step = (last - first) // (count - 1) if count > 1 else 1
            found = gap_digests_at_ticks(
                dep, met, first or 0, -1 if last is None else last, step,
                minutes=minutes, z=z, factor=factor, top_n_pairs=top_n_pairs,
            )
            alerts = F.coalesce("alerts", F.lit(0)).cast("long")
            return tick_times.join(found, "tick_ts", "left").select(
                (alerts == 0).alias("ok"), alerts.alias("alerts"), "digest", F.col("tick_ts").alias("as_of")
            )
        requests = tick_times.select(
            F.col("tick_ts").alias("check_id"),
            F.timestamp_seconds("tick_ts").alias("requested_at"),
            F.col("tick_ts").alias("as_of"),
            F.lit(int(minutes)).alias("minutes"),
            F.lit(float(z)).alias("z"),
            F.lit(float(factor)).alias("factor"),
            F.lit(int(top_n_pairs)).alias("top_n_pairs"),
            stations.alias("stations"),
            routes.alias("routes"),
            F.lit(True).alias("valid"),
        )
        res = gap_check_results(dep, met, requests, exact_pairs=exact_pairs)
        return res.select("ok", "alerts", "digest", F.col("check_id").alias("as_of"))

    return check
