"""Jobs over stored tables: each reads the tables it needs from a folder and runs one query.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables (``<base>/<name>.parquet``), plus the query's own parameters.  When a
job has an ``as_of`` ("now") and none is given, it replays the tables as they
stood when last written: ``as_of`` is the newest processing time ``ts`` of
departures, or the newest ``snapshot_ts`` of the metrics for jobs that read
only metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.functions.columns import epoch_seconds
from railwatch.operators import dedup
from railwatch.operators import headways as hw
from railwatch.operators.gaps import GAP_FACTOR, GAP_Z
from railwatch.operators import heavy_hitters
from railwatch.plans import alerts, analytics, baselines, checks, inventory, monitoring, quality
from railwatch import schemas
from railwatch.session import scratch_path, take_repeated_keys, use_utc
from railwatch.sources import messages, sinks
from railwatch.sources.tables import read_table
from railwatch.streaming import jobs as stream_jobs
from railwatch.streaming import metrics as stream_metrics
from railwatch.streaming import volume
from railwatch.streaming.sources import read_stream_table


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    take_repeated_keys(spark)
    return [read_table(spark, base, n) for n in names]


def departures_now(departures: DataFrame) -> int | None:
    """Newest processing time of the departures table, in whole epoch seconds."""
    return departures.agg(F.max(epoch_seconds("ts"))).first()[0]


def metrics_now(metrics: DataFrame) -> int | None:
    """Newest ``snapshot_ts`` of the metrics table."""
    return metrics.agg(F.max("snapshot_ts")).first()[0]


def _now(as_of: int | None, fallback) -> int:
    if as_of is not None:
        return int(as_of)
    value = fallback()
    return 0 if value is None else int(value)


# --- headways -------------------------------------------------------------


def departure_headways(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Headway, rolling statistics, z-score and anomaly flag for every departure row.

    With ``out`` the metrics are also stored there, partitioned by the UTC
    date of ``dep_ts`` (``dep_date``); only the dates present are rewritten.
    """
    (dep,) = _tables(spark, base, "departures")
    metrics = hw.departure_headways(dep)
    if out is None:
        return metrics
    sinks.overwrite_partitions(inventory.partition_by_departure_date(metrics), out, ["dep_date"])
    return spark.read.parquet(out).select(*metrics.columns)


# --- monitoring -----------------------------------------------------------


def latest_departure(spark: SparkSession, base: str) -> DataFrame:
    """The single latest scheduled departure with its station and route."""
    (dep,) = _tables(spark, base, "departures")
    return monitoring.latest_departure(dep)


def health_check(spark: SparkSession, base: str, as_of: int | None = None, thresh_min: int = 10) -> DataFrame:
    """Lag from the latest scheduled departure to ``as_of`` against a threshold."""
    (dep,) = _tables(spark, base, "departures")
    return monitoring.health_check(dep, _now(as_of, lambda: departures_now(dep)), thresh_min)


def headway_summary(
    spark: SparkSession,
    base: str,
    as_of: int | None = None,
    minutes: int = 180,
    station: str | None = None,
    route: str | None = None,
) -> DataFrame:
    """Count, mean, lower-rank p95 and gap rate of stored headways in a look-back window."""
    (met,) = _tables(spark, base, "headway_metrics")
    return monitoring.headway_summary(met, _now(as_of, lambda: metrics_now(met)), minutes, station, route)


def freshness_alert(
    spark: SparkSession,
    base: str,
    as_of: int | None = None,
    minutes_threshold: int = 15,
    outbox: str | None = None,
) -> DataFrame:
    """Freshness verdict with an alert text when the newest departure is too old.

    With ``outbox`` a stale or empty result appends one outbox row.
    """
    (dep,) = _tables(spark, base, "departures")
    now = _now(as_of, lambda: departures_now(dep))
    res = monitoring.freshness_alert(dep, now, minutes_threshold)
    if outbox is not None:
        sinks.append_outbox(res, outbox, "freshness", now)
    return res


# --- gap alerts -----------------------------------------------------------


def gap_alert(
    spark: SparkSession,
    base: str,
    as_of: int | None = None,
    minutes: int = 120,
    z: float = GAP_Z,
    factor: float = GAP_FACTOR,
    top_n_pairs: int = 5,
    station: str | None = None,
    route: str | None = None,
    exact_pairs: bool = False,
    outbox: str | None = None,
) -> DataFrame:
    """Recent abnormal headways on the busiest or requested pairs: ``(ok, alerts, digest)``.

    With ``outbox`` a result with hits appends one outbox row holding the digest.
    """
    dep, met = _tables(spark, base, "departures", "headway_metrics")
    now = _now(as_of, lambda: departures_now(dep))
    res = alerts.gap_alert(dep, met, now, minutes, z, factor, top_n_pairs, station, route, exact_pairs)
    if outbox is not None:
        sinks.append_outbox(res, outbox, "gap", now, text="digest")
    return res


def gap_alert_exact_pairs(spark: SparkSession, base: str, as_of: int | None = None, **params) -> DataFrame:
    """Gap alert restricted to the busiest (station, route) pairs themselves."""
    return gap_alert(spark, base, as_of, exact_pairs=True, **params)


def filter_departures_window(
    spark: SparkSession,
    base: str,
    as_of: int | None = None,
    minutes: int = 120,
    stations: str | None = None,
    routes: str | None = None,
) -> DataFrame:
    """Departures in a look-back window, optionally on listed stations and routes."""
    (dep,) = _tables(spark, base, "departures")
    return alerts.filter_departures_window(dep, _now(as_of, lambda: departures_now(dep)), minutes, stations, routes)


def pair_departure_counts(spark: SparkSession, base: str, as_of: int | None = None, minutes: int = 120) -> DataFrame:
    """Departure rows per station and route in a look-back window."""
    (dep,) = _tables(spark, base, "departures")
    return alerts.pair_departure_counts(dep, _now(as_of, lambda: departures_now(dep)), minutes)


def top_pairs(spark: SparkSession, base: str, as_of: int | None = None, minutes: int = 120, n: int = 5) -> DataFrame:
    """The busiest station-route pairs in a look-back window."""
    (dep,) = _tables(spark, base, "departures")
    return alerts.top_pairs(dep, _now(as_of, lambda: departures_now(dep)), minutes, n)


def gap_hits(spark: SparkSession, base: str, z: float = GAP_Z, factor: float = GAP_FACTOR) -> DataFrame:
    """Every stored headway that is a gap hit, with its alert line."""
    (met,) = _tables(spark, base, "headway_metrics")
    return alerts.gap_hit_rows(met, z, factor)


def gap_hits_by_pair(spark: SparkSession, base: str, z: float = GAP_Z, factor: float = GAP_FACTOR) -> DataFrame:
    """Gap-hit counts per station-route pair over the whole history."""
    (met,) = _tables(spark, base, "headway_metrics")
    return alerts.gap_hits_by_pair(met, z, factor)


def top_gap_pairs(
    spark: SparkSession, base: str, k: int = 10, z: float = GAP_Z, factor: float = GAP_FACTOR
) -> DataFrame:
    """The ``k`` station-route pairs with the most gap hits."""
    (met,) = _tables(spark, base, "headway_metrics")
    return alerts.top_gap_pairs(met, k, z, factor)


# --- ingest ---------------------------------------------------------------


def flatten_typed_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Already-typed snapshot envelopes flattened into subway departure rows."""
    (snaps,) = _tables(spark, base, "snapshots")
    return messages.flatten_snapshots(snaps)


def _added(spark: SparkSession, df: DataFrame, path: str, run: int) -> DataFrame:
    """Add ``df`` to the table at ``path`` as run ``run``, replacing what that run wrote before, and read it back."""
    sinks.write_batch(df, path, run)
    return spark.read.schema(df.schema).parquet(f"{path}/batch_id={int(run)}")


def flatten_snapshot_messages(
    spark: SparkSession, base: str, archive: str | None = None, out: str | None = None, run: int = 0
) -> DataFrame:
    """Snapshot messages parsed with the fixed schema and flattened into subway departures.

    With ``archive`` every message is also added to the raw archive there, and
    with ``out`` the departures to the departures table there. Repeating a
    ``run`` replaces its own rows in both and leaves those of other runs.
    """
    (msgs,) = _tables(spark, base, "feed_messages")
    if archive is not None:
        sinks.write_batch(messages.raw_archive(msgs), archive, run)
    departures = messages.flatten_messages(msgs)
    return departures if out is None else _added(spark, departures, out, run)


def archive_raw_messages(spark: SparkSession, base: str, out: str | None = None, run: int = 0) -> DataFrame:
    """Every snapshot message as text with its ingest time; added to the raw archive at ``out`` if given, once for each ``run``."""
    (msgs,) = _tables(spark, base, "feed_messages")
    archived = messages.raw_archive(msgs)
    return archived if out is None else _added(spark, archived, out, run)


def wrap_feed_documents(
    spark: SparkSession, base: str, topic: str | None = None, key: str | None = None, run: int = 0
) -> DataFrame:
    """Landed feed responses as snapshot envelopes, one per usable poll.

    With ``topic`` the envelopes are also published to that folder as records
    ``(key, value)`` under the configured ``key``, as they would be to a
    broker's topic. Repeating a ``run`` replaces its own records.
    """
    (polls,) = _tables(spark, base, "feed_polls")
    envelopes = messages.wrap_feed_documents(polls)
    if topic is not None:
        sinks.write_batch(messages.topic_records(envelopes, key), topic, run)
    return envelopes


# --- de-duplication and series variants -------------------------------------


def dedup_departures(spark: SparkSession, base: str) -> DataFrame:
    """One row per departure, keeping the earliest listing, with the number of listings."""
    (dep,) = _tables(spark, base, "departures")
    return dedup.dedup_departures(dep)


def upsert_departures(spark: SparkSession, base: str, batch_days: int = 1) -> DataFrame:
    """The de-duplicated departures table after merging all departures, latest listing winning.

    The rows are merged into an initially empty table; the merge is
    associative, so one merge of the whole table equals merging it batch by
    batch in processing order (see :func:`railwatch.operators.dedup.merge_departures`).
    """
    (dep,) = _tables(spark, base, "departures")
    return dedup.merge_departures(dedup.empty_merged(spark), dep)


def departure_headways_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Headway metrics over departures after collapsing repeated listings."""
    (dep,) = _tables(spark, base, "departures")
    return hw.departure_headways(dedup.dedup_departures(dep))


def direction_headways(spark: SparkSession, base: str) -> DataFrame:
    """Headway metrics with one series per route, station and direction."""
    (dep,) = _tables(spark, base, "departures")
    return hw.direction_headways(dep)


def stop_level_headways(spark: SparkSession, base: str) -> DataFrame:
    """Headway metrics with one series per route, station and platform."""
    (dep,) = _tables(spark, base, "departures")
    return hw.stop_level_headways(dep)


# --- departures inventory ---------------------------------------------------


def station_route_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every observed station-route pair with volume, platforms and time coverage."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.station_route_inventory(dep)


def service_span_by_pair_day(spark: SparkSession, base: str) -> DataFrame:
    """First and last departure and distinct departures per station, route and local day."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.service_span_by_pair_day(dep)


def snapshot_coverage_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Polls, rows and distinct departures per station and UTC hour."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.snapshot_coverage_hourly(dep)


def route_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Routes that appear under more than one display name."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.route_name_conflicts(dep)


def repoll_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of listings per departure."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.repoll_multiplicity(dep)


def snapshot_poll_gaps(spark: SparkSession, base: str, min_gap: int = 600) -> DataFrame:
    """Periods in which a station produced no snapshot for more than ``min_gap`` seconds."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.snapshot_poll_gaps(dep, min_gap)


def late_batches_by_station(spark: SparkSession, base: str, late_sec: int = 600) -> DataFrame:
    """Rows processed long after their poll, per station and day."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.late_batches_by_station(dep, late_sec)


def station_freshness(spark: SparkSession, base: str, as_of: int | None = None, thresh_min: int = 10) -> DataFrame:
    """Latest departure and lag for every station."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.station_freshness(dep, _now(as_of, lambda: departures_now(dep)), thresh_min)


def stale_pairs(spark: SparkSession, base: str, as_of: int | None = None, threshold: int = 15) -> DataFrame:
    """Station-route pairs whose newest departure is older than ``threshold`` minutes."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.stale_pairs(dep, _now(as_of, lambda: departures_now(dep)), threshold)


def partition_departures_by_date(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Departures with their UTC departure date; written partitioned by ``dep_date`` when ``out`` is given.

    Writing overwrites only the dates present in the input.
    """
    (dep,) = _tables(spark, base, "departures")
    dated = inventory.partition_by_departure_date(dep)
    if out is None:
        return dated
    sinks.overwrite_partitions(dated, out, ["dep_date"])
    return spark.read.parquet(out).select(*dated.columns)


def approx_distinct_departures_by_station_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct departures per station and UTC day, with exact row counts."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.approx_distinct_departures_by_station_day(dep)


# --- metrics analytics --------------------------------------------------------


def headway_summary_by_pair(spark: SparkSession, base: str, as_of: int | None = None, minutes: int = 180) -> DataFrame:
    """The headway summary for every station-route pair over a look-back window."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.headway_summary_by_pair(met, _now(as_of, lambda: metrics_now(met)), minutes)


def headway_summary_by_route_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily headway statistics per route and local day."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.headway_summary_by_route_day(met)


def hourly_headway_profile(spark: SparkSession, base: str) -> DataFrame:
    """Typical headway per station, route and local hour of day."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.hourly_headway_profile(met)


def anomaly_counts_by_pair_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily anomaly counts for every station-route pair."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.anomaly_counts_by_pair_day(met)


def anomaly_rate_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Share of flagged headways that are anomalies, per route."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.anomaly_rate_by_route(met)


def headway_p95_by_pair(spark: SparkSession, base: str) -> DataFrame:
    """Exact lower-rank median and 95th percentile of headways per pair."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.headway_p95_by_pair(met)


def approx_headway_quantiles_by_pair(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 95th percentile of headways per pair."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.approx_headway_quantiles_by_pair(met)


def longest_headways(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` longest recorded headways on each route."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.longest_headways(met, k)


def headway_histogram_by_route(spark: SparkSession, base: str, width: float = 2.0) -> DataFrame:
    """Histogram of headways per route in fixed-width minute buckets."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.headway_histogram_by_route(met, width)


def dedup_metric_replays(spark: SparkSession, base: str) -> DataFrame:
    """Distinct metrics rows with their number of copies."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.dedup_metric_replays(met)


def audit_stored_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Stored metrics rows whose z-score or flag disagrees with their inputs."""
    (met,) = _tables(spark, base, "headway_metrics")
    return analytics.audit_stored_metrics(met)


# --- feed and broker quality --------------------------------------------------


def quarantine_bad_messages(spark: SparkSession, base: str, out: str | None = None, run: int = 0) -> DataFrame:
    """Snapshot records that yield no departures, with the reason; added to the table at ``out`` if given, once for each ``run``."""
    (msgs,) = _tables(spark, base, "feed_messages")
    bad = quality.quarantine_bad_messages(msgs)
    return bad if out is None else _added(spark, bad, out, run)


def message_parse_quality(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of records received, unusable, empty and departures yielded."""
    (msgs,) = _tables(spark, base, "feed_messages")
    return quality.message_parse_quality(msgs)


def unknown_payload_fields(spark: SparkSession, base: str) -> DataFrame:
    """Payload fields that the fixed snapshot schema does not know, with frequency and size."""
    (msgs,) = _tables(spark, base, "feed_messages")
    return quality.unknown_payload_fields(msgs)


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot records delivered more than once by the broker."""
    (msgs,) = _tables(spark, base, "feed_messages")
    return quality.duplicate_deliveries(msgs)


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Offset ranges missing from each topic partition."""
    (msgs,) = _tables(spark, base, "feed_messages")
    return quality.offset_gaps(msgs)


def broker_lag_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly delay between a snapshot's own time and its arrival at the broker."""
    (msgs,) = _tables(spark, base, "feed_messages")
    return quality.broker_lag_by_hour(msgs)


def poll_failure_rate(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of feed polls per station that failed or returned an unusable document."""
    (polls,) = _tables(spark, base, "feed_polls")
    return quality.poll_failure_rate(polls)


# --- monitoring check requests --------------------------------------------------


def validate_check_requests(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Every check request with defaults applied and ranges checked; rejects appended to ``quarantine``."""
    (req,) = _tables(spark, base, "alert_checks")
    out = checks.validate_check_requests(req)
    if quarantine is not None:
        sinks.append(out.where(~F.col("valid")), quarantine)
    return out


def run_health_checks(spark: SparkSession, base: str) -> DataFrame:
    """Every health request answered against the departures visible at its time."""
    dep, req = _tables(spark, base, "departures", "alert_checks")
    return checks.run_health_checks(dep, req)


def run_summary_checks(spark: SparkSession, base: str) -> DataFrame:
    """Every headway-summary request answered over the metrics observed up to its time."""
    met, req = _tables(spark, base, "headway_metrics", "alert_checks")
    return checks.run_summary_checks(met, req)


def run_freshness_checks(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """Every freshness request answered; one outbox row per stale or empty result when ``outbox`` is given."""
    dep, req = _tables(spark, base, "departures", "alert_checks")
    res = checks.run_freshness_checks(dep, req)
    if outbox is not None:
        sinks.append_outbox(res.where(F.col("status").isin("stale", "empty")), outbox, "freshness", F.col("as_of"))
    return res.select("check_id", "status", "ok", "lag_min", "latest_dep_ts")


def run_gap_checks(
    spark: SparkSession, base: str, outbox: str | None = None, rejected: str | None = None
) -> DataFrame:
    """Every gap request answered over the tables at its time.

    With ``outbox`` each request with hits appends its digest; with
    ``rejected`` the rejected requests are appended there with their reason.
    """
    dep, met, req = _tables(spark, base, "departures", "headway_metrics", "alert_checks")
    res = checks.run_gap_checks(dep, met, req)
    if rejected is not None:
        bad = checks.validate_check_requests(req.where(F.col("kind") == "gap")).where(~F.col("valid"))
        sinks.append(bad, rejected)
    if outbox is not None:
        with_time = res.join(req.select("check_id", epoch_seconds("requested_at").alias("_as_of")), "check_id")
        sinks.append_outbox(with_time, outbox, "gap", F.col("_as_of"), text="digest")
    return res.select("check_id", "status", "ok", "alerts")


def alert_outbox(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """Every message that the freshness and gap requests would post, with its ready-to-send payload.

    With ``outbox`` the messages are appended there as well.
    """
    posts = checks.alert_posts(*_tables(spark, base, "departures", "headway_metrics", "alert_checks"))
    if outbox is not None:
        sinks.append(posts.select("as_of", "kind", "text", "payload"), outbox)
    return posts.select("check_id", "kind", "text", "payload")


def gap_digests(spark: SparkSession, base: str) -> DataFrame:
    """The message that the recurring gap check posts at each of its ticks with hits."""
    dep, met = _tables(spark, base, "departures", "headway_metrics")
    start, end = _tick_span(dep, None, None, 300)
    return checks.gap_digests_at_ticks(dep, met, start, end).select("tick_ts", "digest")


def _tick_span(dep: DataFrame, start: int | None, end: int | None, step: int) -> tuple[int, int]:
    if start is not None and end is not None:
        return int(start), int(end)
    lo, hi = dep.agg(F.min(epoch_seconds("ts")), F.max(epoch_seconds("ts"))).first()
    lo, hi = (lo or 0), (hi or 0)
    return (int(start) if start is not None else (lo // step) * step), (int(end) if end is not None else hi)


def freshness_check_backfill(
    spark: SparkSession,
    base: str,
    start: int | None = None,
    end: int | None = None,
    step: int = 180,
    threshold: int = 15,
) -> DataFrame:
    """The freshness check replayed at every tick of a period (default: the table's processing span)."""
    (dep,) = _tables(spark, base, "departures")
    start, end = _tick_span(dep, start, end, step)
    return checks.freshness_check_backfill(dep, checks.ticks(spark, start, end, step), threshold)


def gap_check_backfill(
    spark: SparkSession,
    base: str,
    start: int | None = None,
    end: int | None = None,
    step: int = 300,
    minutes: int = 120,
    z: float = GAP_Z,
    factor: float = GAP_FACTOR,
    top_n_pairs: int = 5,
) -> DataFrame:
    """The gap check replayed at every tick of a period, giving the alert count per tick."""
    dep, met = _tables(spark, base, "departures", "headway_metrics")
    start, end = _tick_span(dep, start, end, step)
    tick_times = checks.ticks(spark, start, end, step)
    return checks.gap_check_backfill(
        dep, met, tick_times, start, step, minutes=minutes, z=z, factor=factor, top_n_pairs=top_n_pairs
    )


# --- streaming ------------------------------------------------------------------
#
# Each job below runs its stream over what has been landed under ``base``
# (``trigger(availableNow=True)``) into ``work`` - by default a fresh folder
# under the session's shared checkpoint root - and returns the resulting table.

_ONCE = {"availableNow": True}


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work if work is not None else scratch_path(spark, name)


def departures_per_15min_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Rows and distinct departures per station, route and 15-minute window, kept by a stream."""
    use_utc(spark)
    work = _work(spark, "volume", work)
    stream = read_stream_table(spark, base, "departures")
    q = volume.start_volume_stream(stream, f"{work}/updates", f"{work}/checkpoint", _ONCE)
    stream_jobs.run_until_idle([q])
    return volume.current_volume(spark, f"{work}/updates")


def headway_metrics_microbatch(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Headway metrics computed afresh on each micro-batch of departures, as appended to the metrics table."""
    use_utc(spark)
    work = _work(spark, "metrics-batch", work)
    stream = read_stream_table(spark, base, "departures")
    q = stream_metrics.start_microbatch_metrics(stream, f"{work}/metrics", f"{work}/checkpoint", _ONCE)
    stream_jobs.run_until_idle([q])
    return spark.read.schema(stream_metrics.METRIC_SCHEMA).parquet(f"{work}/metrics").drop("batch_id")


def headway_metrics_continuous(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Headway metrics whose per-series state carries across micro-batches."""
    use_utc(spark)
    work = _work(spark, "metrics-continuous", work)
    stream = read_stream_table(spark, base, "departures")
    q = stream_metrics.start_continuous_metrics(stream, f"{work}/metrics", f"{work}/checkpoint", _ONCE)
    stream_jobs.run_until_idle([q])
    return spark.read.schema(stream_metrics.METRIC_SCHEMA).parquet(f"{work}/metrics")


def snapshot_stream_job(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The snapshot stream job over the landed topic records; returns the departures table it built."""
    use_utc(spark)
    work = _work(spark, "snapshot-job", work)
    stream = read_stream_table(spark, base, "feed_messages")
    queries = stream_jobs.start_snapshot_job(stream, f"{work}/tables", f"{work}/checkpoints", _ONCE)
    stream_jobs.run_until_idle(queries)
    return spark.read.schema(schemas.DEPARTURES).parquet(f"{work}/tables/departures")


def poll_to_topic_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Newly landed feed responses wrapped into envelopes and published; returns what was published."""
    use_utc(spark)
    work = _work(spark, "poll-publisher", work)
    stream = read_stream_table(spark, base, "feed_polls")
    q = stream_jobs.start_poll_publisher(stream, f"{work}/topic", f"{work}/checkpoint", trigger=_ONCE)
    stream_jobs.run_until_idle([q])
    return spark.read.parquet(f"{work}/topic").select("poll_id", "station_uri", "snapshot_ts", "value")


def recurring_freshness_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The 3-minute freshness check as a timer-driven stream; returns the results.

    Answers every tick of the departures table's time span, each over the tables at its time.
    """
    use_utc(spark)
    work = _work(spark, "freshness-timer", work)
    (dep,) = _tables(spark, base, "departures")
    start, end = _tick_span(dep, None, None, 180)
    q = stream_jobs.start_recurring_check(
        spark, stream_jobs.freshness_check_at(spark, base), "freshness", f"{work}/results", f"{work}/outbox",
        f"{work}/checkpoint", "3 minutes", start_ms=start * 1000, trigger=_ONCE, due=lambda: end,
    )
    stream_jobs.run_until_idle([q])
    return spark.read.parquet(f"{work}/results")


def recurring_gap_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The 5-minute gap check as a timer-driven stream; returns the results.

    Answers every tick of the departures table's time span, each over the tables at its time.
    """
    use_utc(spark)
    work = _work(spark, "gap-timer", work)
    (dep,) = _tables(spark, base, "departures")
    start, end = _tick_span(dep, None, None, 300)
    q = stream_jobs.start_recurring_check(
        spark, stream_jobs.gap_check_at(spark, base), "gap", f"{work}/results", f"{work}/outbox",
        f"{work}/checkpoint", "5 minutes", start_ms=start * 1000, text_column="digest", trigger=_ONCE, due=lambda: end,
    )
    stream_jobs.run_until_idle([q])
    return spark.read.parquet(f"{work}/results")


# --- baselines, forecasts and sketches ------------------------------------------


def approx_top_pairs(spark: SparkSession, base: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter station-route pairs by departure rows, from mergeable bounded summaries."""
    (dep,) = _tables(spark, base, "departures")
    return heavy_hitters.heavy_hitters(dep, ["station_uri", "route_uri"], phi, eps)


def sigma_clipped_headway_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Robust typical headway per pair by iterative three-sigma clipping."""
    (met,) = _tables(spark, base, "headway_metrics")
    return baselines.sigma_clipped_baseline(spark, met)


def _default_split(met: DataFrame, split: int | None) -> int:
    if split is not None:
        return int(split)
    newest = metrics_now(met)
    return 0 if newest is None else int(newest) - 7 * 86400


def historical_headway_baseline(
    spark: SparkSession, base: str, split: int | None = None, baseline_out: str | None = None
) -> DataFrame:
    """Hour-of-day baseline fitted before ``split`` (default: the last 7 days are scored), scoring later rows.

    With ``baseline_out`` the fitted baseline is stored there for later scoring.
    """
    (met,) = _tables(spark, base, "headway_metrics")
    baseline, scored = baselines.historical_baseline(met, _default_split(met, split))
    if baseline_out is not None:
        baseline.write.mode("overwrite").parquet(baseline_out)
    return scored


def headway_forecast(
    spark: SparkSession, base: str, cutoff: int | None = None, horizon_hours: int = 24
) -> DataFrame:
    """Expected headway per pair for the hours after ``cutoff`` (default: the newest observed snapshot)."""
    (met,) = _tables(spark, base, "headway_metrics")
    cut = int(cutoff) if cutoff is not None else int(metrics_now(met) or 0)
    return baselines.headway_forecast(spark, met, cut, horizon_hours)


def bunching_by_direction_day(spark: SparkSession, base: str, bunched_minutes: float = 2.0) -> DataFrame:
    """Departures following the previous one within ``bunched_minutes``, per direction and local day."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.bunching_by_direction_day(dep, bunched_minutes)


def headway_regularity_by_direction_day(spark: SparkSession, base: str) -> DataFrame:
    """Headway regularity and expected passenger wait per direction of a route at a station and local day."""
    (dep,) = _tables(spark, base, "departures")
    return inventory.headway_regularity_by_direction_day(dep)
