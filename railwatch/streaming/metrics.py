"""Headway metrics on a stream of departures.

Two modes:

* **Per micro-batch** - each batch's departures get fresh windows, as the
  stored metrics table was produced: results depend on batch boundaries.
  ``lag`` is not allowed on a streaming DataFrame, so the windows run inside
  ``foreachBatch`` on the batch as a static DataFrame.  Each batch is written
  to its own ``batch_id`` partition, so a replayed batch replaces itself.
* **Continuous** - ``applyInPandasWithState`` keyed by series (route,
  station) carries each series' last departure, the identities listed at that
  departure time and the last ``frame`` headways across batches, so results
  do not depend on batch boundaries.  A row is dropped when its ``dep_ts`` is
  null, older than the series' newest kept departure, or a repeat of a kept
  departure.  The state per series is bounded (one departure time, its
  listings and ``frame`` numbers), and checkpointed with the query.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from railwatch.operators.dedup import dedup_departures
from railwatch.operators.headways import (
    ANOMALY_Z,
    FRAME_ROWS,
    METRIC_OUTPUT,
    ORDER_COLUMNS,
    SERIES_KEYS,
    rolling_headways,
)
from railwatch.sources.sinks import write_batch

METRIC_SCHEMA = (
    "station_uri string, route_uri string, dep_ts bigint, headway_mins double, roll_mean double, "
    "roll_std double, z double, anomaly boolean, snapshot_ts bigint, snapshot_dt timestamp_ntz"
)
STATE_SCHEMA = "last_dep_ts bigint, listed string, recent string"
ARRIVAL_ORDER = ["ts", "snapshot_ts", "station_uri", "route_uri", "dep_ts", "stop_uri", "shape", "snapshot_dt"]


def batch_metrics(
    batch: DataFrame, frame: int = FRAME_ROWS, threshold: float = ANOMALY_Z, dedup: bool = False
) -> DataFrame:
    """Metrics of one micro-batch alone, in the stored layout.

    With ``dedup`` the batch's repeated listings of one departure are first
    collapsed to the earliest, so re-polls within the batch give no zero gaps.
    The first batch can be the whole history, so series are split over tasks.
    """
    if dedup:
        batch = dedup_departures(batch)
    cols = ["station_uri", "route_uri", "dep_ts", "snapshot_ts", "snapshot_dt", "stop_uri", "shape"]
    order = ORDER_COLUMNS + ("snapshot_dt",)
    out = rolling_headways(batch.select(*cols), SERIES_KEYS, order, frame, threshold)
    return out.select(*METRIC_OUTPUT)


def start_microbatch_metrics(
    departures_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, dedup: bool = False
):
    """Start the per-micro-batch metrics stream, appending each batch's metrics under ``out``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_metrics(batch, dedup=dedup), out, batch_id)

    writer = departures_stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _minutes(later: int, earlier: int) -> float:
    q = (Decimal(int(later) - int(earlier)) / Decimal(60)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


def _mean_std(values: list[float]) -> tuple[float | None, float | None]:
    if not values:
        return None, None
    n = len(values)
    mean = sum(values) / n
    if n < 2:
        return mean, None
    var = sum((v - mean) ** 2 for v in values) / (n - 1)
    return mean, math.sqrt(var)


def _kept_rows(pdf: pd.DataFrame, last: int | None, listed: set) -> pd.DataFrame:
    """Rows of one series (in arrival order) that the continuous rule keeps.

    A row is kept when its ``dep_ts`` is at least the greatest ``dep_ts`` seen
    before it (rows that were dropped are older still, so they never raise
    that maximum), unless an earlier kept row at the same ``dep_ts`` has the
    same platform and direction.
    """
    rows = pdf[pdf["dep_ts"].notna()].copy()
    if rows.empty:
        return rows
    rows["dep_ts"] = rows["dep_ts"].astype("int64")
    deps = rows["dep_ts"].to_numpy()
    before = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min if last is None else last], deps]))[:-1]
    rows = rows[deps >= before]
    rows["_ident"] = [json.dumps([a, b]) for a, b in zip(rows["stop_uri"], rows["shape"])]
    rows = rows.drop_duplicates(["dep_ts", "_ident"], keep="first")
    if last is not None and listed:
        rows = rows[~((rows["dep_ts"] == last) & rows["_ident"].isin(listed))]
    return rows


def continuous_step(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, frame: int = FRAME_ROWS, threshold: float = ANOMALY_Z
) -> Iterator[pd.DataFrame]:
    """Advance one series by the rows of one micro-batch, emitting metrics for kept rows."""
    if state.exists:
        last, listed_json, recent_json = state.get
        listed = set(json.loads(listed_json))
        recent = json.loads(recent_json)
    else:
        last, listed, recent = None, set(), []
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(ARRIVAL_ORDER, na_position="first", kind="stable")
    kept = _kept_rows(pdf, last, listed)
    cols = ["station_uri", "route_uri", "dep_ts", "headway_mins", "roll_mean", "roll_std", "z", "anomaly",
            "snapshot_ts", "snapshot_dt"]
    if kept.empty:
        state.update((last, json.dumps(sorted(listed)), json.dumps(recent)))
        yield pd.DataFrame([], columns=cols)
        return
    deps = kept["dep_ts"].to_numpy()
    prev = np.concatenate([[deps[0] if last is None else last], deps[:-1]])
    headways = [_minutes(d, p) for d, p in zip(deps, prev)]
    if last is None:
        headways[0] = None
    # Rolling statistics over the carried headways followed by the new ones.
    series = pd.Series([np.nan if v is None else v for v in recent + headways], dtype="float64")
    n_old = len(recent)
    prior = series.shift(1)
    means = prior.rolling(frame, min_periods=1).mean().to_numpy()[n_old:]
    stds = prior.rolling(frame, min_periods=2).std(ddof=1).to_numpy()[n_old:]
    out = kept[["station_uri", "route_uri", "dep_ts", "snapshot_ts", "snapshot_dt"]].copy()
    out["headway_mins"] = np.array([np.nan if v is None else v for v in headways], dtype="float64")
    out["roll_mean"] = means
    out["roll_std"] = stds
    with np.errstate(divide="ignore", invalid="ignore"):
        z = (out["headway_mins"] - out["roll_mean"]) / out["roll_std"]
    z[(out["roll_std"] == 0) | out["roll_std"].isna()] = np.nan
    out["z"] = z
    out["anomaly"] = [None if pd.isna(v) else bool(abs(v) > threshold) for v in z]
    out["snapshot_ts"] = out["snapshot_ts"].astype("Int64")
    top = int(deps[-1])
    new_listed = set(kept.loc[kept["dep_ts"] == top, "_ident"])
    if last is not None and top == last:
        new_listed |= listed
    recent = [None if pd.isna(v) else float(v) for v in series.to_numpy()][-frame:]
    state.update((top, json.dumps(sorted(new_listed)), json.dumps(recent)))
    yield out[cols]


def continuous_headways(departures_stream: DataFrame) -> DataFrame:
    """Streaming headway metrics that carry each series' state across micro-batches (append mode)."""
    cols = ["station_uri", "route_uri", "dep_ts", "snapshot_ts", "snapshot_dt", "stop_uri", "shape", "ts"]
    return departures_stream.select(*cols).groupBy(*SERIES_KEYS).applyInPandasWithState(
        continuous_step, METRIC_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_continuous_metrics(departures_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the continuous metrics stream into a Parquet file sink at ``out`` (exactly once)."""
    writer = (
        continuous_headways(departures_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
