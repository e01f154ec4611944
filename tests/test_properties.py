"""Properties of the headway operator on generated series (the rows are made up by Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railwatch.operators.headways import ORDER_COLUMNS, SERIES_KEYS, rolling_headways, rolling_headways_single_window
from railwatch.schemas import DEPARTURES

T0 = 1704110400

row = st.tuples(
    st.sampled_from(["a", "b", None]),                      # station
    st.sampled_from(["r1_subway", "r2_subway"]),            # route
    st.one_of(st.none(), st.integers(0, 4 * 3600)),         # dep_ts offset, sometimes missing
    st.integers(0, 3),                                      # snapshot offset
    st.sampled_from(["p1", "p2", None]),                    # stop
    st.sampled_from(["north", "south"]),                    # shape
)


def _frame(spark, rows, shift=0):
    data = [
        (None, None, None if d is None else T0 + d - 60 * s + shift, None, st_, stop, rt, "R",
         None if d is None else T0 + d + shift, shape, None)
        for st_, rt, d, s, stop, shape in rows
    ]
    return spark.createDataFrame(data, DEPARTURES).select(
        "station_uri", "route_uri", "dep_ts", "snapshot_ts", "stop_uri", "shape"
    )


def _norm(rows, shift=0):
    out = []
    for r in rows:
        out.append((r.station_uri, r.route_uri, None if r.dep_ts is None else r.dep_ts - shift,
                    r.headway_mins, None if r.roll_mean is None else round(r.roll_mean, 6),
                    None if r.roll_std is None else round(r.roll_std, 6), None if r.z is None else round(r.z, 6),
                    r.anomaly))
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_chunked_window_equals_whole_series_window(spark, rows):
    df = _frame(spark, rows)
    whole = rolling_headways_single_window(df, SERIES_KEYS, ORDER_COLUMNS).collect()
    for chunk in (600, 3600):
        chunked = rolling_headways(df, SERIES_KEYS, ORDER_COLUMNS, chunk_seconds=chunk).collect()
        assert _norm(chunked) == _norm(whole)
    assert len(whole) == len(rows)
    assert all(r.headway_mins is None or r.headway_mins >= 0 for r in whole)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), shift=st.integers(-86400 * 3, 86400 * 3))
def test_order_and_time_shift_do_not_matter(spark, rows, shift):
    base = _norm(rolling_headways(_frame(spark, rows), chunk_seconds=900).collect())
    shuffled = _frame(spark, list(reversed(rows)), shift).orderBy(F.rand(7))
    moved = _norm(rolling_headways(shuffled, chunk_seconds=900).collect(), shift)
    assert moved == base


def test_window_result_does_not_depend_on_shuffle_settings(spark):
    import os

    from railwatch.operators.headways import departure_headways
    from railwatch.sources.tables import read_table
    from tests.conftest import data_root

    dep = read_table(spark, os.path.join(data_root(), "odd"), "departures")
    base = _norm(departure_headways(dep).collect())
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        for aqe, parts in (("false", "3"), ("false", "17"), ("true", "64")):
            spark.conf.set("spark.sql.adaptive.enabled", aqe)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert _norm(departure_headways(dep).collect()) == base
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
