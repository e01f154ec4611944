"""Check requests and backfills against reference SQL that answers each request directly."""

from __future__ import annotations

import os

import pytest

from railwatch import jobs
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def built_requests(tmp_path_factory, spark):
    """A table folder with the sf0.01 departures and metrics and requests built inside their span.

    The requests are made up for the test: kinds, lists with empty items,
    leading blanks and unknown names, and out-of-range parameters.
    """
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    src = os.path.join(data_root(), "sf0.01")
    folder = tmp_path_factory.mktemp("requests")
    for name in ("departures", "headway_metrics"):
        os.symlink(os.path.join(src, f"{name}.parquet"), folder / f"{name}.parquet")
    snaps = pq.read_table(os.path.join(src, "headway_metrics.parquet"), columns=["snapshot_ts", "station_uri", "route_uri"])
    rows = snaps.drop_null().to_pylist()
    rows.sort(key=lambda r: r["snapshot_ts"])
    picks = [rows[int(i * (len(rows) - 1) / 29)] for i in range(30)]
    out = []
    for i, r in enumerate(picks):
        at = dt.datetime.fromtimestamp(r["snapshot_ts"] + 37 + i, tz=dt.timezone.utc)
        base = {"check_id": 9000 + i, "requested_at": at, "source": "http", "station": None, "route": None,
                "minutes": None, "z": None, "factor": None, "top_n_pairs": None, "thresh_min": None}
        kind = ("gap", "summary", "health", "freshness")[i % 4]
        base["kind"] = kind
        if kind == "gap":
            variants = [
                {},
                {"station": r["station_uri"]},
                {"route": "," + r["route_uri"] + ",, " + r["route_uri"]},
                {"minutes": 1440, "z": 2.0, "factor": 1.2, "top_n_pairs": 1},
                {"minutes": 2000},
                {"station": "", "route": "", "top_n_pairs": 20},
                {"z": 1.5},
                {"minutes": 600, "factor": 1.2},
            ]
            base.update(variants[(i // 4) % len(variants)])
        elif kind == "summary":
            base.update([{}, {"station": r["station_uri"], "route": r["route_uri"]}, {"minutes": 1440},
                         {"station": "", "minutes": 60}][(i // 4) % 4])
        else:
            base["thresh_min"] = [None, 0, 300, 15, 5][(i // 4) % 5]
        out.append(base)
    out.append({**out[0], "check_id": 8999, "kind": "report"})
    # Extreme but allowed summary windows: ten million minutes, and a window starting after the request.
    out.append({**out[1], "check_id": 8998, "kind": "summary", "minutes": 10_000_000, "station": None, "route": None})
    out.append({**out[1], "check_id": 8997, "kind": "summary", "minutes": -30, "station": None, "route": None})
    schema = pa.schema([
        ("check_id", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC")), ("source", pa.string()),
        ("kind", pa.string()), ("station", pa.string()), ("route", pa.string()), ("minutes", pa.int32()),
        ("z", pa.float64()), ("factor", pa.float64()), ("top_n_pairs", pa.int32()), ("thresh_min", pa.int32()),
    ])
    pq.write_table(pa.Table.from_pylist(out, schema=schema), folder / "alert_checks.parquet")
    return str(folder)


def test_built_requests_are_not_trivial(spark, built_requests):
    gaps = jobs.run_gap_checks(spark, built_requests).where("alerts > 0").count()
    summaries = jobs.run_summary_checks(spark, built_requests).where("count > 0").count()
    assert gaps > 0 and summaries > 0
