"""Feed-quality jobs against plain-Python versions over the same small tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from railwatch import jobs
from railwatch.plans import quality
from tests import brute
from tests.conftest import data_root
from tests.oracle import assert_matches

FOLDERS = ["sf0.01", "odd"]


def _records(base):
    seen = {}
    for r in brute.load(base, "feed_messages"):
        seen.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), r)
    return seen


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    want = {}
    for key, r in _records(base).items():
        text = brute.text_of(r["value"])
        obj = brute.as_object(text)
        if brute.departures_of(obj) > 0:
            continue
        reason = "null" if r["value"] is None else ("not_json" if obj is None else "no_departures")
        want[key] = (reason, text)
    got = {
        (r.topic, r.kafka_partition, r.kafka_offset): (r.reason, r.raw_json)
        for r in jobs.quarantine_bad_messages(spark, base).collect()
    }
    assert got == want
    assert any(v[0] == "not_json" for v in want.values()) or folder == "sf0.01"


@pytest.mark.parametrize("folder", FOLDERS)
def test_departure_count_equals_flattened_rows(spark, folder):
    base = os.path.join(data_root(), folder)
    per_hour = jobs.message_parse_quality(spark, base).agg({"departures": "sum", "rows": "sum"}).first()
    flattened = jobs.flatten_snapshot_messages(spark, base).count()
    assert per_hour["sum(departures)"] == flattened
    assert per_hour["sum(rows)"] == len(brute.load(base, "feed_messages"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_parse_quality_matches_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = brute.load(base, "feed_messages")
    acc = defaultdict(lambda: {"rows": 0, "records": set(), "unusable": set(), "empty": set(), "departures": 0})
    for r in rows:
        ts = r["broker_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        hour = ts.replace(minute=0, second=0, microsecond=0)
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        obj = brute.as_object(brute.text_of(r["value"]))
        a = acc[hour]
        a["rows"] += 1
        a["records"].add(key)
        n = brute.departures_of(obj)
        if r["value"] is None or obj is None:
            a["unusable"].add(key)
        elif n == 0:
            a["empty"].add(key)
        a["departures"] += n
    want = {h: (a["rows"], len(a["records"]), len(a["unusable"]), len(a["empty"]), a["departures"]) for h, a in acc.items()}
    got = {
        r.hour_start: (r.rows, r.records, r.unusable, r.empty, r.departures)
        for r in jobs.message_parse_quality(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_unknown_payload_fields_matches_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    recs, size = Counter(), {}
    for r in _records(base).values():
        obj = brute.as_object(brute.text_of(r["value"]))
        if obj is None or not isinstance(obj.get("payload"), dict):
            continue
        for k, v in obj["payload"].items():
            if k in ("uri", "time", "stops"):
                continue
            recs[k] += 1
            size[k] = max(size.get(k, 0), len(json.dumps(v, separators=(",", ":"), ensure_ascii=False)))
    got = {r.field: (r.records, r.max_chars) for r in jobs.unknown_payload_fields(spark, base).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(recs)
    for k, (_, chars) in got.items():
        assert abs(chars - size[k]) <= max(2, size[k] // 100), (k, chars, size[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_broker_lag_matches_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    acc = defaultdict(list)
    for r in _records(base).values():
        obj = brute.as_object(brute.text_of(r["value"]))
        if obj is None:
            continue
        st = obj.get("snapshot_ts")
        if not isinstance(st, int) or isinstance(st, bool):
            continue
        ts = r["broker_ts"].astimezone(dt.timezone.utc)
        hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        acc[hour].append(int(ts.timestamp() // 1) - st)
    want = {h: (len(v), sum(v) / len(v), max(v), sum(1 for x in v if x > 300)) for h, v in acc.items()}
    got = {r.hour_start: (r.records, r.avg_lag_sec, r.max_lag_sec, r.late_records) for r in jobs.broker_lag_by_hour(spark, base).collect()}
    assert got.keys() == want.keys()
    for h in want:
        assert got[h][0] == want[h][0] and got[h][2:] == want[h][2:]
        assert abs(got[h][1] - want[h][1]) < 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("duplicate_deliveries", jobs.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
        ("offset_gaps", jobs.offset_gaps, quality.OFFSET_GAPS_SQL),
        ("poll_failure_rate", jobs.poll_failure_rate, quality.POLL_FAILURE_RATE_SQL),
    ],
)
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = os.path.join(data_root(), folder)
    assert_matches(job(spark, base), sql, base)


def _as_text(v):
    """A JSON value read into a text field: strings as they are, other values as their JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _as_long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _flatten(obj):
    if not isinstance(obj, dict):
        return []
    payload = obj.get("payload") if isinstance(obj.get("payload"), dict) else None
    out = []
    if payload is None or not isinstance(payload.get("stops"), list):
        return out
    for stop in payload["stops"]:
        if not isinstance(stop, dict) or not isinstance(stop.get("routes"), list):
            continue
        for route in stop["routes"]:
            if not isinstance(route, dict):
                continue
            uri = _as_text(route.get("uri"))
            if uri is None or not uri.endswith("_subway") or not isinstance(route.get("stop_times"), list):
                continue
            for stime in route["stop_times"]:
                stime = stime if isinstance(stime, dict) else {}
                out.append((_as_text(payload.get("uri")), _as_long(payload.get("time")), _as_long(obj.get("snapshot_ts")),
                            _as_text(obj.get("station_uri")), _as_text(stop.get("uri")), uri,
                            _as_text(route.get("name")), _as_long(stime.get("departure_timestamp")),
                            _as_text(stime.get("shape"))))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_messages_matches_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    want = []
    for r in brute.load(base, "feed_messages"):
        want += _flatten(brute.as_object(brute.text_of(r["value"])))
    cols = ["uri", "time", "snapshot_ts", "station_uri", "stop_uri", "route_uri", "route_name", "dep_ts", "shape"]
    got = [tuple(r) for r in jobs.flatten_snapshot_messages(spark, base).select(*cols).collect()]
    key = lambda t: tuple((v is not None, str(v)) for v in t)
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_wrap_feed_documents_matches_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    want = {}
    for r in brute.load(base, "feed_polls"):
        doc = brute.as_object(r["body"]) if r["http_status"] == 200 else None
        if doc is None:
            continue
        fetched = int(r["fetched_at"].timestamp() // 1)
        snap = doc["time"] if "time" in doc else fetched
        want[r["poll_id"]] = {"snapshot_ts": snap, "station_uri": r["station_uri"], "payload": doc}
    got = {r.poll_id: (r.snapshot_ts, json.loads(r.value)) for r in jobs.wrap_feed_documents(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, (snap, env) in got.items():
        assert env == want[k]
        w = want[k]["snapshot_ts"]
        assert snap == (w if isinstance(w, int) and not isinstance(w, bool) else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_tolerance(spark, folder):
    base = os.path.join(data_root(), folder)
    groups = defaultdict(list)
    for r in brute.load(base, "headway_metrics"):
        if r["headway_mins"] is not None:
            groups[(r["station_uri"], r["route_uri"])].append(r["headway_mins"])
    got = {(r.station_uri, r.route_uri): r for r in jobs.approx_headway_quantiles_by_pair(spark, base).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        tol = -(-n // 100)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95)):
            target = (int(q * 100) * (n - 1)) // 100
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            assert ranks[0] - tol <= target <= ranks[-1] + tol, (key, q, v, target, ranks[0], ranks[-1])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    exact = defaultdict(set)
    rows = Counter()
    for r in brute.load(base, "departures"):
        if r["dep_ts"] is None:
            continue
        day = dt.datetime.fromtimestamp(r["dep_ts"], tz=dt.timezone.utc).date()
        exact[(r["station_uri"], day)].add((r["stop_uri"], r["route_uri"], r["shape"], r["dep_ts"]))
        rows[(r["station_uri"], day)] += 1
    got = {(r.station_uri, r.day): r for r in jobs.approx_distinct_departures_by_station_day(spark, base).collect()}
    assert got.keys() == exact.keys()
    for key, ids in exact.items():
        assert got[key].rows == rows[key]
        assert abs(got[key].departures_est - len(ids)) <= 0.05 * len(ids)
