"""Plain-Python versions of the message queries, for checking the Spark jobs on small tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def as_object(text):
    """The parsed JSON object, or None when the text is not exactly one JSON object."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def departures_of(doc) -> int:
    """Departure rows a parsed envelope yields under the fixed schema."""
    if not isinstance(doc, dict):
        return 0
    payload = doc.get("payload")
    if not isinstance(payload, dict):
        return 0
    stops = payload.get("stops")
    if not isinstance(stops, list):
        return 0
    n = 0
    for stop in stops:
        if not isinstance(stop, dict) or not isinstance(stop.get("routes"), list):
            continue
        for route in stop["routes"]:
            if not isinstance(route, dict):
                continue
            uri = route.get("uri")
            if not isinstance(uri, str) or not uri.endswith("_subway"):
                continue
            times = route.get("stop_times")
            if isinstance(times, list):
                n += len(times)
    return n


def text_of(value) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")
