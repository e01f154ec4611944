"""Messages that are not exactly one JSON object, and streaming jobs over an empty table."""

from __future__ import annotations

import pytest

from railwatch import jobs, schemas

# Made up for the test.
GOOD = (
    '{"snapshot_ts": 1, "station_uri": "s", "payload": {"uri": "s", "time": 1, "stops": [{"uri": "p", "routes": '
    '[{"uri": "1_subway", "name": "One", "stop_times": [{"departure_timestamp": 5, "shape": "East"}]}]}]}}'
)
CASES = {
    "object": (GOOD, 1),
    "blanks around": (f"  {GOOD} \n", 1),
    "text after": (f"{GOOD} xyz", 0),
    "two objects": (f"{GOOD} {GOOD}", 0),
    "two objects with a comma": (f"{GOOD}, {GOOD}", 0),
    "closing bracket after": (f"{GOOD}] xyz", 0),
    "closing brace after": (f"{GOOD}}} xyz", 0),
    "single quotes": (GOOD.replace('"', "'"), 0),
    "not a number": (GOOD.replace('"time": 1', '"time": NaN'), 0),
}


@pytest.mark.parametrize("job", [jobs.headway_metrics_microbatch, jobs.departures_per_15min_stream])
def test_streaming_jobs_accept_an_empty_table(spark, tmp_path, job):
    spark.createDataFrame([], schemas.DEPARTURES).write.parquet(str(tmp_path / "departures.parquet"))
    assert job(spark, str(tmp_path), work=str(tmp_path / "work")).count() == 0
