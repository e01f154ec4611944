"""Archives hold every page exactly and read back as captures."""

from __future__ import annotations

import gzip
import io
import uuid
from hashlib import sha1

from railwatch.llm import warc

SCHEMA = "page_id long, url string, html string"
LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60


def pages(spark):
    rows = [
        (1, "http://a.org/x y", LONG),
        (2, None, LONG),
        (3, "http://b.org/", "short"),
        (4, "http://b.org/4", "short"),
        (5, "http://c.org/", None),
        (6, "http://d.org/\n", LONG + "other"),
        (6, "http://d.org/\n", LONG + "other"),
        (None, "http://e.org/", LONG),
    ]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_round_trip_and_revisits(spark, tmp_path):
    rows, table = pages(spark)
    table.write.parquet(str(tmp_path / "pages.parquet"))
    found = {r["page_id"]: r for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert warc.archived_pages(spark, str(tmp_path)).count() == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), sha1(payload).hexdigest())
        revisit = html == LONG and page_id != 2
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if revisit else ("response", None))


def test_captures_are_nested_and_payloads_exact(spark, tmp_path):
    rows, table = pages(spark)
    path = str(tmp_path / uuid.uuid4().hex)
    warc.write_captures(table.selectExpr("*", "'x' as digest", "1 as bytes"), path)
    captures = warc.assemble(warc.read_records(spark, path)).collect()
    assert len(captures) == len(rows)
    assert all(c["request"] and c["response"] and len(c["metadata"]) == 1 for c in captures)
    payloads = sorted(bytes(c["response"]["payload"]) for c in captures if c["response"]["record_type"] == "response")
    assert payloads == sorted((h or "").encode() for i, _, h in rows if not (h == LONG and i != 2))


def test_reads_archives_with_a_member_per_record(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: 4\r\n\r\nab\r\n\r\n\r\n"
    data = b"".join(gzip.compress(record % i) for i in range(3))
    (tmp_path / "a.warc.gz").write_bytes(data)
    (tmp_path / "b.warc").write_bytes(record % 9)
    found = warc.read_records(spark, str(tmp_path)).collect()
    assert sorted(r["record_id"] for r in found) == ["<urn:0>", "<urn:1>", "<urn:2>", "<urn:9>"]
    assert all(bytes(r["payload"]) == b"ab\r\n" for r in found)
    assert len(list(warc.parse_records(io.BytesIO(record % 1 + record % 2)))) == 2


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0
