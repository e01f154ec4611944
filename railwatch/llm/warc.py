"""Write page captures as WARC archives and assemble them again.

A capture is three records: the request, the response (or a revisit, where an
equal payload is kept elsewhere) and metadata; the request and the metadata
name the response in WARC-Concurrent-To. Spark's text writer makes the
archives, with the blank lines that end a record as line separator, so files
are committed and retried like any Spark output.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.storage import read, scratch_folder

#: Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 30_000
_BATCH_BYTES = 8 << 20
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _uuid(*parts: Column) -> Column:
    """A record identifier made of a digest of ``parts``."""
    digest = F.md5(F.concat_ws("|", *(F.coalesce(p.cast("string"), F.lit("")) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, content_type: str, **headers: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "Content-Type": F.lit(content_type),
        "Content-Length": F.octet_length(block).cast("string"),
    } | {name.replace("_", "-"): value for name, value in headers.items()}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_END), block)


def write_captures(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped archives in the new folder ``path``.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at
    least REVISIT_BYTES the row with the largest page_id holds the response and
    the others revisit it (rows that repeat that page_id hold it too); null ids
    come last.
    """
    rows = pages.select(
        F.monotonically_increasing_id().alias("_row"), "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    owners = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("_owner"), F.count("*").alias("_n"))
    owners = owners.where("_n > 1").drop("_n")
    known = rows.join(owners, "digest", "left")
    response = F.col("_owner").isNull() | F.col("page_id").eqNullSafe(F.col("_owner"))

    # A line break or space inside an address would end its header.
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    ids = {kind: _uuid(F.col("page_id"), F.col("_row"), F.lit(kind)) for kind in ("request", "response", "metadata")}
    host = F.regexp_extract(address, r"://([^/?#]*)", 1)
    asked = F.concat(F.lit("GET "), F.coalesce(address, F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit(_END))
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit(_END),
        F.when(response, F.col("html")).otherwise(""),
    )
    about = F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    records = F.array(
        _record("request", ids["request"], asked, "application/http;msgtype=request", WARC_Target_URI=address, WARC_Concurrent_To=ids["response"]),
        _record(
            F.when(response, "response").otherwise("revisit"),
            ids["response"],
            answer,
            "application/http;msgtype=response",
            WARC_Target_URI=address,
            WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
            WARC_Profile=F.when(~response, F.lit(_PROFILE)),
        ),
        _record("metadata", ids["metadata"], about, "application/warc-fields", WARC_Target_URI=address, WARC_Concurrent_To=ids["response"]),
    )
    known.select(F.explode(records).alias("value")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an uncompressed archive."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields.get("content-length", 0)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the archives in ``path``, gzipped or not.

    ``payload`` is the block without HTTP headers; ``payload_digest`` is as the
    record states it. An archive is read whole by one task.
    """
    names = ["record_id", "record_type", "target_uri", "concurrent_to", "payload_digest"]
    headers = ["warc-record-id", "warc-type", "warc-target-uri", "warc-concurrent-to", "warc-payload-digest"]
    schema = pa.schema([*((n, pa.string()) for n in names), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content.as_buffer())
                file = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, held = [], 0
                for fields, block in parse_records(io.BufferedReader(file)):
                    http = fields.get("content-type", "").startswith("application/http")
                    rows.append([*(fields.get(h) for h in headers), block.partition(b"\r\n\r\n")[2] if http else block])
                    held += len(block)
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} string" for n in names) + ", payload binary")


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture of ``records`` (record_id, record_type, concurrent_to and any others).

    Records belong together where they name the same record as concurrent, or
    are that record. Returns ``capture`` (its identifier), ``request`` and
    ``response`` (null where missing; a revisit counts as response) and
    ``metadata`` (an array).
    """
    whole = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    kind = F.col("record_type")
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        F.first(F.when(kind == "request", whole), True).alias("request"),
        F.first(F.when(kind.isin("response", "revisit", "resource"), whole), True).alias("response"),
        F.collect_list(F.when(kind == "metadata", whole)).alias("metadata"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder``, read the archives back and describe every capture's payload.

    A revisit has its response's payload; ``refers_to`` is that response's page_id.
    """
    path = scratch_folder(spark, "warc")
    write_captures(read(spark, folder, "pages"), path)
    # Payloads stay out of the shuffle: what is asked of them is taken first.
    note = F.when(F.col("record_type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"page_id: (-?\d+)", 1))
    records = read_records(spark, path).withColumns({"bytes": F.octet_length("payload"), "note": note})
    is_response = F.col("record_type") == "response"
    digest = F.when(is_response, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", ""))
    captures = assemble(records.withColumn("payload_digest", digest).drop("payload", "target_uri"))
    pages = captures.select(
        F.when(F.col("metadata")[0]["note"] != "", F.col("metadata")[0]["note"]).cast("long").alias("page_id"),
        F.col("response.bytes").cast("long").alias("bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
    )
    responses = pages.where((F.col("record_type") == "response") & (F.col("bytes") >= REVISIT_BYTES))
    owners = responses.groupBy("payload_digest").agg(F.max("page_id").alias("_owner"), F.max("bytes").alias("_bytes"))
    revisit = F.col("record_type") == "revisit"
    return pages.join(owners, "payload_digest", "left").select(
        "page_id",
        F.when(revisit, F.col("_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(revisit, F.col("_owner")).alias("refers_to"),
    )
