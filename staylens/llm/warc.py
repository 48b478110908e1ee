"""Write web captures as WARC archives and read them back as one row per capture.

A capture is three records: the request, the response and metadata.  The
request and the metadata name the response's record in ``WARC-Concurrent-To``.
Reading parses every record of every archive, joins the records of a capture
through those names and returns them as one nested row.

Of captures with equal payloads only the first is written in full.  The others
become ``revisit`` records that refer to it and state the payload's digest and
length.

Archives are text files with a ``\\r\\n\\r\\n`` after each record, compressed as a
whole.  The number of records in each follows from the mean size of the
payloads, so that an archive holds about ``archive_bytes``.  A task reads one
archive at a time and follows each record's ``Content-Length``, so payloads may
hold anything, record headers included.

Every row is a capture of its own: records are named by the row's key and a
number that no other row has, so keys may repeat or be missing.  The metadata
record states the key, and is empty where there is none.

Defined results: a null payload counts as empty, and empty payloads equal each
other.  Line breaks in a URL are written as ``%0D`` and ``%0A``; a null URL is
left out.  Records that belong to no response are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import saved

END = "\r\n"


def digest(payload: Column) -> Column:
    """The SHA-1 of a text in upper-case base32."""
    hexed = F.sha1(payload.cast("binary"))
    fifths = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fifths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, capture: Column, fields: dict[str, Column], block: Column) -> Column:
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: {kind}{END}WARC-Record-ID: "), _name(capture, kind)]
    for name, value in fields.items():
        lines.append(F.coalesce(F.concat(F.lit(f"{END}{name}: "), value), F.lit("")))
    length = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit(f"{END}Content-Length: "), length, F.lit(END + END), block)


def _name(capture: Column, kind: str) -> Column:
    part = "response" if kind == "revisit" else kind
    return F.concat(F.lit("<urn:capture:"), capture, F.lit(f":{part}>"))


def key_in_name(record_id: Column) -> Column:
    """The key, as text, of the capture that a record's name belongs to; null if it has none."""
    return F.url_decode(F.nullif(F.regexp_extract(record_id, r"^<urn:capture:([^:]*):", 1), F.lit("")))


def first_with_payload(rows: DataFrame) -> DataFrame:
    """Per digest that occurs more than once, the capture with the smallest key: ``_digest``, ``_first``."""
    order = F.struct(F.col("_key").isNull().alias("unnamed"), F.col("_key").alias("key"), F.col("_capture").alias("capture"))
    counted = rows.groupBy("_digest").agg(F.min(order)["capture"].alias("_first"), F.count(F.lit(1)).alias("_n"))
    return saved(counted.filter("_n > 1").drop("_n"), "repeated-payloads")


def write_archives(
    captures: DataFrame,
    location: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    archive_bytes: int = 32 << 20,
    written_at: datetime | None = None,
) -> None:
    """Write three records for each row to new archives at ``location``, dated ``written_at`` or now."""
    date = F.lit((written_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    named = F.coalesce(F.url_encode(F.col(key).cast("string")), F.lit(""))
    rows = captures.select(
        F.col(key).alias("_key"),
        F.concat(named, F.lit(":"), F.monotonically_increasing_id().cast("string")).alias("_capture"),
        F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("_url"),
        F.coalesce(payload, F.lit("")).alias("_body"),
    ).withColumn("_digest", digest(F.col("_body")))
    rows = saved(rows, "named-captures")  # so that a row has the same number wherever its name is written
    mean = rows.agg(F.avg(F.octet_length("_body"))).first()[0] or 0
    records_per_file = 3 * max(1, archive_bytes // (int(mean) + 1500))  # the headers of a capture take about 1,500 bytes
    rows = rows.join(first_with_payload(rows), "_digest", "left")
    own, body = F.col("_capture"), F.col("_body")
    again = own != F.col("_first")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Length: "), F.octet_length(body).cast("string"), F.lit(END + END))
    described = {"WARC-Date": date, "WARC-Target-URI": F.col("_url"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("_digest"))}
    beside = {"WARC-Date": date, "WARC-Concurrent-To": _name(own, "response")}
    records = F.array(
        _record("request", own, beside | {"WARC-Target-URI": F.col("_url")}, F.lit(f"GET / HTTP/1.1{END}{END}")),
        F.when(
            again, _record("revisit", own, described | {"WARC-Refers-To": _name(F.col("_first"), "response")}, head)
        ).otherwise(_record("response", own, described, F.concat(head, body))),
        _record("metadata", own, beside, F.coalesce(F.concat(F.lit("key: "), F.col("_key").cast("string")), F.lit(""))),
    )
    rows.select(F.explode(records)).write.option("lineSep", END + END).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(location)


FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "concurrent_to": pa.string(),
    "refers_to": pa.string(),
    "target_uri": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "block": pa.string(),
}
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
}


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or compressed."""
    packed = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=packed)) if content[:2] == b"\x1f\x8b" else packed
    while line := stream.readline():
        if not line.strip():
            continue
        header = _headers(stream)
        block = stream.read(int(header.get("content-length", 0)))
        record = {name: header.get(field) for name, field in _HEADERS.items()}
        payload = block
        if record["record_type"] in ("response", "revisit"):
            http = io.BytesIO(block)
            http.readline()
            stated = _headers(http)
            payload = http.read()
        record |= {"payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
        if record["record_type"] == "revisit":
            record["payload_bytes"] = int(stated.get("content-length", 0))
            record["payload_digest"] = header.get("warc-payload-digest", "").rpartition(":")[2]
        yield record | {"block": payload.decode("utf-8", "replace")}


def read_records(spark: SparkSession, location: str, batch_bytes: int = 4 << 20) -> DataFrame:
    """One row for each record of the archives at ``location``."""
    schema = pa.schema(FIELDS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_archive(content.as_py()):
                    held.append(record)
                    size += len(record["block"]) + 500
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(location).select("content")
    kinds = {pa.string(): "string", pa.int64(): "bigint"}
    return files.mapInArrow(parse, ", ".join(f"{name} {kinds[kind]}" for name, kind in FIELDS.items()))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit with its ``request``, ``response`` and ``metadata`` nested.

    The three kinds meet by the response's record id in one shuffle.
    """
    fields = F.struct(*FIELDS)
    kind = F.col("record_type")
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        F.min(F.when(kind == "request", fields)).alias("request"),
        F.min(F.when(kind.isin("response", "revisit"), fields)).alias("response"),
        F.min(F.when(kind == "metadata", fields)).alias("metadata"),
    )
    return joined.filter(F.col("response").isNotNull())
