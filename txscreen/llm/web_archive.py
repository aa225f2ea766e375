"""Writes web pages as WARC archives and reads such archives back.

Responses are stored with chunked transfer framing. A record whose block is
longer than a segment is continued in further records, each with the first
record's id and its own segment number. The reader groups those segments by
origin, orders them by number, checks the total length, and then removes the
transfer framing. Pages with equal content are stored once; the others are
revisit records that name the stored one.

Archives are written with the text writer, so any file system that Spark knows
can hold them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.functions.fields import format_tx_dt
from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table

RESPONSE, REVISIT, CONTINUATION = "response", "revisit", "continuation"
SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 4096
# Bounds a file, which one task reads whole.
FILE_RECORDS = 1000

_END = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32. Five hex digits make four base-32 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *_BASE32)


def _pieces(data: Column, size: int) -> Column:
    """The bytes in order, at most ``size`` in each item; no item for no bytes."""
    count = F.ceil(F.octet_length(data) / size).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(payload: Column) -> Column:
    framed = F.transform(
        _pieces(payload, CHUNK_BYTES),
        lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(_END), c.cast("string"), F.lit(_END)),
    )
    return F.concat(F.array_join(framed, ""), F.lit(f"0{_END}{_END}"))


def _one_line(value: Column) -> Column:
    """Header values end at a line end, so those are escaped."""
    return F.replace(F.replace(F.coalesce(value, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes one record per row of (page_id, url, html), and continuations
    where needed. A null html is an empty page. Of equal pages the one with the
    smallest page_id is the response. A record is named by page_id and digest, so
    only rows that agree in both share a name; readers return each of them."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(_HTTP), _chunked(F.col("payload"))))
    records = rows.join(firsts, "digest").select(
        "page_id", "url", "digest", "first_id", revisit.alias("revisit"), F.octet_length("payload").alias("bytes"), block.cast("binary").alias("block")
    )
    segments = records.withColumn("total", F.octet_length("block")).withColumn("count", F.greatest(F.lit(1), F.ceil(F.col("total") / segment_bytes)).cast("int"))
    segments = segments.select("*", F.posexplode_outer(_pieces(F.col("block"), segment_bytes)).alias("k", "part")).withColumn("k", F.coalesce(F.col("k"), F.lit(0)) + 1)

    def header(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END))
        return line if when is None else F.when(when, line).otherwise("")

    def named(page: str) -> Column:
        return F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col("digest"))

    record = named("page_id")
    written = format_tx_dt(F.current_timestamp())
    first, several = F.col("k") == 1, F.col("count") > 1
    part = F.coalesce(F.col("part"), F.lit(b""))
    text = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        header("WARC-Type", F.when(~first, CONTINUATION).when(F.col("revisit"), REVISIT).otherwise(RESPONSE)),
        header("WARC-Record-ID", F.concat(record, F.when(first, ">").otherwise(F.concat(F.lit("/"), F.col("k").cast("string"), F.lit(">"))))),
        header("WARC-Date", written),
        header("WARC-Target-URI", _one_line(F.col("url"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        header("WARC-Payload-Length", F.col("bytes"), first),
        header("WARC-Refers-To", F.concat(named("first_id"), F.lit(">")), first & F.col("revisit")),
        header("WARC-Profile", F.lit(_PROFILE), first & F.col("revisit")),
        header("WARC-Segment-Number", F.col("k"), several),
        header("WARC-Segment-Origin-ID", F.concat(record, F.lit(">")), ~first),
        header("WARC-Segment-Total-Length", F.col("total"), several & (F.col("k") == F.col("count"))),
        header("Content-Length", F.octet_length(part)),
        F.lit(_END),
        part.cast("string"),
    )
    # Two line ends close every record.
    segments.select(text.alias("value")).write.option("compression", "gzip").option("lineSep", _END * 2).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an archive, plain or gzipped, headers in lower case."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        lines = data[at:stop].decode("utf-8", "replace").split(_END)
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = stop + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


def decode_response(block: bytes) -> bytes:
    """The body of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[stop + 2 : stop + 2 + size])
        at = stop + 4 + size


_RECORD = "record_id string, type string, url string, digest string, refers_to string, length bigint"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all archives under ``path``, with
    the decoded payload of responses. A record with missing segments, or whose
    segments or payload differ from the stated length or digest, fails the job."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for h, block in parse_records(content.as_py()):
                    rows.append({
                        "record_id": h.get("warc-segment-origin-id", h["warc-record-id"]),
                        "type": h["warc-type"],
                        "url": h.get("warc-target-uri"),
                        "digest": h.get("warc-payload-digest"),
                        "refers_to": h.get("warc-refers-to"),
                        "length": int(h["warc-payload-length"]) if "warc-payload-length" in h else None,
                        "segment": int(h.get("warc-segment-number", 0)),
                        "total": int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None,
                        "block": block,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=parsed)

    text, number = pa.string(), pa.int64()
    parsed = pa.schema([("record_id", text), ("type", text), ("url", text), ("digest", text), ("refers_to", text), ("length", number), ("segment", number), ("total", number), ("block", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInArrow(parse, f"{_RECORD}, segment bigint, total bigint, block binary")

    # Only records in several segments are shuffled.
    whole = records.where("segment = 0").drop("segment", "total")
    # Equal pages under one name have equal segments, which are joined once and returned for each.
    parts = F.array_sort(F.collect_set(F.struct("segment", "block")))
    names = ("type", "digest", "refers_to", "length")
    split = records.where("segment > 0").groupBy("record_id", "url").agg(
        *[F.min_by(c, "segment").alias(c) for c in names], F.max("total").alias("total"), parts.alias("parts"),
        F.greatest(F.count_if(F.col("segment") == 1), F.lit(1)).cast("int").alias("copies"),
    )
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = split.withColumn("block", block)
    complete = F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False)) & (F.col("parts")[0]["segment"] == 1)
    joined = joined.where(F.when(complete, True).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), F.col("record_id"))).cast("boolean")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, block, digest in zip(*(batch.column(c) for c in ("type", "block", "digest")), strict=True):
                payload = decode_response(block.as_py()) if kind.as_py() == RESPONSE else None
                found = payload is not None and "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if found and digest.is_valid and found != digest.as_py():
                    raise ValueError(f"payload digest is {found}, not {digest}")
                payloads.append(payload)
            yield batch.drop_columns(["block"]).append_column("payload", pa.array(payloads, pa.binary()))

    joined = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return whole.unionByName(joined.select(whole.columns)).mapInArrow(decode, f"{_RECORD}, payload binary")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and describes each record:
    size and digest of the page, and for revisits the page that holds it."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), path)
    records = read_archives(spark, path)

    def page(record: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record}, '{_ID}([^:>]*)', 1) as bigint)")

    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("length")).alias("payload_bytes"),
        F.substring("digest", 6, 32).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
