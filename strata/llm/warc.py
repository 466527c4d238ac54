"""WARC archives of web pages, held as a table of chunks.

A payload is cut into chunks, one row each with the record's number, the chunk's
number and the digest of the payload up to the chunk's end. Oversized payloads so pass
through every step piece by piece. In an archive a chunk is a segment: the first
stands in a response, the others in continuation records. A payload that was archived
before is not stored again; its record, a revisit, names the earlier one.

Headers, HTTP headers and payload of a record each end with an empty line. An archive is
therefore a text file whose line separator is an empty line, and Spark's own text
files write and read it on any storage, compressed with gzip.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import work_path

CHUNK_BYTES = 1 << 20
LEAST_REVISITED = 0
EMPTY_LINE = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SEGMENTS = ("record string, key long, type string, refers_to long, chunk int, last boolean, declared_bytes long, "
            "declared_digest string, bytes long, digest string, data binary")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def running(chunks: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Length and SHA-1 of each payload up to the end of the chunk, for chunks in order."""
    sha, size = hashlib.sha1(), 0
    for numbers, data in chunks:
        out = []
        for number, piece in zip(numbers, data):
            if number == 0:
                sha, size = hashlib.sha1(), 0
            sha.update(piece)
            size += len(piece)
            out.append((size, base32(sha.digest())))
        yield pd.DataFrame(out, columns=["bytes", "digest"]).astype({"bytes": "int64"})


def so_far(chunk: str, data: str) -> Column:
    """The running length and digest. They depend on earlier rows, so no filter may move before them."""
    return F.pandas_udf(running, "bytes long, digest string").asNondeterministic()(chunk, data)


def payload_chunks(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html",
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows ``record``, ``key``, ``uri``, ``chunk`` (from 0), ``last``, ``data``, ``bytes`` and ``digest`` (both up to the chunk's end).

    NULL payloads count as empty; an empty payload is one empty chunk.
    """
    whole = pages.select(F.monotonically_increasing_id().alias("record"), F.col(key).cast("long").alias("key"), F.col(uri).alias("uri"),
                         F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    last = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes), F.lit(1)).cast("int") - 1
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("payload", i * chunk_bytes + 1, F.lit(chunk_bytes)))
    rows = whole.select("record", "key", "uri", last.alias("end"), F.posexplode(cut).alias("chunk", "data"))
    return rows.select("record", "key", "uri", "chunk", (F.col("chunk") == F.col("end")).alias("last"), "data",
                       so_far("chunk", "data").alias("s")).select("*", "s.*").drop("s")


def revisits(chunks: DataFrame, least: int = LEAST_REVISITED) -> DataFrame:
    """Records whose payload of ``least`` bytes or more another record holds: that of the smallest key, NULL last."""
    whole = chunks.where("last").select("record", "key", "bytes", "digest").where(F.col("bytes") >= least)
    first = whole.groupBy("digest", "bytes").agg(
        F.min(F.struct(F.col("key").isNull().alias("unknown"), "key", "record")).alias("first"), F.count("*").alias("copies"))
    return whole.drop("key").join(first.where("copies > 1"), ["digest", "bytes"]).where("record <> first.record").select(
        "record", F.col("first.record").alias("earlier"), F.col("first.key").alias("refers_to"),
        F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"))


def field(name: str, value: Column | str) -> Column:
    """A header line; none for NULL."""
    return F.concat(F.lit(f"\r\n{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"))


def segment(date: str, run: str) -> Column:
    """One chunk as WARC record, without the empty line at its end."""
    def name(part: Column) -> Column:
        digits = F.md5(F.concat_ws("/", F.lit(run), part).cast("binary"))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    revisit, first, alone = F.col("earlier").isNotNull(), F.col("chunk") == 0, F.col("last") & (F.col("chunk") == 0)
    size = F.coalesce("payload_bytes", "total")
    http = F.when(first, F.concat_ws("", F.lit("HTTP/1.1 200 OK"), field("Content-Type", "text/html; charset=utf-8"),
                                     field("Content-Length", size), F.lit(EMPTY_LINE))).otherwise("").cast("binary")
    data = F.when(revisit, F.lit(b"")).otherwise(F.col("data"))
    # Control characters in an address would end its line.
    uri = F.translate("uri", "".join(map(chr, [*range(1, 32), 127])), " " * 32)
    parted = ~alone & ~revisit
    whole = F.coalesce("payload_digest", F.when(F.col("last"), F.col("digest")))
    head = F.concat_ws(
        "", F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        field("WARC-Record-ID", F.when(first, name(F.col("record"))).otherwise(name(F.concat_ws("/", "record", "chunk")))),
        field("WARC-Date", date), field("WARC-Target-URI", uri), field("Record-Key", F.col("key")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), whole)),
        field("WARC-Profile", F.when(revisit, PROFILE)), field("WARC-Refers-To", F.when(revisit, name(F.col("earlier")))),
        field("Refers-To-Key", F.col("refers_to")),
        field("WARC-Segment-Number", F.when(parted, F.col("chunk") + 1)),
        field("WARC-Segment-Origin-ID", F.when(~first, name(F.col("record")))),
        field("WARC-Segment-Total-Length", F.when(parted & F.col("last"), F.col("bytes"))),
        field("Content-Type", F.when(first, "application/http; msgtype=response")),
        field("Content-Length", F.octet_length(http) + F.octet_length(data)), F.lit(EMPTY_LINE))
    return F.concat(head.cast("binary"), http, data).cast("string")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   least: int = LEAST_REVISITED, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a WARC record for every row of ``pages`` to gzip files under ``path``.

    Keys are integers. Repeated rows and rows without a key or payload have records of their
    own; of repeated payloads of at least ``least`` bytes one is stored.
    """
    chunks = stored(payload_chunks(pages, key, uri, payload, chunk_bytes), "chunks")
    again = revisits(chunks, least)
    # Only payloads of several chunks need their whole length looked up.
    total = chunks.where("last and chunk > 0").select("record", F.col("bytes").alias("whole"))
    rows = chunks.join(again, "record", "left").where("earlier is null or chunk = 0").join(total, "record", "left").withColumn(
        "total", F.coalesce("whole", "bytes"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.select(segment(date, uuid.uuid4().hex).alias("value")).write.option("lineSep", EMPTY_LINE).option(
        "compression", "gzip").text(path)


def parsed(lines: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of the archives whose bytes, cut at empty lines, come in order."""
    end = EMPTY_LINE.encode()
    buffer, fields, size = bytearray(), None, 0
    names = [f.split()[0] for f in SEGMENTS.split(", ")]
    for batch in lines:
        out = []
        for line in batch["line"]:
            buffer += line
            buffer += end
            while True:
                if fields is None:
                    at = buffer.find(end)
                    if at < 0:
                        break
                    head = buffer[:at].decode("utf-8", "replace").split("\r\n")
                    fields = {k.lower(): v for k, v in (f.split(": ", 1) for f in head if ": " in f)}
                    size = int(fields["content-length"])
                    del buffer[:at + len(end)]
                if len(buffer) < size + len(end):
                    break
                data = bytes(buffer[:size])
                del buffer[:size + len(end)]
                kind, declared = fields["warc-type"], None
                if kind in ("response", "revisit"):
                    http, _, data = data.partition(end)
                    declared = next((int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:")), None)
                number = int(fields.get("warc-segment-number", 1)) - 1
                last = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
                keys = [int(fields[k]) if k in fields else None for k in ("record-key", "refers-to-key")]
                out.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), keys[0], kind, keys[1], number, last, declared,
                            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                            len(data), base32(hashlib.sha1(data).digest()), data))
                fields = None
        yield pd.DataFrame(out, columns=names, dtype=object)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments in the gzip archives under ``path``, each with length and digest of its own ``data``."""
    lines = spark.read.option("lineSep", EMPTY_LINE).text(path)
    return lines.select(F.col("value").cast("binary").alias("line")).mapInPandas(parsed, SEGMENTS)


def archived(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: ``key``, payload length and digest, type, ``refers_to`` and whether it is ``intact``.

    Length and digest of responses are those of the payload read; revisits tell them in their headers.
    """
    alone = F.col("last") & (F.col("chunk") == 0)
    # Payloads of one segment are done; only the pieces of longer ones move on.
    rows = stored(read_segments(spark, path).withColumn("data", F.when(~alone, F.col("data"))), "segments")
    parts = rows.where(~alone).repartition("record").sortWithinPartitions("record", "chunk")
    joined = parts.select("key", "last", "declared_digest", so_far("chunk", "data").alias("s")).where("last").select(
        "key", "s.bytes", "s.digest", F.lit("response").alias("type"), F.lit(None).cast("long").alias("refers_to"), "declared_digest")
    revisit = F.col("type") == "revisit"
    single = rows.where(alone).select(
        "key", F.when(revisit, F.col("declared_bytes")).otherwise(F.col("bytes")).alias("bytes"),
        F.when(revisit, F.col("declared_digest")).otherwise(F.col("digest")).alias("digest"), "type", "refers_to", "declared_digest")
    return single.union(joined).select("key", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                                       F.col("type").alias("record_type"), "refers_to", F.expr("digest <=> declared_digest").alias("intact"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    path = work_path(spark, "warc")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return archived(spark, path).withColumnRenamed("key", "page_id")
