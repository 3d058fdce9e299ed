"""Write web pages as WARC archives and read them back.

A page is a ``response`` record, or a ``revisit`` without payload where
another page holds the same payload.  Oversized payloads are stored as
segments: a first record and ``continuation`` records, each carrying its
number and the SHA-1 of all payload bytes up to its end.  Reading gives a
table of chunks (record, number, bytes), and the chunks of a record are
streamed in order through one running digest, so no task ever holds a
whole oversized payload.

Archives are written by Spark's text writer, whose line separator is the blank
line that ends a WARC record, and compressed with gzip.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstar.llm.storage import materialized

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = "\r\n\r\n"
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(kind: str, record_id: str, fields: dict[str, object], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **fields, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def page_records(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 revisit: bool, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response and its continuations."""
    first = uuid.uuid4().urn
    about = {"WARC-Target-URI": "".join((url or "").split()) or None, "WARC-Payload-Digest": f"sha1:{digest}",
             "Page-ID": page, "Payload-Length": len(payload)}
    if revisit:
        yield record("revisit", first, about | {"WARC-Profile": SAME_PAYLOAD, "Refers-To-Page": refers_to}, b"")
        return
    running, segments = hashlib.sha1(), max(1, -(-len(payload) // chunk_bytes))
    for k in range(segments):
        chunk = payload[k * chunk_bytes:(k + 1) * chunk_bytes]
        running.update(chunk)
        fields = {"WARC-Segment-Number": k + 1, "Running-Digest": f"sha1:{running.hexdigest()}"} if segments > 1 else {}
        if k == 0:
            yield record("response", first, about | fields, HTTP_HEAD + chunk)
        else:
            if k == segments - 1:
                fields["WARC-Segment-Total-Length"] = len(HTTP_HEAD) + len(payload)
            yield record("continuation", uuid.uuid4().urn, fields | {"WARC-Segment-Origin-ID": f"<{first}>"}, chunk)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 1000, chunk_bytes: int = 1 << 16,
                   records_per_file: int = 2048) -> None:
    """Write a record for every row of ``pages`` to gzip files under ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is a response and the others revisit it.  Rows
    that repeat the largest id are responses as well.  A null payload is
    empty; rows without an id come after all others.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads that occur twice; the planner broadcasts this table if its written size allows it.
    shared = materialized(
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(F.unhex("digest").alias("key"))
        .agg(F.max("page").alias("target"), F.count("*").alias("n")).where("n > 1").select("key", "target"), "payloads")
    typed = (rows.join(shared, F.unhex("digest") == F.col("key"), "left")
             .withColumn("revisit", F.col("key").isNotNull() & ~F.col("page").eqNullSafe(F.col("target")))
             .select("page", "url", "payload", "digest", "target", "revisit"))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, size = [], 0
            for page, url, payload, digest, target, revisit in zip(*(batch[c] for c in batch)):
                page, target = (None if pd.isna(x) else int(x) for x in (page, target))
                for one in page_records(page, url, payload, digest, target, revisit, chunk_bytes):
                    out.append(one)
                    size += len(one)
                    if size > BATCH_BYTES:
                        yield pd.DataFrame({"value": out})
                        out, size = [], 0
            yield pd.DataFrame({"value": out}, dtype=object)

    (typed.mapInPandas(archive, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one gzip archive, one record at a time."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['WARC-Record-ID']} has a wrong length")
        yield head, block


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives: one row per record or segment.

    ``chunk`` holds the payload bytes of segmented records only; the payload
    of a record in one piece is digested as it is read.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                out, size = [], 0
                for head, block in parse_archive(content):
                    kind, number = head["WARC-Type"], head.get("WARC-Segment-Number")
                    payload = block.removeprefix(HTTP_HEAD) if kind == "response" else block
                    digest = head.get("Running-Digest", head.get("WARC-Payload-Digest", "")).removeprefix("sha1:")
                    if kind == "response" and not number and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"record {head['WARC-Record-ID']} doesn't have its payload digest")
                    as_int = lambda name: int(head[name]) if name in head else None
                    out.append((head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]), int(number or 0), kind,
                                as_int("Page-ID"), as_int("Payload-Length"), digest, as_int("Refers-To-Page"),
                                payload if number else None))
                    size += len(payload) if number else 100
                    if size > BATCH_BYTES:
                        yield frame(out)
                        out, size = [], 0
                yield frame(out)

    schema = ("record string, number int, kind string, page_id bigint, payload_bytes bigint, digest string, "
              "refers_to bigint, chunk binary")
    names = [f.split()[0] for f in schema.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in ("page_id", "payload_bytes", "refers_to")})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(read, schema)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Segments are brought together by record and checked in order: each
    must continue the running digest of those before it.
    """
    chunks = materialized(read_chunks(spark, path), "chunks")
    whole = chunks.where("number = 0").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to")

    def join_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, page, size, total, running, count = None, None, 0, 0, hashlib.sha1(), 0

        def row() -> dict:
            if size != total:
                raise ValueError(f"record {now} has {size} of {total} payload bytes")
            return {"page_id": page, "payload_bytes": size, "payload_digest": running.hexdigest(),
                    "record_type": "response", "refers_to": None}

        def frame(rows: list[dict]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                                ).astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            done = []
            for rec, number, page_id, length, digest, chunk in zip(*(batch[c] for c in batch)):
                if rec != now:
                    if now is not None:
                        done.append(row())
                    now, page, size, total, running, count = rec, page_id, 0, length, hashlib.sha1(), 0
                count += 1
                size += len(chunk)
                running.update(chunk)
                if number != count or running.hexdigest() != digest:
                    raise ValueError(f"record {rec} has lost a segment before number {number}")
            yield frame(done)
        if now is not None:
            yield frame([row()])

    joined = (chunks.where("number > 0").repartition("record").sortWithinPartitions("record", "number")
              .select("record", "number", "page_id", "payload_bytes", "digest", "chunk")
              .mapInPandas(join_segments, whole.schema))
    return whole.unionByName(joined)
