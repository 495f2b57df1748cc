"""Web archives (WARC) written and read as streams of payload chunks.

A payload travels as rows of (record id, chunk number, chunk), so no task has to build a
whole record. The writer compresses each record as it arrives. The reader takes the same
chunks from the archive and carries the digest and length so far with each one; on the
last chunk they are those of the whole payload and are compared with the record's header.
Archives are read side by side, each by a task of its own.

Of several records with equal payloads only the first is stored; the others are written
as revisits that refer to it. Archives lie in the folder given (local, or any store that
``pyarrow`` opens by its URI), which all executors must share.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.workers import prepare_workers
from tesserae.plans.output import write_and_read
from tesserae.session import scratch_path
from tesserae.sources.tables import read_table

CHUNK = 1 << 20
# Smaller payloads are always stored: a revisit would save nothing.
MIN_REVISIT = 100
# An archive is closed, and the next one begun, after this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
_RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no int, chunk binary, "
            "payload_bytes long, payload_digest string, last boolean")


def find_revisits(records: DataFrame, key: str) -> DataFrame:
    """Rows (key, digest, refers_to) of the payloads that an earlier key already has."""
    facts = records.select(key, "digest", "payload_bytes").where(F.col("payload_bytes") >= MIN_REVISIT)
    first = (facts.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).drop("n"))
    return facts.join(first, "digest").where(F.col(key) > F.col("refers_to")).select(key, "digest", "refers_to").distinct()


def _filesystem(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder)


def _header(row: dict) -> bytes:
    """The WARC header and the HTTP header that precedes the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if row['refers_to'] is not None else 'response'}",
             f"WARC-Record-ID: <urn:record:{quote(row['record_id'], safe='')}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http; msgtype=response"]
    if row["target_uri"]:
        lines.append(f"WARC-Target-URI: {quote(row['target_uri'], safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    length = len(http)
    if row["refers_to"] is None:
        length += row["payload_bytes"]
    else:
        lines += [f"WARC-Refers-To: <urn:record:{quote(row['refers_to'], safe='')}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {length}", "", ""]).encode() + http


def write_archives(df: DataFrame, folder: str, key: str, payload: str, uri: str | None = None) -> DataFrame:
    """Write one record per row and return the archives as rows (path, records).

    ``payload`` is binary; null is an empty payload. Among records with equal payloads of
    at least ``MIN_REVISIT`` bytes the smallest key is the response and the others are
    revisits. Repeated keys give one record per row.
    """
    prepare_workers(df.sparkSession, __name__)
    body = F.coalesce(F.col(payload), F.lit(b""))
    records = df.select(F.col(key).alias("__key"), body.alias("body"), F.sha2(body, 256).alias("digest"),
                        F.octet_length(body).cast("long").alias("payload_bytes"),
                        (F.col(uri) if uri else F.lit(None)).cast("string").alias("target_uri"))
    # Payloads are cut before the join, so that no shuffle or sort holds a whole one.
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("payload_bytes") / CHUNK), F.lit(1)) - 1)
    cut = records.withColumn("__row", F.monotonically_increasing_id()).select(
        "*", F.explode(numbers.cast("array<int>")).alias("chunk_no")).withColumn(
        "chunk", F.substring("body", F.col("chunk_no") * CHUNK + 1, F.lit(CHUNK))).drop("body")
    joined = cut.join(find_revisits(records, "__key"), ["__key", "digest"], "left")
    chunks = joined.where(F.col("refers_to").isNull() | (F.col("chunk_no") == 0)).sortWithinPartitions("__key", "__row", "chunk_no").select(
        F.coalesce(F.col("__key").cast("string"), F.lit("")).alias("record_id"), "target_uri",
        F.col("refers_to").cast("string").alias("refers_to"), "digest", "payload_bytes", "chunk_no",
        F.when(F.col("refers_to").isNull(), F.col("chunk")).alias("chunk"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _filesystem(folder)
        store.create_dir(base, recursive=True)
        out, path, records_, packer, done = None, "", 0, None, []
        for batch in batches:
            for row in (dict(zip(batch.schema.names, values)) for values in zip(*batch.to_pydict().values())):
                if row["chunk_no"] == 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if out and out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        done.append((path, records_))
                        out = None
                    if not out:
                        path, records_ = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(path, compression=None)
                    packer, records_ = zlib.compressobj(6, wbits=31), records_ + 1
                    out.write(packer.compress(_header(row)))
                out.write(packer.compress(row["chunk"] or b""))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            done.append((path, records_))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    # Only archives of tasks that ended are listed; what a lost task left behind is never read.
    return write_and_read(chunks.mapInArrow(run, "path string, records long"), "warc_archives")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _record_name(value: str | None) -> str | None:
    return None if value is None else unquote(value.strip("<>").removeprefix("urn:record:"))


def read_records(stream, payloads: bool = True) -> Iterator[tuple]:
    """The chunk rows of every response and revisit in an uncompressed WARC stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:60]!r}")
        fields = _fields(stream)
        left, kind = int(fields["content-length"]), fields.get("warc-type")
        name, stated = _record_name(fields.get("warc-record-id")), fields.get("warc-payload-digest", "").removeprefix("sha256:")
        common = (name, kind, fields.get("warc-target-uri"), _record_name(fields.get("warc-refers-to")))
        if kind in ("response", "revisit"):
            start = stream.tell()
            http = _fields(stream)
            left -= stream.tell() - start
            if kind == "revisit":
                yield (*common, 0, None, int(http.get("content-length", 0)), stated, True)
            else:
                digest, size, number = hashlib.sha256(), 0, 0
                while True:
                    chunk = stream.read(min(CHUNK, left))
                    if left and not chunk:
                        raise ValueError(f"record {name} ends early")
                    left -= len(chunk)
                    size += len(chunk)
                    digest.update(chunk)
                    if not left and stated and digest.hexdigest() != stated:
                        raise ValueError(f"record {name} does not match its digest")
                    yield (*common, number, chunk if payloads else None, size, digest.hexdigest(), not left)
                    number += 1
                    if not left:
                        break
        while left:
            skipped = len(stream.read(min(CHUNK, left)))
            if not skipped:
                raise ValueError(f"record {name} ends early")
            left -= skipped


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The chunk table of all records in the archives (rows with a ``path``).

    Each row has the length and digest of the payload up to and including its chunk;
    ``last`` marks the row where they cover all of it. With ``payloads`` off, chunks are
    checked but not returned.
    """
    prepare_workers(archives.sparkSession, __name__)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _filesystem(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in read_records(stream, payloads):
                        rows.append(row)
                        held += len(row[5] or b"") + 300
                        if held > 4 * CHUNK:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    # Paths are tiny, so without a number of ranges all archives would be merged into one task.
    count = max(archives.count(), 1)
    return archives.select("path").repartitionByRange(count, "path").mapInArrow(run, _RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive every web page, read the archives back, and list each page's record."""
    folder = folder or scratch_path(spark, "warc")
    pages = read_table(spark, root, "pages").select("page_id", "url", F.col("html").cast("binary").alias("html"))
    archives = write_archives(pages, folder, "page_id", "html", "url")
    return read_archives(archives, folder, payloads=False).where("last").select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"))
