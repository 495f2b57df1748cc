"""Removal of lines that other documents have already.

Every line long enough becomes a row of its hash, document and position. The rows are
dealt out by ranges of hash, document and position and sorted within each range, so that
even a line found everywhere is spread over several tasks. One pass over a range meets
the first occurrence of each line before all others. Where a line's run starts in an
earlier range, only the first document of the run is undecided; it is settled by a small
table of the lines at the borders.

The result is a compressed bitmap of kept lines for each document. Texts aren't carried
along; they are cut when needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.workers import prepare_workers
from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

MIN_CHARS = 10
BLANKS = b" \t\n\x0b\f\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Stands for a null key: a document before all others.
_NULL_KEY = -2 ** 63
_LINES = "high long, low long, doc long, version long, line int"
_SEEN = "doc long, version long, line int, high long, low long"


def _hash_lines(least: int):
    """Rows (hash in two halves, document, line number) of the lines with enough characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            digests, numbers, counts = [], [], []
            for text in batch.column("text"):
                before = len(numbers)
                for number, line in enumerate((text.as_py() or "").encode().translate(_LOWER).split(b"\n")):
                    line = line.strip(BLANKS)
                    if len(line) >= least and (len(line) >= 4 * least or len(line.decode()) >= least):
                        digests.append(xxhash.xxh3_128_digest(line))
                        numbers.append(number)
                counts.append(len(numbers) - before)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            doc, version = (np.repeat(batch.column(c).to_numpy(), counts) for c in ("doc", "version"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (halves[:, 0], halves[:, 1], doc, version, np.array(numbers, np.int32))],
                ["high", "low", "doc", "version", "line"])
    return run


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of sorted input whose document isn't the first of their run.

    Rows without a hash are decided. Rows with one belong to the first document of the
    run that opens the range. Rows without a line number name the first document of the
    runs at both ends.
    """
    def rows(doc, version=None, line=None, run=None) -> pa.RecordBatch:
        none = pa.nulls(len(doc), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), none if version is None else pa.array(version),
             none.cast(pa.int32()) if line is None else pa.array(line),
             *([none, none] if run is None else [pa.array(np.full(len(doc), half)) for half in run])],
            ["doc", "version", "line", "high", "low"])

    current, first, opening = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, version, line = (c.to_numpy() for c in batch.columns)
        starts = np.ones(len(doc), bool)
        starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        if current is None:
            yield rows(doc[:1], run=(high[0], low[0]))
        elif current == (high[0], low[0]):
            starts[0] = False
        begun = np.maximum.accumulate(np.where(starts, np.arange(len(doc)), -1))
        firsts = np.where(begun < 0, first if first is not None else 0, doc[begun])
        later = doc > firsts
        yield rows(doc[later], version[later], line[later])
        if opening:
            changes = np.flatnonzero(starts)
            changes = changes[changes > 0] if current is None else changes
            end = changes[0] if len(changes) else len(doc)
            open_rows = ~later[:end]
            yield rows(doc[:end][open_rows], version[:end][open_rows], line[:end][open_rows],
                       current or (high[0], low[0]))
            opening = not len(changes)
        current, first = (high[-1], low[-1]), firsts[-1]
    if current is not None:
        yield rows(np.array([first]), run=current)


def keep_bitmaps(df: DataFrame, key: str = "doc_id", text: str = "text", least: int = MIN_CHARS) -> DataFrame:
    """One row (key, version, n_lines, n_dropped, keep) per document.

    Lines are compared without ASCII white space at their ends and with A-Z in lower
    case. A line of at least ``least`` characters that several documents hold is kept in
    the one with the smallest key only, as often as it stands there. ``keep`` is a
    compressed bitmap, read by ``cut_text``. ``key`` is a whole number; a null key counts
    as smaller than all others. A null or empty text is one empty line. Rows with equal
    key and text give one row; texts that differ under one key are told apart by
    ``version``, a hash of the text.
    """
    prepare_workers(df.sparkSession, __name__)
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.lit(_NULL_KEY)).alias("doc"),
                     F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    lines = write_and_read(docs.mapInArrow(_hash_lines(least), _LINES), "line_hashes")
    order = ["high", "low", "doc", "version", "line"]
    seen = write_and_read(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_find_repeats, _SEEN),
                          "repeated_lines")
    borders = seen.where("line IS NULL").groupBy("high", "low").agg(F.min("doc").alias("first"))
    settled = seen.where("line IS NOT NULL AND high IS NOT NULL").join(borders, ["high", "low"]).where("doc > first")
    dropped = seen.where("high IS NULL").unionByName(settled.drop("first")).select("doc", "version", "line")

    text_ = F.coalesce("text", F.lit(""))
    n_lines = F.octet_length(text_) - F.octet_length(F.replace(text_, F.lit("\n"), F.lit(""))) + 1
    counted = docs.select("doc", "version", n_lines.cast("long").alias("n_lines"))
    merged = (counted.unionByName(dropped, allowMissingColumns=True).groupBy("doc", "version")
              .agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("dropped")))

    def pack(sizes: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for size, gone in zip(sizes.to_pylist(), dropped):
            keep = np.ones(size, bool)
            keep[gone.values.to_numpy()] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return merged.select(
        F.when(F.col("doc") != _NULL_KEY, F.col("doc")).alias(key), "version", "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.arrow_udf(pack, "binary", F.ArrowUDFType.SCALAR)("n_lines", "dropped").alias("keep"))


def cut_text(df: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with only the kept lines of each text, and the columns n_lines and n_dropped."""
    prepare_workers(df.sparkSession, __name__)

    def cut(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        out = []
        for text_, keep in zip(texts, keeps):
            lines = (text_.as_py() or "").split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8), count=len(lines))
            out.append("\n".join(lines[i] for i in np.flatnonzero(bits)))
        return pa.array(out, pa.string())

    maps = bitmaps.select(F.col(key).alias("__key"), F.col("version").alias("__version"), "n_lines", "n_dropped",
                          F.col("keep").alias("__keep"))
    joined = df.drop("n_lines", "n_dropped").join(
        maps, F.col(key).cast("long").eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__version")))
    return (joined.withColumn(text, F.arrow_udf(cut, "string", F.ArrowUDFType.SCALAR)(text, "__keep"))
            .drop("__key", "__version", "__keep"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document before and after removal, with the digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return cut_text(docs, keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
