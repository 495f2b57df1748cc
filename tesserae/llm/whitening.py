"""Whitening of embeddings with an exact covariance.

Entries are rounded to whole numbers. Each task cuts the numbers into bit planes and packs
a plane's bits of many vectors into 64-bit words. The product of two dimensions, summed
over all vectors, is then a weighted sum of bit counts of ANDed planes: whole numbers
without rounding, whatever the order of the rows. Tasks add up their products, Spark adds
those of all tasks, and only one number per pair of dimensions reaches the driver, where
they are centred as whole numbers before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.workers import prepare_workers
from tesserae.sources.tables import read_table

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Beyond this size an entry isn't part of a usable embedding, and exact sums could exceed 38 digits.
LARGEST = 2.0 ** 40
# Vectors whose planes are packed together.
BLOCK = 1 << 16


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation; ``sums`` and ``rows`` are those of the whole-number vectors."""

    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray  # unit eigenvectors as rows, by falling eigenvalue
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _usable(vector: str) -> Column:
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))  # false for NaN as well
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, entry), F.lit(False))


def _numbers(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, width)
    return np.floor(values * SCALE).astype(np.int64) + OFFSET


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is filled, finite and of the most common length (the longer one if tied)."""
    usable = df.where(_usable(vector))
    length = (usable.groupBy(F.size(vector).alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    return usable.where(F.size(vector) == length["length"]) if length else usable


def cross_products(df: DataFrame, vector: str) -> DataFrame:
    """Rows (i, j, product) with i <= j: exact sums over all vectors, after subtracting the least entry.

    The last dimension is a constant 1, so its products are the sums of the others and
    the number of vectors. Every vector must have the same length.
    """
    prepare_workers(df.sparkSession, __name__)
    width, least, most = df.agg(F.max(F.size(vector)), F.min(F.array_min(vector)), F.max(F.array_max(vector))).first()
    least, most = (int(np.floor(float(c) * SCALE)) + OFFSET for c in (least, most))
    bits = max((most - least).bit_length(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros((width * bits + 1,) * 2, np.int64)
        held, rows = [], 0

        def count() -> None:
            numbers = np.concatenate(held) - least
            words = -(-len(numbers) // 64)
            planes = np.zeros((len(common), words * 8), np.uint8)
            for bit in range(bits):
                packed = np.packbits((numbers >> bit & 1).astype(bool), axis=0)
                planes[bit:-1:bits, :len(packed)] = packed.T
            ones = np.packbits(np.ones(len(numbers), bool))
            planes[-1, :len(ones)] = ones
            planes = planes.view(np.uint64)
            for k, plane in enumerate(planes):
                common[k, k:] += np.bitwise_count(plane & planes[k:]).sum(axis=1, dtype=np.int64)

        for batch in batches:
            held.append(_numbers(batch.column(0), width))
            rows += batch.num_rows
            if rows >= BLOCK:
                count()
                held, rows = [], 0
        if rows:
            count()
        weights = np.array([1 << bit for bit in range(bits)] * width + [1], object)
        whole = common + np.triu(common, 1).T
        starts = [*range(0, width * bits, bits), width * bits]
        products = np.add.reduceat(np.add.reduceat(whole * weights * weights[:, None], starts, axis=0), starts, axis=1)
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(p) for p in products[i, j]], pa.decimal128(38))], ["i", "j", "product"])

    parts = df.select(vector).mapInArrow(run, "i int, j int, product decimal(38,0)")
    return (parts.groupBy("i", "j").agg(F.sum("product").alias("product"))
            .select("i", "j", "product", F.lit(least).cast("long").alias("least")))


def fit(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """The transformation for vectors of equal length; None without any vector.

    The covariance of whitened vectors follows from that of the vectors themselves, which
    is exact; ``identity_error`` is its largest difference from the identity.
    """
    if df.isEmpty():
        return None
    found = cross_products(df, vector).collect()
    width = max(r.i for r in found)
    products = np.zeros((width + 1, width + 1), object)
    for r in found:
        products[r.i, r.j] = products[r.j, r.i] = int(r.product)
    rows, sums = products[-1, -1], products[-1, :-1]
    centred = products[:-1, :-1] * rows - np.outer(sums, sums)
    covariance = (centred / rows ** 2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors.T[::-1][:components]
    total = float(np.trace(covariance))
    # Rounding leaves traces of variance where there is none.
    values = np.where(values > total * 1e-13, values, 0.0)
    scaled = vectors / np.sqrt(np.where(values > 0, values, np.inf))[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max()
    return Whitening(rows, tuple(int(s) + rows * found[0].least for s in sums), vectors, values,
                     values / total if total else np.zeros(len(values)), float(error))


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Add ``deviation`` and ``whitened`` to vectors of the fitted length.

    ``deviation`` is the exact sum over dimensions of (rows * x - sum of x) squared.
    ``whitened`` holds the projections on the directions, each divided by its standard
    deviation; along a direction without variance it is 0.
    """
    prepare_workers(df.sparkSession, __name__)
    rows, sums = model.rows, np.array(model.sums, object)
    scale = np.sqrt(np.where(model.variances > 0, model.variances, np.inf))
    projection = (model.directions / scale[:, None]).T

    def run(vectors: pa.Array) -> pa.Array:
        centred = _numbers(vectors, len(sums)).astype(object) * rows - sums
        deviation = pa.array([Decimal(int(d)) for d in (centred * centred).sum(axis=1)], pa.decimal128(38))
        projected = (centred / rows).astype(np.float64) @ projection
        offsets = np.arange(len(projected) + 1, dtype=np.int32) * projected.shape[1]
        whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(projected.ravel()))
        return pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])

    made = F.arrow_udf(run, "deviation decimal(38,0), whitened array<double>", F.ArrowUDFType.SCALAR)
    return df.withColumn("__made", made(vector)).withColumns(
        {"deviation": F.col("__made.deviation"), "whitened": F.col("__made.whitened")}).drop("__made")


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened components of every embedding, one row each.

    ``deviation`` is null where it exceeds a 64-bit number.
    """
    embeddings = usable_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit(embeddings, "embedding")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    return (whiten(embeddings, "embedding", model)
            .select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(F.lit(model.explained.tolist()), F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
