"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. Here each
key is cut into buckets (for event data, an hour of event time): the window runs per
(key, bucket), and what crosses a bucket boundary is carried by a small table with
one row per (key, bucket), itself scanned per key. The heaviest unit of work is one
bucket of one key, whatever the key's share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def previous_in_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str],
                    bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: its value on the previous row of the key in ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a key (e.g. the hour of the
    event time when ordering by time). Rows that tie on ``order`` are ordered
    arbitrarily among themselves.
    """
    b = "__bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*key, b).orderBy(*order)
    inner = rows
    for v in values:
        inner = inner.withColumn(f"__in_{v}", F.lag(v).over(w))
    inner = inner.withColumn("__first", F.row_number().over(w) == 1)
    # Last row of each (key, bucket): a max over a struct led by the order columns.
    last = (rows.groupBy(*key, b)
            .agg(F.max(F.struct(*[F.col(o) for o in order], *[F.col(v).alias(f"__v_{v}") for v in values]))
                 .alias("__last")))
    wk = Window.partitionBy(*key).orderBy(b)
    carry = last.select(*key, b, F.lag("__last").over(wk).alias("__carry"))
    out = inner.join(carry, list(key) + [b], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("__first"), F.col(f"__carry.__v_{v}"))
                             .otherwise(F.col(f"__in_{v}")))
    return out.drop(b, "__first", "__carry", *[f"__in_{v}" for v in values])


def carry_forward(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
                  bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row of the key in ``order``."""
    b = "__bucket"
    rows = df.withColumn(b, bucket)
    w = (Window.partitionBy(*key, b).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = rows.withColumn("__in", F.last(value, ignorenulls=True).over(w))
    # Every (key, bucket) gets a row, so buckets without a value still receive the carry.
    last = (rows.groupBy(*key, b)
            .agg(F.max(F.when(F.col(value).isNotNull(),
                              F.struct(*[F.col(o) for o in order], F.col(value).alias("__v"))))
                 .alias("__last")))
    wk = (Window.partitionBy(*key).orderBy(b)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = last.select(*key, b, F.last(F.col("__last.__v"), ignorenulls=True).over(wk).alias("__carry"))
    out = inner.join(carry, list(key) + [b], "left")
    return out.withColumn(name, F.coalesce(F.col("__in"), F.col("__carry"))).drop(b, "__in", "__carry")
