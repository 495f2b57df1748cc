"""Relational building blocks used by the table models and reports.

Each is a thin, declarative DataFrame expression; Catalyst pushes filters and column
pruning into the scans and chooses join strategies. Joins carry no broadcast hint:
the planner broadcasts a side only when its measured size (AQE, at run time) is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, and otherwise shuffles both sides,
with AQE splitting skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, ignoring names that are not there."""
    return df.drop(*names)


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Remove rows missing any listed column (NaN counts as missing, '' does not)."""
    return df.dropna(how="any", subset=list(subset))


def top_k_by_count(df: DataFrame, key: str | Column, k: int, name: str = "plays",
                   key_alias: str | None = None, nulls_last: bool = True) -> DataFrame:
    """The k most frequent values, ties by value ascending (NULL last).

    Planned as a partial count, then a bounded top-k (``TakeOrderedAndProject``), so
    no task ever sorts more than its share.
    """
    column = F.col(key) if isinstance(key, str) else key
    alias = key_alias or (key if isinstance(key, str) else "key")
    counts = df.groupBy(column.alias(alias)).agg(F.count(F.lit(1)).alias(name))
    tie = F.col(alias).asc_nulls_last() if nulls_last else F.col(alias).asc_nulls_first()
    return counts.orderBy(F.col(name).desc(), tie).limit(k)


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL count, mean, sample stddev, min and max of each numeric column.

    One typed aggregation over a single scan, unpivoted into one row per column.
    """
    numeric = columns or [f.name for f in df.schema.fields
                          if f.dataType.typeName() in ("long", "integer", "short", "byte", "double", "float", "decimal")]
    aggs = []
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(numeric)])
    return wide.select(F.inline(rows))
