"""Data-quality checks.

Every check computes its figures with Spark aggregations (one pass per table, all
columns at once) and returns a small result frame of
``(table_name, check_name, column_name, observed, passed)``. Only that result, a
handful of rows, ever reaches the driver, when a gate decides to fail the run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityCheckError(ValueError):
    """Raised by a gate when a check fails; the message names the failing tables."""


def _result(table: str, check: str, column: str | None, observed, passed) -> list:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"), observed.cast("bigint").alias("observed"),
            passed.alias("passed")]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per table; passes when the table has at least one row."""
    frames = [df.agg(F.count(F.lit(1)).alias("n")).select(*_result(name, "non_empty", None, F.col("n"), F.col("n") > 0))
              for name, df in tables.items()]
    return _union(frames)


def check_min_rows(tables: Mapping[str, DataFrame], n: int) -> DataFrame:
    """Row count per table; passes when it is at least ``n`` (exactly ``n`` passes)."""
    frames = [df.agg(F.count(F.lit(1)).alias("c")).select(*_result(name, "min_rows", None, F.col("c"), F.col("c") >= n))
              for name, df in tables.items()]
    return _union(frames)


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULLs per declared NOT NULL column, all counted in one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(*_result(table, "not_null", c, F.col(f"n{i}"), F.col(f"n{i}") == 0))
                     for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def check_primary_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Rows whose key is NULL or shared with another row.

    Counted with a grouped count per key, combined before the shuffle, so a hot key
    costs no more than any other.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = df.select(*key, null_key.alias("__null")).groupBy(*key, "__null").agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.agg(F.coalesce(F.sum(F.when(F.col("__null") | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("b"))
    return bad.select(*_result(table, "primary_key", ", ".join(key), F.col("b"), F.col("b") == 0))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                      table: str) -> DataFrame:
    """Non-NULL references in ``child`` with no row in ``parent``."""
    refs = child.where(F.col(child_key).isNotNull())
    orphans = refs.join(parent.select(F.col(parent_key).alias(child_key)).distinct(), child_key, "left_anti")
    n = orphans.agg(F.count(F.lit(1)).alias("n"))
    return n.select(*_result(table, "foreign_key", child_key, F.col("n"), F.col("n") == 0))


def check_max_length(df: DataFrame, table: str, limits: Mapping[str, int]) -> DataFrame:
    """Values longer than their declared width (in characters), per column, one pass."""
    items = list(limits.items())
    wide = df.agg(*[F.count_if(F.char_length(F.col(c)) > w).alias(f"n{i}") for i, (c, w) in enumerate(items)])
    rows = F.array(*[F.struct(*_result(table, "max_length", c, F.col(f"n{i}"), F.col(f"n{i}") == 0))
                     for i, (c, _) in enumerate(items)])
    return wide.select(F.inline(rows))


def check_column_types(df: DataFrame, table: str, expected: Mapping[str, str]) -> DataFrame:
    """Values that do not fit their expected type, per column (NULLs are not counted)."""
    items = list(expected.items())
    wide = df.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(f"n{i}")
                    for i, (c, t) in enumerate(items)])
    rows = F.array(*[F.struct(*_result(table, "type_fit", c, F.col(f"n{i}"), F.col(f"n{i}") == 0))
                     for i, (c, _) in enumerate(items)])
    return wide.select(F.inline(rows))


def raise_on_failure(result: DataFrame) -> DataFrame:
    """Evaluate a check once; raise naming the failing tables, else return its rows."""
    rows = result.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['check_name']}"
                           + (f"({r['column_name']})" if r["column_name"] else "") + f"={r['observed']}"
                           for r in failed)
        raise QualityCheckError(f"data quality check failed: {detail}")
    return result.sparkSession.createDataFrame(rows, RESULT_SCHEMA)
