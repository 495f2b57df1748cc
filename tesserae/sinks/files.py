"""Parquet and CSV writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one CSV file at most.
CSV_ROWS = 200_000


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write Parquet; by default fail if the path exists."""
    df.write.mode(mode).parquet(path)
    return path


def sink_parquet_partitioned(df: DataFrame, path: str, columns: Sequence[str],
                             mode: str = "errorifexists", sort_by: Sequence[str] = (),
                             many_folders: bool = False) -> str:
    """Write Parquet partitioned by ``columns``.

    Rows are rebalanced on the partition columns first so each task writes to few
    partition folders (few, large files instead of tasks x partitions small ones); AQE
    splits a hot partition value over several tasks. ``sort_by`` orders rows inside each
    file, which tightens Parquet min/max statistics for later lookups.

    With ``many_folders``, a few rows each, the folders are dealt out over all cores. Making
    them takes far longer than writing the rows, and rebalancing goes by the size of the rows:
    one task would make them all.
    """
    if many_folders:
        out = df.repartition(df.sparkSession.sparkContext.defaultParallelism * 4, *columns)
    else:
        out = df.hint("rebalance", *columns)
    if sort_by:
        out = out.sortWithinPartitions(*columns, *sort_by)
    out.write.mode(mode).partitionBy(*columns).parquet(path)
    return path


def sink_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> str:
    """Write CSV with a header and every field quoted.

    Embedded quotes are doubled, values keep their white space, and every non-text
    column is written as text first so numbers use their plain decimal form. Files are
    kept small, as one with line breaks in its values can only be read by a single task.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (text.write.mode(mode).option("compression", compression).option("maxRecordsPerFile", CSV_ROWS).option("header", True).option("quoteAll", True)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8").csv(path))
    return path
