"""Writing a job's output under the shared folder and reading it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tesserae.session import scratch_path
from tesserae.sinks.files import sink_parquet, sink_parquet_partitioned


def write_and_read(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                   path: str | None = None, sort_by: Sequence[str] = (),
                   many_folders: bool = False) -> DataFrame:
    """Write ``df`` as Parquet (partitioned when asked) and return the written data.

    The read uses the frame's own schema, so partition columns keep their types and
    column order is preserved.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    if partition_by:
        sink_parquet_partitioned(df, target, partition_by, sort_by=sort_by, many_folders=many_folders)
    else:
        sink_parquet(df, target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)
