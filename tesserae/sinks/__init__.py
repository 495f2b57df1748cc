"""Writers and table loads: Parquet and CSV files, warehouse tables and keyed query tables."""

from tesserae.sinks.files import sink_csv_quoted, sink_parquet, sink_parquet_partitioned
from tesserae.sinks.tables import (
    load_dimension,
    load_fact,
    overwrite_partitions,
    reset_tables,
    sql_over_views,
    stage_full_refresh,
    upsert_by_key,
)

__all__ = [
    "sink_csv_quoted", "sink_parquet", "sink_parquet_partitioned",
    "load_dimension", "load_fact", "overwrite_partitions", "reset_tables", "sql_over_views",
    "stage_full_refresh", "upsert_by_key",
]
