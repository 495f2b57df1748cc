"""Warehouse tables and keyed upserts.

Tables live in a catalog database as Parquet tables. Loads never overwrite a table
that the same plan reads: such an input is cut off first with a reliable checkpoint
to the shared folder, so an overwrite cannot read what it is deleting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.schemas import TableSpec
from tesserae.session import work_dir


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def reset_tables(spark: SparkSession, database: str, specs: Sequence[TableSpec],
                 location: str | None = None, create: bool = True) -> list[str]:
    """Drop the listed tables and, unless ``create`` is false, recreate them empty."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for spec in specs:
        name = qualified(database, spec.name)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if create:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
            partition = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partition}")
        names.append(name)
    return names


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def _conform(df: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Map a query result to the table's columns by position, cast to the table's types."""
    if columns is not None:
        df = df.toDF(*columns)
    types = {f.name: f.dataType for f in spec.schema.fields}
    present = set(df.columns)
    return df.select(*[(F.col(n) if n in present else F.lit(None)).cast(types[n]).alias(n)
                       for n in types])


def stage_full_refresh(df: DataFrame, database: str, spec: TableSpec) -> str:
    """Empty a staging table and reload it with the whole source."""
    name = qualified(database, spec.name)
    # Emptied first: an overwrite may replace only the partitions that the new rows touch.
    df.sparkSession.sql(f"TRUNCATE TABLE {name}")
    _conform(df, spec).write.insertInto(name)
    return name


def overwrite_partitions(df: DataFrame, path: str, columns: Sequence[str]) -> str:
    """Replace the partitions of a Parquet dataset that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
    return path


def load_fact(df: DataFrame, database: str, spec: TableSpec,
              columns: Sequence[str] | None = None, skip_loaded_keys: bool = True) -> DataFrame:
    """Append a query result to a fact table, mapped by position to ``columns``.

    With ``skip_loaded_keys`` rows whose key is already in the table are left out, so
    rerunning a load adds nothing twice. Returns the rows appended.
    """
    spark = df.sparkSession
    name = qualified(database, spec.name)
    rows = _conform(df, spec, columns)
    if skip_loaded_keys and spec.key:
        loaded = spark.table(name).select(*spec.key).where(
            F.coalesce(*[F.col(k).isNotNull() for k in spec.key]))
        # Cut the lineage to the target so the append does not read what it writes.
        work_dir(spark)
        rows = rows.join(loaded.distinct(), list(spec.key), "left_anti").checkpoint()
    rows.write.insertInto(name)
    return rows


def load_dimension(df: DataFrame, database: str, spec: TableSpec,
                   columns: Sequence[str] | None = None, mode: str = "overwrite") -> str:
    """Load a dimension table by appending or, by default, replacing its rows."""
    name = qualified(database, spec.name)
    rows = _conform(df, spec, columns)
    if mode == "overwrite":
        rows.write.insertInto(name, overwrite=True)
    else:
        rows.write.insertInto(name)
    return name


def replace_partitions(df: DataFrame, database: str, spec: TableSpec, gather: bool = True) -> str:
    """Replace the partitions of a table that ``df`` holds rows for, and no others.

    They are swapped in when all are written, so ``df`` may read the table itself. ``gather``
    brings the rows of a partition together first, for fewer files.
    """
    spark, mode = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    configured = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        return load_dimension(df.hint("rebalance", *spec.partition_by) if gather else df, database, spec)
    finally:
        spark.conf.set(mode, configured)


def replace_table(df: DataFrame, database: str, table: str) -> str:
    """Store ``df`` as the whole content of a table, which it may read itself.

    The old content stays until the new one is complete under the name ``<table>__new``.
    """
    spark, name, new = df.sparkSession, qualified(database, table), qualified(database, f"{table}__new")
    spark.sql(f"DROP TABLE IF EXISTS {new}")
    df.write.format("parquet").saveAsTable(new)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return name


def upsert_by_key(current: DataFrame | None, updates: DataFrame, key: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """Rows keyed by ``key`` where the last write wins, the last being the largest ``order``.

    ``order`` must be unique within a key for the result to be deterministic. Done as a
    max over a struct that leads with the order, which Spark aggregates partially
    before the shuffle, so a key with very many writes costs no single task more than
    its share.
    """
    rows = updates if current is None else current.unionByName(updates, allowMissingColumns=True)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in rows.columns if c not in key]
    ordered = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                       *[F.col(c) for c in payload])
    latest = rows.groupBy(*key).agg(F.max(ordered).alias("__latest"))
    return latest.select(*key, *[F.col(f"__latest.{c}").alias(c) for c in payload])
