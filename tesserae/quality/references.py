"""Finding columns that refer to columns of other tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read
from tesserae.schemas import RAW_SCHEMAS
from tesserae.sources.tables import read_table

LEAST_COVERAGE = 0.8


def find_references(tables: dict[str, DataFrame], least: float = LEAST_COVERAGE) -> DataFrame:
    """Ordered pairs of columns of equal type where the parent holds most values of the child.

    All columns are compared in one pass: each table is reduced to its different values
    per column, and each value then lists the columns that hold it. Pairs are counted
    over these lists, of which there are few. ``coverage`` is the share of the child's
    filled rows whose value the parent has; ``least`` must be above 0.
    """
    columns = [(name, f.name, f.dataType.simpleString()) for name, df in tables.items() for f in df.schema.fields]
    number = {column[:2]: i for i, column in enumerate(columns)}

    def values(name: str, df: DataFrame) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(number[name, c]).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])
        return df.select(F.inline(cells))

    types = F.array(*[F.lit(kind) for _, _, kind in columns])
    counts = write_and_read(reduce(DataFrame.unionByName, [values(name, df) for name, df in tables.items()])
                            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")), "column_values")
    filled = F.col("value").isNotNull()
    totals = counts.groupBy("column").agg(
        F.sum(F.when(filled, F.col("n"))).alias("rows"), F.count_if(filled).alias("different"),
        (F.max(F.when(filled, F.col("n"))) == 1).alias("once"), F.bool_or(~filled).alias("has_nulls"))
    holders = (counts.where(filled).groupBy(F.get(types, "column").alias("type"), "value")
               .agg(F.sort_array(F.collect_list(F.struct("column", "n"))).alias("held")))
    together = (holders.select(F.transform("held", lambda x: x["column"]).alias("parents"), F.explode("held").alias("child"))
                .groupBy("parents", F.col("child.column").alias("child")).agg(F.sum("child.n").alias("rows"), F.count(F.lit(1)).alias("different")))
    table_of = F.array(*[F.lit(name) for name, _, _ in columns])
    column_of = F.array(*[F.lit(column) for _, column, _ in columns])
    shared = (together.select("child", F.explode("parents").alias("parent"), "rows", "different")
              .where(F.get(table_of, "child") != F.get(table_of, "parent"))
              .groupBy("child", "parent").agg(F.sum("rows").alias("found_rows"), F.sum("different").alias("found")))
    parents = totals.select(F.col("column").alias("parent"), (F.col("once") & ~F.col("has_nulls")).alias("parent_unique"))
    named = (shared.join(totals.withColumnRenamed("column", "child"), "child").join(parents, "parent")
             .withColumn("coverage", F.col("found_rows") / F.col("rows")).where(F.col("coverage") >= least))
    return named.select(F.get(table_of, "child").alias("child_table"), F.get(column_of, "child").alias("child_column"),
                        F.get(table_of, "parent").alias("parent_table"), F.get(column_of, "parent").alias("parent_column"),
                        "coverage", (F.col("different") - F.col("found")).alias("missing_values"), "parent_unique")


def find_table_references(spark: SparkSession, root: str) -> DataFrame:
    """References between the raw tables, near misses included."""
    return find_references({name: read_table(spark, root, name) for name in RAW_SCHEMAS})
