"""Bringing the staged log in line with a new delivery of day files, changed days only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.plans.music.staging import stage_events
from tesserae.plans.output import write_and_read
from tesserae.schemas import STAGING_EVENTS_SPEC, TableSpec
from tesserae.sinks.tables import load_dimension, qualified, replace_partitions

# What each staged day holds: rows, and two sums of row hashes.
STAGED_DAYS = TableSpec("staged_days", T.StructType([
    T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("digest", T.ArrayType(T.DecimalType(38, 0)))]), key=("day",))


def digest_days(staged: DataFrame) -> DataFrame:
    """Rows and digest of each day, equal only if two days hold the same rows equally often.

    Hashes are added up, so neither the order of rows nor their files matter. Hash functions
    skip NULLs; which columns are NULL is therefore hashed as well.
    """
    columns = [c for c in staged.columns if c != "load_date"]
    values = [*[F.col(c).isNull() for c in columns], *columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("decimal(38,0)") for seed in (1, 2)]
    return staged.groupBy(F.col("load_date").alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.array(*sums).alias("digest"))


def restage_changed_days(log: DataFrame, database: str) -> DataFrame:
    """Make the staging table hold exactly the delivered log, and return what happened to each day.

    One row (day, rows_before, rows_after, change) per day in the table or the delivery.
    Only new and changed days are written; deleted days are dropped, and the files of
    unchanged days stay. The tables ``staging_events`` and ``staged_days`` must exist. A
    run that broke off is mended by the next: its days count as changed until they are done.
    """
    spark = log.sparkSession
    table = qualified(database, STAGING_EVENTS_SPEC.name)
    staged = stage_events(log)
    before, after = spark.table(qualified(database, STAGED_DAYS.name)).alias("b"), digest_days(staged).alias("a")
    same = (F.col("a.rows") == F.col("b.rows")) & F.col("a.digest").eqNullSafe(F.col("b.digest"))
    change = (F.when(F.col("b.day").isNull(), "new").when(F.col("a.day").isNull(), "deleted").when(same, "unchanged").otherwise("changed"))
    days = write_and_read(before.join(after, F.col("a.day") == F.col("b.day"), "full").select(
        F.coalesce("a.day", "b.day").alias("day"), F.coalesce("b.rows", F.lit(0)).alias("rows_before"),
        F.coalesce("a.rows", F.lit(0)).alias("rows_after"), change.alias("change"), F.col("a.digest").alias("digest")), "restaged_days")
    held = days.select("day", F.col("rows_after").alias("rows"), "digest")
    # Days about to change keep their row count, but have no digest until they are written.
    unfinished = days.select("day", F.col("rows_before").alias("rows"), F.when(F.col("change") == "unchanged", F.col("digest")).alias("digest"))
    load_dimension(unfinished.where("rows > 0"), database, STAGED_DAYS)

    written = days.where("change IN ('new', 'changed')").select(F.col("day").alias("load_date"))
    rows = staged.join(written, "load_date", "left_semi").select(*STAGING_EVENTS_SPEC.schema.names)
    replace_partitions(rows, database, STAGING_EVENTS_SPEC)
    for row in days.where("change = 'deleted'").select("day").collect():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load_date = DATE '{row.day}')")
    load_dimension(held.where("rows > 0"), database, STAGED_DAYS)
    return days.select("day", "rows_before", "rows_after", "change")
