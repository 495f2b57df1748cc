"""Staging: typed copies of the raw log with warehouse column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.functions import epoch_ms_to_timestamp, whole_number
from tesserae.plans.music.common import load_log
from tesserae.plans.output import write_and_read
from tesserae.schemas import ACTIVITY_LOG, STAGED_LOG_NAMES, STAGING_EVENTS, STAGING_SONGS
from tesserae.session import scratch_path
from tesserae.sinks.tables import overwrite_partitions
from tesserae.sources import empty_as_null, scan_csv_dir, stage_json_by_name, stage_json_by_path
from tesserae.sources.changing import FILE_DAY, describe_fields, read_fields, scan_json_variant


# JSON path in a day file -> raw log column; the day itself is in the file's name or folder.
LOG_FIELDS = T.StructType([f for f in ACTIVITY_LOG.fields if f.name != "file_date"])
LOG_PATHS = {f"$.{name}": name for name in LOG_FIELDS.names}


def staged_values(log: DataFrame) -> dict[str, tuple[Column, Column]]:
    """Staged column -> (raw value, typed value); raw fields are found by name, ignoring case."""
    by_lower = {c.lower(): c for c in log.columns}
    types = {f.name: f.dataType for f in STAGING_EVENTS.fields}
    values = {}
    for raw_lower, staged in STAGED_LOG_NAMES.items():
        source = F.col(by_lower[raw_lower]) if raw_lower in by_lower else F.lit(None)
        if staged == "user_id":
            value = whole_number(source.cast("string"), "int")
        elif staged == "ts":
            value = epoch_ms_to_timestamp(source)
        else:
            value = source.try_cast(types[staged])
        values[staged] = source, value
    return values


def stage_events(log: DataFrame) -> DataFrame:
    """Map raw fields to staged columns and type them.

    Text is copied unchanged; user ids that are not whole numbers and integers that do
    not fit become NULL rather than failing the load; epoch milliseconds become
    timestamps with their milliseconds.
    """
    return log.select(*[value.alias(name) for name, (_, value) in staged_values(log).items()])


def staged_log(staged: DataFrame) -> DataFrame:
    """A staged table under the raw log's column names and types, as the star schema reads it."""
    raw = {name.lower(): name for name in ACTIVITY_LOG.names}
    columns = {column: F.col(column) for column in STAGED_LOG_NAMES.values()}
    columns |= {"ts": F.unix_millis("ts"), "user_id": F.col("user_id").cast("string")}
    return staged.select(*[columns[column].alias(raw[name]) for name, column in STAGED_LOG_NAMES.items()])


def _write_staged(staged: DataFrame, target: str) -> DataFrame:
    # A full refresh replaces every day, including days the new input no longer has.
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("load_date").parquet(target))
    return staged.sparkSession.read.schema(STAGING_EVENTS).parquet(target).select(*STAGING_EVENTS.names)


def stage_activity_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stage the whole log as a typed copy, repeats kept, written partitioned by load date."""
    return _write_staged(stage_events(load_log(spark, root)), path or scratch_path(spark, "staging_events_full"))


def stage_log_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stage the day files under a folder, JSON lines (*.json) and CSV (*.csv) alike, compressed or not, repeats kept.

    The load date is the last yyyy-MM-dd in the file's name or its folder's. Empty text
    becomes NULL, so a row looks the same whichever format brought it.
    """
    rows = (stage_json_by_path(spark, folder, LOG_PATHS, LOG_FIELDS, glob="*.json*", file_column="__file")
            .unionByName(scan_csv_dir(spark, folder, LOG_FIELDS, glob="*.csv*", file_column="__file")))
    day = F.regexp_extract("__file", FILE_DAY, 1).try_cast("date")
    staged = empty_as_null(stage_events(rows.withColumn("file_date", day).drop("__file")))
    return _write_staged(staged, path or scratch_path(spark, "staging_events_files"))


def stage_changing_log_files(spark: SparkSession, folder: str, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage JSON day files whose fields were added, dropped or retyped over time.

    Returns the staged log and a report of the fields: the JSON types found, each with its
    first and last day. Numbers have the same value whether written as number or text.
    """
    records = scan_json_variant(spark, folder)
    report = write_and_read(describe_fields(records), "log_fields", path=path and f"{path}/fields")
    found = {row.field.lower(): row.field for row in report.select("field").distinct().collect()}
    log = records.select(F.col("day").alias("file_date"), *[c.alias(n) for n, c in read_fields(records, found, LOG_FIELDS).items()])
    return _write_staged(stage_events(log), f"{path}/log" if path else scratch_path(spark, "staging_events_changing")), report


def stage_song_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stage the song files under a folder, matching JSON keys to columns by name, ignoring case."""
    return write_and_read(stage_json_by_name(spark, folder, STAGING_SONGS), "staging_songs_files", path=path)


def stage_log_day(spark: SparkSession, root: str, day: str | None = None, path: str | None = None) -> DataFrame:
    """Stage one day's file into its own partition, replacing only that day.

    ``day`` defaults to the latest file date. ``path`` names the staging table to keep from
    run to run; rerunning a day gives the same partition and leaves other days untouched.
    Without it the day is staged in a table of its own.
    """
    target = path or scratch_path(spark, "staging_events_daily")
    log = load_log(spark, root)
    if day is None:
        chosen = log.agg(F.max("file_date").alias("file_date"))
    else:
        chosen = spark.range(1).select(F.to_date(F.lit(day)).alias("file_date"))
    rows = stage_events(log.join(chosen, "file_date", "left_semi"))
    overwrite_partitions(rows, target, ["load_date"])
    written = spark.read.schema(STAGING_EVENTS).parquet(target).select(*STAGING_EVENTS.names)
    return (written.join(chosen.select(F.col("file_date").alias("load_date")), "load_date", "left_semi")
            .select(*STAGING_EVENTS.names))
