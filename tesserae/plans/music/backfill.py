"""Giving stored plays their songs when the songs arrive after the plays.

The fact is stored in partitions by the delivery of songs that a row got its song from;
plays without a song have a partition of their own. A new delivery adds its own partition
and shrinks that of the plays without a song. All other files stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.functions import round_to_whole
from tesserae.plans.music.star import songplays_all
from tesserae.plans.output import write_and_read
from tesserae.schemas import SONG_CATALOG, SONGPLAYS, TableSpec
from tesserae.sinks.tables import load_dimension, qualified, replace_partitions, reset_tables
from tesserae.sources.files import scan_json_schema

NO_SONG = "none"
MATCH = ["song", "artist", "whole_length"]
# ``lead`` marks one row of each play, whatever the number of songs that it matched.
STORED_SONGPLAYS = TableSpec("songplays", T.StructType([
    *SONGPLAYS.schema.fields, T.StructField("song", T.StringType()), T.StructField("artist", T.StringType()),
    T.StructField("whole_length", T.DoubleType()), T.StructField("lead", T.BooleanType()),
    T.StructField("delivery", T.StringType())]), partition_by=("delivery",))


def store_plays(log: DataFrame, database: str, location: str | None = None) -> None:
    """Store every play as one without a song, replacing the fact."""
    spark = log.sparkSession
    reset_tables(spark, database, [STORED_SONGPLAYS], location=location)
    no_songs = spark.createDataFrame([], SONG_CATALOG).where(F.lit(False))  # known to be empty, so nothing is joined
    rows = songplays_all(log, no_songs, keep_match=True)
    load_dimension(rows.withColumns({"lead": F.lit(True), "delivery": F.lit(NO_SONG)}), database, STORED_SONGPLAYS, mode="append")


def add_songs(songs: DataFrame, database: str, delivery: str) -> DataFrame:
    """Match the stored plays with newly delivered songs and return the fact.

    A play gets one row per song that it matches by title, artist and whole seconds; its
    row without a song goes. ``delivery`` names the songs: a delivery that is in the fact
    isn't added again, and one that broke off halfway is completed.
    """
    spark = songs.sparkSession
    if delivery == NO_SONG:
        raise ValueError(f"{NO_SONG!r} names the plays without a song")
    fact = lambda: spark.table(qualified(database, STORED_SONGPLAYS.name))
    records = write_and_read(
        songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), round_to_whole("duration").alias("whole_length"),
                     F.col("song_id").alias("new_song"), F.col("artist_id").alias("new_artist"))
        .dropna(subset=MATCH).withColumn("record", F.monotonically_increasing_id()), "delivered_songs")
    firsts = records.groupBy(*MATCH).agg(F.min("record").alias("first"))
    waiting = fact().where(F.col("delivery") == NO_SONG)
    if fact().where(F.col("delivery") == delivery).isEmpty():
        found = fact().where("lead").join(records.join(firsts, MATCH), MATCH)
        load_dimension(found.withColumns({
            "song_id": F.col("new_song"), "artist_id": F.col("new_artist"), "delivery": F.lit(delivery),
            "lead": (F.col("delivery") == NO_SONG) & (F.col("record") == F.col("first"))}), database, STORED_SONGPLAYS, mode="append")
        # Each play that had no song has one lead row now.
        matched = fact().where((F.col("delivery") == delivery) & F.col("lead")).count()
    else:
        matched = waiting.join(firsts, MATCH, "left_semi").count()
    if matched == waiting.count():
        spark.sql(f"ALTER TABLE {qualified(database, STORED_SONGPLAYS.name)} DROP IF EXISTS PARTITION (delivery = '{NO_SONG}')")
    elif matched:
        replace_partitions(waiting.join(firsts, MATCH, "left_anti"), database, STORED_SONGPLAYS, gather=False)
    return fact().select(*SONGPLAYS.schema.names)


def backfill_songs(log: DataFrame, folders: Mapping[str, str], database: str, location: str | None = None) -> DataFrame:
    """Store the log's plays, then match them with each delivery of JSON song files in turn (name -> folder)."""
    spark = log.sparkSession
    store_plays(log, database, location)
    for name, folder in folders.items():
        fact = add_songs(scan_json_schema(spark, folder, SONG_CATALOG), database, name)
    return fact
