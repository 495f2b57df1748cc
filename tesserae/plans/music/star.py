"""The listening star schema: songplays fact variants and the four dimensions.

Two fact variants exist. The *matched* fact keeps distinct plays found in the
catalogue by exact title and artist, with millisecond times. The *all plays* fact
keeps every play, matched or not, on a three-part match that also compares whole-
second durations, with an MD5 play id and second-resolution times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    round_to_whole,
    surrogate_key,
    weekday_monday0,
    weekday_sunday0,
)
from tesserae.plans.music.common import load_catalog, load_log, plays, user_id
from tesserae.plans.output import write_and_read
from tesserae.sinks.tables import upsert_by_key


# ---------------------------------------------------------------- facts

def songplays_matched(log: DataFrame, catalog: DataFrame, epoch_ms: bool = False,
                      keep_title: bool = False) -> DataFrame:
    """Distinct plays that match a catalogue row on title = song and artist_name = artist.

    With ``epoch_ms`` the start time stays epoch milliseconds (the lake layout); with
    ``keep_title`` the matched title is carried along for title reports.
    """
    songs = catalog.select("title", "artist_name", "song_id", "artist_id").distinct()
    p = plays(log).select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist")
    joined = p.join(songs, (p.song == songs.title) & (p.artist == songs.artist_name), "inner")
    start = F.col("ts") if epoch_ms else epoch_ms_to_timestamp("ts")
    return joined.select(
        start.alias("start_time"),
        user_id().alias("user_id") if not epoch_ms else F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        (F.col("sessionId") if epoch_ms else F.col("sessionId").cast("int")).alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"),
        *([F.col("title")] if keep_title else []),
    ).distinct()


def songplays_all(log: DataFrame, catalog: DataFrame, id_name: str = "songplay_id",
                  keep_match: bool = False) -> DataFrame:
    """Every play row, repeats kept, left-joined on title, artist and whole-second duration.

    With ``keep_match`` the play's own song, artist and whole length are carried along.
    """
    songs = catalog.select("title", "artist_name", round_to_whole("duration").alias("whole_duration"),
                           "song_id", "artist_id")
    p = (plays(log).select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist",
                           round_to_whole("length").alias("whole_length")))
    joined = p.join(songs, (p.song == songs.title) & (p.artist == songs.artist_name)
                    & (p.whole_length == songs.whole_duration), "left")
    start = epoch_ms_to_second("ts")
    return joined.select(
        surrogate_key(F.col("sessionId"), start).alias(id_name),
        start.alias("start_time"),
        user_id().alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").cast("int").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"),
        *(["song", "artist", "whole_length"] if keep_match else []),
    )


def fact_songplays_matched(spark: SparkSession, root: str) -> DataFrame:
    """Songplays fact of distinct catalogue-matched plays, millisecond start times."""
    return songplays_matched(load_log(spark, root), load_catalog(spark, root))


def fact_songplays_all(spark: SparkSession, root: str) -> DataFrame:
    """Songplays fact of every play with a hashed id and whole-second start times."""
    return songplays_all(load_log(spark, root), load_catalog(spark, root))


# ---------------------------------------------------------------- dimensions

def users_from_plays(log: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) among plays; a level change gives two rows."""
    return plays(log).select(user_id().alias("user_id"), F.col("firstName").alias("first_name"),
                             F.col("lastName").alias("last_name"), "gender", "level").distinct()


def users_latest(log: DataFrame) -> DataFrame:
    """One row per user with the profile of the latest event (ts, sessionId, itemInSession)."""
    rows = (log.select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession",
                       F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                       "gender", "level")
            .where(F.col("user_id").isNotNull()))
    latest = upsert_by_key(None, rows, ["user_id"], ["ts", "sessionId", "itemInSession"])
    spans = rows.groupBy("user_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return (latest.join(spans, "user_id")
            .select("user_id", "first_name", "last_name", "gender", "level",
                    epoch_ms_to_timestamp("lo").alias("first_seen"),
                    epoch_ms_to_timestamp("hi").alias("last_seen")))


def songs_dimension(catalog: DataFrame, drop_null_keys: bool = True) -> DataFrame:
    rows = catalog.where(F.col("song_id").isNotNull()) if drop_null_keys else catalog
    return rows.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                       "duration").distinct()


def artists_dimension(catalog: DataFrame, drop_null_keys: bool = True) -> DataFrame:
    rows = catalog.where(F.col("artist_id").isNotNull()) if drop_null_keys else catalog
    return rows.select("artist_id", F.col("artist_name").alias("name"),
                       F.col("artist_location").alias("location"),
                       F.col("artist_latitude").alias("latitude"),
                       F.col("artist_longitude").alias("longitude")).distinct()


def time_from_fact(fact: DataFrame, distinct: bool = True) -> DataFrame:
    """Calendar parts of the fact's start times, weekday 0 = Sunday."""
    times = fact.select("start_time")
    if distinct:
        times = times.distinct()
    return times.select("start_time", *calendar_parts("start_time"),
                        weekday_sunday0("start_time").alias("weekday"))


def time_from_events(log: DataFrame) -> DataFrame:
    """Calendar parts of every distinct play time, keyed by epoch ms, weekday 0 = Monday."""
    t = epoch_ms_to_timestamp("start_time")
    return (plays(log).select(F.col("ts").alias("start_time")).distinct()
            .select("start_time", *calendar_parts(t), weekday_monday0(t).alias("dayofweek")))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: distinct profile rows seen in plays."""
    return users_from_plays(load_log(spark, root))


def dim_users_latest(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension with one row per user from the latest event."""
    return users_latest(load_log(spark, root))


def dim_songs(spark: SparkSession, root: str, partition_by=("year", "artist_id")) -> DataFrame:
    """Songs dimension, written partitioned by year and artist and read back."""
    songs = songs_dimension(load_catalog(spark, root))
    return write_and_read(songs, "dim_songs", partition_by, many_folders=True)


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension with warehouse column names."""
    return artists_dimension(load_catalog(spark, root))


def dim_time_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the matched fact's distinct start times."""
    return time_from_fact(songplays_matched(load_log(spark, root), load_catalog(spark, root)))


def dim_time_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of every distinct play time, written partitioned by year and month."""
    return write_and_read(time_from_events(load_log(spark, root)), "dim_time", ("year", "month"))
