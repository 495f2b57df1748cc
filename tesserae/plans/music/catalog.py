"""Catalogue health: duplicated song records, songs never played, plays the catalogue misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.music.common import (
    CATALOG_COLUMNS,
    load_catalog,
    load_log,
    plays,
    user_id,
)
from tesserae.plans.music.activity import once_per_position


def _shared(column: str):
    """The value every row of the group holds, else NULL (a NULL and a value disagree)."""
    c = F.col(column)
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c))


def catalog_dedup(catalog: DataFrame) -> DataFrame:
    rows = catalog.where(F.col("song_id").isNotNull())
    return (rows.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*CATALOG_COLUMNS)).alias("versions"),
                 _shared("title").alias("title"),
                 _shared("artist_id").alias("artist_id"),
                 _shared("year").cast("int").alias("year"),
                 F.min("duration").alias("duration_min"),
                 F.max("duration").alias("duration_max")))


def never_played(log: DataFrame, catalog: DataFrame) -> DataFrame:
    songs = catalog.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_name").distinct()
    heard = plays(log).select("song", "artist").distinct()
    return songs.join(heard, (songs.title == heard.song) & (songs.artist_name == heard.artist), "left_anti")


def unmatched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    counted = once_per_position(plays(log).select(
        "sessionId", "itemInSession", "file_date", "userId", "song", "artist"))
    known = catalog.select("title", "artist_name").distinct()
    missing = counted.join(known, (counted.song == known.title) & (counted.artist == known.artist_name),
                           "left_anti")
    return (missing.groupBy("song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(user_id()).alias("listeners"))
            .orderBy(F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc()))


def song_catalog_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per song id: copies, distinct versions and the values its records agree on."""
    return catalog_dedup(load_catalog(spark, root))


def songs_never_played(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue songs that no play matches by exact title and artist name."""
    return never_played(load_log(spark, root), load_catalog(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays the catalogue does not know, per (song, artist), most played first."""
    return unmatched(load_log(spark, root), load_catalog(spark, root))


def _plain(text: Column) -> Column:
    """Lower case, without white space at the ends, inner runs of it as one blank."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def repair_catalog_matches(spark: SparkSession, root: str) -> DataFrame:
    """Plays without an exact catalogue match, with the song they mean if case and blanks are ignored.

    A song id is given only when exactly one fits.
    """
    missing = unmatched(load_log(spark, root), load_catalog(spark, root)).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull()).select("song", "artist", "plays")
    ids = (load_catalog(spark, root).groupBy(_plain(F.col("title")).alias("t"), _plain(F.col("artist_name")).alias("a"))
           .agg(F.count_distinct("song_id").alias("candidates"), F.min("song_id").alias("only")))
    return (missing.join(ids, (_plain(F.col("song")) == F.col("t")) & (_plain(F.col("artist")) == F.col("a")), "left")
            .select("song", "artist", "plays", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("only")).alias("song_id")))
