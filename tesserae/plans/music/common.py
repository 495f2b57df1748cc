"""Shared pieces of the music jobs: inputs, the play filter and log deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions import whole_number
from tesserae.schemas import STAGING_SONGS
from tesserae.sources import read_table

PLAY_PAGE = "NextSong"
LOG_COLUMNS = ("artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
               "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
               "userAgent", "userId", "file_date")
CATALOG_COLUMNS = ("num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
                   "artist_name", "song_id", "title", "duration", "year")
# An hour of event time: the bucket that bounds per-user ordered scans.
HOUR_MS = 3_600_000


def load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_log")


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are song plays."""
    return log.where(is_play())


def user_id() -> Column:
    """userId as an integer; '' and other non-numeric text give NULL."""
    return whole_number(F.col("userId"), "int")


def hour_bucket() -> Column:
    return F.floor(F.col("ts") / F.lit(HOUR_MS))


def catalog_typed(catalog: DataFrame) -> DataFrame:
    """The catalogue against its fixed staging schema."""
    types = {f.name: f.dataType for f in STAGING_SONGS.fields}
    return catalog.select(*[F.col(c).cast(types[c]).alias(c) for c in CATALOG_COLUMNS])
