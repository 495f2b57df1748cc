"""Reports over the matched songplays fact: who plays, what, where and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions import weekday_sunday0
from tesserae.operators.relational import top_k_by_count
from tesserae.plans.music.common import load_catalog, load_log, plays, user_id
from tesserae.plans.music.star import songplays_matched, users_from_plays
from tesserae.sinks.tables import upsert_by_key


def _fact(spark: SparkSession, root: str, keep_title: bool = False) -> DataFrame:
    return songplays_matched(load_log(spark, root), load_catalog(spark, root), keep_title=keep_title)


def plays_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays per user with first name and gender, most active first.

    Names come from the user's latest play, taken once per user so a user seen on two
    levels is not counted twice.
    """
    log = load_log(spark, root)
    counts = (songplays_matched(log, load_catalog(spark, root)).where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("plays")))
    names = upsert_by_key(
        None,
        plays(log).select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "file_date",
                          F.col("firstName").alias("first_name"), "gender").where(F.col("user_id").isNotNull()),
        ["user_id"], ["ts", "sessionId", "itemInSession", "file_date"])
    return (counts.join(names, "user_id", "left")
            .select("plays", "user_id", "first_name", "gender")
            .orderBy(F.col("plays").desc(), F.col("user_id").asc()))


def users_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per gender among users who played songs."""
    return (users_from_plays(load_log(spark, root)).groupBy("gender")
            .agg(F.count_distinct("user_id").alias("users")))


def top_songs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most played catalogue titles."""
    return top_k_by_count(_fact(spark, root, keep_title=True), "title", k)


def top_locations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k listener locations with the most plays."""
    return top_k_by_count(_fact(spark, root), "location", k)


def top_hours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k busiest hours of the day (UTC)."""
    return top_k_by_count(_fact(spark, root), F.hour("start_time").cast("int"), k, key_alias="hour")


def top_user_agents(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most common raw user-agent strings."""
    return top_k_by_count(_fact(spark, root), "user_agent", k)


def plays_per_month_day(spark: SparkSession, root: str) -> DataFrame:
    """Plays per day of the month (UTC), by day."""
    return (_fact(spark, root).groupBy(F.dayofmonth("start_time").cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("day"))


def plays_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays per weekday (UTC), Sunday = 0, by weekday."""
    return (_fact(spark, root).groupBy(weekday_sunday0("start_time").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("weekday"))
