"""How the audience listens and returns: a cube of listening times, and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.functions import event_date
from tesserae.functions.sql import register_calendar_functions
from tesserae.plans.music.activity import once_per_position
from tesserae.plans.music.common import load_log, plays, user_id
from tesserae.plans.output import write_and_read
from tesserae.sinks.tables import sql_over_views

LISTENING_CUBE = """
SELECT weekday, hour, level, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(seconds) AS listen_seconds
FROM (SELECT epoch_dayofweek(ts) AS weekday, epoch_hour(ts) AS hour, level, user_id, coalesce(length, 0) AS seconds
      FROM counted_plays)
GROUP BY CUBE (weekday, hour, level)
"""


def listening_cube(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and seconds by weekday (0 Monday), hour and level, with all subtotals (NULL: all)."""
    register_calendar_functions(spark)
    events = once_per_position(load_log(spark, root).select(
        "sessionId", "itemInSession", "file_date", "page", "ts", "level", "length", user_id().alias("user_id")))
    return sql_over_views(spark, LISTENING_CUBE, counted_plays=plays(events))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first active in a week, how many are active each later week."""
    week = F.date_trunc("week", event_date("ts")).cast("date")
    active = (load_log(spark, root).select(user_id().alias("user_id"), week.alias("week"))
              .where(F.col("user_id").isNotNull()).distinct())
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    weekly = (active.join(first, "user_id")
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return weekly.join(size, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def similar_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every artist, the ``k`` artists most often heard in the same sessions.

    Similarity is the share of sessions holding both artists among those holding either.
    Re-sent events count once, as first delivered. Pairs are counted by the artists' numbers,
    which follow the order of their names.
    """
    events = once_per_position(load_log(spark, root).select("sessionId", "itemInSession", "file_date", "page", "artist"))
    held = plays(events).where(F.col("artist").isNotNull()).select("sessionId", "artist").distinct()
    held = write_and_read(held, "session_artists")
    artists = write_and_read(held.groupBy("artist").agg(F.count(F.lit(1)).alias("sessions")).orderBy("artist")
                             .withColumn("number", F.monotonically_increasing_id()), "numbered_artists")
    names, sessions = artists.select("number", "artist"), artists.select("number", "sessions")
    held = held.join(artists, "artist").select("sessionId", F.col("number").alias("artist"))
    x, y = held.alias("x"), held.alias("y")
    shared = (x.join(y, (F.col("x.sessionId") == F.col("y.sessionId")) & (F.col("x.artist") < F.col("y.artist")))
              .groupBy(F.col("x.artist").alias("a"), F.col("y.artist").alias("b")).agg(F.count(F.lit(1)).alias("shared_sessions")))
    either = F.col("sessions_a") + F.col("sessions_b") - F.col("shared_sessions")
    scored = (shared.join(sessions.toDF("a", "sessions_a"), "a").join(sessions.toDF("b", "sessions_b"), "b")
              .withColumn("similarity", F.col("shared_sessions") / either))
    both = F.array(F.struct(F.col("a").alias("artist"), F.col("b").alias("similar_artist")),
                   F.struct(F.col("b").alias("artist"), F.col("a").alias("similar_artist")))
    best = Window.partitionBy("artist").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "similar_artist")
    nearest = (scored.select(F.inline(both), "shared_sessions", "similarity").withColumn("place", F.row_number().over(best))
               .where(F.col("place") <= k))
    return (nearest.join(names.toDF("artist", "name"), "artist").join(names.toDF("similar_artist", "similar_name"), "similar_artist")
            .select(F.col("name").alias("artist"), F.col("similar_name").alias("similar_artist"), "shared_sessions", "similarity"))
