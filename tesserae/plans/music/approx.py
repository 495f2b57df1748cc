"""Approximate figures over the whole log: distinct listeners, daily users, quantiles, heavy hitters.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), merged across
tasks, and quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
fixed-size per group however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions import event_date
from tesserae.plans.music.activity import sessions
from tesserae.plans.music.common import is_play, load_log, user_id
from tesserae.plans.output import write_and_read

# Relative standard deviation asked of the distinct-count sketches.
LISTENERS_RSD = 0.01
DAILY_USERS_RSD = 0.005
# Base-2 logarithm of the entries in a theta sketch; its error is about 1 / sqrt(entries).
AUDIENCE_ENTRIES = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_LIMIT = 50


def approx_distinct_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners of every played title."""
    rows = load_log(spark, root).where(is_play()).select("song", user_id().alias("uid"))
    return (rows.where(F.col("uid").isNotNull() & F.col("song").isNotNull())
            .groupBy("song").agg(F.approx_count_distinct("uid", LISTENERS_RSD).cast("double").alias("listeners_est")))


def approx_distinct_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated daily active users per event day."""
    rows = load_log(spark, root).select(event_date("ts").alias("event_date"), user_id().alias("uid"))
    return (rows.groupBy("event_date")  # sketches skip NULLs: a day without a known user counts 0
            .agg(F.approx_count_distinct("uid", DAILY_USERS_RSD).cast("double").alias("users_est")))


def daily_audiences(log: DataFrame, path: str | None = None) -> DataFrame:
    """One stored sketch (day, audience) of the listeners active on each day."""
    rows = log.select(event_date("ts").alias("day"), user_id().alias("uid")).where(F.col("uid").isNotNull())
    sketches = rows.groupBy("day").agg(F.theta_sketch_agg("uid", AUDIENCE_ENTRIES).alias("audience"))
    return write_and_read(sketches, "daily_audiences", path=path)


def compare_audiences(stored: DataFrame) -> DataFrame:
    """Estimated listeners of both and of either of any two days, from their sketches alone."""
    first, second = stored.alias("first"), stored.alias("second")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return first.join(second, F.col("first.day") < F.col("second.day")).select(
        F.col("first.day").alias("first_day"), F.col("second.day").alias("second_day"),
        estimate(F.theta_intersection("first.audience", "second.audience")).alias("both_est"),
        estimate(F.theta_union("first.audience", "second.audience", AUDIENCE_ENTRIES)).alias("either_est"))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated common listeners of any two days."""
    return compare_audiences(daily_audiences(load_log(spark, root)))


def approx_session_listen_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds listened per session."""
    per_session = sessions(load_log(spark, root)).select("listen_seconds")
    q = per_session.agg(F.percentile_approx("listen_seconds", list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"),
                                          F.col("v").alias("value"))))


def approx_top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs with at least 1% of all plays, with their play counts, at most 50.

    Counts per (song, artist) are combined partially before the shuffle, so the heavy
    hitters themselves cost no single task more than its share; the threshold is
    compared against the total in the same plan.
    """
    rows = load_log(spark, root).where(is_play()).select("song", "artist")
    counts = rows.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    return (counts.crossJoin(total).where(F.col("plays") >= F.col("n") * HEAVY_HITTER_SHARE)
            .orderBy(F.col("plays").desc(), "song", "artist").limit(HEAVY_HITTER_LIMIT)
            .select("song", "artist", F.col("plays").cast("double").alias("plays_est")))
