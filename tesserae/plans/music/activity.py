"""Activity reports over the raw log: deduplication, lateness, daily and per-session figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.functions import epoch_ms_to_timestamp, event_date
from tesserae.operators.ordered import carry_forward, previous_in_key
from tesserae.plans.music.common import (
    LOG_COLUMNS,
    hour_bucket,
    is_play,
    load_log,
    plays,
    user_id,
)
from tesserae.session import scratch_path

# Largest gap between two events of one activity session.
SESSION_GAP_MS = 30 * 60 * 1000


def once_per_position(rows: DataFrame) -> DataFrame:
    """Count each (sessionId, itemInSession) once, keeping the earliest-delivered copy."""
    rest = [c for c in rows.columns if c not in ("sessionId", "itemInSession", "file_date")]
    first = rows.groupBy("sessionId", "itemInSession").agg(F.min(F.struct("file_date", *rest)).alias("r"))
    return first.select("sessionId", "itemInSession", *[F.col(f"r.{c}").alias(c) for c in ["file_date", *rest]])


# ---------------------------------------------------------------- duplicates and lateness

def mark_duplicates(log: DataFrame) -> DataFrame:
    """The log with the file day of the kept copy and, for every extra copy, the reason why it is one.

    Copies of one session position are few, so a window per (sessionId, itemInSession)
    stays small whatever the data's skew.
    """
    payload = [c for c in LOG_COLUMNS if c not in ("sessionId", "itemInSession", "file_date")]
    w = Window.partitionBy("sessionId", "itemInSession").orderBy("file_date", *payload)
    ranked = (log.withColumn("__rn", F.row_number().over(w))
              .withColumn("kept_file_date", F.first("file_date").over(w))
              .withColumn("__kept", F.first(F.struct(*payload)).over(w)))
    same_payload = F.col("__kept").eqNullSafe(F.struct(*payload))
    reason = (F.when(same_payload & (F.col("file_date") == F.col("kept_file_date")), F.lit("repeat"))
              .when(same_payload, F.lit("resent")).otherwise(F.lit("conflict")))
    return ranked.select(*LOG_COLUMNS, "kept_file_date", F.when(F.col("__rn") > 1, reason).alias("reason"))


def quarantine_duplicates(log: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the log as two tables in one pass; return (kept rows, extra copies with a reason).

    Under ``path``, ``quarantined=false`` is the deduplicated log and ``quarantined=true`` the quarantine.
    """
    marked = mark_duplicates(log).withColumn("quarantined", F.col("reason").isNotNull())
    marked.write.partitionBy("quarantined").parquet(path)
    written = log.sparkSession.read.schema(marked.schema).parquet(path)
    return (written.where(~F.col("quarantined")).select(*LOG_COLUMNS),
            written.where("quarantined").select(*LOG_COLUMNS, "kept_file_date", "reason"))


def duplicate_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Extra copies of log events with the reason; writes the quarantine and the deduplicated log."""
    _, extra = quarantine_duplicates(load_log(spark, root), scratch_path(spark, "log_by_quarantine"))
    return extra.select("sessionId", "itemInSession", "file_date", "kept_file_date", "reason")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in a later day's file than their event day, per (file day, event day)."""
    log = load_log(spark, root).select("file_date", event_date("ts").alias("event_date"))
    return (log.where(F.col("file_date") > F.col("event_date"))
            .groupBy("file_date", "event_date")
            .agg(F.first(F.datediff("file_date", "event_date")).cast("int").alias("days_late"),
                 F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- daily figures

def daily_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct users and guest events per (event day, page)."""
    rows = once_per_position(load_log(spark, root).select("sessionId", "itemInSession", "file_date",
                                                          "ts", "page", "userId"))
    return (rows.groupBy(event_date("ts").alias("event_date"), "page")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(user_id()).alias("users"),
                 F.count_if(F.col("userId") == F.lit("")).alias("guests")))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active listeners, paying listeners and plays per event day.

    Distinct counts are done as two-stage aggregations (first per (day, user), then per
    day) so each stage is combined partially before its shuffle.
    """
    log = load_log(spark, root).select("ts", "userId", "level", "page", "sessionId", "itemInSession")
    day = event_date("ts").alias("event_date")
    per_user = (log.select(day, user_id().alias("uid"), "level").where(F.col("uid").isNotNull())
                .groupBy("event_date", "uid").agg(F.max(F.col("level") == F.lit("paid")).alias("paid"))
                .groupBy("event_date").agg(F.count(F.lit(1)).alias("active_users"),
                                           F.count_if("paid").alias("paid_users")))
    play_rows = (log.where(is_play()).select(day, "sessionId", "itemInSession").distinct()
                 .groupBy("event_date").agg(F.count(F.lit(1)).alias("plays")))
    days = log.select(day).distinct()
    return (days.join(per_user, "event_date", "left").join(play_rows, "event_date", "left")
            .select("event_date", F.coalesce("active_users", F.lit(0)).alias("active_users"),
                    F.coalesce("paid_users", F.lit(0)).alias("paid_users"),
                    F.coalesce("plays", F.lit(0)).alias("plays")))


def user_daily_listening(spark: SparkSession, root: str) -> DataFrame:
    """Plays, seconds listened and distinct songs per (user, event day)."""
    rows = once_per_position(plays(load_log(spark, root)).select(
        "sessionId", "itemInSession", "file_date", "ts", "userId", "length", "song", "artist"))
    return (rows.select(user_id().alias("user_id"), event_date("ts").alias("event_date"),
                        "length", "song", "artist")
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id", "event_date")
            .agg(F.count(F.lit(1)).alias("plays"), F.sum(F.coalesce("length", F.lit(0.0))).alias("listen_seconds"),
                 F.count_distinct("song", "artist").alias("distinct_songs")))


# ---------------------------------------------------------------- sessions

def sessions(log: DataFrame) -> DataFrame:
    rows = once_per_position(log.select("sessionId", "itemInSession", "file_date", "ts", "userId", "page",
                                        "song", "artist", "length"))
    play = is_play()
    return (rows.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.min(user_id()).alias("user_id"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(play).alias("plays"),
                 F.count_distinct(F.when(play, F.col("song")), F.when(play, F.col("artist"))).alias("distinct_songs"),
                 epoch_ms_to_timestamp(F.min("ts")).alias("started"),
                 epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
                 F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds")))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per app session: user, events, plays, distinct songs, start, end, seconds listened."""
    return sessions(load_log(spark, root))


def activity_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each user split by more than ``gap_ms`` of inactivity.

    The previous event of the user and the start of the current session are found by
    ordered scans cut into hour buckets, so a very active user is spread over tasks.
    """
    known = log.select("sessionId", "itemInSession", "file_date", "ts", user_id().alias("user_id"),
                       is_play().alias("is_play")).where(F.col("user_id").isNotNull())
    rows = once_per_position(known).drop("file_date")
    order = ["ts", "sessionId", "itemInSession"]
    with_prev = previous_in_key(rows, ["user_id"], order, ["ts"], hour_bucket())
    starts = with_prev.withColumn(
        "__start", F.when(F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_ms), F.col("ts")))
    tagged = carry_forward(starts, ["user_id"], order, "__start", hour_bucket(), "session_start_ms")
    return (tagged.groupBy("user_id", "session_start_ms")
            .agg(F.max("ts").alias("end_ms"), F.count(F.lit(1)).alias("events"),
                 F.count_if("is_play").alias("plays"))
            .select("user_id", epoch_ms_to_timestamp("session_start_ms").alias("session_start"),
                    epoch_ms_to_timestamp("end_ms").alias("session_end"), "events", "plays"))


def user_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of every user (30 minutes of inactivity ends a session)."""
    return activity_sessions(load_log(spark, root))


# ---------------------------------------------------------------- subscription history

def level_history(log: DataFrame) -> DataFrame:
    """One row per run of consecutive events on one subscription level, per user."""
    rows = (log.select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "level")
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id", "ts", "sessionId", "itemInSession").agg(F.max("level").alias("level")))
    order = ["ts", "sessionId", "itemInSession"]
    with_prev = previous_in_key(rows, ["user_id"], order, ["level"], hour_bucket())
    starts = (with_prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
              .select("user_id", "ts", "sessionId", "itemInSession", "level"))
    # The next run's start is the previous run start in reversed order.
    reversed_rows = starts.select("user_id", "level", "ts", (-F.col("ts")).alias("rts"),
                                  (-F.col("sessionId")).alias("rsid"), (-F.col("itemInSession")).alias("ritem"))
    with_next = previous_in_key(reversed_rows, ["user_id"], ["rts", "rsid", "ritem"], ["ts"],
                                F.floor(F.col("rts") / F.lit(3_600_000)), prefix="next_")
    return with_next.select(
        "user_id", "level", epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing users dimension: one row per period on one subscription level."""
    return level_history(load_log(spark, root))


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k artists with the most plays in the whole log, with distinct listeners."""
    rows = once_per_position(plays(load_log(spark, root)).select(
        "sessionId", "itemInSession", "file_date", "artist", "userId"))
    return (rows.where(F.col("artist").isNotNull())
            .groupBy("artist").agg(F.count(F.lit(1)).alias("plays"),
                                   F.count_distinct(user_id()).alias("listeners"))
            .orderBy(F.col("plays").desc(), F.col("listeners").desc(), F.col("artist").asc())
            .limit(k))
