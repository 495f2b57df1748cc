"""Quality checks of the music warehouse, as the scheduled refresh loads it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.functions import round_to_whole
from tesserae.plans.music.common import is_play, load_catalog, load_log
from tesserae.plans.music.staging import staged_values
from tesserae.plans.music.star import artists_dimension, songplays_all, songs_dimension, time_from_fact, users_from_plays
from tesserae.plans.output import write_and_read
from tesserae.plans.tennis.model import dim_players, dim_rankings, fact_matches
from tesserae.quality.checks import (
    QualityCheckError,
    check_foreign_key,
    check_max_length,
    check_non_empty,
    check_not_null,
    check_primary_key,
    raise_on_failure,
)
from tesserae.schemas import CATALOG_TEXT_COLUMNS, LOG_TEXT_COLUMNS, STAGING_EVENTS, STAGING_SONGS, TEXT_WIDTH


def scheduled_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables as the scheduled refresh builds them (time not deduplicated)."""
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    fact = songplays_all(log, catalog)
    return {
        "songplays": fact,
        "users": users_from_plays(log),
        "songs": songs_dimension(catalog),
        "artists": artists_dimension(catalog),
        "time": time_from_fact(fact, distinct=False),
    }


def check_tables_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each warehouse table; fails naming any empty table."""
    return raise_on_failure(check_non_empty(scheduled_tables(spark, root)))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the columns declared NOT NULL, with NULL keys kept as the scheduled load keeps them."""
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    fact = songplays_all(log, catalog)
    songs = songs_dimension(catalog, drop_null_keys=False)
    artists = artists_dimension(catalog, drop_null_keys=False)
    frames = [check_not_null(fact, "songplays", ["songplay_id", "start_time", "user_id"]),
              check_not_null(users_from_plays(log), "users", ["user_id"]),
              check_not_null(songs, "songs", ["song_id"]),
              check_not_null(artists, "artists", ["artist_id"])]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the declared primary keys of songplays, users, songs and time."""
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    fact = songplays_all(log, catalog)
    frames = [check_primary_key(fact, "songplays", ["songplay_id"]),
              check_primary_key(users_from_plays(log), "users", ["user_id"]),
              check_primary_key(songs_dimension(catalog), "songs", ["song_id"]),
              check_primary_key(time_from_fact(fact, distinct=True), "time", ["start_time"])]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """References of the facts and the rankings that their dimension does not hold, per column."""
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    plays, players = songplays_all(log, catalog), dim_players(spark, root)
    matches, rankings = fact_matches(spark, root), dim_rankings(spark, root)
    return reduce(DataFrame.unionByName, [
        check_foreign_key(plays, users_from_plays(log), "user_id", "user_id", "songplays"),
        check_foreign_key(plays, songs_dimension(catalog), "song_id", "song_id", "songplays"),
        check_foreign_key(plays, artists_dimension(catalog), "artist_id", "artist_id", "songplays"),
        check_foreign_key(matches, players, "winner_id", "playerId", "fact_matches"),
        check_foreign_key(matches, players, "loser_id", "playerId", "fact_matches"),
        check_foreign_key(rankings, players, "player", "playerId", "dim_rankings")])


def max_length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged text values longer than the declared width of 256 characters."""
    log = check_max_length(load_log(spark, root), "activity_log", {c: TEXT_WIDTH for c in LOG_TEXT_COLUMNS})
    cat = check_max_length(load_catalog(spark, root), "song_catalog", {c: TEXT_WIDTH for c in CATALOG_TEXT_COLUMNS})
    return log.unionByName(cat).select(
        "table_name", "check_name", "column_name", "observed", F.col("passed").cast("boolean"))


def reconcile_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Account for every log row of each day file in the songplays fact.

    Loads the fact, and fails if it holds another number of rows than the days explain.
    """
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    play = F.coalesce(is_play(), F.lit(False))
    rows = (log.groupBy("file_date", play.alias("play"), F.when(play, F.col("song")).alias("title"),
                        F.when(play, F.col("artist")).alias("artist_name"),
                        F.when(play, round_to_whole("length")).alias("seconds")).agg(F.count(F.lit(1)).alias("n")))
    records = (catalog.groupBy("title", "artist_name", round_to_whole("duration").alias("seconds"))
               .agg(F.count(F.lit(1)).alias("records")))
    total = lambda condition, value="n": F.coalesce(F.sum(F.when(condition, F.expr(value))), F.lit(0))
    known = F.col("records").isNotNull()
    days = write_and_read(
        rows.join(records, ["title", "artist_name", "seconds"], "left").groupBy("file_date")
        .agg(F.sum("n").alias("log_rows"), total(F.col("play")).alias("plays"), total(F.col("play") & known).alias("matched"),
             total(F.col("play") & ~known).alias("unmatched"), total(F.col("play"), "n * coalesce(records, 1)").alias("fact_rows")),
        "daily_load_counts")
    loaded = write_and_read(songplays_all(log, catalog), "reconciled_songplays").count()
    explained = days.agg(F.sum("fact_rows")).first()[0] or 0
    if loaded != explained:
        raise QualityCheckError(f"songplays holds {loaded} rows, but the day files explain {explained}")
    return days


def column_type_fit_music(spark: SparkSession, root: str) -> DataFrame:
    """Per staged music table and column type: how many columns and which, and raw values that don't fit."""
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    songs = {f.name: (F.col(f.name), F.col(f.name).try_cast(f.dataType)) for f in STAGING_SONGS.fields}
    return (_type_fit(log, STAGING_EVENTS, staged_values(log), "staging_events")
            .unionByName(_type_fit(catalog, STAGING_SONGS, songs, "staging_songs")))


def _type_fit(rows: DataFrame, schema: T.StructType, values: Mapping[str, tuple[Column, Column]], table: str) -> DataFrame:
    by_type: dict[str, list[str]] = {}
    for field in schema.fields:
        by_type.setdefault(field.dataType.simpleString(), []).append(field.name)
    unfit = lambda name: F.count_if(values[name][0].isNotNull() & values[name][1].isNull())
    counts = rows.agg(*[reduce(Column.__add__, map(unfit, names)).alias(kind) for kind, names in by_type.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(kind).alias("type"), F.lit(len(names)).cast("long").alias("columns"),
                 F.lit(" | ".join(sorted(names))).alias("names"), F.col(kind).alias("bad_values"))
        for kind, names in by_type.items()])))
