"""Keeping the stored player dashboard up to date, season by season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.plans.tennis.records import season_dashboard
from tesserae.schemas import TENNIS_MATCHES, TENNIS_RANKINGS, TableSpec
from tesserae.sinks.tables import load_dimension, qualified, replace_partitions

_SEASON = T.StructField("season", T.IntegerType())
_COUNTS = ("wins", "losses", "titles", "top10_wins", "best_rank", "year_end_rank", "rank_change")
MATCHES = TableSpec("matches", T.StructType([*TENNIS_MATCHES.fields, _SEASON]), key=("tourney_id", "match_num"), partition_by=("season",))
RANKINGS = TableSpec("rankings", T.StructType([*TENNIS_RANKINGS.fields, _SEASON]), key=("player", "ranking_date"), partition_by=("season",))
DASHBOARD = TableSpec("player_dashboard", T.StructType([
    T.StructField("player_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in ("first_name", "last_name", "country")],
    *[T.StructField(c, T.LongType()) for c in _COUNTS], _SEASON]), key=("player_id", "season"), partition_by=("season",))
DASHBOARD_TABLES = (MATCHES, RANKINGS, DASHBOARD)


def _add_new(rows: DataFrame, date: str, database: str, spec: TableSpec) -> set[int]:
    """Append the rows whose key isn't stored yet; return the seasons of all rows."""
    season = F.floor(F.col(date) / 10000).cast("int")
    rows = rows.dropDuplicates(list(spec.key)).withColumn("season", season).where(F.col("season").isNotNull())
    seasons = {row.season for row in rows.select("season").distinct().collect()}
    stored = rows.sparkSession.table(qualified(database, spec.name)).where(F.col("season").isin(*seasons))
    load_dimension(rows.join(stored.select(*spec.key), list(spec.key), "left_anti"), database, spec, mode="append")
    return seasons


def update_dashboard(matches: DataFrame, players: DataFrame, rankings: DataFrame, database: str) -> DataFrame:
    """Bring newly arrived matches and rankings into the stored dashboard and return it.

    The ``DASHBOARD_TABLES`` must exist; a first delivery fills them. Only the seasons that
    the delivery mentions are computed again, and the season after each delivered ranking,
    whose rank change depends on it. Rows that have arrived before change nothing. Names
    come from ``players``, which holds all players; seasons that aren't computed again keep theirs.
    """
    spark = matches.sparkSession
    ranked = _add_new(rankings, "ranking_date", database, RANKINGS)
    changed = _add_new(matches, "tourney_date", database, MATCHES) | ranked | {season + 1 for season in ranked}
    within = lambda spec, seasons: spark.table(qualified(database, spec.name)).where(F.col("season").isin(*seasons)).drop("season")
    rows = season_dashboard(within(MATCHES, changed), players, within(RANKINGS, changed | {season - 1 for season in changed}))
    replace_partitions(rows.where(F.col("season").isin(*changed)), database, DASHBOARD)
    return spark.table(qualified(database, DASHBOARD.name)).select(
        "player_id", "season", "first_name", "last_name", "country", *_COUNTS)
