"""Loading the tennis archive from its CSV files, and keeping a stored model up to date."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read
from tesserae.plans.tennis.model import match_dates_dimension, matches_fact, players_dimension, rankings_dimension
from tesserae.quality.checks import check_non_empty, raise_on_failure
from tesserae.schemas import TENNIS_MATCHES, TENNIS_PLAYERS, TENNIS_RANKINGS
from tesserae.sinks.tables import overwrite_partitions
from tesserae.sources import empty_as_null, scan_csv_dir, scan_csv_headerless, scan_csv_inferred


def load_archive(spark: SparkSession, matches: str, rankings: str, players: str) -> dict[str, DataFrame]:
    """Load season files, ranking files and the player file; return the three written tables.

    Matches and rankings are read by header name, whatever the order of the columns in a
    file; the player file has no header and is read by position. Empty text becomes NULL.
    """
    tables = {
        "tennis_matches": scan_csv_dir(spark, matches, TENNIS_MATCHES),
        "tennis_rankings": scan_csv_dir(spark, rankings, TENNIS_RANKINGS),
        "tennis_players": scan_csv_headerless(spark, players, TENNIS_PLAYERS),
    }
    return {name: write_and_read(empty_as_null(rows), name) for name, rows in tables.items()}


def load_archive_inferred(spark: SparkSession, folders: Mapping[str, str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load CSV folders by table name with types inferred over all files of each.

    Returns the written tables and one report row per table and column. Some seasons have
    no value in a column, or only whole numbers; the type fits them all.
    """
    tables, reports = {}, []
    for name, folder in folders.items():
        rows, report = scan_csv_inferred(spark, folder)
        tables[name] = write_and_read(rows, name)
        reports.append(report.select(F.lit(name).alias("table_name"), "*"))
    return tables, write_and_read(reduce(DataFrame.unionByName, reports), "archive_types")


def stored_model(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four tables of the model stored under ``path``."""
    names = ("fact_matches", "dim_players", "dim_rankings", "dim_match_dates")
    return {name: spark.read.parquet(f"{path}/{name}").drop("season") for name in names}


def update_model(spark: SparkSession, path: str, matches: DataFrame, players: DataFrame, rankings: DataFrame) -> dict[str, DataFrame]:
    """Store the delivered seasons of matches, and the dimensions, in the model under ``path``.

    A season in the delivery replaces the stored one whole; other seasons stay as they are.
    So a first delivery builds the model, and applying one twice changes nothing. Fails if
    a table is empty afterwards.
    """
    season = F.floor(F.col("tourney_date") / 10000).cast("int")
    overwrite_partitions(matches_fact(matches).withColumn("season", season), f"{path}/fact_matches", ["season"])
    fact = spark.read.parquet(f"{path}/fact_matches")
    dimensions = {"dim_players": players_dimension(players), "dim_rankings": rankings_dimension(rankings),
                  "dim_match_dates": match_dates_dimension(fact)}
    for name, rows in dimensions.items():
        rows.write.mode("overwrite").parquet(f"{path}/{name}")
    tables = stored_model(spark, path)
    raise_on_failure(check_non_empty(tables))
    return tables
