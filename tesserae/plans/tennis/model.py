"""The tennis star schema: match fact, player, ranking and date dimensions, and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions import calendar_parts, parse_yyyymmdd, weekday_monday0
from tesserae.operators.relational import describe_columns, drop_columns, drop_incomplete
from tesserae.plans.output import write_and_read
from tesserae.quality.checks import check_min_rows as min_rows_check, raise_on_failure
from tesserae.schemas import MATCH_DETAIL_COLUMNS
from tesserae.session import scratch_path
from tesserae.sources import read_table

PLAYER_COLUMNS = ("playerId", "firstName", "lastName", "hand", "bornDate", "country")
PLAYER_REQUIRED = ("firstName", "lastName", "hand", "bornDate", "country")
# (table, compact date column) pairs checked for real calendar dates.
DATE_COLUMNS = (("tennis_players", "bornDate"), ("tennis_rankings", "ranking_date"),
                ("tennis_matches", "tourney_date"))


def load_matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tennis_matches")


def load_players(spark: SparkSession, root: str) -> DataFrame:
    """Players, named by position as in the headerless master file."""
    raw = read_table(spark, root, "tennis_players")
    return raw.select(*raw.columns[:len(PLAYER_COLUMNS)]).toDF(*PLAYER_COLUMNS)


def load_rankings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tennis_rankings")


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One row per (tourney_id, match_num); copies of a match agree in every column."""
    return matches.dropDuplicates(["tourney_id", "match_num"])


def counted_matches(matches: DataFrame) -> DataFrame:
    """Distinct matches without walkovers."""
    return distinct_matches(matches).where(F.col("score") != F.lit("W/O"))


# ---------------------------------------------------------------- model tables

def matches_fact(matches: DataFrame) -> DataFrame:
    return (drop_columns(matches, MATCH_DETAIL_COLUMNS)
            .withColumn("ts_tourneyDate", parse_yyyymmdd("tourney_date")))


def players_dimension(players: DataFrame) -> DataFrame:
    return drop_incomplete(players, PLAYER_REQUIRED).withColumn("ts_bornDate", parse_yyyymmdd("bornDate"))


def rankings_dimension(rankings: DataFrame) -> DataFrame:
    return (drop_incomplete(rankings, ["points"]).select("ranking_date", "rank", "player", "points")
            .withColumn("ts_rankingDate", parse_yyyymmdd("ranking_date")))


def match_dates_dimension(fact: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return (fact.select(F.col("ts_tourneyDate").alias("ts")).distinct()
            .select("ts", *calendar_parts(ts, hour=False), weekday_monday0(ts).alias("dayofweek")))


def fact_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches without the seventeen per-player detail columns, plus the tournament timestamp."""
    return matches_fact(load_matches(spark, root))


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    """Players with both names, hand, birth date and country, plus the birth timestamp."""
    return players_dimension(load_players(spark, root))


def dim_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Ranking rows with points, plus the ranking timestamp."""
    return rankings_dimension(load_rankings(spark, root))


def dim_match_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tournament dates with day, ISO week, month, year and Monday-zero weekday."""
    return match_dates_dimension(matches_fact(load_matches(spark, root)))


def model_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    fact = matches_fact(load_matches(spark, root))
    return {
        "fact_matches": fact,
        "dim_players": players_dimension(load_players(spark, root)),
        "dim_rankings": rankings_dimension(load_rankings(spark, root)),
        "dim_match_dates": match_dates_dimension(fact),
    }


# ---------------------------------------------------------------- queries

WIN_COLUMNS = ("tourney_id", "ts_tourneyDate", "tourney_name", "tourney_level", "score",
               "firstName", "lastName", "hand", "country")


def wins_of_country(fact: DataFrame, players: DataFrame, country: str) -> DataFrame:
    chosen = players.where(F.col("country") == F.lit(country))
    return fact.join(chosen, fact.winner_id == chosen.playerId).select(*WIN_COLUMNS, "playerId")


def wins_by_country(spark: SparkSession, root: str, country: str = "COL") -> DataFrame:
    """Matches won by a country's players, by last name descending."""
    t = model_tables(spark, root)
    return (wins_of_country(t["fact_matches"], t["dim_players"], country).select(*WIN_COLUMNS)
            .orderBy(F.col("lastName").desc()))


def wins_with_rankings(spark: SparkSession, root: str, country: str = "COL") -> DataFrame:
    """Each win of a country's players paired with every ranking of the winner (no date condition)."""
    t = model_tables(spark, root)
    wins = wins_of_country(t["fact_matches"], t["dim_players"], country)
    ranks = t["dim_rankings"].select("player", "rank", "ranking_date")
    return (wins.join(ranks, wins.playerId == ranks.player)
            .select(*WIN_COLUMNS, "rank", "ranking_date").orderBy(F.col("lastName").desc()))


# ---------------------------------------------------------------- checks and profiles

def check_min_rows(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Row count of each model table against a minimum; fails naming any table below it."""
    result = min_rows_check(model_tables(spark, root), n)
    return raise_on_failure(result)


def type_fit(tables: dict[str, DataFrame], sources: dict[str, tuple[str, str]]) -> DataFrame:
    """Columns per (table, type) and, for timestamps, dates that failed to parse.

    ``sources`` maps a table to its (derived timestamp, source yyyyMMdd column).
    """
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for name, df in tables.items():
        by_type: dict[str, list[str]] = {}
        for field in df.schema.fields:
            by_type.setdefault(field.dataType.simpleString(), []).append(field.name)
        for type_name, names in by_type.items():
            row = spark.range(1).select(F.lit(name).alias("table_name"), F.lit(type_name).alias("type"),
                                        F.lit(len(names)).cast("bigint").alias("columns"),
                                        F.lit(" | ".join(sorted(names))).alias("names"))
            if type_name == "timestamp" and name in sources:
                derived, source = sources[name]
                bad = df.agg(F.count_if(F.col(derived).isNull() & F.col(source).isNotNull()).alias("bad_values"))
                row = row.crossJoin(bad)
            else:
                row = row.withColumn("bad_values", F.lit(0).cast("bigint"))
            frames.append(row)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_type_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per model table and column type: how many columns and which, plus unparsable dates."""
    t = model_tables(spark, root)
    # The date dimension has no source column: its NULL date row stands for invalid tournament dates.
    dates = t["dim_match_dates"].withColumn(
        "__source", F.when(F.col("ts").isNull(), F.lit(None)).otherwise(F.lit(0)))
    invalid = t["fact_matches"].agg(F.count_if(F.col("ts_tourneyDate").isNull()
                                               & F.col("tourney_date").isNotNull()).alias("n"))
    fit = type_fit({k: v for k, v in t.items() if k != "dim_match_dates"},
                   {"fact_matches": ("ts_tourneyDate", "tourney_date"),
                    "dim_players": ("ts_bornDate", "bornDate"),
                    "dim_rankings": ("ts_rankingDate", "ranking_date")})
    date_fit = type_fit({"dim_match_dates": dates.drop("__source")}, {})
    date_fit = (date_fit.crossJoin(invalid)
                .withColumn("bad_values", F.when(F.col("type") == F.lit("timestamp"),
                                                 F.least(F.col("n"), F.lit(1)).cast("bigint"))
                            .otherwise(F.col("bad_values"))).drop("n"))
    return fit.unionByName(date_fit)


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [describe_columns(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column of the raw tennis tables."""
    return profile({"tennis_players": read_table(spark, root, "tennis_players"),
                    "tennis_rankings": load_rankings(spark, root),
                    "tennis_matches": load_matches(spark, root)})


def orphan_match_winners(spark: SparkSession, root: str) -> DataFrame:
    """Match winners with no players-dimension row, and whether cleaning removed them."""
    matches = load_matches(spark, root)
    players = load_players(spark, root)
    kept = players_dimension(players).select(F.col("playerId").alias("winner_id"))
    known = players.select(F.col("playerId").alias("winner_id"), F.lit(True).alias("known")).distinct()
    wins = (matches.where(F.col("winner_id").isNotNull()).groupBy("winner_id")
            .agg(F.count(F.lit(1)).alias("matches")))
    return (wins.join(kept, "winner_id", "left_anti").join(known, "winner_id", "left")
            .select("winner_id", "matches",
                    F.when(F.col("known"), F.lit("cleaned")).otherwise(F.lit("absent")).alias("reason")))


def invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each tennis table whose compact date is not a real calendar date."""
    frames = []
    for table, column in DATE_COLUMNS:
        df = read_table(spark, root, table)
        bad = df.where(F.col(column).isNotNull() & parse_yyyymmdd(column).isNull())
        frames.append(bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 F.col(column).cast("bigint").alias("value"),
                                 F.to_json(F.struct(*df.columns)).alias("row")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def invalid_date_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid yyyyMMdd values per table and column with the rows holding them; writes the offending rows."""
    written = write_and_read(invalid_dates(spark, root), "date_quarantine", ("table_name",))
    return (written.groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def match_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Match numbers occurring more than once, and whether the copies are identical."""
    matches = load_matches(spark, root)
    return (matches.groupBy("tourney_id", "match_num")
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.count_distinct(F.md5(F.to_json(F.struct(*matches.columns)))) == 1).alias("identical"))
            .where(F.col("copies") > 1))


def build_tennis_model(spark: SparkSession, root: str, n: int = 1, country: str = "COL",
                       out: str | None = None) -> DataFrame:
    """Load, profile, clean and model the tennis data, check it, and answer the country queries.

    Returns the match fact. The profiles, type report, quality result and query answers
    are written next to the model tables under ``out``, by default a fresh folder.
    """
    out = out or scratch_path(spark, "tennis_model")
    matches, players, rankings = load_matches(spark, root), load_players(spark, root), load_rankings(spark, root)
    raw = {"tennis_players": players, "tennis_rankings": rankings, "tennis_matches": matches}
    tables = model_tables(spark, root)
    before = profile(raw)
    after = profile({"dim_players": tables["dim_players"], "dim_rankings": tables["dim_rankings"],
                     "fact_matches": tables["fact_matches"]})
    raise_on_failure(min_rows_check(tables, n))
    types = column_type_fit(spark, root)
    wins = wins_by_country(spark, root, country)
    wins_ranked = wins_with_rankings(spark, root, country)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    before.write.mode("overwrite").parquet(f"{out}/profile_before")
    after.write.mode("overwrite").parquet(f"{out}/profile_after")
    types.write.mode("overwrite").parquet(f"{out}/column_types")
    wins.write.mode("overwrite").parquet(f"{out}/wins_by_country")
    wins_ranked.write.mode("overwrite").parquet(f"{out}/wins_with_rankings")
    return tables["fact_matches"]
