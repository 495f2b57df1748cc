"""Match-winner prediction from what was known before each match."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read
from tesserae.plans.tennis.model import counted_matches, load_matches, load_rankings
from tesserae.plans.tennis.records import rankings_as_of

SPLIT_DATE = 20160101
# Rank assumed for a player without one: behind every ranked player.
UNRANKED = 2000.0


def match_features(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """One row per counted match, oriented on the smaller player id (player_a)."""
    m = counted_matches(matches)
    as_of = rankings_as_of(matches, rankings).select("tourney_id", "match_num", F.col("winner_rank").alias("w_asof"),
                                                     F.col("loser_rank").alias("l_asof"))
    m = m.join(as_of, ["tourney_id", "match_num"], "left")
    a_won = F.col("winner_id") < F.col("loser_id")

    def side(winner_col, loser_col):
        return F.when(a_won, F.col(winner_col)).otherwise(F.col(loser_col)), \
            F.when(a_won, F.col(loser_col)).otherwise(F.col(winner_col))

    a_rank, b_rank = side("winner_rank", "loser_rank")
    a_pts, b_pts = side("winner_rank_points", "loser_rank_points")
    a_asof, b_asof = side("w_asof", "l_asof")
    a_age, b_age = side("winner_age", "loser_age")
    a_ht, b_ht = side("winner_ht", "loser_ht")

    def log_rank(c):
        return F.log(F.coalesce(c.cast("double"), F.lit(UNRANKED)))

    return m.select(
        "tourney_id", "match_num", "tourney_date",
        F.least("winner_id", "loser_id").alias("player_a"), F.greatest("winner_id", "loser_id").alias("player_b"),
        a_won.alias("a_won"),
        (log_rank(b_rank) - log_rank(a_rank)).alias("rank_edge"),
        (log_rank(b_asof) - log_rank(a_asof)).alias("asof_rank_edge"),
        (F.log1p(F.coalesce(a_pts.cast("double"), F.lit(0.0))) - F.log1p(F.coalesce(b_pts.cast("double"), F.lit(0.0))))
        .alias("points_edge"),
        F.coalesce(a_age - b_age, F.lit(0.0)).alias("age_gap"),
        F.coalesce((a_ht - b_ht).cast("double"), F.lit(0.0)).alias("height_gap"),
        (a_rank.isNull().cast("double") - b_rank.isNull().cast("double")).alias("unranked_gap"),
    )


def outcome_predictions(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    # Stored, as scaling, fitting and predicting each read the features.
    data = write_and_read(match_features(matches, rankings), "match_features").withColumn("label", F.col("a_won").cast("double"))
    features = ["rank_edge", "asof_rank_edge", "points_edge", "age_gap", "height_gap", "unranked_gap"]
    train = data.where(F.col("tourney_date") < SPLIT_DATE)
    test = data.where(F.col("tourney_date") >= SPLIT_DATE)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]).fit(train)
    return model.transform(test).select(
        "tourney_id", "match_num", "player_a", "player_b", "a_won",
        vector_to_array("probability")[1].alias("p_a_wins"))


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on matches before 2016, predict the winners of later matches."""
    return outcome_predictions(load_matches(spark, root), load_rankings(spark, root))
