"""Churn risk of listeners from their activity, scored for held-out users."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.music.common import load_log, user_id

CHURN_PAGE = "Cancellation Confirmation"
# Pages that reveal the outcome itself; features never look at them.
OUTCOME_PAGES = ("Cancel", CHURN_PAGE)
# Activity pages counted per user, as shares of the user's events.
ACTIVITY_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
                  "Downgrade", "Submit Downgrade", "Upgrade", "Submit Upgrade", "Help", "Error", "Settings",
                  "Logout", "Home", "About")
DAY_MS = 86_400_000
HOLDOUT_MOD = 5


def churn_features(log: DataFrame) -> DataFrame:
    """One row per user: the label and activity features (outcome pages excluded)."""
    rows = log.select(user_id().alias("user_id"), "page", "ts", "sessionId", "level", "length",
                      "registration").where(F.col("user_id").isNotNull())
    labels = rows.groupBy("user_id").agg(F.max(F.col("page") == F.lit(CHURN_PAGE)).alias("churned"))
    active = rows.where(~F.col("page").isin(*OUTCOME_PAGES))
    log_end = active.agg(F.max("ts").alias("log_end"))
    counts = [F.count_if(F.col("page") == F.lit(p)).alias(f"n_{i}") for i, p in enumerate(ACTIVITY_PAGES)]
    per_user = active.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("sessionId").alias("sessions"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg((F.col("level") == F.lit("paid")).cast("double")).alias("paid_share"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
        F.min("registration").alias("registration"), *counts)
    features = per_user.crossJoin(log_end).select(
        "user_id",
        F.log1p("events").alias("log_events"),
        F.log1p("sessions").alias("log_sessions"),
        ((F.col("log_end") - F.col("last_ts")) / DAY_MS).alias("days_since_last"),
        ((F.col("last_ts") - F.col("first_ts")) / DAY_MS).alias("active_days"),
        ((F.col("log_end") - F.coalesce("registration", "first_ts")) / DAY_MS).alias("tenure_days"),
        "paid_share",
        (F.col("events") / (F.greatest((F.col("last_ts") - F.col("first_ts")) / DAY_MS, F.lit(1.0)))).alias("events_per_day"),
        F.log1p("seconds").alias("log_seconds"),
        *[(F.col(f"n_{i}") / F.col("events")).alias(f"share_{i}") for i in range(len(ACTIVITY_PAGES))])
    return labels.join(features, "user_id", "left").na.fill(0.0)


def churn_scores(log: DataFrame) -> DataFrame:
    data = churn_features(log)
    feature_cols = [c for c in data.columns if c not in ("user_id", "churned")]
    data = data.withColumn("label", F.col("churned").cast("double"))
    train = data.where(F.col("user_id") % HOLDOUT_MOD != 0)
    test = data.where(F.col("user_id") % HOLDOUT_MOD == 0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                           maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(F.col("user_id").cast("int").alias("user_id"), F.col("churned").cast("boolean").alias("churned"),
                         vector_to_array("probability")[1].alias("churn_score"))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Train on users whose id mod 5 is not 0; score the others by churn risk."""
    return churn_scores(load_log(spark, root))
