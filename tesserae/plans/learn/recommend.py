"""Song recommendations from everyone's play history (implicit-feedback ALS)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.plans.music.common import load_catalog, load_log
from tesserae.plans.music.star import songplays_matched
from tesserae.session import ship_by_value, work_dir

TOP_K = 10
# Listeners and songs that are scored against each other at once.
USER_BLOCK = 500
SONG_BLOCK = 20_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def dense_index(values: DataFrame, column: str, name: str) -> DataFrame:
    """Consecutive integer ids 0..n-1 for the distinct values of ``column``.

    Each partition numbers its rows and adds the number of rows in earlier partitions
    (a table with one row per partition), so no task sees more than its own partition.
    """
    distinct = values.select(column).distinct().withColumn("__part", F.spark_partition_id())
    within = distinct.withColumn("__pos", F.row_number().over(Window.partitionBy("__part").orderBy(column)) - 1)
    sizes = distinct.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("__off"))
    return (within.join(offsets, "__part")
            .select(column, (F.coalesce("__off", F.lit(0)) + F.col("__pos")).cast("int").alias(name)))


def _best_of_blocks(k: int):
    """For each pair of a block of listeners and a block of songs: every listener's k best songs not played yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                users, user_factors, played, n_played, songs, song_factors = (
                    column[row].values.to_numpy(zero_copy_only=False) for column in batch.columns)
                order = np.argsort(songs)
                songs = songs[order]
                scores = user_factors.reshape(len(users), -1) @ song_factors.reshape(len(songs), -1)[order].T
                at = np.minimum(np.searchsorted(songs, played), len(songs) - 1)
                here = songs[at] == played
                scores[np.repeat(np.arange(len(users)), n_played)[here], at[here]] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(songs) > k else np.full(len(users), -np.inf)
                best = []
                for line, limit in zip(scores, least):
                    found = np.flatnonzero((line >= limit) & (line > -np.inf))
                    best.append(found[np.argsort(-line[found], kind="stable")[:k]])
                lines = np.repeat(np.arange(len(users)), [len(found) for found in best])
                chosen = np.concatenate(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(users[lines]), pa.array(songs[chosen]), pa.array(scores[lines, chosen])],
                    ["user_id", "item", "score"])
    return run


def best_unplayed(user_factors: DataFrame, song_factors: DataFrame, plays: DataFrame, k: int) -> DataFrame:
    """The k songs per listener with the highest scores among those not played: (user_id, item, score, rank).

    Factors have the columns ``id`` and ``features``, plays ``user_id`` and ``item``. Blocks of
    listeners meet blocks of songs, and each pair passes on only k songs per listener, however
    many of the best ones a heavy listener has played already.
    """
    spark = user_factors.sparkSession
    work_dir(spark)
    ship_by_value(__name__)
    heard = plays.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item").alias("items"))
    blocks = F.lit(user_factors.count() // USER_BLOCK + 1)
    users = (user_factors.join(heard, "id").groupBy(F.pmod(F.xxhash64("id"), blocks).alias("block"))
             .agg(F.collect_list(F.struct("id", "features", "items")).alias("u"))
             .select(F.col("u.id").alias("users"), F.flatten("u.features").alias("user_factors"),
                     F.flatten("u.items").alias("played"), F.transform("u.items", F.size).alias("n_played"))
             .repartition(spark.sparkContext.defaultParallelism * 2))
    songs = (song_factors.groupBy(F.floor(F.col("id") / SONG_BLOCK).alias("block"))
             .agg(F.collect_list(F.struct("id", "features")).alias("s"))
             .select(F.col("s.id").alias("songs"), F.flatten("s.features").alias("song_factors")))
    pairs = users.checkpoint().crossJoin(songs.checkpoint())
    configured = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "8")  # a row holds two whole blocks
    try:
        best = pairs.mapInArrow(_best_of_blocks(k), "user_id int, item int, score float").checkpoint()
    finally:
        spark.conf.set(BATCH_ROWS, configured)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item"))
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def recommendations(log: DataFrame, catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best-scored songs per listener among songs they have not played."""
    work_dir(log.sparkSession)
    plays = (songplays_matched(log, catalog).where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
             .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))).checkpoint()
    if plays.isEmpty():
        return log.sparkSession.createDataFrame([], "user_id int, song_id string, rank int, score double")
    songs = dense_index(plays, "song_id", "item").checkpoint()
    ratings = plays.join(songs, "song_id").select("user_id", "item", "plays").checkpoint()
    als = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=16,
              maxIter=10, regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=7)
    model = als.fit(ratings)
    return (best_unplayed(model.userFactors, model.itemFactors, ratings, k)
            .join(songs, "item").select("user_id", "song_id", F.col("rank").cast("int").alias("rank"),
                                        F.col("score").cast("double").alias("score")))


def user_song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten songs per listener they have not played yet, ranked by predicted preference."""
    return recommendations(load_log(spark, root), load_catalog(spark, root))
