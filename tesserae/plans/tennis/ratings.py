"""Player ratings: Elo replayed over all matches, and PageRank-style prestige.

Elo is a sequential fold: each match's update depends on both players' ratings after
their previous matches, across the whole player population. The replay is cut into
chunks of consecutive tournament dates holding at most ``ELO_CHUNK_MATCHES``
matches; each chunk is replayed in one task with the ratings its players carry in,
and the ratings table (one row per player) is carried from chunk to chunk as a
checkpointed DataFrame. No task holds more than one chunk, whatever the history's
length.

Prestige is a power iteration over the loss graph with joins and grouped sums per
step, lineage cut by periodic checkpoints, stopped by an error bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.plans.tennis.model import counted_matches, load_matches
from tesserae.session import ship_by_value, work_dir

ELO_START = 1500.0
ELO_K = 32.0
ELO_CHUNK_MATCHES = 1_000_000
# Replay order of rounds within a tournament date; any other round sorts last.
ROUND_ORDER = {"RR": 0, "R128": 1, "R64": 2, "R32": 3, "R16": 4, "QF": 5, "SF": 6, "F": 7}
OTHER_ROUND = 8

_REPLAY_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("peak", T.DoubleType()),
    T.StructField("matches", T.LongType()),
])


def round_rank():
    expr = F.lit(OTHER_ROUND)
    for name, rank in sorted(ROUND_ORDER.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col("round") == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def _replay(key, frame):
    """Replay one chunk: state rows carry ratings in, match rows are applied in order."""
    state = frame[frame["kind"] == "state"]
    rating = dict(zip(state["winner_id"].astype("int64"), state["rating"]))
    peak = dict(zip(state["winner_id"].astype("int64"), state["peak"]))
    games = dict(zip(state["winner_id"].astype("int64"), state["games"].astype("int64")))
    m = frame[frame["kind"] == "match"].sort_values(["tourney_date", "round_rank", "tourney_id", "match_num"])
    for w, l in zip(m["winner_id"].astype("int64").to_numpy(), m["loser_id"].astype("int64").to_numpy()):
        rw, rl = rating.get(w, ELO_START), rating.get(l, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((rl - rw) / 400.0))
        delta = ELO_K * (1.0 - expected)
        rating[w], rating[l] = rw + delta, rl - delta
        peak[w] = max(peak.get(w, ELO_START), rating[w])
        peak[l] = max(peak.get(l, ELO_START), rating[l])
        games[w] = games.get(w, 0) + 1
        games[l] = games.get(l, 0) + 1
    players = np.fromiter(rating.keys(), dtype="int64", count=len(rating))
    return pd.DataFrame({"kind": "state", "player_id": players,
                        "rating": [rating[p] for p in players], "peak": [peak[p] for p in players],
                        "matches": [games.get(p, 0) for p in players]})


def elo_ratings(matches: DataFrame, chunk_matches: int = ELO_CHUNK_MATCHES) -> DataFrame:
    spark = matches.sparkSession
    work_dir(spark)
    ship_by_value(__name__)
    m = (counted_matches(matches)
         .select("tourney_date", round_rank().alias("round_rank"), "tourney_id", "match_num",
                 "winner_id", "loser_id"))
    # Chunks of whole tournament dates, each with at most chunk_matches matches (a single
    # date larger than that forms its own chunk). The per-date table is small.
    per_date = m.groupBy("tourney_date").agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.orderBy("tourney_date").rowsBetween(Window.unboundedPreceding, -1))
    chunks = (per_date.withColumn("before", F.coalesce(running, F.lit(0)))
              .withColumn("chunk", F.floor(F.col("before") / F.lit(chunk_matches))).select("tourney_date", "chunk"))
    m = m.join(chunks, "tourney_date").checkpoint()
    chunk_ids = [r[0] for r in m.select("chunk").distinct().orderBy("chunk").collect()]
    state = spark.createDataFrame([], "player_id bigint, rating double, peak double, matches bigint")
    columns = ["kind", "tourney_date", "round_rank", "tourney_id", "match_num", "winner_id", "loser_id",
               "rating", "peak", "games"]
    for chunk in chunk_ids:
        games = m.where(F.col("chunk") == chunk)
        players = (games.select(F.explode(F.array("winner_id", "loser_id")).alias("player_id")).distinct())
        carried = state.join(players, "player_id")
        rows = (games.select(F.lit("match").alias("kind"), "tourney_date", "round_rank", "tourney_id", "match_num",
                             "winner_id", "loser_id", F.lit(None).cast("double").alias("rating"),
                             F.lit(None).cast("double").alias("peak"), F.lit(None).cast("bigint").alias("games"))
                .unionByName(carried.select(F.lit("state").alias("kind"), F.lit(None).cast("bigint").alias("tourney_date"),
                                            F.lit(None).cast("int").alias("round_rank"),
                                            F.lit(None).cast("string").alias("tourney_id"),
                                            F.lit(None).cast("bigint").alias("match_num"),
                                            F.col("player_id").alias("winner_id"),
                                            F.lit(None).cast("bigint").alias("loser_id"),
                                            "rating", "peak", F.col("matches").alias("games")))
                .select(*columns))
        updated = rows.groupBy(F.lit(chunk).alias("chunk")).applyInPandas(_replay, _REPLAY_OUT).drop("kind")
        state = state.join(players, "player_id", "left_anti").unionByName(updated).checkpoint()
    return state.select("player_id", F.col("rating").alias("elo"),
                        F.greatest(F.col("peak"), F.lit(ELO_START)).alias("peak_elo"), "matches")


def player_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Final and peak Elo of every player after replaying all matches in date order."""
    return elo_ratings(load_matches(spark, root))


# ---------------------------------------------------------------- prestige

DAMPING = 0.85
# Relative accuracy of each node's x; the normalised prestige is then within twice that.
TOLERANCE = 2e-7
CHECK_EVERY = 10
# The rank vector is broadcast to the join with the edge list while it has at most this
# many rows (16 bytes each); beyond it both sides are shuffled.
BROADCAST_NODES = 2_000_000
MAX_ITERATIONS = 5000


def prestige(matches: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Stationary prestige of the loss graph (a loss sends weight to the winner).

    With uniform teleport and dangling mass spread uniformly, the prestige vector is
    proportional to the solution x of ``x = 1 + d W^T x`` (W: each loser's losses
    split over the players who beat them), so each step needs no global sum: one join
    of the edge list with x and one grouped sum. x grows monotonically from 1; the
    remaining error is at most d/(1-d) times a step's change, and every x is at least
    1, so stopping once that bound is below ``tolerance`` keeps every node's relative
    error below ``tolerance``. Lineage is cut by a checkpoint every few steps.
    """
    spark = matches.sparkSession
    work_dir(spark)
    m = counted_matches(matches).select(F.col("loser_id").alias("src"), F.col("winner_id").alias("dst"))
    nodes = (m.select(F.col("src").alias("id")).unionByName(m.select(F.col("dst").alias("id")))
             .where(F.col("id").isNotNull()).distinct()).checkpoint()
    losses = m.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    edges = (m.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")).join(losses, "src")
             .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("share"))).checkpoint()

    n = nodes.count()

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n <= BROADCAST_NODES else df

    def step(x: DataFrame, keep_previous: bool) -> DataFrame:
        flow = (edges.join(small(x.select(F.col("id").alias("src"), "x")), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("x") * F.col("share")).alias("c")))
        flow = small(flow)
        base = x.select("id", F.col("x").alias("x_prev")) if keep_previous else nodes
        new = F.lit(1.0) + F.coalesce(F.col("c"), F.lit(0.0))
        return base.join(flow, "id", "left").select("id", new.alias("x"),
                                                     *(["x_prev"] if keep_previous else []))

    x = nodes.select("id", F.lit(1.0).alias("x"))
    iteration = 0
    while True:
        for _ in range(CHECK_EVERY - 1):
            x = step(x, keep_previous=False)
        x = step(x, keep_previous=True).checkpoint()
        iteration += CHECK_EVERY
        change = x.agg(F.sum(F.abs(F.col("x") - F.col("x_prev")))).first()[0] or 0.0
        x = x.select("id", "x")
        if change * damping / (1.0 - damping) <= tolerance:
            break
        if iteration >= MAX_ITERATIONS:
            raise RuntimeError(f"prestige did not converge in {iteration} iterations (change {change})")
    total = x.agg(F.sum("x").alias("total"))
    return x.crossJoin(total).select(F.col("id").alias("player_id"), (F.col("x") / F.col("total")).alias("prestige"))


def player_prestige_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank-style prestige of every player on the loss graph."""
    return prestige(load_matches(spark, root))
