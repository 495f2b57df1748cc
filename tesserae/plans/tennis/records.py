"""Player and tournament records: win-loss, head-to-head, surfaces, titles, serve and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.operators.ordered import carry_forward
from tesserae.plans.tennis.model import counted_matches, distinct_matches, load_matches, load_players, load_rankings


def _sides(matches: DataFrame, *extra: str) -> DataFrame:
    """One row per player per match: (player_id, won, ...extra)."""
    return matches.select(
        F.explode(F.array(
            F.struct(F.col("winner_id").alias("player_id"), F.lit(True).alias("won"), *[F.col(c) for c in extra]),
            F.struct(F.col("loser_id").alias("player_id"), F.lit(False).alias("won"), *[F.col(c) for c in extra]),
        )).alias("s")).select("s.*")


def _record(sides: DataFrame, *keys: str) -> DataFrame:
    return (sides.groupBy("player_id", *keys)
            .agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"))
            .withColumn("win_pct", F.col("wins") / (F.col("wins") + F.col("losses"))))


def player_win_loss(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses and win share of every player per season, walkovers excluded."""
    m = counted_matches(load_matches(spark, root)).withColumn(
        "season", F.floor(F.col("tourney_date") / 10000).cast("int"))
    return _record(_sides(m, "season"), "season")


def surface_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses and win share of every player on each surface."""
    m = counted_matches(load_matches(spark, root)).where(F.col("surface").isNotNull())
    return _record(_sides(m, "surface"), "surface")


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Meetings, wins of each side and the latest meeting for every pair of players who met."""
    m = counted_matches(load_matches(spark, root)).where(F.col("winner_id") != F.col("loser_id"))
    a, b = F.least("winner_id", "loser_id"), F.greatest("winner_id", "loser_id")
    return (m.select(a.alias("player_a"), b.alias("player_b"), "winner_id", "tourney_date")
            .groupBy("player_a", "player_b")
            .agg(F.count(F.lit(1)).alias("meetings"),
                 F.count_if(F.col("winner_id") == F.col("player_a")).alias("a_wins"),
                 F.count_if(F.col("winner_id") == F.col("player_b")).alias("b_wins"),
                 F.max("tourney_date").alias("last_met")))


def _finals(spark: SparkSession, root: str) -> DataFrame:
    return distinct_matches(load_matches(spark, root)).where(F.col("round") == F.lit("F"))


def tournament_champions(spark: SparkSession, root: str) -> DataFrame:
    """The winner of every tournament's final (a walkover final still crowns its winner)."""
    return _finals(spark, root).select(
        "tourney_id", "match_num", "tourney_name", "tourney_level", "surface", "tourney_date",
        F.col("winner_id").alias("champion_id"), F.col("winner_name").alias("champion_name"),
        F.col("loser_id").alias("runner_up_id"))


def titles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Titles and distinct champions per champion country and season."""
    return (_finals(spark, root).withColumn("season", F.floor(F.col("tourney_date") / 10000).cast("int"))
            .groupBy("winner_ioc", "season")
            .agg(F.count(F.lit(1)).alias("titles"), F.count_distinct("winner_id").alias("champions")))


def upset_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches won by the lower-ranked player, with the rank gap."""
    m = distinct_matches(load_matches(spark, root))
    return (m.where(F.col("winner_rank").isNotNull() & F.col("loser_rank").isNotNull()
                    & (F.col("winner_rank") > F.col("loser_rank")))
            .select("tourney_id", "match_num", "tourney_date", "winner_id", "loser_id", "winner_rank",
                    "loser_rank", (F.col("winner_rank") - F.col("loser_rank")).alias("rank_gap")))


SERVE_FIELDS = ("ace", "df", "svpt", "1stIn", "1stWon", "bpSaved", "bpFaced")


def serve_stats_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Career serve figures per player over match sides that have serve statistics."""
    m = distinct_matches(load_matches(spark, root))
    def side(pid, p):
        return F.struct(F.col(pid).alias("player_id"), *[F.col(f"{p}_{f}").alias(f) for f in SERVE_FIELDS])

    sides = (m.select(F.explode(F.array(side("winner_id", "w"), side("loser_id", "l"))).alias("s"))
             .select("s.*").where(F.col("svpt").isNotNull()))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    def ratio(a, b):
        return total(a) / F.when(total(b) != 0, total(b))

    return (sides.groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("matches"), total("ace").cast("bigint").alias("aces"),
                 total("df").cast("bigint").alias("double_faults"),
                 ratio("1stIn", "svpt").alias("first_in_pct"), ratio("1stWon", "1stIn").alias("first_won_pct"),
                 ratio("bpSaved", "bpFaced").alias("bp_saved_pct")))


# ---------------------------------------------------------------- rankings

def distinct_rankings(rankings: DataFrame) -> DataFrame:
    """One row per (player, ranking_date); repeated rows are copies."""
    return rankings.groupBy("player", "ranking_date").agg(F.min("rank").alias("rank"))


def career_high_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Best rank, when first reached, weeks ranked and weeks in the top ten, per player."""
    r = distinct_rankings(load_rankings(spark, root))
    best = F.min(F.struct("rank", "ranking_date"))
    return (r.groupBy("player")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("weeks_ranked"),
                 F.count_if(F.col("rank") <= 10).alias("weeks_top10"))
            .select("player", F.col("b.rank").alias("best_rank"), F.col("b.ranking_date").alias("best_rank_first_date"),
                    "weeks_ranked", "weeks_top10"))


def ranking_movers(spark: SparkSession, root: str) -> DataFrame:
    """Rank change of every player from the previous snapshot they appear in.

    A player has at most one row per weekly snapshot, so the per-player window is
    bounded by the number of snapshots, not by the data's size.
    """
    r = distinct_rankings(load_rankings(spark, root))
    w = Window.partitionBy("player").orderBy("ranking_date")
    prev = F.lag(F.struct("ranking_date", "rank")).over(w)
    return (r.withColumn("p", prev)
            .select("player", "ranking_date", "rank", F.col("p.ranking_date").alias("prev_date"),
                    F.col("p.rank").alias("prev_rank"), (F.col("p.rank") - F.col("rank")).alias("change")))


def weeks_at_number_one(spark: SparkSession, root: str) -> DataFrame:
    """Players who held rank 1: snapshots at the top, first and last such dates."""
    r = load_rankings(spark, root).where(F.col("rank") == 1).select("player", "ranking_date").distinct()
    return (r.groupBy("player").agg(F.count(F.lit(1)).alias("weeks"), F.min("ranking_date").alias("first_date"),
                                    F.max("ranking_date").alias("last_date"))
            .orderBy(F.col("weeks").desc(), F.col("player").asc()))


def rankings_as_of(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """Winner's and loser's latest ranking on or before each match's tournament date.

    An as-of join done as one ordered scan per player over rankings and match sides
    together, cut into (player, year) buckets; a ranking on the tournament date itself
    sorts before the match and so counts.
    """
    m = distinct_matches(matches)
    r = distinct_rankings(rankings)
    sides = m.select(F.explode(F.array(
        F.struct(F.col("tourney_id"), F.col("match_num"), F.lit("w").alias("side"),
                 F.col("winner_id").alias("player"), F.col("tourney_date").alias("date")),
        F.struct(F.col("tourney_id"), F.col("match_num"), F.lit("l").alias("side"),
                 F.col("loser_id").alias("player"), F.col("tourney_date").alias("date")))).alias("s")).select("s.*")
    events = (r.select("player", F.col("ranking_date").alias("date"), F.lit(0).alias("kind"),
                       F.struct("ranking_date", "rank").alias("snap"),
                       F.lit(None).cast("string").alias("tourney_id"), F.lit(None).cast("bigint").alias("match_num"),
                       F.lit(None).cast("string").alias("side"))
              .unionByName(sides.select("player", "date", F.lit(1).alias("kind"),
                                        F.lit(None).cast("struct<ranking_date:bigint,rank:bigint>").alias("snap"),
                                        "tourney_id", "match_num", "side")))
    scanned = carry_forward(events.where(F.col("player").isNotNull() & F.col("date").isNotNull()),
                            ["player"], ["date", "kind"], "snap", F.floor(F.col("date") / 10000), "as_of")
    found = scanned.where(F.col("kind") == 1).select("tourney_id", "match_num", "side", "as_of")

    def pick(s, f):
        return F.max(F.when(F.col("side") == s, F.col(f"as_of.{f}")))

    ranks = (found.groupBy("tourney_id", "match_num")
             .agg(pick("w", "rank").alias("winner_rank"), pick("w", "ranking_date").alias("winner_rank_date"),
                  pick("l", "rank").alias("loser_rank"), pick("l", "ranking_date").alias("loser_rank_date")))
    return (m.select("tourney_id", "match_num", "winner_id", "loser_id").join(ranks, ["tourney_id", "match_num"], "left")
            .select("tourney_id", "match_num", "winner_id", "winner_rank", "winner_rank_date",
                    "loser_id", "loser_rank", "loser_rank_date"))


def rank_at_match(spark: SparkSession, root: str) -> DataFrame:
    """Each match with both players' rankings as of the tournament date."""
    return rankings_as_of(load_matches(spark, root), load_rankings(spark, root))


def season_dashboard(matches: DataFrame, players: DataFrame, rankings: DataFrame) -> DataFrame:
    """Results, titles and ranking development of every player, season by season.

    A season counts for a player with any match or ranking in it. Walkovers count for
    titles only. Rows without a player or date are left out.
    """
    season = lambda date: F.floor(F.col(date) / 10000).cast("int").alias("season")
    played, final = ~F.col("score").eqNullSafe("W/O"), F.col("round").eqNullSafe("F")
    top10 = F.coalesce(F.col("loser_rank") <= 10, F.lit(False))
    no = F.lit(False)
    sides = F.array(
        F.struct(F.col("winner_id").alias("player_id"), played.alias("won"), no.alias("lost"), final.alias("title"),
                 (played & top10).alias("top10")),
        F.struct(F.col("loser_id").alias("player_id"), no.alias("won"), played.alias("lost"), no.alias("title"), no.alias("top10")))
    results = (distinct_matches(matches).select(season("tourney_date"), F.inline(sides))
               .groupBy("player_id", "season")
               .agg(F.count_if("won").alias("wins"), F.count_if("lost").alias("losses"),
                    F.count_if("title").alias("titles"), F.count_if("top10").alias("top10_wins")))
    last = F.max(F.struct("ranking_date", (-F.col("rank")).alias("r")))
    ranks = (rankings.where(F.col("rank").isNotNull())
             .groupBy(F.col("player").alias("player_id"), season("ranking_date"))
             .agg(F.min("rank").alias("best_rank"), (-last["r"]).alias("year_end_rank")))
    before = ranks.select("player_id", (F.col("season") + 1).alias("season"), F.col("year_end_rank").alias("before"))
    names = (players.groupBy(F.col("playerId").alias("player_id"))
             .agg(F.min(F.struct("firstName", "lastName", "country")).alias("p")))
    return (results.join(ranks, ["player_id", "season"], "full").where("player_id IS NOT NULL AND season IS NOT NULL")
            .join(before, ["player_id", "season"], "left").join(names, "player_id", "left")
            .select("player_id", "season", F.col("p.firstName").alias("first_name"), F.col("p.lastName").alias("last_name"),
                    F.col("p.country").alias("country"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("wins", "losses", "titles", "top10_wins")],
                    "best_rank", "year_end_rank", (F.col("before") - F.col("year_end_rank")).alias("rank_change")))


def player_season_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The season table behind a player dashboard, over all matches and rankings."""
    return season_dashboard(load_matches(spark, root), load_players(spark, root), load_rankings(spark, root))


# ---------------------------------------------------------------- tournaments

# From the first round to the final; RR is a round robin.
ROUNDS = ("RR", "R128", "R64", "R32", "R16", "QF", "SF", "F")


def player_tournament_record(spark: SparkSession, root: str) -> DataFrame:
    """Each player's editions, furthest round, titles, wins and losses at every tournament.

    Editions belong together by name, ignoring letter case and white space around it.
    Walkovers count for everything but wins and losses. Sides without a player are left out.
    """
    played, final = ~F.col("score").eqNullSafe("W/O"), F.col("round").eqNullSafe("F")
    step = F.nullif(F.array_position(F.array(*map(F.lit, ROUNDS)), F.col("round")), F.lit(0))
    m = distinct_matches(load_matches(spark, root)).withColumns({
        "tournament": F.lower(F.regexp_replace("tourney_name", r"^\s+|\s+$", "")), "step": step, "played": played, "final": final})
    return (_sides(m, "tourney_id", "tournament", "step", "played", "final").where(F.col("player_id").isNotNull())
            .groupBy("player_id", "tournament")
            .agg(F.count_distinct("tourney_id").alias("editions"), F.max("step").alias("step"),
                 F.count_if(F.col("won") & F.col("final")).alias("titles"), F.count_if(F.col("won") & F.col("played")).alias("wins"),
                 F.count_if(~F.col("won") & F.col("played")).alias("losses"))
            .select("player_id", "tournament", "editions", F.get(F.array(*map(F.lit, ROUNDS)), F.col("step").cast("int") - 1).alias("best_round"),
                    "titles", "wins", "losses"))
