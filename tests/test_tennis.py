"""Tennis jobs against brute-force versions on small made-up matches."""

import numpy as np
import pytest

from tesserae.plans.tennis.ratings import elo_ratings, prestige
from tesserae.plans.tennis.records import rankings_as_of

COLUMNS = ("tourney_id string, tourney_date long, round string, match_num long, winner_id long, loser_id long, "
           "score string")
# Made-up matches: several tournaments, rounds out of order, a walkover and a repeated row.
MATCHES = [
    ("T1", 20200106, "F", 7, 1, 2, "6-4 6-4"),
    ("T1", 20200106, "SF", 5, 1, 3, "6-1 6-1"),
    ("T1", 20200106, "SF", 6, 2, 4, "7-6 6-4"),
    ("T1", 20200106, "SF", 6, 2, 4, "7-6 6-4"),
    ("T2", 20200113, "R16", 1, 3, 1, "6-3 3-6 6-2"),
    ("T2", 20200113, "QF", 2, 4, 3, "W/O"),
    ("T2", 20200113, "QF", 3, 2, 5, "6-0 6-0"),
    ("T3", 20200113, "RR", 1, 5, 1, "6-2 6-2"),
    ("T3", 20200120, "Q1", 2, 3, 2, "6-2 6-2"),
]
ROUND = {"RR": 0, "R128": 1, "R64": 2, "R32": 3, "R16": 4, "QF": 5, "SF": 6, "F": 7}


def brute_elo():
    seen, games = set(), []
    for m in MATCHES:
        if m[6] != "W/O" and (m[0], m[3]) not in seen:
            seen.add((m[0], m[3]))
            games.append(m)
    games.sort(key=lambda m: (m[1], ROUND.get(m[2], 8), m[0], m[3]))
    r, peak, n = {}, {}, {}
    for _, _, _, _, w, l, _ in games:
        rw, rl = r.get(w, 1500.0), r.get(l, 1500.0)
        e = 1 / (1 + 10 ** ((rl - rw) / 400))
        r[w], r[l] = rw + 32 * (1 - e), rl - 32 * (1 - e)
        for p in (w, l):
            peak[p] = max(peak.get(p, 1500.0), r[p])
            n[p] = n.get(p, 0) + 1
    return r, peak, n


@pytest.mark.parametrize("chunk", [1, 3, 1_000_000])
def test_elo_matches_sequential_replay(spark, chunk):
    got = {row.player_id: row for row in elo_ratings(spark.createDataFrame(MATCHES, COLUMNS), chunk).collect()}
    r, peak, n = brute_elo()
    assert set(got) == set(r)
    for p in r:
        assert got[p].elo == pytest.approx(r[p], abs=1e-9)
        assert got[p].peak_elo == pytest.approx(peak[p], abs=1e-9)
        assert got[p].matches == n[p]


def test_prestige_matches_dense_power_iteration(spark):
    got = {row.player_id: row.prestige for row in prestige(spark.createDataFrame(MATCHES, COLUMNS)).collect()}
    seen, edges = set(), []
    for m in MATCHES:
        if m[6] != "W/O" and (m[0], m[3]) not in seen:
            seen.add((m[0], m[3]))
            edges.append((m[5], m[4]))
    nodes = sorted({x for e in edges for x in e})
    idx = {p: i for i, p in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        spread = np.where(out > 0, 0, p).sum()
        flow = (p[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        p = (1 - d) / n + d * (flow + spread / n)
    for node in nodes:
        assert got[node] == pytest.approx(p[idx[node]], rel=1e-6)


def test_rank_as_of_tournament_date(spark):
    matches = spark.createDataFrame([("T", 20200106, "F", 1, 1, 2, "6-0"), ("U", 20210104, "F", 1, 1, 3, "6-0")],
                                    COLUMNS)
    rankings = spark.createDataFrame(
        [(20191230, 5, 1, 10), (20200106, 4, 1, None), (20200113, 1, 1, 10), (20200113, 9, 2, 10),
         (20191230, 3, 3, 10), (20191230, 3, 3, 10)],
        "ranking_date long, rank long, player long, points long")
    got = {r.tourney_id: r for r in rankings_as_of(matches, rankings).collect()}
    # Same-day snapshot counts (rank 4 on 2020-01-06); a later snapshot never does.
    assert (got["T"].winner_rank, got["T"].winner_rank_date) == (4, 20200106)
    assert (got["T"].loser_rank, got["T"].loser_rank_date) == (None, None)
    # Carried across the year boundary from the last snapshot of earlier years.
    assert (got["U"].winner_rank, got["U"].winner_rank_date) == (1, 20200113)
    assert (got["U"].loser_rank, got["U"].loser_rank_date) == (3, 20191230)


def test_a_delivered_season_replaces_only_that_season(spark, data_dir, tmp_path):
    from tesserae.plans.tennis import archive, model

    root, path = str(data_dir / "sf0.001"), str(tmp_path / "model")
    matches, players, rankings = (load(spark, root) for load in (model.load_matches, model.load_players, model.load_rankings))
    last = matches.selectExpr("max(tourney_date div 10000)").first()[0]
    archive.update_model(spark, path, matches.where("round <> 'F'"), players, rankings)
    for _ in range(2):
        tables = archive.update_model(spark, path, matches.where(f"tourney_date div 10000 = {last}"), players, rankings)
        want = model.matches_fact(matches.where(f"round <> 'F' OR tourney_date div 10000 = {last}"))
        assert sorted(map(repr, tables["fact_matches"].collect())) == sorted(map(repr, want.collect()))
        assert tables["dim_match_dates"].count() == want.select("ts_tourneyDate").distinct().count()
