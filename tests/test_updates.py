"""Jobs that change stored tables: erasing listeners, adding songs later, refreshing the dashboard."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tesserae.plans.music import backfill, common, erasure, histories, star
from tesserae.plans.tennis import dashboard, records
from tesserae.schemas import ACTIVITY_LOG, SONG_CATALOG
from tesserae.sinks.tables import reset_tables


@pytest.fixture
def database(spark, tmp_path):
    name = f"updates_{uuid.uuid4().hex[:8]}"
    reset_tables(spark, name, [], location=str(tmp_path / name))
    return name


def _log(spark, rows):
    """Made-up log rows from (userId, sessionId, itemInSession, song, page, day)."""
    full = []
    for user, session, item, song, page, day in rows:
        values = dict.fromkeys(ACTIVITY_LOG.names) | {
            "userId": user, "sessionId": session, "itemInSession": item, "song": song, "artist": song and "Ann", "length": 100.4,
            "page": page, "ts": 1_541_030_400_000 + item * 1000, "file_date": dt.date(2018, 11, day), "level": "free"}
        full.append(tuple(values[name] for name in ACTIVITY_LOG.names))
    return spark.createDataFrame(full, ACTIVITY_LOG)


def _songs(spark, rows):
    """Made-up songs from (title, song_id, year)."""
    full = [dict.fromkeys(SONG_CATALOG.names) | {"title": t, "artist_name": "Ann", "duration": 100.0, "song_id": s, "year": y} for t, s, y in rows]
    return spark.createDataFrame([tuple(r[name] for name in SONG_CATALOG.names) for r in full], SONG_CATALOG)


def test_erasure_equals_tables_built_without_the_listeners(spark, database):
    log = _log(spark, [("1", 7, 0, "a", "NextSong", 1), ("2", 7, 0, "b", "NextSong", 2), ("2", 7, 1, "b", "NextSong", 2),
                       ("2", 8, 0, None, "Cancellation Confirmation", 3), ("3", 9, 0, "a", "NextSong", 3), ("", 9, 1, None, "Home", 3)])
    songs = _songs(spark, [("a", "A", 0)])
    erasure.store_listener_tables(log, songs, database)
    gone = erasure.cancelled_listeners(log)
    found = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_listeners(log, gone, database).collect()}
    assert found["staging_events"] == (6, 3) and found["history_session_item"] == (3, 2)
    rest = log.where("userId <> '2'")
    # Listener 2 had the later play at session 7, item 0; the earlier one of listener 1 shows again.
    want = histories.session_item_table(histories.listening_extract(rest))
    assert spark_rows(spark.table(f"{database}.history_session_item")) == spark_rows(want)
    assert spark_rows(spark.table(f"{database}.songplays")) == spark_rows(star.songplays_all(rest, songs))
    again = erasure.erase_listeners(log, gone, database).collect()
    assert all(r.rows_before == r.rows_after == found[r.table_name][1] for r in again)


def test_late_songs_give_the_fact_of_the_whole_catalogue(spark, database):
    log = _log(spark, [("1", 1, i, song, "NextSong", 1) for i, song in enumerate(["a", "a", "b", "c", "d", None])]
               + [("1", 1, 0, "a", "NextSong", 1)])  # a repeated row
    # Song b has no id, song a comes in both deliveries, twice in the second; d never comes.
    parts = {"x": _songs(spark, [("a", "A", 0), ("b", None, 0)]), "y": _songs(spark, [("a", "A", 1), ("a", "A", 1), ("c", "C", 1)])}
    want = spark_rows(star.songplays_all(log, parts["x"].unionByName(parts["y"])))
    for order in ("xy", "yx"):
        backfill.store_plays(log, database)
        for name in order:
            fact = backfill.add_songs(parts[name], database, name)
        assert spark_rows(fact) == want
        assert spark_rows(backfill.add_songs(parts["y"], database, "y")) == want
    # A run that broke off before the plays left the partition of those without a song.
    table = spark.table(f"{database}.songplays")
    stale = table.where("song = 'c'").withColumns({"song_id": F.lit(None).cast("string"), "delivery": F.lit("none")})
    stale.write.insertInto(f"{database}.songplays")
    assert spark_rows(backfill.add_songs(parts["y"], database, "y")) == want


def test_all_plays_find_their_song(spark, database):
    log = _log(spark, [("1", 1, 0, "a", "NextSong", 1)])
    backfill.store_plays(log, database)
    assert [r.song_id for r in backfill.add_songs(_songs(spark, [("a", "A", 0)]), database, "x").collect()] == ["A"]


def test_dashboard_refresh_leaves_other_seasons_alone(spark, data_dir, database):
    root = str(data_dir / "sf0.001")
    matches, players, rankings = (load(spark, root) for load in (records.load_matches, records.load_players, records.load_rankings))
    reset_tables(spark, database, dashboard.DASHBOARD_TABLES)
    season = rankings.agg(F.max(F.floor(F.col("ranking_date") / 10000))).first()[0] - 2
    late = F.floor(F.col("ranking_date") / 10000) == season
    dashboard.update_dashboard(matches, players, rankings.where(~late), database)

    def files():
        rows = spark.table(f"{database}.player_dashboard").select("season", F.input_file_name().alias("f")).distinct().collect()
        return {(r.season, r.f) for r in rows}

    before = files()
    want = spark_rows(records.season_dashboard(matches, players, rankings))
    for _ in range(2):
        assert spark_rows(dashboard.update_dashboard(matches.limit(0), players, rankings.where(late), database)) == want
    assert {s for s, _ in files() ^ before} == {season, season + 1}
