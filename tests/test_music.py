"""Music jobs on small made-up logs and catalogues that exercise the edge cases."""

import datetime as dt

import pytest
from pyspark.sql import Row

from tesserae.plans.music import activity, audience, histories, reports, star
from tesserae.quality.checks import QualityCheckError, check_min_rows, check_non_empty, check_primary_key, raise_on_failure
from tesserae.schemas import ACTIVITY_LOG, SONG_CATALOG

BASE = dict(artist=None, auth="Logged In", firstName="Ann", gender="F", lastName="Lee", length=None, level="free",
            location="Town, ST", method="PUT", page="Home", registration=1.5e12, song=None, status=200,
            userAgent='"Agent 1.0"', userId="7", file_date=dt.date(2018, 11, 1))


def log_rows(spark, rows):
    full = [Row(**{**BASE, **r}) for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in ACTIVITY_LOG.names) for r in full], ACTIVITY_LOG)


def catalog(spark, rows):
    return spark.createDataFrame([(1, r.get("artist_id", "A1"), None, None, "", r["artist_name"], r.get("song_id", "S1"),
                                   r["title"], r["duration"], 0) for r in rows], SONG_CATALOG)


def test_three_part_match_uses_whole_seconds(spark):
    # Made-up plays: lengths 200.4 and 200.5 against a catalogue duration of 200.1.
    log = log_rows(spark, [
        dict(page="NextSong", song="Song", artist="Band", length=200.4, ts=1541105830796, sessionId=1, itemInSession=0),
        dict(page="NextSong", song="Song", artist="Band", length=200.5, ts=1541105830900, sessionId=1, itemInSession=1),
    ])
    cat = catalog(spark, [dict(title="Song", artist_name="Band", duration=200.1)])
    rows = sorted(star.songplays_all(log, cat).collect(), key=lambda r: str(r.song_id))
    assert [r.song_id for r in rows] == [None, "S1"]
    # Both plays fall in one second of one session: the hashed id collides.
    assert rows[0].songplay_id == rows[1].songplay_id
    matched = star.songplays_matched(log, cat).collect()
    assert len(matched) == 2 and all(r.song_id == "S1" for r in matched)


def test_user_changing_level_keeps_two_rows_and_fails_key_check(spark):
    log = log_rows(spark, [
        dict(page="NextSong", song="s", artist="a", length=1.0, ts=1, sessionId=1, itemInSession=0, level="free"),
        dict(page="NextSong", song="s", artist="a", length=1.0, ts=2, sessionId=1, itemInSession=1, level="paid"),
    ])
    users = star.users_from_plays(log)
    assert users.count() == 2
    result = check_primary_key(users, "users", ["user_id"]).first()
    assert result.observed == 2 and not result.passed
    latest = star.users_latest(log).collect()
    assert len(latest) == 1 and latest[0].level == "paid"


def test_logged_out_empty_user_id_stages_as_null(spark):
    log = log_rows(spark, [dict(userId="", auth="Logged Out", ts=5, sessionId=3, itemInSession=0, firstName=None)])
    from tesserae.plans.music.staging import stage_events
    row = stage_events(log).first()
    assert row.user_id is None and row.ts == dt.datetime(1970, 1, 1, 0, 0, 0, 5000)


def test_level_history_runs(spark):
    rows = [dict(ts=t, sessionId=1, itemInSession=i, level=lv) for i, (t, lv) in
            enumerate([(1000, "free"), (2000, "free"), (3_700_000, "paid"), (8_000_000, "free")])]
    rows.append(dict(ts=2000, sessionId=1, itemInSession=1, level="free", file_date=dt.date(2018, 11, 2)))  # repeat
    got = sorted((r.level, r.valid_from, r.valid_to, r.is_current)
                 for r in activity.level_history(log_rows(spark, rows)).collect())
    def ms(v):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)

    assert got == sorted([("free", ms(1000), ms(3_700_000), False), ("paid", ms(3_700_000), ms(8_000_000), False),
                          ("free", ms(8_000_000), None, True)])


def test_activity_sessions_split_on_more_than_thirty_minutes(spark):
    gap = 30 * 60 * 1000
    ts = [0, gap, 2 * gap + 1, 2 * gap + 2]  # exactly 30 minutes continues; one more ms starts a new session
    log = log_rows(spark, [dict(ts=t, sessionId=9, itemInSession=i, page="NextSong" if i else "Home")
                           for i, t in enumerate(ts)])
    got = sorted((r.events, r.plays) for r in activity.activity_sessions(log).collect())
    assert got == [(2, 1), (2, 2)]


def test_history_tables_and_lookups(spark, tmp_path):
    log = log_rows(spark, [
        dict(page="Home", ts=1, sessionId=5, itemInSession=0),
        dict(page="NextSong", song="Tune", artist="Act", length=3.0, ts=2, sessionId=5, itemInSession=4),
        dict(page="NextSong", song="Tune", artist="Act", length=3.0, ts=3, sessionId=6, itemInSession=0, userId="8",
             firstName="Ann"),  # made-up namesake with another id
        dict(page="NextSong", song="Tune", artist="Act", length=3.0, ts=4, sessionId=5, itemInSession=5),
    ])
    extract = histories.listening_extract(log)
    t1 = histories.session_item_table(extract)
    assert t1.where("session_id = 5 AND item_in_session = 0").count() == 0
    assert t1.where("session_id = 5 AND item_in_session = 4").count() == 1
    listeners = histories.song_listeners_table(extract).where("song = 'Tune'").collect()
    assert sorted(r.user_id for r in listeners) == [7, 8]
    assert histories.song_listeners_table(extract).where("song = 'Nobody played this'").count() == 0


def test_non_integer_user_id_fails_history_build(spark):
    log = log_rows(spark, [dict(page="NextSong", song="s", artist="a", ts=1, sessionId=1, itemInSession=0, userId="x7")])
    with pytest.raises(Exception, match="not an integer"):
        histories.user_session_table(histories.listening_extract(log)).collect()


def test_quality_gates(spark):
    empty = spark.createDataFrame([], "a int")
    three = spark.range(3)
    with pytest.raises(QualityCheckError, match="empty_table"):
        raise_on_failure(check_non_empty({"empty_table": empty, "full": three}))
    assert raise_on_failure(check_min_rows({"t": three}, 3)).first().passed


def test_the_first_delivered_copy_decides(spark, tmp_path):
    # Made-up copies of one log position that differ: by page, by user and by name.
    day = lambda n: dt.date(2018, 11, n)
    play = dict(page="NextSong", song="Song", artist="Band", length=200.0)
    log_rows(spark, [
        dict(play, ts=1000, sessionId=1, itemInSession=0), dict(play, ts=1000, sessionId=1, itemInSession=0, file_date=day(2), firstName="Eve"),
        dict(ts=2000, sessionId=1, itemInSession=1), dict(play, ts=2000, sessionId=1, itemInSession=1, file_date=day(2), firstName="Eve"),
        dict(ts=3000, sessionId=1, itemInSession=2, userId=""), dict(ts=3000, sessionId=1, itemInSession=2, file_date=day(2)),
    ]).write.parquet(str(tmp_path / "activity_log.parquet"))
    catalog(spark, [dict(title="Song", artist_name="Band", duration=200.0)]).write.parquet(str(tmp_path / "song_catalog.parquet"))
    total = [r for r in audience.listening_cube(spark, str(tmp_path)).collect() if (r.weekday, r.hour, r.level) == (None,) * 3]
    assert [r.plays for r in total] == [1]
    assert [(r.events, r.plays) for r in activity.user_activity_sessions(spark, str(tmp_path)).collect()] == [(3, 1)]
    assert [r.first_name for r in reports.plays_per_user(spark, str(tmp_path)).collect()] == ["Eve"]
