"""Near matches, keys, references, inferred types and sequences against plain Python versions."""

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from tesserae.plans.music import approx, common, restaging
from tesserae.plans.music.sequences import song_sequences
from tesserae.plans.music.staging import stage_changing_log_files, stage_events
from tesserae.quality import keys
from tesserae.quality.keys import minimal_keys
from tesserae.quality.references import find_references
from tesserae.schemas import STAGING_EVENTS_SPEC
from tesserae.sinks.tables import reset_tables
from tesserae.sources import scan_csv_inferred


def _pieces(text):
    return {text[i:i + 3] for i in range(max(len(text) - 2, 1))}


def test_minimal_keys_equal_brute_force(spark):
    draw = random.Random(2)
    for rows in (0, 1, 12, 40):
        data = [(draw.choice([None, 1, 2]), draw.choice("abcd"), draw.randrange(6), i // 2, "x") for i in range(rows)]
        names = ["a", "b.c", "d", "e", "f"]
        unique = lambda columns: len({tuple(r[names.index(c)] for c in columns) for r in data}) == len(data)
        want = []
        for size in range(1, 6):
            want += [set(c) for c in combinations(names, size) if unique(c) and not any(k <= set(c) for k in want)]
        found = minimal_keys(spark.createDataFrame(data, "a int, `b.c` string, d int, e int, f string"))
        assert sorted(map(sorted, found)) == sorted(map(sorted, want))


def test_references_count_rows_and_missing_values(spark):
    tables = {"players": spark.createDataFrame([(1, "x"), (2, "y"), (3, "y")], "id long, name string"),
              "matches": spark.createDataFrame([(1, "1"), (1, "x"), (2, None), (2, None), (9, None), (None, None)], "winner long, note string")}
    found = {(r.child_table, r.child_column, r.parent_table, r.parent_column): (r.coverage, r.missing_values, r.parent_unique)
             for r in find_references(tables, 0.5).collect()}
    assert found == {("matches", "winner", "players", "id"): (0.8, 1, True), ("players", "id", "matches", "winner"): (2 / 3, 1, False),
                     ("matches", "note", "players", "name"): (0.5, 1, False)}


def test_types_fit_all_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b,c,d,e.f\n1,18.0,,007,9223372036854775807\n,2,,1,1\n")
    (tmp_path / "2.csv").write_text("a,b,c,d,e.f\n2,2.5,,1,9223372036854775808\n")
    (tmp_path / "3.csv").write_text('a,b,c,d,e.f\n-3,"",,2,"1"\n')
    rows, report = scan_csv_inferred(spark, str(tmp_path))
    assert {r.column_name: tuple(r)[1:] for r in report.collect()} == {
        "a": ("bigint", 3, 0, 0), "b": ("double", 3, 1, 1), "c": ("string", 3, 3, 0), "d": ("string", 3, 0, 2), "e.f": ("double", 3, 0, 2)}
    assert [t for _, t in rows.dtypes] == ["bigint", "double", "string", "string", "double"]
    assert sorted((r.a or 0, r.b or 0, r.d) for r in rows.collect()) == [(-3, 0, "2"), (0, 2.0, "1"), (1, 18.0, "007"), (2, 2.5, "1")]


def test_changing_fields_are_read_and_reported(spark, tmp_path):
    # Made-up events: ts and sessionId become text, location goes, and a title looks like a number.
    days = {"2021-03-01": [{"ts": 1614556800123, "sessionId": 5, "song": "1999", "location": "", "userId": "7", "length": 2}],
            "2021-03-02": [{"ts": "1614643200000", "sessionId": "6", "song": None, "userId": "", "length": 2.5}]}
    for day, rows in days.items():
        (tmp_path / f"file_date={day}").mkdir()
        (tmp_path / f"file_date={day}" / "a.json").write_text("".join(json.dumps(r) + "\n" for r in rows))
    staged, report = stage_changing_log_files(spark, str(tmp_path))
    rows = staged.orderBy("load_date").collect()
    assert [(r.session_id, r.song, r.location, r.user_id, r.length, r.artist) for r in rows] == [(5, "1999", "", 7, 2.0, None), (6, None, None, None, 2.5, None)]
    assert rows[0].ts == dt.datetime(2021, 3, 1, 0, 0, 0, 123000) and rows[1].ts == dt.datetime(2021, 3, 2)
    found = {(r.field, r.json_type): (str(r.first_day), str(r.last_day)) for r in report.collect()}
    assert found["ts", "number"] == ("2021-03-01",) * 2 and found["ts", "text"] == ("2021-03-02",) * 2
    assert found["length", "number"] == ("2021-03-01", "2021-03-02") and ("location", "text") in found


def test_restaging_rewrites_changed_days_only(spark, data_dir, tmp_path):
    log = common.load_log(spark, str(data_dir / "sf0.001"))
    days = [r[0] for r in log.select("file_date").distinct().orderBy("file_date").collect()]
    reset_tables(spark, "restage_test", [STAGING_EVENTS_SPEC, restaging.STAGED_DAYS], location=str(tmp_path / "db"))
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "db").rglob("load_date=*/part-*")}
    day = F.col("file_date")
    # The first delivery lacks a day, has one row twice, and swaps two columns' values where one of them is NULL.
    repeated = log.where(day == F.lit(days[3])).limit(1)
    swapped = F.when(day == F.lit(days[5]), F.col("artist")).otherwise(F.col("song"))
    first = log.where(day != F.lit(days[1])).withColumn("swap", swapped).withColumn(
        "artist", F.when(day == F.lit(days[5]), F.col("song")).otherwise(F.col("artist"))).withColumn("song", F.col("swap")).drop("swap")
    assert {r.change for r in restaging.restage_changed_days(first.unionByName(repeated), "restage_test").collect()} == {"new"}
    before = files()
    second = log.where(day != F.lit(days[0])).repartition(7)
    found = {r.day: r.change for r in restaging.restage_changed_days(second, "restage_test").collect()}
    assert {d: c for d, c in found.items() if c != "unchanged"} == {days[0]: "deleted", days[1]: "new", days[3]: "changed", days[5]: "changed"}
    kept = {p for p in before if not any(f"load_date={days[i]}/" in str(p) for i in (0, 3, 5))}
    after = files()
    assert kept and all(after.get(p) == before[p] for p in kept)
    staged = spark.table("restage_test.staging_events")
    assert staged.exceptAll(stage_events(second)).count() == 0 and staged.count() == second.count()
    assert {r.change for r in restaging.restage_changed_days(second, "restage_test").collect()} == {"unchanged"}


def test_audience_estimates_are_close(spark, data_dir):
    log = common.load_log(spark, str(data_dir / "sf0.01"))
    known = log.select(F.to_date(F.timestamp_millis("ts")).alias("d"), common.user_id().alias("u")).where("u IS NOT NULL").distinct()
    users = {}
    for d, u in known.collect():
        users.setdefault(d, set()).add(u)
    found = approx.compare_audiences(approx.daily_audiences(log)).collect()
    assert {(r.first_day, r.second_day) for r in found} == set(combinations(sorted(users), 2))
    for r in found:
        a, b = users[r.first_day], users[r.second_day]
        assert max(abs(r.both_est - len(a & b)), abs(r.either_est - len(a | b))) <= max(1, 0.05 * len(a | b))


def test_sequences_equal_brute_force(spark):
    # Made-up sessions, with a re-sent play and events that aren't plays.
    draw = random.Random(3)
    sessions = [[draw.choice("aabcd") for _ in range(draw.randrange(1, 7))] for _ in range(30)]
    rows = [(s, i, dt.date(2021, 3, 1), "NextSong", song) for s, songs in enumerate(sessions) for i, song in enumerate(songs)]
    rows += [(0, 0, dt.date(2021, 3, 2), "NextSong", "d"), (1, 99, dt.date(2021, 3, 1), "Home", None), (77, 0, dt.date(2021, 3, 1), "Home", None)]
    log = spark.createDataFrame(rows, "sessionId long, itemInSession long, file_date date, page string, song string")
    counts = Counter()
    for songs in sessions:
        counts.update({tuple(c) for size in range(2, 7) for c in combinations(songs, size)})
    for least, share in ((5, 0.005), (1, 0.3)):
        found = song_sequences(log, least, share).collect()
        assert {tuple(r.songs): r.sessions for r in found} == {c: n for c, n in counts.items() if n >= max(least, share * 30)}
    assert song_sequences(log.limit(0)).count() == 0


def test_keys_do_not_depend_on_distinct_hashes(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "x", None), (1, "y", None), (2, "x", None), (2, "y", 0.5)], "a int, b string, c double")
    monkeypatch.setattr(keys, "_hash", lambda df, names: F.lit(7).cast("bigint"))
    sets = [frozenset(s) for s in ("a", "b", "c", "ab", "ac", "abc")]
    assert keys.repeated_sets(rows, sets) == {frozenset(s) for s in ("a", "b", "c", "ac")}
    assert keys.minimal_keys(rows) == [frozenset("ab")]
