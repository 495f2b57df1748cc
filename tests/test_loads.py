"""Loads that run again: refreshed staging, several sources, a dominant user, and the written model."""

import datetime as dt

from pyspark.sql import functions as F

from tesserae.plans.learn import churn
from tesserae.plans.music import activity, approx, common, histories, staging
from tesserae.plans.tennis import model
from tesserae.sinks.files import sink_parquet_partitioned


def test_two_sources_are_staged_in_turn(spark, data_dir):
    small, odd = (str(data_dir / name) for name in ("sf0.001", "sf0.01"))
    one = staging.stage_activity_log(spark, small)
    two = staging.stage_activity_log(spark, odd)
    assert one.count() == common.load_log(spark, small).count() and two.count() == common.load_log(spark, odd).count()


def test_a_dominant_user_fills_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the test's rows would fit one file
    rows = [(39 if i % 3 else i, i // 50, i, "a") for i in range(20_000)]
    table = spark.createDataFrame(rows, "user_id int, session_id long, item_in_session int, song string")
    histories._write_table(table, "t", ["user_id"], ["session_id", "item_in_session"], str(tmp_path / "t"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = spark.read.parquet(str(tmp_path / "t")).where("user_id = 39")
    assert written.select(F.input_file_name()).distinct().count() > 1


def test_lookups_are_sorted(spark, data_dir):
    items = [r.item_in_session for r in histories.lookup_user_session(spark, str(data_dir / "sf0.01")).collect()]
    assert len(items) > 1 and items == sorted(items)


def test_lookups_read_stored_tables_by_key(spark, data_dir, tmp_path, capsys):
    root = str(data_dir / "sf0.001")
    histories.build_listening_histories(spark, root, out=str(tmp_path))
    lookups = {"history_session_item": (histories.lookup_session_item, "session_id,338"),
               "history_user_session": (histories.lookup_user_session, "user_id,39"),
               "history_song_listeners": (histories.lookup_song_listeners, "song,")}
    for name, (lookup, key) in lookups.items():
        stored = lookup(spark, root, table=str(tmp_path / name))
        assert stored.collect() == lookup(spark, root).collect()
        stored.explain()
        plan = capsys.readouterr().out
        assert f"EqualTo({key}" in plan and "activity_log" not in plan


def test_tennis_model_writes_profiles_types_and_answers(spark, data_dir, tmp_path):
    model.build_tennis_model(spark, str(data_dir / "sf0.001"), out=str(tmp_path))
    for name in ("profile_before", "profile_after", "column_types"):
        assert spark.read.parquet(str(tmp_path / name)).count() > 0
    for name in ("wins_by_country", "wins_with_rankings"):
        assert spark.read.parquet(str(tmp_path / name)).columns


def test_approximate_daily_users_keep_days_without_a_known_user(spark, data_dir, tmp_path):
    log = common.load_log(spark, str(data_dir / "sf0.001"))
    # One made-up day on which nobody is logged in.
    quiet = log.limit(1).withColumns({"userId": F.lit(""), "ts": F.lit(1_000_000_000_000).cast("long")})
    log.unionByName(quiet).write.parquet(str(tmp_path / "activity_log.parquet"))
    found = {r.event_date: r.users_est for r in approx.approx_distinct_users_per_day(spark, str(tmp_path)).collect()}
    assert found.pop(dt.date(2001, 9, 9)) == 0
    exact = log.groupBy(F.to_date(F.timestamp_millis("ts")).alias("d")).agg(F.count_distinct(common.user_id()).alias("n")).collect()
    assert all(abs(found[r.d] - r.n) <= max(1, 0.03 * r.n) for r in exact)


def test_churn_features_do_not_see_cancellations(spark, data_dir):
    log = common.load_log(spark, str(data_dir / "sf0.001"))
    last = log.agg(F.max("ts")).first()[0]
    late = log.limit(1).withColumns({"userId": F.lit("999999"), "page": F.lit("Cancel"), "ts": F.lit(last + 10 ** 9)})
    before = {r.user_id: r.days_since_last for r in churn.churn_features(log).collect()}
    after = {r.user_id: r.days_since_last for r in churn.churn_features(log.unionByName(late)).collect()}
    assert all(after[u] == d for u, d in before.items())


def test_partition_folders_are_written_without_sorting(spark, data_dir):
    common.load_log(spark, str(data_dir / "sf0.001"))
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 31


def test_query_tables_move_their_rows_once(spark, data_dir, capsys):
    extract = histories.listening_extract(common.load_log(spark, str(data_dir / "sf0.001")))
    for build in (histories.session_item_table, histories.user_session_table, histories.song_listeners_table):
        build(extract).explain()
        assert capsys.readouterr().out.count("Exchange ") == 1


def test_the_log_is_split_into_two_tables(spark, data_dir, tmp_path):
    log = common.load_log(spark, str(data_dir / "sf0.001"))
    kept, extra = activity.quarantine_duplicates(log.union(log.limit(5)), str(tmp_path / "split"))
    positions = log.select("sessionId", "itemInSession").distinct().count()
    assert kept.count() == positions and extra.count() == log.count() + 5 - positions
    assert spark.read.parquet(str(tmp_path / "split" / "quarantined=false")).count() == positions


def test_compressed_day_files_are_staged(spark, data_dir, tmp_path):
    log = common.load_log(spark, str(data_dir / "sf0.001")).limit(20)
    plain = log.drop("file_date").write.option("compression", "gzip")
    plain.json(str(tmp_path / "in" / "2018-11-01"))
    plain.option("header", True).option("quoteAll", True).option("escape", '"').csv(str(tmp_path / "in" / "2018-11-02"))
    assert staging.stage_log_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 40


def test_many_folders_are_written_by_several_tasks(spark, tmp_path):
    sink_parquet_partitioned(spark.range(60).selectExpr("id", "id % 30 AS folder"), f"{tmp_path}/out", ["folder"], many_folders=True)
    files = list((tmp_path / "out").glob("folder=*/*.parquet"))
    assert len(files) == 30
    assert len({file.name.split("-")[1] for file in files}) > 3
