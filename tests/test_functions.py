"""Scalar functions and relational operators on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tesserae.functions import (
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    parse_yyyymmdd,
    round_to_whole,
    surrogate_key,
    weekday_monday0,
    weekday_sunday0,
    whole_number,
)
from tesserae.functions.sql import register_calendar_functions
from tesserae.operators.ordered import carry_forward, previous_in_key
from tesserae.operators.relational import describe_columns, top_k_by_count
from tesserae.sinks.tables import upsert_by_key


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 25, 12),), (dt.datetime(2018, 12, 31, 1),)], "t timestamp")
    rows = df.select(weekday_sunday0("t").alias("s"), weekday_monday0("t").alias("m"),
                     F.weekofyear("t").alias("w"), F.year("t").alias("y")).collect()
    assert (rows[0].s, rows[0].m) == (0, 6)          # Sunday
    assert (rows[1].s, rows[1].m, rows[1].w, rows[1].y) == (1, 0, 1, 2018)  # Monday, ISO week 1 of 2018


def test_epoch_precision(spark):
    df = spark.createDataFrame([(1541105830796,)], "ts long")
    r = df.select(epoch_ms_to_timestamp("ts").alias("ms"), epoch_ms_to_second("ts").alias("s")).first()
    assert r.ms.microsecond == 796000 and r.s.microsecond == 0 and r.s.second == r.ms.second


def test_parse_yyyymmdd_invalid_and_strict(spark):
    df = spark.createDataFrame([(19850000,), (19850230,), (20000229,), (990101,), (None,)], "d long")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got[:2] == [None, None] and got[2] == dt.datetime(2000, 2, 29) and got[3:] == [None, None]
    with pytest.raises(Exception):
        spark.createDataFrame([(19850230,)], "d long").select(parse_yyyymmdd("d", strict=True)).collect()


def test_round_half_away_and_whole_number(spark):
    df = spark.createDataFrame([(200.4, "39"), (200.5, ""), (-2.5, "x1"), (2.7, "007")], "x double, u string")
    rows = df.select(round_to_whole("x").alias("r"), whole_number("u").alias("n")).collect()
    assert [r.r for r in rows] == [200.0, 201.0, -3.0, 3.0]
    assert [r.n for r in rows] == [39, None, None, 7]


def test_surrogate_key_text_form(spark):
    import hashlib
    df = spark.createDataFrame([(829, dt.datetime(2018, 11, 1, 21, 1, 46))], "s long, t timestamp")
    got = df.select(surrogate_key("s", "t")).first()[0]
    assert got == hashlib.md5(b"8292018-11-01 21:01:46").hexdigest()
    assert df.select(surrogate_key(F.lit(None).cast("long"), "t")).first()[0] is None


def test_sql_calendar_functions(spark):
    register_calendar_functions(spark)
    r = spark.sql("SELECT epoch_dayofweek(1543104000000L) AS a, ts_week(TIMESTAMP'2018-12-31 00:00:00') AS b, "
                  "epoch_hour(CAST(NULL AS BIGINT)) AS c").first()
    assert (r.a, r.b, r.c) == (6, 1, None)


def test_upsert_last_write_wins_whatever_arrival_order(spark):
    current = spark.createDataFrame([(1, 5, "free"), (2, 1, "paid")], "k int, seq int, level string")
    updates = spark.createDataFrame([(1, 3, "paid"), (1, 9, "paid"), (3, 1, "free")], "k int, seq int, level string")
    rows = {r.k: r.level for r in upsert_by_key(current, updates, ["k"], ["seq"]).collect()}
    assert rows == {1: "paid", 2: "paid", 3: "free"}


def test_top_k_ties_break_by_key_nulls_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,), ("a",), ("b",), ("c",)], "loc string")
    got = [tuple(r) for r in top_k_by_count(df, "loc", 3).collect()]
    assert got == [("a", 2), ("b", 2), (None, 2)]


def test_describe_columns_sample_stddev(spark):
    df = spark.createDataFrame([(1, None), (3, None)], "a long, b double")
    rows = {r.column_name: r for r in describe_columns(df).collect()}
    assert rows["a"]["count"] == 2 and rows["a"]["mean"] == 2.0 and abs(rows["a"]["stddev"] - 2 ** 0.5) < 1e-12
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None


def test_bucketed_scans_cross_bucket_boundaries(spark):
    # One key spread over three buckets; brute force is a plain ordered list.
    rows = [(1, t, v) for t, v in [(1, "a"), (2, None), (15, "b"), (16, None), (31, None), (45, "c")]]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    bucket = F.floor(F.col("t") / 10)
    prev = {r.t: r.prev_v for r in previous_in_key(df, ["k"], ["t"], ["v"], bucket).collect()}
    assert prev == {1: None, 2: "a", 15: None, 16: "b", 31: None, 45: None}
    carried = {r.t: r.c for r in carry_forward(df, ["k"], ["t"], "v", bucket, "c").collect()}
    assert carried == {1: "a", 2: "a", 15: "b", 16: "b", 31: "b", 45: "c"}
