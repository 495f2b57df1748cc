"""File sources: ZIP archives of JSON files, JSON staged by name, headerless CSV."""

import json
import zipfile

import pytest
from pyspark.sql import types as T

from tesserae.plans.music.staging import stage_log_files
from tesserae.schemas import STAGING_SONGS
from tesserae.sources import scan_csv_dir, scan_csv_headerless, stage_json_by_name, stage_json_by_path

NOTES = T.StructType().add("id", T.IntegerType()).add("note", T.StringType()).add("size", T.DoubleType())


def test_stage_json_by_name_ignores_case_and_bad_values(spark, tmp_path):
    (tmp_path / "songs.json").write_text(
        '{"NUM_SONGS": 1, "Artist_Id": "AR1", "title": "T", "year": "1990", "duration": 10.5}\n'
        '{"num_songs": "x", "artist_id": "AR2", "title": "U", "year": 2000.5, "duration": "bad"}\n')
    rows = sorted(stage_json_by_name(spark, str(tmp_path), STAGING_SONGS).collect(), key=lambda r: r.title)
    assert (rows[0].num_songs, rows[0].artist_id, rows[0].year, rows[0].duration) == (1, "AR1", 1990, 10.5)
    assert (rows[1].num_songs, rows[1].year, rows[1].duration) == (None, None, None)


def test_csv_columns_are_found_by_header_name(spark, tmp_path):
    # Made-up rows: quotes, commas, line breaks, outer spaces, an empty column, a bad number.
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "1.csv").write_text('id,note,size\n1,"say ""hi"", then\ngo",2.5\n2, 007 ,\n')
    (tmp_path / "2.csv").write_text('"SIZE","id","note"\nbad,3,id\n,4,ü\n')
    rows = {tuple(r) for r in scan_csv_dir(spark, str(tmp_path), NOTES).collect()}
    assert rows == {(1, 'say "hi", then\ngo', 2.5), (2, " 007 ", None), (3, "id", None), (4, "ü", None)}
    assert scan_csv_dir(spark, str(tmp_path), NOTES, glob="*.txt").count() == 0


def test_csv_without_the_expected_header_fails(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,note,size\n1,a,1\n")
    (tmp_path / "2.csv").write_text("id,text,size\n2,b,2\n")
    with pytest.raises(ValueError, match="header"):
        scan_csv_dir(spark, str(tmp_path), NOTES)


def test_headerless_csv_is_named_and_typed_by_position(spark, tmp_path):
    (tmp_path / "x.csv").write_text('1,"a,b",2\nx,007,3\n')
    rows = scan_csv_headerless(spark, str(tmp_path), NOTES).orderBy("size").collect()
    assert [r.asDict() for r in rows] == [{"id": 1, "note": "a,b", "size": 2.0}, {"id": None, "note": "007", "size": 3.0}]


def test_json_paths_reach_nested_keys(spark, tmp_path):
    (tmp_path / "x.json").write_text('{"user": {"id": 7, "name": "n"}, "size": 1.5}\n{"user": null, "size": "bad"}\n')
    paths = {"$.user.id": "id", "$.user.name": "note", "$.size": "size"}
    rows = {tuple(r) for r in stage_json_by_path(spark, str(tmp_path), paths, NOTES).collect()}
    assert rows == {(7, "n", 1.5), (None, None, None)}


def test_day_files_of_both_formats_give_the_same_rows(spark, tmp_path):
    # One made-up event as JSON and as CSV; the day stands in the folder's or the file's name.
    event = {"artist": "", "page": "Home", "ts": 1541121934796, "userId": "39", "sessionId": 5}
    names = ["userId", "ts", "page", "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
             "location", "method", "registration", "sessionId", "song", "status", "userAgent"]
    (tmp_path / "2018-11-02").mkdir()
    (tmp_path / "2018-11-02" / "events.json").write_text(json.dumps(event) + "\n")
    (tmp_path / "2018-11-02-events.csv").write_text(
        ",".join(names) + "\n" + ",".join(str(event.get(n, "")) for n in names) + "\n")
    first, second = stage_log_files(spark, str(tmp_path)).collect()
    assert first == second and (first.user_id, first.artist, str(first.load_date)) == (39, None, "2018-11-02")
