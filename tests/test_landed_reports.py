"""Reports on landed CSV objects, compared with rows worked out by hand."""

import datetime as dt
import time

import pytest

from podium import jobs

# Made-up objects: quotes, line breaks inside quotes, missing values, records of the wrong length.
WINTER = "athletes_winter_games"
SUMMER = "athletes_summer_games"
GOOD = {f"{SUMMER}/one.csv": ',Name,Medal\n0,"Ann\nLee",NA\n1,,None\n2,nan\n',
        f"{SUMMER}/two.csv": ",Medal\r\n0,NA\r\n1,NULL\r\n2, NA\r\n",
        f"{WINTER}/empty.v2.csv": ",Name,Bib\n"}
LONG = {f"{WINTER}/long.csv": ',Name,Bib\n0,Bo,1\n1,"Cy\nDo",2,3\r\n2,Ed\n'}
IGNORED = {f"{SUMMER}/notes.txt": ",Name\n0,NA\n", f"{SUMMER}/old/three.csv": ",Name\n0,NA\n"}
ROOT = "s3a://games-landing/raw"


def landed(spark, folder, bodies):
    rows = [(i, f"{ROOT}/{path}", dt.datetime(2026, 1, 1), len(body), body) for i, (path, body) in enumerate(bodies.items())]
    schema = "file_id bigint, path string, modified_at timestamp, size_bytes bigint, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/landing_files.parquet")
    return str(folder)


def test_missing_tokens_are_counted_per_column(spark, tmp_path):
    rows = jobs.csv_null_tokens(spark, landed(spark, tmp_path, GOOD | IGNORED)).collect()
    assert sorted(map(tuple, rows)) == [(SUMMER, "Medal", "NA", 2), (SUMMER, "Medal", "NULL", 1),
                                        (SUMMER, "Name", "", 1), (SUMMER, "Name", "nan", 1)]


def test_every_object_is_a_table(spark, tmp_path):
    rows = jobs.csv_folder_tables(spark, landed(spark, tmp_path, GOOD | IGNORED)).collect()
    assert sorted(map(tuple, rows)) == [(SUMMER, "one", ["Name", "Medal"], 3), (SUMMER, "two", ["Medal"], 3),
                                        (WINTER, "empty.v2", ["Name", "Bib"], 0)]


def test_time_follows_the_records_of_an_object(spark, tmp_path):
    records = 30_000
    body = ",Name,Medal\n" + "".join(f"{i},Made Up {i},NA\n" for i in range(records))
    started = time.monotonic()
    rows = jobs.csv_folder_tables(spark, landed(spark, tmp_path, {f"{SUMMER}/big.csv": body})).collect()
    assert [tuple(r) for r in rows] == [(SUMMER, "big", ["Name", "Medal"], records)]
    assert time.monotonic() - started < 30


def test_a_folder_without_objects_fails(spark, tmp_path):
    with pytest.raises(Exception):
        jobs.csv_folder_tables(spark, landed(spark, tmp_path, IGNORED)).collect()


def test_records_of_another_length_are_set_aside(spark, tmp_path):
    rows = jobs.quarantine_malformed_records(spark, landed(spark, tmp_path, GOOD | LONG | IGNORED)).collect()
    assert sorted(map(tuple, rows)) == [(f"{ROOT}/{SUMMER}/one.csv", 3, 2, 3, "2,nan"),
                                        (f"{ROOT}/{WINTER}/long.csv", 2, 4, 3, '1,"Cy\nDo",2,3'),
                                        (f"{ROOT}/{WINTER}/long.csv", 3, 2, 3, "2,Ed")]
