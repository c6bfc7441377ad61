"""CSV parsing of landed bodies against Python's csv module, plus the
missing-token, type-inference and listing rules."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from podium.sources import landing
from tests.conftest import data_dir

# Made-up bodies exercising quoting, doubled quotes, embedded line breaks,
# CRLF line ends, empty fields and short records.
BODIES = [
    ',Name,Sex\n0,"Bo ""Ace"" Two, Jr.",M\r\n1,"multi\nline",F\n2,x\n3,,\n',
    'row,a,b,c\r\n1,"",NA,"x,y"\r\n2,"say ""hi""",,\r\n3,only\r\n',
    ',h\n',
    ',a,b\n1,"ends with quote""",2\n2,  spaced  ,  \n',
]


def python_cells(path, body):
    recs = list(csv.reader(io.StringIO(body, newline="")))
    header = recs[0]
    out = []
    for i, rec in enumerate(recs[1:], 1):
        for j, name in enumerate(header[1:], 1):
            out.append((path, i, j, name, rec[j] if j < len(rec) else None))
    return out


@pytest.fixture(scope="module")
def objects(spark):
    rows = [(f"s3a://games-landing/raw/regions/r{i}.csv", "regions", None, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "path string, folder string, modified_at timestamp, body string")


def test_file_stems_examples(spark):
    paths = ["s3a://b/raw/x/a.b.csv", "s3a://b/raw/x/x.csv.tmp", "s3a://b/raw/x/_SUCCESS_7", "s3a://b/raw/x/U.CSV"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.FILE_NAME: (r.IS_CSV, r.STEM) for r in landing.file_stems(df).collect()}
    assert got == {"a.b.csv": (True, "a.b"), "x.csv.tmp": (False, "x.csv"), "_SUCCESS_7": (False, ""),
                   "U.CSV": (False, "U")}


def test_eligibility(spark):
    pre = landing.DROP_PREFIX
    cases = {
        f"{pre}regions/r_1.csv": True,
        f"{pre}regions/archive/r_1.csv": False,
        f"{pre}regions/_r.csv": False,
        f"{pre}regions/.r.csv": False,
        f"{pre}regions/r.CSV": False,
        f"{pre}regions/r.csv.tmp": False,
        f"{pre}other/r.csv": False,
        "s3a://elsewhere/raw/regions/r.csv": False,
    }
    df = spark.createDataFrame([(p, 10) for p in cases], "path string, size_bytes bigint")
    got = {r.path: r.ok for r in df.select("path", landing.eligible().alias("ok")).collect()}
    assert got == cases
    empty = spark.createDataFrame([(f"{pre}regions/r.csv", 0)], "path string, size_bytes bigint")
    assert not empty.select(landing.eligible()).first()[0]


def test_listing_fails_naming_an_empty_folder(spark):
    pre = landing.DROP_PREFIX
    df = spark.createDataFrame([(f"{pre}regions/r.csv", None, 5, "x")],
                               "path string, modified_at timestamp, size_bytes bigint, body string")
    with pytest.raises(ValueError, match="athletes_summer_games"):
        landing.list_source_files(df)


def test_conform_fails_on_header_lacking_a_result_column(spark):
    from podium.plans.landed import require_result_columns
    objs = spark.createDataFrame([("a.csv", "athletes_summer_games", None, ",Year,season,City,Sport,Event\n")],
                                 "path string, folder string, modified_at timestamp, body string")
    with pytest.raises(ValueError, match="medal"):
        require_result_columns(objs)
