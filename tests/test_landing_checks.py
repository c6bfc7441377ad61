"""Landed-data checks on a small made-up drop folder."""

from podium.plans.landed import validate
from tests.fixtures import FILES, landing_frame

# Made-up objects: a second regions file gives AAA another region, an entry file
# uses an unknown code and a non-numeric year, and one lacks its Medal column.
EXTRA = {
    "regions": ",NOC,region,notes\n0,AAA,Elsewhere,\n",
    "athletes_summer_games": (",Name,Sex,Age,Team,NOC,Year,Season,City,Sport,Event,Medal\n"
                              "0,Eve Five,F,20,Zed,ZZZ,19x6,Summer,Portside,Rowing,Single,\n"),
    "athletes_winter_games": ",NOC,Name,Sex,Team,Year,Season,City,Sport,Event,Bib\n0,AAA,Ada One,F,Arden,1998,Winter,Hilltop,Skiing,Sprint,7\n",
}


def test_validate_reports_each_problem(spark):
    base = landing_frame(spark)
    extra = landing_frame(spark, EXTRA).selectExpr(
        "file_id + 10 AS file_id", "replace(path, '_0000', '_1000') AS path", "modified_at", "size_bytes", "body")
    codes = spark.createDataFrame([(0, "BBB", "Borea", None)], "idx bigint, NOC string, region string, notes string")
    got = {(r.CHECK, r.FOLDER, r.VALUE): r.ROWS for r in validate(base.unionByName(extra), codes).collect()}
    winter_path = [r.path for r in extra.collect() if "winter" in r.path][0]
    assert got == {
        ("region_conflict", "regions", "AAA"): 2,
        ("unknown_code", "athletes_summer_games", "ZZZ"): 1,
        ("bad_year", "athletes_summer_games", "19x6"): 1,
        ("missing_column", "athletes_winter_games", f"{winter_path}|Medal"): 1,
    }


def test_clean_fixture_has_no_problems(spark):
    codes = spark.createDataFrame([], "idx bigint, NOC string, region string, notes string")
    assert validate(landing_frame(spark, FILES), codes).count() == 0
