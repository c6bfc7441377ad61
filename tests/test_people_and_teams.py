"""Reports that tell people apart, pair misspelled names and group numbered teams, against plain versions."""

import pathlib
import random

from podium.operators.components import connected_components
from podium.plans import analysis

# Made-up entries.
COLUMNS = "Name string, Sex string, NOC string, Team string, Year int, Age double"


def entries(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_numbered_teams_are_grouped_under_their_region(spark):
    regions = spark.createDataFrame([("AAA", "X"), ("AAB", "X"), ("BBB", "X-1"), ("CCC", None)], "NOC string, REGION string")
    teams = ["X", "X", "X-1", "X-1-2", "X-2\n", "Y-2", "X-", None]
    got = analysis.team_alias_groups(regions, entries(spark, [("Ann", "F", "AAA", t, 2000, 20.0) for t in teams]))
    assert sorted(map(tuple, got.collect())) == [("X", "X", 2, 2 / 3), ("X", "X-1", 1, 1 / 3), ("X-1", "X-1", 1, 0.5), ("X-1", "X-1-2", 1, 0.5)]


def test_rows_without_a_shared_key_take_no_part_in_the_rounds(spark):
    rows = spark.range(20_000).selectExpr("sha2(string(id), 256) AS id", "id AS n")
    links = rows.selectExpr("id", "IF(n < 4, n % 2, n) AS key")
    folder = pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("part-*"))

    before = stored()
    found = connected_components(links, rows)
    assert stored() - before < 100_000
    assert found.groupBy("component").count().groupBy("count").count().orderBy("count").collect() == [(1, 19_996), (2, 2)]
