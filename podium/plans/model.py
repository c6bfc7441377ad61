"""The curated sports model: regions, athletes and event results.

``regions``        one row per distinct (NOC, region, notes) of the code list
``athletes``       one row per distinct (Name, Sex, NOC, Team) of both seasons,
                   keyed by a content hash; one person under two teams is two rows
``event_results``  each de-duplicated entry paired with every athlete row of its
                   (Name, Sex, NOC), null equal to null; identical pairs are
                   numbered 1..n so each keeps its own repeatable ID

Plan shape: both entry lists are stacked with a list tag and dealt over the
cluster by identity, in one shuffle.  Everything after it - removing exact
repeats, finding the athlete rows, counting and pairing - happens where the rows
then lie, as the join is on the key that they were dealt by.  Rows of one person
stay beside each other, so they compress well on the way.  Identical rows are
numbered by exploding their count, which needs no sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.keys import row_md5
from podium.operators.rows import dedup_rows, drop_label, union_by_name, upper_case_columns
from podium.sources.raw import RawTables

IDENTITY = ["Name", "Sex", "NOC"]
IDENTITY_KEY = "identity_key"
ATHLETE_FIELDS = ["Name", "Sex", "NOC", "Team"]
RESULT_FIELDS = ["Year", "Season", "City", "Sport", "Event", "Medal"]

SUMMER_COLUMNS = ["Name", "Sex", "Age", "Height", "Weight", "Team", "NOC",
                  "Year", "Season", "City", "Sport", "Event", "Medal"]
UNION_COLUMNS = SUMMER_COLUMNS + ["Bib"]

REGIONS_COLUMNS = ["NOC", "REGION", "NOTES"]
ATHLETES_COLUMNS = ["ATHLETEID", "NAME", "SEX", "AGE", "NOC", "TEAM"]
EVENT_RESULTS_COLUMNS = ["EVENTRESULTID", "YEAR", "SEASON", "CITY", "SPORT",
                         "EVENT", "MEDAL", "ATHLETEID"]

REGIONS_DDL = "NOC string, REGION string, NOTES string"
ATHLETES_DDL = "ATHLETEID string, NAME string, SEX string, AGE int, NOC string, TEAM string"
EVENT_RESULTS_DDL = ("EVENTRESULTID string, YEAR int, SEASON string, CITY string, SPORT string, "
                     "EVENT string, MEDAL string, ATHLETEID string")

PRIMARY_KEYS = {"regions": "NOC", "athletes": "ATHLETEID", "event_results": "EVENTRESULTID"}
FOREIGN_KEYS = [("athletes", "NOC", "regions", "NOC"),
                ("event_results", "ATHLETEID", "athletes", "ATHLETEID")]


def build_regions(region_codes: DataFrame) -> DataFrame:
    """Drop the row label, remove exact repeats, upper-case the column names."""
    return upper_case_columns(dedup_rows(drop_label(region_codes)))


def dedup_entries(entries: DataFrame) -> DataFrame:
    """One raw entry list without its row label and without exact repeats."""
    return dedup_rows(drop_label(entries))


def _stack(summer: DataFrame, winter: DataFrame) -> DataFrame:
    """Both lists with a list tag, which keeps a row of both lists apart."""
    return union_by_name([drop_label(summer).withColumn("__list", F.lit(0)), drop_label(winter).withColumn("__list", F.lit(1))])


def union_seasons(summer: DataFrame, winter: DataFrame) -> DataFrame:
    """Both de-duplicated entry lists stacked by column name.

    A row present in both lists stays twice; columns one side lacks are null.
    The lists are stacked first, tagged by list, and de-duplicated in one
    aggregate over the tag and all columns - the same rows as de-duplicating
    each list alone.  Rows are dealt by identity, so later steps per identity
    need no shuffle of their own.
    """
    stacked = dedup_rows(_stack(summer, winter).repartition(*IDENTITY)).drop("__list")
    return stacked.select(*[c for c in UNION_COLUMNS if c in stacked.columns])


def keyed_union(summer: DataFrame, winter: DataFrame) -> DataFrame:
    """The rows of :func:`union_seasons` with, and dealt by, a key of their identity that is never null.

    The key is a hash, which doesn't compress, so it is worked out again where the rows arrive instead of moving with them.
    """
    dealt = _stack(summer, winter).repartition(row_md5(*IDENTITY))
    stacked = dedup_rows(dealt.withColumn(IDENTITY_KEY, row_md5(*IDENTITY))).drop("__list")
    return stacked.select(*[c for c in UNION_COLUMNS if c in stacked.columns], IDENTITY_KEY)


def athletes_from_union(union: DataFrame) -> DataFrame:
    """Distinct (Name, Sex, NOC, Team) with a content-hash ID and an empty AGE."""
    key = [IDENTITY_KEY] if IDENTITY_KEY in union.columns else []
    return (union.select(*ATHLETE_FIELDS, *key).distinct()
            .select(row_md5(*ATHLETE_FIELDS).alias("ATHLETEID"),
                    F.col("Name").alias("NAME"), F.col("Sex").alias("SEX"),
                    F.lit(None).cast("int").alias("AGE"),
                    F.col("NOC"), F.col("Team").alias("TEAM")))


def _number_identical(pairs: DataFrame) -> DataFrame:
    """Expand (result columns, ATHLETEID, n) into n rows numbered 1..n with IDs."""
    numbered = pairs.select("*", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("ordinal"))
    return numbered.select(
        row_md5(F.col("Year").cast("int"), "Season", "City", "Sport", "Event", "Medal",
                "ATHLETEID", "ordinal").alias("EVENTRESULTID"),
        F.col("Year").cast("int").alias("YEAR"), F.col("Season").alias("SEASON"),
        F.col("City").alias("CITY"), F.col("Sport").alias("SPORT"),
        F.col("Event").alias("EVENT"), F.col("Medal").alias("MEDAL"), "ATHLETEID")


def event_results_from_union(union: DataFrame, four_key: bool = False) -> DataFrame:
    """Pair the entries of a keyed union with athlete rows and give each pair a repeatable ID.

    With ``four_key`` an entry pairs only with the athlete row equal in Name,
    Sex, NOC and Team - whose ID is the hash of the entry's own fields.
    Otherwise every athlete row of the entry's (Name, Sex, NOC) is a partner,
    null equal to null, so a person listed under k teams yields k rows.
    """
    athlete = row_md5(*ATHLETE_FIELDS).alias("ATHLETEID")
    if four_key:
        pairs = (union.select(IDENTITY_KEY, athlete, *RESULT_FIELDS)
                 .groupBy(IDENTITY_KEY, "ATHLETEID", *RESULT_FIELDS).agg(F.count(F.lit(1)).alias("n")))
        return _number_identical(pairs)
    # Identical (identity, result) entries pair with the same athlete rows, so
    # count them first: the join then sees each distinct combination once.
    counted = union.groupBy(IDENTITY_KEY, *RESULT_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return _number_identical(counted.join(union.select(IDENTITY_KEY, athlete).distinct(), IDENTITY_KEY))


@dataclass(frozen=True)
class Curated:
    """The three curated tables, plus the stacked entries they came from, with their identity key."""

    regions: DataFrame
    athletes: DataFrame
    event_results: DataFrame
    union: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"regions": self.regions, "athletes": self.athletes,
                "event_results": self.event_results}


def curated_from_union(regions: DataFrame, union: DataFrame, four_key: bool = False) -> Curated:
    return Curated(regions, athletes_from_union(union), event_results_from_union(union, four_key=four_key), union)


def build_curated(raw: RawTables, four_key: bool = False) -> Curated:
    """Build regions, athletes and event_results from the raw inputs."""
    return curated_from_union(build_regions(raw.region_codes), keyed_union(raw.summer, raw.winter), four_key=four_key)


def build_athletes(raw: RawTables) -> DataFrame:
    return athletes_from_union(union_seasons(raw.summer, raw.winter))


def build_event_results(raw: RawTables, four_key: bool = False) -> DataFrame:
    return event_results_from_union(keyed_union(raw.summer, raw.winter), four_key=four_key)
