"""Extended reports over the curated tables and the raw entry lists.

All are declarative aggregations: Spark combines partial aggregates on the map
side before each shuffle, so a busy code, team or edition is counted locally
first.  Joins from results to athletes are equi-joins on ATHLETEID (hash or
sort-merge as Spark chooses, with AQE splitting a skewed partition); joins to
``regions`` go through Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.calendar import decade
from podium.functions.text import fold_name
from podium.operators.rows import drop_label

MEDAL_KINDS = [("GOLD", "Gold"), ("SILVER", "Silver"), ("BRONZE", "Bronze")]


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"r__{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"r__{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"r__{k}" for k in keys])


def athlete_regions(regions: DataFrame, athletes: DataFrame) -> DataFrame:
    """Each athlete row with REGION from every regions row of its NOC.

    Plain equality: a null NOC matches nothing; no match gives a null REGION
    and several matches give one row each.
    """
    r = regions.select(F.col("NOC").alias("r_noc"), "REGION")
    return athletes.join(r, athletes["NOC"] == r["r_noc"], "left").drop("r_noc")


def medal_rows_with_region(regions: DataFrame, athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    """Result rows with a medal, with REGION through the athlete's NOC."""
    medals = event_results.where(F.col("MEDAL").isNotNull()).select("ATHLETEID", "YEAR", "SEASON", "MEDAL")
    with_noc = medals.join(athletes.select("ATHLETEID", "NOC"), "ATHLETEID", "left")
    r = regions.select(F.col("NOC").alias("r_noc"), "REGION")
    return with_noc.join(r, with_noc["NOC"] == r["r_noc"], "left").drop("r_noc")


def _medal_counts() -> list[Column]:
    return [*[_count(F.col("MEDAL") == kind).alias(name) for name, kind in MEDAL_KINDS],
            _count().alias("TOTAL")]


def medal_table_by_region(regions: DataFrame, athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    rows = medal_rows_with_region(regions, athletes, event_results)
    return (rows.groupBy("REGION").agg(*_medal_counts())
            .orderBy(F.desc("GOLD"), F.desc("SILVER"), F.desc("BRONZE"), F.asc_nulls_last("REGION")))


def medal_table_by_edition(regions: DataFrame, athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    rows = medal_rows_with_region(regions, athletes, event_results)
    return rows.groupBy("YEAR", "SEASON", "REGION").agg(*_medal_counts())


def region_first_medal(regions: DataFrame, athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    rows = medal_rows_with_region(regions, athletes, event_results)
    year = F.col("YEAR")
    season = F.col("SEASON")
    first = F.min(F.when(year.isNotNull(), F.struct(year.alias("y"), season.isNull().alias("no_season"),
                                                    season.alias("s"))))
    return (rows.groupBy("REGION")
            .agg(F.min(year).alias("FIRST_MEDAL_YEAR"),
                 F.min(F.when(F.col("MEDAL") == "Gold", year)).alias("FIRST_GOLD_YEAR"),
                 first.alias("first"))
            .select("REGION", F.col("FIRST_MEDAL_YEAR").cast("int"), F.col("FIRST_GOLD_YEAR").cast("int"),
                    F.col("first.s").alias("FIRST_SEASON")))


def participation_by_region_and_sex(regions: DataFrame, athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    per_athlete = event_results.groupBy("ATHLETEID").agg(_count().alias("n"))
    rows = athlete_regions(regions, athletes.select("ATHLETEID", "SEX", "NOC"))
    return (rows.join(per_athlete, "ATHLETEID", "left")
            .groupBy("REGION", "SEX")
            .agg(_count().alias("ATHLETES"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("RESULTS")))


def edition_summary(regions: DataFrame, athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    """One profile row per (YEAR, SEASON) of the results."""
    edition = ["YEAR", "SEASON"]
    # Count per event first: distinct values are then taken from that small frame.
    counted = event_results.groupBy(*edition, "CITY", "SPORT", "EVENT").agg(_count().alias("n"), F.count("MEDAL").alias("medals"))
    base = counted.groupBy(*edition).agg(
        F.array_sort(F.collect_set("CITY")).alias("CITIES"),
        F.sum("n").alias("RESULTS"),
        F.size(F.collect_set("SPORT")).cast("bigint").alias("SPORTS"),
        F.size(F.collect_set("EVENT")).cast("bigint").alias("EVENTS"),
        F.sum("medals").alias("MEDALS"))
    # Athletes and regions per edition go through distinct (edition, athlete)
    # pairs, so the joins to athletes and regions see each pair once.
    pairs = event_results.select(*edition, "ATHLETEID").distinct()
    people = pairs.groupBy(*edition).agg(_count().alias("ATHLETES"))
    codes = pairs.join(athletes.select("ATHLETEID", "NOC"), "ATHLETEID").select(*edition, "NOC").distinct()
    r = regions.select(F.col("NOC").alias("r_noc"), "REGION")
    reached = (codes.join(r, codes["NOC"] == r["r_noc"], "left")
               .groupBy(*edition).agg(F.count_distinct("REGION").alias("REGIONS")))
    out = _null_safe_join(base, people, edition)
    out = _null_safe_join(out, reached, edition, "left")
    return out.select(F.col("YEAR").cast("int"), "SEASON", "CITIES", "RESULTS", "ATHLETES",
                      F.coalesce("REGIONS", F.lit(0)).cast("bigint").alias("REGIONS"),
                      "SPORTS", "EVENTS", "MEDALS")


def events_per_sport_by_decade(event_results: DataFrame) -> DataFrame:
    return (event_results.groupBy("SPORT", "SEASON", decade("YEAR").alias("DECADE"))
            .agg(F.count_distinct("EVENT").alias("EVENTS"), _count().alias("RESULTS")))


def top_medal_athletes(athletes: DataFrame, event_results: DataFrame, k: int = 10) -> DataFrame:
    counts = (event_results.where(F.col("MEDAL").isNotNull()).groupBy("ATHLETEID")
              .agg(_count().alias("MEDALS"), _count(F.col("MEDAL") == "Gold").alias("GOLD")))
    top = counts.orderBy(F.desc("MEDALS"), F.desc("GOLD"), F.asc("ATHLETEID")).limit(k)
    return (top.join(athletes.select("ATHLETEID", "NAME", "TEAM", "NOC"), "ATHLETEID", "left")
            .select("ATHLETEID", "NAME", "TEAM", "NOC", "MEDALS", "GOLD")
            .orderBy(F.desc("MEDALS"), F.desc("GOLD"), F.asc("ATHLETEID")))


def multi_team_identities(athletes: DataFrame, union: DataFrame) -> DataFrame:
    """(NAME, SEX, NOC) listed under several teams, and the result rows that adds."""
    teams = F.array_sort(F.collect_list("TEAM"))
    groups = (athletes.groupBy("NAME", "SEX", "NOC")
              .agg(teams.alias("teams"), _count().alias("TEAM_COUNT"),
                   _count(F.col("TEAM").isNull()).alias("null_teams"))
              .where(F.col("TEAM_COUNT") > 1))
    entries = (union.groupBy("Name", "Sex", "NOC").agg(_count().alias("entries"))
               .select(F.col("Name").alias("NAME"), F.col("Sex").alias("SEX"), "NOC", "entries"))
    out = _null_safe_join(groups, entries, ["NAME", "SEX", "NOC"], "left")
    with_null = F.when(F.col("null_teams") > 0, F.concat("teams", F.array(F.lit(None).cast("string"))))
    return out.select("NAME", "SEX", "NOC", with_null.otherwise(F.col("teams")).alias("TEAMS"),
                      "TEAM_COUNT",
                      ((F.col("TEAM_COUNT") - 1) * F.coalesce("entries", F.lit(0))).cast("bigint")
                      .alias("EXTRA_RESULTS"))


def athlete_career_span(event_results: DataFrame) -> DataFrame:
    # A set of editions is gathered before the shuffle, unlike a distinct count; it has one entry per edition at most.
    return event_results.groupBy("ATHLETEID").agg(
        F.min("YEAR").cast("int").alias("FIRST_YEAR"), F.max("YEAR").cast("int").alias("LAST_YEAR"),
        F.size(F.collect_set(F.struct("YEAR", "SEASON"))).cast("bigint").alias("EDITIONS"),
        _count().alias("RESULTS"), F.count("MEDAL").alias("MEDALS"))


def female_share_by_decade(athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    rows = event_results.select("ATHLETEID", "YEAR", "SEASON").join(
        athletes.select("ATHLETEID", "SEX"), "ATHLETEID", "left")
    out = rows.groupBy("SEASON", decade("YEAR").alias("DECADE")).agg(
        _count().alias("RESULTS"), _count(F.col("SEX") == "F").alias("FEMALE"))
    return out.withColumn("FEMALE_SHARE", F.col("FEMALE") / F.col("RESULTS"))


def _aged(union: DataFrame) -> DataFrame:
    return union.where(F.col("Age").isNotNull())


def age_quartiles_by_sport(union: DataFrame) -> DataFrame:
    """Exact interpolated quartiles; the buffer holds one entry per distinct age."""
    q = F.percentile("Age", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (_aged(union).groupBy("Sport", "Sex").agg(_count().alias("ENTRIES"), q.alias("q"))
            .select("Sport", "Sex", "ENTRIES", F.col("q")[0].alias("AGE_P25"),
                    F.col("q")[1].alias("AGE_MEDIAN"), F.col("q")[2].alias("AGE_P75")))


def approx_age_quartiles_by_sport(union: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: rank error at most n/accuracy."""
    q = F.percentile_approx("Age", [0.25, 0.5, 0.75], accuracy)
    return (_aged(union).groupBy("Sport", "Sex").agg(_count().alias("ENTRIES"), q.alias("q"))
            .select("Sport", "Sex", "ENTRIES", F.col("q")[0].alias("AGE_P25"),
                    F.col("q")[1].alias("AGE_MEDIAN"), F.col("q")[2].alias("AGE_P75")))


def approx_region_distribution(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    c = F.col("count_athletes")
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    return (counts.agg(F.ceil(F.avg(c)).cast("bigint").alias("mean_athlete_count"),
                       F.min(c).cast("bigint").alias("min_athlete_count"), q.alias("q"),
                       F.max(c).cast("bigint").alias("max_athlete_count"))
            .select("mean_athlete_count", "min_athlete_count",
                    F.ceil(F.col("q")[0]).cast("bigint").alias("p25_athlete_count"),
                    F.ceil(F.col("q")[1]).cast("bigint").alias("median_athlete_count"),
                    F.ceil(F.col("q")[2]).cast("bigint").alias("p75_athlete_count"),
                    "max_athlete_count"))


def approx_distinct_athletes_per_edition(event_results: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Distinct athletes per edition from a theta sketch.

    The sketch keeps every hash until it holds 2**lg_nominal_entries of them,
    so smaller groups are counted exactly; above that the relative standard
    error is about 1/sqrt(2**lg_nominal_entries) (0.8% at 14).  Sketches merge,
    so the aggregate is partial on the map side like any other.
    """
    sketch = F.theta_sketch_agg("ATHLETEID", lg_nominal_entries)
    return (event_results.groupBy("YEAR", "SEASON")
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("ATHLETES_ESTIMATE")))


def region_code_aliases(regions: DataFrame) -> DataFrame:
    return (regions.where(F.col("REGION").isNotNull()).groupBy("REGION")
            .agg(F.array_sort(F.collect_set("NOC")).alias("NOCS"),
                 F.count_distinct("NOC").alias("CODE_COUNT"))
            .where(F.col("CODE_COUNT") > 1))


def team_alias_groups(regions: DataFrame, union: DataFrame) -> DataFrame:
    """Teams named after a region with a number, such as "X-2", with the region's own team and each one's share.

    Entries are counted per team first; everything after works on team names.
    """
    teams = union.where(F.col("Team").isNotNull()).groupBy(F.col("Team").alias("TEAM")).agg(_count().alias("ENTRIES"))
    numbered = r"^([\s\S]*)-[0-9]+\z"
    aliases = (teams.where(F.col("TEAM").rlike(numbered)).withColumn("BASE_TEAM", F.regexp_extract("TEAM", numbered, 1))
               .join(regions.select(F.col("REGION").alias("BASE_TEAM")), "BASE_TEAM", "left_semi"))
    bases = teams.join(aliases.select(F.col("BASE_TEAM").alias("TEAM")), "TEAM", "left_semi").withColumn("BASE_TEAM", F.col("TEAM"))
    total = F.sum("ENTRIES").over(Window.partitionBy("BASE_TEAM"))
    return aliases.unionByName(bases).select("BASE_TEAM", "TEAM", "ENTRIES", (F.col("ENTRIES") / total).alias("ENTRY_SHARE"))


def name_variant_groups(athletes: DataFrame) -> DataFrame:
    """Names equal after Unicode NFC, lower-casing and white-space folding."""
    named = athletes.where(F.col("NAME").isNotNull()).select("NAME", "SEX", "NOC").distinct()
    folded = named.select(fold_name("NAME").alias("NORMALIZED_NAME"), "SEX", "NOC", "NAME")
    return (folded.groupBy("NORMALIZED_NAME", "SEX", "NOC")
            .agg(F.array_sort(F.collect_set("NAME")).alias("VARIANTS"),
                 F.count_distinct("NAME").alias("VARIANT_COUNT"))
            .where(F.col("VARIANT_COUNT") >= 2))


def duplicate_entry_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        body = drop_label(df)
        groups = body.groupBy(*body.columns).agg(_count().alias("n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ROWS"),
            _count().alias("DISTINCT_ROWS"), _count(F.col("n") > 1).alias("REPEATED_GROUPS"))
            .select(F.lit(name).alias("TABLE_NAME"), "ROWS", "DISTINCT_ROWS",
                    (F.col("ROWS") - F.col("DISTINCT_ROWS")).alias("REPEATED_ROWS"), "REPEATED_GROUPS"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def medal_events_by_team(athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    medals = event_results.where(F.col("MEDAL").isNotNull()).select("ATHLETEID", "YEAR", "SEASON", "EVENT", "MEDAL")
    won = (medals.join(athletes.select("ATHLETEID", "TEAM"), "ATHLETEID", "left")
           .select("TEAM", "YEAR", "SEASON", "EVENT", "MEDAL").distinct())
    return won.groupBy("TEAM").agg(*_medal_counts())


def body_metrics_by_sport(summer_deduped: DataFrame) -> DataFrame:
    return summer_deduped.groupBy("Sport", "Sex").agg(
        _count().alias("ENTRIES"), F.count("Height").alias("MEASURED"),
        F.avg("Height").alias("AVG_HEIGHT"), F.avg("Weight").alias("AVG_WEIGHT"))


def repeat_host_cities(event_results: DataFrame) -> DataFrame:
    editions = (event_results.where(F.col("CITY").isNotNull() & F.col("YEAR").isNotNull()
                                    & F.col("SEASON").isNotNull())
                .select("CITY", "YEAR", "SEASON").distinct())
    listed = F.transform(F.array_sort(F.collect_list(F.struct("YEAR", "SEASON"))),
                         lambda e: F.concat(e["YEAR"].cast("string"), F.lit(" "), e["SEASON"]))
    return (editions.groupBy("CITY").agg(_count().alias("games_count"), listed.alias("EDITIONS"))
            .where(F.col("games_count") >= 2)
            .orderBy(F.desc("games_count"), F.asc("CITY")))


CONFLICT_COLUMNS = ["City", "Age", "Height", "Weight", "Medal", "Bib"]


def conflicting_entries(union: DataFrame) -> DataFrame:
    """Entries listed on several rows that disagree in a detail, a missing value counting as one."""
    entry = ["Name", "Sex", "NOC", "Team", "Year", "Season", "Sport", "Event"]
    ranges = [part for c in CONFLICT_COLUMNS for part in (F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.count(c).alias(f"{c}_given"))]
    listed = (union.where(F.col("Name").isNotNull()).groupBy(*entry)
              .agg(_count().alias("LISTED"), F.count("Medal").alias("MEDAL_ROWS"), *ranges).where(F.col("LISTED") > 1))
    differs = [F.when((F.col(f"{c}_min") != F.col(f"{c}_max")) | ((F.col(f"{c}_given") > 0) & (F.col(f"{c}_given") < F.col("LISTED"))), F.lit(c))
               for c in CONFLICT_COLUMNS]
    return (listed.withColumn("Year", F.col("Year").cast("int"))
            .select(*entry, "LISTED", "MEDAL_ROWS", F.array_compact(F.array(*differs)).alias("CONFLICTS"))
            .where(F.size("CONFLICTS") > 0))


def longest_gold_streaks(regions: DataFrame, athletes: DataFrame, event_results: DataFrame) -> DataFrame:
    """Per event, the longest runs of consecutive editions in which one region took gold, ties included.

    Rows without gold only say that an edition took place, so each edition
    keeps one of them.  Windows see one row per edition and winning region.
    """
    event = ["SEASON", "EVENT"]
    held = (event_results.where(F.col("YEAR").isNotNull() & F.col("EVENT").isNotNull())
            .select(*event, F.col("YEAR").cast("int").alias("YEAR"), F.when(F.col("MEDAL") == "Gold", F.col("ATHLETEID")).alias("ATHLETEID")).distinct())
    winners = athlete_regions(regions, held.join(athletes.select("ATHLETEID", "NOC"), "ATHLETEID", "left")).select(*event, "YEAR", "REGION").distinct()
    won = (winners.withColumn("edition", F.dense_rank().over(Window.partitionBy(*event).orderBy("YEAR")))
           .where(F.col("REGION").isNotNull()))
    # Consecutive editions keep the same distance to the region's count of golds.
    run = F.col("edition") - F.row_number().over(Window.partitionBy(*event, "REGION").orderBy("YEAR"))
    streaks = (won.withColumn("run", run).groupBy(*event, "REGION", "run")
               .agg(F.min("YEAR").alias("FIRST_YEAR"), F.max("YEAR").alias("LAST_YEAR"), _count().alias("EDITIONS")))
    return (streaks.withColumn("longest", F.max("EDITIONS").over(Window.partitionBy(*event)))
            .where(F.col("EDITIONS") == F.col("longest")).drop("run", "longest"))


def medals_against_expectation(regions: DataFrame, team_entries: DataFrame) -> DataFrame:
    """Medals of each region's teams against what the average rates of their events would give.

    Teams are counted per event and code before anything else, so an event that
    many teams entered is a few hundred rows where its rate is worked out.
    """
    event = ["Year", "Season", "Event"]
    teams = team_entries.groupBy("team_id").agg(*[F.min(c).alias(c) for c in ("NOC", *event, "Medal")])
    entered = teams.groupBy(*event, "NOC").agg(_count().alias("teams"), F.count("Medal").alias("medals"))
    of_event = Window.partitionBy(*event)
    expected = entered.withColumn("expected", F.col("teams") * F.sum("medals").over(of_event) / F.sum("teams").over(of_event))
    per_code = expected.groupBy("NOC").agg(*[F.sum(c).alias(c) for c in ("teams", "medals", "expected")])
    out = athlete_regions(regions, per_code).groupBy("REGION").agg(
        F.sum("teams").alias("TEAMS"), F.sum("medals").alias("MEDALS"), F.sum("expected").alias("EXPECTED"))
    return out.withColumn("RATIO", F.when(F.col("EXPECTED") > 0, F.col("MEDALS") / F.col("EXPECTED")))
