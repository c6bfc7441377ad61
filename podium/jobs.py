"""One entry point per named query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.  Each
function reads what it needs and hands DataFrames to the library; jobs that
write (loads, streams, side tables) do so under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.keys import row_md5 as _row_md5
from podium.operators.sampling import stratified_sample
from podium.operators.sketches import heavy_hitters
from podium.plans import analysis, landed, load, medal_model, model, people, reports
from podium.session import fresh_database, scratch_path
from podium.streaming import entries, refresh
from podium.streaming import landing as landing_streams
from podium.streaming.common import stream_table
from podium.sources import csvtext, landing
from podium.sources.raw import read_landing, read_raw, read_table, table_path


def _curated(spark: SparkSession, data_dir: str, four_key: bool = False) -> model.Curated:
    return model.build_curated(read_raw(spark, data_dir), four_key=four_key)


# --- curated model -----------------------------------------------------------

def build_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_regions(read_table(spark, data_dir, "region_codes"))


def build_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_athletes(read_raw(spark, data_dir))


def build_event_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_event_results(read_raw(spark, data_dir))


def build_event_results_four_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_event_results(read_raw(spark, data_dir), four_key=True)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dedup_entries(read_table(spark, data_dir, "summer_entries"))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return model.union_seasons(raw.summer, raw.winter)


def row_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    summer = read_table(spark, data_dir, "summer_entries")
    return summer.select("idx", _row_md5("Name", "Sex", "NOC", "Team", "Event").alias("ROW_MD5"))


# --- standard reports -----------------------------------------------------------

def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return reports.top_regions(reports.region_counts(c.regions, c.athletes))


def bottom_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return reports.bottom_regions(reports.region_counts(c.regions, c.athletes))


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return reports.region_distribution(reports.region_counts(c.regions, c.athletes))


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sex_distribution(_curated(spark, data_dir).athletes)


def decade_medal_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return reports.decade_medal_leaders(c.athletes, c.event_results)


def top_host_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_host_cities(_curated(spark, data_dir).event_results)


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return reports.report_suite(c.regions, c.athletes, c.event_results)


# --- landed objects ----------------------------------------------------------

def file_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_stems(read_landing(spark, data_dir).select("path"))


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.list_source_files(read_landing(spark, data_dir))


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.eligible_objects(read_landing(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return csvtext.csv_scan(_eligible(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return csvtext.null_token_counts(_eligible(spark, data_dir))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return csvtext.infer_types(_eligible(spark, data_dir))


def csv_folder_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = _eligible(spark, data_dir)
    landing.require_any(objects)
    return csvtext.folder_tables(objects)


def redelivered_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.redelivered_objects(read_landing(spark, data_dir))


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records, written to a side table under the work folder."""
    side = scratch_path(spark, "quarantine")
    landed.malformed_records(read_landing(spark, data_dir)).write.parquet(side)
    return spark.read.parquet(side)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = landing.eligible_objects(read_landing(spark, data_dir))
    landed.require_result_columns(objects)
    return landed.conform_results(csvtext.fail_on_long_records(csvtext.parsed_records(objects)))


def validate_landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.validate(read_landing(spark, data_dir), read_table(spark, data_dir, "region_codes"))


# --- checks and loads ----------------------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.check_primary_keys(_curated(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.check_foreign_keys(_curated(spark, data_dir))


def run_full_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the stored raw tables into the keyed tables of ``database`` (a fresh
    one by default); rerunning into the same database changes nothing."""
    return load.load_model(spark, database or fresh_database(spark, "games"),
                           model.build_curated(read_raw(spark, data_dir)))


def reload_from_landing(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild the curated tables from every eligible landed object, in one batch."""
    raw = landed.landed_raw_tables(read_landing(spark, data_dir), read_table(spark, data_dir, "region_codes"))
    return load.load_model(spark, database or fresh_database(spark, "games"), model.build_curated(raw))


# --- extended reports ------------------------------------------------------------

def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.edition_summary(c.regions, c.athletes, c.event_results)


def events_per_sport_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.events_per_sport_by_decade(_curated(spark, data_dir).event_results)


def top_medal_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.top_medal_athletes(c.athletes, c.event_results)


def multi_team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    union = union_seasons(spark, data_dir)
    return analysis.multi_team_identities(model.athletes_from_union(union), union)


def athlete_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.athlete_career_span(_curated(spark, data_dir).event_results)


def region_first_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.region_first_medal(c.regions, c.athletes, c.event_results)


def female_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.female_share_by_decade(c.athletes, c.event_results)


def age_quartiles_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.age_quartiles_by_sport(union_seasons(spark, data_dir))


def approx_age_quartiles_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_age_quartiles_by_sport(union_seasons(spark, data_dir))


def region_code_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.region_code_aliases(build_regions(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.name_variant_groups(build_athletes(spark, data_dir))


def duplicate_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return analysis.duplicate_entry_report({"summer_entries": raw.summer, "winter_entries": raw.winter})


def medal_events_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.medal_events_by_team(c.athletes, c.event_results)


def body_metrics_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.body_metrics_by_sport(dedup_rows(spark, data_dir))


def repeat_host_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.repeat_host_cities(_curated(spark, data_dir).event_results)


def conflicting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.conflicting_entries(union_seasons(spark, data_dir))


def longest_gold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.longest_gold_streaks(c.regions, c.athletes, c.event_results)


def medals_against_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.medals_against_expectation(build_regions(spark, data_dir), read_table(spark, data_dir, "team_entries"))


def participation_by_region_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.participation_by_region_and_sex(c.regions, c.athletes, c.event_results)


def medal_table_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.medal_table_by_region(c.regions, c.athletes, c.event_results)


def medal_table_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.medal_table_by_edition(c.regions, c.athletes, c.event_results)


def approx_region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return analysis.approx_region_distribution(reports.region_counts(c.regions, c.athletes))


def approx_distinct_athletes_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_distinct_athletes_per_edition(_curated(spark, data_dir).event_results)


def heavy_medal_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    teams = reports.medal_rows_with_team(c.athletes, c.event_results).select("TEAM")
    found = heavy_hitters(teams, "TEAM", support=0.005, error=0.001)
    return found.select("TEAM", F.col("ESTIMATE").alias("MEDALS_ESTIMATE"))


def sample_entries_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    summer = read_table(spark, data_dir, "summer_entries")
    return stratified_sample(summer, ["Year", "Season"], fraction=0.01, seed=20240726)


def athlete_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.person_clusters(build_athletes(spark, data_dir))


def athlete_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.birth_years(union_seasons(spark, data_dir))


def misspelled_athlete_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.misspelled_names(union_seasons(spark, data_dir))


def team_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.team_alias_groups(build_regions(spark, data_dir), union_seasons(spark, data_dir))


def medal_chance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _curated(spark, data_dir)
    return medal_model.medal_chance(c.union, c.regions)


# --- streaming -------------------------------------------------------------------
#
# Each takes a folder ``root`` for its progress and output.  Called again with the
# same one, a job resumes and takes only files that are new; without it, a job
# starts afresh in a folder of its own.

def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name))


def streaming_dedup_entries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "dedup-stream")
    entries.dedup_stream(_stream(spark, data_dir, "summer_entries"), f"{root}/rows", f"{root}/checkpoint")
    return entries.read_dedup_output(spark, f"{root}/rows")


def streaming_medal_standings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "medal-standings")
    job = entries.MedalStandings(root, build_regions(spark, data_dir))
    job.run(_stream(spark, data_dir, "summer_entries"), _stream(spark, data_dir, "winter_entries"), f"{root}/checkpoint")
    return spark.read.parquet(job.output)


def _landing_job(kind, spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    job = kind(root)
    job.run(_stream(spark, data_dir, "landing_files"), f"{root}/checkpoint")
    return job.result(spark)


def streaming_hourly_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _landing_job(landing_streams.HourlyArrivals, spark, data_dir, root or scratch_path(spark, "hourly-arrivals"))


def streaming_landing_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _landing_job(landing_streams.LandingQuarantine, spark, data_dir, root or scratch_path(spark, "landing-quarantine"))


def streaming_first_seen_athletes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _landing_job(landing_streams.FirstSeenAthletes, spark, data_dir, root or scratch_path(spark, "first-seen"))


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Bring the tables of ``database`` up to date; to resume, give the same ``root`` and ``database``."""
    if (root is None) != (database is None):
        raise ValueError("progress and tables belong together: give both root and database, or neither")
    root = root or scratch_path(spark, "incremental-refresh")
    job = refresh.IncrementalRefresh(root, database or fresh_database(spark, "games"), read_table(spark, data_dir, "region_codes"))
    job.load_codes(spark)
    job.run(_stream(spark, data_dir, "landing_files"), f"{root}/checkpoint")
    return job.counts(spark)
