"""Each query with an exact answer is compared with reference SQL run by DuckDB
over the same raw tables (sf0.001 and a copy with nulls, repeats and repeated
keys)."""

import os

import pytest

from podium import jobs
from podium.plans import analysis_sql, model_sql
from podium.sources import landing_sql
from tests.conftest import as_bag, data_dir, duck

CASES = {
    "build_regions": model_sql.BUILD_REGIONS_SQL,
    "build_athletes": model_sql.BUILD_ATHLETES_SQL,
    "build_event_results": model_sql.BUILD_EVENT_RESULTS_SQL,
    "build_event_results_four_key": model_sql.BUILD_EVENT_RESULTS_FOUR_KEY_SQL,
    "dedup_rows": model_sql.DEDUP_ROWS_SQL,
    "union_seasons": model_sql.UNION_SEASONS_SQL,
    "row_md5": model_sql.ROW_MD5_SQL,
    "medal_table_by_region": analysis_sql.MEDAL_TABLE_BY_REGION_SQL,
    "medal_table_by_edition": analysis_sql.MEDAL_TABLE_BY_EDITION_SQL,
    "region_first_medal": analysis_sql.REGION_FIRST_MEDAL_SQL,
    "participation_by_region_and_sex": analysis_sql.PARTICIPATION_BY_REGION_AND_SEX_SQL,
    "edition_summary": analysis_sql.EDITION_SUMMARY_SQL,
    "events_per_sport_by_decade": analysis_sql.EVENTS_PER_SPORT_BY_DECADE_SQL,
    "top_medal_athletes": analysis_sql.TOP_MEDAL_ATHLETES_SQL,
    "multi_team_identities": analysis_sql.MULTI_TEAM_IDENTITIES_SQL,
    "athlete_career_span": analysis_sql.ATHLETE_CAREER_SPAN_SQL,
    "female_share_by_decade": analysis_sql.FEMALE_SHARE_BY_DECADE_SQL,
    "age_quartiles_by_sport": analysis_sql.AGE_QUARTILES_BY_SPORT_SQL,
    "region_code_aliases": analysis_sql.REGION_CODE_ALIASES_SQL,
    "duplicate_entry_report": analysis_sql.DUPLICATE_ENTRY_REPORT_SQL,
    "medal_events_by_team": analysis_sql.MEDAL_EVENTS_BY_TEAM_SQL,
    "body_metrics_by_sport": analysis_sql.BODY_METRICS_BY_SPORT_SQL,
    "repeat_host_cities": analysis_sql.REPEAT_HOST_CITIES_SQL,
    "conflicting_entries": analysis_sql.CONFLICTING_ENTRIES_SQL,
    "longest_gold_streaks": analysis_sql.LONGEST_GOLD_STREAKS_SQL,
    "medals_against_expectation": analysis_sql.MEDALS_AGAINST_EXPECTATION_SQL,
    "check_primary_key": analysis_sql.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_key": analysis_sql.CHECK_FOREIGN_KEY_SQL,
    "file_stems": landing_sql.FILE_STEMS_SQL,
    "list_source_files": landing_sql.LIST_SOURCE_FILES_SQL,
    "redelivered_objects": landing_sql.REDELIVERED_OBJECTS_SQL,
}

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = getattr(jobs, name)(spark, path).collect()
    expected = duck(path).execute(CASES[name]).fetchall()
    assert as_bag(got) == as_bag(expected)
