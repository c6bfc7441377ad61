"""The physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from podium import jobs
from podium.functions.keys import row_md5
from tests.conftest import data_dir


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_medal_filter_reaches_the_scans(spark, capsys):
    text = plan_text(jobs.decade_medal_leaders(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(Medal)]" in text
    assert "WindowGroupLimit" in text


def test_listing_reads_no_bodies(spark, capsys):
    text = plan_text(jobs.list_source_files(spark, data_dir("sf0.001")), capsys)
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("body" not in line for line in read_schemas)


def test_results_build_shuffles_three_times(spark, capsys):
    text = plan_text(jobs.build_event_results(spark, data_dir("sf0.001")), capsys)
    exchanges = [line for line in text.splitlines() if line.strip().startswith("(") and "Exchange" in line
                 and "Broadcast" not in line]
    # Entries are dealt by identity, and so are their athlete rows; nothing else moves.
    assert len(exchanges) == 2


@pytest.mark.parametrize("job", [jobs.report_suite, jobs.female_share_by_decade])
def test_entries_move_without_their_hashed_identity(spark, capsys, job):
    """Hashes don't compress; the key is worked out where the entries arrive."""
    text = plan_text(job(spark, data_dir("sf0.001")), capsys)
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", text, re.M)
    entries = [columns for columns in moved if "Name#" in columns]
    assert entries and not any("identity_key" in columns for columns in entries)


def test_medal_chances_come_from_stored_features(spark, capsys):
    """Scoring doesn't build the features again."""
    assert "Exchange" not in plan_text(jobs.medal_chance_model(spark, data_dir("sf0.001")), capsys)


def test_landing_checks_parse_the_entries_once(spark, capsys):
    text = plan_text(jobs.validate_landing_batch(spark, data_dir("sf0.001")), capsys)
    # The entries and their headers; the records of the regions are kept.
    assert len([line for line in text.splitlines() if line.startswith("ReadSchema") and "body" in line]) == 2


@pytest.mark.parametrize("job", [jobs.athlete_birth_years, jobs.conflicting_entries])
def test_reports_per_person_shuffle_the_entries_once(spark, capsys, job):
    text = plan_text(job(spark, data_dir("sf0.001")), capsys)
    assert len([line for line in text.splitlines() if line.strip().startswith("(") and "Exchange" in line]) == 1


def test_names_one_letter_apart_are_shuffled_once(spark, capsys):
    """Entries, folded names and their keys move once each; both sides of the join share the last."""
    # Shared shuffles show in the plan only if it's final, and small tables would be broadcast.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        text = plan_text(jobs.misspelled_athlete_names(spark, data_dir("sf0.001")), capsys)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 3
