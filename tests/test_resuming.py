"""Streaming jobs called again take only new files, and loads leave stored files alone."""

from pyspark.sql import functions as F

from podium import jobs
from podium.session import fresh_database
from podium.sources.raw import read_table
from tests.conftest import as_bag, data_dir

TABLES = ["region_codes", "summer_entries", "winter_entries", "landing_files"]


def grow(spark, folder, part):
    """Append one of two parts of every table, so that tables are folders of part files."""
    for name in TABLES:
        table = read_table(spark, data_dir("sf0.001"), name)
        some = table if name == "region_codes" and not part else table.where(F.pmod(F.xxhash64(table.columns[0]), F.lit(2)) == part)
        if name != "region_codes" or not part:
            some.repartition(2).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_streaming_jobs_resume_on_a_growing_table(spark, tmp_path):
    folder, whole = str(tmp_path / "data"), data_dir("sf0.001")
    names = ["streaming_dedup_entries", "streaming_hourly_arrivals"]
    for part in (0, 1):
        grow(spark, folder, part)
        got = {n: as_bag(getattr(jobs, n)(spark, folder, root=str(tmp_path / n)).collect()) for n in names}
    assert got["streaming_dedup_entries"] == as_bag(jobs.dedup_rows(spark, whole).collect())
    assert got["streaming_hourly_arrivals"] == as_bag(jobs.streaming_hourly_arrivals(spark, whole).collect())


def test_refresh_resumes_and_keeps_stored_records_once(spark, tmp_path):
    folder, root, database = str(tmp_path / "data"), str(tmp_path / "root"), fresh_database(spark, "resumed")
    for part in (0, 1):
        grow(spark, folder, part)
        got = as_bag(jobs.incremental_refresh(spark, folder, root, database).collect())
    assert got == as_bag(jobs.reload_from_landing(spark, data_dir("sf0.001")).collect())
    history = spark.read.parquet(f"{root}/records")
    assert history.count() == history.select("folder", "columns", "fields").distinct().count()
    files = set(spark.table(f"{database}.event_results").inputFiles())
    assert as_bag(jobs.incremental_refresh(spark, folder, root, database).collect()) == got
    assert set(spark.table(f"{database}.event_results").inputFiles()) == files
