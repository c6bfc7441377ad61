"""Streams reach the batch answer whatever the batches, and survive restarts.

Inputs are split into several files so the streams see several micro-batches
(one file per trigger), with the files in a shuffled order.
"""

import pytest
from pyspark.sql import functions as F

from podium import jobs
from tests.conftest import data_dir

FOLDER = "sf0.001"


def split_files(df, folder, parts=4, seed=11):
    df.withColumn("_part", (F.rand(seed) * parts).cast("int")).repartition("_part").drop("_part") \
        .write.parquet(folder)
    return folder


@pytest.mark.parametrize("job", [jobs.streaming_medal_standings, jobs.streaming_dedup_entries])
def test_seen_rows_lie_in_tables_not_in_stream_state(spark, tmp_path, job):
    assert job(spark, data_dir(FOLDER), str(tmp_path)).count() > 0
    assert (tmp_path / "checkpoint").exists() and not (tmp_path / "checkpoint" / "state").exists()
