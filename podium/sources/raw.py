"""Raw input tables as the loading jobs receive them.

``region_codes``, ``summer_entries`` and ``winter_entries`` are the code list
and the two per-season entry lists; ``landing_files`` holds one row per object
found under the drop prefix (path, landing time, size and the whole body).
Each is stored as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REGION_CODES = "region_codes"
SUMMER_ENTRIES = "summer_entries"
WINTER_ENTRIES = "winter_entries"
LANDING_FILES = "landing_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))



@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of the curated model."""

    region_codes: DataFrame
    summer: DataFrame
    winter: DataFrame


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        region_codes=read_table(spark, data_dir, REGION_CODES),
        summer=read_table(spark, data_dir, SUMMER_ENTRIES),
        winter=read_table(spark, data_dir, WINTER_ENTRIES),
    )


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)
