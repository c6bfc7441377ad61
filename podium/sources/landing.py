"""Objects landing under the drop prefix, as rows of ``landing_files``.

An object store is listed as a table of (path, modified_at, size_bytes, body).
Eligibility is a per-row predicate on the path and size, so listing never reads
a body and the parquet scan prunes that column away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.rows import spread

DROP_PREFIX = "s3a://games-landing/raw/"
SUMMER_FOLDER = "athletes_summer_games"
WINTER_FOLDER = "athletes_winter_games"
REGIONS_FOLDER = "regions"
FOLDERS = (SUMMER_FOLDER, WINTER_FOLDER, REGIONS_FOLDER)
ENTRY_FOLDERS = (SUMMER_FOLDER, WINTER_FOLDER)


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(name: Column) -> Column:
    """The name without its last '.' and what follows; '' when there is no '.'."""
    return F.when(F.instr(name, ".") == 0, F.lit("")).otherwise(
        F.regexp_replace(name, r"\.[^.]*$", ""))


def file_stems(landing: DataFrame) -> DataFrame:
    """PATH, FILE_NAME, IS_CSV (case-sensitive '.csv' suffix) and STEM per object."""
    name = file_name(F.col("path"))
    return landing.select(F.col("path").alias("PATH"), name.alias("FILE_NAME"),
                          name.endswith(".csv").alias("IS_CSV"), file_stem(name).alias("STEM"))


def _relative(prefix: str) -> Column:
    return F.substring(F.col("path"), len(prefix) + 1, 1 << 30)


def folder_of(prefix: str = DROP_PREFIX) -> Column:
    """The path segment right after the prefix, or null when there is none."""
    rel = _relative(prefix)
    return F.when(F.col("path").startswith(prefix) & (F.instr(rel, "/") > 0),
                  F.substring_index(rel, "/", 1))


def name_in_folder(prefix: str = DROP_PREFIX) -> Column:
    """What follows '<prefix><folder>/' (may still hold '/' when nested)."""
    rel = _relative(prefix)
    return F.substring(rel, F.instr(rel, "/") + 1, 1 << 30)


def eligible(prefix: str = DROP_PREFIX, folders: Sequence[str] = FOLDERS) -> Column:
    """True for objects loading takes: a top-level, non-hidden, non-empty '.csv'."""
    name = name_in_folder(prefix)
    return (F.col("path").startswith(prefix)
            & folder_of(prefix).isin(*folders)
            & (F.instr(name, "/") == 0)
            & name.endswith(".csv")
            & ~name.startswith("_") & ~name.startswith(".")
            & (F.col("size_bytes") > 0))


def eligible_objects(landing: DataFrame, prefix: str = DROP_PREFIX,
                     folders: Sequence[str] = FOLDERS, with_body: bool = True) -> DataFrame:
    """Eligible objects with FOLDER and STEM; the body only when asked for."""
    cols = ["path", "modified_at", "size_bytes"] + (["body"] if with_body else [])
    name = name_in_folder(prefix)
    objects = (landing.select(*cols).where(eligible(prefix, folders))
               .withColumn("folder", folder_of(prefix))
               .withColumn("stem", F.regexp_replace(name, r"\.csv$", "")))
    # Parsing is CPU-heavy: make sure the objects are spread over all cores.
    return spread(objects) if with_body else objects


def require_folders(objects: DataFrame, folders: Sequence[str] = FOLDERS) -> None:
    """Fail, naming the folder, when a folder holds no eligible object.

    Brings back at most one small row per folder.
    """
    present = {r["folder"] for r in objects.select("folder").distinct().collect()}
    missing = [f for f in folders if f not in present]
    if missing:
        raise ValueError(f"no eligible .csv object in folder(s): {', '.join(missing)}")


def list_source_files(landing: DataFrame, prefix: str = DROP_PREFIX,
                      folders: Sequence[str] = FOLDERS) -> DataFrame:
    """The CSV objects loading takes: PATH, FOLDER, STEM, SIZE_BYTES, MODIFIED_AT."""
    objects = eligible_objects(landing, prefix, folders, with_body=False)
    require_folders(objects, folders)
    return objects.select(F.col("path").alias("PATH"), F.col("folder").alias("FOLDER"),
                          F.col("stem").alias("STEM"), F.col("size_bytes").alias("SIZE_BYTES"),
                          F.col("modified_at").alias("MODIFIED_AT"))


def require_any(objects: DataFrame) -> None:
    """Fail when the prefix holds no eligible CSV object at all."""
    if objects.select("path").limit(1).count() == 0:
        raise ValueError("no eligible .csv object under the drop prefix")
