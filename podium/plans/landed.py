"""Raw tables formed from landed CSV objects, and checks on landed data.

Each folder's eligible objects, parsed and typed column by column from all of
the folder's values, form that folder's raw table: the summer and winter entry
lists, and the region codes (the code-list table plus the ``regions`` folder).
Parsing happens once: the parsed records are checkpointed to the shared work
folder and both type inference and the typed tables read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.constraints import integer_text
from podium.operators.rows import dedup_rows, drop_label
from podium.sources import csvtext
from podium.sources.landing import (ENTRY_FOLDERS, FOLDERS, REGIONS_FOLDER, SUMMER_FOLDER,
                                    WINTER_FOLDER, eligible_objects, require_folders)
from podium.sources.raw import RawTables

REQUIRED_ENTRY_COLUMNS = ["Name", "Sex", "NOC", "Team", "Year", "Season", "City", "Sport", "Event", "Medal"]
RESULT_TYPES = [("Year", "YEAR", "int"), ("Season", "SEASON", "string"), ("City", "CITY", "string"),
                ("Sport", "SPORT", "string"), ("Event", "EVENT", "string"), ("Medal", "MEDAL", "string")]


def landed_records(landing: DataFrame, strict: bool = True) -> DataFrame:
    """Parsed records of all eligible objects, materialised once."""
    objects = eligible_objects(landing)
    require_folders(objects, FOLDERS)
    records = csvtext.parsed_records(objects)
    if strict:
        records = csvtext.fail_on_long_records(records)
    return records.checkpoint(eager=True)


def folder_type_map(records: DataFrame, folders=FOLDERS) -> dict[str, dict[str, str]]:
    """Inferred type per column, per folder (one small row per folder column)."""
    cells = records.select("folder", "fields", F.posexplode("columns").alias("p", "column"))
    value = csvtext.as_missing(F.get(F.col("fields"), F.col("p") + 1))
    found = (cells.groupBy("folder", "column").agg(*csvtext.type_counts(value), F.min("p").alias("first_position"))
             .select("folder", "column", "first_position", csvtext.inferred_type().alias("type")))
    out: dict[str, dict[str, str]] = {f: {} for f in folders}
    for r in found.orderBy("folder", "first_position", "column").collect():
        out.setdefault(r["folder"], {})[r["column"]] = r["type"]
    return out


def landed_raw_tables(landing: DataFrame, region_codes: DataFrame,
                      records: DataFrame | None = None) -> RawTables:
    """Region codes and both entry lists as formed from the landed objects.

    Each table keeps its row label as ``idx`` so the model sets it aside the
    same way as for the stored raw tables.
    """
    if records is None:
        records = landed_records(landing)
    types = folder_type_map(records)
    summer = csvtext.typed_table(records, SUMMER_FOLDER, types[SUMMER_FOLDER])
    winter = csvtext.typed_table(records, WINTER_FOLDER, types[WINTER_FOLDER])
    landed_regions = csvtext.typed_table(records, REGIONS_FOLDER, types[REGIONS_FOLDER])
    codes = region_codes.select(F.col("idx").cast("string").alias("idx"), "NOC", "region", "notes")
    regions = codes.unionByName(landed_regions.select(
        "idx", *[F.col(c).cast("string").alias(c) for c in ("NOC", "region", "notes")]))
    return RawTables(region_codes=regions, summer=summer, winter=winter)


def require_result_columns(objects: DataFrame, folder: str = SUMMER_FOLDER) -> None:
    """Fail, naming the object, when a header lacks one of the result columns
    (matched ignoring case).  Reads headers only; brings back a few rows at most."""
    heads = csvtext.header_columns(objects.where(F.col("folder") == folder))
    have = (objects.where(F.col("folder") == folder).select("path").join(
        heads.groupBy("path").agg(F.collect_set(F.lower("COLUMN_NAME")).alias("have")), "path", "left")
        .withColumn("have", F.coalesce("have", F.array().cast("array<string>"))))  # a header may hold the row label only
    need = F.array(*[F.lit(source.lower()) for source, _, _ in RESULT_TYPES])
    lacking = have.select("path", F.array_except(need, F.col("have")).alias("missing")) \
        .where(F.size("missing") > 0).limit(5).collect()
    if lacking:
        shown = "; ".join(f"{r.path} lacks {', '.join(r.missing)}" for r in lacking)
        raise ValueError(f"objects lack result columns: {shown}")


def conform_results(records: DataFrame, folder: str = SUMMER_FOLDER) -> DataFrame:
    """Landed result columns matched by name (ignoring case) and typed.

    PATH, RECORD, YEAR int and SEASON, CITY, SPORT, EVENT, MEDAL strings.
    An object lacking one of the six columns, or a Year text that is neither
    sign-and-digits nor a decimal number, stops the job.
    """
    rows = records.where(F.col("folder") == folder)
    lowered = F.transform(F.col("columns"), lambda c: F.lower(c))
    out = [F.col("path").alias("PATH"), "RECORD"]
    for source, target, typ in RESULT_TYPES:
        idx = F.array_position(lowered, F.lit(source.lower())).cast("int")
        missing = F.raise_error(F.concat(F.lit(f"object lacks column {source}: "), F.col("path")))
        raw = F.when(idx > 0, csvtext.as_missing(F.get(F.col("fields"), idx))).otherwise(missing.cast("string"))
        value = integer_text(raw, target) if typ == "int" else raw
        out.append(value.alias(target))
    return rows.select(*out)


def redelivered_objects(landing: DataFrame) -> DataFrame:
    """Objects whose whole body repeats an earlier object of the same folder.

    Bodies are compared by SHA-256 digest plus size.  The earliest object per
    (folder, digest) comes from a partial aggregate, so a body delivered very
    many times is reduced locally before the shuffle; the join back is on a
    small distinct-key side.
    """
    objects = eligible_objects(landing).select(
        "path", "folder", "modified_at", "size_bytes", F.sha2(F.col("body"), 256).alias("digest"))
    first = objects.groupBy("folder", "digest", "size_bytes").agg(
        F.min(F.struct("modified_at", "path")).alias("first"))
    joined = objects.join(first, ["folder", "digest", "size_bytes"])
    return joined.where(F.col("path") != F.col("first.path")).select(
        F.col("path").alias("PATH"), F.col("folder").alias("FOLDER"),
        F.col("first.path").alias("FIRST_PATH"), F.col("modified_at").alias("MODIFIED_AT"))


def malformed_records(landing: DataFrame) -> DataFrame:
    """Records whose field count differs from their header's."""
    records = csvtext.parsed_records(eligible_objects(landing))
    return records.where(F.col("field_count") != F.col("header_count")).select(
        F.col("path").alias("PATH"), "RECORD", F.col("field_count").cast("int").alias("FIELDS"),
        F.col("header_count").cast("int").alias("HEADER_FIELDS"), "LINE_TEXT")


def _entry_value(name: str) -> F.Column:
    idx = F.array_position(F.col("columns"), F.lit(name)).cast("int")
    return F.when(idx > 0, csvtext.as_missing(F.get(F.col("fields"), idx)))


def validate(landing: DataFrame, region_codes: DataFrame) -> DataFrame:
    """CHECK, FOLDER, VALUE, ROWS: each problem that would stop a load.

    Entry objects, nearly all of the input, are parsed once: codes and years to
    report are counted together.  Only the regions objects need their types;
    their records are kept, as finding them means reading every body.
    """
    objects = eligible_objects(landing)
    landed = csvtext.parsed_records(eligible_objects(landing, folders=[REGIONS_FOLDER])).select("folder", "columns", "fields").checkpoint(eager=True)
    landed_regions = csvtext.typed_table(landed, REGIONS_FOLDER, folder_type_map(landed)[REGIONS_FOLDER])
    codes = region_codes.select(F.col("idx").cast("string").alias("idx"), "NOC", "region", "notes")
    regions = dedup_rows(drop_label(codes.unionByName(landed_regions.select(
        "idx", *[F.col(c).cast("string").alias(c) for c in ("NOC", "region", "notes")]))))
    per_noc = regions.groupBy("NOC").agg(F.count(F.lit(1)).alias("ROWS"))
    conflicts = per_noc.where(F.col("NOC").isNull() | (F.col("ROWS") > 1)).select(
        F.lit("region_conflict").alias("CHECK"), F.lit(REGIONS_FOLDER).alias("FOLDER"),
        F.col("NOC").alias("VALUE"), "ROWS")

    entries = csvtext.parsed_records(objects.where(F.col("folder").isin(*ENTRY_FOLDERS)))
    y = F.col("year")
    codes_known = regions.select(F.col("NOC").alias("known")).where(F.col("known").isNotNull()).distinct()
    doubtful = (entries.select("folder", _entry_value("NOC").alias("noc"), _entry_value("Year").alias("year"))
                .select("folder", F.explode(F.array(F.struct(F.lit("unknown_code").alias("check"), F.col("noc").alias("value")),
                                                    F.struct(F.lit("bad_year").alias("check"), y.alias("value")))).alias("v"))
                .groupBy("folder", "v.check", "v.value").agg(F.count(F.lit(1)).alias("ROWS")))
    value = F.col("value")
    fits = F.when(F.col("check") == "bad_year", value.rlike(csvtext.INT_PATTERN) | value.rlike(csvtext.DECIMAL_PATTERN)).otherwise(False)
    found = (doubtful.where(value.isNotNull() & ~fits)
             .join(codes_known, (F.col("check") == "unknown_code") & (value == F.col("known")), "left_anti")
             .select(F.col("check").alias("CHECK"), F.col("folder").alias("FOLDER"), value.alias("VALUE"), "ROWS"))

    headers = objects.where(F.col("folder").isin(*ENTRY_FOLDERS)).select("path", "folder", csvtext.header(F.col("body")).alias("columns"))
    required = F.array(*[F.lit(c) for c in REQUIRED_ENTRY_COLUMNS])
    missing = (headers.select("path", "folder", F.explode(F.array_except(required, F.col("columns"))).alias("col"))
               .select(F.lit("missing_column").alias("CHECK"), F.col("folder").alias("FOLDER"),
                       F.concat_ws("|", "path", "col").alias("VALUE"), F.lit(1).cast("bigint").alias("ROWS")))
    return conflicts.unionByName(found).unionByName(missing)
