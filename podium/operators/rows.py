"""Row-level reshaping: label removal, exact de-duplication, union by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_label(df: DataFrame, label: str | None = None) -> DataFrame:
    """Set aside the row-label column (the first column unless named)."""
    return df.drop(label if label is not None else df.columns[0])


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal in ``subset`` (all columns by default).

    Nulls compare equal and values compare exactly.  Spark plans this as a
    hash aggregate with a map-side partial step, so a group of copies holding
    a large share of the rows is collapsed before the shuffle.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def union_by_name(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL matched by column name; absent columns are filled with nulls.

    A column typed differently on the two sides gets one type for both: double
    for numbers, else string.  Types inferred from text differ, for instance,
    when one list has no value in a column.
    """
    kinds: dict[str, set[str]] = {}
    for frame in frames:
        for name, kind in frame.dtypes:
            kinds.setdefault(name, set()).add(kind)
    numbers = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    common = {name: "double" if some <= numbers else "string" for name, some in kinds.items() if len(some) > 1}
    out = None
    for frame in frames:
        frame = frame.withColumns({c: frame[c].cast(common[c]) for c in frame.columns if c in common})
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Upper-case the column names, leaving values alone."""
    return df.toDF(*[c.upper() for c in df.columns])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame over the cluster when its input yields too few
    partitions for CPU-heavy per-row work (e.g. one large file or row group).

    Inputs that already arrive in enough partitions are left alone, so large
    inputs pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df

