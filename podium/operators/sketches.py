"""Frequent items from one pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """The items of ``column`` that hold a share of at least ``support``, with ESTIMATE within ``error`` of all rows.

    Items holding less than half of ``support`` are left out, and null is an
    item.  Built on Spark's mergeable ``approx_top_k`` sketch, whose size depends
    on ``error`` only.
    """
    item = F.struct(F.col(column).isNotNull().alias("known"), F.coalesce(column, F.lit("")).alias("value"))
    text = F.concat(item["known"].cast("string"), F.lit(":"), item["value"])
    found = df.select(text.alias("item")).agg(
        F.expr(f"approx_top_k(item, {int(2 / support)}, {int(8 / error)})").alias("top"), F.count("*").alias("total"))
    each = found.select("total", F.inline("top"))
    known = F.col("item").startswith("true:")
    return each.where(F.col("count") >= F.col("total") * (support - error)).select(
        F.when(known, F.expr("substring(item, 6)")).alias(column), F.col("count").alias("ESTIMATE"))
