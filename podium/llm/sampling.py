"""Bounded samples of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_col: str) -> F.Column:
    """Whether a row is kept from training: CRC-32 of its ID as text leaves remainder 1 by 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_per_label(docs: DataFrame, label_col: str, most: int, labels: DataFrame | None = None, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` distinct texts of each label, drawn evenly by a hash of the text; the same texts every time.

    Gives ``label_col`` and ``text``.  The label is a column of the documents,
    or of ``labels``, which shares ``id_col`` with them.  Copies of a text count
    once, so a text that occurs often takes one place; null and empty texts take
    none.  Only IDs, labels and text hashes are joined; the drawn texts are then
    fetched by their hashes.  Labels with very many texts are thinned by the
    hash before hashes are ordered, so the ordering sees a few times ``most``
    hashes of each label at any size.
    """
    written = docs.where(F.length("text") > 0).withColumn("text_hash", F.xxhash64("text"))
    labelled = written if labels is None else written.select(id_col, "text_hash").join(labels.select(id_col, label_col), id_col)
    texts = labelled.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("of_label"), F.col("text_hash").alias("of_hash")).distinct()
    # A row per label, and a model's labels are few: each takes a part of the model.
    sizes = texts.groupBy(F.col("of_label").alias("sized")).agg(F.count("*").alias("label_texts"))
    draw = F.pmod("of_hash", F.lit(1 << 40))
    thinned = (texts.join(F.broadcast(sizes), F.col("of_label") == F.col("sized"))
               .where(draw.cast("double") * F.col("label_texts") <= F.lit(4.0 * most * (1 << 40))))
    order = Window.partitionBy("of_label").orderBy(F.xxhash64("of_hash", F.lit(1)), "of_hash")
    drawn = thinned.withColumn("draw", F.row_number().over(order)).where(F.col("draw") <= most).select("of_label", "of_hash")
    return (written.select("text", "text_hash").join(F.broadcast(drawn), F.col("text_hash") == F.col("of_hash"))
            .dropDuplicates(["of_label", "of_hash"]).select(F.col("of_label").alias(label_col), "text"))
