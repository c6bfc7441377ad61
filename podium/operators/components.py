"""Connected components of rows linked through shared attribute values.

Rows and attribute values form a bipartite graph: a row is linked to each of
its attribute keys, and two rows are connected when they share a key,
directly or through other rows.  Components are found by min-label
propagation: every row starts with its own ID as label; each round, every key
takes the smallest label among its rows and every row takes the smallest
label among its keys.  The labels stop changing once each row holds the
smallest ID of its component.  Rows never pair with each other, so a key
shared by very many rows costs one grouped minimum, not all pairs.  Keys held
by one row link nothing and are left out first, so only rows with a link take
part in the rounds.  Each
round's labels are checkpointed to cut the lineage, and the loop on the
driver only reads one change count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, rows: DataFrame, id_col: str = "id",
                         key_col: str = "key") -> DataFrame:
    """``id_col`` and ``component`` (smallest ID of its component) for every row.

    ``rows`` holds one row per ID; ``links`` holds (ID, key) pairs, a row with
    no pair forming a component of its own.
    """
    links = links.select(F.col(id_col).alias("id"), F.col(key_col).alias("key"))
    shared = links.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key")
    links = links.join(shared, "key", "left_semi").distinct().checkpoint(eager=True)
    labels = links.select("id").distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        key_min = (links.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label")))
        via_keys = links.join(key_min, "key").groupBy("id").agg(F.min("key_label").alias("via"))
        updated = (labels.join(via_keys, "id", "left")
                   .select("id", "label", F.least("label", F.coalesce("via", "label")).alias("new")))
        updated = updated.checkpoint(eager=True)
        changed = updated.where(F.col("new") != F.col("label")).limit(1).count()
        labels = updated.select("id", F.col("new").alias("label"))
        if changed == 0:
            break
    return (rows.select(F.col(id_col).alias("id")).distinct().join(labels, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("label", "id").alias("component")))
