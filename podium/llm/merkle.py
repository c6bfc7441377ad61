"""A Merkle manifest of a dataset: one hash tree per group of rows, and one over the groups' roots.

Every ``FAN`` consecutive nodes have one parent, the SHA-256 of their digests.
The trees are stored, but only every ``STORED_EVERY`` levels: level 0 with the
leaves, then one node for each aligned subtree of 512 nodes.  The levels in
between are eight times as large as what lies above them and quick to make
again, so a proof regenerates them for one subtree at a time from its stored
nodes, takes the siblings it needs and lets them go.

All digests are lower-case hex text.  Rows travel as digests: no text is
shuffled, and no group of rows is gathered beyond one subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FAN = 8
STORED_EVERY = 3
SUBTREE = FAN ** STORED_EVERY


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over fields, each written as its UTF-8 length, a colon and its text; a null field is a hyphen."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column, after: Column, many: Column) -> Column:
    return F.array_join(F.slice(digests, after + 1, many), "")


def _parents(digests: Column) -> Column:
    """One digest for every run of nodes; the last run may be short."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(digests) / FAN).cast("int") - 1)
    return F.transform(runs, lambda run: F.sha2(_joined(digests, run * FAN, F.lit(FAN)), 256))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row per aligned subtree: its stored nodes, and the digests of its levels, ``d0`` to ``d3``.

    A tree ends with its single top node, so a level above that repeats it.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "n", "at", "digest")]
    members = F.sort_array(F.collect_list(F.struct("at", "digest", *rest)))
    found = nodes.groupBy("tree", "n", F.floor(F.col("at") / SUBTREE).alias("subtree")).agg(members.alias("members"))
    found = found.withColumn("d0", F.col("members.digest"))
    for level in range(STORED_EVERY):
        below = F.col(f"d{level}")
        found = found.withColumn(f"d{level + 1}", F.when(F.col("n") > FAN ** level, _parents(below)).otherwise(below))
    return found


def _numbered(leaves: DataFrame) -> DataFrame:
    """The stored leaves with ``tree`` (a number for each group, in order), ``at`` (place in the tree) and ``n`` (its leaves).

    ``place`` numbers the rows of each file range in order, so a leaf's place
    in its tree needs only the counts of each range, not a sort of the group.
    """
    part = F.shiftright("place", 33)
    counts = leaves.groupBy(F.col("group").alias("of_group"), part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("many"))
    whole = Window.partitionBy("of_group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("of_group", "part", "first", F.min("first").over(whole).alias("tree"), F.sum("many").over(whole).alias("n"),
                           F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    return (leaves.join(counts, F.col("group").eqNullSafe(F.col("of_group")) & (part == F.col("part")))
            .select("tree", "n", (F.col("place") - F.col("first") + F.col("before")).alias("at"), "digest", "kept"))


def _write_trees(leaves: DataFrame, path: str) -> int:
    """Store the trees of rows with ``group``, ``key``, ``digest`` and ``kept``; returns the number of levels stored."""
    spark = leaves.sparkSession
    order = [F.asc_nulls_first(c) for c in ("group", "key", "digest")]
    (leaves.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("group", "digest", "kept", F.monotonically_increasing_id().alias("place")).write.parquet(f"{path}/sorted"))
    _numbered(spark.read.parquet(f"{path}/sorted")).write.parquet(f"{path}/level-0")
    stored, level = 1, spark.read.parquet(f"{path}/level-0")
    while (level.agg(F.max("n")).first()[0] or 0) > 1:
        above = _subtrees(level.select("tree", "n", "at", "digest")).select(
            "tree", F.ceil(F.col("n") / SUBTREE).alias("n"), F.col("subtree").alias("at"), F.get(f"d{STORED_EVERY}", F.lit(0)).alias("digest"))
        above.write.parquet(f"{path}/level-{stored * STORED_EVERY}")
        level = spark.read.parquet(f"{path}/level-{stored * STORED_EVERY}")
        stored += 1
    return stored


def _proofs(spark: SparkSession, path: str, stored: int, tops: DataFrame) -> DataFrame:
    """``kept`` and ``digest`` of every leaf with its siblings up to the root.

    ``tops`` holds the siblings above each tree (``tree``, ``siblings``) and
    columns to hand on.  A step from one stored level to the next regenerates
    one subtree per row.
    """
    handed = [c for c in tops.columns if c not in ("tree", "siblings")]
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for level in reversed(range(stored)):
        nodes = spark.read.parquet(f"{path}/level-{level * STORED_EVERY}")
        if level == stored - 1:  # the top nodes themselves have no siblings in their tree
            nodes = nodes.join(above.drop("at"), "tree")
        else:
            found = _subtrees(nodes).join(above.withColumnRenamed("at", "subtree"), ["tree", "subtree"])
            steps = []
            for k in range(STORED_EVERY):
                place = F.floor(F.col("inside") / FAN ** k).cast("int")
                start = place - place % FAN
                step = F.struct(_joined(F.col(f"d{k}"), start, place % FAN).alias("left"),
                                _joined(F.col(f"d{k}"), place + 1, FAN - 1 - place % FAN).alias("right"))
                steps.append(F.when(F.col("n") > FAN ** k, F.array(step)).otherwise(F.array().cast("array<struct<left:string,right:string>>")))
            found = found.select("*", F.posexplode("members").alias("inside", "node"))
            nodes = found.select("tree", "node.*", *handed, F.concat(*steps, "siblings").alias("siblings"))
        above = nodes.select("tree", "at", *handed, "siblings", *[c for c in ("digest", "kept") if c in nodes.columns and level == 0])
    return above


def write_manifest(leaves: DataFrame, path: str, group_col: str, order_col: str, digest_col: str) -> None:
    """Store the trees of all rows under ``path``: a tree per value of ``group_col``, its leaves in order of ``order_col``.

    A null group is a group and comes first, null keys come first, and rows
    that share a key are ordered by digest.  All columns stay with the leaves.
    An empty table has no trees.
    """
    spark = leaves.sparkSession
    given = leaves.select(F.col(group_col).alias("group"), F.col(order_col).alias("key"), F.col(digest_col).alias("digest"),
                          F.struct(*leaves.columns).alias("kept"))
    stored = _write_trees(given, f"{path}/groups")
    tops = spark.read.parquet(f"{path}/groups/level-{(stored - 1) * STORED_EVERY}")
    _write_trees(tops.select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("kept")), f"{path}/root")


def _stored_levels(spark: SparkSession, path: str) -> int:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return sum(name.startswith("level-") for name in names)


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf's columns with ``subroot``, ``root`` and ``siblings``.

    ``siblings`` has an entry for each level from the leaf to the root: the
    joined digests to the ``left`` and to the ``right`` in the node's run.
    These take the place of leaf columns that have the same names.
    These three take the place of leaf columns that have their names.
    """
    groups, over = _stored_levels(spark, f"{path}/groups"), _stored_levels(spark, f"{path}/root")
    root = spark.read.parquet(f"{path}/root/level-{(over - 1) * STORED_EVERY}")
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = _proofs(spark, f"{path}/root", over, root.select("tree", F.col("digest").alias("root"), none.alias("siblings")))
    tops = tops.select("kept.tree", F.col("digest").alias("subroot"), "root", "siblings")
    leaves = _proofs(spark, f"{path}/groups", groups, tops)
    given = [F.col("kept")[c].alias(c) for c in leaves.schema["kept"].dataType.names if c not in ("subroot", "root", "siblings")]
    return leaves.select(*given, "subroot", "root", "siblings")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 over all siblings, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["left"], level["right"])), ""), 256)
