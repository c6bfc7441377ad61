"""The Merkle manifest against trees built plainly in memory."""

import collections
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from podium.llm import jobs, merkle
from tests.conftest import data_dir


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_proofs(leaves):
    """(key, leaf) -> subroot, root and the joined siblings left and right by level."""
    groups = collections.defaultdict(list)
    for group, key, leaf in leaves:
        groups[group].append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels_of([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    top = levels_of([tree[-1][0] for tree in trees])
    found = collections.Counter()
    for t, (g, tree) in enumerate(zip(order, trees)):
        for i, (known, key, leaf) in enumerate(sorted(groups[g])):
            siblings = []
            for levels, place in ((tree, i), (top, t)):
                for nodes in levels[:-1]:
                    start = place - place % 8
                    siblings.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 8])))
                    place //= 8
            found[(key if known else None, leaf, tree[-1][0], top[-1][0], tuple(siblings))] += 1
    return found


def proofs(spark, rows, path):
    leaves = spark.createDataFrame(rows, "group string, key long, leaf string").withColumn("root", F.lit("replaced"))
    merkle.write_manifest(leaves, path, group_col="group", order_col="key", digest_col="leaf")
    return merkle.read_proofs(spark, path)


@pytest.mark.parametrize("sizes", [[1], [8, 64, 65, 513, 7, 1, 1, 1, 2], [4200, 512]])
def test_proofs_equal_plain_trees(spark, tmp_path, sizes):
    # Made-up leaves: the first group has no name, one key is null, and some keys repeat.
    rows = [(f"g{g}" if g else None, i // 2 * 2 if i else None, digest(f"{g} {i}")) for g, n in enumerate(sizes) for i in range(n)]
    found = proofs(spark, rows, str(tmp_path / "m")).withColumn("folded", merkle.folded(F.col("leaf"), F.col("siblings"))).collect()
    assert collections.Counter((r.key, r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in found) == plain_proofs(rows)
    assert all(r.folded == r.root for r in found)


def test_very_many_groups_have_a_deep_tree_over_them(spark, tmp_path):
    rows = [(f"{g:04d}", 1, digest(str(g))) for g in range(700)]
    found = proofs(spark, rows, str(tmp_path / "m")).collect()
    assert collections.Counter((r.key, r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in found) == plain_proofs(rows)


def test_rows_are_digested_field_by_field(spark):
    row = spark.createDataFrame([(7, None, "é|a")], "a long, b string, c string").select(merkle.row_digest("a", "b", "c")).first()
    assert row[0] == digest("1:7-4:é|a")
    siblings = spark.range(1).select(F.expr("array(struct('ab' AS left, 'c' AS right), struct('' AS left, 'd' AS right))").alias("s"))
    assert siblings.select(merkle.siblings_digest(F.col("s"))).first()[0] == digest("abcd")


def test_an_altered_document_no_longer_folds_to_the_root(spark):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}
    found = jobs.prove_documents(spark, data_dir("sf0.001")).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs) and len({r.root for r in found}) == 1
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in found:
        text = docs[r.doc_id].text
        altered = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and text is not None and text != text.translate(lower)
        assert r.verified == (not altered) == (r.folded_root == r.root)


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    assert proofs(spark, [], str(tmp_path / "m")).count() == 0
