"""Tokenizer alignment against whole texts encoded and compared token by token."""

import bisect
import collections
import itertools
import random

import pytest

from podium.llm import alignment, jobs
from tests.conftest import data_dir

COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def plain_alignment(rows):
    """Encode whole texts, cut both sides at their common ends and compare all pairs inside a group."""
    both = alignment.aligner(*vocabularies())
    found, counts, highest = [], collections.Counter(), collections.Counter()
    for doc_id, text in rows:
        ids = both.a.encode(" " + (text or ""), add_special_tokens=False).ids, both.b.encode(text or "")
        raw = [[table[i] for i in some] for some, table in zip(ids, (both.bytes_a, both.bytes_b))]
        groups = collections.defaultdict(lambda: ([], []))
        if text and b"".join(raw[0]) == b"".join(raw[1]) == (" " + text).encode():
            ends = [list(itertools.accumulate(map(len, some))) for some in raw]
            common = sorted({*ends[0]} & {*ends[1]})
            for side in (0, 1):
                for i, low, high in zip(ids[side], [0, *ends[side]], ends[side]):
                    groups[bisect.bisect_left(common, high)][side].append((i, low, high))
        links = [(i, j) for a, b in groups.values() for i, low, high in a for j, start, end in b if low < end and start < high]
        written = ";".join("|".join(",".join(str(t[0]) for t in side) for side in groups[k]) for k in sorted(groups))
        counts.update(links)
        found.append((doc_id, *(sum(len(g[side]) for g in groups.values()) for side in (0, 1)), len(groups), links, written))
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return collections.Counter((*numbers, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), written)
                               for *numbers, links, written in found)


def vocabularies():
    return jobs.vocabulary("byte_bpe_50k.json"), jobs.vocabulary("piece_bpe_32k.model")


@pytest.mark.parametrize("source", ["documents", "odd texts"])
def test_alignment_equals_all_pairs_of_whole_texts(spark, tmp_path, source):
    if source == "documents":
        docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    else:  # made-up texts of white space, marks that either side treats specially, and letters of several bytes
        rng = random.Random(1)
        rows = [(i, "".join(rng.choices("ab  \n\t ▁　\x00é's.,12<0x0A>\x85\x1c", k=rng.randint(0, 12)))) for i in range(5000)]
        rows += [(None, None), (None, "a null id"), (5, ""), (5, "word " * 30000), (6, "x" * 50000), (7, "<s><|endoftext|>")]
        docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, block int")
    got = alignment.align_tokens(docs, *vocabularies(), str(tmp_path / "blocks")).select(*COLUMNS).collect()
    assert collections.Counter(map(tuple, got)) == plain_alignment([(r.doc_id, r.text) for r in docs.collect()])


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, *vocabularies(), str(tmp_path / "blocks")).count() == 0
