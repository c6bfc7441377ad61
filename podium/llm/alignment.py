"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at
the same byte, a group ends; inside a group, tokens that share bytes are
linked.  Groups come from interval coalescing: all tokens are sorted by their
start, the largest end so far is carried along, and a group breaks where a
start reaches it.

Neither vocabulary joins a word with the space after it, so a text's tokens
and groups are those of its words, one after another.  A word is aligned once
in each block of texts.  How often two ids are linked in the whole corpus comes
from the blocks: each reports how often it has each link, and gets back the
corpus's counts of just those.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from podium.llm.arrays import bounds_of, ragged_take, split_words, text_slices

CUT = "\x00"
# A space after anything but white space starts a word.
WORD_START = r"([^\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]) "
BLOCK_BYTES = 4 << 20
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Group of every A token and of every B token, and the number of groups.

    Both sides cover the same bytes without gaps; tokens are given by their ends.
    """
    start = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    end = np.concatenate([ends_a, ends_b])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(end), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(start[order][1:] >= reach[:-1])])
    return group[:len(ends_a)], group[len(ends_a):], int(group.max()) + 1


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the A and the B token of every pair that shares bytes."""
    first = np.searchsorted(ends_b, np.append(0, ends_a[:-1]), side="right")
    many = np.searchsorted(ends_b, ends_a, side="left") - first + 1
    return np.repeat(np.arange(len(ends_a)), many), ragged_take(first, many)


class Tokens:
    """One side's ids of a list of words: how many each word has, and the bytes that they stand for."""

    def __init__(self, of_words: list[list[int]], table: list[bytes]):
        self.many = np.fromiter(map(len, of_words), np.int64, len(of_words))
        self.ids = np.fromiter(chain.from_iterable(of_words), np.int64, int(self.many.sum()))
        sizes = np.fromiter(map(len, table), np.int64, len(table))
        self.sizes = sizes[self.ids]
        self.bytes = np.frombuffer(b"".join(table), np.uint8)[ragged_take((np.cumsum(sizes) - sizes)[self.ids], self.sizes)]

    def spell(self, raw: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which words the ids give back byte for byte."""
        own = np.diff(bounds_of(self.sizes)[bounds_of(self.many)])
        same = own == sizes
        at, mine = (np.cumsum(n) - n for n in (sizes, own))
        differs = raw[ragged_take(at[same], sizes[same])] != self.bytes[ragged_take(mine[same], sizes[same])]
        same[same] = np.diff(bounds_of(differs)[bounds_of(sizes[same])]) == 0
        return same

    def keep(self, words: np.ndarray) -> None:
        """Drop the other words' ids."""
        kept = np.repeat(words, self.many)
        self.ids, self.sizes, self.many = self.ids[kept], self.sizes[kept], np.where(words, self.many, 0)


class Aligner:
    """Aligns words, each of which starts with a space."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        self.bytes_a = self._byte_level()
        self.space = [self.b.piece_to_id("▁")]
        decimal = np.array([str(i) for i in range(max(len(self.bytes_a), len(pieces)))], "S")
        self.decimal = np.pad(decimal.view(np.uint8).reshape(len(decimal), -1), ((0, 0), (0, 1)))
        self.digits = np.char.str_len(decimal)

    def _byte_level(self) -> list[bytes]:
        """Each entry's bytes; the entries write a byte as one printable letter."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        of_letter = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        entries = {i: t for t, i in self.a.get_vocab(with_added_tokens=True).items()}
        return [bytes(of_letter[c] for c in entries.get(i, "") if c in of_letter) for i in range(max(entries) + 1)]

    def _written(self, a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, groups: int) -> list[bytes]:
        """Each word's groups as text, a semicolon after each."""
        cut_a, cut_b = (np.searchsorted(g, np.arange(groups + 1)) for g in (group_a, group_b))
        ids, after = np.empty(len(a.ids) + len(b.ids), np.int64), np.full(len(a.ids) + len(b.ids), ord(","), np.uint8)
        ids[np.arange(len(a.ids)) + cut_b[group_a]] = a.ids
        ids[np.arange(len(b.ids)) + cut_a[group_b + 1]] = b.ids
        after[cut_a[1:] + cut_b[:-1] - 1] = ord("|")
        after[cut_a[1:] + cut_b[1:] - 1] = ord(";")
        rows = self.decimal[ids]
        rows[np.arange(len(ids)), self.digits[ids]] = after
        text, ends = rows[rows > 0].tobytes(), bounds_of(self.digits[ids] + 1)[bounds_of(a.many + b.many)].tolist()
        return [text[low:high] for low, high in zip(ends, ends[1:])]

    def align_words(self, words: list[str]):
        """Per word: whether both sides spell it, its ``NUMBERS``, its groups, and its links as (A id << 32 | B id), one word after another."""
        a = Tokens([e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)], self.bytes_a)
        b = Tokens([ids or self.space for ids in self.b.encode([w[1:] for w in words], num_threads=1)], self.bytes_b)
        encoded = [w.encode() for w in words]
        raw, sizes = np.frombuffer(b"".join(encoded), np.uint8), np.fromiter(map(len, encoded), np.int64, len(words))
        exact = a.spell(raw, sizes) & b.spell(raw, sizes) & (sizes > 0)
        a.keep(exact)
        b.keep(exact)
        if not exact.any():
            return exact, np.zeros((len(words), len(NUMBERS)), np.int64), [b""] * len(words), np.zeros(0, np.int64)
        ends = np.cumsum(a.sizes), np.cumsum(b.sizes)
        group_a, group_b, groups = coalesce(*ends)
        at_a, at_b = overlaps(*ends)
        of_words = bounds_of(a.many)
        first_group, first_link = np.append(group_a, groups)[of_words], np.searchsorted(at_a, of_words)
        numbers = np.stack([a.many, b.many, np.diff(first_group), np.diff(first_link)], axis=1)
        return exact, numbers, self._written(a, b, group_a, group_b, groups), a.ids[at_a] << 32 | b.ids[at_b]

    def split(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Codes of the words of a space and each text, the distinct words, and each text's bounds among the codes."""
        texts = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
        holds_cut = pc.match_substring(texts, CUT)
        codes, distinct, bounds = split_words(pc.if_else(holds_cut, "", pc.replace_substring_regex(texts, WORD_START, rf"\1{CUT} ")), CUT)
        for i in np.flatnonzero(holds_cut.to_numpy(zero_copy_only=False)).tolist():  # such a text is one word
            codes[bounds[i]] = len(distinct)
            distinct.append(texts[i].as_py())
        return codes, distinct, bounds


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(path_a, path_b)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each stretch of values."""
    return np.diff(bounds_of(values)[bounds])


def _tokenise(docs: DataFrame, path_a: str, path_b: str, digests: bool) -> DataFrame:
    """A row per text with its numbers, its groups and the codes of its words, which hold within its block of texts.

    The rows of a block share out the links it has, each with a code and the
    times it occurs.  The first row also lists the links of every word, by code.
    """

    def run(batches):
        found, part = aligner(path_a, path_b), TaskContext.get().partitionId()
        for k, rows in enumerate(text_slices(batches, most_bytes=BLOCK_BYTES)):
            codes, distinct, bounds = found.split(rows["text"])
            exact, numbers, written, links = found.align_words(distinct)
            whole = (_sums(~exact[codes], bounds) == 0) & (pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False) > 0)
            columns = [np.where(whole, _sums(numbers[:, i][codes], bounds), 0) for i in range(len(NUMBERS))]
            texts = np.array([*written, None], object)[codes].tolist()
            groups = [b"".join(texts[a:b])[:-1] if ok else b"" for ok, a, b in zip(whole.tolist(), bounds[:-1].tolist(), bounds[1:].tolist())]
            groups = [hashlib.sha256(g).hexdigest() if digests and g else g.decode() for g in groups]
            times = np.bincount(codes[np.repeat(whole, np.diff(bounds))], minlength=len(distinct))
            different, link = np.unique(links, return_inverse=True)
            of_link = np.bincount(link, weights=np.repeat(times, numbers[:, -1]), minlength=len(different)).astype(np.int64)
            counted = pa.StructArray.from_arrays([pa.array(np.arange(len(different), dtype=np.int32)), pa.array(different), pa.array(of_link)],
                                                 names=["code", "link", "times"])
            share = np.arange(rows.num_rows + 1) * len(different) // rows.num_rows
            words = [codes[a:b].astype(np.int32).tobytes() if ok else b"" for ok, a, b in zip(whole.tolist(), bounds[:-1].tolist(), bounds[1:].tolist())]
            first = [None] * (rows.num_rows - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | k] * rows.num_rows), rows["id"], *map(pa.array, columns), pa.array(groups, pa.string()), pa.array(words, pa.binary()),
                 pa.array([numbers[:, -1].astype(np.int32).tobytes(), *first], pa.binary()), pa.array([link.astype(np.int32).tobytes(), *first], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(share.astype(np.int32)), counted)],
                names=["block", "id", *NUMBERS, "groups", "words", "links_per_word", "links_of_words", "links"])

    given = docs.select("id", F.col("text").cast("string").alias("text"))
    return given.mapInArrow(run, f"block long, id {given.schema['id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in NUMBERS)
                            + ", groups string, words binary, links_per_word binary, links_of_words binary, links array<struct<code:int,link:long,times:long>>")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, staged_as: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """Align byte-level vocabulary A (over a space and the text) with piece vocabulary B (over the text), for every row.

    Gives the row's ID, its numbers of A tokens, B tokens, groups and links, and
    ``groups`` as ``a1,a2|b1;a3|b2,b3`` (ids in order), or its SHA-256 with
    ``digests``.  ``count_sum`` adds up, over the row's links, how many links of
    the corpus join the same two ids; ``n_best`` counts the links whose count
    is the highest of their B id.  Null and empty texts, and texts that either
    side's tokens don't spell exactly, have no tokens: zeros and empty groups.
    The tokenised blocks are written to ``staged_as`` and stay there for the
    result to be read from.
    """
    spark = docs.sparkSession
    _tokenise(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), path_a, path_b, digests) \
        .write.option("compression", "zstd").parquet(staged_as)
    links = spark.read.parquet(staged_as).select("block", F.inline("links"))
    id_b = F.col("link").bitwiseAND(0xFFFFFFFF)
    counts = links.groupBy("link").agg(F.sum("times").alias("many"))
    # At most a row per id of vocabulary B.
    highest = counts.groupBy(id_b.alias("b")).agg(F.max("many").alias("most"))
    judged = counts.join(F.broadcast(highest), id_b == F.col("b")).select("link", "many", (F.col("many") == F.col("most")).cast("long").alias("best"))
    of_blocks = links.join(judged, "link").select("block", "code", "best", "many")

    def add_up(rows: pa.Table, links: pa.Table) -> pa.Table:
        lists = [np.frombuffer(rows[name].drop_null()[0].as_buffer(), np.int32) for name in ("links_per_word", "links_of_words")]
        words = rows["words"].combine_chunks()
        bounds = bounds_of(pc.binary_length(words).to_numpy() // 4)
        codes, order = np.frombuffer(b"".join(words.to_pylist()), np.int32), np.argsort(links["code"].to_numpy())
        found = [_sums(_sums(links[name].to_numpy()[order][lists[1]], bounds_of(lists[0]))[codes], bounds) for name in ("best", "many")]
        return rows.select(["id", *NUMBERS, "groups"]).append_column("n_best", pa.array(found[0])).append_column("count_sum", pa.array(found[1]))

    rows = spark.read.parquet(staged_as).drop("links")
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.groupBy("block").cogroup(of_blocks.groupBy("block"))
            .applyInArrow(add_up, f"id {kind}, " + ", ".join(f"{n} long" for n in NUMBERS) + ", groups string, n_best long, count_sum long")
            .withColumnRenamed("id", id_col))
