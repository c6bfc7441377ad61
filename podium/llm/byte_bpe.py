"""Byte-level BPE ids of whole texts by replaying the merges over many words at once.

A task collects the distinct words of many texts and lays their bytes end to
end.  An inverted index leads from each merge to the positions of its pair;
merges are applied in rank order, each to all its positions together, and only
the pairs beside a merged one are looked up anew and entered into the index.
Words met before are remembered by the worker, up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import split_words, text_slices

# The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CUT = "\x1f"
WORDS_KEPT = 700_000
TASK_BYTES = 16 << 20
NONE = np.iinfo(np.int32).max


class MergeReplay:
    """Encodes distinct words with the ranks of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(self.ranks[t[:k]] << 32) + self.ranks[t[k:]]: rank
                 for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank that each pair merges to, or NONE; negative ids stand for word borders."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and each word's bounds among them."""
        data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        ids = self.byte_ids[data]
        borders = np.cumsum([0, *(len(w) + 1 for w in words)])
        ids[borders] = -1
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        rank = np.full(len(ids), NONE, np.int32)
        rank[:-1] = self._rank(ids[:-1], ids[1:])
        index: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def enter(positions: np.ndarray) -> None:
            positions = positions[rank[positions] != NONE]
            positions = positions[np.argsort(rank[positions], kind="stable")]
            ranks = rank[positions]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for r, some in zip(ranks[np.concatenate([[0], cuts])].tolist() if len(ranks) else [], np.split(positions, cuts)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(heap, r)
                index[r].append(some)

        enter(np.arange(len(ids) - 1))
        while heap:
            merge = heapq.heappop(heap)
            lists = index.pop(merge)
            left = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left = left[rank[left] == merge]
            if not len(left):
                continue
            if len(left) > 1:
                chained = np.isin(after[left], left, assume_unique=True)
                if chained.any():  # equal pairs that overlap merge from the left
                    kept, taken = [], set()
                    for p in left.tolist():
                        if p not in taken:
                            kept.append(p)
                            taken.add(int(after[p]))
                    left = np.array(kept)
            gone = after[left]
            ids[left], ids[gone], rank[gone] = merge, -2, NONE
            after[left] = after[gone]
            before[after[left]] = left
            beside = before[left]
            touched = np.concatenate([left, beside[ids[beside] >= 0]])
            if len(left) > 1:
                touched = np.unique(touched)
            rank[touched] = self._rank(ids[touched], ids[after[touched]])
            enter(touched)
        kept = ids[ids != -2]
        ends = np.flatnonzero(kept == -1)
        return kept[kept != -1], ends - np.arange(len(ends))


class ByteEncoder:
    """Ids of texts through the split pattern and a memo of words."""

    def __init__(self, path: str):
        self.replay = MergeReplay(path)
        self.split = regex.compile(SPLIT).findall
        self.decoded = np.array([*self.replay.tokens, None], object)[:-1]
        self.decimal = np.array([*(b"%d," % i for i in range(len(self.decoded))), None], object)[:-1]
        # Two flat dictionaries of bytes: the garbage collector has nothing to follow in them.
        self.ids: dict[str, bytes] = {}
        self.bytes: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Remember each word's ids, in decimal with a comma after each, and the bytes that they decode to."""
        single = [w for w in words if w[1:].isalpha() and (w[0] == " " or w[0].isalpha())]
        others = [w for w in words if not (w[1:].isalpha() and (w[0] == " " or w[0].isalpha()))]
        parts = list({*single, *(p for w in others for p in self.split(w))})
        flat, bounds = self.replay.encode([p.encode() for p in parts])
        bounds = bounds.tolist()
        for known, of_token in ((self.ids, self.decimal), (self.bytes, self.decoded)):
            each = of_token[flat].tolist()
            found = {p: b"".join(each[a:b]) for p, a, b in zip(parts, bounds, bounds[1:])}
            known.update((w, found[w]) for w in single)
            known.update((w, b"".join([found[p] for p in self.split(w)])) for w in others)

    def encode(self, texts: pa.Array):
        """Per text: the ids joined by commas, and the decoded bytes.

        A text is cut before every space, and before a comma or full stop that
        stands between a letter and a space; no match of the pattern spans such
        a cut.  Only texts with two spaces in a row, a space at the end or the
        cutting mark itself are split as a whole.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, f"  | $|{CUT}")
        cut = pc.replace_substring_regex(pc.replace_substring(texts, " ", CUT + " "), f"([A-Za-zÀ-ÖØ-öø-ÿ])([,.]){CUT}", rf"\1{CUT}\2{CUT}")
        codes, distinct, bounds = split_words(pc.if_else(whole, "", cut), CUT)
        if len(self.ids) + len(distinct) > WORDS_KEPT:
            self.ids.clear()
            self.bytes.clear()
        self.learn([w for w in distinct if w not in self.ids])
        ids, decoded = (np.array([*map(known.__getitem__, distinct), None], object)[codes].tolist() for known in (self.ids, self.bytes))
        for is_whole, text, a, b in zip(whole.to_pylist(), texts, bounds[:-1].tolist(), bounds[1:].tolist()):
            if is_whole:
                text = text.as_py()
                self.learn([text])
                yield self.ids.pop(text)[:-1], self.bytes.pop(text)
            else:
                yield b"".join(ids[a:b])[:-1], b"".join(decoded[a:b])


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder and memo per worker process and file."""
    return ByteEncoder(path)


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                      digests: bool = False) -> DataFrame:
    """``n_tokens``, ``ids`` (decimal, comma-separated) and ``decoded`` (bytes) of every row's whole text.

    With ``digests`` the last two come as SHA-256 in lower-case hex.  A null or
    empty text has no ids; every row gives one row, whatever its ID.
    """

    def run(batches):
        encoder = byte_encoder(ranks_path)
        for rows in text_slices(batches, most_bytes=TASK_BYTES):
            many, ids, decoded = [], [], []
            for decimal, raw in encoder.encode(rows["text"]):
                many.append(decimal.count(b",") + bool(decimal))
                ids.append(hashlib.sha256(decimal).hexdigest() if digests else decimal.decode())
                decoded.append(hashlib.sha256(raw).hexdigest() if digests else raw)
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.array(many, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string() if digests else pa.binary())],
                names=["id", "n_tokens", "ids", "decoded"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return (given.mapInArrow(run, f"id {kind}, n_tokens long, ids string, decoded {'string' if digests else 'binary'}")
            .withColumnRenamed("id", id_col))
