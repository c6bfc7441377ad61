"""Token ids of whole texts, encoded once per distinct word.

The vocabulary drops white space and never joins two words, so a text's ids
are the ids of its words one after another.  Each worker process keeps the
words it has met, up to a fixed number, and only new ones go through the
tokenizer.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from podium.llm.arrays import bounds_of, ragged_take, split_words

WORDS_KEPT = 900_000
JOINED = 256


def _fewer_forms(texts: pa.Array) -> pa.Array:
    """The same ids from fewer distinct words: lower-case letters, commas and full stops set apart.

    Both are steps of the tokenizer itself.  Texts with characters beyond the
    Latin letters, which may combine with their neighbours, stay as they are.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-zà-öø-ÿ])([,.]) ", r"\1 \2 ")
    return pc.if_else(pc.match_substring_regex(texts, r"[^\x{00}-\x{24F}]"), texts, apart)


class WordTokenizer:
    """Encodes texts with a word-bounded vocabulary file; special-token strings are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Lower-case ASCII words need neither the file's normalizer nor its split pattern.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def _learn_letters(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Words made of letters only: many are encoded in one call and told apart by their last tokens."""
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        encoded = tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, one in zip(groups, encoded):
            ids = np.array(one.ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) != len(group):  # the tokenizer's table of letters differs from Python's
                self._learn_others(group)
                continue
            raw, ends = ids.tobytes(), ends.tolist()
            self.words.update(zip(group, map(raw.__getitem__, map(slice, [0, *ends], ends))))

    def _learn_others(self, words: list[str]) -> None:
        for word, one in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.words[word] = np.array(one.ids, np.uint32).tobytes()

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        self._learn_letters([w for w in letters if w.isascii() and w.islower()], self.plain)
        self._learn_letters([w for w in letters if not (w.isascii() and w.islower())], self.tokenizer)
        self._learn_others([w for w in words if not w.isalpha()])

    def _coded(self, texts: pa.Array):
        """Codes and bounds of the texts' words, and the ids of the distinct words with their lengths."""
        codes, distinct, bounds = split_words(_fewer_forms(texts))
        if len(self.words) + len(distinct) > WORDS_KEPT:
            self.words.clear()
        self._learn([w for w in distinct if w not in self.words])
        ids = list(map(self.words.__getitem__, distinct))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return codes, bounds, np.frombuffer(b"".join(ids), np.uint32), lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and each text's bounds among them; a null text has none."""
        codes, bounds, flat, lengths = self._coded(texts)
        each = lengths[codes]
        ids = flat[ragged_take((np.cumsum(lengths) - lengths)[codes], each)]
        return ids, bounds_of(each)[bounds]

    def count(self, texts: pa.Array) -> np.ndarray:
        """How often each id occurs in the texts."""
        codes, _, flat, lengths = self._coded(texts)
        times = np.repeat(np.bincount(codes, minlength=len(lengths)), lengths)
        return np.bincount(flat, weights=times, minlength=self.size).astype(np.int64)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and memo per worker process and file."""
    return WordTokenizer(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32, copy=False), bounds + np.arange(len(bounds))
