"""Toxicity of documents and of their sentences, learned from document labels.

Multiple-instance learning: a document is toxic when at least one sentence is,
so the document's chance is the noisy-or of its sentences' chances,
1 - (1 - p1)(1 - p2)...  A sentence's chance comes from the weights of its
words and of their first letters; the weights are those that make the labels
of sampled documents likeliest.  The same weights then point to the sentences.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import bounds_of, mark_rows, ragged_take, split_words, text_slices
from podium.llm.sampling import sample_per_label

STEM = 4
TEXTS_PER_LABEL = 3000
LEAST_TEXTS = 4
CHANCE = 3
CHUNK = 200
WORDS_KEPT = 500_000
STEPS = 120
RATE = 0.1
SHRINK = 2e-4
LEAST_WEIGHT = 1.0
_LETTERS = re.compile(r"\w+")


def features_of(word: str) -> list[str]:
    """A word's features: its lower-case letters, and the first few of them where there are more."""
    found = []
    for part in _LETTERS.findall(word.lower()):
        found.append(part)
        if len(part) > STEM:
            found.append(part[:STEM] + "*")
    return found


def sentences_of(texts: pa.Array):
    """Word codes, distinct words, each sentence's first word, and each text's bounds among the sentences.

    A sentence ends with a line or with a word that ends in ``.``, ``!`` or ``?``.
    """
    codes, words, bounds = split_words(pc.replace_substring(pc.fill_null(texts, ""), "\n", "\n "))
    ends = np.array([w.rstrip("\"')»”")[-1:] in {".", "!", "?", "\n", "…"} for w in words], bool)[codes]
    starts = np.concatenate([[True], ends[:-1]]) if len(codes) else np.zeros(0, bool)
    starts[bounds[:-1]] = True  # even an empty text has one word, the empty one
    first = np.flatnonzero(starts)
    return codes, words, first, np.searchsorted(first, bounds)


def _climb(sentence, feature, doc_at, labels, weights, base, shrink):
    """Raise the labels' likelihood step by step (Adam); ``shrink`` pulls weights that earn little to zero."""
    sentences, docs = int(doc_at[-1]), len(labels)
    doc = np.repeat(np.arange(docs), np.diff(doc_at))
    moment, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        logit = base + np.bincount(sentence, weights[feature], sentences)
        none = np.add.reduceat(np.logaddexp(0, logit), doc_at[:-1])  # -log of the chance that no sentence is toxic
        pull = np.where(labels, 1 / np.expm1(np.clip(none, 1e-9, 50)), -1.0)
        slope = pull[doc] / (1 + np.exp(-np.clip(logit, -30, 30)))
        change = np.append(np.bincount(feature, slope[sentence], len(weights)), slope.sum()) / docs
        change[:-1] -= shrink * np.sign(weights)
        moment = 0.9 * moment + 0.1 * change
        spread = 0.99 * spread + 0.01 * change ** 2
        move = RATE * (1 - step / (STEPS + 1)) * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, base = weights + move[:-1], base + move[-1]
    return weights, base


def _by_chunk(texts: list[str]):
    """Word codes, distinct words, first words and text bounds of the sentences of a few texts at a time."""
    for at in range(0, len(texts), CHUNK):
        yield slice(at, at + CHUNK), sentences_of(pa.array(texts[at:at + CHUNK], pa.string()))


def _suspects(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Features that are clearly likelier in toxic texts, with the logarithm of how much."""
    names: dict[str, int] = {}
    seen = np.zeros((2, 0), np.int64)
    for part, (codes, words, first, doc_at) in _by_chunk(texts):
        of_word = [[names.setdefault(f, len(names)) for f in features_of(w)] for w in words]
        sizes = np.fromiter(map(len, of_word), np.int64, len(of_word))
        flat, starts = np.array([f for some in of_word for f in some], np.int64), bounds_of(sizes)[:-1]
        doc = np.repeat(np.arange(len(doc_at) - 1), np.diff(np.append(first[doc_at[:-1]], len(codes))))
        doc, code = np.divmod(np.unique(doc * len(words) + codes), len(words))
        feature = flat[ragged_take(starts[code], sizes[code])]
        doc, feature = np.divmod(np.unique(np.repeat(doc, sizes[code]) * len(names) + feature), max(len(names), 1))
        seen = np.pad(seen, ((0, 0), (0, len(names) - seen.shape[1])))
        for label in (0, 1):
            seen[label] += np.bincount(feature[labels[part][doc] == bool(label)], minlength=len(names))
    clean, toxic = seen
    odds = np.log((toxic + 0.5) / labels.sum() * (~labels).sum() / (clean + 0.5)) - CHANCE
    found = np.flatnonzero((odds > 0) & (toxic >= LEAST_TEXTS))
    listed = list(names)
    return {listed[k]: float(odds[k]) for k in found.tolist()}


def fit(docs: DataFrame, labels: DataFrame | None = None, label_col: str = "toxic", id_col: str = "doc_id",
        texts: int = TEXTS_PER_LABEL) -> dict[str, float]:
    """Weights by feature, with the sentences' common weight under the empty string.

    The label is a column of the documents, or of ``labels``, which shares ``id_col``.  Learned from at most ``texts`` sampled texts of each label; without texts
    of both labels there are no weights, and all scores are 0.
    """
    rows = sample_per_label(docs, label_col, texts, labels, id_col).collect()
    labels, sample = np.array([r[label_col] == 1 for r in rows], bool), [r.text for r in rows]
    del rows
    if labels.all() or not labels.any():
        return {}
    suspects = _suspects(sample, labels)
    place = {name: k for k, name in enumerate(suspects)}
    sentence, feature, doc_at = [], [], [np.zeros(1, np.int64)]
    for _, (codes, words, first, bounds) in _by_chunk(sample):
        of_word = {k: found for k, w in enumerate(words) if (found := [place[f] for f in features_of(w) if f in place])}
        at = np.flatnonzero(np.isin(codes, list(of_word)))
        within = np.searchsorted(first, at, side="right") - 1 + doc_at[-1][-1]
        pairs = sorted({(s, f) for s, c in zip(within.tolist(), codes[at].tolist()) for f in of_word[c]})
        sentence += [s for s, _ in pairs]
        feature += [f for _, f in pairs]
        doc_at.append(bounds[1:] + doc_at[-1][-1])
    sentence, feature, doc_at = np.array(sentence, np.int64), np.array(feature, np.int64), np.concatenate(doc_at)
    weights, base = _climb(sentence, feature, doc_at, labels, np.array([*suspects.values()]), -8.0, SHRINK)
    # Refit the clear features alone, so that the many sentences without any weigh little in long texts.
    clear = np.abs(weights) > LEAST_WEIGHT
    kept = clear[feature]
    weights, base = _climb(sentence[kept], feature[kept], doc_at, labels, np.where(clear, weights, 0), base, 0.0)
    return {"": float(base)} | {name: float(weights[k]) for name, k in place.items() if clear[k]}


class Scorer:
    """Scores texts in a task, remembering the words it has met."""

    def __init__(self, weights: dict[str, float]):
        self.weights, self.base, self.known = weights, weights.get("", -30.0), {}

    def __call__(self, texts: pa.Array):
        """Each text's chance of being toxic, and what is needed to name its sentences."""
        codes, words, first, doc_at = sentences_of(texts)
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        for w in words:
            if w not in self.known:
                self.known[w] = sum([self.weights.get(f, 0.0) for f in features_of(w)])
        weight = np.array([self.known[w] for w in words])[codes]
        logit = self.base + np.add.reduceat(weight, first) if len(first) else np.zeros(0)
        none = np.add.reduceat(np.logaddexp(0, logit), doc_at[:-1]) if len(first) else np.zeros(0)
        return -np.expm1(-none), (codes, words, first, doc_at, logit)


def score(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
          sentence_from: float = 0.5) -> DataFrame:
    """The ID column as ``id``, ``score`` and ``toxic_sentences`` for every row.

    ``toxic_sentences`` lists the sentences whose own chance is ``sentence_from``
    or more.  Null and empty texts score as a text with one empty sentence.
    """

    def run(batches):
        scorer = Scorer(weights)
        for rows in text_slices(batches):
            chance, (codes, words, first, doc_at, logit) = scorer(rows["text"])
            found = [[] for _ in range(rows.num_rows)]
            hot = np.flatnonzero(logit >= np.log(sentence_from / (1 - sentence_from)))
            for s, d in zip(hot.tolist(), (np.searchsorted(doc_at, hot, side="right") - 1).tolist()):
                end = first[s + 1] if s + 1 < len(first) else len(codes)
                found[d].append(" ".join([words[c] for c in codes[first[s]:end].tolist()]).strip())
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(chance), pa.array(found, pa.list_(pa.string()))],
                                             names=["id", "score", "toxic_sentences"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, score double, toxic_sentences array<string>")


def keep_clean(docs: DataFrame, weights: dict[str, float], toxic_from: float, text_col: str = "text") -> DataFrame:
    """The rows that score below ``toxic_from``, with all their columns."""

    def judge():
        scorer = Scorer(weights)
        return lambda texts: scorer(texts)[0] < toxic_from

    return docs.where(mark_rows(F.col(text_col), judge))
