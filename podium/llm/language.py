"""Language identification by compression.

Each language has a dictionary of raw text for Zstandard.  A text is compressed
with every dictionary, in blocks so that a long text doesn't become its own
dictionary; the language that gives the fewest bytes wins.  The score is the
margin to the second, and a filter can reject texts whose margin is narrow.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.arrays import mark_rows, text_slices
from podium.llm.sampling import sample_per_label

UNKNOWN = "und"
LEVEL = 12
BLOCK = 4096
DICTIONARY_BYTES = 96 << 10
TEXTS_PER_LANGUAGE = 400
FULL_MARGIN = 0.08
# On labelled documents and on random letters, a margin of 4 % told nearly all of them apart from 70 compressed bytes up.
LEAST_SCORE = 0.5
SHORT = 70


def plain_letters(texts: pa.Array) -> pa.Array:
    """Lower-case letters with single spaces for everything else: capitals and signs say little about a language."""
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+", " "))


def learn_dictionaries(labelled: DataFrame, lang_col: str = "lang", texts: int = TEXTS_PER_LANGUAGE) -> dict[str, bytes]:
    """Raw text of every language, an equal part from each of at most ``texts`` sampled texts."""
    sample = sample_per_label(labelled.select(F.col(lang_col).cast("string").alias("lang"), "text"), "lang", texts)
    # Only as much of each sampled text is fetched as the dictionary takes from it: more where a language has few texts.
    sample = sample.select("lang", F.substring("text", 1, 4 * DICTIONARY_BYTES).alias("text"))
    share = F.floor(F.lit(DICTIONARY_BYTES) / F.count("*").over(Window.partitionBy("lang"))).cast("int")
    found: dict[str, list[bytes]] = {}
    for row in sample.select("lang", F.col("text").substr(F.lit(1), 4 * share).alias("text")).orderBy("lang", "text").collect():
        found.setdefault(row.lang, []).append(plain_letters(pa.array([row.text]))[0].as_py().encode())
    out = {}
    for lang, parts in found.items():
        each = DICTIONARY_BYTES // len(parts)
        out[lang] = b" ".join(p[:each] for p in parts)
    return out


class Classifier:
    """Predicts languages in a task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = sorted(dictionaries)
        self.compress = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False).compress)

    def __call__(self, texts: pa.Array) -> tuple[list[str], list[float], list[int]]:
        """Each text's language and margin, as ``predict`` returns them, and its compressed bytes (0 without a letter)."""
        languages, scores, sizes = [], [], []
        for text in plain_letters(texts):
            raw = text.as_buffer().to_pybytes()
            if not raw or not self.names:
                sizes.append(len(raw))
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            blocks = [raw[a:a + BLOCK] for a in range(0, len(raw), BLOCK)]
            taken = sorted((sum([len(c(b)) for b in blocks]), name) for c, name in zip(self.compress, self.names))
            sizes.append(taken[0][0])
            languages.append(taken[0][1])
            scores.append(min(1.0, (taken[1][0] / taken[0][0] - 1) / FULL_MARGIN) if len(taken) > 1 else 1.0)
        return languages, scores, sizes


def predict(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ID column as ``id``, ``lang_pred`` and ``score`` (0 to 1) for every row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no dictionaries.  Equal sizes go to the language first
    in the alphabet, with score 0; with one language only, the score is 1.
    """

    def run(batches):
        classify = Classifier(dictionaries)
        for rows in text_slices(batches):
            languages, scores, _ = classify(rows["text"])
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def keep_known(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows whose language is clear, with all their columns.

    Texts without a letter go, and texts whose margin is narrower than
    ``least_score``.  A text that compresses to less than SHORT bytes, short or
    the same word over and over, has no margin to speak of and stays.
    """

    def judge():
        classify = Classifier(dictionaries)

        def keeps(texts):
            _, scores, sizes = classify(texts)
            return [n > 0 and (s >= least_score or n < SHORT) for s, n in zip(scores, sizes)]

        return keeps

    return docs.where(mark_rows(F.col(text_col), judge))
