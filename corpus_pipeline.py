"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns they came with; the last returns the packed pieces.  ``run``
writes each stage's result under ``spark.checkpoint.dir`` and starts the next
from there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import jobs, language, packing, repeats, simhash, toxicity
from podium.session import scratch_path
from podium.sources.raw import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model learned from the labelled ones."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")), TOXIC_FROM)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no clear language; dictionaries are learned from the documents' own language column."""
    return language.keep_known(docs, language.learn_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=4, radius=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated passages from the texts; a text that was nothing else stays as an empty one."""
    return repeats.strip_repeats(docs, span=35).withColumn("n_chars", F.length("text")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
