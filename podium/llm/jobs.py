"""One entry point per named query over the text tables: ``fn(spark, data_dir) -> DataFrame``.

Vocabulary files are taken from the folder in the environment variable
``TOKENIZER_DIR``; files that a job writes go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import alignment, byte_bpe, graph, language, lexicon_prints, merkle, packing, personal, repeats, simhash, token_files, toxicity, warc
from podium.llm.sampling import held_out
from podium.session import scratch_path
from podium.sources.raw import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read them back."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.number_documents(token_files.read_token_files(spark, path))


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids, and return digests of both."""
    return (byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"), digests=True)
            .withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"}))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once in the documents."""
    kept = repeats.strip_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), span=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints of 4-word shingles are linked by 4 or fewer differing bits."""
    return simhash.group_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list their records as read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labelled ones that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    weights = toxicity.fit(docs.where(~held_out("doc_id")), labels)
    return toxicity.score(docs, weights).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_sentences")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return graph.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell every document's language from dictionaries learned on the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.predict(docs, language.learn_dictionaries(docs.where(~held_out("doc_id"))))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and an edited version of each, and compare."""
    return lexicon_prints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Merkle manifest of all documents, then check each one against the root by its proof.

    To show that changes are found, a third of the documents is checked with
    the text's letters A-Z in lower case.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    is_altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*fields, "text").alias("leaf"),
                         F.when(is_altered, merkle.row_digest(*fields, altered)).alias("altered_leaf"))
    path = scratch_path(spark, "manifest")
    merkle.write_manifest(leaves, path, group_col="lang", order_col="doc_id", digest_col="leaf")
    proofs = merkle.read_proofs(spark, path).withColumn(
        "folded_root", merkle.folded(F.coalesce("altered_leaf", "leaf"), F.col("siblings")))
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("siblings")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece vocabulary over all documents."""
    return (alignment.align_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"),
                                   scratch_path(spark, "aligned"), digests=True)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in all documents."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"), scratch_path(spark, "personal"))
    listed = {name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for name in ("base", "spans")}
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed["base"], 256).alias("base_sha256"), listed["spans"].alias("spans"))
