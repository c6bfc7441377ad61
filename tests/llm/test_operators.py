"""Every text operator against a plain version, an exact round trip or held-out accuracy, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import byte_bpe, graph, jobs, language, lexicon_prints, packing, repeats, simhash, token_files, toxicity, warc
from podium.llm.sampling import held_out, sample_per_label
from tests.conftest import data_dir

# Made-up texts: null, empty, blank, unusual white space and letters, repeats, and a long one.
ODD = [None, "", " ", "a  b ", "\x1c x　y\t\tz 12.5, ..,", "İstanbul ΣΑΣ. 'S it's <|endoftext|> x.", "한글 ＡＢ é ́a 😀😀", "same text here", "same text here",
       "word " * 30000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i % 4 else None, t, "extra") for i, t in enumerate(ODD)] + [(7, "same text here", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")


def tokenizer():
    found = Tokenizer.from_file(jobs.vocabulary("word_bpe_49k.json"))
    found.encode_special_tokens = True
    return lambda t: found.encode(t or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, np.uint32).tobytes())


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_packing_places_every_token_once(table, request):
    docs, encode = request.getfixturevalue(table), tokenizer()
    expected = Counter()
    for row in docs.collect():
        ids = encode(row.text) + [1]
        expected.update((row.doc_id, k // 4096, k, crc(ids[k:k + 4096])) for k in range(0, len(ids), 4096))
    rows = packing.pack(docs, jobs.vocabulary("word_bpe_49k.json")).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_plans_of_random_lengths_lose_nothing():
    for seed in range(100):
        rng = random.Random(seed)
        capacity = rng.choice([5, 10, 64, 500])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 60)))
        used, placed = Counter(), Counter()
        for length, low, high, first, each, _ in packing.plan_sequences(counts, capacity):
            placed[length] += high - low
            for k in range(high - low):
                used[first + k // each] += length
        assert placed == counts and all(n <= capacity for n in used.values())


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_token_files_round_trip_in_order(spark, table, tmp_path, request):
    docs, encode = request.getfixturevalue(table), tokenizer()
    token_files.write_token_files(docs, str(tmp_path / "t"), jobs.vocabulary("word_bpe_49k.json"), end_id=2)
    rows = token_files.number_documents(token_files.read_token_files(spark, str(tmp_path / "t"))).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i or 0))
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == Counter((r.doc_id, crc(encode(r.text) + [2])) for r in docs.collect())
    at = 0
    for r in rows:
        assert r.start == at
        at += r.n_tokens


def test_codes_keep_to_their_longest_length():
    counts = np.array([0] + [2 ** min(k, 60) for k in range(40)])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MOST_BITS and lengths[0] == 0 and (lengths[1:] > 0).all()
    assert sum(2.0 ** -int(n) for n in lengths[1:]) <= 1


@pytest.mark.parametrize("used", [2000, 32769, 49408, 200000])
def test_codes_name_every_id_in_use(used):
    rng = np.random.default_rng(used)
    ids = rng.permutation(np.concatenate([np.arange(used), np.zeros(9 * used, int), rng.integers(0, 50, used)]))
    lengths = token_files.code_lengths(np.bincount(ids))
    assert (lengths > 0).all() and sum(2.0 ** -lengths.astype(float)) <= 1
    bounds = np.array([0, 3, 3, 1000, len(ids)])
    code, at, checkpoints, _ = token_files.encode_documents(ids, bounds, lengths, token_files.canonical_codes(lengths))
    found = token_files.decode_documents(code, at[:-1], np.diff(bounds), checkpoints, token_files.decoding_table(lengths), lengths)
    assert (found == ids).all()


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_byte_pairs_equal_the_reference_encoder(table, request):
    docs, path = request.getfixturevalue(table), jobs.vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.byte_encoder(path).replay.ranks, special_tokens={})
    expected = Counter()
    for r in docs.collect():
        ids = plain.encode_ordinary(r.text or "")
        expected[(r.doc_id, len(ids), ",".join(map(str, ids)), (r.text or "").encode())] += 1
    got = byte_bpe.encode_and_decode(docs, path).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids, bytes(r.decoded)) for r in got) == expected


def test_repeated_windows_go_and_nothing_else(spark):
    rng = random.Random(3)
    passages = [[rng.choice("abcd") for _ in range(60)] for _ in range(6)]
    rows = []
    for i in range(200):
        words = []
        for _ in range(rng.randint(0, 5)):
            at = rng.randint(0, 40)
            words += rng.choice(passages)[at:at + rng.randint(1, 30)] + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 8))]
        rows.append((rng.choice([i, i, None, 7]), rng.choice([" ", "\n", "\t "]).join(words) or rng.choice([None, "", " "]), i))
    for span in (12, 35):
        seen = Counter(tuple(w[j:j + span]) for _, t, _ in rows for w in [(t or "").split()] for j in range(len(w) - span + 1))
        expected = Counter()
        for i, text, other in rows:
            words = (text or "").split()
            gone = {k for j in range(len(words) - span + 1) if seen[tuple(words[j:j + span])] > 1 for k in range(j, j + span)}
            expected[(i, " ".join(w for k, w in enumerate(words) if k not in gone), other, len(words), len(gone))] += 1
        docs = spark.createDataFrame(rows, "doc_id long, text string, row int").withColumn("n_words", F.lit("replaced"))
        assert Counter(map(tuple, repeats.strip_repeats(docs, span).collect())) == expected


def test_fingerprints_and_groups_equal_all_pairs(documents, odd):
    for docs in (documents, odd.where("doc_id is not null").dropDuplicates(["doc_id"])):
        value, group = {}, {}
        for r in docs.collect():
            words = (r.text or "").encode().lower().split()
            hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
            value[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        for i in sorted(value):
            near = {group[j] for j in group if (value[i] ^ value[j]).bit_count() <= 4}
            group[i] = min(near, default=i)
            group.update({j: group[i] for j in group if group[j] in near})
        got = simhash.group_near_duplicates(docs).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{value[i]:016x}", group[i]) for i in value}


def test_links_join_all_near_values_across_cut_sets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 100)
    rng = np.random.default_rng(1)
    values = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (600, 5), np.uint64), axis=1)).view(np.int64)
    found = simhash.components(simhash.links(spark.createDataFrame([(int(v),) for v in values], "value long"), 4)).collect()
    group = {r.node: r.component for r in found}
    unsigned = values.view(np.uint64)
    for k, v in enumerate(values.tolist()):
        for w in values[np.bitwise_count(unsigned ^ unsigned[k]) <= 4].tolist():
            assert group.get(v, v) == group.get(w, w)


def test_keeping_one_per_group_keeps_columns(odd):
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(hashlib.md5((r.text or "").encode()).hexdigest() for r in kept.collect()) == sorted(
        {hashlib.md5(t.encode()).hexdigest() for t in ODD if t and t.split()} | {hashlib.md5((kept.where("trim(coalesce(text, '')) = ''").first().text or "").encode()).hexdigest()})


def test_archives_store_shared_payloads_once(spark, tmp_path):
    # Made-up pages: two payloads shared by several pages, one of them too small to refer to.
    body = "<p>" + "shared " * 40
    pages = spark.createDataFrame([(5, "http://a", body), (3, "http://b", body), (9, None, body), (None, "http://c", body), (1, "http://d", "x"),
                                   (2, "http://e", "x"), (4, "http://f\r\nX: y", None), (6, "http://g", "é\r\n\r\n" * 9999)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    kinds = {5: ("revisit", 3), 9: ("revisit", 3)}
    expected = [(r.page_id, *kinds.get(r.page_id, ("response", None)), len((r.html or "").encode()), hashlib.sha256((r.html or "").encode()).hexdigest()) for r in pages.collect()]
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows), key=str) == sorted(expected, key=str)
    first = next(f for f in sorted(os.listdir(tmp_path / "w")) if f.startswith("part"))
    assert (tmp_path / "w" / first).read_bytes()[:4] == bytes.fromhex("5d2a4d18")


def test_models_tell_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = jobs.score_toxicity(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.97 * len(rows)
    rows = jobs.predict_language(spark, data_dir("sf0.1")).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_texts_in_no_language_go_and_clean_ones_stay(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("length(trim(text)) > 0")
    dictionaries = language.learn_dictionaries(docs.where(~held_out("doc_id")))
    clean = docs.where(held_out("doc_id")).select("text")
    for some in (clean.where("length(text) < 1000"), clean.where("length(text) >= 1000"), clean.select(F.substring("text", 1, 60).alias("text"))):
        assert language.keep_known(some, dictionaries).count() >= 0.995 * some.count()
    # Made-up texts of random letters.
    rng = random.Random(5)
    noise = [(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)),) for n in (50, 230, 600, 2000) for _ in range(50)]
    assert language.keep_known(spark.createDataFrame(noise, "text string"), dictionaries).count() <= 0.02 * len(noise)


def test_few_long_texts_fill_a_dictionary(spark):
    # Made-up texts: five long ones of one language, many short ones of another.
    rows = [("aa", f"{'x' * k} " + "word " * 9000) for k in range(1, 6)] + [("bb", f"{'y' * k} " + "other " * 90) for k in range(1, 400)]
    found = language.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert len(found["aa"]) > 0.99 * language.DICTIONARY_BYTES


def test_samples_count_copies_once(spark):
    # Made-up texts: 10 with 5,000 copies each, 300 of which one has 5,000 copies, and rows without a text.
    copies = spark.range(50000).select(F.lit("a").alias("label"), F.concat(F.lit("copied "), F.col("id") % 10).alias("text"))
    mixed = spark.range(5299).select(F.lit("b").alias("label"), F.concat(F.lit("mixed "), F.greatest(F.col("id") - 4999, F.lit(0))).alias("text"))
    blank = spark.range(50000).select(F.lit("b").alias("label"), F.when(F.col("id") % 2 == 0, "").alias("text"))
    rows = sample_per_label(copies.union(mixed).union(blank), "label", 200).collect()
    found = Counter(r.label for r in rows)
    assert found == {"a": 10, "b": 200} and len({r.text for r in rows}) == 210


def test_models_take_odd_rows(odd):
    scores = toxicity.score(odd, {"": -9.0, "word": 1.0}).collect()
    assert len(scores) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in scores)
    found = language.predict(odd, {"aa": b"word word", "bb": b"same text here"}).collect()
    assert len(found) == len(ODD) + 1 and sum(r.lang_pred == "und" for r in found) == 3
    assert toxicity.fit(odd.select("text", F.lit(0).alias("toxic"))) == {}
    assert {r.lang_pred for r in language.predict(odd, {}).collect()} == {"und"}


def test_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 16)).round(2)
    vectors[3000:3400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Made-up unusable vectors and an ID without one.
    rows += [(7000, None), (7020, [0.0] * 16), (7040, [float("nan")] * 16), (7060, [None] * 16), (None, vectors[1].tolist()), (7080, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in graph.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert set(got) == set(range(0, 6000, 20))
    hits = 0
    for i in got:
        score = np.einsum("nd,d->n", vectors, vectors[i])
        best = [int(j) for j in np.lexsort([np.arange(6000), -score]) if j != i][:20]
        hits += len(set(best) & set(got[i]))
    assert hits >= 0.9 * 20 * len(got)


def test_one_long_vector_leaves_the_others_findable(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors[0] *= 1e5
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in graph.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    score = vectors[::20] @ vectors.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :20]) for i in row}
    assert len(best & got) >= 0.95 * len(best) and min(i for _, i in got) >= 0


def test_edited_texts_stay_nearer_than_the_next(documents, odd):
    docs = sorted((r.doc_id, r.text or "") for r in documents.collect())
    got = {r.doc_id: r for r in lexicon_prints.fingerprint_edits(documents).collect()}
    for k, (i, text) in enumerate(docs):
        half = len(text) // 2
        edited = text[:len(text) - half] + docs[(k + 1) % len(docs)][1][:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert np.mean([r.near_edited for r in got.values()]) > 0.08 + np.mean([r.near_next for r in got.values()])
    assert lexicon_prints.fingerprint_edits(odd).count() == len(ODD) + 1


def plain_fingerprint(terms: set[str], lexicon: set[str]) -> str:
    """The fingerprint worked out term by term; a hash of several values takes each one's hash as the next one's seed."""
    def signed(value, seed=42):
        return int.from_bytes(xxhash.xxh64_digest(value, seed=seed % 2**64), "big", signed=True)

    def digits(found):
        value = 42
        for h in sorted(found):
            value = signed(h.to_bytes(8, "little", signed=True), value)
        return f"{value % 2**64:016x}"[-4:]

    known = [signed(t.encode()) for t in terms & lexicon]
    if not known:
        return digits(signed(t.encode()) for t in terms) * 32
    prints = [digits(known)]
    for k in range(1, 32):
        one_in = [64, 128, 256, 512][(k - 1) * 4 // 31]
        part = [h for h in known if signed(k.to_bytes(4, "little"), signed(h.to_bytes(8, "little", signed=True))) % one_in == 0]
        prints.append(digits(part) if part else "----")
    return "".join(prints)


def test_fingerprints_and_likeness_equal_a_plain_version(documents):
    docs = sorted((r.doc_id, r.text or "") for r in documents.collect())
    terms = {i: {w for w in re.split(r"[ \t-\r]+", text.lower()) if w} for i, text in docs}
    texts_with = Counter(w for found in terms.values() for w in found)
    lexicon = {w for w, n in texts_with.items() if n > 1 and len(docs) / 512 <= n <= len(docs) / 16}
    want = {i: plain_fingerprint(found, lexicon) for i, found in terms.items()}
    got = {r.doc_id: r for r in lexicon_prints.fingerprint_edits(documents).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == want

    def likeness(one, other):
        pairs = [(one[k:k + 4], other[k:k + 4]) for k in range(0, 128, 4)]
        used = [a == b for a, b in pairs if (a, b) != ("----", "----")]
        return sum(used) / max(len(used), 1)

    for (i, _), (after, _) in zip(docs, docs[1:] + docs[:1]):
        assert got[i].near_next == pytest.approx(likeness(want[i], want[after]))
        assert got[i].near_edited == pytest.approx(likeness(want[i], got[i].edited_fingerprint))


def test_every_term_of_the_band_tells_texts_apart(spark):
    # Made-up texts: 100 sets of 60 terms, each set twice in full and once without one term.
    blocks = [[f"t{60 * i + j}" for j in range(60)] for i in range(100)]
    rows = [(i + 100 * part, " ".join(b[part == 1:])) for part in range(3) for i, b in enumerate(blocks)]
    found = {r.doc_id: r.fingerprint for r in lexicon_prints.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == found[i + 200] != found[i + 100] for i in range(100))


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    path = jobs.vocabulary("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "t"), path, end_id=2)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (packing.pack(docs, path), token_files.read_token_files(spark, str(tmp_path / "t")), warc.read_archives(spark, str(tmp_path / "w")),
                  simhash.group_near_duplicates(docs), repeats.strip_repeats(docs), lexicon_prints.fingerprint_edits(docs),
                  graph.nearest(vectors, F.col("vec_id") % 20 == 0), toxicity.score(docs, toxicity.fit(docs)),
                  language.predict(docs, language.learn_dictionaries(docs)), byte_bpe.encode_and_decode(docs, jobs.vocabulary("byte_bpe_multi_50k.tiktoken"))):
        assert found.count() == 0


def test_held_out_rows_follow_the_id(spark):
    rows = spark.range(50).select("id", held_out("id").alias("out")).collect()
    assert [r.out for r in rows] == [zlib.crc32(str(r.id).encode()) % 3 == 1 for r in rows]


def test_toxic_documents_go_and_clean_ones_stay(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    kept = toxicity.keep_clean(docs, toxicity.fit(docs.where(~held_out("doc_id")), labels), 0.7)
    assert kept.columns == docs.columns
    left = docs.where(held_out("doc_id")).join(labels, "doc_id").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    counts = {(r.toxic, r.kept): r["count"] for r in left.groupBy("toxic", "kept").count().collect()}
    assert counts[0, 1] >= 0.99 * (counts[0, 1] + counts.get((0, None), 0)) and counts[1, None] >= 0.8 * (counts[1, None] + counts.get((1, 1), 0))
