"""Document fingerprints from the terms of a lexicon (I-Match), in DataFrame operations only.

The lexicon holds all terms that are neither common nor rare: those whose
inverse document frequency over the whole corpus lies in a band.  A document's terms in the lexicon are sorted and
hashed, once for the full lexicon and once for each of several random parts of
it, from a 64th down to a 512th.  Edited documents still agree in the parts
that hold none of the changed terms; the small parts serve long documents, the
large ones short documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_IDF, MOST_IDF = 4, 9  # powers of two: terms in one of 16 down to one of 512 documents
PARTS = 32
LARGEST_PART, PART_SIZES = 6, 4  # powers of two: parts of a 64th, 128th, 256th and 512th of the lexicon
SLOT_TERMS = 4
DIGITS = 4
NO_TERM = "-" * DIGITS


def terms_of(text: Column) -> Column:
    """Hashes of a text's distinct terms: its lower-case words between white space."""
    words = F.filter(F.array_distinct(F.split(F.lower(text), r"[ \t-\r]+")), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def find_lexicon(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row, ``lexicon``: the term hashes of the band, from document frequencies over all texts.

    They are dealt into slots by their remainder, so that a term is looked up
    among the few of its slot.  A term of the band is in one of 2 ** MOST_IDF
    texts or more, so there are at most that many times the distinct terms of
    an average text, at any number of texts.
    """
    total = docs.count()
    frequency = docs.select(F.explode(terms_of(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("docs"))
    band = (frequency.where((F.col("docs") > 1) & (F.col("docs") >= total / 2 ** MOST_IDF) & (F.col("docs") <= total / 2 ** LEAST_IDF))
            .select("term").checkpoint())
    slots = band.count() // SLOT_TERMS + 1
    filled = band.groupBy(F.pmod("term", F.lit(slots)).alias("slot")).agg(F.collect_list("term").alias("terms"))
    every = docs.sparkSession.range(slots).withColumnRenamed("id", "slot").join(filled, "slot", "left")
    in_order = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("terms", F.array().cast("array<bigint>")).alias("terms"))))
    return every.agg(F.transform(in_order, lambda s: s["terms"]).alias("lexicon")).checkpoint()


def with_fingerprint(docs: DataFrame, lexicon: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: four hex digits for the lexicon and for each of its parts; dashes for a part with none of the text's terms.

    A text without any term of the lexicon is told apart by all its terms.
    """
    def digits(terms: Column) -> Column:
        return F.lower(F.substring(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), 17 - DIGITS, DIGITS))

    def part(terms: Column, k: int) -> Column:
        one_in = 2 ** (LARGEST_PART + (k - 1) * PART_SIZES // (PARTS - 1))
        return F.filter(terms, lambda t: F.xxhash64(t, F.lit(k)).bitwiseAND(F.lit(one_in - 1)) == 0)

    def prints(terms: Column) -> Column:
        parts = F.transform(F.array(*[part(terms, k) for k in range(1, PARTS)]),
                            lambda some: F.when(F.size(some) == 0, NO_TERM).otherwise(digits(some)))
        return F.concat(digits(terms), F.array_join(parts, ""))

    def known(term: Column) -> Column:
        return F.array_contains(F.get("lexicon", F.pmod(term, F.size("lexicon")).cast("int")), term)

    found = (docs.withColumn("lexicon", lexicon.scalar()).withColumn("every_term", terms_of(F.col(text_col)))
             .withColumn("known_terms", F.sort_array(F.filter("every_term", known))))
    return found.select(*docs.columns, F.when(F.size("known_terms") > 0, prints(F.col("known_terms")))
                        .otherwise(F.repeat(digits(F.sort_array("every_term")), PARTS)).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the parts in which either text has a term (0 to 1)."""
    pairs = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda k: F.struct(
        one.substr(k * DIGITS + 1, F.lit(DIGITS)).alias("a"), other.substr(k * DIGITS + 1, F.lit(DIGITS)).alias("b")))
    used = F.filter(pairs, lambda p: (p["a"] != NO_TERM) | (p["b"] != NO_TERM))
    return F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.greatest(F.size(used), F.lit(1))


def with_next(docs: DataFrame, order: str, columns: list[str], buckets: int) -> DataFrame:
    """Add ``next_<column>`` of the next row by ``order`` (ties by the columns); the first row follows the last.

    Rows are cut into ranges at values that occur, and the rows at the start of
    a range are also sent to the range before it, where they follow its last row.
    """
    cuts = docs.agg(F.percentile_approx(order, [k / buckets for k in range(buckets)], 20 * buckets)).first()[0]
    if not cuts:  # an empty table
        return docs.select("*", *[F.lit(None).cast(docs.schema[c].dataType).alias(f"next_{c}") for c in columns])
    cuts = sorted({*cuts[1:], docs.agg(F.min(order)).first()[0]})
    bounds = F.array(*map(F.lit, cuts))
    own = F.size(F.filter(bounds, lambda b: b <= F.col(order))) - 1
    places = F.array(F.struct(own.alias("range"), F.lit(False).alias("follows")))
    follows = F.array(F.struct(F.pmod(own - 1, F.lit(len(cuts))).alias("range"), F.lit(True).alias("follows")))
    placed = docs.select("*", F.explode(F.when(F.array_contains(bounds, F.col(order)), F.concat(places, follows)).otherwise(places)).alias("place"))
    by = Window.partitionBy("place.range").orderBy("place.follows", order, *columns)
    return placed.select("*", *[F.lead(c).over(by).alias(f"next_{c}") for c in columns]).where("not place.follows").drop("place")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a version whose second half comes from the next document.

    Returns the ID column, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts are
    empty; rows without an ID come first, and rows sharing an ID are ordered by
    their text; an empty table gives no rows.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    lexicon = find_lexicon(given)
    given = with_fingerprint(given.select("id", F.coalesce(F.col("id").cast("long"), F.lit(-1 << 63)).alias("at"), "text"),
                             lexicon, "text", "fingerprint")
    rows = with_next(given, "at", ["text", "fingerprint"], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next_text").substr(F.lit(1), half))
    rows = with_fingerprint(rows.select("id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")),
                            lexicon, "edited", "edited_fingerprint")
    return rows.select(F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
