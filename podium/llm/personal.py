"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns give the base spans.  They miss data in a less usual form or
right beside other numbers, so a classifier looks at looser candidates.  Nobody
labels those by hand:

1. *Votes.*  Four labelers vote for or against every candidate, or abstain: the
   strict form with its checksum, a gazetteer of known endings, prefixes and
   ranges, the characters around the span, and the words before it.
2. *Reliabilities.*  Expectation-maximisation over the counts of all vote
   combinations estimates how far each labeler can be trusted, and with it the
   chance that a candidate with given votes is real.
3. *Classifier.*  A logistic model of the span's own features learns those
   chances from a bounded sample of candidates and decides on every one.

Only vote counts and the sample reach the driver.
"""

from __future__ import annotations

import bisect
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import text_slices
from podium.llm.files import staged

KINDS = ("email", "ip", "card", "phone")
SAMPLED = 20_000
SURE = 0.9
ROUNDS = 100
STEPS = 300

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@\w[\w-]*(?:\.\w[\w-]*)+"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"),
    "phone": re.compile(r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?!\w)"),
}
# Common top-level domains, and the first digits of card issuers.
DOMAIN_ENDINGS = frozenset("com org net edu gov int info biz io eu de fr es it nl be ch at uk us ca au br mx ar jp cn in ru pl se no dk fi pt ie nz za".split())
CARD_PREFIXES = ("4", "34", "37", "36", "38", "35", "50", "51", "52", "53", "54", "55", "56", "57", "58", "6011", "62", "64", "65", "67",
                 *(str(k) for k in range(2221, 2721)))
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "51", "52", "53",
                 "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86", "90", "91", "92", "93", "94", "95", "98",
                 "2", "35", "37", "38", "42", "5", "67", "85", "88", "96", "97", "99")
# Words that announce a kind in the languages that texts are in, and words that announce other numbers.
CUES = {"email": ("mail", "contact", "write", "address", "adresse", "correo"), "ip": ("ip", "host", "server", "address", "adresse", "client"),
        "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"), "phone": ("phone", "tel", "call", "fax", "mobile", "telefon", "mobil")}
OTHER_CUES = ("token", "key", "secret", "hash", "isbn", "version", "order", "id", "sha", "uuid")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str):
    """Leftmost address around each @; found from the @, so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def is_strict(kind: str, found: str) -> bool:
    """Whether a match of a kind's strict pattern has the right parts, length or checksum."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))
    digits = only_digits(found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all strict matches, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    for kind, pattern in (("ip", IP), ("card", DIGITS), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_strict(kind, m[0])]
    return found


def _in_gazetteer(kind: str, found: str) -> bool:
    if kind == "email":
        return found.rpartition(".")[2].lower() in DOMAIN_ENDINGS
    if kind == "ip":
        return 0 < int(found.partition(".")[0]) < 240
    digits = only_digits(found)
    return digits.startswith(CARD_PREFIXES if kind == "card" else CALLING_CODES) and (kind == "card" or found[0] == "+")


def judge(text: str, kind: str, start: int, end: int) -> tuple[str, list[str]]:
    """The labelers' votes on a candidate (+, - or 0 each), and its features for the classifier."""
    found, before, after = text[start:end], text[start - 1:start], text[end:end + 1]
    strict = {"email": lambda: DOMAIN.fullmatch(found.partition("@")[2]) and LOCAL.issuperset(found.partition("@")[0]),
              "phone": lambda: found[0] == "+" and is_strict(kind, found)}.get(kind, lambda: is_strict(kind, found))()
    listed = _in_gazetteer(kind, found)
    apart = not (before.isalnum() or after.isalnum() or before in "\"'=/#_-" and before or after in "\"'=/#_" and after)
    words = set(re.findall(r"[^\W\d_]+", text[max(0, start - 30):start].lower()))
    cue = "-" if words.intersection(OTHER_CUES) else "+" if words.intersection(CUES[kind]) else "0"
    votes = "".join("+" if vote else "-" for vote in (strict, listed, apart)) + cue
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", lambda m: str(len(m[0])) if kind != "email" else "9", found))
    return votes, [kind, f"{kind} strict {bool(strict)}", f"{kind} listed {listed}", f"{kind} apart {apart}", f"{kind} cue {cue}", f"{kind} {shape}"[:60]]


def find(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Base spans and judged candidates of every row."""

    def run(batches):
        for rows in text_slices(batches):
            base, candidates = [], []
            for text in rows["text"].to_pylist():
                text = text or ""
                base.append([dict(zip(("kind", "start", "end"), span)) for span in base_spans(text)])
                some = []
                for kind, pattern in LOOSE.items():
                    if kind != "email" or "@" in text:
                        for m in pattern.finditer(text):
                            votes, features = judge(text, kind, *m.span())
                            some.append({"kind": kind, "start": m.start(), "end": m.end(), "votes": votes, "features": features})
                candidates.append(some)
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(base, SPANS), pa.array(candidates, CANDIDATES)], names=["id", "base", "candidates"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span = "kind:string,start:int,end:int"
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, base array<struct<{span}>>, "
                                 f"candidates array<struct<{span},votes:string,features:array<string>>>")


_SPAN = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
SPANS = pa.list_(pa.struct(_SPAN))
CANDIDATES = pa.list_(pa.struct([*_SPAN, ("votes", pa.string()), ("features", pa.list_(pa.string()))]))


def reliabilities(counts: dict[str, int]) -> dict[str, float]:
    """Chance that a candidate is real for each combination of votes, given how often each occurs.

    Labelers are taken to err independently.  The start trusts the majority;
    each round then estimates how labelers vote on real and on other
    candidates, and the chances from that.
    """
    votes = list(counts)
    many = np.array([counts[v] for v in votes], float)
    chosen = np.array([["+-0".index(c) for c in v] for v in votes])
    real = np.array([0.5 + 0.45 * np.sign(v.count("+") - v.count("-")) for v in votes])
    for _ in range(ROUNDS):
        logs = []
        for chance in (real, 1 - real):
            weight = many * chance
            log = np.log((weight.sum() + 1) / (many.sum() + 2))
            for j in range(chosen.shape[1]):
                each = np.bincount(chosen[:, j], weight, 3) + 0.5
                log = log + np.log(each / each.sum())[chosen[:, j]]
            logs.append(log)
        real = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(votes, real.tolist()))


def fit(features: list[list[str]], chances: np.ndarray) -> dict[str, float]:
    """Weights of a logistic model whose outcomes are chances."""
    names = {f: i for i, f in enumerate(dict.fromkeys(f for some in features for f in some))}
    row = np.repeat(np.arange(len(features)), [len(some) for some in features])
    column = np.array([names[f] for some in features for f in some], np.int64)
    weights, speed = np.zeros(len(names)), np.bincount(column, minlength=len(names)) + 1.0
    for _ in range(STEPS):
        error = chances - 1 / (1 + np.exp(-np.bincount(row, weights[column], len(features))))
        weights += np.bincount(column, error[row], len(names)) / speed - 1e-4 * weights
    return dict(zip(names, weights.tolist()))


def learn(found: DataFrame) -> dict[str, float]:
    """The classifier's weights, from all vote counts and at most ``SAMPLED`` candidates; none without candidates."""
    judged = found.select("id", F.inline("candidates"))
    counts: dict[str, dict[str, int]] = {}
    for r in judged.groupBy("kind", "votes").count().collect():  # at most 54 combinations a kind
        counts.setdefault(r.kind, {})[r.votes] = r["count"]
    real = {kind: reliabilities(some) for kind, some in counts.items()}
    draw = F.pmod(F.xxhash64("id", "start", "kind"), F.lit(1 << 40))
    share = 4 * SAMPLED / max(sum(sum(some.values()) for some in counts.values()), 1)  # thinned before sorting
    sample = (judged.withColumn("draw", draw).where(F.col("draw") <= share * (1 << 40)).orderBy("draw", "id", "start", "kind").limit(SAMPLED)
              .select("kind", "votes", "features").collect())
    return fit([r.features for r in sample], np.array([real[r.kind][r.votes] for r in sample])) if sample else {}


def find_personal_data(docs: DataFrame, staged_as: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``base`` and ``spans`` of every row: arrays of (kind, start, end), by kind and start.

    Kinds are those of ``KINDS``, in that order; places are code points, the end excluded.
    ``spans`` has the base spans and those the classifier is sure of that don't
    overlap any other.  Null and empty texts have none, and every row gives one
    row, whatever its ID.  What the texts were found to hold is written to
    ``staged_as`` and stays there for the result to be read from.
    """
    spark = docs.sparkSession
    find(docs, id_col, text_col).write.parquet(staged_as)
    found = spark.read.parquet(staged_as)
    weights = learn(found)

    def run(batches):
        for rows in batches:
            spans = []
            for base, candidates in zip(rows["base"].to_pylist(), rows["candidates"].to_pylist()):
                taken = []  # stretches that hold a span already, apart from each other
                for start, end in sorted((s["start"], s["end"]) for s in base):
                    if taken and start < taken[-1][1]:
                        taken[-1] = taken[-1][0], max(end, taken[-1][1])
                    else:
                        taken.append((start, end))
                for c in candidates:
                    score = sum([weights.get(f, 0.0) for f in c["features"]])
                    at = bisect.bisect_left(taken, (c["end"], 0))
                    if score >= np.log(SURE / (1 - SURE)) and not (at and c["start"] < taken[at - 1][1]):
                        taken.insert(at, (c["start"], c["end"]))
                        base.append(c)
                spans.append([{k: s[k] for k in ("kind", "start", "end")} for s in sorted(base, key=lambda s: (KINDS.index(s["kind"]), s["start"]))])
            yield pa.RecordBatch.from_arrays([rows["id"], rows["base"], pa.array(spans, SPANS)], names=["id", "base", "spans"])

    kind = found.schema["id"].dataType.simpleString()
    span = "array<struct<kind:string,start:int,end:int>>"
    return found.mapInArrow(run, f"id {kind}, base {span}, spans {span}").withColumnRenamed("id", id_col)
