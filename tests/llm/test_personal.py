"""Personal data: base spans against plain patterns, and what the classifier adds."""

import random
import re

from podium.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    for letters in ("a.@-b_%1 ", "12.5.0", "4 0-1", "+1 ()-.9x"):
        for _ in range(20000):
            text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
            assert personal.base_spans(text) == plain_spans(text), text


def test_very_long_words_and_numbers_end_soon():
    # Made-up texts on which patterns could try every start with every end.
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "300." * 100_000, "+1" + "(" * 100_000, "1 " * 100_000):
        assert personal.base_spans(text) == []
        assert sum(len(pattern.findall(text)) for pattern in personal.LOOSE.values()) <= 1


def test_the_classifier_adds_data_beside_other_numbers(spark, tmp_path):
    # Made-up data: real-looking cards among as many numbers without a valid check digit, and phones followed by other digits.
    rng = random.Random(5)

    def number(valid):
        while True:
            digits = ("4" if valid else rng.choice("79")) + "".join(rng.choices("0123456789", k=15))
            if personal.passes_luhn(digits) == valid:
                return digits

    rows, cards, others = [], {}, {}
    for i in range(400):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        card, other = number(True), number(False)
        text = f"é words {other} {card} and" if i % 20 == 0 else f"é words {card} and {other} then {phone} end"
        text += f" host {phone} 10.20.30.{i % 250}." if i % 20 == 1 else ""
        rows.append((i, text, "clash"))
        cards[i], others[i] = text.index(card), text.index(other)
    rows += [(None, None, ""), (None, "", ""), (7, "nothing here", "")]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), str(tmp_path / "found")).collect()
    assert len(found) == len(rows) and sum(not r.spans for r in found) == 3
    for r in found:
        if r.spans:
            text = rows[r.doc_id][1]
            assert [tuple(s) for s in r.base] == plain_spans(text) and set(map(tuple, r.base)) <= set(map(tuple, r.spans))
            starts = {(s.kind, s.start) for s in r.spans}
            assert ("card", cards[r.doc_id]) in starts and ("card", others[r.doc_id]) not in starts
            assert sum(s.kind == "phone" for s in r.spans) == text.count("+1")


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal.find_personal_data(docs, str(tmp_path / "found")).count() == 0


def test_votes_that_agree_are_trusted():
    real = personal.reliabilities({"+++0": 500, "--+0": 450, "++-0": 20, "+-+0": 10, "---0": 5})
    assert real["+++0"] > 0.9 and real["--+0"] < 0.1
