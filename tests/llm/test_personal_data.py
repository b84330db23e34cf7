"""Personal data, plain and disguised. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from salesmart.llm.personal_data import find_personal_data, personal_spans, plain_spans, undisguised, without_personal_data

BY_HAND = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, value):
    digits = [int(d) for d in value if d.isdigit()]
    luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(part) < 256 for part in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def test_plain_spans_equal_the_plain_patterns():
    draw = random.Random(3)
    parts = ["@", ".", "-", " ", "+", "a", "b.c", "4111 1111 1111 1111", "1.2.3.4", "300.1.1.1", "+49 (30) 1234567", "x@y.z", "é", "0", "77", "(", "@@"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(25)))
        want = [(kind, *match.span()) for kind, pattern in BY_HAND.items() for match in re.finditer(pattern, text) if fits(kind, match[0])]
        assert plain_spans(text) == want, text


@pytest.mark.parametrize("text, kind, piece", [
    ("write to jo.doe (at) example (dot) org today", "email", "jo.doe (at) example (dot) org"),
    ("write to jo[at]mail.example.org.", "email", "jo[at]mail.example.org"),
    ("jo at example dot com", "email", "jo at example dot com"),
    ("mail jо​e@example.com now", "email", "jо​e@example.com"),
    ("jo＠example．com", "email", "jo＠example．com"),
    ("host one nine two dot one six eight dot 0 dot seven is up", "ip", "one nine two dot one six eight dot 0 dot seven"),
    ("call plus four nine, three zero one two three four five six seven!", "phone", "plus four nine, three zero one two three four five six seven"),
    ("ruf +49 drei null 1234567 an", "phone", "+49 drei null 1234567"),
    ("card four one one one " + "1111 " * 3 + "ok", "card", "four one one one 1111 1111 1111"),
    ("card ４111 1111 1111 1111", "card", "４111 1111 1111 1111"),
])
def test_disguised_data_is_found_where_it_stands(text, kind, piece):
    start = text.index(piece)
    assert [span for span in personal_spans(text) if span[3]] == [(kind, start, start + len(piece), True)]


def test_words_after_a_number_do_not_lengthen_it():
    assert personal_spans("+1 (848) 555-0173 Un an") == [("phone", 0, 17, False)]


@pytest.mark.parametrize("text", [
    "Visit us at example.com or look at polka dot dresses.", "one two three four five six seven eight nine",
    "See section 1.2.3 (at noon) and point 4.", "Un café à 3,50 € – naïve", "The price is 10 plus 5.", "", "(dot) [at] <at>",
])
def test_ordinary_text_is_left_alone(text):
    assert personal_spans(text) == []


def test_each_plain_character_knows_its_source():
    text = "Ёж jо (at) one​ two ３"
    plain, starts, ends = undisguised(text)
    assert plain == "Ёж jo@12 3" and len(starts) == len(ends) == len(plain)
    assert [text[s:e] for s, e in zip(starts, ends)][3:7] == ["j", "о", " (at) ", "one​ "]


def test_long_texts_take_linear_time():
    for unit in ("7", "a.", "1.", "+1 ", "@", "a@", "one ", "( ", " "):
        began = time.process_time()
        personal_spans(unit * (300_000 // len(unit)))
        assert time.process_time() - began < 20, unit


def test_rows_and_masks(spark, odd_docs, no_docs, make_docs):
    ids = Counter(row["doc_id"] for row in odd_docs.select("doc_id").collect())
    assert Counter(row["doc_id"] for row in find_personal_data(odd_docs).collect()) == ids
    assert find_personal_data(no_docs).count() == 0
    kept = without_personal_data(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd_docs.collect()))
    texts = [row["text"] for row in without_personal_data(make_docs(["ask jo (at) example.org or 10.0.0.1!"])).collect()]
    assert texts == ["ask [email] or [ip]!"]
