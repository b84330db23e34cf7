"""Personal data in texts, also where it is disguised from plain patterns.

E-mail addresses, IP addresses, payment cards and phone numbers are first
looked for as they are usually written. Then the text is rewritten in two
steps: look-alike and invisible characters become plain ones, and spelled-out
digits, dots and at-signs become characters. Each character of the rewritten
text remembers the piece of the source it stands for, so what is found there
can be marked, character for character, in the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only tried from its first digit, so that a text of digits takes no longer than others.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Letters of other scripts that look like Latin ones, and the Latin ones.
LOOK_ALIKES = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсхуԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοıɡ∙·‐‑‒–",
                       "ABESIJKMHOPCTXYaesijopcxydqwABEZHIKMNOPTYXoig..----"))
# Zero-width spaces and joiners, word joiner, byte order mark and soft hyphen.
INVISIBLE = "​‌‍⁠﻿­"
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
DIGITS = {word: str(digit) for words in DIGIT_WORDS for digit, word in enumerate(words.split())}
# An address without any bracket or sign counts only with one of these endings: "look at polka dot dresses" has none.
ENDINGS = frozenset("com net org edu gov info biz io co ai app dev me eu uk us ca au de at ch fr be nl es it pt mx ar br in".split())

_DIGIT = "|".join(sorted(DIGITS, key=len, reverse=True))
# White space is only tried from its first character, for the same reason as digits.
_SPELT = re.compile(rf"""(?ix)
    (?:(?<!\s)\s++)?+[\[({{<]\s*+(?:(?P<at>at|@|arroba)|(?P<dot>dot|\.|punkt|point|punto))\s*+[\])}}>]\s*+  # (at) [dot]
  | (?<!\s)\s++(?P<said_at>at|arroba)\s++(?=[a-z0-9-]++\s++(?:dot|punkt|point|punto)\s)
  | (?<!\s)\s++(?P<said_dot>dot|punkt|point|punto)\s++
  | \b(?P<plus>plus)\s+(?=[0-9]|(?:{_DIGIT})\b)
  | \b(?P<digit>{_DIGIT})\b(?:[\s,-]+(?=(?:{_DIGIT})\b))?""")
_SIGNS = {"at": "@", "said_at": "@", "dot": ".", "said_dot": ".", "plus": "+"}

_SPAN = "struct<kind:string,start:int,end:int,disguised:boolean>"


@lru_cache(1)
def _plain_characters() -> np.ndarray:
    """For every code point the plain character it looks like, itself, or 0 for an invisible one."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x80, 0x20000):
        character = chr(code)
        plain = unicodedata.normalize("NFKC", character)
        if len(plain) == 1 and plain.isascii():
            table[code] = ord(plain)
        elif character.isdecimal():
            table[code] = ord("0") + unicodedata.decimal(character)
    for character, plain in LOOK_ALIKES.items():
        table[ord(character)] = ord(plain)
    table[[ord(character) for character in INVISIBLE]] = 0
    return table


def undisguised(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` in plain characters, with the start and the end in ``text`` of what each one stands for.

    None when there is nothing to rewrite.
    """
    starts = None
    if not text.isascii():
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        plain = _plain_characters()[codes]
        if (plain != codes).any():
            starts = np.flatnonzero((plain != 0) | (codes == 0))
            text = plain[starts].tobytes().decode("utf-32-le")
    pieces, places, ends, at = [], [], [], 0
    signs = [*_SPELT.finditer(text)]
    for found, before, after in zip(signs, [None, *signs], [*signs[1:], None]):
        beside = before and before.end() == found.start() or after and after.start() == found.end()
        if found["digit"] and not beside:
            continue  # a number word on its own is a word: "one of them", "un an"
        sign = _SIGNS.get(found.lastgroup) or DIGITS[found["digit"].lower()]
        pieces += [text[at:found.start()], sign]
        places += [np.arange(at, found.start()), [found.start()]]
        ends += [np.arange(at, found.start()) + 1, [found.end()]]
        at = found.end()
    if starts is None and not pieces:
        return None
    first = np.concatenate([*places, np.arange(at, len(text))]).astype(np.int64)
    last = np.concatenate([*ends, np.arange(at, len(text)) + 1]).astype(np.int64)
    if starts is not None:
        first, last = starts[first], starts[last - 1] + 1
    return "".join([*pieces, text[at:]]), first, last


def _passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _fits(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    return 16 <= len(digits) <= 19 and _passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what is written as usual, leftmost first within each kind and not overlapping."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in _PATTERNS.items():
        found += [(kind, *match.span()) for match in pattern.finditer(text) if _fits(kind, match[0])]
    return found


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all personal data in ``text``, by kind as in ``KINDS``, then start."""
    found = [(*span, False) for span in plain_spans(text)]
    if rewritten := undisguised(text):
        plain, starts, ends = rewritten
        known = {kind: [span[1:3] for span in found if span[0] == kind] for kind in KINDS}
        for kind, start, end in plain_spans(plain):
            source = int(starts[start]), int(ends[end - 1])
            value = plain[start:end]
            if text[slice(*source)] == value:
                continue
            if kind == "email" and not _likely_address(value, text[slice(*source)]):
                continue
            if not any(first <= source[0] and source[1] <= last for first, last in known[kind]):
                found.append((kind, *source, True))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _likely_address(value: str, written: str) -> bool:
    """Whether a disguised address ends like one; without an at-sign or bracket only well-known endings do."""
    ending = value.rpartition(".")[2].lower()
    return ending in ENDINGS or (len(ending) > 1 and ending.isalpha() and re.search(r"[@\[({<\uff20\ufe6b]", written) is not None)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the personal data of every row: ``spans``, an array of (kind, start, end, disguised).

    Places are code points, the end exclusive. A null text has no spans.
    Repeated rows are returned each; columns other than doc_id and text are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "disguised"), span)) for span in personal_spans(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<{_SPAN}>")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns, with ``[email]``, ``[ip]``, ``[card]`` or ``[phone]`` in place of personal data."""
    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(_masked, na_action="ignore")

    return docs.withColumn("text", masked("text"))


def _masked(text: str) -> str:
    pieces, at = [], 0
    for kind, start, end, _ in sorted(personal_spans(text), key=lambda span: (span[1], -span[2])):
        if start >= at:
            pieces += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])
