"""Licence notices found by patience alignment.

A stretch of text is aligned with a notice as a patient reader would do it:
the words that occur once in both are anchors, the longest run of anchors in
the same order in both is kept, and the gaps between them are aligned in the
same way. The aligned share of the notice's words is its coverage, so small
edits lower it a little instead of hiding the notice.

Licences often differ by a word or a version number in otherwise equal
notices. Such words stand in braces in a notice, and must be in the text
unchanged and side by side. Each place that has them is aligned from there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.decontaminate import _CODES, _IN_WORD, words_of
from salesmart.llm.wordscan import Scan, scan_words, slices

COVERAGE = 0.8


def notices() -> tuple[tuple[str, str], ...]:
    """(licence, notice) pairs that come with the library."""
    lines = files("salesmart.llm").joinpath("license_notices.txt").read_text("utf-8").splitlines()
    return tuple(tuple(line.split("\t")) for line in lines if line and not line.startswith("#"))


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    tops: list[int] = []  # the smallest value that ends a subsequence of each length
    ends: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before[i] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [value], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list, notice: list, known: tuple[tuple[int, int], ...] = ()) -> list[tuple[int, int]]:
    """Patience alignment: positions of equal words, rising in both. ``known`` pairs are part of it."""
    edges = [(-1, -1), *known, (len(text), len(notice))]
    out, gaps = list(known), list(zip(edges, edges[1:]))
    while gaps:
        (a, b), (a_end, b_end) = gaps.pop()
        a, b, after, before = a + 1, b + 1, b >= 0, b_end < len(notice)
        # Equal words beside an anchor belong to it. At the text's own ends they may be any words.
        while after and a < a_end and b < b_end and text[a] == notice[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while before and a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        ours, theirs = Counter(text[a:a_end]), Counter(notice[b:b_end])
        place = {text[i]: i for i in range(a, a_end)}
        anchors = [(place[notice[j]], j) for j in range(b, b_end) if theirs[notice[j]] == ours[notice[j]] == 1]
        kept = [anchors[k] for k in longest_increasing([i for i, _ in anchors])]
        if not kept and not (after or before) and text[:1] == notice[:1] != []:
            kept = [(0, 0)]  # every word comes again, as in a text that repeats the notice
        if kept:
            out += kept
            edges = [(a - 1, b - 1), *kept, (a_end, b_end)]
            gaps += list(zip(edges, edges[1:]))
    return sorted(out)


def telling_words(notice: str) -> list[range]:
    """The places of the words in braces, a range for each pair."""
    found = []
    for part in re.finditer(r"\{(.*?)\}", notice):
        first = len(words_of(notice[:part.start()]))
        found.append(range(first, first + len(words_of(part[1]))))
    return found


class Notices:
    """Notices ready to be looked for in many texts."""

    def __init__(self, known: tuple[tuple[str, str], ...]):
        lowered = pc.utf8_lower(pa.array([text for _, text in known], pa.large_string()))
        self.names, self.words = [name for name, _ in known], [words_of(text) for text in lowered.to_pylist()]
        self.telling = [telling_words(text) for _, text in known]
        scan = scan_words(lowered, _IN_WORD, _CODES)
        self.hashes = [scan.hashes[a:b] for a, b in zip(scan.first, scan.first[1:])]

    def find(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
        """(row, licence, coverage, first word, end) of the notices in some texts, one row for each licence and place."""
        texts = pc.utf8_lower(texts)
        scan = scan_words(texts, _IN_WORD, _CODES)
        text_of = np.repeat(np.arange(len(texts)), np.diff(scan.first))
        split: dict[int, list[bytes]] = {}
        found = defaultdict(list)
        for name, notice, telling, hashes in zip(self.names, self.words, self.telling, self.hashes):
            size = len(notice)
            places = self._told if telling else self._blocks
            for start, end, known in places(scan, text_of, hashes, telling, coverage):
                at = int(text_of[start])
                if at not in split:
                    split[at] = words_of(texts[at].as_py())
                begin = start - int(scan.first[at])
                pairs = align(split[at][begin:begin + end - start], notice, known)
                if len(pairs) >= coverage * size and _together(pairs, telling):
                    found[at, name].append((len(pairs), len(pairs) / size, begin + pairs[0][0], begin + pairs[-1][0] + 1))
        for (at, name), places in sorted(found.items()):
            kept: list[tuple[int, int]] = []
            for _, covered, start, end in sorted(places, key=lambda place: (-place[0], -place[1], place[2])):
                if all(end <= other or start >= other_end for other, other_end in kept):
                    kept.append((start, end))
                    yield at, name, covered, start, end

    @staticmethod
    def _told(scan: Scan, text_of: np.ndarray, hashes: np.ndarray, telling: list[range],
              coverage: float) -> Iterator[tuple[int, int, tuple[tuple[int, int], ...]]]:
        """The surroundings of each place that has the notice's first telling words, and how these align."""
        size, words = len(hashes), telling[0]
        at = np.flatnonzero(scan.hashes[:max(0, len(scan.hashes) - len(words) + 1)] == hashes[words[0]])
        for i, j in enumerate(words):
            at = at[scan.hashes[at + i] == hashes[j]]
        for place in at[text_of[at] == text_of[at + len(words) - 1]].tolist():
            first, last = scan.first[text_of[place]:text_of[place] + 2].tolist()
            start, end = max(first, place - words[0] - size), min(last, place - words[0] + 2 * size)
            yield start, end, tuple((place - start + i, j) for i, j in enumerate(words))

    @staticmethod
    def _blocks(scan: Scan, text_of: np.ndarray, hashes: np.ndarray, telling: list[range],
                coverage: float) -> Iterator[tuple[int, int, tuple[tuple[int, int], ...]]]:
        """Blocks of twice the notice's length with enough of its words; half overlapping, they hold any place whole."""
        size = len(hashes)
        shared = np.concatenate([[0], np.cumsum(np.isin(scan.hashes, hashes))])
        rows = np.flatnonzero(np.diff(scan.first) > 0)
        number = -(-np.diff(scan.first)[rows] // size)
        row = np.repeat(rows, number)
        start = scan.first[row] + size * (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number))
        end = np.minimum(start + 2 * size, scan.first[row + 1])
        for i in np.flatnonzero(shared[end] - shared[start] >= coverage * size).tolist():
            yield int(start[i]), int(end[i]), ()


def _together(pairs: list[tuple[int, int]], telling: list[range]) -> bool:
    """Whether the alignment has all telling words, each range of them side by side."""
    place = {j: i for i, j in pairs}
    return all(place.get(j, -1) == place.get(words[0], -2) + j - words[0] for words in telling for j in words)


@lru_cache(maxsize=1)
def _notices(known: tuple[tuple[str, str], ...]) -> Notices:
    """The notices, prepared once in each Python worker."""
    return Notices(known)


def license_notices(docs: DataFrame, known: tuple[tuple[str, str], ...] | None = None,
                    coverage: float = COVERAGE) -> DataFrame:
    """Each licence notice in each document: doc_id, license, coverage, start_word, end_word.

    Words are letters and digits in lower case, counted from 0. ``known``
    holds (licence, notice) pairs, by default those that come with the
    library; braces in a notice mark words that may not differ. Null and
    empty texts hold none. Where notices of one licence cover the same words,
    the one with most words there is returned. Rows that repeat are reported
    each; other columns are ignored.
    """
    known = known or notices()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _notices(known)
        for batch in batches:
            for part, texts in slices(batch):
                found = list(index.find(texts, coverage))
                if found:
                    rows, names, covered, starts, ends = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(rows)), pa.array(names), pa.array(covered),
                         pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                        ["doc_id", "license", "coverage", "start_word", "end_word"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, license string, coverage double, start_word int, end_word int")
