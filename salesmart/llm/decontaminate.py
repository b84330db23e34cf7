"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a seed of five words are compared:
the longest stretch of words that both hold is marked, then the longest of
what is left, down to a few words. The marked share of the item is its
coverage. Marked stretches may lie in any order, so a passage whose sentences
were moved around is found too.

Stretches are found by Karp-Rabin hashes of running windows, and each is
checked word by word before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.wordscan import BYTE_CODES, powers, scan_words, slices, window_hashes

SEED_WORDS = 5
TILE_WORDS = 3
COVERAGE = 0.8
LEAST_WORDS = 8  # ordinary texts hold shorter items, such as "Yes.", by chance
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22

#: ASCII letters in lower case and digits; any other ASCII character parts words.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_IN_WORD = np.frombuffer(_LETTERS, np.uint8) != 32
_CODES = BYTE_CODES[np.frombuffer(_LETTERS, np.uint8)]


#: What parts words beyond ASCII, and the scripts that are written without spaces.
_BREAKS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


def spaced(texts: pa.Array) -> pa.Array:
    """Texts in lower case with spaces for Unicode white space and punctuation, and around each
    character of scripts written without spaces, which so becomes a word."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _BREAKS, " ")
    return pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")


def words_of(text: str) -> list[bytes]:
    """The words of a text: letters and digits, A to Z in lower case."""
    return text.encode().translate(_LETTERS).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` words."""
    if len(hashes) < length:
        return hashes[:0]
    power, inverse = powers(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power)])
    return (sums[length:] - sums[:-length]) * inverse[:len(hashes) - length + 1]


def tiles(text: list[bytes], item: list[bytes], tile_words: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of an item by a text: (start in text, start in item, words), longest first."""
    a, b = _hashes(text), _hashes(item)
    # Only words of the text within a stretch that the item holds too can be marked.
    shared = np.flatnonzero(np.isin(_windows(a, tile_words), _windows(b, tile_words)))
    near = np.zeros(len(a) + 1, bool)
    for i in range(tile_words):
        near[shared + i] = True
    at = np.flatnonzero(near | np.concatenate([[False], near[:-1]]))  # each stretch with one word after it
    a = np.append(a, np.uint64(0))[at]
    a[~near[at]] = np.arange(1, 1 + (~near[at]).sum())
    used = 1 << 32  # marked words get values that occur nowhere else

    found, most = [], min(len(a), len(b))
    while most >= tile_words:
        low, high = tile_words - 1, most  # a shared stretch of n words holds one of n - 1
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(_windows(a, middle), _windows(b, middle)).any():
                low = middle
            else:
                high = middle - 1
        if low < tile_words:
            break
        most, marked = low, False
        places = defaultdict(list)
        for j, value in enumerate(_windows(b, most).tolist()):
            places[value].append(j)
        run = _windows(a, most)
        for i in np.flatnonzero(np.isin(run, np.fromiter(places, np.uint64, len(places)))).tolist():
            for j in places[int(run[i])]:
                # The words now, not their hashes before: an earlier mark may have taken some.
                if np.array_equal(a[i:i + most], b[j:j + most]) and text[at[i]:at[i] + most] == item[j:j + most]:
                    found.append((int(at[i]), j, most))
                    a[i:i + most] = np.arange(used, used + most)
                    b[j:j + most] = np.arange(used + most, used + 2 * most)
                    used, marked = used + 2 * most, True
                    break
        if not marked:
            most -= 1
    return found


class Items:
    """Benchmark items with an index of their seeds."""

    def __init__(self, items: tuple[tuple[int, str], ...], seed_words: int):
        lowered = spaced(pa.array([text for _, text in items], pa.large_string()))
        self.items = [(item_id, words_of(text)) for (item_id, _), text in zip(items, lowered.to_pylist())]
        # Items shorter than a seed are seeds as a whole.
        self.holders = {min(seed_words, len(words)): defaultdict(set) for _, words in self.items if words}
        scan = scan_words(lowered, _IN_WORD, _CODES)
        for number, (first, end) in enumerate(zip(scan.first, scan.first[1:])):
            length = min(seed_words, int(end - first))
            for seed in window_hashes(scan.hashes[first:end], length).tolist() if length else ():
                self.holders[length][seed].add(number)
        self.seeds = {k: np.sort(np.fromiter(v, np.uint64, len(v))) for k, v in self.holders.items()}
        self.filters = {k: np.zeros(1 << _FILTER_BITS, bool) for k in self.seeds}
        for k, seeds in self.seeds.items():
            self.filters[k][seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def sharing(self, texts: pa.Array) -> dict[int, set[int]]:
        """For each text, as ``spaced`` gives it, that shares a seed with items: the numbers of those items."""
        scan, out = scan_words(texts, _IN_WORD, _CODES), defaultdict(set)
        for length, seeds in self.seeds.items():
            found = window_hashes(scan.hashes, length)
            at = np.flatnonzero(self.filters[length][found >> np.uint64(64 - _FILTER_BITS)])
            at = at[np.isin(found[at], seeds)]
            text = np.searchsorted(scan.first, at, side="right") - 1
            whole = at + length <= scan.first[text + 1]  # not on into the next text
            for row, seed in set(zip(text[whole].tolist(), found[at[whole]].tolist())):
                out[row] |= self.holders[length][seed]
        return out

    def leaks(self, texts: pa.Array, coverage: float, tile_words: int,
              least_words: int = 1) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, covered share, tiles) of each item of ``least_words`` or more that a text covers far enough."""
        texts = spaced(texts)
        for row, numbers in sorted(self.sharing(texts).items()):
            words = words_of(texts[row].as_py())
            for number in sorted(numbers):
                item_id, item = self.items[number]
                if len(item) < least_words:
                    continue
                found = tiles(words, item, min(tile_words, len(item)))
                covered = sum(n for *_, n in found) / len(item)
                if covered >= coverage:
                    yield row, item_id, covered, len(found)


@lru_cache(maxsize=1)
def _items(items: tuple[tuple[int, str], ...], seed_words: int) -> Items:
    """The index of a block, built once in each Python worker."""
    return Items(items, seed_words)


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark in blocks of about ``block_bytes``, one in memory at a time; null texts are left out."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield tuple(sorted({(row["item_id"], row["text"]) for row in rows}, key=str))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed_words: int = SEED_WORDS,
                    tile_words: int = TILE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document that covers a benchmark item: doc_id, item_id, coverage, tiles.

    The benchmark goes to the executors in blocks of bounded size, and each
    block meets every document, so no text is shuffled. An item of fewer
    words than a seed must occur whole. Null and empty texts hold nothing and
    null or empty items are never found. Rows that repeat are reported each;
    columns besides ids and texts are ignored.
    """
    ids = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, coverage double, tiles int"
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, block_bytes):

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = _items(items, seed_words)
            for batch in batches:
                for part, texts in slices(batch):
                    leaks = list(index.leaks(texts, coverage, tile_words))
                    if leaks:
                        rows, items, covered, number = zip(*leaks)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(rows)), pa.array(items), pa.array(covered),
                             pa.array(number, pa.int32())], ["doc_id", "item_id", "coverage", "tiles"])

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed_words: int = SEED_WORDS,
                  tile_words: int = TILE_WORDS, block_bytes: int = BLOCK_BYTES,
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents, with all their columns, that cover no benchmark item of ``least_words`` or more.

    ``benchmark_leaks`` reports shorter items too.
    """
    for items in item_blocks(benchmark, block_bytes):

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = _items(items, seed_words)
            for batch in batches:
                for part, texts in slices(batch):
                    clean = np.ones(len(texts), bool)
                    clean[[row for row, *_ in index.leaks(texts, coverage, tile_words, least_words)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
