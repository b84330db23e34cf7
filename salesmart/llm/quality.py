"""Quality rules whose thresholds adapt to each language and source.

Fixed cut-offs suit one kind of text and fail others. Here each document gets
a few ratios, a mergeable quantile sketch (KLL) gathers each ratio for every
language and source, and a document fails where it stands apart from its own
group. The group's range starts at its middle half and follows the tail
quantiles outwards for as long as they go on without a gap. So a source in
which some documents naturally repeat themselves keeps them, while junk that
makes up several percent of a source doesn't widen the range. Groups of few
documents take the sketch of their language, merged from those of its sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.wordscan import scan_words, slices, window_hashes

WINDOW_WORDS = 8
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = np.arange(256) & 0xC0 == 0x80  # bytes that go on with a character

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What is compared within a group, and the least distance that counts as a gap, so that groups of
#: nearly equal texts don't lose those that differ by a stray symbol or a phrase said twice.
RATIOS = {"word_length": 0.5, "symbols": 0.05, "repeats": 0.05, "dup_lines": 0.05}
#: The sketches' size: exact up to so many rows a group, beyond them within about 0.2 % of the ranks.
#: Sketches thin out at random, so a coarse one would turn verdicts from run to run.
SKETCH_SIZE = 2000
TAIL = (0.75, 0.8, 0.85, 0.9, 0.925, 0.95, 0.97, 0.98, 0.99)  # the lower tail mirrors it


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text: words, characters in them, symbols, repeated lines and repeated words."""
    scan = scan_words(texts, ~_SPACES)
    data, first, rows = scan.data, scan.first, len(texts)
    sums = lambda marked: np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[scan.offsets])
    text = np.repeat(np.arange(rows), np.diff(first))

    # A window counts as repeated in its own text only, so the text is part of what is compared.
    windows = window_hashes(scan.hashes, WINDOW_WORDS)
    starts = np.flatnonzero(np.arange(len(windows)) + WINDOW_WORDS <= first[text[:len(windows)] + 1])
    repeated = starts[_seen_twice(windows[starts], text[starts])]
    covered = np.zeros(len(text) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.subtract.at(covered, repeated + WINDOW_WORDS, 1)

    # Lines: what line feeds part, if there is a word in it; equal hashes over all bytes, white space too.
    lines = scan_words(texts, np.arange(256) != 10)
    worded = np.searchsorted(scan.starts, lines.starts) < np.searchsorted(scan.starts, lines.ends)
    line_text = np.repeat(np.arange(rows), np.diff(lines.first))[worded]
    _, again = np.unique(np.stack([line_text.astype(np.uint64), lines.hashes[worded]]), axis=1, return_index=True)
    is_again = np.ones(len(line_text), bool)
    is_again[again] = False

    return {
        "n_words": np.diff(first),
        "word_chars": sums(~_SPACES[data] & ~_CONTINUES[data]),
        "n_symbols": sums(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text[is_again], minlength=rows),
        "n_repeat_words": np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=rows),
    }


def _seen_twice(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where a value occurs more than once in its text."""
    mixed = values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(mixed)
    same = np.concatenate([[False], mixed[order][1:] == mixed[order][:-1]])
    twice = np.zeros(len(values), bool)
    twice[order] = same | np.append(same[1:], False)
    return twice


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                counts = text_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in ("doc_id", "lang", "source")),
                     *(pa.array(counts[name], pa.int64()) for name in COUNTS)], ["doc_id", "lang", "source", *COUNTS])

    keys = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", "lang", "source"))
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        run, f"{keys}, " + ", ".join(f"{name} bigint" for name in COUNTS))


def ratios() -> dict[str, Column]:
    """The compared ratios, from the counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "repeats": F.col("n_repeat_words") / words,
        "dup_lines": F.col("n_dup_lines") * 8 / words,
    }


def thresholds(rows: DataFrame, least_rows: int, spread: float) -> DataFrame:
    """lang, source and, for each ratio, the range in which a document of that group passes."""
    sketches = stored(rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.kll_sketch_agg_double(value, SKETCH_SIZE).alias(name) for name, value in ratios().items())), "sketches")
    merged = sketches.groupBy("lang").agg(
        *(F.kll_merge_agg_double(name, SKETCH_SIZE).alias(f"all_{name}") for name in RATIOS))
    merged = merged.withColumnRenamed("lang", "of_lang")
    groups = sketches.join(merged, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = []
    for name, least in RATIOS.items():
        sketch = F.when(F.col("rows") < least_rows, F.col(f"all_{name}")).otherwise(F.col(name))
        below, above = (F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, ranks)))
                        for ranks in ([1 - q for q in TAIL], TAIL))
        gap = F.greatest(spread * (above[0] - below[0]), F.lit(least))
        low, high = (F.aggregate(tail, tail[0], lambda end, x: F.when(F.abs(x - end) <= gap, x).otherwise(end))
                     for tail in (below, above))
        limits.append(F.struct((low - gap).alias("low"), (high + gap).alias("high")).alias(name))
    return stored(groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits), "limits")


def judge(docs: DataFrame, least_words: int = 20, most_repeats: int = 30, least_rows: int = 100,
          spread: float = 4.0) -> DataFrame:
    """Counts and verdict of every row: doc_id, the counts, base_failed, kept.

    A document of fewer than ``least_words`` words, or with over
    ``most_repeats`` percent of its words in repeated windows, fails at once
    and takes no part in the sketches. Of the others, one is kept if no ratio
    is a gap away from its group's range. A gap is ``spread`` times the width
    of the group's middle half, or the least distance in ``RATIOS``.

    A null or empty text has no words and fails. Null languages and sources
    are groups of their own. Rows that repeat are judged each; other columns
    are ignored.
    """
    counted = stored(count_texts(docs).withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))), "counts")
    limits = thresholds(counted.where(~F.col("base_failed")), least_rows, spread)
    passes = F.lit(True)
    for name, value in ratios().items():
        passes = passes & value.between(F.col(f"{name}.low"), F.col(f"{name}.high"))
    return counted.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(
        F.col("of_source")), "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(passes, F.lit(True))).alias("kept"))
