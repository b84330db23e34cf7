"""Word hashes of many texts at once, straight from Arrow's UTF-8 buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 400_000

_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and of its inverse; grown when needed
#: A random odd number for each byte value.
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash's base, and of its inverse, modulo 2**64."""
    if n > len(_powers[0]):
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return [table[:n] for table in _powers]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """A batch in pieces of up to ``most`` bytes or one row, each with its texts (null: empty)."""
    texts = pc.fill_null(batch.column(column), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(start, end - start), texts.slice(start, end - start)
        start = end


@dataclass
class Scan:
    """The words of several texts, in order."""

    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text starts in them, and the end
    hashes: np.ndarray  # one for each word
    starts: np.ndarray  # where each word starts
    ends: np.ndarray
    first: np.ndarray  # the number of each text's first word, and the number of words


def scan_words(texts: pa.Array, in_word: np.ndarray, codes: np.ndarray = BYTE_CODES) -> Scan:
    """Hash the runs of bytes that ``in_word`` marks; bytes of equal ``codes`` count as equal."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:-1] = in_word[data]
    begins, stops = inside.copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-1]
    stops &= ~inside[1:]
    begins[offsets] = inside[offsets]  # a word never runs on into the next text
    edges = offsets[(offsets > 0)] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * power[:-1], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(29)
    return Scan(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out += hashes[i:i + n] * BYTE_CODES[i % 256]
        if length > 1:
            out ^= out >> np.uint64(31)
    return out
