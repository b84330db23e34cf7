"""Byte-level BPE encoding and decoding as a reduction over a tree.

A text is split by the tokenizer's pattern, and each match is encoded on its
own. A match is cut in two, both halves are encoded, and the results are
joined: the tokens around the cut are encoded again in a window that grows
until the tokens left outside provably stay. The proof rests on a property
of BPE with ranked merges: a sequence of tokens is the encoding of its bytes
exactly when each pair of neighbours, encoded alone, gives that pair again.
So a join is finished once the window's outer tokens fit their neighbours.

Joining is associative, so matches of any length take near-linear time, and
short halves, which most words share, come from a bounded cache. Decoding goes
up such a tree too, where joining is plain concatenation.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.wordscan import slices

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHE_ENTRIES = 250_000
_CACHED_BYTES = 24
_LEAF_TOKENS = 256  # so few tokens are decoded at once
_NEVER = 1 << 62  # the rank of a pair that no token joins


class ByteBPE:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self._halves: dict[bytes, tuple[int, ...]] = {}
        self._windows: dict[tuple[int, int], tuple[int, ...]] = {}
        self._matches: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        known, ids = self._matches, []
        for match in self.split.findall(text):
            tokens = known.get(match)
            if tokens is None:
                tokens = self.encode_match(match.encode())
                if len(match) <= _CACHED_BYTES:
                    if len(known) >= CACHE_ENTRIES:
                        known.clear()
                    known[match] = tokens
            ids += tokens
        return ids

    def encode_match(self, data: bytes) -> tuple[int, ...]:
        """The token ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        tokens = self._halves.get(data)
        if tokens is None:
            # Long matches are cut at powers of two, so runs of one character keep their phase.
            cut = len(data) // 2 if len(data) <= 32 else 1 << ((len(data) - 1).bit_length() - 1)
            tokens = self.join(self.encode_match(data[:cut]), self.encode_match(data[cut:]))
            if len(data) <= _CACHED_BYTES:
                if len(self._halves) >= CACHE_ENTRIES:
                    self._halves.clear()
                self._halves[data] = tokens
        return tokens

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring stretches from their encodings."""
        i = j = 1
        while True:
            if i == j == 1:
                window = self._pair(left[-1], right[0])
            else:
                window = self._merge(self.decode(left[-i:]) + self.decode(right[:j]))
            left_stays = i >= len(left) or self._fits(left[-i - 1], window[0])
            right_stays = j >= len(right) or self._fits(window[-1], right[j])
            if left_stays and right_stays:
                return left[:-i] + window + right[j:]
            i = i if left_stays else min(2 * i, len(left))
            j = j if right_stays else min(2 * j, len(right))

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes of a sequence of token ids: both halves are decoded and then concatenated."""
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _fits(self, a: int, b: int) -> bool:
        return self._pair(a, b) == (a, b)

    def _pair(self, a: int, b: int) -> tuple[int, ...]:
        window = self._windows.get((a, b))
        if window is None:
            window = self._merge(self.tokens[a] + self.tokens[b])
            if len(self._windows) >= CACHE_ENTRIES:
                self._windows.clear()
            self._windows[a, b] = window
        return window

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the bytes of a window: always the lowest rank, the leftmost of equals."""
        ranks, n = self.ranks, len(data)
        if n <= 32:  # for so few bytes a scan is faster than a heap
            parts = [data[i:i + 1] for i in range(n)]
            while len(parts) > 1:
                pairs = [ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                lowest = min(pairs)
                if lowest == _NEVER:
                    break
                i = pairs.index(lowest)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            return tuple(map(ranks.__getitem__, parts))
        after = list(range(1, n + 1))  # where the token that starts here ends
        before = list(range(-1, n - 1))  # where the token to the left starts
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if middle in (0, n) or after[middle] != end:  # one of the two was merged meanwhile
                continue
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
                if (rank := ranks.get(data[i:after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if (start := before[i]) >= 0 and (rank := ranks.get(data[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))
        return tuple(ranks[data[i:after[i]]] for i in range(n) if after[i])


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encode_texts(docs: DataFrame, ranks_path: str, with_decoded: bool = False) -> DataFrame:
    """The token ids of every document, and on request the bytes they decode to.

    Returns doc_id, token_ids (array of int) and, with ``with_decoded``,
    decoded (binary). A null text is an empty one and has no tokens. Rows
    that repeat are encoded each; other columns are left out. The ranks file
    is read where the job is started and sent to the executors (a vocabulary
    is about a megabyte).
    """
    with open(ranks_path, "rb") as file:
        content = file.read()
    fields = [pa.field("token_ids", pa.list_(pa.int32()))]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>"
    if with_decoded:
        fields.append(pa.field("decoded", pa.binary()))
        schema += ", decoded binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBPE(read_ranks(content))  # one a task, so its caches end with it
        for batch in batches:
            for part, texts in slices(batch):
                ids = [tokenizer.encode(text or "") for text in texts.to_pylist()]
                columns = [part.column("doc_id"), pa.array(ids, fields[0].type)]
                if with_decoded:
                    columns.append(pa.array(map(tokenizer.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f.name for f in fields)])

    return docs.select("doc_id", F.col("text")).mapInArrow(encode, schema)
