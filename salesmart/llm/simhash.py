"""SimHash near-duplicates found through the anchors of a covering code.

Two fingerprints that differ in few bits agree almost wholly on some part of
their 64 bits. So the bits are cut into blocks, and every choice of ``take``
blocks is a view in which such a pair differs in at most a known, smaller
number of bits. Each view has a covering code: words (anchors) chosen so that
every possible value lies within a known radius of one. A fingerprint goes to
each anchor within that radius plus the view's threshold, where it must meet
every partner. Only fingerprints at one anchor are compared.

The code is a 15-bit Hamming code (radius 1) on the first bits of the view;
its remaining bits are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.wordscan import slices
from salesmart.operators.sizing import broadcast_if_small

BITS = 64
HAMMING_BITS = 15
RADIUS = 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text, as a signed 64-bit number; 0 without words.

    Words are what ASCII white space separates, with A to Z in lower case; a
    text of fewer words than a shingle counts as one shingle. A bit is set
    when over half of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, runs)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                values = [fingerprint(text.as_py(), shingle_words) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, fingerprint bigint")


def views(max_bits: int, blocks: int, take: int) -> tuple[list[list[int]], int]:
    """The bit positions of each view, and how many bits a linked pair can differ by in its best view."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    ranges = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    chosen = [[bit for block in some for bit in block] for some in combinations(ranges, take)]
    each, extra = divmod(max_bits, blocks)
    return chosen, each * take + max(0, take - (blocks - extra))


def anchors(values: np.ndarray, positions: list[int], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (row, anchor) where the anchor lies within ``reach`` bits of the row's view."""
    view = np.zeros(len(values), np.uint64)
    for i, bit in enumerate(positions):
        view |= (values >> np.uint64(bit) & np.uint64(1)) << np.uint64(i)
    # The syndrome of the first 15 bits: 0 for a code word, else the bit that leads to one.
    syndrome = np.zeros(len(values), np.uint64)
    for i in range(HAMMING_BITS):
        syndrome ^= (view >> np.uint64(i) & np.uint64(1)) * np.uint64(i + 1)
    rows, found = [], []
    for flips in range(reach + 1):
        for bits in combinations(range(len(positions)), flips):
            left = 0
            for bit in bits:
                left ^= bit + 1 if bit < HAMMING_BITS else 0
            at = np.flatnonzero(syndrome == np.uint64(left))
            rows.append(at)
            found.append(view[at] ^ np.uint64(sum(1 << bit for bit in bits)))
    return np.concatenate(rows), np.concatenate(found)


def at_anchors(distinct: DataFrame, max_bits: int, blocks: int, take: int) -> DataFrame:
    """Each fingerprint once for every anchor that it goes to: anchor, fingerprint."""
    chosen, threshold = views(max_bits, blocks, take)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for number, positions in enumerate(chosen):
                rows, found = anchors(values, positions, RADIUS + threshold)
                # The view's number fills the bits above the longest view.
                key = found | np.uint64(number << max(map(len, chosen)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(values[rows].view(np.int64))], ["anchor", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(run, "anchor bigint, fingerprint bigint")


def links_at_anchor(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one anchor which a chain of links connects.

    Each fingerprint is compared with those that nothing has reached yet, so
    a dense group costs few comparisons, and at most one link a fingerprint
    comes out.
    """
    waiting, left, right = values, [], []
    while len(waiting):
        frontier, waiting = [waiting[:1]], waiting[1:]
        while frontier and len(waiting):
            for value in frontier.pop():
                near = np.bitwise_count(waiting ^ value) <= max_bits
                if near.any():
                    reached = waiting[near]
                    left.append(np.full(len(reached), value))
                    right.append(reached)
                    frontier.append(reached)
                    waiting = waiting[~near]
                    if not len(waiting):
                        break
    none = values[:0]
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys: small runs all at once, large ones one by one."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [], []
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        a, b = links_at_anchor(values[start:start + size], max_bits)
        left.append(a)
        right.append(b)
    end = np.repeat(np.where(sizes > 64, 0, starts + sizes), sizes)
    at = np.arange(len(keys))
    for shift in range(1, 64):
        at = at[at + shift < end[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(values[at] ^ values[at + shift]) <= max_bits]
        left.append(values[near])
        right.append(values[near + shift])
    none = values[:0]
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links(distinct: DataFrame, max_bits: int, blocks: int = 3, take: int = 1,
          anchor_rows: int = 200_000) -> DataFrame:
    """Pairs of fingerprints (a < b) within ``max_bits`` bits, enough to connect every group.

    With three blocks and four bits, a linked pair may still differ by a bit
    in its best view, and the anchors bring it together. For billions of
    different fingerprints take finer views, such as 7 blocks with 3 taken:
    more anchors with fewer rows each, at which a linked pair agrees wholly in
    some view. The links are complete either way. An anchor with more than
    ``anchor_rows`` rows is dealt out in parts, each pair of parts to a task
    of its own.
    """
    members = at_anchors(distinct, max_bits, blocks, take)
    # At most one row for each anchor_rows rows: small by construction.
    crowded = (members.groupBy("anchor").count().where(F.col("count") > anchor_rows)
               .select("anchor", F.ceil(F.col("count") / anchor_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        members.join(F.broadcast(crowded), "anchor", "left")
        .withColumn("pairs", F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
            F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))))
        .select("anchor", F.explode("pairs").alias("part"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))

        def linked(anchor, part, values):
            run = np.cumsum(np.concatenate([[0], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]))
            a, b = (x.view(np.int64) for x in _links(run, values, max_bits))
            ends = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])

        for batch in batches:
            now = (batch.column("anchor").to_numpy(), batch.column("part").to_numpy().astype(np.int64),
                   batch.column("fingerprint").to_numpy().view(np.uint64))
            anchor, part, values = (np.concatenate(x) for x in zip(rest, now))
            if not len(anchor):
                continue
            last = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last run may go on in the next batch
            if cut:
                yield linked(anchor[:cut], part[:cut], values[:cut])
            rest = (anchor[cut:], part[cut:], values[cut:])
        if len(rest[0]):
            yield linked(*rest)

    return (
        dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
        .mapInArrow(compare, "a bigint, b bigint").distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """The smallest member that each linked node can reach: node, component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows. That turns
    each component into a star in a number of rounds that grows with the
    logarithm of its size, and never gathers a component in one task.
    """
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "links")
        large = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        large = stored(large, "links")  # each edge from a smaller to a larger node
        least = stored(large.groupBy("b").agg(F.min("a").alias("least")), "links")
        small = large.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        edges = stored(small.where("a < b").distinct(), "links")
        after = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = after


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 3,
                    take: int = 1, anchor_rows: int = 200_000) -> DataFrame:
    """Group the documents whose fingerprints a chain of links of ``max_bits`` bits connects.

    Returns doc_id, fingerprint (bigint) and component_id, the smallest doc_id
    of the group, for every row. Null and empty texts, and texts of white
    space alone, have fingerprint 0 and so form one group. Rows that repeat
    are returned as often as they come. A null doc_id never names a group
    unless no other is in it. Columns besides doc_id and text are ignored.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    member = components(links(distinct, max_bits, blocks, take, anchor_rows))
    grouped = distinct.join(member, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    grouped = stored(grouped, "fingerprints")
    names = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "fingerprints")
    classes = stored(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprints")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: that with the smallest doc_id.

    Takes the options of ``near_duplicates``. A row is judged by its id and
    its text together, so an id on several texts removes none that is unlike
    the others. Exact repeats of a kept row stay too. A row without an id
    stays only where its group has no other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), **options)
    others = groups.where("doc_id <> component_id").select(
        F.col("doc_id.doc_id").alias("__doc_id"), F.col("doc_id.text_hash").alias("__text_hash")).distinct()
    # Where the removed rows' keys are few enough to broadcast, no text is shuffled.
    return docs.join(broadcast_if_small(stored(others, "duplicates")), F.col("doc_id").eqNullSafe(F.col("__doc_id"))
                     & (F.xxhash64("text") == F.col("__text_hash")), "left_anti")
