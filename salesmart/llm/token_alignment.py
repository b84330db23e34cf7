"""How two tokenizers cut the same texts, and which of their tokens go together.

Where tokens of both end at the same byte, the text falls into groups. Two
tokens are linked when they share a byte. How many documents hold a link tells
how well one token stands for the other.

Most groups are one token each, with the same bytes. A fixed table gives the
partner of such a token, so these links are counted in one number for each
token of the vocabulary. All other links are counted as pairs, first within
blocks of documents, and only a block's different pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.wordscan import slices
from salesmart.operators.sizing import tasks_for

BLOCK_BYTES = 1_000_000  # of text; a block's arrays take up to a hundred times as much
TASK_BLOCKS = 16  # a task that scores blocks holds all of its own at once
#: Readers hold a row group at a time, so it ends after a few blocks.
SMALL_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}
#: How byte-level vocabularies part texts before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK = """block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
 groups_sha256 array<string>, same array<int>, same_times array<int>, same_sizes array<int>,
 places array<int>, place_times array<int>, place_sizes array<int>,
 tokens array<int>, token_docs array<int>, pairs array<long>, pair_docs array<int>"""
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers(NamedTuple):
    """Both tokenizers, and tables over their ids."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    partner: np.ndarray  # for each id of A the id of B with the same bytes, or -1
    listed: pa.Array  # "1," and then "1|" for the ids of A, "1," and then "1;" for those of B


@lru_cache(2)
def tokenizers(a_json: bytes, b_model: bytes) -> Tokenizers:
    """A byte-level BPE vocabulary (a tokenizer's JSON) and a SentencePiece model, ready to use.

    Special tokens are left out of A, so their names in a text are ordinary text.
    """
    described = json.loads(a_json)
    special = {token["content"] for token in described["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; others come from 256 on
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(map(byte.__getitem__, word)): i for word, i in described["model"]["vocab"].items() if word not in special}
    a_bytes = [b""] * (max(ranks.values()) + 1)
    for word, i in ranks.items():
        a_bytes[i] = word
    b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]
    of_b = {word: i for i, word in reversed([*enumerate(b_bytes)])}
    listed = [f"{i}{mark}" for count, marks in ((len(a_bytes), ",|"), (len(b_bytes), ",;")) for mark in marks for i in range(count)]
    return Tokenizers(tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), b,
                      pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary()),
                      np.array([of_b.get(word, -1) for word in a_bytes]), pa.array(listed, pa.large_string()))


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Token counts, groups and links of every row of ``docs`` (doc_id, text).

    ``a_file`` is a byte-level BPE tokenizer in JSON, which reads a space
    before the text; ``b_file`` a SentencePiece model, which adds that space
    itself. Returns doc_id; the numbers of tokens n_a and n_b, of n_groups and
    n_links; n_best, the links that no other link of their A token beats in
    documents; count_sum, the documents summed over the links; and the digest
    of the groups, written as ``a1,a2|b1;a3|b2``. A text that is null, empty
    or changed by a tokenizer has zeros and an empty digest. Repeated rows are
    returned each, and count each.
    """
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        files = a.read(), b.read()
    known = tokenizers(*files)
    size_a, size_b = len(known.a_bytes), len(known.b_bytes)
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _blocks(batches, tokenizers(*files)), _BLOCK), "token-blocks", **SMALL_GROUPS)
    times = lambda ids, docs_: blocks.select(F.explode(F.arrays_zip(F.col(ids).alias("id"), F.col(docs_).alias("docs"))).alias("x")).groupBy(
        F.col("x.id").alias("id")).agg(F.sum("x.docs").alias("docs"))
    pairs = stored(times("pairs", "pair_docs"), "token-pairs")
    # One number for each token of A: bounded by its vocabulary.
    same, best = np.zeros(size_a, np.int64), np.zeros(size_a, np.int64)
    for row in times("tokens", "token_docs").collect():
        same[row["id"]] = row["docs"]
    for row in pairs.groupBy(F.floor(F.col("id") / size_b).alias("token")).agg(F.max("docs").alias("docs")).collect():
        best[row["token"]] = row["docs"]
    best = np.maximum(best, same)
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "id"))
    tasks = tasks_for(blocks.count(), TASK_BLOCKS, docs.sparkSession)
    answers = asked.join(pairs, "id").repartition(tasks, "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "docs"))).alias("found"))
    return blocks.drop("tokens", "token_docs", "pair_docs").repartition(tasks, "block").join(
        answers.select("block", F.col("found.docs").alias("docs")), "block", "left").mapInArrow(
        lambda batches: _scores(batches, same, best, size_b), _RESULT)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and where each one ends."""
    _, offsets, data = texts.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[1:len(texts) + 1]


def _token_ids(texts: list[str], known: Tokenizers) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The ids of both tokenizers; none for a text that the tokens of either do not spell."""
    found = [], []
    for text, b in zip(texts, known.b.encode(texts, num_threads=1)):
        ids = known.a.encode_to_numpy(" " + text).astype(np.int64), np.array(b, np.int64)
        spelt = (" " + text).encode()
        ends = [_joined(table.take(pa.array(i))) for table, i in zip((known.a_bytes, known.b_bytes), ids)]
        same = text and all(data[:at[-1] if len(at) else 0].tobytes() == spelt for data, at in ends)
        for kept, i in zip(found, ids):
            kept.append(i if same else i[:0])
    return found


def _blocks(batches: Iterator[pa.RecordBatch], known: Tokenizers) -> Iterator[pa.RecordBatch]:
    """A row for each block of documents, with the links of each and how many documents hold them."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        for piece, texts in slices(batch, most=BLOCK_BYTES):
            found = align(*_token_ids(texts.to_pylist(), known), known)
            row = {"block": block, "doc_ids": piece.column("doc_id").to_pylist(), **found}
            yield pa.RecordBatch.from_pylist([row], _schema(row))
            block += 1


def _schema(row: dict) -> pa.Schema:
    kinds = {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()),
             "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _BLOCK.split(","))])


def align(a_ids: list[np.ndarray], b_ids: list[np.ndarray], known: Tokenizers) -> dict[str, np.ndarray]:
    """Groups and links of several texts at once, as the columns of a block."""
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
    a, b = np.concatenate([*a_ids, np.zeros(0, np.int64)]), np.concatenate([*b_ids, np.zeros(0, np.int64)])
    lengths = [np.diff(_joined(table)[1], prepend=0) for table in (known.a_bytes, known.b_bytes)]
    a_ends, b_ends = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    doc_ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
    of_doc = lambda places: np.searchsorted(doc_ends, places)
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    # Between two neighbouring token ends lies one token of each side: a link.
    links = np.union1d(a_ends, b_ends)
    left, right, doc = a[np.searchsorted(a_ends, links)], b[np.searchsorted(b_ends, links)], of_doc(links)
    same = known.partner[left] == right
    size_b, docs = len(known.b_bytes), len(n_a)
    tokens, token_times = np.unique(doc[same] * len(known.a_bytes) + left[same], return_counts=True)
    token_doc, token = np.divmod(tokens, len(known.a_bytes))
    span = len(known.a_bytes) * size_b
    held, held_times = np.unique(doc[~same] * span + left[~same] * size_b + right[~same], return_counts=True)
    held_doc, held_pair = np.divmod(held, span)
    pairs, places, pair_docs = np.unique(held_pair, return_inverse=True, return_counts=True)
    token_docs = np.bincount(token, minlength=len(known.a_bytes))
    seen = np.flatnonzero(token_docs)
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(of_doc(common), minlength=docs), "n_links": np.bincount(doc, minlength=docs),
            "groups_sha256": _group_digests(a, b, a_ends, b_ends, common, n_a + n_b, known),
            "same": token, "same_times": token_times, "same_sizes": np.bincount(token_doc, minlength=docs),
            "places": places, "place_times": held_times, "place_sizes": np.bincount(held_doc, minlength=docs),
            "tokens": seen, "token_docs": token_docs[seen], "pairs": pairs, "pair_docs": pair_docs}


def _group_digests(a, b, a_ends, b_ends, common, sizes, known: Tokenizers) -> list[str]:
    """For each text the digest of its groups; '' for one without tokens."""
    size_a, size_b = len(known.a_bytes), len(known.b_bytes)
    groups = [np.searchsorted(common, ends) for ends in (a_ends, b_ends)]
    last = [common[group] == ends for group, ends in zip(groups, (a_ends, b_ends))]
    written = np.concatenate([a + size_a * last[0], 2 * size_a + b + size_b * last[1]])
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    data, ends = _joined(known.listed.take(pa.array(written[order])))
    ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
    return [hashlib.sha256(data[start:end - 1]).hexdigest() if end > start else "" for start, end in zip(ends, ends[1:])]


def _scores(batches: Iterator[pa.RecordBatch], same: np.ndarray, best: np.ndarray, size_b: int) -> Iterator[pa.RecordBatch]:
    """A row for each document of the blocks, whose pairs come with their numbers of documents."""
    for batch in batches:
        for i in range(batch.num_rows):
            of = lambda name: batch.column(name).slice(i, 1).flatten()
            ints = lambda name: of(name).to_numpy(zero_copy_only=False).astype(np.int64)
            token, place, pairs, docs = ints("same"), ints("places"), ints("pairs"), ints("docs")
            sums = lambda values, sizes: np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(ints(sizes))], prepend=0)
            top = docs == best[pairs // size_b]
            count_sum = sums(ints("same_times") * same[token], "same_sizes") + sums(ints("place_times") * docs[place], "place_sizes")
            n_best = sums(ints("same_times") * (same[token] == best[token]), "same_sizes") + sums(
                ints("place_times") * top[place], "place_sizes")
            yield pa.RecordBatch.from_pydict({"doc_id": of("doc_ids"), **{name: of(name) for name in _COUNTS}, "n_best": n_best,
                                              "count_sum": count_sum, "groups_sha256": of("groups_sha256")})
