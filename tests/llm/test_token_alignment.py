"""Aligned tokens against a plain version that walks over the bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import token_alignment
from salesmart.llm.token_alignment import align_tokens, tokenizers

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts):
    a_file, b_file = files()
    known = tokenizers(open(a_file, "rb").read(), open(b_file, "rb").read())
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    rows, held = [], defaultdict(set)
    for doc, text in enumerate(texts):
        sides = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        spelt = [[table[i].as_py() for i in ids] for table, ids in zip((known.a_bytes, known.b_bytes), sides)]
        if not text or any(b"".join(words) != (" " + text).encode() for words in spelt):
            rows.append(None)
            continue
        owner = [[i for i, word in enumerate(words) for _ in word] for words in spelt]  # the token of each byte
        links = sorted({*zip(*owner)})
        groups, start = [], (0, 0)
        for at, (i, j) in enumerate(zip(*owner)):
            if at + 1 == len(owner[0]) or (owner[0][at + 1] > i and owner[1][at + 1] > j):
                groups.append("|".join(",".join(map(str, ids[s:e + 1])) for ids, s, e in zip(sides, start, (i, j))))
                start = i + 1, j + 1
        pairs = [(sides[0][i], sides[1][j]) for i, j in links]
        for pair in pairs:
            held[pair].add(doc)
        rows.append((len(sides[0]), len(sides[1]), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (token, _), docs in held.items():
        best[token] = max(best[token], len(docs))
    return [(0, 0, 0, 0, 0, 0, "") if row is None else (
        *row[:3], len(row[3]), sum(len(held[pair]) == best[pair[0]] for pair in row[3]), sum(len(held[pair]) for pair in row[3]), row[4])
        for row in rows]


def test_alignment_equals_a_plain_version(make_docs):
    draw = random.Random(5)
    words = ["the", "running", "Übergröße", "naïve", "<|endoftext|>", "<s>", "x" * 40, "12345", "...", "日本語", "👍🏽", "é", "don't"]
    texts = [draw.choice([" ", "  ", "\n", ""]).join(draw.choices(words, k=draw.randrange(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "\x00", "▁", " two  spaces ", "tab\tand\r\nline", "a" * 5000, texts[0]]
    got = {row["doc_id"]: tuple(row[name] for name in COUNTS) for row in align_tokens(make_docs(texts), *files()).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)


def test_odd_rows(odd_docs, no_docs):
    ids = Counter(row["doc_id"] for row in odd_docs.select("doc_id").collect())
    assert Counter(row["doc_id"] for row in align_tokens(odd_docs, *files()).collect()) == ids
    assert align_tokens(no_docs, *files()).count() == 0


def test_blocks_are_scored_a_few_to_a_task(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "TASK_BLOCKS", 1)
    docs = spark.range(0, 48, 1, 24).select(F.col("id").alias("doc_id"), F.lit("a short text").alias("text"))
    tasks = align_tokens(docs, *files()).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in tasks) == 48 and len(tasks) > 8
