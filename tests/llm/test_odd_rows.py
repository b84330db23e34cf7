"""Every operator on nulls, empty and long texts, repeated rows, clashing column names and empty tables."""

from __future__ import annotations

import hashlib
import os
import time
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import bpe, decontaminate, licenses, quality, secrets, sharding, simhash, toxicity, warc
from salesmart.llm.queries import RANKS_FILE
from salesmart.session import new_run_folder

MODEL = (np.zeros((2, 2, 1 << toxicity.TABLE_BITS), np.float32), toxicity.Network())


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def shards(docs):
    written = sharding.shuffle_into_shards(docs, new_run_folder(docs.sparkSession, "shards"), shards=3)
    return written.select("document.doc_id", "shard", "slot")


PER_ROW = {
    "secrets": secrets.find_secrets,
    "shards": shards,
    "quality": quality.judge,
    "toxicity": lambda docs: toxicity.score_documents(docs, MODEL),
    "near duplicates": simhash.near_duplicates,
    "tokens": lambda docs: bpe.encode_texts(docs, ranks(), with_decoded=True),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_gets_one_result(name, odd_docs, no_docs):
    ids = Counter(row["doc_id"] for row in odd_docs.select("doc_id").collect())
    assert Counter(row["doc_id"] for row in PER_ROW[name](odd_docs).collect()) == ids
    assert PER_ROW[name](no_docs).count() == 0


def test_searches_find_nothing_in_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "not in any of these texts")], "item_id long, text string")
    for docs in (odd_docs, no_docs):
        assert decontaminate.benchmark_leaks(docs, benchmark).count() == 0
        assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
        assert licenses.license_notices(docs).count() == 0


@pytest.mark.parametrize("stage", [
    secrets.without_live_secrets,
    simhash.without_near_duplicates,
    lambda docs: toxicity.without_toxic(docs, MODEL, threshold=2.0),
    lambda docs: decontaminate.without_leaks(docs, docs.select(docs.doc_id.alias("item_id"), "text").where("doc_id = 6")),
])
def test_stages_keep_all_columns(stage, odd_docs, no_docs):
    kept = stage(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {tuple(row) for row in kept.collect()} <= {tuple(row) for row in odd_docs.collect()}
    assert stage(no_docs).count() == 0


def test_addresses_and_paths_are_no_secrets(make_docs):
    # The first six are made up or well-known addresses, the last a made-up key.
    texts = ["https://en.wikipedia.org/wiki/2008_Summer_Olympics_medal_table", "blog.example.org/2019/03/07/My-Trip-To-Rome-And-Back",
             "/usr/local/lib/Python313/site-packages/MyModule2/tests", "https://cdn.example.org/a8Kx02LmQ9zTr4Vw1Yp7Bn3D/x.png",
             "DE_Annual_Report_2021_Final_Version_03", "see www.example.org/p/Q7rT2mZk9LxW4vB8nC1sD5fG",
             "use a8Kx02LmQ9zTr4Vw1Yp7Bn3D here"]
    kept = [row["text"] for row in secrets.without_live_secrets(make_docs(texts)).orderBy("doc_id").collect()]
    assert kept == [*texts[:-1], "use [secret] here"]


def test_many_secrets_take_time_in_proportion(make_docs):
    def seconds(count):
        docs = make_docs([" ".join(f"{i:016x}" for i in range(count))])
        began = time.time()
        assert [len(row["spans"]) for row in secrets.find_secrets(docs).collect()] == [count]
        return time.time() - began

    seconds(1000)
    assert seconds(32_000) < 5 * seconds(8_000) + 2


def test_an_id_on_two_texts_removes_neither_for_the_other(spark):
    first, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(1, first), (7, first), (7, other), (None, first), (None, "alone " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in simhash.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_a_page_id_on_two_pages_keeps_both_payloads(spark):
    # Made-up pages: the first is repeated under another id, which also has a page of its own.
    a, b = "<p>" + "a" * 200, "<p>" + "b" * 200
    pages = spark.createDataFrame([(1, "u", a), (5, "u", a), (5, "u", b), (6, "u", b), (1, "u", b)], "page_id long, url string, html string")
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in (a, b)}
    rows = sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect())
    assert rows == sorted([(1, digest[a], "response", None), (5, digest[a], "revisit", 1), (5, digest[b], "revisit", 1),
                           (6, digest[b], "revisit", 1), (1, digest[b], "response", None)])


def test_tiny_benchmark_items_remove_nothing(spark, make_docs):
    docs = make_docs(["yes we can go there today", "the long item " + " ".join(f"word{i}" for i in range(12))])
    items = spark.createDataFrame([(1, "Yes."), (2, " ".join(f"word{i}" for i in range(12)))], "item_id long, text string")
    assert [row["doc_id"] for row in decontaminate.without_leaks(docs, items).collect()] == [0]
    assert {row["item_id"] for row in decontaminate.benchmark_leaks(docs, items).collect()} == {1, 2}
