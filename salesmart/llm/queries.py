"""Each operator over the tables of one folder, with its standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    bpe,
    decontaminate,
    licenses,
    link_trust,
    personal_data,
    quality,
    secrets,
    sharding,
    simhash,
    token_alignment,
    toxicity,
    warc,
)
from salesmart.llm.common import table
from salesmart.session import new_run_folder

#: What is known about web addresses before any link is looked at.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places by kind, and how many of them only few owners have."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda spans: F.size(spans).cast("bigint")
    return found.select(
        "doc_id", *(count(of(kind)).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(of("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), count(F.filter("spans", lambda s: ~s["copied"])).alias("n_live"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with the share of the notice that is there."""
    return licenses.license_notices(table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to 40 shuffled shards of equal row counts, and where each one went."""
    written = sharding.shuffle_into_shards(table(spark, folder, "documents"), new_run_folder(spark, "shards"))
    return written.select(
        F.col("document.doc_id").alias("doc_id"), "size",
        F.crc32(F.coalesce("document.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether it passes its own group's thresholds."""
    return quality.judge(table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in moved parts."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to ZIP-packaged web archives and read back by byte range."""
    return warc.archive_pages(table(spark, folder, "pages"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be crawled: by rule, else by the trust of its host."""
    return link_trust.judge_urls(table(spark, folder, "pages"), URL_RULES)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether it was held out from training."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score_documents(docs, toxicity.train(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, decoded again: their number and digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = bpe.encode_texts(table(spark, folder, "documents"), ranks, with_decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece tokenizer cut every document, and how common their links are."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(table(spark, folder, "documents"), *files)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much is written plainly, and where all of it is."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
