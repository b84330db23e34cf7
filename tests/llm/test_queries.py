"""The ready-made queries return digests and counts that a plain version gives as well."""

from __future__ import annotations

import hashlib

from salesmart.llm import queries
from salesmart.llm.personal_data import KINDS, personal_spans


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def folder_of(spark, docs, path):
    docs.write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_personal_data_columns(make_docs, spark, tmp_path):
    # Made-up addresses.
    texts = ["é a@b.org, 10.0.0.1 and jo (at) example (dot) org", None, "+49 30 1234567"]
    for row in queries.find_personal_data(spark, folder_of(spark, make_docs(texts), tmp_path)).collect():
        spans = personal_spans(texts[row["doc_id"]] or "")
        listed = lambda some: ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in some)
        plain = [span for span in spans if not span[3]]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(span[0] == kind for span in plain) for kind in KINDS]
        assert (row["base_sha256"], row["spans"]) == (sha256(listed(plain)), listed(spans))
