"""Shards, near-duplicates, toxicity, archives and link trust on small made-up corpora."""

from __future__ import annotations

import hashlib
import io
import re
import struct
import zipfile

import numpy as np
import xxhash

from salesmart.llm import link_trust, sharding, simhash, toxicity, warc
from salesmart.session import new_run_folder


def test_shards_are_equal_shuffled_and_whole(spark, make_docs):
    docs = make_docs([f"text {i} " * (i % 50) for i in range(1003)])
    folders = [new_run_folder(spark, "shards") for _ in range(2)]
    rows = [sharding.shuffle_into_shards(docs, folder, shards=7, bucket_bytes=20_000, seed=seed)
            .select("document.*", "size", "shard", "slot").orderBy("shard", "slot").collect()
            for folder, seed in zip(folders, (1, 2))]
    for found in rows:
        assert sorted((r["doc_id"], r["text"]) for r in found) == sorted((r["doc_id"], r["text"]) for r in docs.collect())
        slots = [[r["slot"] for r in found if r["shard"] == shard] for shard in range(7)]
        assert all(s == list(range(len(s))) for s in slots)
        assert {len(s) for s in slots} == {143, 144}
    ids = [[r["doc_id"] for r in found] for found in rows]
    assert ids[0] != ids[1] and abs(np.corrcoef(ids[0], range(1003))[0, 1]) < 0.15


def near_groups(values, max_bits):
    """Components by comparing all pairs."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if bin(a ^ b).count("1") <= max_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {frozenset(v for v, g in zip(values, group) if g == k) for k in set(group)}


def test_anchors_meet_all_near_fingerprints(spark):
    random = np.random.default_rng(5)
    values = {int(v) for v in random.integers(0, 1 << 63, 40)}
    for value in list(values)[:12]:  # chains whose links have up to 5 bits
        for _ in range(12):
            for bit in random.choice(63, random.integers(1, 6), replace=False):
                value ^= 1 << int(bit)
            values.add(value)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = near_groups(sorted(values), 4)
    for options in ({}, {"blocks": 6, "take": 2}, {"anchor_rows": 3}):
        member = {row["node"]: row["component"] for row in simhash.components(simhash.links(frame, 4, **options)).collect()}
        got = {frozenset(v for v in values if member.get(v, v) == k) for k in {member.get(v, v) for v in values}}
        assert got == want


def test_anchors_find_links_that_agree_on_no_view():
    positions, threshold = simhash.views(4, 3, 1)
    assert threshold == 1
    a = 0x0123456789ABCDEF
    b = a ^ (1 << positions[0][2]) ^ (1 << positions[1][17]) ^ (1 << positions[2][9])  # a bit in every view
    pair = np.array([a, b], np.uint64)
    rows, found = simhash.anchors(pair, positions[0], simhash.RADIUS + threshold)
    assert set(found[rows == 0]) & set(found[rows == 1])


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def plain(text, n):
        words = [w for w in re.split("[\t-\r ]+", text.translate({c: c + 32 for c in range(65, 91)})) if w]
        runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    for text in ["", " \n", "One", "One TWO three", "ÄRGER Über a b\u00a0c d\x0be f", "a b c d e " * 40, "x\x1cy z w v"]:
        assert simhash.fingerprint(text, 4) % (1 << 64) == plain(text, 4), text


def test_dense_groups_are_connected_without_all_pairs():
    random = np.random.default_rng(6)
    near = np.uint64(77) ^ (np.uint64(1) << random.integers(0, 64, 300).astype(np.uint64))
    values = np.unique(np.concatenate([near, random.integers(0, 1 << 63, 100).astype(np.uint64)]))
    a, b = simhash.links_at_anchor(values, 4)
    assert len(a) < len(values) and (np.bitwise_count(a ^ b) <= 4).all()
    assert len(set(a.tolist()) | set(b.tolist())) >= len(np.unique(near))


def test_one_document_of_each_group_stays(make_docs):
    base = [f"w{i}" for i in range(400)]
    edited = [*base[:200], "other", *base[201:]]
    docs = make_docs(["unlike " * 3 + "all of the others here", " ".join(base), " ".join(edited).upper(), " ".join(base), "", None])
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert {row["doc_id"] for row in simhash.without_near_duplicates(docs).collect()} == {0, 1, 4}


def test_toxicity_on_held_out_documents(spark):
    # Invented language: rude words share a stem and take endings that training never saw together.
    random = np.random.default_rng(8)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ra", "ti"]
    plain = lambda: "".join(random.choice(syllables, random.integers(1, 5)))
    rude = lambda: "grumpf" + plain()
    rows = []
    for i in range(900):
        text = [plain() for _ in range(random.integers(5, 120))]
        if i % 4 == 0:
            text[random.integers(len(text))] = rude()
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), sample=300)
    scored = toxicity.score_documents(frame, model).where(toxicity.held_out()).collect()
    right = [(row["score"] >= 0.5) == (row["doc_id"] % 4 == 0) for row in scored]
    assert len(right) > 100 and np.mean(right) > 0.95
    kept = {row["doc_id"] for row in toxicity.without_toxic(frame, model).collect()}
    assert np.mean([i in kept for i in range(900) if i % 4]) > 0.95


def test_gradients_match_finite_differences():
    random = np.random.default_rng(2)
    network, inputs = toxicity.Network(3), random.normal(size=(toxicity.INPUTS, 90))
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    at, labels, weight = random.integers(0, 90, (toxicity.WINDOW, 5)), np.array([0, 1, 1, 0, 1]), np.array([1, 2, 1, 1, .5])

    def loss():
        logit = network.logits(inputs, at).astype(np.float64)
        return np.mean(weight * (np.log1p(np.exp(logit)) - labels * logit))

    for name, gradient in network.gradients(inputs, at, labels, weight).items():
        flat = network.p[name].reshape(-1)
        k = int(np.abs(gradient).argmax())
        before = flat[k]
        flat[k] = before + 1e-2
        up = loss()
        flat[k] = before - 1e-2
        down = loss()
        flat[k] = before
        np.testing.assert_allclose(gradient.reshape(-1)[k], (up - down) / 2e-2, rtol=0.03, atol=1e-5, err_msg=name)


def test_scores_read_every_window():
    weights = np.zeros((2, 2, 1 << toxicity.TABLE_BITS), np.float32)
    for i in range(2):
        weights[0, i, toxicity.read_words(["vile"]).words[i]] = 9
    texts = ["fine " * 4000, *("fine " * n + "vile " + "fine " * (3999 - n) for n in (0, 1777, 3999))]
    network, changed = toxicity.Network(), np.zeros(3, bool)
    for sign in (1, -1):  # the word raises the score of its windows under one of the two signs
        network.p["out"] = network.p["out"] * sign
        base, *moved = toxicity.score(texts, weights, network)
        changed |= np.array(moved) > base + 1e-6
    assert changed.all()


def test_zip_members_are_located_in_plain_and_zip64_files():
    for wide in (False, True):
        for comment in (b"", b"PK made-up comment"):
            sink = io.BytesIO()
            with zipfile.ZipFile(sink, "w") as package:
                package.comment = comment
                for name in ("a.txt", "päge.txt"):
                    with package.open(zipfile.ZipInfo(name), "w", force_zip64=wide) as member:
                        member.write(name.encode() * 3)
                package.writestr("packed.txt", b"x" * 99, zipfile.ZIP_DEFLATED)
            data = sink.getvalue()
            if wide:  # the same directory, but with its numbers in a ZIP64 end record
                end = data.rindex(b"PK\x05\x06")
                entries, length, start = struct.unpack_from("<HII", data, end + 10)
                record = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, entries, entries, length, start)
                locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, end, 1)
                data = (data[:end] + record + locator + data[end:end + 8]
                        + struct.pack("<HHII", 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF) + data[end + 20:])
            found = warc.locate_members(io.BytesIO(data), len(data))
            assert {name: data[at:at + n] for name, (at, n) in found.items()} == {
                name: name.encode() * 3 for name in ("a.txt", "päge.txt")}


def test_pages_come_back_whole_from_their_archives(spark):
    long, short = "<p>é</p>" * 50, "<p>hi</p>"
    html = {5: long, 3: long, 9: long, 1: short, 2: short, 4: None, 6: "", 7: long + "x", 8: "\r\n\r\nWARC/1.1\r\n"}
    pages = spark.createDataFrame([(i, f"http://x.example/{i}\r\nbad: y", h, 1) for i, h in html.items()],
                                  "page_id long, url string, html string, digest int")
    want = {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                "revisit" if i in (5, 9) else "response", 3 if i in (5, 9) else None) for i, h in html.items()}
    for package_bytes in (1, 1 << 20):
        found = warc.archive_pages(pages, package_bytes=package_bytes).collect()
        assert {row["page_id"]: tuple(row)[1:] for row in found} == want and len(found) == len(want)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = lambda *hosts: "".join(f'<a HREF="https://{host}/x">' for host in hosts)
    pages = spark.createDataFrame([
        (1, "http://good.example/a", link("friend.example", "GOOD.example")),
        (2, "http://spam.example/a", link("victim.example")),
        (3, "http://farm.example/a?u=http://good.example/", link("spam.example")),
        (4, "http://Friend.example", link("victim.example")),
        (5, "https://victim.example/p#x", None),
        (6, None, None), (7, "no scheme", ""), (8, "http://deep.sub.spam.example/a/b?c", ""),
    ], "page_id long, url string, html string")
    rules = [("allow", "good.example/"), ("block", "spam.example/"), ("allow", "sub.spam.example/a/")]
    found = {row["page_id"]: row for row in link_trust.judge_urls(pages, rules).collect()}
    assert {i: row["verdict"] for i, row in found.items()} == {
        1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}
    assert [found[8][k] for k in ("host", "path", "rule")] == ["deep.sub.spam.example", "/a/b", "sub.spam.example/a/"]
    assert [found[4][k] for k in ("host", "path", "rule")] == ["friend.example", "", None]
    assert found[6]["host"] == found[7]["path"] == ""
    assert link_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_one_bad_link_does_not_outweigh_many_trusted_ones(spark):
    links = "".join(f'<a href="http://t{i}.example/">' for i in range(60)) + '<a href="http://bad.example/">'
    pages = spark.createDataFrame(
        [(i, f"http://t{i}.example/", '<a href="http://site.example/">') for i in range(60)]
        + [(90, "http://site.example/", links), (91, "http://bad.example/", "")], "page_id long, url string, html string")
    rules = [("allow", f"t{i}.example/") for i in range(60)] + [("block", "bad.example/")]
    found = {row["page_id"]: row["verdict"] for row in link_trust.judge_urls(pages, rules, precision=0.01).collect()}
    assert found[90] == "allow" and found[91] == "block"


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = spark.createDataFrame(
        [(i, f"http://h{i}.example/", f'<a href="http://h{i - 1}.example/">') for i in range(1, 13)]
        + [(0, "http://h0.example/", "")], "page_id long, url string, html string")
    found = link_trust.judge_urls(pages, [("block", "h0.example/")], precision=0.1).collect()
    assert {row["verdict"] for row in found} == {"block"}
    ranks = {row["page_id"]: row["distrust"] for row in link_trust.judge_urls(pages, [("block", "h0.example/")]).collect()}
    assert all(abs(ranks[i] - 0.15 * 0.85 ** i) < 1e-6 for i in range(12))


def test_few_near_duplicates_are_removed_without_shuffling_texts(spark, make_docs, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = simhash.without_near_duplicates(make_docs(["one text of five words", "one text of five words", "another"]))
        kept.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(row["doc_id"] for row in kept.collect()) == [0, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
