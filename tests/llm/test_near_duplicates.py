"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from ohlcflow.llm import fingerprints, near_duplicates
from tests.llm.helpers import ODD, WHITE, documents, lower_ascii, prose


def simhash(text, n=3):
    words = [w for w in re.split(f"[{WHITE}]+", lower_ascii(text or "")) if w]
    runs = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(bits, most=3):
    least = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= most and least[j] > least[i]:
                    least[j], changed = least[i], True
    return least


def near_copies(n):
    base = prose(200, 5).split()
    return [" ".join(w if i != k else "changed" for i, w in enumerate(base)) for k in range(n)]


def test_groups_equal_brute_force(spark):
    texts = [*ODD, *near_copies(60), *(prose(40, seed) for seed in range(30))]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    bits = [simhash(text) for text in texts]
    assert [row["bits"] % 2**64 for row in found] == bits
    assert [row["component_id"] for row in found] == groups(bits)


def test_chains_are_followed_and_large_lists_split(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 8)
    chain = [(1 << i) - 1 for i in range(60)]  # each one bit from the next
    prints = spark.createDataFrame([(x,) for x in [*chain, -1, -(2**63)]], "bits long")
    links = near_duplicates.fingerprint_links(prints)
    components = {r["node"]: r["root"] for r in near_duplicates.connected_components(links).collect()}
    assert len({components.get(x, x) for x in chain}) == 1
    assert components.get(-(2**63), -(2**63)) in (components.get(0, 0), -(2**63))
    bits = [x % 2**64 for x in [*chain, -1, -(2**63)]]
    assert len({components.get(x, x) for x in [*chain, -1, -(2**63)]}) == len(set(groups(bits)))


@pytest.mark.parametrize("most", range(8))
def test_every_close_pair_meets_in_a_posting_list(most):
    chosen = np.random.default_rng(most)
    sets = near_duplicates.posting_positions(most)
    for _ in range(300):
        differing = set(chosen.choice(8, most, replace=False).tolist())
        assert any(differing.isdisjoint(positions) for positions in sets)


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).collect() == []


def test_next_document_and_edited_text(spark, tmp_path):
    texts = [*ODD, *(prose(50, seed) for seed in range(500))]
    documents(spark, texts, 7).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprints.document_fingerprints(spark, str(tmp_path)).orderBy("doc_id").collect()
    texts = [text or "" for text in texts]
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert [r["edited_sha256"] for r in found] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert [r["n_chars"] for r in found] == list(map(len, texts))
    assert found[8]["fingerprint"] == found[9]["fingerprint"] and found[8]["near_next"] == 1
    long = found[10:-1]
    assert np.mean([r["near_edited"] > r["near_next"] for r in long]) > 0.95
    copies = [r["fingerprint"] for r in found]
    distance = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    assert {r["doc_id"]: r["n_near"] for r in found if r["n_near"] is not None} == {
        r["doc_id"]: sum(distance(r["fingerprint"], c) <= 15 for c in copies) for r in found if r["doc_id"] % 50 == 0}


def test_radius_search_equals_brute_force(spark):
    chosen = np.random.default_rng(3)
    seeds = chosen.integers(-2**63, 2**63 - 1, (20, 2))
    rows = [tuple(int(x) for x in seed) for seed in seeds]
    for hi, lo in rows[:20]:
        for flips in range(1, 6):
            bits = chosen.choice(64, flips, replace=False)
            rows.append((hi ^ int(np.bitwise_xor.reduce(np.int64(1) << bits[:flips // 2].astype(np.int64))) if flips > 1 else hi,
                         lo ^ int(np.bitwise_xor.reduce(np.int64(1) << bits[flips // 2:].astype(np.int64)))))
    prints = spark.createDataFrame(rows, "hi long, lo long")
    far = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    found = {((r["query_hi"], r["query_lo"]), (r["hi"], r["lo"])) for r in fingerprints.within_radius(prints, prints).collect()}
    assert found == {(a, b) for a in rows for b in rows if far(a, b) <= 3}
    assert fingerprints.within_radius(prints.where("false"), prints).count() == 0
    with pytest.raises(ValueError):
        fingerprints.within_radius(prints, prints, radius=5, blocks=5)


@pytest.mark.parametrize("radius, blocks, flips", [(15, 8, 1), (5, 7, 0)])
def test_wide_radius_search_equals_brute_force(spark, radius, blocks, flips):
    chosen = np.random.default_rng(4)
    seeds = [int.from_bytes(chosen.bytes(16)) for _ in range(8)]
    prints = {seed ^ sum(1 << int(bit) for bit in chosen.choice(128, n, replace=False)) for seed in seeds for n in range(20)}
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    table = spark.createDataFrame([(signed(x >> 64), signed(x % 2**64)) for x in prints], "hi long, lo long")
    joined = lambda hi, lo: hi % 2**64 << 64 | lo % 2**64
    found = [(joined(r["query_hi"], r["query_lo"]), joined(r["hi"], r["lo"]), r["distance"])
             for r in fingerprints.within_radius(table, table, radius, blocks, flips).collect()]
    assert sorted(found) == sorted((a, b, (a ^ b).bit_count()) for a in prints for b in prints if (a ^ b).bit_count() <= radius)


def test_the_search_never_broadcasts_its_tables(spark):
    found = fingerprints.within_radius(*[spark.range(100).selectExpr("id AS hi", "id * 7 AS lo")] * 2, 15, 8, 1)
    assert found.count() >= 100
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_copies_are_counted(spark, tmp_path):
    words = prose(400, 5).split()
    near = [" ".join([*words[:at], "changed", *words[at + 1:]]) for at in (50, 150, 250, 350)]
    documents(spark, [" ".join(words), *near, prose(400, 6)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["n_near"] for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert found[0] == 5


def test_no_documents_have_no_fingerprints(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert fingerprints.document_fingerprints(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 3])
def test_small_tables_wrap_around(spark, n):
    found = fingerprints.with_next_text(documents(spark, ["a", "b", "c"][:n], 5).select("doc_id", "text")).orderBy("doc_id").collect()
    assert [r["next_text"] for r in found] == [*"abc"[1:n], "a"]
