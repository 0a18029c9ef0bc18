"""SimHash components against all pairs of fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from churnscope.llm import near_duplicates as nd


def plain(text):
    words = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components(bits, distance=4):
    least = {i: i for i in bits}
    pairs = [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= distance]
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("together", [nd.MOST_TOGETHER, 2])
def test_components_equal_all_pairs(spark, together):
    rng = np.random.default_rng(1)
    words = [f"wörd{i}" for i in range(300)]
    base = [" ".join(rng.choice(words, 200)) for _ in range(12)]
    texts = base + [None, "", " \n", "a B c", "A b C", "É x y z", "é x y z"]
    for k, t in enumerate(base[:6]):
        for j in range(k + 1):
            parts = t.split()
            parts[(j * 37) % 200] = f"new{j}"
            texts.append(" ".join(parts))
    texts += [base[3]] * 4 + [base[4].upper()]
    bits = {i * 5: plain(t) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i * 5, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bits int").repartition(3)
    got = nd.near_duplicates(docs, most_together=together).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{b:016x}" for i, b in bits.items()}
    expected = components(bits)
    assert {r.doc_id: r.component_id for r in got} == expected and len(set(expected.values())) < len(texts) - 8
    kept = nd.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values())) and kept.columns == docs.columns


def test_every_reachable_pair_of_positions_has_a_triple():
    for bits in (1, 4, 5):
        for shared in combinations(range(8), 8 - bits):
            assert any(set(t) <= set(shared) for t in nd.triples(bits))
    assert len(nd.triples(4)) == 20


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_crowded_fingerprints_link_like_all_pairs(spark, distance):
    rng = np.random.default_rng(2)
    bits = {0: 0}
    for i in range(1, 60):
        bits[i] = bits[int(rng.integers(i))] ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, distance + 4), replace=False))
    table = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b,) for b in bits.values()], "bits long").distinct()
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in nd._neighbourhood_links(table, distance).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    least = {b: b for b in bits.values()}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    want = components(bits, distance)
    assert len(set(least.values())) == len(set(want.values()))


def test_repeated_ids(spark):
    one, other = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(1, one, "x"), (1, one, "x"), (2, one, "y"), (2, other, "z"), (2, other, "z"), (3, one, "x"), (None, other, "n"), (None, other, "n")]
    kept = nd.without_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, component_id string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one, "x"), (2, other, "z"), (None, other, "n")], key=str)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
