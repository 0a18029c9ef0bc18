"""Clusters against plain rounds over all distances."""

from __future__ import annotations

import hashlib

import numpy as np

from churnscope.llm import centroids as ct
from churnscope.llm.vectors import products, squared_distances


def plain(vectors, start, rounds):
    centres = [[int(x) for x in c] for c in start]
    for number in range(rounds + 1):
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres] for i, v in vectors.items()}
        own = {i: d.index(min(d)) for i, d in far.items()}
        if number == rounds:
            return own, {i: min(d) for i, d in far.items()}, centres
        for k in range(len(centres)):
            inside = [vectors[i] for i in own if own[i] == k]
            if inside:
                centres[k] = [sum(x) // len(inside) for x in zip(*inside, strict=True)]


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    places = rng.normal(size=(9, 6))
    rows = [(i, [float(x) for x in places[i % 9] + rng.normal(size=6) * 0.4], 1) for i in range(400)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(30)] + [(2000, None, 1), (2001, [1.0] * 5, 1), (2002, [0.0] * 5 + [None], 1)]
    rows += [(2003, [0.0] * 5 + [float("nan")], 1), (2004, [0.0] * 5 + [float("inf")], 1), (2005, [-0.001] * 6, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(5)
    vectors = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows if i < 2000 or i == 2005}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    own, far, centres = plain(vectors, [vectors[i] for i in first], 5)
    got = ct.clusters(table, count=12, size=6).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == {i: (own[i], far[i]) for i in own}
    assert {r.inertia for r in got} == {sum(far.values())}
    for r in got:
        assert r.cluster_inertia == sum(far[i] for i in own if own[i] == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_bounds_spare_vectors_and_never_a_changed_one():
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.integers(-40, 40, (300, 5)) + 300 * k for k in range(4)])
    history = np.stack([np.stack([np.full(5, 300 * k) for k in range(4)]) + shift for shift in (0, 90, 3)])
    squares = squared_distances(vectors, history[0])
    two = np.sqrt(np.sort(squares, axis=1)[:, :2])
    own = squares.argmin(axis=1)
    doubt = ct.in_doubt(own, np.zeros(len(own), int), two[:, 0], two[:, 1], history)
    now = squared_distances(vectors, history[-1]).argmin(axis=1)
    assert not (now != own)[~doubt].any()
    # the centroids came back, so hardly a vector needs another look
    assert doubt.mean() < 0.05


def test_few_one_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert ct.clusters(spark.createDataFrame([], kind)).count() == 0
    one = ct.clusters(spark.createDataFrame([(5, [0.5, -0.5]), (5, [0.5, -0.5])], kind), size=2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in one] == [(5, 0, 0, 0)] * 2


def test_large_numbers_stay_exact():
    a = np.array([[3_000_000_001, 1], [5, -7]])
    assert products(a, a).tolist() == [[9_000_000_006_000_000_002, 14_999_999_998], [14_999_999_998, 74]]
    assert squared_distances(a, a)[0, 1] == (3_000_000_001 - 5) ** 2 + 64
