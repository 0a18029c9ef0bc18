"""Best inner products against all products."""

from __future__ import annotations

import numpy as np

from churnscope.llm import nearest as nr


def plain(vectors, every, k):
    found = {}
    for q, v in vectors:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in vectors if i != q)
            found[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return found


def test_best_equal_all_products(spark):
    rng = np.random.default_rng(5)
    places = rng.normal(size=(7, 8))
    rows = [(i - 50, [float(x) for x in places[i % 7] * rng.random() + rng.normal(size=8) * 0.3], "x") for i in range(700)]
    rows += [(5000 + i, rows[3][1], "x") for i in range(40)] + [(6000, [0.0] * 8, "x"), (6020, [0.5] * 3, "x")]
    odd = [(7000, None, "x"), (7020, [0.0, None], "x"), (7040, [float("nan")] * 8, "x"), (7060, [float("-inf")] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(3)
    whole = [(i, [int(np.floor(64 * x)) for x in v] + [0] * (8 - len(v))) for i, v, _ in rows]
    got = {}
    for r in nr.nearest_vectors(table, every=20, k=9).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert {q: sorted(x) for q, x in got.items()} == plain(whole, 20, 9)


def test_blocks_below_the_last_kept_score_are_left_out():
    rng = np.random.default_rng(6)
    vectors = np.repeat(np.eye(16, dtype=np.int64) * 50, 128, axis=0) + rng.integers(0, 5, (2048, 16))
    blocks, scored = nr.Blocks(np.arange(2048), vectors), []
    plain_scores = blocks._scores
    blocks._scores = lambda *a: scored.append(len(a[2])) or plain_scores(*a)
    who, ids, scores = blocks.best(np.array([-1]), vectors[:1], 5)
    every = vectors @ vectors[0]
    assert ids.tolist() == np.lexsort((np.arange(2048), -every))[:5].tolist() and scores.tolist() == sorted(every.tolist())[:-6:-1]
    assert sum(scored) < 6 < len(blocks.starts)


def test_few_and_no_rows(spark):
    kind = "vec_id long, embedding array<float>"
    assert nr.nearest_vectors(spark.createDataFrame([], kind)).count() == 0
    assert nr.nearest_vectors(spark.createDataFrame([(0, [1.0])], kind)).count() == 0
    two = nr.nearest_vectors(spark.createDataFrame([(0, [1.0]), (0, [1.0]), (3, [-1.0])], kind)).collect()
    assert [tuple(r) for r in two] == [(0, 1, 3, -4096)]
