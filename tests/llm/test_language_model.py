"""The language model against plain counts, numeric gradients and held-out texts."""

from __future__ import annotations

from collections import Counter
from math import log10
from zlib import crc32

import numpy as np

from churnscope.llm import language_model as lm


def test_gradients_equal_small_differences():
    rng, end = np.random.default_rng(3), 4
    net = lm.Network(5, 3)
    net.p = {k: v.astype(float) + 0.3 * rng.normal(size=v.shape) for k, v in net.p.items()}
    stream = rng.integers(0, 5, (7, 2))
    last = np.vstack((np.full((1, 2), end), stream[:-1]))

    def loss():
        state, total = np.zeros((2, 3)), 0.0
        for t in range(7):
            state = net.step(state * (last[t] != end)[:, None], last[t])[0]
            total -= net.log_shares(state)[np.arange(2), stream[t]].sum()
        return total / 14

    _, grad = net.window(np.zeros((2, 3)), last, stream, last == end)
    for name, values in net.p.items():
        for at in [tuple(rng.integers(0, s) for s in values.shape) for _ in range(6)]:
            values[at] += 1e-5
            up = loss()
            values[at] -= 2e-5
            slope = (up - loss()) / 2e-5
            values[at] += 1e-5
            assert abs(slope - grad[name][at]) < 1e-5


def test_counts_are_exact_and_context_helps_on_held_out_texts(spark):
    rng = np.random.default_rng(6)
    kinds = [[f"{s}{i}" for i in range(300)] for s in ("al", "be", "ça")]
    texts = [" ".join(np.array(kinds[i % 3])[(rng.random(60) ** 3 * 300).astype(int)]).title() for i in range(600)]
    rows = list(enumerate(texts)) + [(1000, None), (1001, ""), (1002, "UNSEEN \x1c É " * 3), (None, "al1 x"), (7, texts[7]), (1003, "al1 " * 9000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(4)
    said = [[w.decode() for w in bytes(t or "", "utf-8").lower().split()] + [None] for _, t in rows]
    out = [crc32(b"" if d is None else str(d).encode()) % 7 == 2 for d, _ in rows]
    count = Counter(w for s, o in zip(said, out, strict=True) if not o for w in s)
    base = {d: (o, len(s), sum(count[w] > 0 for w in s), sum(log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in s)) for (d, _), s, o in zip(rows, said, out, strict=True)}
    got = lm.log_likelihoods(docs, frequent=200).collect()
    assert len(got) == len(rows)
    for r in got:
        held, n, known, score = base[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, n, known, count.total())
        assert abs(r.base_score - score) < 1e-6 * n + 1e-9 and r.score < 0
    held = [r for r in got if r.held_out and r.doc_id and r.doc_id < 1000]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)
    assert lm.log_likelihoods(docs.limit(0)).count() == 0
