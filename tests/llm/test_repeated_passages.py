"""Passage removal against a dictionary of all windows."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.llm import repeated_passages as rp


def plain(texts, window):
    first, out = {}, {}
    split = {d: (t or "").encode().split() for d, t in texts.items()}
    for d in sorted(split):
        for i in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][i : i + window]), d)
    for d, words in split.items():
        gone = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < d for k in range(window)}
        out[d] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


@pytest.mark.parametrize("batch", [rp.BATCH_BYTES, 500])
def test_removed_words_equal_those_of_all_windows(spark, batch):
    rng = np.random.default_rng(7)
    words = np.array([f"wörd{i}" for i in range(60)])
    passages = [rng.choice(words, n) for n in (12, 13, 14, 40, 90)]
    texts = {}
    for d in rng.permutation(80).tolist():
        parts = [rng.choice(words, rng.integers(0, 30)) if rng.random() < 0.6 else passages[rng.integers(5)] for _ in range(rng.integers(1, 6))]
        texts[d] = " \n".join(np.concatenate(parts))
    texts |= {100: None, 101: "", 102: " \t", 103: "a " * 700, 104: "a " * 13, 105: "a " * 12, 106: texts[5], 107: texts[5], -4: texts[6]}
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, starts int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rp.without_repeated_passages(docs, batch_bytes=batch).collect()}
    assert got == plain(texts, rp.WINDOW)


def test_empty_tables_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (3, "a b " * 20), (3, "a b " * 20)], "doc_id long, text string")
    assert rp.without_repeated_passages(docs.limit(0)).count() == 0
    assert [r.n_removed for r in rp.without_repeated_passages(docs).collect()] == [0] * 4


def test_windows_with_the_same_short_checksum_stay(spark):
    # two last words made up so that half of the window's hash agrees
    texts = [f"one shared beginning of twelve words stands before a last word number {w}" for w in ("n282358", "n494798")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.text: r.n_removed for r in rp.without_repeated_passages(docs).collect()} == dict.fromkeys(texts, 0)
