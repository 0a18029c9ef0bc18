"""The classifier against known accuracies, held-out texts and odd rows."""

from __future__ import annotations

import numpy as np

from churnscope.llm import weak_labels as wl


def test_accuracies_are_found_without_labels():
    rng = np.random.default_rng(4)
    good, right = rng.random(60_000) < 0.7, [0.95, 0.9, 0.8, 0.75, 0.6]
    says = np.array([np.where(rng.random(len(good)) < 0.2, wl.NOTHING, np.where((rng.random(len(good)) < p) == good, wl.GOOD, wl.POOR)) for p in right]).T
    patterns, counts = np.unique(says, axis=0, return_counts=True)
    _, given = wl.fit_accuracies(patterns, counts.astype(float))
    assert np.abs(given[1, :, wl.GOOD] / (1 - given[1, :, wl.NOTHING]) - right).max() < 0.03


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}{c}" for a in "lmnprst" for b in ("ea", "oni", "uri") for c in ("rd", "sten", "ly")]
    prose = [" ".join(rng.choice(words, 200)).capitalize() + ".\n" for _ in range(300)]
    junk = [" ".join(w.upper() + "!!***" for w in rng.choice(words, 60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(prose + junk)) + [(900, None), (901, ""), (None, prose[0]), (902, prose[1] * 90)], "doc_id long, text string")
    got = {r.doc_id: r for r in wl.quality_scores(docs, fitted=150).collect()}
    held = [(got[i].kept, i < 300) for i in range(400)]
    assert np.mean([a == b for a, b in held]) > 0.98 and len(got) == 404 and got[None].kept
    assert wl.quality_scores(docs.limit(0)).count() == 0
