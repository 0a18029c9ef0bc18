"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from churnscope.functions.components import connected_components


def test_components_of_chains_stars_and_odd_rows(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, 100 + i) for i in range(1, 40)]
    loose = [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    rng.shuffle(chain)
    links = chain + star + loose + star[:5] + [(500, 500), (None, 3), (501, 502), (502, 501)]
    least = {}
    for a, b in links:
        if a is not None and a != b:
            least.setdefault(a, a), least.setdefault(b, b)
    for _ in range(len(least)):
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == least and len(got) == len(least)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
