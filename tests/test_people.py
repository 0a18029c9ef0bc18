"""People against a plain search over shared values."""

from __future__ import annotations

import hashlib
import random

from churnscope.operators.people import resolve_people


def plain(records):
    """Person and size of each record, by merging the groups of every shared value."""
    groups = {(s, i): {(s, i)} for s, i, _, _ in records}
    seen = {}
    for s, i, email, phone in records:
        for value in ("e", (email or "").strip(" ").lower()), ("p", "".join(c for c in phone or "" if c in "0123456789")):
            if value[1] in ("", "noemail@placeholder.invalid"):
                continue
            other = seen.setdefault(value, (s, i))
            if groups[other] is not groups[s, i]:
                groups[other] |= groups[s, i]
                for member in groups[s, i]:
                    groups[member] = groups[other]
    return {k: (hashlib.md5(min(f"{s}:{i}".encode() for s, i in g)).hexdigest(), len(g)) for k, g in groups.items()}


def test_people_equal_a_plain_search(spark):
    rng = random.Random(9)
    # made up: few distinct values, so that chains of records arise
    records = [(rng.choice(["erp", "crm", "app", "sheet"]), f"r{n}", rng.choice([None, "", " ", "NoEmail@placeholder.invalid", f"a{rng.randrange(150)}@x.example", f" A{rng.randrange(150)}@X.example "]),
                rng.choice([None, "n/a", "", f"+1 555-{rng.randrange(150):04}", f"1555{rng.randrange(150):04}"])) for n in range(300)]
    # a phone that thousands share, and a chain of records that share one value each
    records += [("crm", f"hot{n}", None, "555 0000 000") for n in range(3000)]
    records += [("app", f"chain{n}", f"c{n // 2}@x.example", f"9{(n + 1) // 2:05}") for n in range(60)]
    table = spark.createDataFrame(records, "source_system string, source_id string, email string, phone string").repartition(6)
    got = {(r.source_system, r.source_id): (r.person_id, r.record_count) for r in resolve_people(table).collect()}
    assert got == plain(records)
    assert {n for _, n in got.values()} >= {1, 60, 3000}


def test_no_records(spark):
    assert resolve_people(spark.createDataFrame([], "source_system string, source_id string, email string, phone string")).count() == 0
