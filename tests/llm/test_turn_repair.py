"""Repairs against all edits of short conversations and a plain pass over long ones."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from churnscope.llm import turn_repair as tr

FAULTS = ["", "", "blank", "duplicate", "truncated"]


def every_edit(rows):
    """The least (cost, letters) over all edits, with up to two insertions in each gap."""
    gaps = [("", 0, ""), *((x, 5 * len(x), "I" * len(x)) for x in ("u", "a", "ua", "au"))]
    ways = [gaps]
    for initial, fault in rows:
        own = [("", 2, "D")]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            own += [(initial, more, "K"), ("u", 1 + more, "R"), ("a", 1 + more, "R")]
        ways += [own, gaps]
    return min((sum(x[1] for x in way), "".join(x[2] for x in way)) for way in product(*ways)
               if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in way)))


def left_to_right(rows):
    """The least (cost, letters) by one pass from each place to the next."""
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}

    def with_inserts(at):
        for _ in range(3):
            for (p, x), q in steps.items():
                if x != "s" and p in at:
                    at[q] = min(at.get(q, (9e9, "")), (at[p][0] + 5, at[p][1] + "I"))
        return at

    at = with_inserts({"": (0, "")})
    for initial, fault in rows:
        new = {p: (c + 2, a + "D") for p, (c, a) in at.items()}
        if fault not in ("blank", "duplicate"):
            for (p, x), q in steps.items():
                if p in at and (x == initial or x != "s"):
                    c, a = at[p]
                    new[q] = min(new.get(q, (9e9, "")), (c + (x != initial) + 5 * (fault == "truncated"), a + ("K" if x == initial else "R")))
        at = with_inserts(new)
    return min(at[p] for p in ("", "a") if p in at)


def parsed(rows):
    parse = tr.Parse()
    for initial, fault in rows:
        parse.add(initial, fault)
    return parse.best()


def test_parse_equals_all_edits():
    rng = random.Random(1)
    for n in (0, 1, 2, 2, 2, *[3] * 25):
        rows = [(rng.choice("suat"), rng.choice(FAULTS)) for _ in range(n)]
        assert parsed(rows) == every_edit(rows) == left_to_right(rows)


def test_long_conversations_equal_a_pass_from_left_to_right():
    rng = random.Random(2)
    for n in [*range(4, 40), 500]:
        rows = [(rng.choice("suuuaaa"), rng.choice(FAULTS + [""] * 6)) for _ in range(n)]
        assert parsed(rows) == left_to_right(rows)


def test_report_of_made_up_conversations(spark):
    rows = [
        (1, 0, "system", "Hi."), (1, 1, "user", "A?"), (1, 4, "assistant", "B!\n"),
        (2, 0, "user", "Same."), (2, 1, "user", "Same."), (2, 2, "assistant", "cut off"),
        (3, None, None, None), (3, None, "user", " \t"),
        (5, 1, "assistant", "One."), (5, 0, "assistant", "Two."),
        (6, 2, "tool", "x" * 200_000 + "."), (6, 3, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(4)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6)], "conv_id long")
    got = {r.conv_id: r for r in tr.repair_report(turns, ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(got[1])[1:] == (2, 0, 0, 0, 0, 0, "KKK", digest("system:Hi.", "user:A?", "assistant:B!\n"))
    assert tuple(got[2])[1:] == (0, 0, 1, 1, 1, 6, "DDD", digest(""))
    assert tuple(got[3])[1:] == (0, 2, 0, 0, 1, 4, "DD", digest(""))
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 1, 1, "RK", digest("user:Two.", "assistant:One."))
    assert tuple(got[6])[1:] == (0, 0, 0, 0, 1, 1, "RK", digest("user:" + "x" * 200_000 + ".", "assistant:Yes."))
    assert tr.repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_conversation_longer_than_a_batch(spark):
    # made up: alternating turns, every third text repeated
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i if i % 3 else 0}.") for i in range(3001)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        found = tr.repair_report(turns, turns).first()
        edited = tr.repaired_turns(turns, tr.repairs(turns)).orderBy("place").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen, plain = set(), []
    for _, _, role, text in rows:
        plain.append((role[0], "duplicate" if (role, text) in seen else ""))
        seen.add((role, text))
    assert (found.cost, found.audit) == left_to_right(plain)
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in edited))
    assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in edited).encode()).hexdigest()
