"""Repairs broken conversations at the least cost.

A good conversation has an optional system turn, then user and assistant in turns,
or nothing at all. Turns are kept, given another role, deleted or inserted. The
cheapest way is found by interval parsing with a grammar in Chomsky normal form.
Its symbol ``pq`` stands for a span of turns whose repair leads from place ``p`` of
a good conversation to place ``q``; the rules are ``pq -> pr rq`` for every ``r`` between.
A cell holds the least (cost, audit) of a span and symbol. As ``r`` takes every
place, one cut of a span finds all its repairs, so spans of 1, 2, 4, ... turns are
combined as they are read, and a conversation of any length is parsed in a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; K keeps a turn, R gives it another role, D deletes, I inserts one.
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added for a turn that breaks off and isn't deleted.
BROKEN = 5
#: Places: 0 before all turns, 1 after the system turn, 2 after a user's, 3 after an assistant's.
STEPS = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}
SYMBOLS = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]
RULES = [[(SYMBOLS.index((p, r)), SYMBOLS.index((r, q))) for r in range(4) if (p, r) in SYMBOLS and (r, q) in SYMBOLS] for p, q in SYMBOLS]
WHITE = " \t\n\x0b\x0c\r"
PARSED = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, edit string, role string, text string"
Cells = list[tuple[float, str]]


def combined(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans as one."""
    return [min((left[i][0] + right[j][0], left[i][1] + right[j][1]) for i, j in rule) for rule in RULES]


def _cells(edits: Iterable[tuple[int, int, float, str]]) -> Cells:
    """The cheapest of some edits for each symbol."""
    found = [(float("inf"), "")] * len(SYMBOLS)
    for p, q, cost, letter in edits:
        k = SYMBOLS.index((p, q))
        found[k] = min(found[k], (cost, letter))
    return found


@cache
def inserted() -> Cells:
    """What insertions alone can do; two in a row reach every place that any number does."""
    one = _cells([(p, p, 0, "") for p in range(4)] + [(p, q, COST["I"], "I") for x in "ua" for p, q in STEPS[x]])
    return combined(one, one)


@cache
def turn_cells(initial: str, fault: str) -> Cells:
    """Cells of one turn, with insertions on both sides."""
    edits = [(p, p, COST["D"], "D") for p in range(4)]
    if fault not in ("blank", "duplicate"):
        more = BROKEN if fault == "truncated" else 0
        edits += [(p, q, COST["K"] + more, "K") for p, q in STEPS.get(initial, [])]
        edits += [(p, q, COST["R"] + more, "R") for x in "ua" for p, q in STEPS[x]]
    return combined(combined(inserted(), _cells(edits)), inserted())


class Parse:
    """Cheapest repair of the turns added so far; it keeps one span for each power of two."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, Cells]] = []

    def add(self, initial: str, fault: str) -> None:
        length, cells = 1, turn_cells(initial if initial in STEPS else "", fault)
        while self.spans and self.spans[-1][0] == length:
            length, cells = 2 * length, combined(self.spans.pop()[1], cells)
        self.spans.append((length, cells))

    def best(self) -> tuple[int, str]:
        cells = inserted()
        for _, span in reversed(self.spans):
            cells = combined(span, cells)
        cost, audit = min(cells[SYMBOLS.index((0, q))] for q in (0, 3))
        return int(cost), audit


def judged(turns: DataFrame) -> DataFrame:
    """The turns with their first ``fault``, if any, in order within ``conv_id`` and with that in one task.

    A turn is blank without a character other than white space, a duplicate if
    role and text stood earlier in the conversation, and truncated if its last
    such character doesn't end a sentence.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    ended = F.rtrim("text", F.lit(WHITE))
    earlier = F.expr("row_number() over (partition by conv_id, role, text order by turn)") > 1
    fault = F.when(ended == "", "blank").when(earlier, "duplicate").when(~F.right(ended, F.lit(1)).isin(*".!?"), "truncated").otherwise("")
    return rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def repairs(turns: DataFrame) -> DataFrame:
    """Counts of what is wrong in each conversation, and the cost and letters (``audit``) of its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    don't matter. Turns stand in order of turn (null first), role and text; a
    null role or text counts as a space. Of equally cheap repairs the one
    with the least letters is taken. ``gaps`` counts turn numbers missing
    between the first and the last; ``illegal`` neighbours of which the
    second may not follow the first. An empty table gives an empty result.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counts, parse, seen, before = None, None, Parse(), [], ""

        def row() -> dict:
            cost, audit = parse.best()
            missing = seen[1] - seen[0] + 1 - seen[2] if seen else 0
            return {"conv_id": last, "gaps": missing, **counts, "cost": cost, "audit": audit}

        for batch in batches:
            done = []
            for conv, turn, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "fault")), strict=True):
                if counts is None or conv != last:
                    done += [row()] if counts else []
                    last, counts, parse, seen, before = conv, dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), Parse(), [], None
                if fault:
                    counts[fault] += 1
                if before is not None:
                    counts["illegal"] += before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if turn is not None:
                    seen = [seen[0], turn, seen[2] + (turn != seen[1])] if seen else [turn, turn, 1]
                parse.add(before, fault)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=kind)
        if counts:
            yield pa.RecordBatch.from_pylist([row()], schema=kind)

    kind = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in PARSED.split(", ")])
    return judged(turns).select("conv_id", "turn", "role", "fault").mapInArrow(task, PARSED)


def repaired_turns(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns of each conversation after the repairs in ``repaired``, in order and with the edit that each had.

    Inserted turns have an empty text. Each conversation is read in a stream.
    """
    kept = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))]
    letters = repaired.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("part"))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, roles = "", 0, 0, ("user", "assistant")

        def inserts(conv: int) -> Iterator[tuple]:
            nonlocal at, place
            while audit[at : at + 1] == "I":
                yield conv, place, "I", roles[place % 2], ""
                at, place = at + 1, place + 1

        for batch in batches:
            done: list[tuple] = []
            for conv, role, text, part in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "part")), strict=True):
                if part == 0:
                    audit, at, place = text, 0, 0
                    # an odd number of turns starts with the system's
                    roles = ("assistant", "user") if (len(audit) - audit.count("D")) % 2 else ("user", "assistant")
                else:
                    edit = audit[at]
                    if edit != "D":
                        done.append((conv, place, edit, role if edit == "K" else roles[place % 2], text))
                        place += 1
                    at += 1
                done += inserts(conv)
            if done:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*done, strict=True), kind, strict=True)], names=names)

    names, kind = [c.split()[0] for c in REPAIRED.split(", ")], [pa.int64(), pa.int64(), *[pa.string()] * 3]
    both = turns.select(*kept, F.lit(1).alias("part")).unionByName(letters)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text").mapInArrow(task, REPAIRED)


def text_digests(ordered: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; its turns must stand in order in one partition."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
                if place == 0:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.record_batch([pa.array(x) for x in zip(*done, strict=True)], names=["conv_id", "repaired_sha256"])
        if digest:
            yield pa.record_batch([[last], [digest.hexdigest()]], names=["conv_id", "repaired_sha256"])

    return ordered.mapInArrow(task, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired text for every ``conv_id`` of ``conversations``, also those without turns."""
    found = repairs(turns)
    digests = text_digests(repaired_turns(turns, found))
    empty = {"repaired_sha256": hashlib.sha256().hexdigest(), "audit": ""}
    numbers = [c.split()[0] for c in PARSED.split(", ")[1:-1]]
    return (conversations.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left").join(digests, "conv_id", "left")
            .na.fill(0, numbers).na.fill(empty))
