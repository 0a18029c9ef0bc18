"""Line dedup and decontamination on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnscope.llm import decontamination as dc
from churnscope.llm import repeated_lines as rl

SHARED = "".join(f"This licence line number {i} is the same in every file of the project.\n" for i in range(12))


def own(n, lines=9):
    return "".join(f"Document {n} says something of its own in sentence {i}, {n * i}.\n" for i in range(lines))


def test_shared_lines_stay_in_the_first_document_only(spark):
    texts = {1: own(1) + SHARED + own(11), 2: own(2, 4) + SHARED, 3: SHARED + own(3), 4: own(4), 5: None, 6: "", 7: "\r\n \n", 8: own(8) + "end", 9: own(8) + "end"}
    rows = [(i, t, "x", None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string, drops string").repartition(4)
    got = {r.doc_id: r for r in rl.without_repeated_lines(docs).collect()}
    for i in (1, 4, 5, 6, 7, 8):
        assert (got[i].text, got[i].removed_lines) == (texts[i], 0)
    for i, unlike in ((2, own(2, 4)), (3, own(3))):
        left = got[i].text.splitlines()
        assert set(unlike.splitlines()) <= set(left) and got[i].removed_lines >= 8
        assert got[i].removed_lines + len(left) == len(texts[i].splitlines())
    assert len(got[9].text.splitlines()) <= 3
    assert rl.without_repeated_lines(docs.limit(0)).count() == 0


def test_chunks_restore_the_text_and_resist_shifts():
    text = (own(5, 60) + "\r\n\n no end").encode()
    parts = rl.line_chunks(text)
    assert b"".join(x for c in parts for x in c) == text
    shifted = {b"".join(c) for c in rl.line_chunks(b"one more line\n" + text)}
    assert len({b"".join(c) for c in parts} - shifted) < 5


def test_short_shared_passages_go_wherever_they_start(spark):
    rng, texts, wanted = random.Random(3), {}, {}
    for n in range(120):
        gap = "\n" * (1 + n % 2)
        lines = [f"Passage {n} has a line {i}{' with quite a few more words in it' * (n % 3)}.{gap}" for i in range(2 + n % 5)]
        shared = "".join(lines) if sum(map(len, lines)) > 90 else "".join(lines) * 3
        before, after = own(1000 + n, rng.randrange(5)), own(2000 + n, rng.randrange(5))
        texts[n], texts[1000 + n] = own(3000 + n, rng.randrange(5)) + shared, before + shared + after
        wanted[n], wanted[1000 + n] = None, before + after
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in rl.without_repeated_lines(docs).collect()}
    assert {n: t for n, t in got.items() if n >= 1000} == {n: t for n, t in wanted.items() if n >= 1000}


def test_the_first_copy_stays_where_a_line_repeats_at_once(spark):
    line = "The same line of this length stands here again and again.\n"
    docs = spark.createDataFrame([(1, line * 5), (2, line * 2 + "end")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in rl.without_repeated_lines(docs).collect()}
    assert got == {1: (line * 2, 3), 2: ("end", 2)}


QUESTION = "Every morning the baker Anna sells 12 loaves for 3 dollars each, then Anna gives 12 rolls away; how much money does Anna have?"


def test_questions_are_found_with_other_values_if_these_correspond(spark):
    around = "Some clean text stands before the question here. {} And more follows after it, as usual."
    anew = QUESTION.replace("Anna", "Boris").replace("12", "40").replace("3 ", "7.5 ").replace("dollars", "euros")
    mixed = anew.replace("then Boris", "then Clara")
    texts = {1: around.format(QUESTION), 2: around.format(anew), 3: around.format(mixed), 4: around.format("No question."), 5: None, 6: "", 7: " 1 2 3 4 5 6 7 8 9 10 11 12 13 14", 8: QUESTION * 3, 9: QUESTION[:70].upper()}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, QUESTION, 0), (1, texts[1], 0)], "doc_id long, text string, item_id int")
    asked = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, "Too short."), (9, None), (None, "x"), (10, "5 6 7 8 9 10 11 12 13 14 15 16 17 18")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in dc.question_passages(docs, asked).collect()}
    assert {(1, 7), (2, 7), (8, 7)} == set(got) - {(9, 7)}
    assert got[1, 7].same_values and not got[2, 7].same_values and got[1, 7].n_words == 24 and got[1, 7].first_word == 8
    left = dc.without_questions(docs, asked)
    assert {r.doc_id for r in left.select("doc_id").collect()} - {9} == {None, 3, 4, 5, 6, 7} and left.columns == docs.columns
    assert dc.question_passages(docs.limit(0), asked).count() == dc.question_passages(docs, asked.limit(0)).count() == 0


def test_the_broadcast_and_the_shuffle_agree(spark, monkeypatch):
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.concat(F.lit(own(1)), F.when(F.col("id") % 3 == 0, QUESTION)).alias("text"))
    asked = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    first = dc.question_passages(docs, asked).collect()
    monkeypatch.setattr(dc, "BROADCAST_WINDOWS", 0)
    assert sorted(first) == sorted(dc.question_passages(docs, asked).collect()) and len(first) == 10


def test_short_questions_are_found_inside_a_sentence(spark):
    asked = {1: "What is the largest city of northern Norway?", 2: "Who wrote the first opera?", 3: "Add 12 and 30 and 7 and 5 now.", 4: "Which river runs past Anna and Boris and Clara to the sea?"}
    texts = {n: f"On the first page they ask, {q} Then they go on." for n, q in asked.items()} | {5: "They say, Add 13 and 30 and 7 and 5 now.", 6: "Nobody wrote the first opera."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = dc.question_passages(docs, spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in got} == {(n, n, True) for n in asked}


def test_questions_full_of_numbers_are_found_with_their_own_values(spark):
    asked = {
        1: "Solve 3 x + 12 = 4 x - 7 and 5 y - 2 = 8 y + 1 and 6 z + 9 = 2 z - 3 for x, y and z.",
        2: "What is 12 + 45 + 78 + 23 + 56 + 89 + 34 + 67 + 90 + 11 + 22 + 33 + 44 + 55?",
        3: "12 is what percent of 60 and 15 of 75 and 18 of 90 and 21 of 105 and 24 of 120?",
        4: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17",
    }
    texts = {n: f"On some page they ask, {q} Then the text goes on as before." for n, q in asked.items()}
    texts |= {10 + n: t.replace("12", "13") for n, t in texts.items()} | {20: asked[2][20:], 21: asked[3]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = dc.question_passages(docs, spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(n, n) for n in asked} | {(21, 3)}


def test_every_quoted_question_is_found(spark):
    # made up at random from words, names, numbers and units
    rng = random.Random(4)
    kinds = [lambda: rng.choice(["how", "many", "the", "of", "train", "apples", "leaves", "then", "and", "left"]), lambda: str(rng.randrange(500)), lambda: rng.choice(["Anna", "Boris"]), lambda: f"{rng.randrange(9)} km"]
    asked = {n: " ".join(rng.choices(kinds, (6, rng.randrange(1, 12), 1, 1))[0]() for _ in range(rng.randrange(3, 40))) + "?" for n in range(150)}
    docs = spark.createDataFrame([(n, f"{own(n, 2)} Somebody asks, {q} {own(n + 500, 2)}") for n, q in asked.items()], "doc_id long, text string")
    got = dc.question_passages(docs, spark.createDataFrame(list(asked.items()), "item_id long, text string"))
    assert {(n, n) for n in asked} <= {(r.doc_id, r.item_id) for r in got.collect()}
