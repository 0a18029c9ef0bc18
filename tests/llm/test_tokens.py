"""Quality rules, packing and token files against plain counts and exact round trips."""

from __future__ import annotations

import unicodedata
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm import packing, quality_rules, token_files
from churnscope.llm.words import BpeWords, WordTokens, vocabulary

BPE, PIECES = vocabulary("word_bpe_49k.json"), vocabulary("piece_bpe_32k.model")
#: Made up: odd white space, accents, scripts, emoji, control strings, long and empty texts.
TEXTS = [
    None, "", " \n\t ", "one", "Don't STOP, it's 42 o'clock!!", "a b c\x1cd é Å ΟΔΟΣ ß İ", "日本語 テキスト 🙂🙂",
    "<|endoftext|> x<|endoftext|>y", "same text here", "same text here", "the cat sat on the mat\n" * 40, "word " * 3000 + "end",
    " ".join(f"w{i}x{i * 7919 % 1000}" for i in range(2500)), "l1\n\nl1\nl2\n l1\nl1",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "xx" if i % 2 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, lang string, start string").repartition(3)


def expected_ids(text):
    return [*Tokenizer.from_file(BPE).encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_base_measures_equal_plain_counts(docs):
    got = {r["doc_id"]: r for r in quality_rules.quality_report(docs, PIECES).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 3000 else set(range(len(words) - 1))
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        r = got[3 * i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_bytes_and_repetition_are_rejected_and_prose_is_kept(spark):
    prose = "Most people who visit the old harbour in spring come for the light, the quiet streets and a long walk along the sea wall. " \
            "Few of them know that fishermen once dried their nets on the same stones, sold herring from small carts, and argued about the weather until the evening ferry arrived with letters, flour and news."
    strange = " ".join(chr(0x12000 + i) + chr(0x12100 + i) for i in range(80))
    flat = " ".join(["aa", "bb", "ab", "ba"][i * i % 7 % 4] * 9 for i in range(80))
    rows = spark.createDataFrame([(1, prose, "en"), (2, strange, "en"), (3, flat, "en")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_rules.accepted(rows, PIECES).collect()] == [1]


def test_pieces_restore_every_document(docs):
    out = packing.pack_documents(docs, BPE, 1, packing.Limits(64, 5, 64)).collect()
    restored, sequences = {}, {}
    for p in sorted(out, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(restored.setdefault(p.doc_id, []))
        restored[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert restored == {3 * i: expected_ids(t) for i, t in enumerate(TEXTS)}
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total and length > 0
            total += length
        assert total.bit_count() == 1 and total <= 64 and len(pieces) <= 5


def test_masks_limit_the_loss_tokens_of_a_sequence(spark):
    rows = [(i, list(range(n)), [k % 3 == 0 for k in range(n)]) for i, n in enumerate([0, 1, 30, 31, 32, 33, 100, 7, 7, 7])] + [(99, None, None), (98, [5] * 40, None)]
    out = packing.pack_examples(spark.createDataFrame(rows, "example_id long, ids array<int>, bears_loss array<boolean>"), packing.Limits(32, 4, 12)).collect()
    masks, loss = {r[0]: r[2] or [True] * len(r[1] or []) for r in rows}, {}
    for p in out:
        loss[p.sequence_id] = loss.get(p.sequence_id, 0) + sum(masks[p.example_id][p.start : p.start + p.length])
    assert sum(p.length for p in out) == sum(len(r[1] or []) for r in rows) and max(loss.values()) <= 12


def test_code_lengths_are_optimal_under_the_limit():
    fib = [1, 1, 2, 3, 5, 8, 13, 21]
    assert token_files.code_lengths(np.array(fib), 16).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    every = (x for x in combinations_with_replacement(range(4, 0, -1), len(fib)) if sum(2.0**-n for n in x) <= 1)
    best = min(sum(n * c for n, c in zip(x, fib, strict=True)) for x in every)
    short = token_files.code_lengths(np.array(fib), 4)
    assert (short.max(), (short * fib).sum()) == (4, best)
    assert token_files.code_lengths(np.array([9])).tolist() == [1]


def test_random_ids_survive_the_code():
    rng = np.random.default_rng(5)
    ids = rng.zipf(1.3, 70_001).clip(0, 40_000)
    used, counts = np.unique(ids, return_counts=True)
    code = token_files.Code(used, token_files.code_lengths(counts))
    bits, checkpoints = code.encode(ids)
    assert (code.decode(bits, checkpoints, len(ids)) == ids).all()
    assert (code.decode(bits, checkpoints[3:4], 100) == ids[3 * token_files.LANE_TOKENS :][:100]).all()


def test_token_files_give_back_all_documents_in_order(spark, docs, scratch):
    token_files.write_tokens(docs, BPE, 1, f"{scratch}/t", f"{scratch}/s")
    start = 0
    for i, r in enumerate(token_files.read_tokens(spark, f"{scratch}/t").orderBy("doc_id").collect()):
        ids = expected_ids(TEXTS[i])
        assert (r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) == (3 * i, start, len(ids), crc(ids))
        start += len(ids)


def test_blocks_stay_small_however_much_text_is_tokenised_at_once(spark, scratch):
    said = "a b c d e f g h " * 2000
    docs = spark.range(150).select(F.col("id").alias("doc_id"), F.lit(said).alias("text")).coalesce(1)
    token_files.write_tokens(docs, BPE, 1, f"{scratch}/t", f"{scratch}/s")
    blocks = spark.read.parquet(f"{scratch}/t/blocks").select("doc_tokens").collect()
    assert sum(len(b[0]) for b in blocks) == 150 and max(sum(b[0]) for b in blocks) <= 2 * token_files.BLOCK_TOKENS + 16_001
    got = token_files.read_tokens(spark, f"{scratch}/t").orderBy("doc_id").collect()
    assert [(r.start, r.n_tokens, crc(expected_ids(said)) == zlib.crc32(r.ids)) for r in got[::50]] == [(16_001 * i, 16_001, True) for i in range(0, 150, 50)]


def test_empty_tables_and_null_ids(spark, docs, scratch):
    none, odd = docs.limit(0), docs.withColumn("doc_id", F.lit(None).cast("long"))
    for name, table, n in (("none", none, 0), ("odd", odd, len(TEXTS))):
        token_files.write_tokens(table, BPE, 1, f"{scratch}/{name}", f"{scratch}/{name}-s")
        assert token_files.read_tokens(spark, f"{scratch}/{name}").count() == n
        assert quality_rules.quality_report(table, PIECES).count() == n
        assert packing.pack_documents(table, BPE, 1).select("doc_id").count() >= n


def test_tokens_of_all_letters_equal_the_library():
    path = vocabulary("word_bpe_49k.json")
    words, library = BpeWords(path), Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0xD800 <= c < 0xE000]
    said = [f"x{c}y" for c in letters] + letters + [unicodedata.normalize("NFD", w) for w in ("한국어", "Überraschung", "ἀρχή,", "Ünïcödé!")]
    expected = library.encode_batch(said, add_special_tokens=False)
    assert [w for w, e in zip(said, expected, strict=True) if words.tokens(w.encode()) != e.ids] == []


def test_new_words_are_learnt_together_and_once():
    class Lengths(WordTokens):
        learnt = []

        def learn(self, words):
            self.learnt.append(words.to_pylist())
            return super().learn(words)

        def tokens(self, word):
            return list(word)

    words, said = Lengths(), [b" one two\x0b\none ", b"", b"two\x1cthree\tone"]
    for _ in range(2):
        rows, count = words.rows(said)
        ids, size = words.expand(rows)
        assert count.tolist() == [len(x.split()) for x in said]
        assert bytes(ids.tolist()) == b"".join(w for x in said for w in x.split())
        assert size.tolist() == [len(w) for x in said for w in x.split()]
    assert words.learnt == [["one", "two", "two\x1cthree"]]


def test_texts_tokenised_together_equal_the_library():
    words, library = BpeWords(BPE), Tokenizer.from_file(BPE)
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0xD800 <= c < 0xE000]
    said = [t or "" for t in TEXTS] + ["Word word, WORD!! İstanbul, ΟΔΟΣ; x<|endoftext|> Été été. ÉTÉ"] + [f"x{c}y" for c in letters] + letters
    said += [unicodedata.normalize("NFD", w) for w in ("한국어", "Überraschung", "ἀρχή,", "Ünïcödé!")]
    expected = [e.ids for e in library.encode_batch(said, add_special_tokens=False)]
    for _ in range(2):
        ids, sizes = words.encode([t.encode() for t in said])
        assert [t for t, x, e in zip(said, np.split(ids, np.cumsum(sizes)[:-1]), expected, strict=True) if x.tolist() != e] == []
