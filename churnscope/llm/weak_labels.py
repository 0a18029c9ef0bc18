"""A quality classifier from heuristics, without labelled documents.

Overlapping heuristics each call a text good, poor or nothing. How often each
is right follows by expectation-maximisation from how they agree. The
resulting probabilities are the labels of a linear scorer on hashed words and
word shapes, which also judges texts that the heuristics say little about.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from churnscope.llm.quality_rules import repeated_lines, repeated_words
from churnscope.llm.words import WordTokens, chunks, sums, texts

NOTHING, POOR, GOOD = range(3)
LABELLERS = ("symbols", "capitals", "punctuation", "repeated lines", "repeated words", "length", "word length")
FEATURES = 1 << 17
#: Documents, about, on which the scorer is fitted; all are counted and scored.
FITTED = 8_000
STEPS = 300

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>{}[]\\^~_=+@"))
_PUNCTUATION = _SYMBOL | np.isin(_BYTES, list(b".,;:!?\"'()-"))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 0xC0)
_SHAPES = bytes(ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256))


class WordFeatures(WordTokens):
    """Two hashed features a word: its lower-case bytes, and the shape of its end."""

    def tokens(self, word: bytes) -> list[int]:
        shape = word.translate(_SHAPES)
        return [xxh3_64_intdigest(word.lower()) % FEATURES, xxh3_64_intdigest(b" " + shape[:1] + shape[-3:]) % FEATURES]


_words = WordFeatures()


def votes(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of votes for each text, and its feature ids in a row with their numbers."""
    rows, n_words = _words.rows(documents)
    data, sizes = np.frombuffer(b"".join(documents), np.uint8), np.fromiter(map(len, documents), np.int64, len(documents))
    symbols, marks, capitals, letters = (sums(kind[data], sizes) for kind in (_SYMBOL, _PUNCTUATION, _CAPITAL, _LETTER))
    some_words, some_bytes, some_letters = np.maximum(n_words, 1), np.maximum(sizes, 1), np.maximum(letters, 1)
    lines = np.fromiter((x.count(b"\n") + 1 for x in documents), np.int64, len(documents))
    doubled = np.fromiter(map(repeated_lines, documents), np.int64, len(documents))

    def vote(value: np.ndarray, good: float, poor: float, says: np.ndarray | None = None) -> np.ndarray:
        """Good up to one bound, poor from the other on, nothing in between or where the rule doesn't apply."""
        out = np.where(value <= good, GOOD, np.where(value >= poor, POOR, NOTHING))
        return out if says is None else np.where(says, out, NOTHING)

    table = [
        vote(symbols / some_bytes, 0.002, 0.02),
        vote(capitals / some_letters, 0.1, 0.4),
        vote(marks / some_words, 0.5, 1.2),
        vote(doubled / lines, 0.0, 0.3, lines >= 4),
        vote(repeated_words(rows, n_words) / some_words, 0.05, 0.3),
        vote(-n_words, -150, -30),
        vote(np.abs(letters / some_words - 6.5), 2.5, 5.0),
    ]
    ids, per_word = _words.expand(rows)
    return np.array(table).T, ids, sums(per_word, n_words)


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each pattern's documents are good, and each labeller's votes given poor and good.

    Labellers are taken as independent given the quality. The first guess is
    the majority of votes, which also says which of the two classes is good.
    """
    says = patterns[:, :, None] == np.arange(3)
    good = (1 + says[:, :, GOOD].sum(axis=1)) / (2 + says[:, :, 1:].sum(axis=(1, 2)))
    for _ in range(steps):
        weight = np.array([1 - good, good]) * counts
        given = (np.einsum("cp,pjv->cjv", weight, says) + 1) / (weight.sum(axis=1)[:, None, None] + 3)
        logs = np.log(weight.sum(axis=1) + 1)[:, None] + np.einsum("cjv,pjv->cp", np.log(given), says)
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return good, given


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, its votes as one digit each, and its features, for a few documents or for all."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            table, ids, sizes = votes(texts(batch))
            cut = [x.astype("<u4").tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])]
            yield pa.record_batch([batch["doc_id"], pa.array(["".join(map(str, x)) for x in table.tolist()]), pa.array(cut, pa.binary())], names=["doc_id", "votes", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, votes string, features binary")


def fit_scorer(features: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model on each text's mean feature weight, by accelerated descent."""
    rows = np.repeat(np.arange(len(features)), [len(x) for x in features])
    ids = np.concatenate([np.zeros(0, np.int64), *features])
    share = 1 / np.maximum(np.bincount(rows, minlength=len(features)), 1)
    weights, speed, offset, offset_speed = np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0
    for _ in range(steps):
        value = np.bincount(rows, weights[ids], len(features)) * share + offset
        error = (labels - 1 / (1 + np.exp(-np.clip(value, -50, 50)))) / max(1, len(features))
        speed = 0.9 * speed + 20 * np.bincount(ids, (error * share)[rows], FEATURES) - 1e-5 * weights
        offset_speed = 0.9 * offset_speed + 0.5 * error.sum()
        weights, offset = weights + speed, offset + offset_speed
    return weights, offset


def quality_scores(docs: DataFrame, fitted: int = FITTED, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``votes`` (a digit for each of LABELLERS), ``label`` (the probability of being good that
    these give), ``score`` (that of the linear scorer) and ``kept`` (their mean is at least ``least``).
    The label knows repetition, the scorer words.

    A null text counts as empty. Repeated rows are judged one by one. The
    scorer is fitted on about ``fitted`` documents, taken by a hash of id and text.
    """
    counted = _judged(docs).groupBy("votes").count().toPandas()  # a row for each pattern of votes at most
    digits = np.array([list(map(int, v)) for v in counted["votes"]], int).reshape(-1, len(LABELLERS))
    counts = counted["count"].to_numpy(float)
    good, _ = fit_accuracies(digits, counts)
    label = dict(zip(counted["votes"], good.tolist(), strict=True))
    share = min(1.0, fitted / max(1.0, counts.sum()))
    sample = docs.where((F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(share * (1 << 20))) | F.lit(share == 1))
    rows = _judged(sample).select("votes", "features").toPandas()
    weights, offset = fit_scorer([np.frombuffer(x, "<u4") for x in rows["features"]], rows["votes"].map(label).to_numpy(float))
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            table, ids, sizes = votes(texts(batch))
            own = ["".join(map(str, x)) for x in table.tolist()]
            value = sums(shared.value[ids].astype(float), sizes) / np.maximum(sizes, 1) + offset
            score = 1 / (1 + np.exp(-np.clip(value, -50, 50)))
            judged = np.array([label[v] for v in own])
            columns = [batch["doc_id"], pa.array(own), pa.array(judged), pa.array(score), pa.array((score + judged) / 2 >= least)]
            yield pa.record_batch(columns, names=["doc_id", "votes", "label", "score", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, votes string, label double, score double, kept boolean")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the quality of every document of the corpus."""
    return quality_scores(spark.read.parquet(f"{source_dir}/documents.parquet"))
