"""Quality rules on tokeniser fertility.

Text that a public vocabulary was not made for falls apart into many short
tokens or single bytes; text without content repeats few tokens. Both show in
three measures of a document's tokens, each held against a band for the
document's language, or for its script where the language has no band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.words import PieceWords, chunks, piece_words, sums, texts, vocabulary


@dataclass(frozen=True)
class Band:
    """Accepted characters per token, share of byte tokens and bits of entropy per token."""

    min_chars: float
    max_chars: float
    max_bytes: float = 0.05
    min_entropy: float = 4.5


#: By the value of ``lang``.
LANGUAGES = {"en": Band(1.8, 7.0), "de": Band(1.8, 7.0), "fr": Band(1.65, 7.0), "es": Band(1.65, 7.0)}
#: By the script of most letters, for all other languages.
SCRIPTS = {
    "latin": Band(1.5, 8.0),
    "greek or cyrillic": Band(1.0, 6.0, 0.2),
    "other": Band(0.3, 6.0, 0.7),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, chars_per_token double, byte_share double, token_entropy double, kept boolean"
)

_BYTES = np.arange(256)
_STARTS_CHARACTER = (_BYTES & 0xC0) != 0x80
_IN_WORD = _STARTS_CHARACTER & ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_LATIN = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 128) | (_BYTES >= 0xC3) & (_BYTES <= 0xC9)
_GREEK_CYRILLIC = (_BYTES >= 0xCD) & (_BYTES <= 0xD3)
_OTHER = _BYTES >= 0xD4


def repeated_words(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per document, its words in three-word windows that it has twice or more."""
    document = np.repeat(np.arange(len(words)), words)
    if len(rows) < 3:
        return np.zeros(len(words), np.int64)
    _, pair = np.unique(rows[:-1] << 32 | rows[1:], return_inverse=True)
    window = pair[:-1] << 32 | rows[2:]
    inside = np.flatnonzero(document[:-2] == document[2:])
    inside = inside[np.argsort(window[inside], kind="stable")]
    same = (window[inside][1:] == window[inside][:-1]) & (document[inside][1:] == document[inside][:-1])
    again = inside[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(inside) else inside
    covered = np.zeros(len(rows), bool)
    for k in range(3):
        covered[again + k] = True
    return sums(covered, words)


def repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def entropy(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bits per token of each document's own distribution of tokens."""
    key = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    count = np.diff(first, append=len(key))
    by = np.bincount(key[first] >> 32, count * np.log2(count), len(sizes))
    some = np.maximum(sizes, 1)
    return np.log2(some) - by / some


def measure(documents: list[bytes], languages: list[str | None], words: PieceWords) -> list[np.ndarray]:
    """The columns of MEASURES for some documents."""
    rows, n_words = words.rows(documents)
    ids, per_word = words.expand(rows)
    n_tokens = sums(per_word, n_words)
    data, sizes = np.frombuffer(b"".join(documents), np.uint8), np.fromiter(map(len, documents), np.int64, len(documents))
    word_chars, symbols, latin, greek, other = (sums(kind[data], sizes) for kind in (_IN_WORD, _SYMBOL, _LATIN, _GREEK_CYRILLIC, _OTHER))
    repeats = repeated_words(rows, n_words)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
    some = np.maximum(n_tokens, 1)
    chars, byte_share, bits = word_chars / some, sums(words.is_byte[ids], n_tokens) / some, entropy(ids, n_tokens)
    script = np.array(list(SCRIPTS))[np.argmax([latin, greek, other], axis=0)]
    bands = [LANGUAGES.get(x) or SCRIPTS[y] for x, y in zip(languages, script, strict=True)]
    least, most, bytes_, flat = (np.array([getattr(b, k) for b in bands], float) for k in ("min_chars", "max_chars", "max_bytes", "min_entropy"))
    kept = ~failed & (chars >= least) & (chars <= most) & (byte_share <= bytes_) & (bits >= flat)
    lines = np.fromiter(map(repeated_lines, documents), np.int64, len(documents))
    return [n_words, word_chars, symbols, lines, repeats, failed, chars, byte_share, bits, kept]


def _measured(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in chunks(batches):
        languages = batch["lang"].to_pylist() if "lang" in batch.schema.names else [None] * len(batch)
        yield batch, measure(texts(batch), languages, piece_words(path))


def quality_report(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, the measures of its text and whether the rules keep it.

    A null or empty text has no words and fails; a null language is judged by
    script. Repeated rows are judged one by one, each with the same result.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in _measured(batches, vocabulary_path):
            names = ["doc_id", *(x.split()[0] for x in MEASURES.split(", "))]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns)], names=names)

    wanted = [x for x in ("doc_id", "text", "lang") if x in docs.columns]
    return docs.select(*wanted).mapInArrow(task, f"doc_id {dict(docs.dtypes)['doc_id']}, {MEASURES}")


def accepted(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in _measured(batches, vocabulary_path):
            yield batch.filter(pa.array(columns[-1]))

    return docs.mapInArrow(task, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    return quality_report(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary("piece_bpe_32k.model"))
