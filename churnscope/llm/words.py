"""Words and their tokens inside Arrow tasks.

A word is a run of bytes other than ASCII white space, which is what
``bytes.split()`` returns. None of the supported tokenizers joins text across
white space, so a word's tokens can be looked up once per worker and reused.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Text handled at once in a task; one document may exceed it.
CHUNK_BYTES = 2 << 20
#: Distinct words whose tokens a worker remembers.
REMEMBERED = 600_000


def chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that their ``text`` holds about ``limit`` bytes each."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, stop - start)


def texts(batch: pa.RecordBatch) -> list[bytes]:
    """The batch's texts as UTF-8; null counts as empty."""
    return [x or b"" for x in batch["text"].cast(pa.large_binary()).to_pylist()]


class WordTokens:
    """The distinct words seen, with the token ids of each."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def tokens(self, word: bytes) -> list[int]:
        raise NotImplementedError

    def learn(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of new words in a row, and the number of tokens of each word."""
        return joined([self.tokens(w) for w in words.view(pa.large_binary()).to_numpy(zero_copy_only=False)])

    def look_up(self, words: pa.LargeStringArray) -> np.ndarray:
        """Row number of every word; all that are new are learnt together."""
        before = len(self.words)
        found = pa.concat_arrays([self.words, words]).dictionary_encode()  # known words are distinct, so they keep their rows
        if len(found.dictionary) > before:
            ids, count = self.learn(found.dictionary[before:])
            self.words = found.dictionary
            self.ids, self.ends = np.concatenate((self.ids, ids)), np.concatenate((self.ends, self.ends[-1] + np.cumsum(count)))
        return found.indices.to_numpy(zero_copy_only=False)[before:].astype(np.int64)

    def rows(self, documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Row number of every word, and the number of words of every text."""
        if len(self.words) > REMEMBERED:
            self.forget()
        split = pc.ascii_split_whitespace(pa.array(documents, pa.large_binary()).view(pa.large_string()))
        words = split.flatten()
        filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at an end leaves an empty part
        return self.look_up(words.filter(pa.array(filled))), sums(filled, pc.list_value_length(split).to_numpy(zero_copy_only=False))

    def expand(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the given words, and the number of tokens of each word."""
        count = self.ends[rows + 1] - self.ends[rows]
        return self.ids[places(self.ends[rows], count)], count

    def encode(self, documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each text."""
        rows, words = self.rows(documents)
        ids, count = self.expand(rows)
        return ids, sums(count, words)


def joined(tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the length of each list."""
    return np.fromiter(chain.from_iterable(tokens), np.uint32), np.fromiter(map(len, tokens), np.int64, len(tokens))


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs with the given starts and sizes."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``sizes`` consecutive values; an empty run gives 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class BpeParts(WordTokens):
    """Tokens of lower-case runs of letters and of runs of punctuation, which the vocabulary's rules leave whole."""

    def __init__(self, whole: Tokenizer) -> None:
        from tokenizers.pre_tokenizers import WhitespaceSplit

        super().__init__()
        self.model = type(whole)(whole.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        tokens = whole.get_vocab()
        self.last = np.zeros(max(tokens.values()) + 1, bool)
        self.last[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        #: Byte-level vocabularies write each byte as one printable character; here spaces part the runs.
        self.letters = np.arange(256, dtype="<u4")
        self.letters[hidden] = 256 + np.arange(len(hidden))
        self.letters[32] = 32

    def forget(self) -> None:
        self.words = pa.array([""], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def learn(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        text = " ".join(words.to_numpy(zero_copy_only=False))
        if not text.isascii():
            text = self.letters[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.last[ids])
        if len(ends) < len(words):  # the vocabulary lacks a letter
            return joined([[t.id for t in self.model.model.tokenize(x)] for x in text.split(" ")])
        return ids, np.diff(ends, prepend=-1)


class BpeWords(WordTokens):
    """Tokens by a vocabulary file of the ``tokenizers`` library with word-end BPE."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.parts = BpeParts(self.whole)

    def tokens(self, word: bytes) -> list[int]:
        return self.whole.encode(word.decode(), add_special_tokens=False).ids

    def learn(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Letters with or without punctuation after them are tokenised as two parts, all other words whole."""
        if len(self.parts.words) > REMEMBERED:
            self.parts.forget()
        core = pc.utf8_rtrim(words, string.punctuation)
        plain = pc.ascii_is_alpha(core).to_numpy(zero_copy_only=False).copy()
        foreign = np.flatnonzero(~pc.string_is_ascii(core).to_numpy(zero_copy_only=False))
        plain[foreign] = [x.isalpha() and "Σ" not in x and "İ" not in x and is_normalized("NFC", x) for x in core.take(pa.array(foreign)).to_numpy(zero_copy_only=False)]
        plain &= ~pc.match_substring(words, "<|").to_numpy(zero_copy_only=False)
        simple, other = np.flatnonzero(plain), np.flatnonzero(~plain)
        said, size = words.take(pa.array(simple)), pc.binary_length(core).to_numpy(zero_copy_only=False)[simple]
        length = pc.binary_length(said).to_numpy(zero_copy_only=False)
        begin = np.cumsum(length) - length
        cuts = np.append(np.stack((begin, begin + size), axis=1).ravel(), length.sum())
        parts = pa.LargeStringArray.from_buffers(2 * len(said), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer("".join(said.to_numpy(zero_copy_only=False)).encode()))
        part_ids, part_count = self.parts.expand(self.parts.look_up(pc.utf8_lower(parts)))
        other_ids, other_count = super().learn(words.take(pa.array(other)))
        count = np.zeros(len(words), np.int64)
        count[simple], count[other] = part_count.reshape(-1, 2).sum(axis=1), other_count
        ids, start = np.zeros(count.sum(), np.uint32), np.cumsum(count) - count
        ids[places(start[simple], count[simple])], ids[places(start[other], other_count)] = part_ids, other_ids
        return ids, count


class PieceWords(WordTokens):
    """Tokens by a ``sentencepiece`` model with byte fallback."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.IsByte(i) for i in range(self.model.vocab_size())])

    def tokens(self, word: bytes) -> list[int]:
        return self.model.encode(word.decode(), num_threads=1)


@lru_cache(maxsize=1)
def _remembered(kind: type[WordTokens], path: str) -> WordTokens:
    """The vocabulary that this worker used last, kept from task to task."""
    return kind(path)


def bpe_words(path: str) -> BpeWords:
    return _remembered(BpeWords, path)


def piece_words(path: str) -> PieceWords:
    return _remembered(PieceWords, path)


def unused(table: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table doesn't have."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
