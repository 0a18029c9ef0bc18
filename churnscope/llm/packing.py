"""Pack examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. An
example goes where the dot product of what it needs and what is left is
largest, so that it takes what a sequence has plenty of. What fits nowhere
whole is cut. A sequence that closes short is cut into powers of two, which
need no padding. Each task packs its own rows and keeps few sequences open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import bpe_words, chunks, texts, vocabulary


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` and after of one example, and how many of each prefix bear loss."""

    example: Any
    start: int
    ids: np.ndarray
    loss: np.ndarray
    example_tokens: int

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(self.loss[-1] - self.loss[0])

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.example, self.start, self.ids[:at], self.loss[: at + 1], self.example_tokens),
            Piece(self.example, self.start + at, self.ids[at:], self.loss[at:], self.example_tokens),
        )


def whole(example: Any, ids: np.ndarray, bears_loss: np.ndarray | None = None) -> Piece:
    """An example as one piece; without a mask every token bears loss."""
    loss = np.arange(len(ids) + 1) if bears_loss is None else np.concatenate(([0], np.cumsum(bears_loss)))
    return Piece(example, 0, ids, loss, len(ids))


class Packer:
    """Places pieces in at most ``open_at_once`` sequences; hands out those that close."""

    def __init__(self, limits: Limits, open_at_once: int = 32) -> None:
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.left = np.tile(self.most, (open_at_once, 1))
        self.bins: list[list[Piece]] = [[] for _ in range(open_at_once)]

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids):
            need = np.array(piece.needs())
            match = self.left / self.most @ (need / self.most)
            fits = (self.left >= need).all(axis=1)
            k = int(np.argmax(np.where(fits, match, -1)) if fits.any() else np.argmin(self.left[:, 0]))
            rest = None
            if not fits[k]:
                tokens, _, loss = self.left[k]
                at = min(tokens, int(np.searchsorted(piece.loss, piece.loss[0] + loss, "right")) - 1)
                piece, rest = piece.cut(at)
            if len(piece.ids):
                self.bins[k].append(piece)
                self.left[k] -= piece.needs()
            if rest is not None or not self.left[k].all():
                yield from self.close(k)
            if rest is None:
                return
            piece = rest

    def close(self, k: int) -> Iterator[list[Piece]]:
        pieces, self.bins[k], self.left[k] = self.bins[k], [], self.most
        yield from powers(pieces, int(self.most[0]))

    def finish(self) -> Iterator[list[Piece]]:
        """Close all: one sequence after the other is filled from those still open."""
        pieces, self.bins = [p for b in self.bins for p in b], [[]]
        self.left = self.most[None].copy()
        for piece in pieces:
            yield from self.add(piece)
        yield from self.close(0)


def powers(pieces: list[Piece], full: int) -> Iterator[list[Piece]]:
    """The pieces as one full sequence, or as sequences whose lengths are powers of two."""
    total = sum(len(p.ids) for p in pieces)
    while total:
        room = full if total == full else 1 << total.bit_length() - 1
        total -= room
        out = []
        while room:
            piece, rest = pieces[0].cut(min(room, len(pieces[0].ids)))
            out.append(piece)
            room -= len(piece.ids)
            pieces = [rest, *pieces[1:]] if len(rest.ids) else pieces[1:]
        yield out


PIECES = "start long, length long, example_tokens long, sequence_id long, offset long, ids binary"


def packed(examples: Iterable[Piece], limits: Limits, kind: pa.DataType, name: str) -> Iterator[pa.RecordBatch]:
    """Rows of PIECES for one task's examples; sequence ids differ between tasks."""
    packer, number, rows = Packer(limits), TaskContext.get().partitionId() << 33, []

    def sequences() -> Iterator[list[Piece]]:
        for example in examples:
            yield from packer.add(example)
        yield from packer.finish()

    def batch() -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 5, pa.binary()]
        names = [name, *(x.split()[0] for x in PIECES.split(", "))]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    for sequence in sequences():
        offset = 0
        for p in sequence:
            rows.append((p.example, p.start, len(p.ids), p.example_tokens, number, offset, p.ids.astype("<u4").tobytes()))
            offset += len(p.ids)
        number += 1
        if len(rows) >= 2000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack tokenised examples: ``example_id``, ``ids`` and ``bears_loss`` (arrays of equal length).

    Returns one row for each piece. An example with null or no ids gives none;
    a null mask means that every token bears loss. Repeated rows are packed
    each on their own.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for b in batches:
                for example, ids, loss in zip(*(b[c].to_pylist() for c in ("example_id", "ids", "bears_loss")), strict=True):
                    yield whole(example, np.array(ids or [], np.uint32), None if loss is None else np.array(loss, bool))

        return packed(pieces(), limits, pa.int64(), "example_id")

    columns = [F.col("example_id").cast("long"), "ids", "bears_loss"]
    return examples.select(*columns).mapInArrow(task, f"example_id long, {PIECES}")


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and pack them; every token bears loss.

    A null or empty text is packed as its end token alone.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for b in chunks(batches):
                ids, sizes = bpe_words(vocabulary_path).encode(texts(b))
                for doc, own in zip(b["doc_id"].to_pylist(), np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
                    yield whole(doc, np.append(own, np.uint32(end_id)))

        return packed(pieces(), limits, pa.int64(), "doc_id")

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, f"doc_id long, {PIECES}")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum in place of its ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the whole corpus into training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return piece_digests(pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1))
