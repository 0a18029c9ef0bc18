"""Token ids of a corpus in compressed files, in the order of its documents.

Ids are written in a canonical Huffman code whose lengths come from the counts
over the whole corpus. A folder holds two Parquet tables:

* ``codes``: the code length of each id that occurs; the codes follow from them.
* ``blocks``: whole documents, about BLOCK_TOKENS tokens a row, with the number
  of tokens before it in its part. A block can be
  decoded without any other, and from each of its checkpoints: the bit offsets
  of every LANE_TOKENS-th token.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import bpe_words, chunks, texts, vocabulary
from churnscope.session import new_run_dir

MAX_BITS = 16
BLOCK_TOKENS = 1 << 18
LANE_TOKENS = 128
#: Text tokenised at once in a task, in which each distinct word is looked up once.
TEXT_BYTES = 8 << 20

BLOCKS = "part int, before long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, bits binary"


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code of at most ``limit`` bits, by package-merge."""
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} ids don't fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    levels, packages = [], leaves[:0]
    for _ in range(limit):
        merged = np.concatenate((leaves, packages))
        rank = np.argsort(merged, kind="stable")
        levels.append(np.cumsum(rank >= len(leaves)))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(len(leaves), np.int64), 2 * len(leaves) - 2
    for level in reversed(levels):
        if taken <= 0:
            break
        from_packages = int(level[taken - 1])
        lengths[: taken - from_packages] += 1
        taken = 2 * from_packages
    out = np.empty_like(lengths)
    out[order] = np.maximum(lengths, 1)
    return out


class Code:
    """The canonical code of some ids: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        steps = np.int64(1) << (MAX_BITS - lengths)
        first = np.cumsum(steps) - steps
        self.length, self.code = np.zeros((2, ids.max(initial=0) + 1), np.int64)
        self.length[ids], self.code[ids] = lengths, first >> (MAX_BITS - lengths)
        #: By the next MAX_BITS bits: the id they begin with, and its length.
        self.id_at, self.length_at = np.zeros((2, 1 << MAX_BITS), np.int64)
        self.length_at += 1
        self.id_at[: steps.sum()], self.length_at[: steps.sum()] = np.repeat(ids, steps), np.repeat(lengths, steps)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the checkpoints."""
        length = self.length[ids]
        end = np.cumsum(length)
        at = end - length
        if not len(ids):
            return b"", at
        pair = self.code[ids].astype(np.uint64) << (64 - (at & 31) - length).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(end[-1] >> 5) + 2, np.uint64)
        both = np.bitwise_or.reduceat(pair, first)
        out[word[first]] |= both >> np.uint64(32)
        out[word[first] + 1] |= both & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[: (int(end[-1]) + 7) // 8], at[::LANE_TOKENS]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """All ids of a block; its checkpoints are followed side by side."""
        data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.int64)
        window = data[:-3] << 16 | data[1:-2] << 8 | data[2:-1]
        at, out = np.array(checkpoints, np.int64), np.empty((LANE_TOKENS, len(checkpoints)), np.uint32)
        for row in out:
            ahead = window[np.minimum(at >> 3, len(window) - 1)] >> (8 - (at & 7)) & 0xFFFF
            row[:] = self.id_at[ahead]
            at += self.length_at[ahead]
        return out.T.ravel()[:count]


def _planes(ids: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compress better."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _tokenise(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """Blocks of documents in ascending order, still uncompressed, with a task's counts in its last row."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, counts = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("ids", pa.binary()), ("counts", pa.list_(pa.int64()))])
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def rows(counted: list[int] | None) -> pa.RecordBatch:
            doc_ids = [d for x in held for d in x[0]]
            ids, sizes = (np.concatenate([x[k] for x in held]) if held else np.zeros(0, np.int64) for k in (1, 2))
            held.clear()
            return pa.record_batch([[part], [before], [doc_ids], [sizes], [_planes(ids)], [counted]], schema=schema)

        for batch in chunks(batches, TEXT_BYTES):
            ids, sizes = bpe_words(vocabulary_path).encode(texts(batch))
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            seen = np.bincount(ids, minlength=len(counts))
            seen[: len(counts)] += counts
            counts = seen
            doc_ids, ends = batch["doc_id"].to_pylist(), np.cumsum(sizes)
            cuts = np.flatnonzero(np.diff(ends // BLOCK_TOKENS, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                held.append((doc_ids[a:b], ids[ends[a] - sizes[a] : ends[b - 1]], sizes[a:b]))
                size = sum(len(x[1]) for x in held)
                if size >= BLOCK_TOKENS:
                    yield rows(None)
                    before += size
        yield rows(counts.tolist())

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(task, "part int, before long, doc_ids array<long>, doc_tokens array<long>, ids binary, counts array<long>")


def write_tokens(docs: DataFrame, vocabulary_path: str, end_id: int, folder: str, scratch: str) -> None:
    """Write the ids of every document, each followed by ``end_id``, to ``folder``.

    A null or empty text is its end id alone. Documents with equal ids are all
    written, in the order of their texts; a null id comes first. An empty table
    gives files without documents.
    """
    spark = docs.sparkSession
    _tokenise(docs, vocabulary_path, end_id).write.option("compression", "zstd").parquet(scratch)
    plain = spark.read.parquet(scratch)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                own = counts.values.to_numpy(zero_copy_only=False)
                total, own = (own.copy(), total) if len(own) > len(total) else (total, own)
                total[: len(own)] += own
        ids = np.flatnonzero(total)
        yield pa.record_batch([ids, total[ids]], names=["id", "n"])

    counted = plain.select("counts").where("counts is not null").mapInArrow(add, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = counted.toPandas().sort_values("id")  # a row for each id of the vocabulary at most
    ids, lengths = found["id"].to_numpy(np.int64), code_lengths(found["n"].to_numpy(np.int64))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)), "id long, length int").coalesce(1).write.parquet(os.path.join(folder, "codes"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for k in range(len(batch)):
                bits, checkpoints = code.encode(_from_planes(batch["ids"][k].as_py()))
                row = batch.slice(k, 1)
                yield pa.record_batch([*(row[c] for c in ("part", "before", "doc_ids", "doc_tokens")), pa.array([checkpoints.tolist()], pa.list_(pa.int64())), pa.array([bits])], names=[x.split()[0] for x in BLOCKS.split(", ")])

    plain.drop("counts").mapInArrow(encode, BLOCKS).write.parquet(os.path.join(folder, "blocks"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (the tokens of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    codes = spark.read.parquet(os.path.join(folder, "codes")).toPandas()
    ids, lengths = codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64)
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + tokens).alias("n")).orderBy("part").collect()  # a row for each file
    starts = {r["part"]: start for r, start in zip(parts, accumulate((r["n"] for r in parts), initial=0), strict=False)}

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for row in range(len(batch)):
                part, before, doc_ids, sizes, checkpoints, bits = (batch[c][row].as_py() for c in range(6))
                own = code.decode(bits, checkpoints, sum(sizes)).astype("<u4").tobytes()
                ends = np.cumsum(sizes, dtype=np.int64)
                cut = [own[4 * (e - n) : 4 * e] for e, n in zip(ends, sizes, strict=True)]
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts[part] + before + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(cut, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(task, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and give each document's place and checksum."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), new_run_dir(spark, "tokens")
    write_tokens(docs, vocabulary("word_bpe_49k.json"), 1, folder, f"{folder}-plain")
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
