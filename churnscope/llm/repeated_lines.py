"""Removal of passages of several lines that stand earlier in the corpus too.

Every line with words starts a chunk. A passage is two neighbouring chunks, or
more if the lines are short. Passages overlap: from each line the shortest one
forwards and the shortest one back are compared, so that all lines of a longer
repetition are covered, wherever it starts. Of equal passages the first in the
corpus stays. They are equal if their 160-bit cryptographic digests are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import chunks, texts, unused

#: Shorter passages say too little to be called a repetition.
MIN_BYTES = 80

_WORDS_OF_LINE = re.compile(rb"\S(?:[^\n]*\S)?")


def line_chunks(text: bytes) -> list[list[bytes]]:
    """The text's lines, with their line ends: each line with words, and the blank ones after it.

    Blank lines at the start belong to the first chunk.
    """
    out: list[list[bytes]] = []
    worded = False
    *ended, last = text.split(b"\n")
    for line in [x + b"\n" for x in ended] + [last] * bool(last):
        own = not line.isspace()
        if not out or (own and worded):
            out.append([])
        out[-1].append(line)
        worded |= own
    return out


def passages(text: bytes) -> list[tuple[int, int, bytes]]:
    """First and last chunk of each passage, and its digest."""
    spans = np.array([m.span() for m in _WORDS_OF_LINE.finditer(text)], np.int64).reshape(-1, 2)
    start, end, n = spans[:, 0], spans[:, 1], np.arange(len(spans))
    last = np.maximum(n + 1, np.searchsorted(end, start + MIN_BYTES))
    first = np.minimum(n - 1, np.searchsorted(start, end - MIN_BYTES, "right") - 1)
    found = {*zip(n[last < len(n)].tolist(), last[last < len(n)].tolist(), strict=True), *zip(first[first >= 0].tolist(), n[first >= 0].tolist(), strict=True)}
    return [(a, b, blake2b(text[start[a] : end[b]], digest_size=20).digest()) for a, b in found]


def _passage_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``last`` (the passage's first and last chunk) and ``digest``."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [(d, *p) for d, t in zip(batch["doc_id"].to_pylist(), texts(batch), strict=True) for p in passages(t)]
            if found:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=["doc_id", "n", "last", "digest"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(task, "doc_id long, n int, last int, digest binary")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``chunks``: the numbers of its chunks in passages that stand earlier in the corpus.

    Where a passage overlaps its own first copy, that copy's chunks stay.
    """
    place, rows = F.struct("doc_id", "n"), _passage_rows(docs)
    repeated = rows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    after_first = F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.n") + F.col("last") - F.col("n") + 1)
    gone = F.sequence(F.greatest("n", after_first), "last")
    return (rows.join(repeated, "digest").where(place > F.col("first"))
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(gone))).alias("chunks")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and the long ``removed_lines``; repeated passages are cut from ``text``.

    A null text stays null, an empty one empty. Rows without id stay as they
    are. Rows with equal ids count as one document, whose first copy of a
    passage stays in each. A column ``removed_lines`` of the input is replaced.
    """
    docs = docs.drop("removed_lines")
    owner, drops = unused(docs, "owner"), unused(docs, "drops")
    repeated = repeated_chunks(docs).withColumnsRenamed({"doc_id": owner, "chunks": drops})
    listed = docs.join(repeated, F.col("doc_id").cast("long") == F.col(owner), "left")
    names, place = docs.columns, docs.columns.index("text")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks([whole]):
                kept, removed = [], []
                for text, given, drop in zip(texts(batch), batch["text"].is_null().to_pylist(), batch[drops].to_pylist(), strict=True):
                    parts = line_chunks(text) if drop else []
                    gone = set(drop or ())
                    kept.append(None if given else b"".join(x for n, c in enumerate(parts) if n not in gone for x in c).decode() if drop else text.decode())
                    removed.append(sum(len(c) for n, c in enumerate(parts) if n in gone))
                columns = [*batch.columns[:-1], pa.array(removed, pa.int64())]
                columns[place] = pa.array(kept, batch["text"].type)
                yield pa.record_batch(columns, names=[*names, "removed_lines"])

    return listed.select(*names, drops).mapInArrow(task, docs.withColumn("removed_lines", F.lit(None).cast("long")).schema)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut passages of lines from every document that stand earlier in the corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeated_lines(docs.select("doc_id", "text"))
