"""Removal of passages that a document with a smaller id has word for word.

A passage repeats where a window of words does. Each window is named by the
smallest hash among its four-word groups, its anchor, and by a checksum of
all its words. Neighbouring windows mostly share their anchor, so they travel
together: one exchange by anchor brings equal windows into one task at a few
bytes each. Windows that repeat within a task's own documents are settled
before it, so that a passage found everywhere is sent once a batch.

This happens twice. First all windows meet with a short checksum, which finds
every repeated window and, by chance, some others. Only those found meet again,
with two independent 64-bit hashes of their words, which decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from churnscope.llm.words import chunks, texts

WINDOW = 13
ANCHOR = 4
BATCH_BYTES = 8 << 20

_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_TYPES = {"sizes": np.uint8, "docs": np.int64, "starts": np.uint32, "found_docs": np.int64, "found_starts": np.uint32}
#: What windows are compared by at first, and what decides.
_SHORT, _WHOLE = {"checks": np.uint32}, {"wholes": np.uint64, "seconds": np.uint64}


def _hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A well-mixed hash of every ``length`` consecutive words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        out = out * _ODD + words[k : k + len(out)]
    out = (out ^ out >> np.uint64(31)) * _MIX
    return out ^ out >> np.uint64(29)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _repeats(docs: np.ndarray, *keys: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Whether a row with the same keys has a smaller document id, or with ``first_too`` any other."""
    order = np.lexsort((docs, *keys))
    new = np.zeros(len(docs), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    out = np.empty(len(docs), bool)
    group, ordered = np.cumsum(new) - 1, docs[order]
    largest = ordered[np.append(new[1:], True)[: len(docs)]][group] if first_too else ordered
    out[order] = largest > ordered[new][group]
    return out


def _listed(starts: list[list[bytes]], sizes: np.ndarray, window: int) -> np.ndarray:
    """Which words of all documents start a listed window."""
    out = np.zeros(sizes.sum(), bool)
    for parts, size, end in zip(starts, sizes, np.cumsum(sizes), strict=True):
        own = np.frombuffer(b"".join(parts), "<u4").astype(np.int64)
        out[end - size + own[own + window <= size]] = True
    return out


def _send(docs: DataFrame, window: int, buckets: int, batch_bytes: int, decide: bool) -> DataFrame:
    """Each batch's windows by bucket of their anchor, and those found so far; to ``decide``, only windows in ``starts``."""
    checks = _WHOLE if decide else _SHORT
    types = _TYPES | checks

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (b.filter(pc.is_valid(b["starts"])) for b in batches) if decide else batches
        for batch in chunks(wanted, batch_bytes):
            ids, split = batch["doc_id"].to_numpy(), [t.split() for t in texts(batch)]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            words = np.fromiter((xxh3_64_intdigest(w) for s in split for w in s), np.uint64, sizes.sum())
            if len(words) < window:
                continue
            row = np.repeat(np.arange(len(ids)), sizes)
            inside = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :])
            if decide:
                inside = inside[_listed(batch["starts"].to_pylist(), sizes, window)[inside]]
            start = (inside - (np.cumsum(sizes) - sizes)[row[inside]]).astype(np.uint32)
            doc, whole = ids[row[inside]], _hashes(words, window)[inside]
            anchor = _lowest(_hashes(words, min(ANCHOR, window)), window - min(ANCHOR, window) + 1)[inside]
            if decide:
                again = np.fromiter((xxh3_64_intdigest(w, 1) for s in split for w in s), np.uint64, len(words))
                values = {"wholes": whole, "seconds": _hashes(again, window)[inside]}
            else:
                values = {"checks": (whole >> np.uint64(32)).astype(np.uint32)}
            known = _repeats(doc, *values.values(), anchor)
            found = known if decide else _repeats(doc, *values.values(), anchor, first_too=True)
            doc_found, start_found = doc[found], start[found]
            doc, start, anchor = doc[~known], start[~known], anchor[~known]
            new = np.ones(len(doc), bool)
            new[1:] = (np.diff(anchor) != 0) | (np.diff(doc) != 0) | (np.diff(start.astype(np.int64)) != 1)
            first = np.flatnonzero(new)
            first = np.sort(np.concatenate([np.arange(a, b, 255) for a, b in zip(first, np.append(first[1:], len(doc)), strict=True) if b - a > 255] + [first[np.diff(first, append=len(doc)) <= 255]])) if len(first) else first
            size, bucket = np.diff(first, append=len(doc)), (anchor[first] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket_found = doc_found % buckets
            order_found = np.argsort(bucket_found, kind="stable")
            by_bucket = np.argsort(np.repeat(bucket, size), kind="stable")
            runs = {"sizes": size[order], "docs": doc[first][order], "starts": start[first][order]}
            gone = {"found_docs": doc_found[order_found], "found_starts": start_found[order_found]}
            n_runs, n_checks, n_found = np.bincount(bucket, minlength=buckets), np.bincount(bucket, size, buckets).astype(np.int64), np.bincount(bucket_found, minlength=buckets)
            cut = {k: _cut(v, n_runs, types[k]) for k, v in runs.items()} | {k: _cut(v[~known][by_bucket], n_checks, checks[k]) for k, v in values.items()} | {k: _cut(v, n_found, types[k]) for k, v in gone.items()}
            out = pa.record_batch([pa.array(range(buckets), pa.int32()), *(pa.array(cut[k], pa.binary()) for k in types)], names=["bucket", *types])
            yield out.filter(pa.array(n_runs + n_found > 0))

    return docs.mapInArrow(task, ", ".join(["bucket int", *(f"{k} binary" for k in types)]))


def _cut(values: np.ndarray, sizes: np.ndarray, kind: type) -> list[bytes]:
    values, ends = values.astype(kind), np.cumsum(sizes)
    return [values[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)]


def _meet(docs: DataFrame, window: int, batch_bytes: int, decide: bool) -> DataFrame:
    """``owner`` (a document) and ``starts``, lists of little-endian 32-bit word numbers, of windows found.

    To ``decide``, these are the windows that a smaller id has; before, at
    least all that several documents have.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checks = _WHOLE if decide else _SHORT

    def settle(table: pa.Table) -> pa.Table:
        x = {k: np.frombuffer(b"".join(table[k].to_pylist()), t) for k, t in (_TYPES | checks).items()}
        sizes = x["sizes"].astype(np.int64)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        doc = np.repeat(x["docs"], sizes)
        gone = _repeats(doc, *(x[k] for k in checks), first_too=not decide)
        doc = np.concatenate((doc[gone], x["found_docs"]))
        start = np.concatenate(((np.repeat(x["starts"], sizes) + within)[gone], x["found_starts"])).astype("<u4")
        order = np.argsort(doc, kind="stable")
        doc, start = doc[order], start[order]
        first = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1))
        return pa.table({"doc_id": pa.array(doc[first], pa.int64()), "starts": pa.array([s.tobytes() for s in np.split(start, first[1:])] if len(first) else [], pa.binary())})

    found = _send(docs, window, buckets, batch_bytes, decide).groupBy("bucket").applyInArrow(settle, "doc_id long, starts binary")
    return found.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list("starts").alias("starts"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words left, with one space between.

    A word goes if any window over it starts in a document with a smaller id.
    Null and empty texts have no words. Rows without id keep all words; rows
    with equal ids count as one document and lose the same places.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def listed(found: DataFrame) -> DataFrame:
        # a left join both times, so that Spark exchanges the texts once
        return docs.join(found, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "starts")

    maybe = _meet(docs.where("doc_id is not null"), window, batch_bytes, False)
    repeated = _meet(listed(maybe), window, batch_bytes, True)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            left, n_words, n_removed = [], [], []
            for text, parts in zip(texts(batch), batch["starts"].to_pylist(), strict=True):
                words = text.split()
                n_words.append(len(words))
                if parts:
                    starts = np.frombuffer(b"".join(parts), "<u4")
                    starts = starts[starts + window <= len(words)]
                    steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                    words = [w for w, covered in zip(words, np.cumsum(steps).tolist(), strict=False) if not covered]
                n_removed.append(n_words[-1] - len(words))
                left.append(b" ".join(words))
            yield pa.record_batch([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return listed(repeated).mapInArrow(task, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take out of every document what one with a smaller id has already said; a digest stands for the rest."""
    left = without_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
