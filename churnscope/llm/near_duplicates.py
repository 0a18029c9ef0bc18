"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most four bits share at least four
of their eight bytes, each in its place. An inverted index by one byte alone
would pair whole 256ths of the corpus. It is therefore keyed by three bytes
and their positions; of any four positions, one of twenty triples holds three.
Fingerprints that meet under a key are kept if enough positional bytes agree,
then their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnscope.functions.components import connected_components
from churnscope.llm.words import chunks, texts
from churnscope.session import materialise, new_run_dir

SEED = 42
#: Fingerprints under one key that a task compares; more go through their neighbourhoods.
MOST_TOGETHER = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits set in over half of the hashes of the text's lower-case word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)]
    spans = zip(starts.tolist(), (ends[min(shingle, len(words)) - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and ``bits`` of every document; no words give fingerprint zero."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            bits = np.array([fingerprint(t, shingle) for t in texts(batch)], np.uint64)
            yield pa.record_batch([batch["doc_id"], batch["content"], pa.array(bits.view(np.int64))], names=["doc_id", "content", "bits"])

    read = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content"))
    return read.mapInArrow(task, "doc_id long, content long, bits long")


def triples(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions such that any positions that must agree include a triple."""
    if max_bits > 5:
        raise ValueError("at most 5 differing bits leave three bytes untouched")
    if max_bits == 5:
        return list(combinations(range(8), 3))
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [g for g in groups if len(g) == 3]
    across = [(*two, one) for g, other in zip(groups, groups[1:] + groups[:1], strict=True) for two in combinations(g, 2) for one in other]
    return inside + across


def _key(number: int, positions: tuple[int, ...]) -> Column:
    parts = [F.shiftleft(F.shiftright("bits", 8 * p).bitwiseAND(255), 8 * k) for k, p in enumerate(positions)]
    return reduce(Column.bitwiseOR, parts, F.lit(number << 24))


def near(a: np.ndarray, b: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    """Whether enough positional bytes agree and few enough bits differ."""
    differ = a ^ b
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    out = shared >= 8 - max_bits
    out[out] = np.bitwise_count(differ[out]) <= max_bits
    return out


def _spanning(group: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Links that connect all that near pairs of the group connect, fewer than it has members."""
    while len(group) > 1:
        reached, group = [group[0]], group[1:]
        while reached and len(group):
            x = reached.pop()
            found = near(group, x, max_bits)
            if found.any():
                yield x, group[found]
                reached.extend(group[found])
                group = group[~found]


def _links(postings: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Links ``a``-``b`` between fingerprints under one key; ``b`` is null where a key has too many."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
            left = pa.array(a.view(np.int64))
            return pa.record_batch([left, pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))], names=["a", "b"])

        last, held, crowded = None, [], False
        for batch in batches:
            key, bits = batch["key"].to_numpy(), batch["bits"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1, append=key[-1:] + 1))
            sizes = np.diff(cuts)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            some = np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) == 0) | (np.arange(len(sizes)) == len(sizes) - 1))
            for k in some:
                own = bits[cuts[k] : cuts[k + 1]]
                if key[cuts[k]] != last:
                    if held and not crowded:
                        found += [(np.full(len(y), x), y) for x, y in _spanning(np.concatenate(held), max_bits)]
                    last, held, crowded = key[cuts[k]], [], False
                held.append(own)
                if crowded or sum(map(len, held)) > most:
                    crowded = True
                    yield out(np.concatenate(held), None)
                    held = []
            if found:
                yield out(*(np.concatenate(x) for x in zip(*found, strict=True)))
        if held and not crowded:
            for x, y in _spanning(np.concatenate(held), max_bits):
                yield out(np.full(len(y), x), y)

    return postings.mapInArrow(task, "a long, b long")


def _neighbourhood_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links through a value between both: each fingerprint names all values up to half the distance away.

    Exact for any number of fingerprints, and grows with that number alone.
    """
    half = -(-max_bits // 2)
    flips = [sum(1 << b for b in c) for n in range(half + 1) for c in combinations(range(64), n)]
    signed = F.array(*(F.lit(x - (1 << 64) if x >> 63 else x) for x in flips))
    near_by = crowded.select("bits", F.explode(F.transform(signed, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("between"))
    # of an odd distance, one side of a link takes the smaller half
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("between"))) <= max_bits // 2
    first = near_by.where(close).groupBy("between").agg(F.min("bits").alias("first"))
    return near_by.join(first, "between").where("bits != first").select(F.col("first").alias("a"), F.col("bits").alias("b")).distinct()


def _grouped(docs: DataFrame, shingle: int, max_bits: int, most_together: int) -> DataFrame:
    """``doc_id``, ``content``, ``bits`` and ``component_id`` of every document."""
    folder = new_run_dir(docs.sparkSession, "fingerprints")
    own = materialise(fingerprints(docs, shingle), f"{folder}/documents")
    distinct = own.groupBy("bits").agg(F.min("doc_id").alias("first"))
    keys = F.explode(F.array(*(_key(n, p) for n, p in enumerate(triples(max_bits)))))
    postings = distinct.select(keys.alias("key"), "bits").repartition("key").sortWithinPartitions("key")
    links = materialise(_links(postings, max_bits, most_together), f"{folder}/links")
    crowded = links.where("b is null").select(F.col("a").alias("bits")).distinct()
    joined = connected_components(links.where("b is not null").union(_neighbourhood_links(crowded, max_bits)))
    classes = distinct.join(joined.withColumnRenamed("id", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    by_bits = classes.join(names, "component").select("bits", "component_id")
    return own.join(by_bits, "bits")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component's id is the smallest document id reached over links. Null,
    empty and blank texts have fingerprint zero and link to each other. A
    document without id is linked, but names no component. Repeated rows each
    give a row.
    """
    return _grouped(docs, shingle, max_bits, most_together).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with the smallest id of their component, with all columns.

    Of rows with the same id and text, one stays. Different texts that share an id
    are judged each on its own; rows without id go only as such repeats.
    """
    later = _grouped(docs, shingle, max_bits, MOST_TOGETHER).where("doc_id > component_id")
    row = {"_id": F.col("doc_id").cast("long"), "_content": F.xxhash64("text")}
    gone = later.select(F.col("doc_id").alias("_id"), F.col("content").alias("_content")).distinct()
    return docs.withColumns(row).join(gone, ["_id", "_content"], "left_anti").dropDuplicates(["_id", "_content"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
