"""The vectors with the largest inner products for each of many queries, exactly.

Documents are dealt to parts, one or more for each core. A task sorts its part so
that vectors with the same strongest terms stand together, and cuts it into blocks.
For each term a block knows its largest and smallest value; summed over the terms
of a query, they bound every score in the block. Each query visits blocks from the
highest bound down and stops when no bound reaches its last kept score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.vectors import matrix, products, whole_vectors

#: Documents that one task holds at most, on average.
DOCUMENTS_TOGETHER = 1 << 18
#: Queries scored at once, and documents in a block.
QUERIES_TOGETHER, BLOCK = 1024, 64
FOUND = "query_id long, vec_id long, score long"


class Blocks:
    """Consecutive documents in blocks, with the range of each term in each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, size: int = BLOCK) -> None:
        self.ids, self.vectors = ids, vectors
        self.starts = np.arange(0, len(ids), size)
        self.ends = np.append(self.starts[1:], len(ids))
        self.highest, self.lowest = (f.reduceat(vectors, self.starts, axis=0) for f in (np.maximum, np.minimum))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No document of a block scores higher for a query than this."""
        return products(np.maximum(queries, 0), self.highest) + products(np.minimum(queries, 0), self.lowest)

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, document id and score of each query's ``k`` best documents but its own; ties to smaller ids.

        Blocks are visited in waves of growing length, so that queries that
        want the same block are scored together.
        """
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        least = np.full(len(ids), np.iinfo(np.int64).min)
        kept = tuple(np.zeros(0, np.int64) for _ in range(3))
        done, wave = 0, max(1, -(-k // BLOCK) + 1)
        while done < order.shape[1]:
            wanted = order[:, done : done + wave]
            who, rank = np.nonzero(np.take_along_axis(bounds, wanted, axis=1) >= least[:, None])
            if not len(who):
                break
            kept = _first(*map(np.concatenate, zip(kept, *self._scores(ids, queries, who, wanted[who, rank], least), strict=True)), k)
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(ids)) == k)
            ends = np.searchsorted(kept[0], full, side="right") - 1
            least[full] = kept[2][ends]
            done, wave = done + wave, wave * 2
        return kept

    def _scores(self, ids: np.ndarray, queries: np.ndarray, who: np.ndarray, block: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Documents of the wanted blocks that may be among a query's best."""
        by_block = np.argsort(block, kind="stable")
        for group in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
            asked, b = who[group], block[group[0]]
            inside = slice(self.starts[b], self.ends[b])
            scores = products(queries[asked], self.vectors[inside])
            row, column = np.nonzero((scores >= least[asked, None]) & (self.ids[inside] != ids[asked, None]))
            yield asked[row], self.ids[inside][column], scores[row, column]


def _first(who: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of each query, in order."""
    order = np.lexsort((ids, ~scores, who))
    who, ids, scores = who[order], ids[order], scores[order]
    rank = np.arange(len(who)) - np.searchsorted(who, who)
    return who[rank < k], ids[rank < k], scores[rank < k]


def _strongest(vector: str) -> Column:
    """The three terms with the largest values, with their signs; equal for vectors that point the same way."""
    terms = F.transform(vector, lambda x, i: F.struct((-F.abs(x)).alias("size"), F.when(x < 0, F.bitwise_not(i)).otherwise(i).alias("term")))
    return F.slice(F.array_sort(terms), 1, 3)["term"]


def best_products(queries: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best documents.

    Both tables have ``id`` and ``vector``, whole numbers of one size. The
    score is the inner product; ties go to the smaller id. Rows with the
    query's own id don't count. Queries without any document give no row.
    Every part of the documents meets every query, in streams: a task holds
    its own documents and one batch of queries.
    """
    spark = documents.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-documents.count() // DOCUMENTS_TOGETHER))
    dealt = documents.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "vector",
                             _strongest("vector").alias("strongest"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "id", "vector",
                           F.array().cast("array<int>").alias("strongest"))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        blocks = None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            own = batch.slice(0, len(batch) - int(asks.sum()))
            if len(own):
                held.append((own["id"].to_numpy(), matrix(own["vector"])))
            for at in range(len(own), len(batch), QUERIES_TOGETHER):
                if not held:
                    continue
                blocks = blocks or Blocks(*map(np.concatenate, zip(*held, strict=True)))
                some = batch.slice(at, QUERIES_TOGETHER)
                ids = some["id"].to_numpy()
                who, found, scores = blocks.best(ids, matrix(some["vector"]), k)
                yield pa.record_batch([ids[who], found, scores], names=["query_id", "vec_id", "score"])

    rows = dealt.unionByName(asked).repartitionById(parts, F.col("part")).sortWithinPartitions("asks", "strongest")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = rows.select("asks", "id", "vector").mapInArrow(task, FOUND)
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(table: DataFrame, every: int = 20, k: int = 20, factor: int = 64) -> DataFrame:
    """The ``k`` best other rows for each row of ``table`` whose ``vec_id`` is divisible by ``every``.

    The table has ``vec_id`` and ``embedding``; components are multiplied by
    ``factor`` and rounded down. Vectors that are null or hold a null or a
    component that isn't finite take no part; shorter ones end in zeros. A
    repeated query row is asked once; repeated documents count each.
    """
    vectors = whole_vectors(table.where("vec_id is not null"), "vec_id", "embedding", factor)
    return best_products(vectors.where(F.col("id") % every == 0).dropDuplicates(["id"]), vectors, k)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
