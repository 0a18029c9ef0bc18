"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.decontamination import without_questions
from churnscope.llm.near_duplicates import without_near_duplicates
from churnscope.llm.packing import pack_documents, piece_digests
from churnscope.llm.quality_rules import accepted
from churnscope.llm.repeated_lines import without_repeated_lines
from churnscope.llm.words import vocabulary
from churnscope.session import materialise, new_run_dir


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return accepted(docs, vocabulary("piece_bpe_32k.model"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    cut = without_repeated_lines(docs)
    left = cut.where("removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle=4, max_bits=4)


def unleaked(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that give no benchmark question away."""
    return without_questions(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return piece_digests(pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1))


STAGES = [
    ("quality rules", quality),
    ("line dedup", unrepeated_lines),
    ("near-duplicates", one_of_each),
    ("decontamination", unleaked),
    ("packing", sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the corpus; a null or empty text fails the quality rules."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, source_dir), f"{folder}/{number}")
    return docs
