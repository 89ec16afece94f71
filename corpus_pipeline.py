"""A training corpus from raw documents: quality filter, exact and near deduplication, packing.

Each stage takes (spark, docs, sources) and returns a DataFrame; ``run`` stores
every stage's result and hands it to the next. The filtering stages decide for
each row by itself: rows without a doc_id, or with one that other rows have too,
are documents like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import content_dedup, line_quality, ngram_join, queries
from ledgerloom.llm.streams import cut, join_sized
from ledgerloom.sources.store import checkpoint_root


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key per row, stored so that every later read sees the same keys, and the key's name."""
    spark, key = docs.sparkSession, "row_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    path = f"{checkpoint_root(spark)}/corpus/keyed-{uuid.uuid4().hex}"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def _one_of_each(keyed: DataFrame, key: str, copies: DataFrame, *first: Column) -> DataFrame:
    """``keyed`` without its key, and without all but one row of every group in ``copies`` (key, group).

    The least row by ``first`` stays, then the one with the smallest doc_id, nulls last.
    """
    copies = cut(copies)
    ranked = keyed.select(key, F.struct(*first, F.col("doc_id").isNull(), "doc_id", key).alias("rank"))
    kept = join_sized(ranked, copies, key, "inner").groupBy("group").agg(F.min_by(key, "rank").alias(key))
    dropped = cut(copies.join(kept, key, "left_anti").select(key))
    return join_sized(keyed, dropped, key, "left_anti").drop(key)


def good_documents(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """Drop what the line classifier, learned from all labels, rejects."""
    model = line_quality.learn(docs, spark.read.parquet(f"{sources}/labels.parquet"))
    return docs.where(line_quality.quality(model, F.col("text")) >= queries.PREDICTED_GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """Keep one document of each group equal but for white space: the longest, then the one with the smallest doc_id."""
    keyed, key = _keyed(docs)
    groups = content_dedup.equal_texts(keyed, key).where("group_size > 1")
    return _one_of_each(keyed, key, groups.select(key, F.col("keep_id").alias("group")), -F.length(F.coalesce("text", F.lit(""))))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id."""
    keyed, key = _keyed(docs)
    groups = ngram_join.similar_documents(keyed, key).where("n_links > 0")
    return _one_of_each(keyed, key, groups.select(key, F.col("class_id").alias("group")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sources: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = f"{checkpoint_root(spark)}/corpus/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sources}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sources).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
