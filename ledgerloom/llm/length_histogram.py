"""Token counts of a corpus as an exact length histogram that answers every context limit."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import BytePairs
from ledgerloom.llm.streams import cut

_LENGTHS_PER_BLOCK = 4096


def length_histogram(docs: DataFrame, pairs: BytePairs, text_col: str = "text") -> DataFrame:
    """(tokens, documents): how many rows of ``docs`` encode to how many tokens; null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def count(batches):
        encoding = shared.value.encoding()
        seen: Counter[int] = Counter()
        for batch in batches:
            seen.update(len(encoding.encode_ordinary(text)) for text in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], ["tokens", "documents"])

    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(count, "tokens long, documents long").groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Per occurring length: what a context limit of that many tokens keeps.

    documents_from and tokens_from count what is at least that long, share_within
    is the share of documents that fit whole (the length's quantile), and
    truncated_total is the number of tokens left if every document is cut to the
    limit. A limit c between two lengths keeps documents_from * c of the next
    longer length plus all tokens of shorter documents. Suffix sums run over
    blocks of lengths first, then inside each block. The histogram is stored
    first, so that the texts are encoded once.
    """
    rows = cut(histogram.withColumn("block", F.floor(F.col("tokens") / _LENGTHS_PER_BLOCK)))
    sums = [F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("tokens")).alias("t")]
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = later.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(*sums).select(
        "block", F.sum("d").over(every).alias("all_documents"), F.sum("t").over(every).alias("all_tokens"),
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d"), F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t"))
    inside = Window.partitionBy("block").orderBy(F.desc("tokens"))
    out = rows.join(blocks, "block").select(
        "tokens", "documents", "all_documents", "all_tokens",
        (F.sum("documents").over(inside) + F.col("d")).alias("documents_from"),
        (F.sum(F.col("documents") * F.col("tokens")).over(inside) + F.col("t")).alias("tokens_from"))
    return out.select(
        "tokens", "documents", "documents_from", "tokens_from",
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents")).alias("share_within"),
        (F.col("all_tokens") - F.col("tokens_from") + F.col("documents_from") * F.col("tokens")).alias("truncated_total"),
        "all_documents", "all_tokens")
