"""The corpus jobs over a folder of tables, each a function of (spark, sources) with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    bitplane_clusters, byte_bpe, chat_format, content_dedup, filter_audit, length_histogram, line_quality, ngram_join, packing, pattern_packing, sharding,
    vector_dedup, warc_store,
)
from ledgerloom.llm.streams import cut
from ledgerloom.sources.store import checkpoint_root

PREDICTED_GOOD = 0.7


def _table(spark: SparkSession, sources: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sources}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in the shared checkpoint location."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archive(spark: SparkSession, sources: str) -> DataFrame:
    """Archive every page, then list the records as read back."""
    path = _new_folder(spark, "warc")
    warc_store.write_archive(_table(spark, sources, "pages"), path)
    return warc_store.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, sources: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, one row per vector."""
    return vector_dedup.near_vectors(_table(spark, sources, "embeddings"))


def document_quality(spark: SparkSession, sources: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    docs, labels = _table(spark, sources, "documents"), _table(spark, sources, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = line_quality.quality_scores(docs, line_quality.learn(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_GOOD).cast("int").alias("predicted"))


def token_lengths(spark: SparkSession, sources: str) -> DataFrame:
    """What each context limit keeps of the corpus."""
    histogram = length_histogram.length_histogram(_table(spark, sources, "documents"), byte_bpe.BytePairs(_tokenizer("byte_bpe_50k.tiktoken")))
    return length_histogram.context_limits(histogram)


def duplicate_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Documents equal but for white space, with the one that stays."""
    return content_dedup.equal_texts(_table(spark, sources, "documents"))


def shuffled_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Write all documents in random order to 16 shards, then list where each went."""
    path = _new_folder(spark, "shards")
    sharding.write_shards(sharding.shuffled_shards(_table(spark, sources, "documents")), path)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, sources, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise and pack ``docs``; every token but a document's first bears loss."""
    pieces = cut(packing.token_pieces(docs, _tokenizer("word_bpe_49k.json")))
    loss = F.col("length") - (F.col("start") == 0).cast("long")
    return packing.pack(pieces.withColumns({"segments": F.lit(1).cast("long"), "loss_tokens": loss}))


def near_duplicate_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Documents that share four fifths of their five-word sequences, one row per document."""
    return ngram_join.similar_documents(_table(spark, sources, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, then digest its turns and loss-bearing text as read back from the output."""
    return chat_format.digests(chat_format.format_conversations(turns, independent=True))


def encoded_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Encode every document to token ids and decode them again, as digests."""
    pairs = byte_bpe.BytePairs(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = pairs.encode(_table(spark, sources, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pairs.decode(F.col("ids")), 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, sources: str) -> DataFrame:
    """Embeddings in 16 clusters of whole-number vectors, with exact distances."""
    return bitplane_clusters.cluster_vectors(_table(spark, sources, "embeddings"))


def filter_interactions(spark: SparkSession, sources: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in."""
    rows = filter_audit.document_failures(_table(spark, sources, "documents"), _table(spark, sources, "labels"))
    filters = dict(zip("ABCDE", ["short", "repetitive", "capitals", "marked", "repeated"], strict=True))
    return filter_audit.filter_interactions(rows, filters, ["good", "toxic"])


def pattern_packed_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Pack all documents whole into few sequences of at most 2,048 tokens; only longer documents are cut."""
    size = packing.Limits.tokens
    pieces = packing.token_pieces(_table(spark, sources, "documents"), _tokenizer("word_bpe_49k.json"), end_id=0, size=size)
    packed = pattern_packing.pack_patterns(pieces, size)
    return packed.select("doc_id", (F.col("start") / size).cast("int").alias("piece"), "start", "length", "ids_crc32", "sequence_id", "offset")
