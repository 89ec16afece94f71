"""A uniformly random order of a corpus, written as shards: an external shuffle in two passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.streams import cut

BUCKET_BYTES = 32 << 20


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(id, text, shard, slot) per row of ``docs``: each shard a contiguous part of one random order.

    Pass one scatters rows into buckets by a seeded hash of id and text, enough
    buckets that one fits in a task's memory. Pass two shuffles each bucket by
    Fisher-Yates. Row counts of any two shards differ by one at most; slots count
    from 0 in each shard. Rows that
    repeat both id and text share a bucket; null ids and texts are kept as they are.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64).alias("b")).first()["b"] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(int(size // bucket_bytes) + 1, 4 * tasks)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "id", "text"), F.lit(buckets)))
    counts = cut(rows.groupBy("bucket").count())
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    total = counts.agg(F.sum("count").alias("n")).first()["n"] or 0

    def fisher_yates(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("id", "ascending"), ("text", "ascending")])
        order = np.random.default_rng([seed, bucket["bucket"][0].as_py()]).permutation(bucket.num_rows)
        place = np.arange(bucket.num_rows) + bucket["offset"][0].as_py()
        shard = ((place + 1) * shards - 1) // total
        slot = place - shard * total // shards
        out = bucket.select(["id", "text"]).take(pa.array(order))
        return out.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    dealt = rows.join(F.broadcast(offsets), "bucket")
    out = dealt.groupBy("bucket").applyInArrow(fisher_yates, "id long, text string, shard int, slot long")
    return out.withColumnRenamed("id", id_col).withColumnRenamed("text", text_col)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows of a file in slot order."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards written to ``path`` with documents' default column names; none were written for an empty corpus."""
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
