"""Batch-by-batch loads of the export files into the stored Silver tables.

Sales batches are the export files (``source_file``) in order of their first
arrival; customer batches are the UTC days of ``loaded_at``. All pending batches are
merged in one step, or ``batches_per_step`` at a time; the table depends only on
the set of rows merged, so it is right after every step whatever the steps are.
A batch is pending while the feed has more rows of it than were merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day
from ledgerloom.plans import silver
from ledgerloom.streaming.merge import BATCH, MergeTarget, merge_batch


def sales_target(spark: SparkSession, root: str) -> MergeTarget:
    return MergeTarget(spark, root, key=lambda: F.upper("transaction_id"), flag=silver.flag_sales)


def customer_target(spark: SparkSession, root: str) -> MergeTarget:
    return MergeTarget(spark, root, key=lambda: F.upper("customer_id"), flag=silver.flag_customers)


def pending_batches(tagged: DataFrame, merged: dict[str, int]) -> list[str]:
    """Batches that hold more rows than were merged of them, in order of their smallest ingest_seq."""
    rows = tagged.groupBy(BATCH).agg(F.min("ingest_seq").alias("first"), F.count("*").alias("rows")).orderBy("first").collect()
    return [r[BATCH] for r in rows if r["rows"] > merged.get(r[BATCH], 0)]


def load_in_batches(
    target: MergeTarget,
    cleaned: DataFrame,
    batch: Column,
    batches_per_step: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Merge pending batches of ``cleaned`` into ``target`` in order; return the stored table.

    ``max_steps`` stops the run early (a later run resumes with the next
    pending batch), as a scheduler's time budget or an interruption would.
    """
    tagged = cleaned.withColumn(BATCH, batch)
    merged = target.finished()
    pending = pending_batches(tagged, merged)
    size = batches_per_step or max(1, len(pending))
    for k in list(range(0, len(pending), size))[:max_steps]:
        merge_batch(target, tagged.where(F.col(BATCH).isin(pending[k : k + size])), part=f"step-{len(merged) + k:06d}")
    return target.stored()


def load_sales_files(
    spark: SparkSession, bronze_sales: DataFrame, root: str, batches_per_step: int | None = None, max_steps: int | None = None
) -> DataFrame:
    return load_in_batches(
        sales_target(spark, root), silver.clean_sales(bronze_sales), F.col("source_file"), batches_per_step, max_steps
    )


def load_customer_days(
    spark: SparkSession,
    bronze_customers: DataFrame,
    root: str,
    batches_per_step: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    return load_in_batches(
        customer_target(spark, root), silver.clean_customers(bronze_customers), utc_day("loaded_at"),
        batches_per_step, max_steps,
    )
