"""Structured Streaming jobs over arriving sales export files.

* Landing and the exception feed are stateless: rows go straight to a file
  sink, whose commit log gives exactly-once output across restarts.
* Validation needs every earlier arrival to rank duplicates, so each
  micro-batch is merged into the stored Silver table (see
  :mod:`ledgerloom.streaming.merge`); the stored table *is* the state.
* Daily net sales and the hourly load monitor are derived from that state:
  after each merge, only the days (or hours) holding rows of the keys the
  micro-batch touched (the merge returns those rows) are recomputed and written as a new snapshot, so late
  rows update days already emitted, and a replayed micro-batch recomputes
  the same snapshot instead of counting twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.operators.quality import exceptions, has_exception
from ledgerloom.plans import silver
from ledgerloom.sources.feeds import feed_path
from ledgerloom.sources.schemas import SALES_SCHEMA
from ledgerloom.streaming.incremental import sales_target
from ledgerloom.streaming.merge import BATCH, MergeTarget, merge_batch


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(sc._jsc.hadoopConfiguration())


def read_sales_stream(spark: SparkSession, sources: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed as a stream of arriving files (a folder of files, or one exported file)."""
    path = feed_path(sources, "txn_feed")
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("basePath", sources.rstrip("/")).parquet(path + "*")


CATCH_UP = {"availableNow": True}


def _run(query) -> None:
    """Wait for a catch-up run to finish (a continuous trigger runs until stopped)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_stream(stream: DataFrame, root: str, trigger: dict = CATCH_UP) -> str:
    """Append every arriving row, unchanged, to the Bronze table at ``root/bronze``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: the default catches up
    with every file present and stops; ``{"processingTime": "1 minute"}`` keeps
    landing files as they arrive.
    """
    out = f"{root}/bronze"
    _run(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**trigger)
        .start(out)
    )
    return out


def exceptions_stream(stream: DataFrame, root: str, trigger: dict = CATCH_UP) -> str:
    """Append a row per arriving sale whose PAN or GST number is malformed."""
    out = f"{root}/exceptions"
    rows = exceptions(silver.clean_sales(stream), P.SALES_SOURCE, "transaction_id", keep=["ingest_seq"])
    _run(
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**trigger)
        .start(out)
    )
    return out


def _latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest complete snapshot, or the newest of a version below ``before``."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return None
    done = [
        s.getPath().toString()
        for s in fs.listStatus(hpath)
        if s.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if before is not None:
        done = [d for d in done if int(d.rsplit("v=", 1)[1]) < before]
    return max(done, default=None)


class SnapshotAggregate:
    """An aggregate of the stored Silver table, refreshed group by group after each merge."""

    def __init__(
        self,
        folder: str,
        group: Callable[[], Column],
        group_name: str,
        measures: Callable[[], list[Column]],
        where: Callable[[], Column] | None = None,
    ):
        self.folder = folder
        self.group = group
        self.group_name = group_name
        self.measures = measures
        self.where = where

    def refresh(self, spark: SparkSession, stored: DataFrame, touched_rows: DataFrame, version: int) -> None:
        """Recompute the groups holding ``touched_rows`` (all rows of the keys a merge touched)."""
        # Groups holding a row of a touched key are the only ones whose measures can change.
        groups = (
            touched_rows.select(self.group().alias(self.group_name)).where(F.col(self.group_name).isNotNull()).distinct()
        )
        rows = stored if self.where is None else stored.where(self.where())
        rows = rows.withColumn(self.group_name, self.group())
        recomputed = rows.join(groups, self.group_name, "left_semi").groupBy(self.group_name).agg(*self.measures())
        # A replayed micro-batch starts from the version before it, never from its own output.
        latest = _latest_snapshot(spark, self.folder, before=version)
        if latest is not None:
            recomputed = spark.read.parquet(latest).join(groups, self.group_name, "left_anti").unionByName(recomputed)
        recomputed.write.mode("overwrite").parquet(f"{self.folder}/v={version:010d}")

    def read(self, spark: SparkSession) -> DataFrame:
        latest = _latest_snapshot(spark, self.folder)
        if latest is None:
            raise FileNotFoundError(f"no snapshot under {self.folder}")
        return spark.read.parquet(latest)


def validate_stream(
    stream: DataFrame,
    target: MergeTarget,
    aggregates: list[SnapshotAggregate] = (),
    root: str | None = None,
    trigger: dict = CATCH_UP,
) -> None:
    """Merge each micro-batch into the stored Silver sales table, then refresh derived aggregates."""
    spark = target.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"stream-{batch_id:010d}"
        cleaned = silver.clean_sales(batch).withColumn(BATCH, F.lit(label))
        touched = merge_batch(target, cleaned, part=label)
        if aggregates:
            stored = target.stored()
            for agg in aggregates:
                agg.refresh(spark, stored, touched, batch_id)

    _run(
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root or target.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def daily_net_sales(folder: str) -> SnapshotAggregate:
    """VALID sales by sale date. Days of touched keys are recomputed whatever their rows' status,
    so a day whose only sale turned REJECT drops out."""
    return SnapshotAggregate(
        folder,
        group=lambda: F.col("txn_date"),
        where=lambda: F.col("record_status") == P.VALID,
        group_name="txn_date",
        measures=lambda: [
            F.count(F.lit(1)).alias("transactions"),
            F.sum("net_amount_clean").alias("net_sales"),
        ],
    )


def hourly_load_monitor(folder: str) -> SnapshotAggregate:
    return SnapshotAggregate(
        folder,
        group=lambda: F.window("loaded_at", "1 hour")["start"],
        group_name="window_start",
        measures=lambda: [
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("record_status") == P.REJECT).alias("rejected_rows"),
            F.count_if(has_exception()).alias("exception_rows"),
        ],
    )


def stream_target(spark: SparkSession, root: str) -> MergeTarget:
    return sales_target(spark, root)
