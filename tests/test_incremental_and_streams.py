"""Incremental merges and streams reach exactly the batch Silver results, and re-runs change nothing."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import queries
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.feeds import feed_path


@pytest.fixture(scope="module")
def split_sources(spark, data_dir):
    """The sf0.01 feeds, with the sales feed rewritten as several files landing out of arrival order."""
    src = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales = spark.read.parquet(feed_path(src, "txn_feed"))
    files = sales.withColumn("__f", F.pmod(F.xxhash64("source_file"), F.lit(4)))
    for part in (2, 0, 3, 1):
        files.where(F.col("__f") == part).drop("__f").write.mode("append").parquet(f"{out}/txn_feed.parquet")
    for feed in ("customer_feed", "target_sheet", "pricing_sheet"):
        spark.read.parquet(feed_path(src, feed)).write.parquet(feed_path(out, feed))
    return out


def same_rows(a, b):
    assert a.columns == b.columns
    assert Counter(a.collect()) == Counter(b.collect())


def test_incremental_sales_merge_equals_silver(spark, split_sources):
    want = queries.silver_sales(spark, split_sources)
    got = queries.incremental_sales_merge(spark, split_sources, batches_per_step=200)
    same_rows(got, want)
    same_rows(queries.incremental_sales_merge(spark, split_sources, batches_per_step=200), want)


def test_incremental_customer_merge_one_day_at_a_time(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    want = queries.silver_customers(spark, src)
    same_rows(queries.incremental_customer_merge(spark, src, batches_per_step=1), want)


def test_streaming_validation_equals_silver(spark, split_sources):
    want = queries.silver_sales(spark, split_sources)
    same_rows(queries.streaming_sales_validation(spark, split_sources, max_files_per_trigger=1), want)
    # A second start finds no new files and leaves the table as it was.
    same_rows(queries.streaming_sales_validation(spark, split_sources, max_files_per_trigger=1), want)


def test_streaming_landing_is_exactly_once(spark, split_sources):
    bronze = Layers(spark, split_sources).bronze_sales
    same_rows(queries.streaming_sales_landing(spark, split_sources, max_files_per_trigger=1), bronze)
    same_rows(queries.streaming_sales_landing(spark, split_sources, max_files_per_trigger=1), bronze)


def test_streaming_exceptions_equal_sales_exceptions(spark, split_sources):
    got = queries.streaming_compliance_exceptions(spark, split_sources, max_files_per_trigger=2)
    want = queries.compliance_exceptions(spark, split_sources).where(F.col("source_type") == "Sales Transaction")
    same_rows(got.drop("ingest_seq"), want)
    assert got.select("ingest_seq").distinct().count() == got.count()


def test_streaming_daily_net_sales(spark, split_sources):
    got = queries.streaming_daily_net_sales(spark, split_sources, max_files_per_trigger=1)
    silver = Layers(spark, split_sources).silver_sales
    want = (
        silver.where((F.col("record_status") == "VALID") & F.col("txn_date").isNotNull())
        .groupBy("txn_date")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("net_amount_clean").alias("net_sales"))
    )
    same_rows(got, want)


def test_streaming_load_monitor(spark, split_sources):
    got = queries.streaming_load_monitor(spark, split_sources, max_files_per_trigger=1)
    silver = Layers(spark, split_sources).silver_sales
    want = silver.groupBy(F.window("loaded_at", "1 hour")["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("record_status") == "REJECT").alias("rejected_rows"),
        F.count_if((F.col("is_valid_pan") == 0) | (F.col("is_valid_gst") == 0)).alias("exception_rows"),
    )
    same_rows(got, want)
    assert got.agg(F.sum("rows")).first()[0] == silver.count()


def fresh_copy(spark, src):
    """A new folder with the same feeds, so no stored merge state exists for it yet."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for feed in ("txn_feed", "customer_feed", "target_sheet", "pricing_sheet"):
        spark.read.parquet(feed_path(src, feed)).write.parquet(feed_path(out, feed))
    return out


def test_incremental_merge_resumes_after_a_stop(spark, data_dir):
    """A run stopped after two steps, then resumed, reaches the table of one clean run."""
    src = fresh_copy(spark, f"{data_dir}/odd")
    want = queries.silver_sales(spark, src)
    partial = queries.incremental_sales_merge(spark, src, batches_per_step=150, max_steps=2)
    assert partial.count() < want.count()
    same_rows(queries.incremental_sales_merge(spark, src, batches_per_step=150), want)


def test_merge_keeps_quarantine_equal_to_stored_rejects(spark, data_dir):
    from ledgerloom.sources.store import work_area
    from ledgerloom.streaming.incremental import sales_target

    src = f"{data_dir}/odd"
    queries.incremental_sales_merge(spark, src, batches_per_step=150)
    target = sales_target(spark, work_area(spark, src) + "/incremental/sales")
    stored_rejects = target.stored().where("record_status = 'REJECT'").drop("part")
    same_rows(target.rejects().drop("part"), stored_rejects)


def test_rows_that_reach_a_merged_batch_later_are_merged_too(spark, data_dir, tmp_path):
    """Half of a load day and of a sales file arrive after the batch was merged; nothing is lost."""
    from ledgerloom.streaming import incremental

    layers = Layers(spark, f"{data_dir}/odd")
    for load, bronze, want in (
        (incremental.load_sales_files, layers.bronze_sales, layers.silver_sales),
        (incremental.load_customer_days, layers.bronze_customers, layers.silver_customers),
    ):
        root = str(tmp_path / load.__name__)
        load(spark, bronze.where("ingest_seq % 2 = 0"), root, max_steps=1)
        same_rows(load(spark, bronze, root).select(want.columns), want)


def test_merge_reads_whole_rows_only_from_the_parts_it_changes(spark, data_dir, tmp_path, monkeypatch):
    """A first copy that arrives last changes the rank of one stored row: only that row's part is rewritten."""
    from ledgerloom.streaming import incremental, merge

    sales = Layers(spark, f"{data_dir}/sf0.001").bronze_sales.where("trim(Transaction_ID) <> ''")
    key = F.upper(F.trim("Transaction_ID"))
    copied = sales.groupBy(key.alias("k")).agg(F.count("*").alias("n"), F.min("ingest_seq").alias("first")).where("n = 2").orderBy("first").first()
    late = sales.where(F.col("ingest_seq") == copied["first"])
    rest = sales.where(F.col("ingest_seq") != copied["first"])
    incremental.load_sales_files(spark, rest, str(tmp_path), batches_per_step=60)
    plans, collect = [], merge._store
    monkeypatch.setattr(merge, "_store", lambda target, rows, whole: (plans.append({r[0] for r in rows.select("part").distinct().collect()}), collect(target, rows, whole)))
    target = incremental.sales_target(spark, str(tmp_path))
    parts = target.rows().select("part").distinct().count()
    merge.merge_batch(target, incremental.silver.clean_sales(late).withColumn("batch", F.lit("late")), "late")
    assert len(plans[0]) == 2 and parts > 5
    want = incremental.silver.silver_sales(sales)
    same_rows(target.stored().select(want.columns), want)
