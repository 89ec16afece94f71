"""Ranking exactness under forced splitting, and physical-plan properties."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import rank_by_arrival
from ledgerloom.plans import queries
from ledgerloom.plans.layers import Layers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_block_ranking_equals_plain_window(spark, data_dir, scale):
    bronze = Layers(spark, f"{data_dir}/{scale}").bronze_sales
    key = F.upper(F.nullif(F.trim("Transaction_ID"), F.lit("")))
    plain = bronze.withColumn(
        "want", F.row_number().over(Window.partitionBy(key).orderBy("ingest_seq"))
    ).select("ingest_seq", "want")
    split = rank_by_arrival(bronze, key, block_width=37, sample_fraction=1.0).select("ingest_seq", "dup_rank")
    bad = plain.join(split, "ingest_seq").where(F.col("want") != F.col("dup_rank")).count()
    assert bad == 0
    assert split.count() == bronze.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_copies_are_the_silver_rows_of_rank_one(spark, data_dir, scale):
    layers = Layers(spark, f"{data_dir}/{scale}")
    for first, silver, key in ((layers.first_sales, layers.silver_sales, "transaction_id"), (layers.first_customers, layers.silver_customers, "customer_id")):
        want = silver.where(f"dup_rank = 1 and {key} is not null")
        assert first.columns == want.columns
        assert first.exceptAll(want).count() == want.exceptAll(first).count() == 0


def test_each_task_keeps_one_copy_before_the_shuffle(spark, data_dir):
    """A transaction number with very many copies sends at most one row per task."""
    plan = _plan(Layers(spark, f"{data_dir}/sf0.01").booked)
    assert re.search(r"WindowGroupLimit .*Final.*Exchange hashpartitioning.*WindowGroupLimit .*Partial", plan, re.S)


def test_ranking_sorts_only_keys_and_arrival_numbers(spark, data_dir):
    """Whole rows would spill to disk when a sort of them doesn't fit in memory."""

    def windows(node):
        children = node.children()
        found = [w for i in range(children.size()) for w in windows(children.apply(i))]
        return [*found, node.output().size()] if node.nodeName() == "Window" else found

    layers = Layers(spark, f"{data_dir}/sf0.01")
    for silver in (layers.silver_sales, layers.silver_customers):
        widths = windows(silver._jdf.queryExecution().optimizedPlan())
        assert widths and max(widths) <= 6


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["net_sales_by_risk", "kpi_summary", "sales_breakdown", "compliance_exceptions_valid_only", "detect_fanout"],
)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_valid_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = queries.total_transactions(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ingest_seq:bigint,Transaction_ID:string,Customer_ID:string,Invoice_No:string>" in plan


def test_fiscal_slicer_pushes_status_into_scan(spark, data_dir):
    layers = Layers(spark, f"{data_dir}/sf0.01")
    from ledgerloom.operators.measures import slice_fact

    sliced = slice_fact(layers.fact, ["FY2025"], ["Completed"])
    sliced.collect()
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


@pytest.mark.parametrize("how", ["left", "left_anti", "inner"])
def test_salted_join_equals_plain_join(spark, data_dir, how):
    """Tiny task sizes make many customers hot; the join result must not change."""
    from ledgerloom.operators.joins import salted_join

    layers = Layers(spark, f"{data_dir}/sf0.01")
    sales = layers.silver_sales.where("record_status = 'VALID'").select(
        "transaction_id", "net_amount_clean", F.upper("customer_id").alias("k")
    )
    customers = layers.silver_customers.where("record_status = 'VALID'").select(F.upper("customer_id").alias("k"), "risk_rating")
    plain = sales.join(customers, "k", how)
    salted = salted_join(sales, customers, "k", how, salt_by="transaction_id", rows_per_task=20, sample_fraction=1.0)
    assert salted.exceptAll(plain).count() == 0
    assert plain.exceptAll(salted).count() == 0


def test_fact_join_salts_a_hot_account(spark, data_dir):
    """With a small task size the biggest account is hot: its sales join on (key, salt), and nothing fans out."""
    from ledgerloom.operators.gold import fact_sales, hot_customers

    layers = Layers(spark, f"{data_dir}/sf0.01")
    hot = hot_customers(layers.bronze_sales, rows_per_task=200, sample_fraction=1.0)
    assert hot.count() >= 1
    fact = fact_sales(layers.silver_sales, layers.silver_customers, hot)
    assert fact.count() == layers.silver_sales.where("record_status = 'VALID'").count()
    assert fact.exceptAll(layers.fact).count() == 0
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "__salt" in plan


@pytest.mark.parametrize(
    ("name", "reads"),
    [("total_target", 0), ("total_transactions", 1), ("total_net_sales", 1), ("fiscal_trend", 1), ("kpi_summary", 2), ("net_sales_by_risk", 3),
     ("double_booked_sales", 3), ("actual_vs_fact_tieout", 0)],
)
def test_reads_of_the_sales_feed(spark, data_dir, name, reads):
    """Valid sales take one read. Finding customers with very many sales takes two of a single column, and each grouping of the sales another read."""
    df = getattr(queries, name)(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan parquet" in line and "txn_feed" in line for line in plan.splitlines()) <= reads
