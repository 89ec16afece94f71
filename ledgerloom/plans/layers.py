"""Lazy Bronze -> Silver -> Gold plans over one set of raw feeds.

Nothing here runs a job: each property is a DataFrame whose plan starts at the
raw Parquet scans, so Catalyst prunes every query down to the columns it uses
and pushes its filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.text import code_key
from ledgerloom.operators import cleanse, gold, quality
from ledgerloom.operators.joins import DEFAULT_ROWS_PER_TASK, DEFAULT_SAMPLE_FRACTION, hot_key_salts
from ledgerloom.operators.ranking import DEFAULT_BLOCK_WIDTH
from ledgerloom.plans import silver
from ledgerloom.sources import feeds


class Layers:
    """All layer tables of one set of feeds, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, sources: str, block_width: int = DEFAULT_BLOCK_WIDTH):
        self.spark = spark
        self.sources = sources
        self.block_width = block_width

    # Bronze
    @cached_property
    def bronze_sales(self) -> DataFrame:
        return feeds.sales_feed(self.spark, self.sources)

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return feeds.customer_feed(self.spark, self.sources)

    @cached_property
    def bronze_targets(self) -> DataFrame:
        return feeds.target_sheet(self.spark, self.sources)

    @cached_property
    def bronze_pricing(self) -> DataFrame:
        return feeds.pricing_sheet(self.spark, self.sources)

    # Silver
    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.bronze_sales, self.block_width)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze_customers, self.block_width)

    @cached_property
    def first_sales(self) -> DataFrame:
        """Silver sales without later copies: all that reports on VALID rows need, at one read of the feed."""
        return silver.first_sales(self.bronze_sales)

    @cached_property
    def first_customers(self) -> DataFrame:
        return silver.first_customers(self.bronze_customers)

    @cached_property
    def silver_targets(self) -> DataFrame:
        return cleanse.type_targets(self.bronze_targets)

    @cached_property
    def silver_pricing(self) -> DataFrame:
        return cleanse.type_pricing(self.bronze_pricing)

    @cached_property
    def sales_rejects(self) -> DataFrame:
        return quality.quarantine(self.silver_sales)

    @cached_property
    def customer_rejects(self) -> DataFrame:
        return quality.quarantine(self.silver_customers)

    # Gold
    @cached_property
    def hot_customers(self) -> DataFrame:
        return gold.hot_customers(self.bronze_sales)

    @cached_property
    def hot_transactions(self) -> DataFrame:
        keys = self.bronze_sales.select("ingest_seq", code_key("Transaction_ID").alias("transaction_key"))
        return hot_key_salts(keys, "transaction_key", DEFAULT_ROWS_PER_TASK, DEFAULT_SAMPLE_FRACTION, "ingest_seq")

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_sales(self.first_sales, self.first_customers, self.hot_customers)

    @cached_property
    def booked(self) -> DataFrame:
        """The fact without the master's columns: the same rows, with no need for the customer feed."""
        return quality.valid_rows(self.first_sales).select(*gold.sale_columns())

    @cached_property
    def actuals(self) -> DataFrame:
        return gold.monthly_actuals(self.booked)

    @cached_property
    def targets_long(self) -> DataFrame:
        return gold.unpivot_targets(self.silver_targets)

    @cached_property
    def vs_target(self) -> DataFrame:
        return gold.sales_vs_target(self.targets_long, self.actuals)

    @cached_property
    def exceptions(self) -> DataFrame:
        return quality.compliance_exceptions(self.silver_sales, self.silver_customers)

    @cached_property
    def exceptions_valid_only(self) -> DataFrame:
        return quality.compliance_exceptions(self.first_sales, self.first_customers, valid_only=True)


class StoredLayers(Layers):
    """The same layer tables read from the refresh published last instead of derived from the raw feeds.

    Dashboards and ad-hoc reports then scan the stored Gold and Silver tables
    (one Parquet scan each, pruned and filtered) rather than re-ranking the
    feeds for every query.
    """

    def __init__(self, spark: SparkSession, sources: str, store=None):
        from ledgerloom.sources.store import TableStore

        super().__init__(spark, sources)
        self.store = store or TableStore.for_sources(spark, sources).published()

    @cached_property
    def bronze_sales(self) -> DataFrame:
        return self.store.read("bronze_sales_transactions")

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return self.store.read("bronze_customer_master")

    @cached_property
    def bronze_targets(self) -> DataFrame:
        return self.store.read("bronze_monthly_targets")

    @cached_property
    def bronze_pricing(self) -> DataFrame:
        return self.store.read("bronze_product_pricing")

    @cached_property
    def silver_sales(self) -> DataFrame:
        return self.store.read("silver_sales_clean")

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self.store.read("silver_customer_clean")

    @cached_property
    def first_sales(self) -> DataFrame:
        return self.silver_sales.where("dup_rank = 1 and transaction_id is not null")

    @cached_property
    def first_customers(self) -> DataFrame:
        return self.silver_customers.where("dup_rank = 1 and customer_id is not null")

    @cached_property
    def silver_targets(self) -> DataFrame:
        return self.store.read("silver_monthly_targets_clean")

    @cached_property
    def silver_pricing(self) -> DataFrame:
        return self.store.read("silver_product_pricing_clean")

    @cached_property
    def sales_rejects(self) -> DataFrame:
        return self.store.read("silver_sales_rejects")

    @cached_property
    def customer_rejects(self) -> DataFrame:
        return self.store.read("silver_customer_rejects")

    @cached_property
    def fact(self) -> DataFrame:
        return self.store.read("gold_fact_sales")

    @cached_property
    def booked(self) -> DataFrame:
        return self.fact

    @cached_property
    def actuals(self) -> DataFrame:
        return self.store.read("gold_sales_actuals_by_month")

    @cached_property
    def targets_long(self) -> DataFrame:
        return self.store.read("gold_monthly_targets_long")

    @cached_property
    def vs_target(self) -> DataFrame:
        return self.store.read("gold_sales_vs_target")

    @cached_property
    def exceptions(self) -> DataFrame:
        return self.store.read("gold_compliance_exceptions")
