"""Full refresh: rebuild every Bronze, Silver and Gold table in dependency order.

Each table is written whole and read back from storage before the next layer
uses it, so every layer starts from stored data and lineage is cut between
layers. The run stops when a Silver table's rows differ from its Bronze table's
rows. Every run writes to a folder of its own, which is published when all
tables are complete; until then reports keep the tables of the run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cleanse, gold, quality
from ledgerloom.operators.audit import assert_no_rows_lost, reconcile_counts
from ledgerloom.plans import silver
from ledgerloom.sources import feeds
from ledgerloom.sources.store import TableStore

TABLES = [
    "bronze_sales_transactions",
    "bronze_customer_master",
    "bronze_monthly_targets",
    "bronze_product_pricing",
    "silver_sales_clean",
    "silver_sales_rejects",
    "silver_customer_clean",
    "silver_customer_rejects",
    "silver_monthly_targets_clean",
    "silver_product_pricing_clean",
    "gold_fact_sales",
    "gold_sales_actuals_by_month",
    "gold_monthly_targets_long",
    "gold_sales_vs_target",
    "gold_compliance_exceptions",
]


def land(spark: SparkSession, sources: str, store: TableStore) -> dict[str, DataFrame]:
    """Bronze: the four feeds stored unchanged under their declared all-text schemas."""
    return {
        "bronze_sales_transactions": store.replace("bronze_sales_transactions", feeds.sales_feed(spark, sources)),
        "bronze_customer_master": store.replace("bronze_customer_master", feeds.customer_feed(spark, sources)),
        "bronze_monthly_targets": store.replace("bronze_monthly_targets", feeds.target_sheet(spark, sources)),
        "bronze_product_pricing": store.replace("bronze_product_pricing", feeds.pricing_sheet(spark, sources)),
    }


def build_silver(bronze: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    sales = store.replace("silver_sales_clean", silver.silver_sales(bronze["bronze_sales_transactions"]))
    customers = store.replace("silver_customer_clean", silver.silver_customers(bronze["bronze_customer_master"]))
    out = {
        "silver_sales_clean": sales,
        "silver_sales_rejects": store.replace("silver_sales_rejects", quality.quarantine(sales)),
        "silver_customer_clean": customers,
        "silver_customer_rejects": store.replace("silver_customer_rejects", quality.quarantine(customers)),
        "silver_monthly_targets_clean": store.replace(
            "silver_monthly_targets_clean", cleanse.type_targets(bronze["bronze_monthly_targets"])
        ),
        "silver_product_pricing_clean": store.replace(
            "silver_product_pricing_clean", cleanse.type_pricing(bronze["bronze_product_pricing"])
        ),
    }
    assert_no_rows_lost(
        reconcile_counts(
            bronze["bronze_sales_transactions"],
            sales,
            bronze["bronze_customer_master"],
            customers,
            bronze["bronze_monthly_targets"],
            out["silver_monthly_targets_clean"],
            bronze["bronze_product_pricing"],
            out["silver_product_pricing_clean"],
        )
    )
    return out


def build_gold(silver_tables: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    sales, customers = silver_tables["silver_sales_clean"], silver_tables["silver_customer_clean"]
    fact = store.replace("gold_fact_sales", gold.fact_sales(sales, customers))
    actuals = store.replace("gold_sales_actuals_by_month", gold.monthly_actuals(fact))
    long = store.replace("gold_monthly_targets_long", gold.unpivot_targets(silver_tables["silver_monthly_targets_clean"]))
    return {
        "gold_fact_sales": fact,
        "gold_sales_actuals_by_month": actuals,
        "gold_monthly_targets_long": long,
        "gold_sales_vs_target": store.replace("gold_sales_vs_target", gold.sales_vs_target(long, actuals)),
        "gold_compliance_exceptions": store.replace(
            "gold_compliance_exceptions", quality.compliance_exceptions(sales, customers)
        ),
    }


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table with its row count, read from storage."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, sources: str, store: TableStore) -> DataFrame:
    """Rebuild all fifteen tables from the feeds and publish them; return one row per table with its row count."""
    changed, run = feeds.fingerprint(spark, sources), store.begin()
    bronze = land(spark, sources, run)
    silver_tables = build_silver(bronze, run)
    gold_tables = build_gold(silver_tables, run)
    tables = {**bronze, **silver_tables, **gold_tables}
    store.publish(run, changed)
    return row_counts({name: tables[name] for name in TABLES})


GOLD_SNAPSHOT = ["gold_fact_sales", "gold_sales_vs_target", "gold_compliance_exceptions"]


def load_gold(store: TableStore) -> dict[str, DataFrame]:
    """The three tables reports run on, as stored by the refresh published last."""
    run = store.published()
    return {name: run.read(name) for name in GOLD_SNAPSHOT}
