"""Named jobs over a folder of raw feeds.

Every function takes ``(spark, sources)``: a SparkSession and the folder
holding ``txn_feed``, ``customer_feed``, ``target_sheet`` and
``pricing_sheet``. Each returns a DataFrame. Jobs that maintain a stored table
replace it whole in the session's work area (see
:mod:`ledgerloom.sources.store`) and return what was stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.dates import utc_day
from ledgerloom.operators import audit, calendar, cleanse, gold, history, investigate, measures, profile, quality, reports
from ledgerloom.plans import refresh, silver
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import SILVER_CUSTOMER_COLUMNS, SILVER_SALES_COLUMNS
from ledgerloom.sources import feeds
from ledgerloom.sources.schemas import CUSTOMER_COLUMNS, FEEDS, SALES_COLUMNS, TARGET_COLUMNS
from ledgerloom.sources.store import TableStore, checkpoint_root

_LOG = logging.getLogger(__name__)

SALES_OUT = ["ingest_seq", "transaction_id", "customer_id", "invoice_no", "is_valid_pan", "is_valid_gst",
             "dup_rank", "is_duplicate_txn", "record_status"]
CUSTOMERS_OUT = ["ingest_seq", "customer_id", "customer_name", "is_valid_pan", "is_valid_gst", "is_valid_phone",
                 "is_valid_pin", "dup_rank", "is_duplicate_customer", "record_status"]


def _store(spark: SparkSession, sources: str) -> TableStore:
    return TableStore.for_sources(spark, sources)


def _count(df: DataFrame) -> int:
    return df.count()


class CheckFailed(AssertionError):
    """A reconciliation check of a stored table failed."""


def _check(ok: bool, message: str) -> None:
    if not ok:
        raise CheckFailed(message)


# ---------------------------------------------------------------- Bronze


def land_sales_feed(spark: SparkSession, sources: str) -> DataFrame:
    """Bronze sales: the raw export unchanged, business columns as text, re-sent copies kept."""
    return _store(spark, sources).replace("bronze_sales_transactions", Layers(spark, sources).bronze_sales)


def land_customer_feed(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("bronze_customer_master", Layers(spark, sources).bronze_customers)


def land_target_sheet(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("bronze_monthly_targets", Layers(spark, sources).bronze_targets)


def land_pricing_sheet(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("bronze_product_pricing", Layers(spark, sources).bronze_pricing)


def land_csv_exports(spark: SparkSession, exports: str, null_text: str = "") -> DataFrame:
    """Land all four feeds from CSV exports; returns every sales record, malformed ones as the text they were written as.

    Sound records make up the Bronze tables; the malformed lines of all feeds go to
    ``bronze_malformed_lines`` with their feed and source file. ``null_text`` is how the exports write a null.
    """
    store, malformed, landed = _store(spark, exports), None, {}
    for feed, (schema, table) in FEEDS.items():
        read = feeds.read_export(spark, feeds.feed_path(exports, feed, "csv"), schema, null_text)
        landed[feed] = store.replace(f"landed_{feed}", read)
        store.replace(table, landed[feed].where(F.col(feeds.MALFORMED).isNull()).drop(feeds.MALFORMED))
        file = F.col("source_file") if "source_file" in schema.names else F.lit(f"{feed}.csv")
        lines = landed[feed].where(F.col(feeds.MALFORMED).isNotNull()).select(F.lit(feed).alias("feed"), file.alias("source_file"), feeds.MALFORMED)
        malformed = lines if malformed is None else malformed.unionByName(lines)
    store.replace("bronze_malformed_lines", malformed)
    return landed["txn_feed"]


# ---------------------------------------------------------------- Silver


def _store_silver_sales(spark: SparkSession, sources: str) -> DataFrame:
    layers, store = Layers(spark, sources), _store(spark, sources)
    stored = store.replace("silver_sales_clean", layers.silver_sales.select(*SILVER_SALES_COLUMNS, "loaded_at", "source_file"))
    rejects = store.replace("silver_sales_rejects", quality.quarantine(stored))
    counts = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("record_status") == P.VALID).alias("v")).first()
    _check(counts["n"] == _count(layers.bronze_sales), "silver sales rows differ from Bronze rows")
    _check(counts["n"] == counts["v"] + _count(rejects), "VALID plus REJECT rows differ from Bronze rows")
    return stored


def _store_silver_customers(spark: SparkSession, sources: str) -> DataFrame:
    layers, store = Layers(spark, sources), _store(spark, sources)
    stored = store.replace("silver_customer_clean", layers.silver_customers.select(*SILVER_CUSTOMER_COLUMNS, "loaded_at"))
    rejects = store.replace("silver_customer_rejects", quality.quarantine(stored))
    counts = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("record_status") == P.VALID).alias("v")).first()
    _check(counts["n"] == _count(layers.bronze_customers), "silver customer rows differ from Bronze rows")
    _check(counts["n"] == counts["v"] + _count(rejects), "VALID plus REJECT rows differ from Bronze rows")
    return stored


def silver_sales(spark: SparkSession, sources: str) -> DataFrame:
    """Clean, flag and classify every sales row; stores the Silver table and its rejects."""
    return _store_silver_sales(spark, sources).select(*SALES_OUT)


def sales_rejects(spark: SparkSession, sources: str) -> DataFrame:
    """Rejected sales rows, quarantined in their own table so that none is silently lost."""
    _store_silver_sales(spark, sources)
    return _store(spark, sources).read("silver_sales_rejects").select(
        "ingest_seq", "transaction_id", "customer_id", "invoice_no", "dup_rank", "is_duplicate_txn"
    )


def silver_customers(spark: SparkSession, sources: str) -> DataFrame:
    return _store_silver_customers(spark, sources).select(*CUSTOMERS_OUT)


def customer_rejects(spark: SparkSession, sources: str) -> DataFrame:
    _store_silver_customers(spark, sources)
    return _store(spark, sources).read("silver_customer_rejects").select(
        "ingest_seq", "customer_id", "customer_name", "dup_rank", "is_duplicate_customer"
    )


def silver_targets(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("silver_monthly_targets_clean", Layers(spark, sources).silver_targets)


def silver_pricing(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("silver_product_pricing_clean", Layers(spark, sources).silver_pricing)


def sales_code_cleaning(spark: SparkSession, sources: str) -> DataFrame:
    return cleanse.sales_codes(Layers(spark, sources).bronze_sales)


def sales_amount_parsing(spark: SparkSession, sources: str) -> DataFrame:
    return cleanse.sales_amounts(Layers(spark, sources).bronze_sales)


def sale_date_parsing(spark: SparkSession, sources: str) -> DataFrame:
    return cleanse.sale_dates(Layers(spark, sources).bronze_sales)


def customer_field_cleaning(spark: SparkSession, sources: str) -> DataFrame:
    return cleanse.customer_fields(Layers(spark, sources).bronze_customers)


def onboarding_date_parsing(spark: SparkSession, sources: str) -> DataFrame:
    return cleanse.onboarding_dates(Layers(spark, sources).bronze_customers)


# ---------------------------------------------------------------- Gold


def gold_fact_sales(spark: SparkSession, sources: str) -> DataFrame:
    """The sales fact, stored; checked to hold exactly one row per VALID sale."""
    layers, counted = Layers(spark, sources), Observation()
    sales = quality.valid_rows(layers.first_sales)
    observed = sales.observe(counted, F.count(F.lit(1)).alias("rows"))
    stored = _store(spark, sources).replace("gold_fact_sales", gold.fact_sales(observed, layers.first_customers, layers.hot_customers))
    # Rows are counted while the fact is written. A task that was run again may have counted twice, so a difference is looked into.
    rows = _count(stored)
    _check(rows == counted.get["rows"] or rows == _count(sales), "fact rows differ from VALID sales rows")
    return stored


def monthly_actuals(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("gold_sales_actuals_by_month", Layers(spark, sources).actuals)


def targets_long(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("gold_monthly_targets_long", Layers(spark, sources).targets_long)


def sales_vs_target(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    stored = _store(spark, sources).replace("gold_sales_vs_target", layers.vs_target)
    _check(_count(stored) == 12 * _count(layers.bronze_targets), "variance rows differ from twelve per target row")
    return stored


def compliance_exceptions(spark: SparkSession, sources: str) -> DataFrame:
    return _store(spark, sources).replace("gold_compliance_exceptions", Layers(spark, sources).exceptions)


def compliance_exceptions_valid_only(spark: SparkSession, sources: str) -> DataFrame:
    return Layers(spark, sources).exceptions_valid_only


def fiscal_calendar(spark: SparkSession, sources: str) -> DataFrame:
    return calendar.fiscal_calendar(Layers(spark, sources).booked)


def fact_with_calendar(spark: SparkSession, sources: str) -> DataFrame:
    return reports.fact_with_calendar(Layers(spark, sources).booked)


def net_sales_by_risk(spark: SparkSession, sources: str) -> DataFrame:
    """Net sales by customer risk rating, from the raw feeds through Silver and the fact in one job."""
    return Layers(spark, sources).fact.groupBy("risk_rating").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("net_amount").alias("total_net_sales")
    )


def full_refresh_run(spark: SparkSession, sources: str) -> DataFrame:
    return refresh.full_refresh(spark, sources, _store(spark, sources))


def _snapshot(spark: SparkSession, sources: str) -> dict[str, DataFrame]:
    """The three report tables of one refresh, which is run first if none was completed since the feeds last changed."""
    store = _store(spark, sources)
    latest = store.latest()
    if latest is None or latest["feeds"] != feeds.fingerprint(spark, sources):
        refresh.full_refresh(spark, sources, store)
    return refresh.load_gold(store)


def gold_snapshot_load(spark: SparkSession, sources: str) -> DataFrame:
    """The fact, variance and exception tables of one refresh, loaded together for reporting; one row per table with its row count."""
    return refresh.row_counts(_snapshot(spark, sources))


def dashboard_refresh(spark: SparkSession, sources: str) -> DataFrame:
    """Every figure of the dashboard, computed from the stored tables of one refresh."""
    tables = _snapshot(spark, sources)
    return reports.dashboard(tables["gold_fact_sales"], tables["gold_sales_vs_target"], tables["gold_compliance_exceptions"])


# ---------------------------------------------------------------- Measures


def total_net_sales(spark: SparkSession, sources: str) -> DataFrame:
    return measures.total_net_sales(Layers(spark, sources).booked)


def total_transactions(spark: SparkSession, sources: str) -> DataFrame:
    return measures.total_transactions(Layers(spark, sources).booked)


def total_target(spark: SparkSession, sources: str) -> DataFrame:
    return measures.total_target(Layers(spark, sources).targets_long)


def total_actual(spark: SparkSession, sources: str) -> DataFrame:
    return measures.total_actual(Layers(spark, sources).vs_target)


def target_achievement(spark: SparkSession, sources: str) -> DataFrame:
    return measures.target_achievement(Layers(spark, sources).vs_target)


def sales_exception_count(spark: SparkSession, sources: str) -> DataFrame:
    return measures.sales_exception_count(Layers(spark, sources).exceptions)


def pct_sales_with_exception(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return measures.pct_sales_with_exception(layers.booked, layers.exceptions)


def pct_valid_sales_with_exception(spark: SparkSession, sources: str) -> DataFrame:
    return measures.pct_valid_sales_with_exception(Layers(spark, sources).first_sales)


def total_exceptions(spark: SparkSession, sources: str) -> DataFrame:
    return measures.total_exceptions(Layers(spark, sources).exceptions)


def kpi_summary(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return measures.kpi_summary(layers.booked, layers.exceptions, layers.targets_long)


def sliced_kpis(spark: SparkSession, sources: str, fiscal_year: str = "FY2025", status: str = "Completed") -> DataFrame:
    layers = Layers(spark, sources)
    return measures.sliced_kpis(layers.booked, layers.exceptions, layers.targets_long, [fiscal_year], [status])


# ---------------------------------------------------------------- Reports


def sales_breakdown(spark: SparkSession, sources: str) -> DataFrame:
    return reports.sales_breakdown(Layers(spark, sources).fact)


def fiscal_trend(spark: SparkSession, sources: str) -> DataFrame:
    return reports.fiscal_trend(Layers(spark, sources).booked)


def exception_matrix(spark: SparkSession, sources: str) -> DataFrame:
    return reports.exception_matrix(Layers(spark, sources).exceptions)


def status_mix_by_month(spark: SparkSession, sources: str) -> DataFrame:
    return reports.status_mix_by_month(Layers(spark, sources).booked)


def fiscal_quarter_variance(spark: SparkSession, sources: str) -> DataFrame:
    return reports.fiscal_quarter_variance(Layers(spark, sources).vs_target)


def exception_trend_by_month(spark: SparkSession, sources: str) -> DataFrame:
    return reports.exception_trend_by_month(Layers(spark, sources).silver_sales)


def exception_rate_by_region(spark: SparkSession, sources: str) -> DataFrame:
    return reports.exception_rate_by_region(Layers(spark, sources).first_sales)


def customer_sales_summary(spark: SparkSession, sources: str) -> DataFrame:
    return reports.customer_sales_summary(Layers(spark, sources).fact)


def credit_exposure_by_risk(spark: SparkSession, sources: str) -> DataFrame:
    return reports.credit_exposure_by_risk(Layers(spark, sources).first_customers)


def onboarding_cohorts(spark: SparkSession, sources: str) -> DataFrame:
    return reports.onboarding_cohorts(Layers(spark, sources).first_customers)


def exceptions_per_customer(spark: SparkSession, sources: str) -> DataFrame:
    return reports.exceptions_per_customer(Layers(spark, sources).exceptions)


def exceptions_by_risk(spark: SparkSession, sources: str) -> DataFrame:
    """Compliance exceptions of both sources by customer risk rating, through a stored customer dimension."""
    layers = Layers(spark, sources)
    dimension = reports.customer_dimension(layers.fact, layers.exceptions, layers.first_customers)
    stored = _store(spark, sources).replace("gold_customer_dimension", dimension)
    return reports.exceptions_by_risk(layers.exceptions, stored)


def amount_consistency(spark: SparkSession, sources: str) -> DataFrame:
    """VALID sales whose amounts don't follow from quantity, price and discount."""
    return reports.amount_consistency(Layers(spark, sources).first_sales)


def misread_amounts(spark: SparkSession, sources: str) -> DataFrame:
    """VALID sales whose reported net amount isn't the one written in the export."""
    return investigate.misread_amounts(silver.first_sales(Layers(spark, sources).bronze_sales, "Net_Amount"))


def double_booked_sales(spark: SparkSession, sources: str) -> DataFrame:
    """VALID sales booked again under another transaction number."""
    return investigate.double_booked_sales(Layers(spark, sources).first_sales)


def audit_sample(spark: SparkSession, sources: str) -> DataFrame:
    """The sales an auditor tests by hand: 200 rupees of net sales, evenly spaced, and the sales that hold them."""
    checkpoint_root(spark)
    return investigate.audit_sample(Layers(spark, sources).first_sales)


def commission_statement(spark: SparkSession, sources: str) -> DataFrame:
    """Each rep's monthly commission by status, from the price list's rates."""
    layers = Layers(spark, sources)
    return reports.commission_statement(layers.booked, layers.silver_pricing)


def pricing_compliance(spark: SparkSession, sources: str) -> DataFrame:
    """VALID sales that break the price list's discount or quantity limit."""
    layers = Layers(spark, sources)
    return investigate.pricing_compliance(layers.first_sales, layers.silver_pricing)


def tax_id_mismatches(spark: SparkSession, sources: str) -> DataFrame:
    """VALID sales that carry a well-formed tax ID of someone else."""
    layers = Layers(spark, sources)
    return investigate.tax_id_mismatches(layers.first_sales, layers.first_customers, layers.hot_customers)


def missing_customer_recovery(spark: SparkSession, sources: str) -> DataFrame:
    """A master customer for each sale without a known one, where its tax IDs point to exactly one."""
    layers = Layers(spark, sources)
    return investigate.missing_customer_recovery(layers.first_sales, layers.first_customers, layers.hot_customers)


def resent_sale_changes(spark: SparkSession, sources: str) -> DataFrame:
    """What re-sent copies of a sale changed against the first copy."""
    layers = Layers(spark, sources)
    return investigate.resent_sale_changes(layers.silver_sales, layers.hot_transactions)


def month_restatements(spark: SparkSession, sources: str) -> DataFrame:
    """Each fiscal month's net sales as it stood at the end of every load month."""
    return history.month_restatements(silver.clean_sales(Layers(spark, sources).bronze_sales), utc_day("loaded_at"))


def customer_history(spark: SparkSession, sources: str) -> DataFrame:
    """Every version of a customer's master data with the time it held."""
    return history.customer_history(silver.clean_customers(Layers(spark, sources).bronze_customers), utc_day("loaded_at"))


def rating_migration(spark: SparkSession, sources: str) -> DataFrame:
    """Net sales by the risk rating customers had when each sale landed, against their rating now."""
    checkpoint_root(spark)
    return history.rating_migration(quality.valid_rows(Layers(spark, sources).first_sales), customer_history(spark, sources))


def dashboard_slices(spark: SparkSession, sources: str) -> DataFrame:
    """Sales for every choice of the period and status slicers, in total and by each breakdown."""
    return reports.dashboard_slices(reports.slice_cells(Layers(spark, sources).fact))


def customer_group_exposure(spark: SparkSession, sources: str) -> DataFrame:
    """Credit exposure and sales over customer records that are one entity."""
    layers = Layers(spark, sources)
    return reports.customer_group_exposure(customer_identity_clusters(spark, sources), layers.first_customers, layers.first_sales)


def customer_contact_exceptions(spark: SparkSession, sources: str) -> DataFrame:
    return reports.customer_contact_exceptions(Layers(spark, sources).first_customers)


# ---------------------------------------------------------------- Audit


def reconcile_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Row counts per feed; raises when a Silver table's rows differ from its Bronze rows."""
    layers = Layers(spark, sources)
    counts = audit.reconcile_counts(
        layers.bronze_sales, layers.silver_sales, layers.bronze_customers, layers.silver_customers,
        layers.bronze_targets, layers.silver_targets, layers.bronze_pricing, layers.silver_pricing,
    )
    audit.assert_no_rows_lost(counts)
    return counts.select("feed", "total_rows", "valid_rows", "rejected_rows")


def detect_fanout(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return audit.detect_fanout(layers.first_sales, layers.bronze_customers)


def orphan_sales(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return audit.orphan_sales(layers.first_sales, layers.first_customers, layers.hot_customers)


def scale_check(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return audit.scale_check(layers.booked, layers.targets_long)


def rejects_with_reason(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return quality.rejects_with_reason(layers.silver_sales, layers.silver_customers)


def duplicate_transaction_groups(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return audit.duplicate_groups(
        layers.bronze_sales, layers.silver_sales, "Transaction_ID", "transaction_id", SALES_COLUMNS, "transaction_key"
    )


def duplicate_customer_groups(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    compare = [c for c in CUSTOMER_COLUMNS if c != "Customer_ID"]
    return audit.duplicate_groups(
        layers.bronze_customers, layers.silver_customers, "Customer_ID", "customer_id", compare, "customer_key"
    )


def rep_name_variants(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return audit.rep_name_variants(layers.booked, layers.silver_targets)


def repeated_target_reps(spark: SparkSession, sources: str) -> DataFrame:
    return audit.repeated_target_reps(Layers(spark, sources).bronze_targets, TARGET_COLUMNS)


def unmatched_actuals(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    return audit.unmatched_actuals(layers.actuals, layers.targets_long)


def actual_vs_fact_tieout(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    checkpoint_root(spark)
    # Every figure adds up net amounts by rep and date, so the sales are summed to those once.
    sums = layers.booked.groupBy("txn_date", "sales_rep").agg(F.sum("net_amount").alias("net_amount")).checkpoint()
    actuals = gold.monthly_actuals(sums)
    return audit.actual_vs_fact_tieout(sums, actuals, layers.targets_long, gold.sales_vs_target(layers.targets_long, actuals))


# ---------------------------------------------------------------- Profiling

_SALES_CODE_RULES = ("Region", "Branch", "Product_Category", "Status", "Payment_Mode")
_SALES_CODE_CLEAN = {
    "Region": "region_clean", "Branch": "branch_clean", "Product_Category": "product_category_clean",
    "Status": "status_clean", "Payment_Mode": "payment_mode_clean",
}


def code_mapping_audit(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    sales_rules = cleanse.sales_code_columns()
    customer_rules = cleanse.customer_field_columns()
    sales = profile.code_mapping(layers.bronze_sales, {raw: sales_rules[clean] for raw, clean in _SALES_CODE_CLEAN.items()})
    customers = profile.code_mapping(
        layers.bronze_customers,
        {"Risk_Rating": customer_rules["risk_rating"], "KYC_Status": customer_rules["kyc_status_clean"]},
    )
    return sales.unionByName(customers)


def parse_failure_report(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    codes, amounts = cleanse.sales_code_columns(), cleanse.sales_amount_columns()
    fields = cleanse.customer_field_columns()
    sales = profile.parse_failures(
        layers.bronze_sales,
        "sales",
        {
            "Date": cleanse.sale_date_columns()["txn_date"],
            "Qty": amounts["qty_clean"],
            "Unit_Price": amounts["unit_price_clean"],
            "Total_Amount": amounts["total_amount_clean"],
            "Discount_Pct": amounts["discount_pct_clean"],
            "Net_Amount": amounts["net_amount_clean"],
            "Region": codes["region_clean"],
            "Product_Category": codes["product_category_clean"],
            "Status": codes["status_clean"],
        },
    )
    customers = profile.parse_failures(
        layers.bronze_customers,
        "customers",
        {
            "Onboarding_Date": cleanse.onboarding_date_columns()["onboarding_date_clean"],
            "Credit_Limit": fields["credit_limit"],
            "Outstanding": fields["outstanding"],
            "KYC_Status": fields["kyc_status_clean"],
        },
    )
    return sales.unionByName(customers)


def column_null_profile(spark: SparkSession, sources: str) -> DataFrame:
    layers = Layers(spark, sources)
    parts = [
        profile.null_profile(layers.bronze_sales, "txn_feed"),
        profile.null_profile(layers.bronze_customers, "customer_feed"),
        profile.null_profile(layers.bronze_targets, "target_sheet"),
        profile.null_profile(layers.bronze_pricing, "pricing_sheet"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- Estimates, entities and models


def approx_distinct_customers_by_branch(spark: SparkSession, sources: str) -> DataFrame:
    from ledgerloom.operators.approx import approx_distinct_by

    return approx_distinct_by(Layers(spark, sources).booked, "branch", F.upper("customer_id"))


def approx_net_amount_quantiles(spark: SparkSession, sources: str) -> DataFrame:
    from ledgerloom.operators.approx import approx_quantiles_by

    return approx_quantiles_by(Layers(spark, sources).booked, "product_category", "net_amount")


def approx_heavy_customers(spark: SparkSession, sources: str) -> DataFrame:
    from ledgerloom.operators.approx import heavy_keys

    return heavy_keys(Layers(spark, sources).booked, F.upper("customer_id"), 0.01, "customer_key")


def customer_identity_clusters(spark: SparkSession, sources: str) -> DataFrame:
    """VALID customers grouped into entities by shared valid PAN, GST number or phone."""
    from ledgerloom.operators.identity import connected_components, link_table

    valid = quality.valid_rows(Layers(spark, sources).first_customers).withColumn("node", F.upper("customer_id"))
    links = link_table(
        valid,
        "node",
        {
            "pan": F.when(F.col("is_valid_pan") == 1, F.upper("pan_raw")),
            "gst": F.when(F.col("is_valid_gst") == 1, F.upper("gst_no_raw")),
            "phone": F.when(F.col("is_valid_phone") == 1, F.col("phone_clean")),
        },
    )
    components = connected_components(valid.select("node"), links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        valid.select("customer_id", "node")
        .join(components, "node")
        .join(sizes, "component")
        .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def _risk_inputs(spark: SparkSession, sources: str):
    from ledgerloom.operators.risk_model import LABELS

    valid = quality.valid_rows(Layers(spark, sources).first_customers)
    known = F.col("risk_rating").isin(list(LABELS))
    return valid.where(known), valid.where(~known | F.col("risk_rating").isNull())


def risk_rating_model(spark: SparkSession, sources: str) -> DataFrame:
    """Predicted risk rating for VALID customers without a usable one, from a forest trained on all the rest.

    The accuracy that a model without the held-out fifth reaches is logged beside the majority share.
    """
    from ledgerloom.operators.risk_model import predict, train_and_evaluate, train_on_all

    labelled, unlabelled = _risk_inputs(spark, sources)
    _, report = train_and_evaluate(labelled)
    _LOG.info("risk model: %s", report.first().asDict())
    return predict(train_on_all(labelled), unlabelled)


def risk_model_quality(spark: SparkSession, sources: str) -> DataFrame:
    """Held-out accuracy of the risk-rating model next to the share of the most common label."""
    from ledgerloom.operators.risk_model import train_and_evaluate

    labelled, _ = _risk_inputs(spark, sources)
    _, report = train_and_evaluate(labelled)
    return report


# ---------------------------------------------------------------- Incremental loads

def incremental_sales_merge(
    spark: SparkSession, sources: str, batches_per_step: int | None = None, max_steps: int | None = None
) -> DataFrame:
    """Merge the sales export files into the stored Silver sales table, file batches in arrival order."""
    from ledgerloom.sources.store import work_area
    from ledgerloom.streaming.incremental import load_sales_files

    root = work_area(spark, sources) + "/incremental/sales"
    stored = load_sales_files(spark, Layers(spark, sources).bronze_sales, root, batches_per_step, max_steps)
    return stored.select(*SALES_OUT)


def incremental_customer_merge(
    spark: SparkSession, sources: str, batches_per_step: int | None = None, max_steps: int | None = None
) -> DataFrame:
    """Merge customer-master records into the stored Silver customer table, one UTC load day per batch."""
    from ledgerloom.sources.store import work_area
    from ledgerloom.streaming.incremental import load_customer_days

    root = work_area(spark, sources) + "/incremental/customers"
    stored = load_customer_days(spark, Layers(spark, sources).bronze_customers, root, batches_per_step, max_steps)
    return stored.select(*CUSTOMERS_OUT)


def incremental_gold_refresh(spark: SparkSession, sources: str, max_days: int | None = None) -> DataFrame:
    """Load what has landed since the last run into the stored fact and exception list; one row per load day with the state after it."""
    from ledgerloom.sources.store import work_area
    from ledgerloom.streaming.gold_history import GoldHistory

    layers, history = Layers(spark, sources), GoldHistory(spark, work_area(spark, sources) + "/incremental/gold")
    history.load(layers.bronze_sales, layers.bronze_customers, max_days)
    return history.states()


def incremental_dashboard(spark: SparkSession, sources: str) -> DataFrame:
    """Sales for every slicer choice, from sums that each load only changes by what it added, replaced or took away."""
    from ledgerloom.sources.store import work_area
    from ledgerloom.streaming.gold_history import GoldHistory

    incremental_gold_refresh(spark, sources)
    return reports.dashboard_slices(GoldHistory(spark, work_area(spark, sources) + "/incremental/gold").cells())


# ---------------------------------------------------------------- Streams


def _trigger(trigger: dict | None) -> dict:
    """Keyword for the stream writers: catch up and stop by default, or a trigger such as
    ``{"processingTime": "1 minute"}`` to keep running (the call then blocks until stopped)."""
    return {} if trigger is None else {"trigger": trigger}


def _stream_root(spark: SparkSession, sources: str, job: str) -> str:
    from ledgerloom.sources.store import work_area

    return f"{work_area(spark, sources)}/streaming/{job}"


def streaming_sales_landing(
    spark: SparkSession, sources: str, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame:
    """Land arriving sales files into Bronze exactly once; progress survives restarts."""
    from ledgerloom.streaming.sales_stream import land_stream, read_sales_stream

    stream = read_sales_stream(spark, sources, max_files_per_trigger)
    out = land_stream(stream, _stream_root(spark, sources, "landing"), **_trigger(trigger))
    return spark.read.parquet(out)


def streaming_compliance_exceptions(
    spark: SparkSession, sources: str, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame:
    from ledgerloom.streaming.sales_stream import exceptions_stream, read_sales_stream

    stream = read_sales_stream(spark, sources, max_files_per_trigger)
    out = exceptions_stream(stream, _stream_root(spark, sources, "exceptions"), **_trigger(trigger))
    return spark.read.parquet(out)


def streaming_sales_validation(
    spark: SparkSession, sources: str, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame:
    """Classify arriving sales rows, ranking duplicates against everything stored before."""
    from ledgerloom.streaming.sales_stream import read_sales_stream, stream_target, validate_stream

    target = stream_target(spark, _stream_root(spark, sources, "validation"))
    validate_stream(read_sales_stream(spark, sources, max_files_per_trigger), target, **_trigger(trigger))
    return target.stored().select(*SALES_OUT)


def streaming_daily_net_sales(
    spark: SparkSession, sources: str, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame:
    from ledgerloom.streaming.sales_stream import daily_net_sales, read_sales_stream, stream_target, validate_stream

    root = _stream_root(spark, sources, "daily_net_sales")
    daily = daily_net_sales(f"{root}/daily")
    validate_stream(read_sales_stream(spark, sources, max_files_per_trigger), stream_target(spark, root), [daily], **_trigger(trigger))
    return daily.read(spark).select("txn_date", "transactions", "net_sales")


def streaming_load_monitor(
    spark: SparkSession, sources: str, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame:
    from ledgerloom.streaming.sales_stream import hourly_load_monitor, read_sales_stream, stream_target, validate_stream

    root = _stream_root(spark, sources, "load_monitor")
    hourly = hourly_load_monitor(f"{root}/hourly")
    validate_stream(read_sales_stream(spark, sources, max_files_per_trigger), stream_target(spark, root), [hourly], **_trigger(trigger))
    return hourly.read(spark).select("window_start", "rows", "rejected_rows", "exception_rows")
