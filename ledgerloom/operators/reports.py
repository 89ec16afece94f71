"""Dashboard queries: breakdowns, trends, matrices and per-entity summaries."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.fiscal import fiscal_attributes, fiscal_quarter, fiscal_year, month_label
from ledgerloom.functions.reps import resolve_rep
from ledgerloom.operators.calendar import with_fiscal_attributes
from ledgerloom.operators.measures import kpi_summary
from ledgerloom.operators.quality import has_exception
from ledgerloom.sources.store import checkpoint_root

_PERIOD = ["FiscalYear", "FiscalQuarter", "FiscalMonthNum"]
BREAKDOWN_DIMENSIONS = ("region", "branch", "product_category", "sales_rep", "risk_rating")


def _count() -> Column:
    return F.count(F.lit(1))


def sales_breakdown(fact: DataFrame, dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Net sales by each dimension in one pass over the fact.

    Each row is expanded into one (dimension, value) pair per dimension and
    aggregated once (partial aggregation before the shuffle). Values equal
    ignoring case form one group labelled by their smallest spelling; null is
    a group of its own.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    )
    expanded = fact.select(pairs.alias("p"), "net_amount").select("p.dimension", "p.value", "net_amount")
    # Hash-aggregate by exact spelling first (numeric buffers only); the smallest
    # spelling of each case-insensitive group is then taken over distinct spellings.
    spellings = expanded.groupBy("dimension", "value").agg(
        _count().alias("__n"), F.sum("net_amount").alias("__s")
    )
    return (
        spellings.groupBy("dimension", F.upper("value").alias("__value_key"))
        .agg(F.min("value").alias("value"), F.sum("__n").alias("transactions"), F.sum("__s").alias("total_net_sales"))
        .select("dimension", "value", "transactions", F.col("total_net_sales").cast("decimal(28,2)").alias("total_net_sales"))
    )


def fiscal_trend(fact: DataFrame) -> DataFrame:
    """Net sales by fiscal year and month, April first, in fiscal order; undated sales left out."""
    attrs = fiscal_attributes("txn_date")
    dated = fact.where(F.col("txn_date").isNotNull()).select(
        attrs["FiscalYear"].alias("FiscalYear"),
        attrs["FiscalMonthNum"].alias("FiscalMonthNum"),
        attrs["MonthName"].alias("MonthName"),
        "net_amount",
    )
    # MonthName is a function of the fiscal month, so it is a grouping key, not an aggregate.
    return (
        dated.groupBy("FiscalYear", "FiscalMonthNum", "MonthName")
        .agg(_count().alias("transactions"), F.sum("net_amount").alias("total_net_sales"))
        .orderBy("FiscalYear", "FiscalMonthNum")
    )


def status_mix_by_month(fact: DataFrame) -> DataFrame:
    attrs = fiscal_attributes("txn_date")
    dated = fact.where(F.col("txn_date").isNotNull()).select(
        attrs["FiscalYear"].alias("FiscalYear"), attrs["FiscalMonthNum"].alias("FiscalMonthNum"), "status", "net_amount"
    )
    return dated.groupBy("FiscalYear", "FiscalMonthNum", "status").agg(
        _count().alias("transactions"), F.sum("net_amount").alias("total_net_sales")
    )


def exception_matrix(exceptions: DataFrame) -> DataFrame:
    """Exception counts by source and reason; a reason without rows counts 0."""
    reason = F.col("exception_reason")
    return exceptions.groupBy("source_type").agg(
        F.count_if(reason == P.REASON_BOTH).alias("invalid_pan_and_gst"),
        F.count_if(reason == P.REASON_PAN).alias("invalid_pan"),
        F.count_if(reason == P.REASON_GST).alias("invalid_gst"),
    )


def period_start(period: Column) -> Column:
    """The first day of a 'Mon-yy' period label."""
    return F.try_to_date(F.concat(F.lit("1-"), period), "d-MMM-yy")


def fiscal_quarter_variance(vs_target: DataFrame) -> DataFrame:
    """Monthly comparison rolled up to rep and fiscal quarter; reps equal ignoring case are one group."""
    quarters = vs_target.select(
        "sales_rep",
        fiscal_quarter(period_start(F.col("period"))).alias("FiscalQuarter"),
        "target_amount",
        "actual_amount",
    )
    rolled = quarters.groupBy(F.upper("sales_rep").alias("__rep_key"), "FiscalQuarter").agg(
        F.min("sales_rep").alias("sales_rep"),
        F.sum("target_amount").alias("target_amount"),
        F.sum("actual_amount").cast("decimal(38,2)").alias("actual_amount"),
    )
    variance = (F.col("actual_amount") - F.col("target_amount")).cast("decimal(38,2)")
    return rolled.select(
        "sales_rep",
        "FiscalQuarter",
        "target_amount",
        "actual_amount",
        variance.alias("variance_amount"),
    ).withColumn(
        "variance_pct",
        F.when(
            F.col("target_amount") != 0,
            F.col("variance_amount").cast("double") / F.col("target_amount").cast("double") * 100.0,
        ),
    )


def exception_trend_by_month(silver_sales: DataFrame) -> DataFrame:
    """Exception counts by fiscal month of the sale, for all dated rows and for VALID ones."""
    valid = F.col("record_status") == P.VALID
    dated = silver_sales.where(F.col("txn_date").isNotNull()).select(
        fiscal_year("txn_date").alias("FiscalYear"),
        fiscal_attributes("txn_date")["FiscalMonthNum"].alias("FiscalMonthNum"),
        has_exception().alias("__exc"),
        valid.alias("__valid"),
    )
    return dated.groupBy("FiscalYear", "FiscalMonthNum").agg(
        _count().alias("sales_rows"),
        F.count_if("__exc").alias("exception_rows"),
        F.count_if("__valid").alias("valid_rows"),
        F.count_if(F.col("__valid") & F.col("__exc")).alias("valid_exception_rows"),
    )


def exception_rate_by_region(silver_sales: DataFrame) -> DataFrame:
    valid = silver_sales.where(F.col("record_status") == P.VALID)
    return (
        valid.groupBy(F.col("region_clean").alias("region"))
        .agg(_count().alias("valid_sales"), F.count_if(has_exception()).alias("sales_with_exception"))
        .withColumn("exception_rate", F.col("sales_with_exception") / F.col("valid_sales"))
    )


def customer_sales_summary(fact: DataFrame) -> DataFrame:
    """Per-customer totals of valid sales with the master name (partial aggregation absorbs hot accounts).

    The name comes from the customer's one VALID master record, so it is the
    same on all of the key's rows and is grouped on rather than aggregated.
    """
    return fact.groupBy(F.upper("customer_id").alias("customer_key"), "customer_name").agg(
        _count().alias("transactions"),
        F.sum("net_amount").alias("total_net_sales"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )


def credit_exposure_by_risk(silver_customers: DataFrame) -> DataFrame:
    valid = silver_customers.where(F.col("record_status") == P.VALID)
    return valid.groupBy("risk_rating").agg(
        _count().alias("customers"),
        F.sum("credit_limit").alias("total_credit_limit"),
        F.sum("outstanding").alias("total_outstanding"),
        F.count_if(F.col("outstanding") > F.col("credit_limit")).alias("over_limit"),
    )


def onboarding_cohorts(silver_customers: DataFrame) -> DataFrame:
    valid = silver_customers.where(F.col("record_status") == P.VALID)
    return valid.groupBy(
        fiscal_year("onboarding_date_clean").alias("FiscalYear"), F.col("kyc_status_clean").alias("kyc_status")
    ).agg(_count().alias("customers"))


def exceptions_per_customer(exceptions: DataFrame) -> DataFrame:
    """Exception counts per customer key from the exception list alone (no join to the fact)."""
    source = F.col("source_type")
    return exceptions.groupBy(F.upper("customer_id").alias("customer_key")).agg(
        F.count_if(source == P.SALES_SOURCE).alias("sales_exceptions"),
        F.count_if(source == P.CUSTOMER_SOURCE).alias("customer_exceptions"),
    )


def customer_contact_exceptions(silver_customers: DataFrame) -> DataFrame:
    valid = silver_customers.where(F.col("record_status") == P.VALID)
    phone, pin = F.col("is_valid_phone"), F.col("is_valid_pin")
    return valid.where((phone == 0) | (pin == 0)).select(
        "customer_id",
        "phone_clean",
        "pin_code_clean",
        F.when((phone == 0) & (pin == 0), "Invalid phone and PIN")
        .when(phone == 0, "Invalid phone")
        .otherwise("Invalid PIN")
        .alias("reason"),
    )


def fact_with_calendar(fact: DataFrame) -> DataFrame:
    """Each sale with the fiscal attributes of its day; undated sales keep null attributes.

    The calendar dimension is a pure function of the date, so attaching it is
    a projection: no join, no second pass over the fact.
    """
    return with_fiscal_attributes(
        fact.select("transaction_id", "txn_date", "net_amount", "status"), "txn_date"
    ).select("transaction_id", "txn_date", "net_amount", "status", "MonthYear", "FiscalYear", "FiscalQuarter", "FiscalMonthNum")


def customer_dimension(fact: DataFrame, exceptions: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """(customer_key, risk_rating): every customer key of the fact, the exceptions or the valid master, once."""
    key = F.upper("customer_id").alias("customer_key")
    rated = silver_customers.where(F.col("record_status") == P.VALID).select(key, "risk_rating")
    named = fact.select(key).union(exceptions.select(key)).distinct().withColumn("risk_rating", F.lit(None).cast("string"))
    return (
        rated.unionByName(named).where("customer_key is not null").groupBy("customer_key").agg(F.max("risk_rating").alias("risk_rating"))
    )


def exceptions_by_risk(exceptions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Exceptions per risk rating; counted per customer first, so no customer is hot in the join."""
    counts = exceptions.groupBy(F.upper("customer_id").alias("customer_key")).agg(
        F.count_if(F.col("source_type") == P.SALES_SOURCE).alias("sales"),
        F.count_if(F.col("source_type") == P.CUSTOMER_SOURCE).alias("customers"),
    )
    return (
        counts.join(dimension, "customer_key", "left")
        .groupBy("risk_rating")
        .agg(F.sum("sales").alias("sales_exceptions"), F.sum("customers").alias("customer_exceptions"))
    )


def amount_consistency(silver_sales: DataFrame) -> DataFrame:
    """VALID sales off by more than a rupee per unit in the total, or more than a rupee in the net amount."""
    qty, total = F.col("qty_clean"), F.col("total_amount_clean")
    expected = F.round(total * (100 - F.col("discount_pct_clean")) / 100, 2)
    rows = silver_sales.where(F.col("record_status") == P.VALID).select(
        "transaction_id",
        (total - qty * F.col("unit_price_clean")).cast("decimal(38,2)").alias("total_difference"),
        (F.col("net_amount_clean") - expected).cast("decimal(28,2)").alias("net_difference"),
        F.when(qty == 0, 1).otherwise(qty).alias("tolerance"),
    )
    return rows.select(
        "transaction_id", "total_difference", "net_difference",
        F.coalesce(F.abs("total_difference") > F.col("tolerance"), F.lit(False)).alias("total_mismatch"),
        F.coalesce(F.abs("net_difference") > 1, F.lit(False)).alias("net_mismatch"),
    ).where("total_mismatch or net_mismatch")


def customer_group_exposure(clusters: DataFrame, silver_customers: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Credit and VALID sales per cluster of customer records; ``clusters`` has customer_id and cluster_id.

    Sales are summed per customer before the join, so no account is hot in it.
    """
    key = F.upper("customer_id").alias("customer_key")
    sales = silver_sales.where(F.col("record_status") == P.VALID).groupBy(key).agg(
        _count().alias("transactions"), F.sum("net_amount_clean").alias("net_sales")
    )
    customers = silver_customers.where(F.col("record_status") == P.VALID).select(key, "credit_limit", "outstanding", "risk_rating")
    members = clusters.select(key, "cluster_id").join(customers, "customer_key").join(sales, "customer_key", "left")
    return members.groupBy("cluster_id").agg(
        _count().alias("customers"),
        F.sum("credit_limit").cast("decimal(28,2)").alias("total_credit_limit"),
        F.sum("outstanding").cast("decimal(28,2)").alias("total_outstanding"),
        F.size(F.collect_set("risk_rating")).cast("long").alias("risk_ratings"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.sum("net_sales").cast("decimal(28,2)").alias("total_net_sales"),
    )


def slice_cells(fact: DataFrame, dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """The fact summed to fiscal months, statuses and the spellings of each dimension, "total" among them.

    Adds n (sales), priced (those with a net amount) and s (their sum).
    Cells add up: those of two sets of sales, summed, are the cells of both, and
    negative ones take sales away.
    """
    attrs = fiscal_attributes("txn_date")
    values = {"total": F.lit(None).cast("string"), **{d: F.col(d).cast("string") for d in dimensions}}
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in values.items()])
    rows = fact.select(*[attrs[p].alias(p) for p in _PERIOD], "status", "net_amount", F.inline(pairs))
    return rows.groupBy(*_PERIOD, "status", "dimension", "value").agg(
        _count().alias("n"), F.count("net_amount").alias("priced"), F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,2)").alias("s"))


def dashboard_slices(cells: DataFrame) -> DataFrame:
    """Net sales for every choice of period and status, in total and by each breakdown dimension.

    All coarser periods, all statuses together and the labels (the smallest
    spelling of values equal ignoring case) come from the ``cells`` of the fact.
    """
    checkpoint_root(cells.sparkSession)
    cells = cells.withColumn("value_key", F.upper("value")).checkpoint()
    labels = cells.where("value is not null").groupBy("dimension", "value_key").agg(F.min("value").alias("label"))

    levels = F.array(*[
        F.struct(F.lit(level).alias("period_level"), *[(F.col(p) if i < depth else F.lit(None).cast(t)).alias(f"to_{p}")
                                                       for i, (p, t) in enumerate(zip(_PERIOD, ("string", "string", "int"), strict=True))])
        for depth, level in enumerate(("all", "year", "quarter", "month"))
    ])
    choices = F.array(*[
        F.struct(F.lit(level).alias("status_level"), status.alias("to_status"))
        for level, status in (("all", F.lit(None).cast("string")), ("one", F.col("status")))
    ])
    sliced = cells.select("*", F.inline(levels)).where("period_level = 'all' or FiscalYear is not null").select("*", F.inline(choices))
    slices = ["period_level", *[f"to_{p}" for p in _PERIOD], "status_level", "to_status", "dimension", "value_key"]
    net_sales = F.when(F.sum("priced") > 0, F.sum("s")).cast("decimal(28,2)")
    totals = sliced.groupBy(*slices).agg(F.sum("n").alias("transactions"), net_sales.alias("total_net_sales"))
    return totals.join(labels, ["dimension", "value_key"], "left").select(
        "period_level", *[F.col(f"to_{p}").alias(p) for p in _PERIOD], "status_level", F.col("to_status").alias("status"),
        "dimension", F.col("label").alias("value"), "transactions", "total_net_sales",
    )


def dashboard(fact: DataFrame, vs_target: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(visual, series, label, value): a row per figure of the cards, the breakdown chart, the trend line and the exception matrix."""
    figure = lambda value: F.col(value).cast("decimal(38,6)").alias("value")
    text = lambda value: F.lit(value).cast("string")
    names = ["total_net_sales", "total_transactions", "pct_sales_with_exception", "total_target"]
    cards = kpi_summary(fact, exceptions, vs_target).select(F.inline(F.array(*[F.struct(F.lit(n).alias("label"), figure(n)) for n in names])))
    matrix = exception_matrix(exceptions)
    reasons = {P.REASON_BOTH: "invalid_pan_and_gst", P.REASON_PAN: "invalid_pan", P.REASON_GST: "invalid_gst"}
    counts = matrix.select("source_type", F.inline(F.array(*[F.struct(F.lit(r).alias("label"), figure(c)) for r, c in reasons.items()])))
    return (
        cards.select(text("card").alias("visual"), text(None).alias("series"), "label", "value")
        .unionByName(sales_breakdown(fact).select(text("breakdown").alias("visual"), F.col("dimension").alias("series"), F.col("value").alias("label"), figure("total_net_sales")))
        .unionByName(fiscal_trend(fact).select(text("trend").alias("visual"), F.col("FiscalYear").alias("series"), F.col("MonthName").alias("label"), figure("total_net_sales")))
        .unionByName(counts.select(text("matrix").alias("visual"), F.col("source_type").alias("series"), "label", "value"))
    )


def commission_statement(fact: DataFrame, silver_pricing: DataFrame, roster: Sequence[tuple[str, str]] = P.ROSTER) -> DataFrame:
    """Net sales and commission per resolved rep, month and status, at the price list's rate for the product.

    A product that is listed with several different rates, or none, has no rate; its
    sales are summed as ``unrated_amount``. Reps are named as in the monthly actuals.
    """
    rate = F.when(F.min("commission_pct") == F.max("commission_pct"), F.min("commission_pct"))
    rates = silver_pricing.groupBy(F.upper("product_name").alias("product")).agg(rate.alias("rate"))
    dated = fact.where("txn_date is not null").select(
        resolve_rep("sales_rep", roster).alias("rep"), month_label("txn_date").alias("period"), "status", F.upper("product_name").alias("product"), "net_amount"
    )
    # Summed to products first: rates are looked up for sums, not for every sale.
    sums = dated.groupBy("rep", "period", "status", "product").agg(F.sum("net_amount").alias("net")).join(rates, "product", "left")
    reps = sums.withColumn("sales_rep_clean", F.min("rep").over(Window.partitionBy(F.upper("rep"), "period")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    earned = (F.col("net").cast("decimal(28,2)") * F.col("rate") * F.lit(Decimal("0.01"))).cast("decimal(38,6)")
    return reps.groupBy("sales_rep_clean", "period", "status").agg(
        F.sum("net").cast("decimal(28,2)").alias("net_amount"), total(earned).alias("commission"), total(F.when(F.col("rate").isNull(), F.col("net"))).alias("unrated_amount"))
