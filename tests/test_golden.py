"""A small hand-worked run with every reject path, a fan-out, orphans and repeated reps.

All rows are made up for the test.
"""

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import calendar, history, investigate, measures
from ledgerloom.plans import queries, silver
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.feeds import feed_path
from ledgerloom.sources.schemas import CUSTOMER_SCHEMA, PRICING_SCHEMA, SALES_SCHEMA, TARGET_SCHEMA

PAN, GST = "ABCDE1234F", "27ABCDE1234F1Z5"
LOADED = datetime(2024, 6, 1, 9, 30)

# seq, Transaction_ID, Date, Customer_ID, Net_Amount, Sales_Rep, Status, Invoice_No, PAN, GST_No
SALES = [
    (1, "T1", "45383", "K1", "1,000.00", "Rahul Sharma", "Completed", "I1", PAN, GST),
    (2, "T2", "15-Apr-2024", "K1", "500", "R. Sharma", "cancelled", "I2", "X", GST),
    (3, "T2", "16-Apr-2024", "K1", "999", "Rahul Sharma", "Completed", "I3", PAN, "X"),
    (4, "T3", "31-Mar-2025", "K9", "200", "PRIYA PATEL", "Pending", "I4", "", ""),
    (5, "T4", "", "K2", "50", "Priya Patel", "Completed", "I5", PAN.lower(), GST),
    (6, "T5", "1-May-2024", "K2", "70", "Priya Patel", "Completed", "", PAN, GST),
    (7, "T5", "1-May-2024", "K2", "70", "Priya Patel", "Completed", "I6", PAN, GST),
    (8, "", "1-May-2024", "K2", "10", "Priya Patel", "Completed", "I7", PAN, GST),
    (9, "T6", "1-May-2024", "", "10", "Priya Patel", "Completed", "I8", PAN, GST),
    (10, "T7", "1-Apr-2025", "k2", "30", "Priya Patel", "Completed", "I9", PAN, GST),
    (11, "T8", "2-May-2024", "K3", "20", "Zed Rao", "Completed", "I10", PAN, GST),
]
# seq, Customer_ID, Customer_Name, Risk_Rating, PAN, GST_No
CUSTOMERS = [
    (1, "K1", "Alder", "low", PAN, GST),
    (2, "K1", "Alder Ltd", "high", PAN, "X"),
    (3, "K2", "Birch", "High", PAN, GST),
    (4, "K3", "", "", "", ""),
]


def _sales_row(seq, tid, day, cid, net, rep, status, inv, pan, gst):
    values = {c: "" for c in SALES_SCHEMA.fieldNames()[3:]}
    values.update(
        Transaction_ID=tid, Date=day, Customer_ID=cid, Net_Amount=net, Sales_Rep=rep, Status=status,
        Invoice_No=inv, PAN=pan, GST_No=gst,
    )
    return (seq, LOADED, "sales_export_1.csv", *values.values())


def _customer_row(seq, cid, name, risk, pan, gst):
    values = {c: "" for c in CUSTOMER_SCHEMA.fieldNames()[2:]}
    values.update(Customer_ID=cid, Customer_Name=name, Risk_Rating=risk, PAN=pan, GST_No=gst)
    return (100 + seq, LOADED, *values.values())


def _targets():
    rahul = ["1000"] * 12
    rahul[1] = "0"
    priya = ["400"] * 12
    priya[2] = ""
    return [("Rahul Sharma", "North", *rahul, "11000"), ("Priya Patel", "South", *priya, "4400")]


@pytest.fixture(scope="module")
def golden(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([_sales_row(*r) for r in SALES], SALES_SCHEMA).write.parquet(feed_path(root, "txn_feed"))
    spark.createDataFrame([_customer_row(*r) for r in CUSTOMERS], CUSTOMER_SCHEMA).write.parquet(feed_path(root, "customer_feed"))
    spark.createDataFrame(_targets(), TARGET_SCHEMA).write.parquet(feed_path(root, "target_sheet"))
    spark.createDataFrame([("Loans", "Home Loan", "100", "0", "1.00", "1", "5")], PRICING_SCHEMA).write.parquet(
        feed_path(root, "pricing_sheet")
    )
    return root


def one(df):
    return df.first()[0]


def test_classification_counts(spark, golden):
    counts = {r["feed"]: (r["total_rows"], r["valid_rows"], r["rejected_rows"]) for r in queries.reconcile_counts(spark, golden).collect()}
    assert counts["sales"] == (11, 6, 5)
    assert counts["customers"] == (4, 2, 2)
    valid = {r["transaction_id"] for r in queries.silver_sales(spark, golden).where("record_status = 'VALID'").collect()}
    assert valid == {"T1", "T2", "T3", "T4", "T7", "T8"}


def test_reasons(spark, golden):
    got = {(r["source_type"], r["ingest_seq"]): r["reasons"] for r in queries.rejects_with_reason(spark, golden).collect()}
    assert got[("sales", 3)] == ["duplicate"]
    assert got[("sales", 6)] == ["missing invoice_no"]
    assert got[("sales", 7)] == ["duplicate"]
    assert got[("sales", 8)] == ["missing transaction_id"]
    assert got[("sales", 9)] == ["missing customer_id"]
    assert got[("customers", 102)] == ["duplicate"]
    assert got[("customers", 104)] == ["missing customer_name"]


def test_fact_never_fans_out(spark, golden):
    fact = queries.gold_fact_sales(spark, golden)
    assert fact.count() == 6
    assert sum(r["extra_fact_rows"] for r in queries.detect_fanout(spark, golden).collect()) == 2
    assert {r["transaction_id"] for r in queries.orphan_sales(spark, golden).collect()} == {"T3", "T8"}


def test_net_sales_by_risk(spark, golden):
    got = {r["risk_rating"]: r["total_net_sales"] for r in queries.net_sales_by_risk(spark, golden).collect()}
    assert got == {"LOW": Decimal("1500.00"), "HIGH": Decimal("80.00"), None: Decimal("220.00")}


def test_monthly_actuals_and_variance(spark, golden):
    actuals = {(r[0], r[1]): r[2] for r in queries.monthly_actuals(spark, golden).collect()}
    assert actuals == {
        ("Rahul Sharma", "Apr-24"): Decimal("1500.00"),
        ("Priya Patel", "Mar-25"): Decimal("200.00"),
        ("Priya Patel", "Apr-25"): Decimal("30.00"),
        ("Zed Rao", "May-24"): Decimal("20.00"),
    }
    vs = {(r["sales_rep"], r["period"]): (r["variance_amount"], r["variance_pct"]) for r in queries.sales_vs_target(spark, golden).collect()}
    assert len(vs) == 24
    assert vs[("Rahul Sharma", "Apr-24")] == (Decimal("500.00"), Decimal("50.0"))
    assert vs[("Rahul Sharma", "May-24")] == (Decimal("0.00"), None)
    assert vs[("Priya Patel", "Mar-25")] == (Decimal("-200.00"), Decimal("-50.0"))
    assert vs[("Priya Patel", "Jun-24")] == (None, None)
    others = [v for k, v in vs.items() if k not in {("Rahul Sharma", "Apr-24"), ("Rahul Sharma", "May-24"), ("Priya Patel", "Mar-25"), ("Priya Patel", "Jun-24")}]
    assert all(pct == Decimal("-100.0") for _, pct in others)


def test_measures(spark, golden):
    assert one(queries.total_net_sales(spark, golden)) == Decimal("1800.00")
    assert one(queries.total_transactions(spark, golden)) == 6
    assert one(queries.total_target(spark, golden)) == Decimal("15400.00")
    assert one(queries.total_actual(spark, golden)) == Decimal("1700.00")
    assert round(one(queries.target_achievement(spark, golden)), 4) == 0.1104
    assert one(queries.sales_exception_count(spark, golden)) == 3
    assert one(queries.pct_sales_with_exception(spark, golden)) == 0.5
    assert one(queries.total_exceptions(spark, golden)) == 5
    assert one(queries.compliance_exceptions_valid_only(spark, golden).where("source_type = 'Sales Transaction'").groupBy().count()) == 2


def test_status_slicer_reaches_only_the_fact(spark, golden):
    layers = Layers(spark, golden)
    row = measures.sliced_kpis(layers.fact, layers.exceptions, layers.vs_target, statuses=["Completed"]).first()
    assert row["total_net_sales"] == Decimal("1100.00")
    assert row["total_transactions"] == 4
    assert row["pct_sales_with_exception"] == 0.75
    assert row["sales_exceptions"] == 3
    assert row["total_target"] == Decimal("15400.00")


def test_calendar_has_no_gaps(spark, golden):
    cal = queries.fiscal_calendar(spark, golden)
    bounds = cal.agg(F.min("Date"), F.max("Date"), F.count(F.lit(1))).first()
    assert (str(bounds[0]), str(bounds[1]), bounds[2]) == ("2024-04-01", "2025-04-01", 366)
    joined = calendar.attach_calendar(Layers(spark, golden).fact, cal)
    assert joined.count() == 6


def test_tax_ids_never_change_status(spark, golden):
    layers = Layers(spark, golden)
    before = {r["ingest_seq"]: r["record_status"] for r in layers.silver_sales.collect()}
    swapped = layers.bronze_sales.withColumn("PAN", F.lit("bad")).withColumn("GST_No", F.lit(None).cast("string"))
    from ledgerloom.plans.silver import silver_sales

    after = {r["ingest_seq"]: r["record_status"] for r in silver_sales(swapped).collect()}
    assert before == after


def test_ranking_splits_hot_groups_exactly(spark, golden):
    """Tiny blocks force every key across several blocks; ranks must not change."""
    from ledgerloom.plans.silver import silver_sales

    layers = Layers(spark, golden)
    normal = {r["ingest_seq"]: r["dup_rank"] for r in layers.silver_sales.collect()}
    split = {r["ingest_seq"]: r["dup_rank"] for r in silver_sales(layers.bronze_sales, block_width=2, sample_fraction=1.0).collect()}
    assert normal == split
    assert normal[3] == 2 and normal[7] == 2 and normal[8] == 1


def test_tax_ids_of_someone_else(spark, golden):
    layers = Layers(spark, golden)
    assert queries.tax_id_mismatches(spark, golden).count() == 0
    swapped = silver.silver_sales(layers.bronze_sales.withColumn("PAN", F.lit("ZZZZZ9999Z")))
    got = {r[0]: tuple(r[2:]) for r in investigate.tax_id_mismatches(swapped, layers.silver_customers, layers.hot_customers).collect()}
    assert got == {**dict.fromkeys(["T1", "T2", "T4", "T7"], (True, False, True)), "T8": (False, False, True)}


def test_missing_customers_are_proposed_only_when_unique(spark, golden):
    rows = queries.missing_customer_recovery(spark, golden).collect()
    assert {r["transaction_id"]: tuple(r[3:]) for r in rows} == {"T3": (0, None), "T6": (2, None), "T8": (2, None)}
    layers = Layers(spark, golden)
    only = layers.silver_customers.where("customer_id = 'K1'")
    rows = investigate.missing_customer_recovery(layers.silver_sales, only, layers.hot_customers).collect()
    assert {r["transaction_id"]: tuple(r[3:]) for r in rows} == {"T3": (0, None), **dict.fromkeys(["T4", "T6", "T7", "T8"], (1, "K1"))}


def test_resent_changes(spark, golden):
    got = {(r[0], r[1]): tuple(r[2:]) for r in queries.resent_sale_changes(spark, golden).collect()}
    status = got.pop((3, "status_clean"))
    assert [v.upper() for v in status] == ["T2", "CANCELLED", "COMPLETED"]
    assert got == {
        (3, "invoice_no"): ("T2", "I2", "I3"),
        (3, "txn_date"): ("T2", "2024-04-15", "2024-04-16"),
        (3, "net_amount_clean"): ("T2", "500.00", "999.00"),
        (7, "invoice_no"): ("T5", None, "I6"),
    }


def test_price_limits(spark, golden):
    layers = Layers(spark, golden)
    assert queries.pricing_compliance(spark, golden).count() == 0
    raw = layers.bronze_sales.withColumns({"Product_Name": F.lit("HOME loan"), "Qty": F.lit("0"), "Discount_Pct": F.lit("5")})
    twice = layers.silver_pricing.union(layers.silver_pricing)
    got = investigate.pricing_compliance(silver.silver_sales(raw), twice).collect()
    assert sorted(r["transaction_id"] for r in got) == ["T1", "T2", "T3", "T4", "T7", "T8"]
    assert {(r["under_quantity"], r["over_discount"]) for r in got} == {(True, False)}


def test_restated_months(spark, golden):
    """The first copy of T2 lands two months after the second one and takes its place."""
    bronze = Layers(spark, golden).bronze_sales
    late = F.when(F.col("ingest_seq") == 2, F.lit(datetime(2024, 8, 3))).otherwise(F.col("loaded_at"))
    cleaned = silver.clean_sales(bronze.withColumn("loaded_at", late))
    got = {(str(r[0]), r[1], r[2]): tuple(r[3:]) for r in history.month_restatements(cleaned, F.to_date("loaded_at")).collect()}
    assert got[("2024-06-01", "FY2025", 1)] == (2, Decimal("1999.00"))
    assert got[("2024-08-01", "FY2025", 1)] == (2, Decimal("1500.00"))
    assert got[("2024-06-01", "FY2025", 12)] == got[("2024-08-01", "FY2025", 12)] == (1, Decimal("200.00"))
    assert {m for m, *_ in got} == {"2024-06-01", "2024-08-01"}
    trend = {(r["FiscalYear"], r["FiscalMonthNum"]): (r["transactions"], r["total_net_sales"]) for r in queries.fiscal_trend(spark, golden).collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == "2024-08-01"} == trend


def test_customer_versions(spark, golden):
    """Five made-up records of one customer over three days: a repeat, a change, and a return to the old name."""
    raw = [(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "b", 2), (5, "a", 3)]
    rows = spark.createDataFrame(
        [(s, "k", name, None, None, None, datetime(2024, 6, day, s)) for s, name, day in raw],
        "ingest_seq long, customer_id string, customer_name string, risk_rating string, credit_limit decimal(18,2), kyc_status_clean string, loaded_at timestamp",
    )
    got = history.customer_history(rows, F.to_date("loaded_at")).orderBy("version").collect()
    assert [(r["version"], r["customer_name"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in got] == [
        (1, "a", 1, 3), (2, "b", 3, 5), (3, "a", 5, None)]
    counts = queries.customer_history(spark, golden).groupBy("customer_key").count().collect()
    assert {tuple(r) for r in counts} == {("K1", 2), ("K2", 1)}


def test_slices_agree_with_the_reports(spark, golden):
    rows = queries.dashboard_slices(spark, golden).cache()
    whole = rows.where("period_level = 'all' and status_level = 'all'")
    assert whole.where("dimension = 'total'").select("transactions", "total_net_sales").collect() == [(6, Decimal("1800.00"))]
    columns = ["dimension", "value", "transactions", "total_net_sales"]
    assert set(whole.where("dimension <> 'total'").select(columns).collect()) == set(queries.sales_breakdown(spark, golden).select(columns).collect())
    columns = ["FiscalYear", "FiscalMonthNum", "transactions", "total_net_sales"]
    months = rows.where("period_level = 'month' and status_level = 'all' and dimension = 'total'")
    assert set(months.select(columns).collect()) == set(queries.fiscal_trend(spark, golden).select(columns).collect())
    completed = rows.where("period_level = 'year' and upper(status) = 'COMPLETED' and dimension = 'total'").select("FiscalYear", "transactions")
    assert set(completed.collect()) == {("FY2025", 2), ("FY2026", 1)}


def test_exposure_of_linked_accounts(spark, golden):
    row = queries.customer_group_exposure(spark, golden).collect()
    assert [tuple(r) for r in row] == [("K1", 2, None, None, 2, 4, Decimal("1580.00"))]
