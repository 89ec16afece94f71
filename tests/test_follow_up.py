"""Misread amounts, double bookings, the audit sample, commissions and migrated ratings against plain Python over whole tables or hand-worked rows."""

import random
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.numbers import written_amount
from ledgerloom.operators import history, investigate, reports
from ledgerloom.plans import queries
from ledgerloom.plans.layers import Layers


def test_written_amounts(spark):
    texts = {
        "₹1,20,000.50": "120000.50", " Rs. 1,20,147 ": "120147.00", "-500": "-500.00", "INR -9": "-9.00", "rs500.": "500.00", "1.2E+05": "120000.00", "5e-1": "0.50",
        "0.005": "0.01", "-0.005": "-0.01", "1e0002": "100.00", "1E-99999999": "0.00", "0E99999": "0.00", "1E99999": None, "12345678901234567": None,
        "N/A": None, "12.50.00": None, "": None, "1,,0": None, "1.0,0": None, ",5": None, ".5": None, "- 5": None, "5\n": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", written_amount("t").alias("a")).collect()
    assert {r["t"]: r["a"] for r in rows} == {t: a and Decimal(a) for t, a in texts.items()}


def test_differences_lead_to_the_total_as_written(spark, data_dir):
    src = f"{data_dir}/odd"
    found = queries.misread_amounts(spark, src)
    valid = Layers(spark, src).silver_sales.where("record_status = 'VALID'").select("ingest_seq")
    written = Layers(spark, src).bronze_sales.join(valid, "ingest_seq").agg(F.sum(written_amount("Net_Amount"))).first()[0]
    assert queries.total_net_sales(spark, src).first()[0] + found.agg(F.sum("difference")).first()[0] == written
    assert found.where("reported_amount <=> written_amount").count() == 0


def _valid_sales(spark, src):
    return [r.asDict() for r in Layers(spark, src).silver_sales.where("record_status = 'VALID'").orderBy("ingest_seq").collect()]


def test_double_bookings_match_a_scan_in_arrival_order(spark, data_dir):
    src, want = f"{data_dir}/odd", {}
    seen = {}
    for r in _valid_sales(spark, src):
        details = [r["customer_id"], r["product_name"], r["txn_date"], r["qty_clean"], r["net_amount_clean"]]
        keys = [("invoice", r["invoice_no"].upper()), None if None in details else tuple(str(d).upper() for d in details)]
        found = [key and seen.setdefault(key, r["transaction_id"]) for key in keys]
        found = [None if f == r["transaction_id"] else f for f in found]
        if any(found):
            want[r["transaction_id"]] = (*found, r["net_amount_clean"])
    assert {r[0]: tuple(r[1:]) for r in queries.double_booked_sales(spark, src).collect()} == want and want


@pytest.mark.parametrize("block_width", [50, 1 << 20])
def test_audit_sample_holds_every_selected_rupee(spark, data_dir, block_width):
    src = f"{data_dir}/sf0.001"
    rows = _valid_sales(spark, src)
    total, running, want = sum(r["net_amount_clean"] or 0 for r in rows), Decimal(0), {}
    points = [Decimal(2 * k + 1) * total / 400 for k in range(200)]
    for r in rows:
        before, running = running, running + (r["net_amount_clean"] or 0)
        hits = sum(before < p <= running for p in points)
        if hits:
            want[r["transaction_id"]] = (r["net_amount_clean"], running, hits)
    got = investigate.audit_sample(Layers(spark, src).silver_sales, block_width=block_width)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want and sum(w[2] for w in want.values()) == 200
    assert investigate.audit_sample(Layers(spark, src).silver_sales.where("net_amount_clean is null")).count() == 0


def test_commissions(spark, data_dir):
    src = f"{data_dir}/odd"
    rates, want = defaultdict(set), defaultdict(lambda: [None, Decimal(0), Decimal(0)])
    for r in Layers(spark, src).silver_pricing.where("commission_pct is not null").collect():
        rates[(r["product_name"] or "").upper()].add(r["commission_pct"])
    rows = Layers(spark, src).booked.where("txn_date is not null").collect()
    rep = lambda r: next((full for suffix, full in P.ROSTER if r["sales_rep"].upper().endswith(suffix.upper())), r["sales_rep"]) if r["sales_rep"] else None
    label = lambda r: r["txn_date"].strftime("%b-%y")
    names = {}
    for r in rows:
        if rep(r):
            key = (rep(r).upper(), label(r))
            names[key] = min(names.get(key, rep(r)), rep(r))
    for r in rows:
        row = want[rep(r) and names[rep(r).upper(), label(r)], label(r), r["status"]]
        net, known = r["net_amount"], rates.get((r["product_name"] or "-").upper(), ())
        if net is not None:
            row[0] = (row[0] or 0) + net
            row[1] += net * next(iter(known)) / 100 if len(known) == 1 else 0
            row[2] += net if len(known) != 1 else 0
    got = {tuple(r[:3]): tuple(r[3:]) for r in reports.commission_statement(Layers(spark, src).booked, Layers(spark, src).silver_pricing).collect()}
    assert got == {k: (net, earned.quantize(Decimal("0.01"), ROUND_HALF_UP), unrated) for k, (net, earned, unrated) in want.items()}


def _migration(sales, versions):
    """Every sale compared with every version of its customer."""
    want = defaultdict(lambda: [0, None])
    for customer, at, net in sales:
        own = [v for v in versions if v["customer_key"] == customer.upper()]
        held = [v["risk_rating"] for v in own if at and v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"])]
        now = [v["risk_rating"] for v in own if v["valid_to"] is None]
        row = want[bool(held), held[0] if held else None, now[0] if now else None]
        row[0] += 1
        row[1] = row[1] if net is None else (row[1] or 0) + net
    return {k: tuple(v) for k, v in want.items()}


def test_migrated_ratings_match_a_search_through_all_versions(spark):
    """Made-up records and sales that share few moments, so that versions of no duration and ties occur."""
    pick = random.Random(5)
    moment = lambda: datetime(2024, 6, pick.randint(1, 4), pick.randint(0, 3))
    records = [(n, pick.choice("abcd"), "x", pick.choice(["LOW", "HIGH", None]), None, None, moment()) for n in range(40)]
    sales = [(pick.choice("aBcdE"), pick.choice([moment(), moment(), moment(), None]), pick.choice([Decimal("1.50"), Decimal(-4), None])) for _ in range(400)]
    fields = "ingest_seq long, customer_id string, customer_name string, risk_rating string, credit_limit decimal(18,2), kyc_status_clean string, loaded_at timestamp"
    versions = history.customer_history(spark.createDataFrame(records, fields), F.to_date("loaded_at"))
    sold = spark.createDataFrame(sales, "customer_id string, loaded_at timestamp, net_amount_clean decimal(18,2)")
    got = history.rating_migration(sold, versions)
    assert dict(got.dtypes)["total_net_sales"] == "decimal(28,2)"
    found = versions.collect()
    assert any(v["valid_from"] == v["valid_to"] for v in found)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == _migration(sales, found)
    assert history.rating_migration(sold.limit(0), versions).count() == 0


def test_migrated_ratings_add_up_to_all_sales(spark, data_dir):
    src = f"{data_dir}/odd"
    got = {tuple(r[:3]): tuple(r[3:]) for r in queries.rating_migration(spark, src).collect()}
    sales = [(r["customer_id"], r["loaded_at"], r["net_amount_clean"]) for r in _valid_sales(spark, src)]
    assert got == _migration(sales, queries.customer_history(spark, src).collect()) and len(got) > 3
