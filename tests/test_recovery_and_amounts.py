"""Stops between any two writes, replayed micro-batches, and amounts at the edge of their types."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.operators import audit, reports
from ledgerloom.operators.gold import rounded_percent_tenths
from ledgerloom.operators.risk_model import CATEGORICAL, build_pipeline
from ledgerloom.plans.layers import Layers
from ledgerloom.streaming import incremental, merge
from ledgerloom.streaming.sales_stream import SnapshotAggregate


class Stopped(RuntimeError):
    pass


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("write", ["_write", "_log"])
def test_merge_resumes_after_a_stop_behind_each_write(spark, data_dir, tmp_path, monkeypatch, write):
    customers = Layers(spark, f"{data_dir}/sf0.01").bronze_customers
    customers = customers.where(F.col("loaded_at") < "2024-03-20")
    # A step writes the quarantine, then the table: stop behind each of them, in the first step and in a later one.
    original, calls, stops_at = getattr(merge, write), [], {"_write": (1, 3, 4, 6), "_log": (1, 2)}[write]

    def stops(*args, **kwargs):
        original(*args, **kwargs)
        calls.append(1)
        if len(calls) in stops_at:
            raise Stopped

    monkeypatch.setattr(merge, write, stops)
    for _ in stops_at:
        with pytest.raises(Stopped):
            incremental.load_customer_days(spark, customers, str(tmp_path / "stopped"), batches_per_step=12)
    resumed = incremental.load_customer_days(spark, customers, str(tmp_path / "stopped"), batches_per_step=12)
    monkeypatch.setattr(merge, write, original)
    clean = incremental.load_customer_days(spark, customers, str(tmp_path / "clean"), batches_per_step=12)
    columns = ["ingest_seq", "dup_rank", "record_status"]
    _same(resumed.select(columns), clean.select(columns))
    rejects = incremental.customer_target(spark, str(tmp_path / "stopped")).rejects().select(columns)
    _same(rejects, clean.where(F.col("record_status") == P.REJECT).select(columns))


def test_replayed_snapshot_starts_from_the_version_before_it(spark, tmp_path):
    totals = SnapshotAggregate(str(tmp_path), lambda: F.col("day"), "day", lambda: [F.sum("n").alias("n")])
    first = spark.createDataFrame([(1, 5), (2, 7)], "day int, n int")
    both = first.unionByName(spark.createDataFrame([(2, 1)], "day int, n int"))
    totals.refresh(spark, first, first, 0)
    for _ in range(2):
        totals.refresh(spark, both, both.where("n = 1"), 1)
        assert {r["day"]: r["n"] for r in totals.read(spark).collect()} == {1: 5, 2: 8}


@pytest.mark.parametrize(
    ("variance", "target", "percent"),
    [("100000000000000000", "5", "2000000000000000000.0"), ("-1", "-5", "20.0"), ("1", "-8", "-12.5"), ("1", "2000", "0.1"), ("-1", "2000", "-0.1"), ("1", "2001", "0.0"), ("3", "0", None)],
)
def test_variance_percent(spark, variance, target, percent):
    row = spark.createDataFrame([(Decimal(variance), Decimal(target))], "v decimal(29,2), t decimal(28,2)")
    assert row.select(rounded_percent_tenths("v", "t")).first()[0] == (percent and Decimal(percent))


def test_a_lost_sheet_row_fails_the_row_count_check(spark, data_dir):
    layers = Layers(spark, f"{data_dir}/sf0.001")
    args = [layers.bronze_sales, layers.silver_sales, layers.bronze_customers, layers.silver_customers,
            layers.bronze_targets, layers.silver_targets, layers.bronze_pricing, layers.silver_pricing]
    audit.assert_no_rows_lost(audit.reconcile_counts(*args))
    for lossy in (5, 7):
        lost = [*args]
        lost[lossy] = args[lossy].limit(args[lossy].count() - 1)
        with pytest.raises(audit.RowsLost):
            audit.assert_no_rows_lost(audit.reconcile_counts(*lost))


def test_risk_model_takes_any_number_of_cities(spark):
    rows = spark.range(2000).select(
        *[F.lit(float(k)).alias(c) for k, c in enumerate(("credit_limit_d", "utilisation", "onboarding_age_days"))],
        *[F.lit(1.0).alias(c) for c in ("is_valid_pan", "is_valid_gst", "is_valid_phone", "is_valid_pin")],
        (F.col("id") % 3).cast("double").alias("outstanding_d"), *[F.concat(F.lit("place "), F.col("id") % 1000).alias(c) for c in CATEGORICAL],
        F.element_at(F.array(*map(F.lit, ("LOW", "MEDIUM", "HIGH"))), (F.col("id") % 3 + 1).cast("int")).alias("risk_rating"))
    model = build_pipeline(num_trees=20, max_depth=4).fit(rows)
    scored = model.transform(rows).select((F.col("prediction") == F.col("label")).cast("int").alias("right"))
    assert scored.agg(F.avg("right")).first()[0] > 0.8


def test_exceptions_by_risk(spark):
    found = spark.createDataFrame(
        [("c1", P.SALES_SOURCE), ("C1", P.CUSTOMER_SOURCE), ("C2", P.SALES_SOURCE), (None, P.SALES_SOURCE)], "customer_id string, source_type string")
    master = spark.createDataFrame([("C1", "HIGH", P.VALID), ("c1", "LOW", P.REJECT)], "customer_id string, risk_rating string, record_status string")
    dimension = reports.customer_dimension(found.select("customer_id"), found, master)
    assert {tuple(r) for r in dimension.collect()} == {("C1", "HIGH"), ("C2", None)}
    assert {tuple(r) for r in reports.exceptions_by_risk(found, dimension).collect()} == {("HIGH", 1, 1), (None, 2, 0)}


def test_amount_consistency(spark):
    rows = [("ok", 2, 10, 20, 10, 18), ("paise", 2, 10, 22, 0, 21), ("total", 2, 10, 23, 0, 23), ("net", 2, 10, 20, 10, 20), ("unknown", 2, 10, 20, None, 5), ("none", 0, 10, 2, 0, 2)]
    rows = [(i, q, *(None if x is None else Decimal(x) for x in rest), P.VALID) for i, q, *rest in rows]
    sales = spark.createDataFrame(rows, "transaction_id string, qty_clean int, unit_price_clean decimal(18,2), total_amount_clean decimal(18,2), "
                                        "discount_pct_clean decimal(9,2), net_amount_clean decimal(18,2), record_status string")
    got = {r[0]: tuple(r)[1:] for r in reports.amount_consistency(sales).collect()}
    assert got == {"total": (3, 0, True, False), "net": (0, 2, False, True), "none": (2, 0, True, False)}
