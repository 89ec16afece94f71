"""The stored fact and exception list after every load day equal a full rebuild over the rows landed by then."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_date
from ledgerloom.operators import gold, quality, reports
from ledgerloom.plans import silver
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.gold_history import GoldHistory, first_copies


def same_rows(a, b):
    assert a.columns == b.columns
    assert Counter(a.collect()) == Counter(b.collect())


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    """Both feeds of the odd sample; every ninth sale and third customer record lands much later, so that copies and records come out of order."""
    layers = Layers(spark, f"{data_dir}/odd")
    later = lambda n: F.when(F.col("ingest_seq") % n == 0, F.timestamp_add("DAY", F.lit(90), "loaded_at")).otherwise(F.col("loaded_at"))
    return (layers.bronze_sales.withColumn("loaded_at", later(9)).checkpoint(), layers.bronze_customers.withColumn("loaded_at", later(3)).checkpoint())


def check(history, feeds, day):
    sales, customers = (df.where(utc_date("loaded_at") <= day) for df in feeds)
    sales, customers = silver.silver_sales(sales), silver.silver_customers(customers)
    fact, exceptions = gold.fact_sales(sales, customers), quality.compliance_exceptions(sales, customers)
    same_rows(history.fact(day), fact)
    same_rows(history.exceptions(day), exceptions)
    state = history.states().where(F.col("load_date") <= day).orderBy(F.desc("load_date")).first()
    want = fact.agg(F.count("*"), F.count("customer_name"), F.sum("net_amount").cast("decimal(28,2)")).first()
    assert tuple(state)[1:] == (*want, exceptions.count())


def test_every_day_equals_a_rebuild_however_the_days_are_loaded(spark, feeds, tmp_path):
    sales, customers = feeds
    history = GoldHistory(spark, str(tmp_path))
    half = sales.where("ingest_seq % 2 = 0 or loaded_at < '2024-06-01'").where("loaded_at < '2025-02-01'")
    history.load(half, customers.where("loaded_at < '2024-09-01'"))
    history.load(half, customers, max_days=3)
    history.load(sales, customers)
    for day in ("2024-03-01", "2024-07-15", "2025-01-31", "2025-12-31"):
        check(history, feeds, datetime.date.fromisoformat(day))
    same_rows(history.fact(), history.fact(datetime.date(2030, 1, 1)))
    same_rows(reports.dashboard_slices(history.cells()), reports.dashboard_slices(reports.slice_cells(history.fact())))
    before = history.states().collect()
    history.load(sales, customers)
    assert GoldHistory(spark, str(tmp_path)).states().collect() == before


def test_first_copies_sort_no_whole_rows(feeds):
    rows = feeds[0].withColumn("day", utc_date("loaded_at"))
    plan = first_copies(rows, "Transaction_ID")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_a_run_stopped_at_any_write_leaves_no_trace(spark, feeds, tmp_path, monkeypatch):
    sales, customers = (df.where("loaded_at < '2024-04-10'") for df in feeds)
    history = GoldHistory(spark, str(tmp_path))
    history.load(sales.where("loaded_at < '2024-03-20'"), customers.where("loaded_at < '2024-03-20'"))
    before, replace = history.states().collect(), TableStore.replace
    for name in ("sales", "customers", "exceptions", "replaced", "fact", "cells", "changes"):

        def stops(self, table, df, *args, after=name):
            replace(self, table, df, *args)
            if table.endswith(after):
                raise RuntimeError("stopped")
            return self.read(table)

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "replace", stops)
            with pytest.raises(RuntimeError, match="stopped"):
                GoldHistory(spark, str(tmp_path)).load(sales, customers)
        assert GoldHistory(spark, str(tmp_path)).states().collect() == before
    history = GoldHistory(spark, str(tmp_path))
    history.load(sales, customers)
    check(history, (sales, customers), datetime.date(2024, 4, 10))


def test_a_late_customer_and_an_earlier_copy_change_stored_sales(spark, data_dir, tmp_path):
    """Made-up rows: one sale, then its customer, then a copy of the sale that was sent earlier."""
    layers = Layers(spark, f"{data_dir}/sf0.001")
    columns = {f.name: F.lit(None).cast(f.dataType) for f in layers.bronze_sales.schema}

    def sale(seq, day, net):
        given = {"ingest_seq": F.lit(seq).cast("long"), "loaded_at": F.lit(f"{day} 12:00:00").cast("timestamp"), "source_file": F.lit("f"), "Transaction_ID": F.lit("T1"),
                 "Customer_ID": F.lit("c1"), "Invoice_No": F.lit("I1"), "Net_Amount": F.lit(net), "PAN": F.lit("ABCDE1234F"), "GST_No": F.lit("bad")}
        return spark.range(1).select(*(c.alias(name) for name, c in (columns | given).items()))

    master = {f.name: F.lit(None).cast(f.dataType) for f in layers.bronze_customers.schema}
    master |= {"ingest_seq": F.lit(100).cast("long"), "loaded_at": F.lit("2024-05-02 00:00:00").cast("timestamp"), "Customer_ID": F.lit("C1"), "Customer_Name": F.lit("Acme"),
               "PAN": F.lit("ABCDE1234F"), "GST_No": F.lit("22ABCDE1234F1Z5")}
    customers = spark.range(1).select(*(c.alias(name) for name, c in master.items()))
    sales = [sale(10, "2024-05-01", "70"), sale(9, "2024-05-03", None)]
    history = GoldHistory(spark, str(tmp_path))
    history.load(sales[0], customers.limit(0))
    history.load(sales[0], customers)
    history.load(sales[0].unionByName(sales[1]), customers)
    assert [tuple(r)[1:] for r in history.states().orderBy("load_date").collect()] == [
        (1, 0, Decimal("70.00"), 1), (1, 1, Decimal("70.00"), 1), (1, 1, None, 2)]
