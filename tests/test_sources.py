"""Landing from CSV exports, and re-running the full refresh."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import queries, refresh
from ledgerloom.sources import store
from ledgerloom.sources.feeds import land_raw, read_feed, write_csv_export
from ledgerloom.sources.schemas import FEEDS
from ledgerloom.sources.store import TableStore


@pytest.mark.parametrize("feed", ["txn_feed", "customer_feed", "target_sheet", "pricing_sheet"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_export_lands_unchanged(spark, data_dir, feed, scale):
    original = read_feed(spark, f"{data_dir}/{scale}", feed)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + f"/{feed}.csv"
    write_csv_export(original, path)
    landed = land_raw(spark, path, FEEDS[feed][0])
    assert landed.exceptAll(original).count() == 0
    assert original.exceptAll(landed).count() == 0


def test_full_refresh_twice_gives_the_same_tables(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first = {r["table_name"]: r["row_count"] for r in queries.full_refresh_run(spark, src).collect()}
    tables = TableStore.for_sources(spark, src).published()
    fact_before = tables.read("gold_fact_sales").collect()
    second = {r["table_name"]: r["row_count"] for r in queries.full_refresh_run(spark, src).collect()}
    assert first == second and len(first) == 15
    tables = TableStore.for_sources(spark, src).published()
    after = tables.read("gold_fact_sales")
    assert after.exceptAll(spark.createDataFrame(fact_before, after.schema)).count() == 0
    assert first["silver_sales_clean"] == first["bronze_sales_transactions"]
    assert first["gold_sales_vs_target"] == 12 * first["bronze_monthly_targets"]
    rejects = tables.read("silver_sales_rejects")
    assert rejects.where(F.col("record_status") != "REJECT").count() == 0


def test_reports_from_stored_layers_equal_reports_from_feeds(spark, data_dir):
    from ledgerloom.operators import measures, reports
    from ledgerloom.plans.layers import Layers, StoredLayers

    src = f"{data_dir}/sf0.001"
    queries.full_refresh_run(spark, src).collect()
    live, stored = Layers(spark, src), StoredLayers(spark, src)
    for build in (
        lambda L: measures.kpi_summary(L.fact, L.exceptions, L.vs_target),
        lambda L: reports.sales_breakdown(L.fact),
        lambda L: reports.exception_rate_by_region(L.silver_sales),
    ):
        a, b = build(live), build(stored)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_snapshot_outlives_single_tables_and_stopped_refreshes(spark, data_dir, monkeypatch):
    src = f"{data_dir}/sf0.001"
    tables = TableStore.for_sources(spark, src)
    queries.full_refresh_run(spark, src)
    published = tables.published().root
    files = {name: sorted(df.inputFiles()) for name, df in refresh.load_gold(tables).items()}

    def stop(*_):
        raise RuntimeError("stopped")

    queries.gold_fact_sales(spark, src)
    with monkeypatch.context() as patch:
        patch.setattr(refresh.quality, "compliance_exceptions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            queries.full_refresh_run(spark, src)
    assert {r["table_name"] for r in queries.gold_snapshot_load(spark, src).collect()} == set(refresh.GOLD_SNAPSHOT)
    assert tables.published().root == published
    assert {name: sorted(df.inputFiles()) for name, df in refresh.load_gold(tables).items()} == files


def test_changed_feeds_bring_a_new_snapshot(spark, data_dir, tmp_path):
    src = str(tmp_path)
    for feed in FEEDS:
        read_feed(spark, f"{data_dir}/sf0.001", feed).write.parquet(f"{src}/{feed}.parquet")
    before = {r["table_name"]: r["row_count"] for r in queries.gold_snapshot_load(spark, src).collect()}
    read_feed(spark, src, "target_sheet").limit(1).write.mode("append").parquet(f"{src}/target_sheet.parquet")
    after = {r["table_name"]: r["row_count"] for r in queries.gold_snapshot_load(spark, src).collect()}
    assert after == before | {"gold_sales_vs_target": before["gold_sales_vs_target"] + 12}


def test_state_of_another_format_is_refused(spark, tmp_path, monkeypatch):
    area = store.work_area(spark, str(tmp_path))
    assert store.work_area(spark, f"{tmp_path}/") == area
    monkeypatch.setattr(store, "STORED_FORMAT", store.STORED_FORMAT + 1)
    with pytest.raises(store.UnknownFormat, match="format="):
        store.work_area(spark, str(tmp_path))


def test_dashboard_figures_add_up_and_come_from_one_snapshot(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    rows = queries.dashboard_refresh(spark, src).collect()
    cards = {r["label"]: r["value"] for r in rows if r["visual"] == "card"}
    want = queries.kpi_summary(spark, src).first().asDict()
    assert cards.keys() == want.keys() and all(abs(float(cards[k]) - float(want[k])) < 1e-6 for k in want)
    by_dimension = {}
    for r in rows:
        if r["visual"] == "breakdown":
            by_dimension[r["series"]] = by_dimension.get(r["series"], 0) + (r["value"] or 0)
    assert len(by_dimension) == 5 and set(by_dimension.values()) == {cards["total_net_sales"]}
    assert sum(r["value"] for r in rows if r["visual"] == "matrix") == queries.total_exceptions(spark, src).first()[0]
    trend = {(r["series"], r["label"]): r["value"] for r in rows if r["visual"] == "trend"}
    assert trend == {(r["FiscalYear"], r["MonthName"]): r["total_net_sales"] for r in queries.fiscal_trend(spark, src).collect()}
    assert sorted(map(str, queries.dashboard_refresh(spark, src).collect())) == sorted(map(str, rows))
