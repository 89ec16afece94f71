"""Jobs whose answers are bounded rather than exact, checked against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import queries
from ledgerloom.plans.layers import Layers

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def sources(data_dir):
    return f"{data_dir}/{SCALE}"


def test_approx_distinct_customers_within_five_percent(spark, sources):
    got = {r["branch"]: r["approx_customers"] for r in queries.approx_distinct_customers_by_branch(spark, sources).collect()}
    fact = Layers(spark, sources).fact
    exact = {
        r["branch"]: r["n"]
        for r in fact.groupBy("branch").agg(F.count_distinct(F.upper("customer_id")).alias("n")).collect()
    }
    assert set(got) == set(exact)
    for branch, n in exact.items():
        assert got[branch] >= 1
        assert math.floor(n * 0.95) <= got[branch] <= math.ceil(n * 1.05), branch


def test_approx_quantiles_within_rank_error(spark, sources):
    got = {r["product_category"]: r for r in queries.approx_net_amount_quantiles(spark, sources).collect()}
    fact = Layers(spark, sources).fact
    values = {}
    for r in fact.select("product_category", "net_amount").collect():
        values.setdefault(r["product_category"], []).append(r["net_amount"])
    assert set(got) == set(values)
    for cat, vals in values.items():
        xs = sorted(v for v in vals if v is not None)
        n = len(xs)
        row = got[cat]
        if n == 0:
            assert row["p50"] is None and row["p90"] is None and row["p99"] is None
            continue
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[col]]
            assert ranks, (cat, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (cat, col)
        assert row["p50"] <= row["p90"] <= row["p99"]


def test_heavy_customers_found(spark, sources):
    fact = Layers(spark, sources).fact
    n = fact.count()
    counts = {r["k"]: r["c"] for r in fact.groupBy(F.upper("customer_id").alias("k")).agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["customer_key"]: r["approx_rows"] for r in queries.approx_heavy_customers(spark, sources).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, approx in got.items():
        assert abs(approx - counts[key]) <= 0.001 * n


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for r in rows:
        node = r["customer_id"].upper()
        parent.setdefault(node, node)
        idents = []
        if r["is_valid_pan"] == 1:
            idents.append(("pan", r["pan_raw"].upper()))
        if r["is_valid_gst"] == 1:
            idents.append(("gst", r["gst_no_raw"].upper()))
        if r["is_valid_phone"] == 1:
            idents.append(("phone", r["phone_clean"]))
        for ident in idents:
            if ident in owners:
                union(node, owners[ident])
            else:
                owners[ident] = node
    return {node: find(node) for node in parent}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    valid = Layers(spark, src).silver_customers.where(F.col("record_status") == "VALID").collect()
    want = _union_find_clusters(valid)
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = queries.customer_identity_clusters(spark, src).collect()
    assert len(got) == len(valid)
    for r in got:
        node = r["customer_id"].upper()
        assert r["cluster_id"] == want[node]
        assert r["cluster_size"] == sizes[want[node]]


def test_risk_model_beats_majority_label(spark, sources):
    report = queries.risk_model_quality(spark, sources).first()
    assert report["held_out_rows"] > 0
    assert report["held_out_accuracy"] > report["majority_share"]


def test_risk_model_predicts_every_unrated_valid_customer(spark, sources):
    got = queries.risk_rating_model(spark, sources)
    valid = Layers(spark, sources).silver_customers.where(F.col("record_status") == "VALID")
    unrated = valid.where(~F.col("risk_rating").isin("LOW", "MEDIUM", "HIGH") | F.col("risk_rating").isNull())
    assert got.count() == unrated.count()
    assert {r[0] for r in got.select("predicted_risk").distinct().collect()} <= {"LOW", "MEDIUM", "HIGH"}


def test_components_of_a_long_chain(spark):
    """Made-up records linked in one long chain, plus an isolated record, for the test."""
    from ledgerloom.operators.identity import connected_components

    n = 300
    nodes = spark.createDataFrame([(f"N{i:04d}",) for i in range(n + 1)], "node string")
    links = spark.createDataFrame(
        [(f"N{i:04d}", f"id:{i}") for i in range(n - 1)] + [(f"N{i + 1:04d}", f"id:{i}") for i in range(n - 1)],
        "node string, ident string",
    )
    got = {r["node"]: r["component"] for r in connected_components(nodes, links).collect()}
    assert all(got[f"N{i:04d}"] == "N0000" for i in range(n))
    assert got[f"N{n:04d}"] == f"N{n:04d}"
