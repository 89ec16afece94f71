"""Reconciliation checks: row counts across layers, join fan-out, orphans,
duplicate groups, rep matching and the tie-out between report totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.reps import resolve_rep
from ledgerloom.functions.text import blank_to_null, trim_or_empty
from ledgerloom.operators.joins import salted_join
from ledgerloom.operators.quality import valid_rows


def _count() -> Column:
    return F.count(F.lit(1))


def status_counts(silver: DataFrame, feed: str) -> DataFrame:
    return silver.agg(
        F.lit(feed).alias("feed"),
        _count().alias("total_rows"),
        F.count_if(F.col("record_status") == P.VALID).alias("valid_rows"),
        F.count_if(F.col("record_status") == P.REJECT).alias("rejected_rows"),
    )


def unfiltered_counts(df: DataFrame, feed: str) -> DataFrame:
    """A layer that rejects nothing: every row is valid."""
    return df.agg(
        F.lit(feed).alias("feed"),
        _count().alias("total_rows"),
        _count().alias("valid_rows"),
        F.lit(0).cast("bigint").alias("rejected_rows"),
    )


def reconcile_counts(
    bronze_sales: DataFrame,
    silver_sales: DataFrame,
    bronze_customers: DataFrame,
    silver_customers: DataFrame,
    bronze_targets: DataFrame,
    targets: DataFrame,
    bronze_pricing: DataFrame,
    pricing: DataFrame,
) -> DataFrame:
    """Total, valid and rejected rows per feed, with the Bronze row count alongside for the loss check."""
    sales = status_counts(silver_sales, "sales").withColumn("bronze_rows", bronze_sales.agg(_count()).scalar())
    customers = status_counts(silver_customers, "customers").withColumn(
        "bronze_rows", bronze_customers.agg(_count()).scalar()
    )
    targets_c = unfiltered_counts(targets, "targets").withColumn("bronze_rows", bronze_targets.agg(_count()).scalar())
    pricing_c = unfiltered_counts(pricing, "pricing").withColumn("bronze_rows", bronze_pricing.agg(_count()).scalar())
    return sales.unionByName(customers).unionByName(targets_c).unionByName(pricing_c)


class RowsLost(AssertionError):
    """A layer's rows differ from the rows it was built from."""


def assert_no_rows_lost(counts: DataFrame) -> None:
    """Fail when Silver rows differ from Bronze rows or valid + rejected differ from the total."""
    bad = counts.where(
        (F.col("total_rows") != F.col("bronze_rows"))
        | (F.col("total_rows") != F.col("valid_rows") + F.col("rejected_rows"))
    ).select("feed", "bronze_rows", "total_rows", "valid_rows", "rejected_rows")
    rows = bad.limit(10).collect()
    if rows:
        raise RowsLost(f"row counts do not reconcile: {[r.asDict() for r in rows]}")


def detect_fanout(silver_sales: DataFrame, bronze_customers: DataFrame) -> DataFrame:
    """Customer keys that would multiply fact rows if sales were joined to every master record.

    Both sides are pre-aggregated to one row per key before the join, so a
    hot customer costs one row, not a fan-out.
    """
    sales = (
        valid_rows(silver_sales)
        .groupBy(F.upper("customer_id").alias("customer_key"))
        .agg(_count().alias("valid_sales"))
    )
    master = (
        bronze_customers.select(F.upper(blank_to_null("Customer_ID")).alias("customer_key"))
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(_count().alias("master_rows"))
        .where(F.col("master_rows") > 1)
    )
    return sales.join(master, "customer_key").withColumn(
        "extra_fact_rows", F.col("valid_sales") * (F.col("master_rows") - 1)
    )


def orphan_sales(silver_sales: DataFrame, silver_customers: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """VALID sales whose customer has no VALID master record; ``hot`` as in :func:`ledgerloom.operators.joins.salted_join`."""
    sales = valid_rows(silver_sales).select("transaction_id", "customer_id", F.upper("customer_id").alias("__k"))
    customers = valid_rows(silver_customers).select(F.upper("customer_id").alias("__k"))
    if hot is not None:
        hot = hot.withColumnRenamed(hot.columns[0], "__k")
    return salted_join(sales, customers, "__k", "left_anti", salt_by="transaction_id", hot=hot).select(
        "transaction_id", "customer_id"
    )


def scale_check(fact: DataFrame, targets_long: DataFrame) -> DataFrame:
    """Mean monthly target against mean transaction value, and their ratio."""
    mean_target = targets_long.agg(F.avg(F.col("target_amount").cast("double"))).scalar()
    return fact.agg(F.avg(F.col("net_amount").cast("double")).alias("mean_transaction")).select(
        mean_target.alias("mean_monthly_target"),
        "mean_transaction",
    ).withColumn(
        "ratio",
        F.when(F.col("mean_monthly_target") != 0, F.col("mean_transaction") / F.col("mean_monthly_target")),
    ).select("mean_monthly_target", "mean_transaction", "ratio")


def copies_and_versions(df: DataFrame, key: Column, columns: Sequence[str], key_name: str) -> DataFrame:
    """Per key: how many rows hold it and how many distinct versions of ``columns`` they carry.

    Two hash aggregations: first by (key, row), which merges identical copies
    on the map side and spreads even a hot key by the row's hash, then by key.
    Grouping treats nulls as equal, as the comparison of raw text requires.
    """
    row = F.struct(*[F.col(c) for c in columns]).alias("__row")
    versions = df.select(key.alias(key_name), row).groupBy(key_name, "__row").agg(_count().alias("__n"))
    return versions.groupBy(key_name).agg(F.sum("__n").alias("copies"), _count().alias("__versions"))


def duplicate_groups(
    bronze: DataFrame,
    silver: DataFrame,
    raw_key: str,
    clean_key: str,
    compare: Sequence[str],
    key_name: str,
) -> DataFrame:
    """Keys held by more than one raw row: copies, surviving arrival, VALID copies, and agreement."""
    key = F.upper(blank_to_null(raw_key))
    keyed = bronze.where(key.isNotNull()).withColumn(key_name, key)
    # Few keys repeat: count by key first, so that only their rows are compared in full.
    repeated = keyed.groupBy(key_name).agg(_count().alias("__n")).where("__n > 1").select(key_name)
    raw = (
        copies_and_versions(keyed.join(repeated, key_name, "left_semi"), F.col(key_name), compare, key_name)
        .withColumn("identical", F.col("__versions") == 1)
    )
    status = (
        silver.where(F.col(clean_key).isNotNull())
        .groupBy(F.upper(clean_key).alias(key_name))
        .agg(
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.count_if(F.col("record_status") == P.VALID).alias("valid_copies"),
        )
    )
    return raw.join(status, key_name).select(key_name, "copies", "first_ingest_seq", "valid_copies", "identical")


def rep_name_variants(fact: DataFrame, silver_targets: DataFrame, roster=P.ROSTER) -> DataFrame:
    """Each rep spelling in the fact, the roster name it resolves to, and whether that name has a target."""
    spellings = fact.groupBy("sales_rep").agg(_count().alias("rows")).withColumn(
        "resolved_rep", resolve_rep("sales_rep", roster)
    )
    targeted = silver_targets.select(F.upper("sales_rep").alias("__k")).distinct().withColumn("__t", F.lit(True))
    joined = spellings.join(targeted, F.upper(spellings["resolved_rep"]) == targeted["__k"], "left")
    return joined.select(
        "sales_rep", "resolved_rep", F.coalesce(F.col("__t"), F.lit(False)).alias("has_target"), "rows"
    )


def repeated_target_reps(bronze_targets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reps listed more than once in the target sheet, and whether the rows are identical."""
    return (
        copies_and_versions(bronze_targets, F.upper(trim_or_empty("Sales_Rep")), columns, "rep_key")
        .where(F.col("copies") > 1)
        .select("rep_key", F.col("copies").alias("rows"), (F.col("__versions") == 1).alias("identical"))
    )


def unmatched_actuals(actuals: DataFrame, targets_long: DataFrame) -> DataFrame:
    """Monthly actuals that no target row matches on rep (ignoring case) and period."""
    t = targets_long.select(F.upper("sales_rep").alias("__k"), F.col("period").alias("__p")).distinct()
    a = actuals.withColumn("__k", F.upper("sales_rep_clean"))
    return a.join(t, (a["__k"] == t["__k"]) & (a["period"] == t["__p"]), "left_anti").select(
        "sales_rep_clean", "period", "actual_amount"
    )


def actual_vs_fact_tieout(
    fact: DataFrame, actuals: DataFrame, targets_long: DataFrame, vs_target: DataFrame
) -> DataFrame:
    """Why total actual differs from total net sales, as additive parts.

    total_net_sales - undated - outside_period - unmatched + repeated_target = total_actual.
    """
    money = "decimal(38,2)"
    zero = F.lit(0).cast(money)

    def total(df: DataFrame, col: str, where: Column | None = None) -> Column:
        src = df if where is None else df.where(where)
        return F.coalesce(src.agg(F.sum(col).cast(money)).scalar(), zero)

    unmatched = unmatched_actuals(actuals, targets_long)
    periods = targets_long.select(F.col("period").alias("__p")).distinct()
    tagged = unmatched.join(periods, unmatched["period"] == periods["__p"], "left").withColumn(
        "__in_period", F.col("__p").isNotNull()
    )
    once = vs_target.groupBy("period", F.upper("sales_rep").alias("__k")).agg(F.max("actual_amount").alias("a"))
    return (
        fact.agg(F.coalesce(F.sum("net_amount").cast(money), zero).alias("total_net_sales"))
        .select(
            "total_net_sales",
            total(fact, "net_amount", F.col("txn_date").isNull()).alias("undated_amount"),
            total(tagged, "actual_amount", ~F.col("__in_period")).alias("outside_period_amount"),
            total(tagged, "actual_amount", F.col("__in_period")).alias("unmatched_amount"),
            total(vs_target, "actual_amount").alias("total_actual"),
            total(once, "a").alias("__actual_once"),
        )
        .select(
            "total_net_sales",
            "undated_amount",
            "outside_period_amount",
            "unmatched_amount",
            (F.col("total_actual") - F.col("__actual_once")).cast(money).alias("repeated_target_amount"),
            "total_actual",
        )
    )
