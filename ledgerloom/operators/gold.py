"""Gold tables: the sales fact, monthly actuals, long targets and the variance table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.fiscal import month_label
from ledgerloom.functions.reps import resolve_rep
from ledgerloom.functions.text import blank_to_null
from ledgerloom.operators.joins import DEFAULT_ROWS_PER_TASK, DEFAULT_SAMPLE_FRACTION, hot_key_salts, salted_join
from ledgerloom.operators.quality import valid_rows

FACT_COLUMNS = [
    "transaction_id", "txn_date", "customer_id", "customer_name", "city", "state", "risk_rating",
    "region", "branch", "product_category", "product_name", "qty", "unit_price", "total_amount",
    "discount_pct", "net_amount", "payment_mode", "sales_rep", "status",
]

MASTER_COLUMNS = ["customer_name", "city", "state", "risk_rating"]

_CKEY = "__customer_key"


def customer_key(c: str = "customer_id") -> Column:
    return F.upper(F.col(c))


def sale_columns() -> list[Column]:
    """The fact's columns that come from the sale itself, read from a cleaned sales row."""
    renamed = {
        "region_clean": "region", "branch_clean": "branch", "product_category_clean": "product_category", "qty_clean": "qty",
        "unit_price_clean": "unit_price", "total_amount_clean": "total_amount", "discount_pct_clean": "discount_pct",
        "net_amount_clean": "net_amount", "payment_mode_clean": "payment_mode", "status_clean": "status",
    }
    plain = ["transaction_id", "txn_date", "customer_id", "product_name", "sales_rep"]
    return [F.col(c) for c in plain] + [F.col(c).alias(name) for c, name in renamed.items()]


def hot_customers(
    bronze_sales: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> DataFrame:
    """Hot customer keys measured on the raw sales feed: one sampled column, before any shuffle.

    Raw rows include rejects, so these are a superset of the hot keys among
    valid sales; salting a key that turns out cold costs nothing in correctness.
    """
    keys = bronze_sales.select("ingest_seq", F.upper(blank_to_null("Customer_ID")).alias(_CKEY))
    return hot_key_salts(keys, _CKEY, rows_per_task, sample_fraction, "ingest_seq")


def fact_sales(silver_sales: DataFrame, silver_customers: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Each VALID sale once, enriched from the one VALID master record of its customer.

    The customer side is reduced to VALID rows *before* the left join, so a
    re-sent master record can never multiply a sale. Customers without a
    VALID record keep the sale with null master columns. Hot customers (one
    account can hold a large share of all sales) are salted across tasks;
    whether the customer side is broadcast or shuffled is left to adaptive
    execution, which measures it at run time.
    """
    sales = valid_rows(silver_sales).select(*sale_columns(), customer_key().alias(_CKEY))
    customers = valid_rows(silver_customers).select(customer_key().alias(_CKEY), *MASTER_COLUMNS)
    return salted_join(sales, customers, _CKEY, "left", salt_by="transaction_id", hot=hot).select(*FACT_COLUMNS)


def monthly_actuals(fact: DataFrame, roster: Sequence[tuple[str, str]] = P.ROSTER) -> DataFrame:
    """Net sales by resolved rep and month label; undated sales are left out, every status counts.

    Spellings equal ignoring case form one group labelled by their smallest spelling.
    """
    dated = fact.where(F.col("txn_date").isNotNull()).select(
        resolve_rep("sales_rep", roster).alias("rep"),
        month_label("txn_date").alias("period"),
        "net_amount",
    )
    by_spelling = dated.groupBy("rep", "period").agg(F.sum("net_amount").alias("__s"))
    return (
        by_spelling.groupBy(F.upper("rep").alias("__rep_key"), "period")
        .agg(F.min("rep").alias("sales_rep_clean"), F.sum("__s").cast("decimal(28,2)").alias("actual_amount"))
        .select("sales_rep_clean", "period", "actual_amount")
    )


def unpivot_targets(silver_targets: DataFrame, months=P.TARGET_MONTHS) -> DataFrame:
    """Twelve month columns become (sales_rep, period, target_amount) rows in one scan; nulls are kept."""
    labelled = silver_targets.select(
        "sales_rep", *[F.col(col.lower()).alias(label) for col, label in months]
    )
    return labelled.unpivot(
        ["sales_rep"], [F.col(f"`{label}`") for _, label in months], "period", "target_amount"
    )


def rounded_percent_tenths(variance: str, target: str) -> Column:
    """variance / target * 100 rounded half away from zero to one decimal, exactly, on decimals.

    The remainder is taken off before dividing, so the quotient is whole and no
    rounding happens before the final one. Null when the target is null or zero.
    """
    whole, part = F.abs(F.col(variance)) * 2000 + F.abs(F.col(target)), F.nullif(F.abs(F.col(target)) * 2, F.lit(0))
    tenths = (whole - whole % part) / part
    signed = F.when((F.col(variance) < 0) != (F.col(target) < 0), -tenths).otherwise(tenths)
    return F.when(
        F.col(target).isNotNull() & (F.col(target) != 0),
        (signed.cast("decimal(38,0)") / F.lit(10)).cast("decimal(34,1)"),
    )


def sales_vs_target(targets_long: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row per target row: actual (0 when none), variance in rupees and percent.

    Actuals without a target row do not appear; a rep listed twice gets the same actual twice.
    """
    a = actuals.select(
        F.upper("sales_rep_clean").alias("__rep_key"),
        F.col("period").alias("__period"),
        F.col("actual_amount").alias("__actual"),
    )
    t = targets_long.withColumn("__rep_key", F.upper("sales_rep"))
    joined = t.join(a, (t["__rep_key"] == a["__rep_key"]) & (t["period"] == a["__period"]), "left")
    out = joined.select(
        "sales_rep",
        "period",
        "target_amount",
        F.coalesce(F.col("__actual"), F.lit(0).cast("decimal(28,2)")).alias("actual_amount"),
    ).withColumn("variance_amount", (F.col("actual_amount") - F.col("target_amount")).cast("decimal(29,2)"))
    return out.withColumn("variance_pct", rounded_percent_tenths("variance_amount", "target_amount"))
