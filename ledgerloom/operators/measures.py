"""Report measures. Each is aggregated on its own table; measures of different
tables are combined as scalar subqueries, never by joining the tables row to row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.fiscal import fiscal_year


def _count() -> Column:
    return F.count(F.lit(1))


def total_net_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("net_amount").alias("total_net_sales"))


def total_transactions(fact: DataFrame) -> DataFrame:
    return fact.agg(_count().alias("total_transactions"))


def total_target(targets: DataFrame) -> DataFrame:
    return targets.agg(F.sum("target_amount").alias("total_target"))


def total_actual(vs_target: DataFrame) -> DataFrame:
    return vs_target.agg(F.sum("actual_amount").cast("decimal(38,2)").alias("total_actual"))


def target_achievement(vs_target: DataFrame) -> DataFrame:
    """Total actual over total target as a fraction: a ratio of sums."""
    return vs_target.agg(
        ratio(F.sum("actual_amount"), F.sum("target_amount")).alias("target_achievement")
    )


def sales_exception_count(exceptions: DataFrame) -> DataFrame:
    return exceptions.agg(F.count_if(F.col("source_type") == P.SALES_SOURCE).alias("sales_exceptions"))


def total_exceptions(exceptions: DataFrame) -> DataFrame:
    return exceptions.agg(_count().alias("total_exceptions"))


def ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.try_divide(num.cast("double"), den.cast("double")))


def pct_sales_with_exception(fact: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Sales exceptions (all sales rows, rejects included) over fact transactions, as published."""
    return (
        total_transactions(fact)
        .select("total_transactions", sales_exception_count(exceptions).scalar().alias("sales_exceptions"))
        .select(ratio(F.col("sales_exceptions"), F.col("total_transactions")).alias("pct_sales_with_exception"))
    )


def pct_valid_sales_with_exception(silver_sales: DataFrame) -> DataFrame:
    """Like-for-like rate: VALID sales failing a tax-ID check over VALID sales."""
    valid = silver_sales.where(F.col("record_status") == P.VALID)
    flagged = (F.col("is_valid_pan") == 0) | (F.col("is_valid_gst") == 0)
    return valid.agg(
        _count().alias("valid_sales"), F.count_if(flagged).alias("valid_sales_with_exception")
    ).withColumn("rate", ratio(F.col("valid_sales_with_exception"), F.col("valid_sales")))


def kpi_summary(fact: DataFrame, exceptions: DataFrame, targets: DataFrame) -> DataFrame:
    """The four headline cards, each measured on its own table."""
    return (
        fact.agg(F.sum("net_amount").alias("total_net_sales"), _count().alias("total_transactions"))
        .select(
            "total_net_sales",
            "total_transactions",
            sales_exception_count(exceptions).scalar().alias("sales_exceptions"),
            total_target(targets).scalar().alias("total_target"),
        )
        .select(
            "total_net_sales",
            "total_transactions",
            ratio(F.col("sales_exceptions"), F.col("total_transactions")).alias("pct_sales_with_exception"),
            "total_target",
        )
    )


def slice_fact(fact: DataFrame, fiscal_years=None, statuses=None, date_col: str = "txn_date") -> DataFrame:
    """The fact under the period and status slicers. A period filter drops undated sales."""
    out = fact
    if fiscal_years is not None:
        out = out.where(fiscal_year(date_col).isin(list(fiscal_years)))
    if statuses is not None:
        out = out.where(F.col("status").isin(list(statuses)))
    return out


def sliced_kpis(
    fact: DataFrame, exceptions: DataFrame, targets: DataFrame, fiscal_years=None, statuses=None
) -> DataFrame:
    """Headline measures where slicers reach only the fact; exceptions and targets stay unfiltered."""
    sliced = slice_fact(fact, fiscal_years, statuses)
    return (
        sliced.agg(F.sum("net_amount").alias("total_net_sales"), _count().alias("total_transactions"))
        .select(
            "total_net_sales",
            "total_transactions",
            sales_exception_count(exceptions).scalar().alias("sales_exceptions"),
            total_target(targets).scalar().alias("total_target"),
        )
        .select(
            "total_net_sales",
            "total_transactions",
            "sales_exceptions",
            ratio(F.col("sales_exceptions"), F.col("total_transactions")).alias("pct_sales_with_exception"),
            "total_target",
        )
    )
