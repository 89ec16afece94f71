"""Validation, classification and quarantine.

Business validity (``record_status``) and tax-ID compliance (``is_valid_pan`` /
``is_valid_gst``) are separate axes: a malformed tax ID never rejects a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.validity import exception_reason


def is_reject(*conditions: Column) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def classify(reject_when: Column) -> Column:
    return F.when(reject_when, F.lit(P.REJECT)).otherwise(F.lit(P.VALID))


def sales_reject_condition() -> Column:
    return is_reject(
        F.col("transaction_id").isNull(),
        F.col("customer_id").isNull(),
        F.col("invoice_no").isNull(),
        F.col("dup_rank") > 1,
    )


def customer_reject_condition() -> Column:
    return is_reject(
        F.col("customer_id").isNull(),
        F.col("customer_name").isNull(),
        F.col("dup_rank") > 1,
    )


def quarantine(silver: DataFrame) -> DataFrame:
    """The REJECT rows of a Silver table, all columns."""
    return silver.where(F.col("record_status") == P.REJECT)



def valid_rows(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("record_status") == P.VALID)


def has_exception() -> Column:
    return (F.col("is_valid_pan") == 0) | (F.col("is_valid_gst") == 0)


def exceptions(silver: DataFrame, source_type: str, record_id: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows failing the PAN or GST check, VALID or not, with one reason each and the columns ``keep``."""
    cols = [
        *keep,
        F.lit(source_type).alias("source_type"),
        F.col(record_id).alias("record_id"),
        F.col("customer_id"),
        F.col("pan_raw"),
        F.col("gst_no_raw"),
        exception_reason("is_valid_pan", "is_valid_gst", P.REASON_BOTH, P.REASON_PAN, P.REASON_GST).alias(
            "exception_reason"
        ),
    ]
    return silver.where(has_exception()).select(*cols)



def compliance_exceptions(silver_sales: DataFrame, silver_customers: DataFrame, valid_only: bool = False) -> DataFrame:
    """Bag union of sales and customer exceptions; repeated rows are kept."""
    if valid_only:
        silver_sales, silver_customers = valid_rows(silver_sales), valid_rows(silver_customers)
    return exceptions(silver_sales, P.SALES_SOURCE, "transaction_id").unionByName(
        exceptions(silver_customers, P.CUSTOMER_SOURCE, "customer_id")
    )


def _reasons(pairs: list[tuple[Column, str]]) -> Column:
    return F.filter(
        F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]), lambda x: x.isNotNull()
    )


def rejects_with_reason(silver_sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Every REJECT row with the list of conditions that rejected it, in a fixed order."""
    sales = quarantine(silver_sales).select(
        F.lit("sales").alias("source_type"),
        "ingest_seq",
        F.col("transaction_id").alias("record_id"),
        _reasons(
            [
                (F.col("transaction_id").isNull(), "missing transaction_id"),
                (F.col("customer_id").isNull(), "missing customer_id"),
                (F.col("invoice_no").isNull(), "missing invoice_no"),
                (F.col("dup_rank") > 1, "duplicate"),
            ]
        ).alias("reasons"),
    )
    customers = quarantine(silver_customers).select(
        F.lit("customers").alias("source_type"),
        "ingest_seq",
        F.col("customer_id").alias("record_id"),
        _reasons(
            [
                (F.col("customer_id").isNull(), "missing customer_id"),
                (F.col("customer_name").isNull(), "missing customer_name"),
                (F.col("dup_rank") > 1, "duplicate"),
            ]
        ).alias("reasons"),
    )
    return sales.unionByName(customers)
