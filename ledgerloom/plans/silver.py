"""Silver builds: one scan of a Bronze feed, one projection, one shuffle for duplicate ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import blank_to_null
from ledgerloom.functions.validity import gst_flag, length_flag, pan_flag
from ledgerloom.operators import cleanse
from ledgerloom.operators.quality import classify, customer_reject_condition, sales_reject_condition
from ledgerloom.operators.ranking import DEFAULT_BLOCK_WIDTH, DEFAULT_SAMPLE_FRACTION, first_arrivals, rank_by_arrival
from ledgerloom.presets import PHONE_DIGITS, PIN_DIGITS

SILVER_SALES_COLUMNS = [
    "ingest_seq", "transaction_id", "txn_date", "customer_id", "customer_name", "region_clean",
    "branch_clean", "product_category_clean", "product_name", "qty_clean", "unit_price_clean",
    "total_amount_clean", "discount_pct_clean", "net_amount_clean", "payment_mode_clean",
    "sales_rep", "status_clean", "invoice_no", "gst_no_raw", "pan_raw", "is_valid_pan",
    "is_valid_gst", "dup_rank", "is_duplicate_txn", "record_status",
]
SILVER_CUSTOMER_COLUMNS = [
    "ingest_seq", "customer_id", "customer_name", "contact_person", "phone_clean", "email_clean",
    "address", "city", "state", "pin_code_clean", "gst_no_raw", "pan_raw", "credit_limit",
    "outstanding", "risk_rating", "onboarding_date_clean", "kyc_status_clean", "is_valid_pan",
    "is_valid_gst", "is_valid_phone", "is_valid_pin", "dup_rank", "is_duplicate_customer",
    "record_status",
]


def clean_sales(bronze_sales: DataFrame, *keep: str) -> DataFrame:
    """Per-row cleaning and tax-ID flags of Bronze sales rows (everything but duplicate ranking), and the columns ``keep``."""
    return bronze_sales.select(
        "ingest_seq",
        "loaded_at",
        "source_file",
        blank_to_null("Transaction_ID").alias("transaction_id"),
        *[c.alias(n) for n, c in cleanse.sale_date_columns().items()],
        blank_to_null("Customer_ID").alias("customer_id"),
        *[c.alias(n) for n, c in cleanse.sales_code_columns().items()],
        *[c.alias(n) for n, c in cleanse.sales_amount_columns().items()],
        blank_to_null("Invoice_No").alias("invoice_no"),
        blank_to_null("GST_No").alias("gst_no_raw"),
        blank_to_null("PAN").alias("pan_raw"),
        pan_flag("PAN").alias("is_valid_pan"),
        gst_flag("GST_No").alias("is_valid_gst"),
        *keep,
    )


def flag_sales(ranked: DataFrame) -> DataFrame:
    """Silver columns of cleaned rows that have a ``dup_rank``, with every row VALID or REJECT."""
    extra = [c for c in ranked.columns if c not in SILVER_SALES_COLUMNS and c not in ("loaded_at", "source_file")]
    return ranked.select(
        *[c for c in SILVER_SALES_COLUMNS if c not in ("is_duplicate_txn", "record_status")],
        F.when(F.col("dup_rank") > 1, 1).otherwise(0).alias("is_duplicate_txn"),
        classify(sales_reject_condition()).alias("record_status"),
        "loaded_at",
        "source_file",
        *extra,
    )


def classify_sales(
    cleaned: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH, sample_fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Rank copies of each transaction number by arrival and classify every row VALID or REJECT."""
    key = F.upper("transaction_id")
    return flag_sales(rank_by_arrival(cleaned.drop("dup_rank"), key, block_width=block_width, sample_fraction=sample_fraction))


def silver_sales(
    bronze_sales: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH, sample_fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Clean, flag and classify every Bronze sales row; ``Remarks`` is dropped.

    Arrival columns ``loaded_at`` and ``source_file`` are carried along for
    load monitoring and incremental merges.
    """
    return classify_sales(clean_sales(bronze_sales), block_width, sample_fraction)


def first_sales(bronze_sales: DataFrame, *keep: str) -> DataFrame:
    """The Silver rows with ``dup_rank`` 1 and a transaction number, all VALID ones among them, and the columns ``keep``."""
    return flag_sales(first_arrivals(clean_sales(bronze_sales, *keep), F.upper("transaction_id")))


def clean_customers(bronze_customers: DataFrame, *keep: str) -> DataFrame:
    """Per-row cleaning and format flags of Bronze customer rows (everything but duplicate ranking), and the columns ``keep``."""
    fields = cleanse.customer_field_columns()
    return bronze_customers.select(
        "ingest_seq",
        "loaded_at",
        blank_to_null("Customer_ID").alias("customer_id"),
        blank_to_null("Customer_Name").alias("customer_name"),
        *[c.alias(n) for n, c in fields.items()],
        blank_to_null("GST_No").alias("gst_no_raw"),
        blank_to_null("PAN").alias("pan_raw"),
        *[c.alias(n) for n, c in cleanse.onboarding_date_columns().items()],
        pan_flag("PAN").alias("is_valid_pan"),
        gst_flag("GST_No").alias("is_valid_gst"),
        *keep,
    ).withColumns(
        {
            "is_valid_phone": length_flag("phone_clean", PHONE_DIGITS),
            "is_valid_pin": length_flag("pin_code_clean", PIN_DIGITS),
        }
    )


def flag_customers(ranked: DataFrame) -> DataFrame:
    """Silver columns of cleaned rows that have a ``dup_rank``, with every row VALID or REJECT."""
    extra = [c for c in ranked.columns if c not in SILVER_CUSTOMER_COLUMNS and c not in ("loaded_at",)]
    return ranked.select(
        *[c for c in SILVER_CUSTOMER_COLUMNS if c not in ("is_duplicate_customer", "record_status")],
        F.when(F.col("dup_rank") > 1, 1).otherwise(0).alias("is_duplicate_customer"),
        classify(customer_reject_condition()).alias("record_status"),
        "loaded_at",
        *extra,
    )


def classify_customers(
    cleaned: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH, sample_fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Rank copies of each customer ID by arrival and classify every row VALID or REJECT."""
    key = F.upper("customer_id")
    return flag_customers(rank_by_arrival(cleaned.drop("dup_rank"), key, block_width=block_width, sample_fraction=sample_fraction))


def silver_customers(
    bronze_customers: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH, sample_fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Clean, flag and classify every Bronze customer-master row."""
    return classify_customers(clean_customers(bronze_customers), block_width, sample_fraction)


def first_customers(bronze_customers: DataFrame) -> DataFrame:
    """The Silver rows with ``dup_rank`` 1 and a customer ID, all VALID ones among them."""
    return flag_customers(first_arrivals(clean_customers(bronze_customers), F.upper("customer_id")))
