"""Silver cleaning: one projection per feed, built from the column rules.

Each function keeps ``ingest_seq`` (and the arrival columns when present) so
results can be joined back or compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.dates import mixed_date, sale_date
from ledgerloom.functions.numbers import (
    MONEY,
    PERCENT,
    digits_text,
    plain_decimal,
    plain_integer,
    stripped_amount,
    stripped_integer,
)
from ledgerloom.functions.text import blank_to_null, code_key, map_codes, repair_city, trim_or_empty


def sales_code_columns(
    region_codes=P.REGION_CODES,
    branch_typos=P.BRANCH_TYPOS,
    category_codes=P.CATEGORY_CODES,
    status_codes=P.STATUS_CODES,
) -> dict[str, Column]:
    """Standardised codes and trimmed names of the sales feed."""
    return {
        "customer_name": blank_to_null("Customer_Name"),
        "region_clean": map_codes("Region", region_codes),
        "branch_clean": repair_city("Branch", branch_typos),
        "product_category_clean": map_codes("Product_Category", category_codes),
        "product_name": blank_to_null("Product_Name"),
        "payment_mode_clean": code_key("Payment_Mode"),
        "sales_rep": blank_to_null("Sales_Rep"),
        "status_clean": map_codes("Status", status_codes),
    }


def sales_amount_columns() -> dict[str, Column]:
    """Quantity and money of the sales feed by the lossy character-stripping rule."""
    return {
        "qty_clean": stripped_integer("Qty"),
        "unit_price_clean": stripped_amount("Unit_Price", MONEY),
        "total_amount_clean": stripped_amount("Total_Amount", MONEY),
        "discount_pct_clean": stripped_amount("Discount_Pct", PERCENT),
        "net_amount_clean": stripped_amount("Net_Amount", MONEY),
    }


def sale_date_columns() -> dict[str, Column]:
    return {"txn_date": sale_date("Date")}


def customer_field_columns(kyc_codes=P.KYC_CODES) -> dict[str, Column]:
    """Contact, address, money, risk and KYC fields of the customer master."""
    return {
        "contact_person": blank_to_null("Contact_Person"),
        "phone_clean": digits_text("Phone"),
        "email_clean": blank_to_null("Email"),
        "address": blank_to_null("Address"),
        "city": blank_to_null("City"),
        "state": blank_to_null("State"),
        "pin_code_clean": digits_text("PIN_Code"),
        "credit_limit": stripped_amount("Credit_Limit", MONEY),
        "outstanding": stripped_amount("Outstanding", MONEY),
        "risk_rating": code_key("Risk_Rating"),
        "kyc_status_clean": map_codes("KYC_Status", kyc_codes),
    }


def onboarding_date_columns() -> dict[str, Column]:
    return {"onboarding_date_clean": mixed_date("Onboarding_Date")}


def _project(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select(F.col("ingest_seq"), *[c.alias(n) for n, c in columns.items()])


def sales_codes(bronze_sales: DataFrame) -> DataFrame:
    return _project(bronze_sales, sales_code_columns())


def sales_amounts(bronze_sales: DataFrame) -> DataFrame:
    return _project(bronze_sales, sales_amount_columns())


def sale_dates(bronze_sales: DataFrame) -> DataFrame:
    return _project(bronze_sales, sale_date_columns())


def customer_fields(bronze_customers: DataFrame) -> DataFrame:
    return _project(bronze_customers, customer_field_columns())


def onboarding_dates(bronze_customers: DataFrame) -> DataFrame:
    return _project(bronze_customers, onboarding_date_columns())


def type_targets(bronze_targets: DataFrame, months=P.TARGET_MONTHS) -> DataFrame:
    """Trimmed labels (null as empty text) and decimal targets; no rows dropped or merged."""
    return bronze_targets.select(
        trim_or_empty("Sales_Rep").alias("sales_rep"),
        trim_or_empty("Region").alias("region"),
        *[plain_decimal(col, MONEY).alias(col.lower()) for col, _ in months],
        plain_decimal("Annual_Target", MONEY).alias("annual_target"),
    )


def type_pricing(bronze_pricing: DataFrame) -> DataFrame:
    """Trimmed labels, decimal price and percentages, integer minimum quantity."""
    return bronze_pricing.select(
        trim_or_empty("Product_Category").alias("product_category"),
        trim_or_empty("Product_Name").alias("product_name"),
        plain_decimal("Base_Price", MONEY).alias("base_price"),
        plain_decimal("GST_Rate_Pct", PERCENT).alias("gst_rate_pct"),
        plain_decimal("Commission_Pct", PERCENT).alias("commission_pct"),
        plain_integer("Min_Qty").alias("min_qty"),
        plain_decimal("Max_Discount_Pct", PERCENT).alias("max_discount_pct"),
    )
