"""Declared Bronze schemas: every business column is text, only arrival columns are typed."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerloom.presets import TARGET_MONTHS

SALES_COLUMNS = [
    "Transaction_ID", "Date", "Customer_Name", "Customer_ID", "Region", "Branch",
    "Product_Category", "Product_Name", "Qty", "Unit_Price", "Total_Amount",
    "Discount_Pct", "Net_Amount", "Payment_Mode", "Sales_Rep", "Status",
    "Invoice_No", "GST_No", "PAN", "Remarks",
]
CUSTOMER_COLUMNS = [
    "Customer_ID", "Customer_Name", "Contact_Person", "Phone", "Email", "Address",
    "City", "State", "PIN_Code", "GST_No", "PAN", "Credit_Limit", "Outstanding",
    "Risk_Rating", "Onboarding_Date", "KYC_Status",
]
TARGET_COLUMNS = ["Sales_Rep", "Region"] + [c for c, _ in TARGET_MONTHS] + ["Annual_Target"]
PRICING_COLUMNS = [
    "Product_Category", "Product_Name", "Base_Price", "GST_Rate_Pct",
    "Commission_Pct", "Min_Qty", "Max_Discount_Pct",
]


def _text(names):
    return [StructField(n, StringType(), True) for n in names]


SALES_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType(), False),
        StructField("loaded_at", TimestampType(), False),
        StructField("source_file", StringType(), False),
    ]
    + _text(SALES_COLUMNS)
)
CUSTOMER_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType(), False),
        StructField("loaded_at", TimestampType(), False),
    ]
    + _text(CUSTOMER_COLUMNS)
)
TARGET_SCHEMA = StructType(_text(TARGET_COLUMNS))
PRICING_SCHEMA = StructType(_text(PRICING_COLUMNS))

# Feed name -> (declared schema, Bronze table name).
FEEDS = {
    "txn_feed": (SALES_SCHEMA, "bronze_sales_transactions"),
    "customer_feed": (CUSTOMER_SCHEMA, "bronze_customer_master"),
    "target_sheet": (TARGET_SCHEMA, "bronze_monthly_targets"),
    "pricing_sheet": (PRICING_SCHEMA, "bronze_product_pricing"),
}
