"""Follow-up lists: sales that break a limit, carry another party's tax IDs, miss their customer, were re-sent changed,
misread or booked twice; and the sales that an auditor draws.

``hot`` is a table of hot keys as in :func:`ledgerloom.operators.joins.salted_join`,
measured on the raw feed so that no ranked table is built just to be sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import written_amount
from ledgerloom.operators.joins import salted_join
from ledgerloom.operators.quality import valid_rows

COMPARED_FIELDS = ("customer_id", "invoice_no", "txn_date", "product_name", "status_clean", "qty_clean", "net_amount_clean")


def valid_pan() -> Column:
    return F.when(F.col("is_valid_pan") == 1, F.upper("pan_raw"))


def valid_gst() -> Column:
    return F.when(F.col("is_valid_gst") == 1, F.upper("gst_no_raw"))


def _keyed(hot: DataFrame, key: str) -> DataFrame:
    return hot.withColumnRenamed(hot.columns[0], key)


def pricing_compliance(silver_sales: DataFrame, silver_pricing: DataFrame) -> DataFrame:
    """VALID sales over their product's greatest discount or under its smallest quantity on the price list.

    The list is reduced to one row per product first, the most lenient limits
    winning, so a product listed twice never repeats a sale.
    """
    limits = silver_pricing.where("product_name <> ''").groupBy(F.upper("product_name").alias("product_key")).agg(
        F.min("min_qty").cast("long").alias("min_qty"), F.max("max_discount_pct").cast("decimal(5,2)").alias("max_discount_pct")
    )
    sales = valid_rows(silver_sales).select(
        "transaction_id", "product_name", F.upper("product_name").alias("product_key"),
        F.col("qty_clean").cast("long").alias("qty"), F.col("discount_pct_clean").alias("discount_pct"),
    )
    return sales.join(limits, "product_key").select(
        "transaction_id", "product_name", "qty", "min_qty", "discount_pct", "max_discount_pct",
        F.coalesce(F.col("qty") < F.col("min_qty"), F.lit(False)).alias("under_quantity"),
        F.coalesce(F.col("discount_pct") > F.col("max_discount_pct"), F.lit(False)).alias("over_discount"),
    ).where("under_quantity or over_discount")


def tax_id_mismatches(silver_sales: DataFrame, silver_customers: DataFrame, hot: DataFrame) -> DataFrame:
    """VALID sales whose well-formed PAN or GST number differs from their customer's, or from each other.

    Characters 3 to 12 of a GST number are its owner's PAN. A comparison with a
    missing or malformed number on either side fails nothing.
    """
    key = F.upper("customer_id").alias("customer_key")
    sales = valid_rows(silver_sales).select("transaction_id", "customer_id", key, valid_pan().alias("pan"), valid_gst().alias("gst"))
    owners = valid_rows(silver_customers).select(key, valid_pan().alias("own_pan"), valid_gst().alias("own_gst"))
    joined = salted_join(sales, owners, "customer_key", "left", salt_by="transaction_id", hot=_keyed(hot, "customer_key"))
    return joined.select(
        "transaction_id", "customer_id",
        F.coalesce(F.col("pan") != F.col("own_pan"), F.lit(False)).alias("other_pan"),
        F.coalesce(F.col("gst") != F.col("own_gst"), F.lit(False)).alias("other_gst"),
        F.coalesce(F.col("pan") != F.substring("gst", 3, 10), F.lit(False)).alias("pan_not_in_gst"),
    ).where("other_pan or other_gst or pan_not_in_gst")


def missing_customer_recovery(silver_sales: DataFrame, silver_customers: DataFrame, hot: DataFrame) -> DataFrame:
    """Sales without a known customer, with the one VALID customer that shares their PAN or GST number.

    Customers are counted per PAN, per GST number and per pair of both, so those
    that match twice are taken off once and no sale is ever paired with each
    candidate. With several candidates nothing is proposed.
    """
    key = F.upper("customer_id").alias("customer_key")
    sales = silver_sales.where("dup_rank = 1 and transaction_id is not null and invoice_no is not null").select(
        "transaction_id", "customer_id", F.col("net_amount_clean").alias("net_amount"), key, valid_pan().alias("pan"), valid_gst().alias("gst")
    )
    master = valid_rows(silver_customers).select("customer_id", key, valid_pan().alias("pan"), valid_gst().alias("gst"))
    missing = salted_join(sales, master.select("customer_key"), "customer_key", "left_anti", "transaction_id", hot=_keyed(hot, "customer_key"))

    def owners(ids: list[str], name: str) -> DataFrame:
        return master.dropna(subset=ids).groupBy(*ids).agg(F.count("*").alias(f"by_{name}"), F.min("customer_id").alias(f"{name}_owner"))

    found = missing.join(owners(["pan"], "pan"), "pan", "left").join(owners(["gst"], "gst"), "gst", "left")
    found = found.join(owners(["pan", "gst"], "both"), ["pan", "gst"], "left")
    count = lambda c: F.coalesce(c, F.lit(0))
    return found.withColumn("candidates", count("by_pan") + count("by_gst") - count("by_both")).select(
        "transaction_id", "customer_id", "net_amount", "candidates",
        F.when(F.col("candidates") == 1, F.coalesce("pan_owner", "gst_owner")).alias("proposed_customer_id"),
    )


def resent_sale_changes(silver_sales: DataFrame, hot: DataFrame) -> DataFrame:
    """One row per re-sent sale and field that differs from the first copy; text is compared ignoring case."""
    fields = F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED_FIELDS])
    rows = silver_sales.where("transaction_id is not null").withColumn("transaction_key", F.upper("transaction_id"))
    first = rows.where("dup_rank = 1").select("transaction_key", "transaction_id", fields.alias("first"))
    resent = rows.where("dup_rank > 1").select("transaction_key", "ingest_seq", fields.alias("resent"))
    joined = salted_join(resent, first, "transaction_key", "inner", salt_by="ingest_seq", hot=_keyed(hot, "transaction_key"))
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"first.{c}").alias("first_value"), F.col(f"resent.{c}").alias("resent_value"))
        for c in COMPARED_FIELDS
    ])
    changed = joined.select("ingest_seq", "transaction_id", F.inline(pairs))
    return changed.where(~F.upper("first_value").eqNullSafe(F.upper("resent_value"))).select(
        "ingest_seq", "column_name", "transaction_id", "first_value", "resent_value"
    )


def misread_amounts(silver_sales: DataFrame) -> DataFrame:
    """VALID sales whose cleaned net amount isn't the one their ``Net_Amount`` text states; all differences add up to what parsing lost."""
    amounts = valid_rows(silver_sales).select(
        "transaction_id", F.col("Net_Amount").alias("raw_value"), F.col("net_amount_clean").alias("reported_amount"), written_amount("Net_Amount").alias("written_amount")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    difference = (F.coalesce("written_amount", zero) - F.coalesce("reported_amount", zero)).cast("decimal(19,2)")
    return amounts.where(~F.col("reported_amount").eqNullSafe(F.col("written_amount"))).withColumn("difference", difference)


def double_booked_sales(silver_sales: DataFrame) -> DataFrame:
    """VALID sales that repeat an earlier one under another transaction number: by invoice number, or in all five details.

    Each group of equals is reduced to its first sale before the rows meet it again, so
    a large group is never paired with itself.
    """
    sales = valid_rows(silver_sales).select(
        "ingest_seq", "transaction_id", F.col("net_amount_clean").alias("net_amount"), F.upper("invoice_no").alias("invoice"),
        F.upper("customer_id").alias("customer"), F.upper("product_name").alias("product"), "txn_date", "qty_clean", "net_amount_clean"
    )

    def with_first(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        first = F.min(F.struct("ingest_seq", "transaction_id"))
        groups = rows.dropna(subset=keys).groupBy(*keys).agg(first.alias("first"), F.count("*").alias("copies")).where("copies > 1")
        later = F.when(F.col("first.ingest_seq") < F.col("ingest_seq"), F.col("first.transaction_id"))
        return rows.join(groups, keys, "left").withColumn(name, later).drop("first", "copies")

    found = with_first(sales, ["invoice"], "same_invoice_as")
    found = with_first(found, ["customer", "product", "txn_date", "qty_clean", "net_amount_clean"], "same_details_as")
    return found.where("same_invoice_as is not null or same_details_as is not null").select("transaction_id", "same_invoice_as", "same_details_as", "net_amount")


def audit_sample(silver_sales: DataFrame, selections: int = 200, block_width: int = 1 << 20) -> DataFrame:
    """The VALID sales that hold one of ``selections`` evenly spaced rupees of all net sales, laid end to end by arrival.

    Point k lies at (k - 1/2) / ``selections`` of the total. Amounts are summed per
    block of arrival numbers first, so running totals need no single ordered task.
    """
    paise = (F.coalesce("net_amount_clean", F.lit(0)) * 100).cast("decimal(26,0)")
    block = F.floor(F.col("ingest_seq") / block_width)
    sales = valid_rows(silver_sales).select("ingest_seq", "transaction_id", "net_amount_clean", paise.alias("paise"), block.alias("block")).checkpoint()
    blocks = sales.groupBy("block").agg(F.sum("paise").alias("sum"))
    before = F.sum("sum").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("block", F.coalesce(before, F.lit(0)).alias("before"), F.sum("sum").over(Window.partitionBy()).alias("all"))
    inside = F.sum("paise").over(Window.partitionBy("block").orderBy("ingest_seq"))
    laid = sales.withColumn("inside", inside).join(F.broadcast(blocks), "block").where("all > 0").select(
        "transaction_id", "net_amount_clean", "paise", F.col("all").cast("decimal(30,0)").alias("all"), (F.col("before") + F.col("inside")).cast("decimal(30,0)").alias("upto"))
    points = lambda rupees: F.expr(f"cast(({2 * selections} * ({rupees}) + all) div (2 * all) as bigint)")
    drawn = laid.withColumn("selections", points("upto") - points("upto - paise")).where("selections > 0")
    return drawn.select(
        "transaction_id", F.col("net_amount_clean").alias("net_amount"), (F.col("upto") / 100).cast("decimal(28,2)").alias("running_total"), "selections")
