"""How reported figures and master data changed as records landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.fiscal import fiscal_month_num, fiscal_year

VERSIONED_FIELDS = ("customer_name", "risk_rating", "credit_limit", "kyc_status_clean")


def month_restatements(cleaned_sales: DataFrame, loaded_day: Column) -> DataFrame:
    """Net sales of every fiscal month as known at the end of each month in which rows were loaded.

    Only a transaction's first copy per load month can ever be the one that
    counts, so copies are reduced to those before they are compared. A copy
    counts from its own load month until one with a smaller arrival number
    lands; both moments are summed as changes, then run up over the months.
    """
    rows = cleaned_sales.withColumn("report_month", F.trunc(loaded_day, "month"))
    months = rows.select("report_month").distinct()
    counts = F.expr("customer_id is not null and invoice_no is not null and txn_date is not null")
    copy = F.struct("ingest_seq", counts.alias("counts"), "txn_date", F.col("net_amount_clean").alias("net"))
    firsts = rows.where("transaction_id is not null").groupBy(F.upper("transaction_id").alias("key"), "report_month").agg(F.min(copy).alias("c"))
    of_sale = Window.partitionBy("key").orderBy("report_month")
    earlier = F.min("c.ingest_seq").over(of_sale.rowsBetween(Window.unboundedPreceding, -1))
    standing = firsts.withColumn("earlier", earlier).where("earlier is null or c.ingest_seq < earlier")
    standing = standing.withColumn("replaced", F.lead("report_month").over(of_sale)).where("c.counts")

    moments = F.array(F.struct(F.col("report_month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("report_month"), F.lit(-1).alias("sign")))
    signed = standing.select("c.txn_date", "c.net", F.inline(moments)).where("report_month is not null")
    period = ["FiscalYear", "FiscalMonthNum"]
    changes = signed.groupBy(fiscal_year("txn_date").alias(period[0]), fiscal_month_num("txn_date").alias(period[1]), "report_month").agg(
        F.sum("sign").alias("rows"), F.sum(F.when(F.col("net").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(F.col("sign") > 0, F.col("net")).otherwise(-F.col("net"))).alias("net"),
    )
    by_month = Window.partitionBy(*period).orderBy("report_month")
    last = months.agg(F.max("report_month")).scalar()
    until = F.coalesce(F.add_months(F.lead("report_month").over(by_month), -1), last)
    known = changes.select(
        *period, "report_month", until.alias("until"), F.sum("rows").over(by_month).alias("transactions"),
        F.when(F.sum("priced").over(by_month) > 0, F.sum("net").over(by_month)).cast("decimal(28,2)").alias("total_net_sales"),
    ).where("transactions > 0")
    spread = known.withColumn("report_month", F.explode(F.expr("sequence(report_month, until, interval 1 month)")))
    return spread.join(months, "report_month", "left_semi").select("report_month", *period, "transactions", "total_net_sales")


def customer_history(silver_customers: DataFrame, loaded_day: Column) -> DataFrame:
    """Every version of a customer's name, rating, limit and KYC status, with the time it held.

    Records are compared with the one before them within a load day; a day's
    first record is compared with the last one of the customer's day before. So
    a customer with very many records is spread over its days, and only records
    that changed something are numbered together.
    """
    rows = silver_customers.where("customer_id is not null and customer_name is not null").select(
        F.upper("customer_id").alias("customer_key"), loaded_day.alias("day"), "loaded_at", "ingest_seq", F.struct(*VERSIONED_FIELDS).alias("fields")
    )
    arrival = ["loaded_at", "ingest_seq"]
    days = rows.groupBy("customer_key", "day").agg(F.max_by("fields", F.struct(*arrival)).alias("last"))
    days = days.withColumn("before", F.lag("last").over(Window.partitionBy("customer_key").orderBy("day"))).drop("last")
    inside = Window.partitionBy("customer_key", "day").orderBy(*arrival)
    compared = rows.withColumn("previous", F.lag("fields").over(inside)).join(days, ["customer_key", "day"])
    changed = compared.where(~F.col("fields").eqNullSafe(F.coalesce("previous", "before")))
    versions = Window.partitionBy("customer_key").orderBy(*arrival)
    return changed.select(
        "customer_key", F.row_number().over(versions).alias("version"), "fields.*",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(versions).alias("valid_to"),
    )


def rating_migration(valid_sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales by their customer's risk rating when they landed and by its rating now; ``versions`` is a ``customer_history``.

    Sales of one customer and moment are summed first, then lined up with the
    versions. A sale takes the last version begun by then: one of the same day, or
    the one its customer had when the day began. So the sales of a very large
    customer are spread over its days. A sale without a landing time precedes every
    version. Needs the session's checkpoint folder.
    """
    sums = [F.sum("transactions").alias("transactions"), F.sum("net").cast("decimal(28,2)").alias("total_net_sales")]
    sold = valid_sales.groupBy(F.upper("customer_id").alias("customer_key"), F.col("loaded_at").alias("moment")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("net_amount_clean").alias("net"))
    begun = versions.select("customer_key", F.col("valid_from").alias("moment"), "version", F.struct("risk_rating").alias("held"))
    day = F.coalesce(F.to_date("moment"), F.to_date(F.lit("0001-01-01")))
    events = sold.unionByName(begun, allowMissingColumns=True).withColumn("day", day).checkpoint()

    days = events.groupBy("customer_key", "day").agg(F.max_by("held", "version").alias("last"))
    of_customer = Window.partitionBy("customer_key").orderBy("day")
    days = days.select(
        "customer_key", "day", F.last("last", ignorenulls=True).over(of_customer.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.last("last", ignorenulls=True).over(of_customer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"))
    by_then = Window.partitionBy("customer_key", "day").orderBy("moment", F.asc_nulls_last("version"))
    rated = events.withColumn("held", F.last("held", ignorenulls=True).over(by_then)).where("transactions is not null").join(days, ["customer_key", "day"])
    rated = rated.withColumn("held", F.coalesce("held", "before"))
    return rated.groupBy(
        F.col("held").isNotNull().alias("known_at_sale"), F.col("held.risk_rating").alias("rating_at_sale"), F.col("now.risk_rating").alias("rating_now")
    ).agg(*sums)
