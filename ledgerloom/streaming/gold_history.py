"""The sales fact and the exception list, kept up to date load day by load day.

Which copy of a sale counts, and which master record describes its customer,
depends only on the load days and arrival numbers of the rows with the same key. So
a row of the fact is stored with the load days between which it holds, and the
table can be read as it stood after any day. Days that have piled up are loaded
in one pass and still leave the state after each of them.

Loading days adds one step: the new rows, the fact rows of every sale they
touch, and the arrival numbers of sales whose rows in earlier steps no longer
count. A step counts once the log names it, which is the last thing written; a
stopped run leaves no trace in the tables.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.dates import utc_date
from ledgerloom.operators.gold import FACT_COLUMNS, MASTER_COLUMNS, customer_key, sale_columns
from ledgerloom.operators.joins import DEFAULT_ROWS_PER_TASK, DEFAULT_SAMPLE_FRACTION, hot_key_salts, salted_join
from ledgerloom.operators.quality import exceptions
from ledgerloom.operators.reports import slice_cells
from ledgerloom.plans import silver
from ledgerloom.sources.store import TableStore

_TAX = ["pan_raw", "gst_no_raw", "is_valid_pan", "is_valid_gst"]
_MEASURES = ["transactions", "matched_transactions", "priced", "total_net_sales", "total_exceptions"]


def first_copies(rows: DataFrame, key: str) -> DataFrame:
    """Rows that are the first copy of their ``key`` for some time, with the days ``since`` and ``until`` (not included).

    A row is the first copy from its load day until a copy with a smaller arrival
    number has landed. Only the first of the copies landed on one day can be it, so
    a key keeps one row a day at most before its rows are brought together. Days and
    arrival numbers decide, so whole rows are shuffled once and never sorted.
    """
    by_day = rows.where(F.col(key).isNotNull()).groupBy(key, "day").agg(F.min("ingest_seq").alias("ingest_seq"))
    earlier = Window.partitionBy(key).orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    dated = by_day.withColumn("until", F.min("day").over(earlier)).where("until is null or day < until")
    return rows.withColumnRenamed("day", "since").join(dated.select("ingest_seq", "until").hint("shuffle_hash"), "ingest_seq")


def master_periods(customers: DataFrame) -> DataFrame:
    """(customer_key, periods): every customer's valid records in order of the days they hold."""
    valid = first_copies(customers, "customer_key").where("customer_name is not null")
    return valid.groupBy("customer_key").agg(F.sort_array(F.collect_list(F.struct("since", "until", *MASTER_COLUMNS))).alias("periods"))


def fact_versions(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows of ``sales`` with the days since and until which each one holds.

    A sale gets a new row on each day on which another master record, or none,
    begins to describe its customer.
    """
    held = first_copies(sales, "transaction_key").where("customer_id is not null and invoice_no is not null")
    hot = hot_key_salts(sales.select("ingest_seq", "customer_key"), "customer_key", DEFAULT_ROWS_PER_TASK, DEFAULT_SAMPLE_FRACTION, "ingest_seq")
    joined = salted_join(held, master_periods(customers), "customer_key", "left", salt_by="ingest_seq", hot=hot, sort=False)
    inside = lambda day: (day > F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))
    edges = F.filter(F.flatten(F.transform("periods", lambda p: F.array(p["since"], p["until"]))), inside)
    starts = F.concat(F.array("since"), F.coalesce(F.array_sort(F.array_distinct(edges)), F.array().cast("array<date>")))
    split = joined.withColumn("starts", starts).select("*", F.posexplode("starts").alias("at", "start"))
    covers = lambda p: (p["since"] <= F.col("start")) & (p["until"].isNull() | (F.col("start") < p["until"]))
    split = split.withColumn("master", F.get(F.filter("periods", covers), F.lit(0)))
    return split.select(
        "ingest_seq", F.col("start").alias("since"), F.coalesce(F.get("starts", F.col("at") + 1), "until").alias("until"),
        *(F.col("master")[c].alias(c) if c in MASTER_COLUMNS else F.col(c) for c in FACT_COLUMNS))


def _differences(fact: DataFrame, sign: int) -> DataFrame:
    """What each fact row adds to the measures on its first day and takes away on its last."""
    edge = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(sign).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-sign).alias("n"))))
    rows = fact.select("customer_name", "net_amount", edge.alias("edge")).where("edge.day is not null").select("*", "edge.*")
    return rows.select(
        "day", F.col("n").cast("long").alias("transactions"), F.when(F.col("customer_name").isNotNull(), F.col("n")).otherwise(0).cast("long").alias("matched_transactions"),
        F.when(F.col("net_amount").isNotNull(), F.col("n")).otherwise(0).cast("long").alias("priced"),
        F.coalesce(F.col("net_amount") * F.col("n"), F.lit(0)).cast("decimal(28,2)").alias("total_net_sales"), F.lit(0).cast("long").alias("total_exceptions"))


def _sum_cells(cells: DataFrame) -> DataFrame:
    keys = [c for c in cells.columns if c not in ("n", "priced", "s", "step")]
    return cells.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("priced").alias("priced"), F.sum("s").cast("decimal(38,2)").alias("s"))


class GoldHistory:
    """The stored fact and exception list of one pair of feeds, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)
        self._folders = self._finished()

    def _log(self) -> DataFrame | None:
        return self.store.read("log") if self.store.exists("log") else None

    def _finished(self) -> dict[int, str]:
        log = self._log()
        return {r["step"]: r["folder"] for r in log.select("step", "folder").distinct().collect()} if log else {}

    def _read(self, name: str, like: DataFrame | None = None, steps: list[int] | None = None) -> DataFrame:
        """A table over the finished steps, or only some of them; before the first one, no rows of the shape of ``like``."""
        folders = [f for step, f in self._folders.items() if steps is None or step in steps]
        if not folders and like is not None:
            return like.limit(0)
        return self.spark.read.parquet(*(f"{self.store.path(f)}/{name}" for f in folders))

    def _current(self, rows: DataFrame, replaced: DataFrame) -> DataFrame:
        """Fact rows that no later step has replaced."""
        last = replaced.groupBy("ingest_seq").agg(F.max("step").alias("replaced_in"))
        return rows.join(last, "ingest_seq", "left").where("replaced_in is null or step >= replaced_in").drop("replaced_in")

    def fact(self, as_of: datetime.date | None = None) -> DataFrame:
        """The sales fact now, or as it stood after the load day ``as_of``."""
        rows = self._current(self._read("fact"), self._read("replaced"))
        held = F.col("until").isNull() if as_of is None else (F.col("since") <= as_of) & (F.col("until").isNull() | (F.col("until") > as_of))
        return rows.where(held).select(*FACT_COLUMNS)

    def exceptions(self, as_of: datetime.date | None = None) -> DataFrame:
        """The compliance exceptions now, or as they stood after the load day ``as_of``."""
        rows = self._read("exceptions")
        return (rows if as_of is None else rows.where(F.col("day") <= as_of)).drop("day", "step")

    def states(self) -> DataFrame:
        """One row per load day: the measures of both tables after it."""
        days = self._log().select(F.col("day").alias("load_date")).distinct()
        by_day = self._read("changes").groupBy(F.col("day").alias("load_date")).agg(*(F.sum(c).alias(c) for c in _MEASURES))
        # A row per load day: few enough for one task however large the feeds are.
        so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
        total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in _MEASURES}
        total["total_net_sales"] = F.when(total["priced"] > 0, total["total_net_sales"]).cast("decimal(28,2)")
        return days.join(by_day, "load_date", "left").select("load_date", *(total[c].alias(c) for c in _MEASURES if c != "priced"))

    def cells(self) -> DataFrame:
        """The fact's sums by fiscal month, status and breakdown value, added up over all steps."""
        return _sum_cells(self._read("cells")).where("n <> 0")

    def load(self, bronze_sales: DataFrame, bronze_customers: DataFrame, max_days: int | None = None) -> None:
        """Load the rows of all days that hold more than was loaded of them, or only of the first ``max_days`` such days."""
        feeds = {"sales": bronze_sales.withColumn("day", utc_date("loaded_at")), "customers": bronze_customers.withColumn("day", utc_date("loaded_at"))}
        log = self._log()
        done = {(r["feed"], r["day"]): r["n"] for r in log.groupBy("feed", "day").agg(F.sum("rows").alias("n")).collect()} if log else {}
        landed = {(feed, r["day"]): r["count"] for feed, rows in feeds.items() for r in rows.groupBy("day").count().collect()}
        days = sorted({day for (feed, day), n in landed.items() if n > done.get((feed, day), 0)})[:max_days]
        if days:
            new = {feed: rows.where(F.col("day").isin(days)) for feed, rows in feeds.items()}
            begun = {feed for feed, day in done if day in days}
            self._load(new, begun)

    def _load(self, new: dict[str, DataFrame], begun: set[str]) -> None:
        step = max(self._folders, default=0) + 1
        folder = f"steps/{step:06d}-{uuid.uuid4().hex[:8]}"
        put = lambda name, df: self.store.replace(f"{folder}/{name}", df.withColumn("step", F.lit(step)))
        for feed in begun:
            new[feed] = new[feed].join(self._read(feed).select("ingest_seq"), "ingest_seq", "left_anti")
        sales = put("sales", silver.clean_sales(new["sales"], "day").select(
            "ingest_seq", "day", F.upper("transaction_id").alias("transaction_key"), customer_key().alias("customer_key"), "invoice_no", *_TAX, *sale_columns()))
        customers = put("customers", silver.clean_customers(new["customers"], "day").select(
            "ingest_seq", "day", customer_key().alias("customer_key"), "customer_id", *_TAX, *MASTER_COLUMNS))
        put("exceptions", exceptions(sales, P.SALES_SOURCE, "transaction_id", ["day"]).unionByName(exceptions(customers, P.CUSTOMER_SOURCE, "customer_id", ["day"])))

        old_sales, all_customers = self._read("sales", sales), self._read("customers", customers).unionByName(customers)
        touched = self._touched(sales, customers, old_sales).checkpoint()
        put("replaced", touched.select("ingest_seq"))
        # Whole rows are read only from the steps that hold touched sales.
        steps = [r["step"] for r in touched.select("step").distinct().collect()]
        again = self._read("sales", sales, steps).join(touched.select("ingest_seq"), "ingest_seq", "left_semi") if steps else sales.limit(0)
        rows = again.unionByName(sales).drop("step", *_TAX)
        known = all_customers.join(rows.select("customer_key").distinct(), "customer_key", "left_semi")
        fact = put("fact", fact_versions(rows, known.select("ingest_seq", "day", "customer_key", *MASTER_COLUMNS)))

        parts, cells = [_differences(fact, 1)], slice_cells(fact.where("until is null"))
        if steps:
            before = self._current(self._read("fact"), self._read("replaced")).join(touched.select("ingest_seq"), "ingest_seq", "left_semi")
            parts.append(_differences(before, -1))
            gone = slice_cells(before.where("until is null"))
            cells = cells.unionByName(gone.withColumns({c: -F.col(c) for c in ("n", "priced", "s")}))
        put("cells", _sum_cells(cells))
        found = self.store.read(f"{folder}/exceptions").select("day", *(F.lit(0).alias(c) for c in _MEASURES[:-1]), F.lit(1).alias("total_exceptions"))
        changes = parts[0]
        for part in [*parts[1:], found]:
            changes = changes.unionByName(part)
        put("changes", changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in _MEASURES)).select(
            "day", *(F.col(c).cast("decimal(28,2)" if c == "total_net_sales" else "long").alias(c) for c in _MEASURES)))

        counts = [df.groupBy("day").agg(F.count("*").alias("rows")).select(F.lit(feed).alias("feed"), "day", "rows") for feed, df in (("sales", sales), ("customers", customers))]
        entry = counts[0].unionByName(counts[1]).select(F.lit(step).alias("step"), F.lit(folder).alias("folder"), "feed", "day", "rows")
        entry.coalesce(1).write.mode("append").parquet(self.store.path("log"))
        self._folders[step] = folder

    def _touched(self, sales: DataFrame, customers: DataFrame, old_sales: DataFrame) -> DataFrame:
        """(ingest_seq, step) of stored sales that share a transaction with a new one, or whose customer's record changes."""
        keys = customers.select("customer_key").distinct()
        columns = ["ingest_seq", "day", "customer_key", *MASTER_COLUMNS]
        old = self._read("customers", customers).join(keys, "customer_key", "left_semi").select(columns)
        before = master_periods(old).withColumnRenamed("periods", "before")
        changed = master_periods(old.unionByName(customers.select(columns))).join(before, "customer_key", "left").where(~F.col("periods").eqNullSafe(F.col("before")))
        narrow = old_sales.select("ingest_seq", "transaction_key", "customer_key", "step").where("transaction_key is not null")
        transactions = sales.select("transaction_key").unionByName(narrow.join(changed, "customer_key", "left_semi").select("transaction_key"))
        return narrow.join(transactions.distinct(), "transaction_key", "left_semi").select("ingest_seq", "step")
