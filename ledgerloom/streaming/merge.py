"""Key-based merge of arriving rows into a stored, partitioned Silver table.

The stored table is partitioned by ``part``: the label of the merge step a row
arrived in. A row's duplicate rank depends only on rows with the same key, so a
merge works on the keys its batch touches:

1. their stored copies are found from three narrow columns, key, arrival number
   and part; no wide row is read for that;
2. the copies and the batch's rows are ranked together;
3. only parts with a copy whose rank changed are read whole and rewritten, next to
   the batch's own part.

Rows without a key all rank among themselves, and are rejected whatever their rank
is. It isn't stored: readers get it from the number of such rows in each block of
arrival numbers, so a merge never ranks them again.

A merge writes the quarantine first, then the table, then the log. What to write
follows from the table alone, so a run stopped between any two of these and
started again reaches the same tables. The log holds how many rows were merged of
every batch: a batch that has grown since is merged again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.operators.ranking import rank_by_arrival

BATCH = "batch"
PART = "part"
_KEY = "__k"


@dataclass
class MergeTarget:
    """Where a merged Silver table, its quarantine and its batch log are stored."""

    spark: SparkSession
    root: str
    key: Callable[[], Column]
    flag: Callable[[DataFrame], DataFrame]

    @property
    def table_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_finished_batches"

    def _exists(self, path: str) -> bool:
        """Whether a write to ``path`` was ever completed."""
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath)

    def rows(self) -> DataFrame | None:
        """The table as stored, where rows without a key have no rank."""
        return self.spark.read.parquet(self.table_path) if self._exists(self.table_path) else None

    def _ranked(self, rows: DataFrame) -> DataFrame:
        unkeyed = rank_by_arrival(rows.where(self.key().isNull()).drop("dup_rank"), F.lit(None).cast("string"))
        return self.flag(rows.where(self.key().isNotNull()).unionByName(unkeyed))

    def stored(self) -> DataFrame | None:
        rows = self.rows()
        return None if rows is None else self._ranked(rows)

    def rejects(self) -> DataFrame:
        return self._ranked(self.spark.read.parquet(self.rejects_path))

    def finished(self) -> dict[str, int]:
        """Rows merged of every batch."""
        if not self._exists(self.log_path):
            return {}
        return {r[BATCH]: r["n"] for r in self.spark.read.parquet(self.log_path).groupBy(BATCH).agg(F.max("rows").alias("n")).collect()}


def merge_batch(target: MergeTarget, cleaned: DataFrame, part: str) -> DataFrame:
    """Merge cleaned (not yet ranked) rows into ``target``, new ones under partition ``part``.

    ``cleaned`` carries a ``batch`` column naming the batch each row came in; those
    names are logged once the merge is stored. Rows stored before are recognised by
    ``ingest_seq``. Returns the batch's rows and all stored copies of them, for
    refreshing aggregates derived from the table.
    """
    new = cleaned.withColumns({PART: F.lit(part), _KEY: target.key()}).checkpoint()
    stored = target.rows()
    if stored is None:
        ranked = rank_by_arrival(new.where(f"{_KEY} is not null"), F.col(_KEY))
        unkeyed = new.where(f"{_KEY} is null").withColumn("dup_rank", F.lit(None).cast("int"))
        _store(target, target.flag(ranked.unionByName(unkeyed).drop(_KEY)).checkpoint(), whole=True)
    else:
        _merge(target, new, stored)
    _log(target, new)
    copies = target.rows().withColumn(_KEY, target.key()).join(new.select(_KEY).distinct(), _KEY, "left_semi")
    return copies.unionByName(new, allowMissingColumns=True).drop(_KEY)


def _merge(target: MergeTarget, new: DataFrame, stored: DataFrame) -> None:
    narrow = stored.select("ingest_seq", PART, "dup_rank", target.key().alias(_KEY))
    added = new.join(narrow.select("ingest_seq"), "ingest_seq", "left_anti")
    copies = narrow.join(new.select(_KEY).distinct(), _KEY, "left_semi").withColumnRenamed("dup_rank", "__before")
    arrived = added.select("ingest_seq", PART, F.lit(None).cast("int").alias("__before"), _KEY)
    ranked = rank_by_arrival(copies.unionByName(arrived.where(f"{_KEY} is not null")), F.col(_KEY), rank_col="__rank")
    unkeyed = arrived.where(f"{_KEY} is null").withColumn("__rank", F.lit(None).cast("int"))
    ranks = ranked.unionByName(unkeyed).checkpoint()
    # New rows have no rank from before; a stored one whose rank stays needs no write.
    parts = [r[PART] for r in ranks.where("__before is null or __before <> __rank").select(PART).distinct().collect()]
    if parts:
        rows = stored.where(F.col(PART).isin(parts)).unionByName(added.drop(_KEY), allowMissingColumns=True)
        current = rows.join(ranks.select("ingest_seq", "__rank"), "ingest_seq", "left").withColumn("dup_rank", F.coalesce("__rank", "dup_rank")).drop("__rank")
        _store(target, target.flag(current).checkpoint(), whole=False)


def _store(target: MergeTarget, rows: DataFrame, whole: bool) -> None:
    """Replace the partitions that ``rows`` lie in, or the whole table, in the quarantine and then in the table.

    Ranks only grow, so a partition never loses all of its rejects.
    """
    _write(rows.where(F.col("record_status") == P.REJECT), target.rejects_path, whole)
    _write(rows, target.table_path, whole)


def _write(rows: DataFrame, path: str, whole: bool) -> None:
    # Every task writes its own rows of each partition: no partition is funnelled
    # through one writer, however large a merge step is.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(PART).parquet(path)


def _log(target: MergeTarget, new: DataFrame) -> None:
    new.groupBy(BATCH).agg(F.count("*").alias("rows")).write.mode("append").parquet(target.log_path)
