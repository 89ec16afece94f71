"""Where layer tables are stored, and whole-table replacement.

Tables are Parquet folders under a *work area*: a folder inside the shared
checkpoint location the cluster names in ``spark.checkpoint.dir``. When no
checkpoint location is configured (a laptop session), the session's SQL
warehouse folder is used and registered as the checkpoint location, so that
lineage cuts and stored tables land in the same place.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Raised whenever stored tables, merge logs or stream progress change their shape.
STORED_FORMAT = 2


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configured on first use if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


class UnknownFormat(RuntimeError):
    """Stored state was written in a form that this version of the library can't continue."""


def work_area(spark: SparkSession, sources: str) -> str:
    """A stable folder for the tables built from one set of source feeds, marked with the form they are stored in."""
    digest = hashlib.sha1(sources.rstrip("/").encode()).hexdigest()[:12]
    area = f"{checkpoint_root(spark)}/ledgerloom/{digest}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(area).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = {status.getPath().getName() for status in fs.globStatus(path(f"{area}/format=*")) or []}
    if marks - {f"format={STORED_FORMAT}"}:
        raise UnknownFormat(f"{area} holds {min(marks)}, not format={STORED_FORMAT}; move it away to start anew, or use the version that wrote it")
    fs.mkdirs(path(f"{area}/format={STORED_FORMAT}"))
    return area


class TableStore:
    """Named Parquet tables under one root folder, each replaced whole on write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, sources: str) -> "TableStore":
        return cls(spark, work_area(spark, sources) + "/tables")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Drop and recreate ``name`` from ``df``; return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def begin(self) -> "TableStore":
        """A store for the tables of one run, which readers of this store don't see until it is published."""
        return TableStore(self.spark, f"{self.root}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}")

    def publish(self, run: "TableStore", feeds: int) -> None:
        """Make a finished run the one that readers get; ``feeds`` is the fingerprint of the files it read."""
        row = self.spark.range(1).select(F.lit(run.root.rsplit("/", 1)[1]).alias("run"), F.lit(feeds).cast("long").alias("feeds"))
        row.coalesce(1).write.mode("append").parquet(self.path("published"))

    def latest(self) -> Row | None:
        """(run, feeds) of the run published last."""
        return self.read("published").orderBy(F.desc("run")).first() if self.exists("published") else None

    def published(self) -> "TableStore":
        """The tables of the run published last: all of one run, whatever was stored or stopped since."""
        latest = self.latest()
        if latest is None:
            raise LookupError(f"no refresh was completed under {self.root}")
        return TableStore(self.spark, self.path(latest["run"]))
