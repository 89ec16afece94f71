"""Read the four raw exports with their declared all-text schemas.

Feeds live as ``<root>/<feed>.parquet`` or ``<root>/<feed>.csv``, a file or a
folder of files. The schema is always declared, never inferred. CSV records that
don't have as many fields as their header are never guessed at: feeds leave them
out, and ``read_export`` gives them as text.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.sources.schemas import FEEDS


# CSV settings that keep a raw export exactly: blank cells stay empty text and
# only the marker \N means null, surrounding spaces are kept, and timestamps keep
# their microseconds. All columns are parsed, or records couldn't be counted out.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "columnPruning": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


MALFORMED = "malformed_line"


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def feed_path(root: str, feed: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{feed}.{fmt}"


def read_export(spark: SparkSession, path: str, schema: StructType, null_text: str = CSV_OPTIONS["nullValue"]) -> DataFrame:
    """Every record of the CSV files at ``path`` under ``schema``, with the text of malformed ones in ``malformed_line``.

    A record is malformed if it has more or fewer fields than the header, or a
    value that isn't of its column's type; its columns are then null. ``null_text`` is
    what a null is written as. All files have the same header; columns that it lacks
    come from the path, as in ``source_file=a.csv/``, or are null. A file with line breaks
    inside quotes is read from start to end by one task, all others are split.
    """
    lines = spark.read.text(path)
    files = lines.inputFiles()
    if not files:
        return spark.createDataFrame([], StructType([*schema, StructField(MALFORMED, StringType())]))
    header = next(csv.reader([spark.read.text(files[0]).first()[0]]))
    named = [c for c in schema.names if c not in header and f"/{c}=" in files[0]]
    columns = [schema[c] if c in schema.names else StructField(c, StringType()) for c in [*header, *named]]

    # A record cut by a line break leaves an odd number of quotes on its first line.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = lines.where(quotes % 2 == 1).select(F.col("_metadata.file_path").alias("file")).distinct().collect()
    plain = lambda file: re.sub("^file:/+", "/", file)  # file:/a and file:///a are one file
    broken = {plain(r["file"]) for r in broken}
    options = CSV_OPTIONS | {"nullValue": null_text, "columnNameOfCorruptRecord": MALFORMED, "basePath": path}
    reader = spark.read.schema(StructType([*columns, StructField(MALFORMED, StringType())])).options(**options)
    groups = {cut: [f for f in files if (plain(f) in broken) == cut] for cut in (True, False)}
    parts = [reader.option("multiLine", cut).csv(found) for cut, found in groups.items() if found]
    records = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def value(field: StructField) -> Column:
        if field.name in named:
            return F.col(field.name)
        given = F.col(field.name) if field.name in header else F.lit(None).cast(field.dataType)
        return F.when(F.col(MALFORMED).isNull(), given).alias(field.name)

    return records.select(*map(value, schema), MALFORMED)


def read_feed(spark: SparkSession, root: str, feed: str, fmt: str | None = None) -> DataFrame:
    """Read one raw feed with its declared schema, values as stored; from CSV where there is no Parquet, if ``fmt`` doesn't say."""
    schema, _ = FEEDS[feed]
    if fmt is None:
        fmt = "csv" if _exists(spark, feed_path(root, feed, "csv")) and not _exists(spark, feed_path(root, feed)) else "parquet"
    if fmt == "csv":
        return land_raw(spark, feed_path(root, feed, fmt), schema)
    return spark.read.schema(schema).format(fmt).load(feed_path(root, feed, fmt))


def sales_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "txn_feed")


def customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "customer_feed")


def target_sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "target_sheet")


def pricing_sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "pricing_sheet")


def fingerprint(spark: SparkSession, root: str) -> int:
    """A number that changes when any file of the four feeds is added, removed or replaced."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = None
    for feed in FEEDS:
        fmt = "parquet" if _exists(spark, feed_path(root, feed)) else "csv"
        found = (spark.read.schema(FEEDS[feed][0]).parquet if fmt == "parquet" else spark.read.text)(feed_path(root, feed, fmt)).select(file.alias("file")).distinct()
        files = found if files is None else files.unionByName(found)
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64("file")), F.lit(0))).first()[0]


def land_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read an export at ``path`` as text under a declared schema, with no cleaning and without malformed records."""
    if fmt == "csv":
        return read_export(spark, path, schema).where(F.col(MALFORMED).isNull()).drop(MALFORMED)
    return spark.read.schema(schema).format(fmt).load(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a feed as a CSV export that :func:`land_raw` reads back unchanged."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}  # empty text is written quoted
    df.write.mode("overwrite").options(**options).csv(path)
