"""Data profiling of the raw feeds: code mappings, parse failures, null and blank cells.

Each profile is one scan and one aggregation per feed: the per-column
measures are computed side by side, then turned into rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_blank


def code_mapping(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """For each raw column and distinct raw value (null included), its cleaned value and row count."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(name).alias("raw_value"),
                    rule.cast("string").alias("clean_value"),
                )
                for name, rule in rules.items()
            ]
        )
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.*")
        .groupBy("column_name", "raw_value", "clean_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def parse_failures(df: DataFrame, feed: str, rules: Mapping[str, Column]) -> DataFrame:
    """Per column: non-blank raw values, and how many of them the cleaning rule turns into null."""
    aggs = []
    for name, rule in rules.items():
        present = F.col(name).isNotNull() & (F.trim(F.col(name)) != "")
        aggs += [
            F.count_if(present).alias(f"{name}__n"),
            F.count_if(present & rule.isNull()).alias(f"{name}__f"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__n").alias("non_blank_rows"),
                    F.col(f"{name}__f").alias("failed_rows"),
                )
                for name in rules
            ]
        )
    )
    return wide.select(rows.alias("r")).select(F.lit(feed).alias("feed"), "r.*")


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and blank (empty or only spaces) cells of every column of ``df``."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name in df.columns:
        col = F.col(name)
        aggs.append(F.count_if(col.isNull()).alias(f"{name}__null"))
        blank = is_blank(col) if dict(df.dtypes)[name] == "string" else F.lit(False)
        aggs.append(F.count_if(blank).alias(f"{name}__blank"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__null").alias("null_rows"),
                    F.col(f"{name}__blank").alias("blank_rows"),
                )
                for name in df.columns
            ]
        )
    )
    return wide.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"), rows.alias("r")).select(
        "table_name", "r.column_name", "rows", "r.null_rows", "r.blank_rows"
    )
