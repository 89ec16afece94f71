"""Approximate aggregates with stated error bounds, all single-pass and mergeable.

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  whose rank error is at most ``1 / accuracy`` of the group size;
* heavy hitters are found by exact per-key counts with map-side combining,
  so a hot key costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, key, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``key`` values per ``group`` (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(F.greatest(F.lit(1), F.approx_count_distinct(key, rsd)).cast("bigint").alias("approx_customers"))


def approx_quantiles_by(
    df: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000, names=("p50", "p90", "p99")
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group``; rank error at most n / accuracy."""
    dtype = dict(df.dtypes)[value]
    agg = df.groupBy(group).agg(F.percentile_approx(value, list(quantiles), accuracy).alias("__q"))
    return agg.select(group, *[F.col("__q")[i].cast(dtype).alias(n) for i, n in enumerate(names)])


def heavy_keys(df: DataFrame, key, share: float = 0.01, key_name: str = "customer_key") -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their row counts."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)
