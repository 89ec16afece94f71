"""Number the copies of a key in arrival order, without letting one hot key sink one task.

``row_number() OVER (PARTITION BY key ORDER BY seq)`` sends every row of a key to
one task, and Spark's adaptive execution does not split skewed windows. A key
that holds a third of the rows (for example the group of rows with a null
key, which all rank together) would then be processed by a single task.

Hot keys are found from a sample of the key column: a key whose estimated
row count reaches ``block_width`` is hot. There are at most
``rows / block_width`` such keys, so the hot-key list has a proven size
bound and is broadcast. Rows of hot keys are cut into *blocks* of
consecutive arrival numbers; ranks are taken within (key, block) and shifted
by the row count of the same key's earlier blocks, computed from the hot rows
alone. Every other key ranks within a single block, exactly as a plain
window would. The sample only decides which path a key takes; both paths
give exact ranks, so the result never depends on it.

Only the key and the arrival number are sorted. Whole rows then get the ranks
above 1 through a hash join, so wide rows are shuffled once and never sorted: a
sort that doesn't fit in memory would write all of them to disk again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_WIDTH = 1 << 22
DEFAULT_SAMPLE_FRACTION = 0.01

_KEY = "__rank_key"
_HOT = "__rank_hot"
_BLOCK = "__rank_block"
_LOCAL = "__rank_local"
_SHIFT = "__rank_shift"
_RANK = "__rank"


def null_safe_key(key: Column) -> Column:
    """A non-null grouping key in which all null keys form one group of their own."""
    return F.when(key.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), key))


def sampled(row_id: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of all rows: always the same ones, however often and in whatever order they are read."""
    return F.pmod(F.xxhash64(row_id, F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)


def hot_keys(keyed: DataFrame, order_col: str, block_width: int, fraction: float, seed: int = 17) -> DataFrame:
    """Keys whose estimated row count reaches ``block_width`` (at most rows / block_width keys)."""
    needed = max(1, int(block_width * fraction))
    return (
        keyed.where(sampled(F.col(order_col), fraction, seed))
        .groupBy(_KEY)
        .agg(F.count(F.lit(1)).alias("__sampled"))
        .where(F.col("__sampled") >= needed)
        .select(_KEY, F.lit(True).alias(_HOT))
    )


def first_arrivals(df: DataFrame, key: Column, order_col: str = "ingest_seq", rank_col: str = "dup_rank") -> DataFrame:
    """Only the first row of every non-null ``key`` by ``order_col``, with 1 in ``rank_col``.

    For readers that need no later copy. Every task keeps one row per key before the
    shuffle, so a hot key needs no blocks and ``df`` is read once.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(order_col))
    return df.where(key.isNotNull()).withColumn(rank_col, rank).where(F.col(rank_col) == 1)


def rank_by_arrival(
    df: DataFrame,
    key: Column,
    order_col: str = "ingest_seq",
    rank_col: str = "dup_rank",
    block_width: int = DEFAULT_BLOCK_WIDTH,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with the same ``key`` and a smaller ``order_col``.

    ``order_col`` must be unique and non-null. Null keys rank among themselves.
    Rows are kept, never dropped.
    """
    keyed = df.select(order_col, null_safe_key(key).alias(_KEY))
    hot = F.broadcast(hot_keys(keyed, order_col, block_width, sample_fraction))
    flagged = keyed.join(hot, _KEY, "left").withColumn(
        _BLOCK,
        F.when(F.col(_HOT), F.floor(F.col(order_col) / F.lit(block_width))).otherwise(F.lit(0)).cast("bigint"),
    )
    ranked = flagged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_KEY, _BLOCK).orderBy(order_col))
    )
    block_sizes = (
        flagged.where(F.col(_HOT)).groupBy(_KEY, _BLOCK).agg(F.count(F.lit(1)).alias("__n"))
    )
    earlier = Window.partitionBy(_KEY).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        block_sizes.withColumn(_SHIFT, F.sum("__n").over(earlier))
        .where(F.col(_SHIFT) > 0)
        .select(_KEY, _BLOCK, _SHIFT)
    )
    ranks = ranked.join(shifts, [_KEY, _BLOCK], "left").select(
        order_col, (F.col(_LOCAL) + F.coalesce(F.col(_SHIFT), F.lit(0))).cast("int").alias(_RANK)
    )
    # Grouped, the join is known to add no rows, so readers that don't use the rank skip it.
    later = ranks.where(F.col(_RANK) > 1).groupBy(order_col).agg(F.max(_RANK).alias(_RANK)).hint("shuffle_hash")
    return df.join(later, order_col, "left").select(*df.columns, F.coalesce(_RANK, F.lit(1)).alias(rank_col))
