"""Equi-joins that stay balanced when one key holds a large share of the left side.

A sort-merge join sends all rows of a key to one task. For a lookup join
(each key has few right rows, such as one valid master record per customer)
a hot key on the left is spread instead: keys whose estimated left row count
reaches ``rows_per_task`` are found from a sample, each hot key's left rows
get a salt in ``[0, salts)`` from a hash of a row identifier, and only the
hot keys' right rows are replicated once per salt. Every left row still meets
each of its right rows exactly once, so the result is the plain join's.

The hot-key list holds at most ``left rows / rows_per_task`` keys, a proven
bound, so it is broadcast. Which keys are salted depends on the sample, the
result does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import sampled

DEFAULT_ROWS_PER_TASK = 1 << 21
DEFAULT_SAMPLE_FRACTION = 0.01
MAX_SALTS = 1 << 14

_SALTS = "__salts"
_SALT = "__salt"


def hot_key_salts(
    left: DataFrame, key: str, rows_per_task: int, fraction: float, row_id: str | None = None, max_salts: int = MAX_SALTS, seed: int = 29
) -> DataFrame:
    """(key, salts) for keys with an estimated ``rows_per_task`` rows or more on ``left``.

    ``row_id`` names the column that tells rows apart; without it all columns do.
    """
    ident = F.xxhash64(*([row_id] if row_id else left.columns))
    needed = max(1.0, rows_per_task * fraction)
    return (
        left.where(F.col(key).isNotNull() & sampled(ident, fraction, seed))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__sampled"))
        .where(F.col("__sampled") >= needed)
        .select(key, F.least(F.lit(max_salts), F.ceil(F.col("__sampled") / F.lit(needed))).cast("int").alias(_SALTS))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    salt_by: str | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    hot: DataFrame | None = None,
    sort: bool = True,
) -> DataFrame:
    """``left.join(right, key, how)`` with hot left keys spread over several tasks.

    ``how`` is one of left, inner, left_semi or left_anti. ``salt_by`` names a
    left column that varies between rows of a key (a row identifier); without
    it all left columns are hashed. ``hot`` may give the (key, salts) table
    up front, for example measured on a cheaper upstream scan of the same key.
    Without ``sort``, each task holds its share of ``right`` in memory and wide left
    rows are not sorted; ``right`` must be much smaller than ``left``.
    """
    if hot is None:
        hot = hot_key_salts(left, key, rows_per_task, sample_fraction, salt_by)
    hot = F.broadcast(hot)
    ident = F.xxhash64(F.col(salt_by)) if salt_by else F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (
        left.join(hot, key, "left")
        .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(F.pmod(ident, F.col(_SALTS))).cast("int"))
        .drop(_SALTS)
    )
    replicated_right = (
        right.join(hot, key, "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(_SALTS) - 1))
            ),
        )
        .drop(_SALTS)
    )
    if not sort:
        replicated_right = replicated_right.hint("shuffle_hash")
    return salted_left.join(replicated_right, [key, _SALT], how).drop(_SALT)
