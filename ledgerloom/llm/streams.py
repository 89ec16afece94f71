"""Small helpers shared by the corpus operators: grouped Arrow streams, sized joins, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.store import checkpoint_root

BROADCAST_ROWS = 1_000_000


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so later uses survive a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_sized(left: DataFrame, right: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join a stored, narrow ``right``: broadcast while it has few rows, shuffled beyond that."""
    small = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never split a key; at most one batch and one group are held."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = int(run_starts(keys.to_numpy(zero_copy_only=False))[-1])
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def list_parts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and the offsets where each row's list begins (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths().fill_null(0))
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component named by its smallest node.

    Alternates large-star and small-star steps: each hangs a node's neighbours
    on its smallest neighbour, so chains shorten geometrically. Minimums
    combine before the shuffle; a node with very many links only skews a plain
    equi-join, which adaptive execution splits. Self-links and nulls add nothing.
    """
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    tree = cut(tree.distinct())
    before = tree.agg(mark).first()
    while before[0][0]:
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(low, "node")
        large = large.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        small = small.select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        tree = cut(small.where("node <> root").distinct())
        after = tree.agg(mark).first()
        if after == before:
            break
        before = after
    stars = tree.select("node", F.col("root").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
