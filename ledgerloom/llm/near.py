"""Near pairs without listing them: candidate buckets, then exact comparison inside clusters.

``candidate_links`` takes short codes dealt into buckets and returns a spanning
forest of the pairs whose codes are close, never the pairs themselves.
``count_links`` then compares the members of each cluster exactly and returns
per member how many it is linked to and a local root. Groups too large for
one task are cut into blocks, and every pair of blocks is compared, so no pair
is left out and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.streams import components, cut, join_sized, run_starts, whole_groups

#: near(codes, codes) -> bool per pair; either side may be a single row.
Near = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: exact(table of one group) -> function of a member's row giving for every row whether the two are linked.
Exact = Callable[[pa.Table], Callable[[int], np.ndarray]]


def _blocks(rows: DataFrame, key: str, weight: str, most: int) -> DataFrame:
    """``rows`` with ``block``, ``lo``, ``hi``: groups heavier than ``most`` appear once per pair of blocks they are in."""
    heavy = cut(rows.groupBy(key).agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks")).where("blocks > 1"))
    dealt = join_sized(rows, heavy, key).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    lo, hi = F.least("block", "other"), F.greatest("block", "other")
    return dealt.withColumn("cross", lo != hi).withColumn(
        key, F.when(F.col("blocks") == 1, F.col(key)).otherwise(F.xxhash64(key, lo, hi))
    ).drop("blocks", "other")


def candidate_links(codes: DataFrame, near: Near, kind: str, most: int = 50_000) -> DataFrame:
    """(a, b) links that join all members of a bucket whose codes are near, directly or through others.

    ``codes`` has bucket long, id long, code binary of one length; ``kind`` is
    the numpy type of a code's items. A bucket of more than ``most`` rows is
    compared block by block.
    """

    def forest(batches):
        for table in whole_groups(batches, "bucket"):
            table = table.combine_chunks()
            ids = table.column("id").to_numpy()
            flat = np.frombuffer(b"".join(table.column("code").to_pylist()), kind).reshape(len(ids), -1)
            starts = np.append(run_starts(table.column("bucket").to_numpy()), len(ids))
            sizes = np.diff(starts)
            pairs = starts[:-1][sizes == 2]
            hit = pairs[near(flat[pairs], flat[pairs + 1])]
            a, b = [ids[hit]], [ids[hit + 1]]
            for g in np.flatnonzero(sizes > 2):
                rest = np.arange(starts[g], starts[g + 1])
                while rest.size > 1:
                    root, rest = rest[0], rest[1:]
                    queue = [root]
                    while queue and rest.size:
                        hit = near(flat[queue.pop()][None], flat[rest])
                        found, rest = rest[hit], rest[~hit]
                        queue.extend(found)
                        a.append(np.full(len(found), ids[root]))
                        b.append(ids[found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])

    dealt = _blocks(codes.withColumn("one", F.lit(1)), "bucket", "one", most).select("bucket", "id", "code")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(forest, "a long, b long").distinct()


def count_links(members: DataFrame, exact: Exact, most: int) -> DataFrame:
    """(id, links, root) per member and pair of blocks: rows linked to it, and the smallest id it hangs together with.

    ``members`` has cluster long, id long, copies long (rows that a member
    stands for), size long and whatever ``exact`` reads; a cluster whose sizes
    add up to more than ``most`` is compared block by block.
    """

    def compare(batches):
        for table in whole_groups(batches, "cluster"):
            starts = np.append(run_starts(table.column("cluster").to_numpy()), table.num_rows)
            out = []
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                group = table.slice(lo, hi - lo).combine_chunks()
                ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
                cross = group.column("cross")[0].as_py()
                links, roots, linked = np.zeros(len(ids), np.int64), ids.copy(), exact(group)
                for i in range(len(ids) - 1):
                    near = linked(i)
                    near[: i + 1] = False
                    if cross:
                        near &= block != block[i]
                    if near.any():
                        links[i] += copies[near].sum()
                        links[near] += copies[i]
                        near[i] = True
                        met = np.unique(roots[near])
                        if len(met) > 1:
                            roots[np.isin(roots, met)] = met[0]
                out.append((ids, links, roots))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out, strict=True)], ["id", "links", "root"])

    dealt = _blocks(members, "cluster", "size", most)
    return dealt.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(compare, "id long, links long, root long")


def resolve(codes: DataFrame, near: Near, kind: str, members, exact: Exact, most: int) -> DataFrame:
    """(id, links, component) of every id that shares a cluster with another one.

    ``members`` is a function that adds copies, size and payload to (id, cluster).
    """
    found = components(candidate_links(codes, near, kind))
    clusters = cut(found.select(F.col("node").alias("id"), F.col("component").alias("cluster")))
    counted = cut(count_links(members(clusters), exact, most))
    joined = components(counted.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    return links.join(joined.withColumnRenamed("node", "id"), "id", "left")
