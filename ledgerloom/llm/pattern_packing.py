"""Few, full training sequences: repeated patterns of document lengths, fitted to the lengths at hand.

A pattern is a set of up to three length classes that together fill a sequence.
Non-negative least squares finds how often to repeat each pattern so that the
patterns use up the histogram of lengths. The counts are rounded down, documents
take their places, and what is left goes where it fits best.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.streams import cut

CLASSES = 64


@cache
def patterns() -> tuple[np.ndarray, np.ndarray]:
    """(patterns, 3) length classes from 1, the longest first and 0 for none, that fill ``CLASSES``; and a column of counts per pattern."""
    found = [(a, b, CLASSES - a - b) for a in range(1, CLASSES + 1) for b in range(min(a, CLASSES - a) + 1) if CLASSES - a - b <= b]
    members = np.array(found)
    return members, np.stack([(members == c).sum(1) for c in range(1, CLASSES + 1)]).astype(float)


def fit_repeats(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative ``x`` that brings ``matrix @ x`` closest to ``target``, by the active-set method.

    Columns join the solution one by one, steepest first; those that would turn
    negative leave it again.
    """
    x, used = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(3 * matrix.shape[0]):
        slope = matrix.T @ (target - matrix @ x)
        slope[used] = 0
        if slope.max() <= 1e-9 * (1 + target.max()):
            break
        used[slope.argmax()] = True
        while True:
            goal = np.zeros_like(x)
            goal[used] = np.linalg.lstsq(matrix[:, used], target, rcond=None)[0]
            low = used & (goal <= 0)
            if not low.any():
                break
            x += (x[low] / (x[low] - goal[low] + 1e-300)).min() * (goal - x)
            used &= x > 1e-12
            x[~used] = 0
        x = goal
    return x


class _Shelf:
    """Items by a size from 0 to ``most``, with the nearest size at hand."""

    def __init__(self, most: int):
        self.items: list[list[int]] = [[] for _ in range(most + 1)]
        self.sizes = 0

    def put(self, size: int, item: int) -> None:
        self.items[size].append(item)
        self.sizes |= 1 << size

    def take(self, size: int) -> int:
        item = self.items[size].pop()
        if not self.items[size]:
            self.sizes ^= 1 << size
        return item

    def longest(self, limit: int) -> int:
        """The largest size up to ``limit``, or -1."""
        return (self.sizes & (1 << limit + 1) - 1).bit_length() - 1

    def tightest(self, least: int) -> int:
        """The smallest size from ``least``, or -1."""
        above = self.sizes >> least
        return least + (above & -above).bit_length() - 1 if above else -1


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset in it for each of ``lengths``, none of which is over ``capacity``."""
    members, matrix = patterns()
    edges = np.arange(CLASSES + 1) * capacity // CLASSES
    kinds = np.searchsorted(edges[1:], lengths)
    repeats = np.floor(fit_repeats(matrix, np.bincount(kinds, minlength=CLASSES).astype(float)) + 1e-6).astype(int)
    waiting, open_ = _Shelf(capacity), _Shelf(capacity)
    for item in np.argsort(lengths, kind="stable"):
        waiting.put(int(lengths[item]), int(item))
    sequence, offset, current = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def put(item: int, into: int, space: int) -> int:
        sequence[item], offset[item] = into, capacity - space
        return space - int(lengths[item])

    for k in np.flatnonzero(repeats):
        classes = [int(c) for c in members[k] if c]
        for _ in range(repeats[k]):
            taken, space = [], capacity
            for at, c in enumerate(classes):
                # The last place goes to the longest document that fits, whatever its class.
                size = waiting.longest(space if at == len(classes) - 1 else int(edges[c]))
                if size >= 0:
                    taken.append(waiting.take(size))
                    space -= size
            if space > capacity // CLASSES:
                # The classes have run out; best fit does better with these.
                for item in taken:
                    waiting.put(int(lengths[item]), item)
                break
            space = capacity
            for item in taken:
                space = put(item, current, space)
            open_.put(space, current)
            current += 1
    while waiting.sizes:
        item = waiting.take(waiting.longest(capacity))
        space = open_.tightest(int(lengths[item]))
        into = current if space < 0 else open_.take(space)
        current += space < 0
        open_.put(put(item, into, capacity if space < 0 else space), into)
    return sequence, offset


def pack_patterns(pieces: DataFrame, capacity: int = 2048, group_rows: int = 5_000) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose ``length`` is at most ``capacity``.

    Stored rows are dealt evenly into groups of about ``group_rows``, repeated ones
    too, and each group is packed by itself: only its last sequences may stay short.
    A null or negative length counts as 0; a longer one than ``capacity`` stops the job.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    size = F.greatest(F.coalesce("length", F.lit(0)), F.lit(0)).cast("long")
    stored = cut(pieces.select(F.struct(*columns).alias("piece"), size.alias("size"), F.monotonically_increasing_id().alias("row")))
    groups = stored.count() // group_rows + 1
    dealt = stored.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        sequence, offset = place(group["size"].to_numpy(), capacity)
        sequence += group["group"][0].as_py() << 32
        return pa.table([group["piece"], pa.array(sequence), pa.array(offset)], ["piece", "sequence_id", "offset"])

    kind = dict(stored.dtypes)["piece"]
    packed = dealt.groupBy("group").applyInArrow(fill, f"piece {kind}, sequence_id long, offset long")
    return packed.select("piece.*", "sequence_id", "offset")
