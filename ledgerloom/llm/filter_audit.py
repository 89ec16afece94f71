"""What each filter of a chain removes, in every order that the filters could be applied.

What is left after some filters depends only on which ones were applied, so the
orders of n filters share 2**n states. Each order is a path through the lattice of
subsets, and each edge removes a fixed number of rows. Counting the paths that
reach a state and those that leave it gives every filter's removals summed over
all orders without walking them, and each order's steps read the same edges.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.streams import cut

MOST_FILTERS = 8
WORD_GAP = r"[\x20\x09-\x0D]+"


def path_counts(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each subset of applied filters, a bit mask: the orders that lead to it, and those that lead on from it to all filters."""
    states = 1 << filters
    reaching, leaving = np.zeros(states, np.int64), np.zeros(states, np.int64)
    reaching[0] = leaving[-1] = 1
    for state in range(states):
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(states)):
        for f in range(filters):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return reaching, leaving


def kept_after(failing: np.ndarray) -> np.ndarray:
    """Rows left in each state, from the number of rows per mask of failed filters."""
    masks = np.arange(len(failing))
    return (failing * (masks[:, None] & masks == 0)).sum(1)


def removals_over_orders(kept: np.ndarray, filters: int) -> np.ndarray:
    """Each filter's removals summed over all orders, whichever step it comes at."""
    reaching, leaving = path_counts(filters)
    total = np.zeros(filters, np.int64)
    for f in range(filters):
        before = np.array([s for s in range(1 << filters) if not s >> f & 1])
        after = before | 1 << f
        total[f] = (reaching[before] * leaving[after] * (kept[before] - kept[after])).sum()
    return total


def filter_interactions(rows: DataFrame, filters: dict[str, str], marks: list[str], part_col: str = "part") -> DataFrame:
    """One row per part, order of the filters and step.

    ``filters`` maps each filter's letter to the boolean column of ``rows`` that is
    true where a row fails it; ``marks`` are boolean columns whose removed rows are
    counted too. Nulls count as false, a null part as the empty string. Returns
    part, filter_order, step, kept, removed, redundant (failing the step's filter but
    removed earlier), unique_fails (failing that filter alone), ``<mark>_lost`` and
    shapley (the filter's removals summed over all orders). No rows give no parts.
    """
    n = len(filters)
    if not 1 <= n <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters, not {n}: the output has a row per order and step")
    failed = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << k) for k, c in enumerate(filters.values())), F.lit(0))
    counts = rows.groupBy(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("rows"), *(F.count_if(F.coalesce(F.col(m), F.lit(False))).alias(f"rows_{m}") for m in marks))
    names = ["rows", *(f"rows_{m}" for m in marks)]
    # At most 2**n combinations of failed filters are left of each part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *names)).alias("counts"))
    orders = np.array(list(permutations(range(n))))
    steps = np.cumsum(1 << orders, axis=1)
    labels = ["".join(list(filters)[f] for f in order) for order in orders]

    def read_orders(batches):
        for batch in batches:
            for part, held in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                failing = np.zeros((len(names), 1 << n), np.int64)
                for row in held:
                    failing[:, row["failed"]] = [row[c] for c in names]
                kept = np.array([kept_after(f) for f in failing])
                removed = kept[:, steps - (1 << orders)] - kept[:, steps]
                fails = np.array([failing[0, np.arange(1 << n) >> f & 1 == 1].sum() for f in range(n)])
                columns = [kept[0, steps], removed[0], fails[orders] - removed[0], failing[0, 1 << orders], *removed[1:],
                           removals_over_orders(kept[0], n)[orders]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * orders.size), pa.array(np.repeat(labels, n).tolist()), pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
                     *(pa.array(c.reshape(-1)) for c in columns)], out)

    out = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in marks), "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in out[3:])
    return parts.mapInArrow(read_orders, schema)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, short, repetitive, capitals, marked, repeated, good, toxic) per row of ``docs``.

    ``short``: under 200 words. ``repetitive``: fewer than half of the words differ.
    ``capitals``: over 2 % of the characters are A to Z. ``marked``: holds one of
    #$%&*|. ``repeated``: a smaller doc_id has the same text. Words are what lies
    between spaces, tabs and line breaks, and differ by case. A null text is empty;
    a null doc_id counts as greater than all others and has no labels. Where
    ``labels`` repeat a doc_id, one good or toxic mark is enough.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("source").alias("part"), F.sha2(text.cast("binary"), 256).alias("sha"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"), F.length(text).alias("points"),
        (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).alias("capitals"), text.rlike(r"[#$%&*|]").alias("marked"))
    rows = cut(read.select(
        "id", "part", "sha", (F.size("words") < 200).alias("short"), (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
        (100 * F.col("capitals") > 2 * F.col("points")).alias("capitals"), "marked"))
    first = rows.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.col("first").isNotNull() & ~F.coalesce(F.col("id") == F.col("first"), F.lit(False))
    return rows.join(first, "sha", "left").join(marks, "id", "left").select(
        "part", "short", "repetitive", "capitals", "marked", repeated.alias("repeated"), "good", "toxic")
