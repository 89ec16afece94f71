"""Exact duplicates by sorting content: equal texts become neighbours and are compared in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.streams import cut, run_starts, whole_groups

_SPACE = r"[\x20\x09-\x0D]+"
_PREFIX = 24
_CARRIED = ["id", "hash", "sha", "points"]


def _numbered(batches):
    """Put the number of its run of equal texts in place of each text; only the last text seen is held."""
    text, run = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("norm")
        changed = np.ones(batch.num_rows, bool)
        changed[0] = texts[0].as_py() != text
        if batch.num_rows > 1:
            changed[1:] = np.asarray(pc.not_equal(texts.slice(1), texts.slice(0, batch.num_rows - 1)))
        runs = run + np.cumsum(changed)
        text, run = texts[-1].as_py(), runs[-1]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _CARRIED), pa.array(runs)], [*_CARRIED, "run"])


def _runs(batches):
    """Give each row of a sorted range the first row and the size of its run of equal texts.

    ``open`` marks runs with the hash of the range's first or last row: a
    neighbouring range may hold more of them.
    """
    first, held = None, None

    def closed(table: pa.Table, last: int | None) -> list[pa.RecordBatch]:
        hashes, runs = (table.column(c).to_numpy() for c in ("hash", "run"))
        starts = run_starts(runs)
        sizes = np.diff(np.append(starts, len(runs)))
        heads = table.column("id").take(pa.array(np.repeat(starts, sizes)))
        edge = (hashes == first) | (hashes == last if last is not None else False)
        columns = [*(table.column(c) for c in ("id", "sha", "points")), heads, pa.array(np.repeat(sizes, sizes)), pa.array(edge)]
        return pa.table(columns, ["id", "sha", "points", "head", "size", "open"]).to_batches()

    for table in whole_groups(_numbered(batches), "hash"):
        if held is None:
            first = table.column("hash")[0].as_py()
        else:
            yield from closed(held, None)
        held = table
    if held is not None:
        yield from closed(held, held.column("hash")[-1].as_py())


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) per row of ``docs``.

    Texts are equal when nothing but spaces, tabs and line breaks (U+0020, U+0009
    to U+000D) tells them apart; null counts as empty. The row with the most code
    points stays, then the smallest id, then a null id. Sampled splitters on a
    text prefix and hash deal out sorted ranges; the id is part of the sort key, so
    many copies of one text spread over neighbouring ranges. Comparing neighbours
    gives the groups; only runs at a range's ends, which its boundaries may have
    cut, are joined by digest. Of rows that repeat the kept id, each counts as kept.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(text, _SPACE, "").alias("norm"), F.length(text).alias("points"))
    rows = rows.select("*", F.substring("norm", 1, _PREFIX).alias("prefix"), F.xxhash64("norm").alias("hash"), F.sha2("norm", 256).alias("sha"))
    order = ["prefix", "hash", F.desc("points"), F.asc_nulls_last("id")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions("prefix", "hash", "norm", F.desc("points"), F.asc_nulls_last("id"))
    found = cut(ranged.select("norm", *_CARRIED).mapInArrow(_runs, "id long, sha string, points int, head long, size long, open boolean"))
    best = F.min(F.struct((-F.col("points")).alias("less"), F.col("id").isNull().alias("none"), "id"))
    ends = found.where("open").groupBy(F.col("sha").alias("end_sha")).agg(best.alias("best"), F.count("*").alias("rows"))
    # A range has two ends, so there are few of these however many rows they stand for.
    joined = found.join(F.broadcast(ends), F.col("open") & (F.col("sha") == F.col("end_sha")), "left")
    keep_id = F.when(F.col("open"), F.col("best.id")).otherwise(F.col("head"))
    return joined.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.when(F.col("open"), F.col("rows")).otherwise(F.col("size")).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("sha").alias("text_sha256"))
