"""Documents that share most of their five-word sequences, found by MinHash with Bayesian pruning.

Every distinct text gets one MinHash signature over its word shingles. Bands of
the signature deal texts into buckets; inside a bucket, pairs are compared hash
by hash and dropped as soon as the posterior probability of a Jaccard
similarity at or above the threshold falls below a tolerance. What survives
is verified on the full shingle sets, cluster by cluster.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.near import resolve
from ledgerloom.llm.streams import cut, join_sized, list_parts, run_starts

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-5
BANDS, ROWS = 24, 4
STEP = 16
_CHUNK = 1 << 19
_SEEDS = np.random.default_rng(20).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)


def word_hashes(text: Column) -> Column:
    """A 64-bit hash per word; words are lower case and separated by white space."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words per document, and their offsets; a shorter document is one run."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    limit = np.repeat(offsets[1:], counts)
    padded = np.concatenate([words.view(np.uint64), np.zeros(WORDS, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < limit, padded[at + k], np.uint64(0))
        out ^= out >> np.uint64(29)
    return out, ends


def _signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over each document's shingles; documents must not be empty."""
    out = np.full((len(offsets) - 1, BANDS * ROWS), np.iinfo(np.uint64).max)
    for start in range(0, len(values), _CHUNK):
        part = values[start : start + _CHUNK]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, start + len(part), "left")
        begins = np.maximum(offsets[first:last] - start, 0)
        for k in range(BANDS * ROWS):
            hashed = part * _SEEDS[0, k]
            hashed ^= hashed >> np.uint64(32)
            hashed *= _SEEDS[1, k]
            np.minimum(out[first:last, k], np.minimum.reduceat(hashed, begins), out=out[first:last, k])
    return out


def _sketch(batches):
    for batch in (part.slice(k, 512) for part in batches for k in range(0, part.num_rows, 512)):
        words, offsets = list_parts(batch.column("words"))
        values, ends = shingles(words, offsets)
        full = np.diff(ends) > 0
        minimum = _signatures(values, np.append(ends[:-1][full], ends[-1]))
        bands = np.full((len(minimum), BANDS), 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for r in range(ROWS):
            bands = (bands ^ minimum[:, r::ROWS]) * np.uint64(0xC2B2AE3D27D4EB4F)
            bands ^= bands >> np.uint64(31)
        rank = np.cumsum(full) - 1
        # The low byte: a minimum over many shingles is close to zero, so its high bytes agree between any long texts.
        codes = minimum.astype(np.uint8)
        rows = zip(full, rank, offsets[:-1], offsets[1:], strict=True)
        copy, code, band = [], [], []
        for has, k, lo, hi in rows:
            copy.append(hashlib.blake2b(words[lo:hi].tobytes(), digest_size=16).digest() if has else None)
            code.append(codes[k].tobytes() if has else None)
            band.append(bands[k].view(np.int64) if has else None)
        arrays = [batch.column("id"), pa.array(copy, pa.binary()), pa.array(code, pa.binary()), pa.array(band, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["id", "copy", "code", "bands"])


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Matches among ``compared`` hashes below which a similarity of ``threshold`` is less likely than ``tolerance``.

    With a uniform prior, the posterior that the similarity reaches t after m of
    n matches is the chance of at most m successes in n + 1 trials of chance t.
    """
    n, chance = compared + 1, 0.0
    for m in range(n + 1):
        chance += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return n


def likely_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of signatures may still reach the threshold, comparing a few hashes at a time."""
    alive = np.arange(max(len(a), len(b)))
    matches = np.zeros(len(alive), np.int64)
    for lo in range(0, BANDS * ROWS, STEP):
        x, y = (s[:, lo : lo + STEP] if len(s) == 1 else s[alive, lo : lo + STEP] for s in (a, b))
        matches = matches + (x == y).sum(1)
        keep = matches >= fewest_matches_table[lo // STEP]
        alive, matches = alive[keep], matches[keep]
    out = np.zeros(max(len(a), len(b)), bool)
    out[alive] = True
    return out


fewest_matches_table = [fewest_matches(n) for n in range(STEP, BANDS * ROWS + 1, STEP)]


def _jaccard(group: pa.Table):
    values, ends = shingles(*list_parts(group.column("words")))
    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    first = np.append(True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))
    codes, rows = np.unique(values[first], return_inverse=True)[1], rows[first]
    starts, sizes = run_starts(rows), np.bincount(rows)
    bounds, seen = np.append(starts, len(rows)), np.zeros(codes.max() + 1, np.int64)

    def linked(i: int) -> np.ndarray:
        own = codes[bounds[i] : bounds[i + 1]]
        seen[own] = 1
        shared = np.add.reduceat(seen[codes], starts)
        seen[own] = 0
        return shared / (sizes + sizes[i] - shared) >= THRESHOLD

    return linked


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 4_000_000) -> DataFrame:
    """(id, n_links, class_id, kept) per row of ``docs``.

    ``n_links`` counts the other rows whose five-word shingle sets have a Jaccard
    similarity of 0.8 or more with this row's. ``class_id`` is the smallest id
    reachable over such links, and the row that has it is kept. Texts that are
    null, empty or white space link with nothing. Texts of one to four words are
    one shingle. Rows with a null id count as links of others and take their
    class, if a row of equal text has an id; else they stand alone with a null
    class and are kept. Rows that repeat an id are one document. ``most`` is the number of words compared in one task.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hashed = texts.select("id", word_hashes(F.coalesce("text", F.lit(""))).alias("words"))
    sketches = cut(hashed.mapInArrow(_sketch, "id long, copy binary, code binary, bands array<long>"))
    distinct = sketches.where("copy is not null").groupBy("copy").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first(F.struct("code", "bands")).alias("s"))
    distinct = cut(distinct.where("id is not null"))

    def members(clusters: DataFrame) -> DataFrame:
        chosen = cut(clusters.join(distinct.groupBy("id").agg(F.sum("copies").alias("copies")), "id"))
        picked = join_sized(texts, chosen, "id", "inner").select("id", "cluster", "copies", word_hashes(F.col("text")).alias("words"))
        return picked.withColumn("size", F.size("words")).where("size > 0").dropDuplicates(["id"])

    codes = distinct.select("id", "s.code", F.explode("s.bands").alias("bucket"))
    found = resolve(codes, likely_similar, "u1", members, _jaccard, most)
    classes = distinct.select("copy", "id", "copies").join(found, "id", "left").select(
        "copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id"))
    out = sketches.select("id", "copy").join(classes, "copy", "left")
    class_id = F.coalesce("class_id", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        class_id.alias("class_id"), F.coalesce(F.col("id") == class_id, class_id.isNull()).alias("kept"))
