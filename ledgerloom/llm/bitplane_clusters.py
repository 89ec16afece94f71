"""K-means over integer vectors held as bit planes, with exact dot products from AND and popcount.

Each vector of 64 integers is stored as one 64-bit word per binary digit: bit j
of word p is digit p of component j, in two's complement. The dot product of two
vectors is the popcount of every pair of words ANDed together, weighted by the
values of the two digits, so distances are exact integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.streams import cut

COMPONENTS = 64
#: Larger scaled components would give squared distances beyond a 64-bit integer.
LARGEST = 1 << 27


def digit_values(bits: int) -> np.ndarray:
    """What each binary digit counts for; the last one carries the sign."""
    values = 1 << np.arange(bits, dtype=np.int64)
    values[-1] *= -1
    return values


def to_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """(rows, bits) words of the binary digits of (rows, 64) integers."""
    digits = [np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for p in range(bits)]
    return np.hstack(digits)


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact (rows of a, rows of b) dot products of vectors given as planes."""
    values = digit_values(a.shape[1])
    total = np.zeros((len(a), len(b)), np.int64)
    for p, first in enumerate(values):
        for q, second in enumerate(values):
            total += np.bitwise_count(a[:, p, None] & b[None, :, q]) * (first * second)
    return total


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of each of the 64 components over all rows."""
    values = digit_values(planes.shape[1])
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(len(planes), -1, 8), axis=2, bitorder="little")
    return values @ bits.sum(0, dtype=np.int64)


def _planes_of(batch: pa.RecordBatch, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(-1, bits)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes, nearest centroid (the first of equally near ones) and squared distance of each row."""
    planes = _planes_of(batch, bits)
    norms = batch.column("norm").to_numpy()
    away = norms[:, None] + (centroids**2).sum(1) - 2 * dot_products(planes, to_planes(centroids, bits))
    cluster = away.argmin(1)
    return planes, cluster, away[np.arange(len(away)), cluster]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per usable row of ``vectors``.

    A row is usable if it has exactly 64 components, none null or not finite and
    none of 2**27 or more after scaling; others are left out. Components become
    floor(scale * x). The first centroids are the vectors with the smallest SHA-256
    of "seed:id"; rows with equal ids are ordered by their components, those without
    an id come last. A round assigns every vector to its nearest centroid, the
    smaller number on ties, and moves each centroid to the floor of its vectors'
    mean; one without vectors stays. Sums beyond a 64-bit integer are null. With
    fewer vectors than ``clusters``, each one starts a cluster.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    small = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))
    whole = rows.where((F.size("vector") == COMPONENTS) & small).select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    range_ = whole.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    bits = 1 + max((range_["high"] or 0).bit_length(), (-1 - (range_["low"] or 0)).bit_length())

    def pack(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, COMPONENTS)
            words = [row.tobytes() for row in to_planes(values, bits)]
            columns = [batch.column("id"), pa.array(words, pa.binary()), pa.array((values**2).sum(1), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "planes", "norm"])

    packed = cut(whole.mapInArrow(pack, "id long, planes binary, norm long"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    first = np.frombuffer(b"".join(r["planes"] for r in first), "<u8").reshape(-1, bits)
    centroids = np.array([component_sums(row[None]) for row in first], np.int64).reshape(-1, COMPONENTS)

    def sum_up(batches):
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                planes, cluster, _ = _nearest(batch, centroids, bits)
                counts += np.bincount(cluster, minlength=len(centroids))
                for k in np.unique(cluster):
                    sums[k] += component_sums(planes[cluster == k])
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))],
                                         ["cluster", "size", "sums"])

    for _ in range(rounds):
        parts = packed.mapInArrow(sum_up, "cluster long, size long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*(F.sum(F.col("sums")[j]) for j in range(COMPONENTS))).alias("sums"))
        for row in totals.collect():
            centroids[row["cluster"]] = [s // row["size"] for s in row["sums"]]

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = _nearest(batch, centroids, bits)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = cut(packed.mapInArrow(assign, "id long, cluster int, distance long"))
    inertia = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = sum(inertia.values())
    table = [(k, *(s if s < 1 << 63 else None for s in (own, total)), digests[k]) for k, own in inertia.items()]
    summary = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
