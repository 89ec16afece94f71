"""Near-duplicate vectors through binary codes: iterative quantisation, multi-index Hamming tables, exact reranking.

A rotation is learned that makes the signs of a vector's components a balanced
binary code. Codes are looked up in several tables, each keyed by some of the
bits; what lies within a Hamming radius is compared by the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.near import resolve
from ledgerloom.llm.streams import cut, join_sized, list_parts

BITS = 64
ROTATIONS = 2
#: Of the 128 bits, two vectors at the threshold differ in 8 on average, unrelated ones in 64.
RADIUS = 16
THRESHOLD = 0.98
ROWS_PER_KEY = 64
#: Share of pairs at the threshold that may agree in no table.
MISSED = 0.002
TRAINING_VECTORS = 20_000


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 7) -> np.ndarray:
    """A (dimensions, bits) projection whose signs quantise centred unit vectors with little loss.

    Alternates between the nearest binary codes and the rotation that best maps
    the principal components onto them.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centred = unit - unit.mean(0)
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :BITS]
    projected = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return axes @ rotation


def table_bits(vectors: int, seed: int = 3) -> list[np.ndarray]:
    """Which bits of the code make the key of each table.

    Keys grow with the number of vectors, so that buckets stay small; longer keys
    agree less often, so there are more tables of them.
    """
    length = min(max(16, int(np.ceil(np.log2(max(vectors, 1) / ROWS_PER_KEY)))), BITS)
    agree = (1 - np.arccos(THRESHOLD) / np.pi) ** length
    order = np.random.default_rng(seed)
    return [order.permutation(ROTATIONS * BITS)[:length] for _ in range(int(np.ceil(np.log(MISSED) / np.log(1 - agree))))]


def _within_radius(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(1) <= RADIUS


def _cosine(group: pa.Table):
    values, offsets = list_parts(group.column("vector"))
    vectors = values.astype(np.float64).reshape(group.num_rows, -1)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    vectors /= np.sqrt((vectors**2).sum(1, keepdims=True))
    return lambda i: vectors @ vectors[i] >= THRESHOLD


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) per row of ``vectors``.

    ``n_links`` counts other rows of the same label with a cosine of 0.98 or
    more, ``component_id`` is the smallest id reachable over such links, and the
    row that has it is kept. A null label, a null or empty vector, a vector of
    zeros, and one with null or non-finite components link with nothing; nor do
    vectors of different lengths. Equal vectors are compared once. Rows with a
    null id take the class of an equal vector that has an id. The rotation is
    learned on at most about ``TRAINING_VECTORS`` vectors; every vector is
    indexed and compared whatever was learned.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = cut(distinct.where("id is not null"))

    lengths = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = lengths["n"] if lengths else 1
    sample = distinct.where(F.size("vector") == width).select("vector")
    if lengths:
        sample = sample.sample(min(1.0, TRAINING_VECTORS / lengths["count"]), seed=11)
    sample = np.array([r[0] for r in sample.collect()], np.float64).reshape(-1, width)
    projections = [learn_rotation(sample, seed=7 + k) if len(sample) else np.zeros((width, 1)) for k in range(ROTATIONS)]
    middle = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).mean(0) if len(sample) else np.zeros(width)
    tables = table_bits(distinct.count())

    def encode(batches):
        for batch in batches:
            values, offsets = list_parts(batch.column("vector"))
            fits = np.diff(offsets) == width
            bits = np.zeros((batch.num_rows, ROTATIONS * BITS), np.uint8)
            inside = values[np.repeat(fits, np.diff(offsets))].reshape(-1, width)
            inside = inside / np.abs(inside).max(1, keepdims=True)
            inside /= np.linalg.norm(inside, axis=1, keepdims=True)
            for k, projection in enumerate(projections):
                bits[fits, k * BITS : k * BITS + projection.shape[1]] = (inside - middle) @ projection >= 0
            keys = np.zeros((batch.num_rows, len(tables), 8), np.uint8)
            for k, chosen in enumerate(tables):
                keys[:, k, : (len(chosen) + 7) // 8] = np.packbits(bits[:, chosen], axis=1)
            code = pa.array([c.tobytes() for c in np.packbits(bits, axis=1)], pa.binary())
            keys = pa.array(list(keys.view(np.int64)[:, :, 0]), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(np.diff(offsets), pa.int32()), code, keys],
                                             ["id", "label", "width", "code", "keys"])

    coded = distinct.select("id", "label", "vector").mapInArrow(encode, "id long, label string, width int, code binary, keys array<long>")
    coded = cut(coded).select("id", "label", "width", "code", F.posexplode("keys"))
    coded = coded.select("id", "code", F.xxhash64("label", "width", "pos", "col").alias("bucket"))

    def members(clusters: DataFrame) -> DataFrame:
        return join_sized(distinct, clusters, "id", "inner").select("id", "cluster", "copies", "vector", F.lit(1).alias("size"))

    found = resolve(coded, _within_radius, "u8", members, _cosine, 20_000)
    classes = distinct.join(found, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
