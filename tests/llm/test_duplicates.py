import random

import numpy as np
import pyarrow as pa

from ledgerloom.llm import content_dedup, ngram_join
from ledgerloom.llm.content_dedup import equal_texts
from ledgerloom.llm.near import candidate_links, count_links
from ledgerloom.llm.ngram_join import fewest_matches, similar_documents
from ledgerloom.llm.streams import components
from ledgerloom.llm.vector_dedup import near_vectors


def _similar(a, b):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    x, y = shingles(a or ""), shingles(b or "")
    return bool(x and y) and len(x & y) / len(x | y) >= 0.8


def test_similar_documents_match_brute_force(documents):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    rows = [(None, "a lone text without an id"), (900, None), (901, ""), (902, " \n "), (903, "two words"), (904, "Two  words")]
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 60, 300, 5000]))]
        for copy in range(6):
            text = list(base)
            for _ in range(copy * len(base) // 60):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((group * 10 + copy, " ".join(text)))
    got = {r["doc_id"]: r for r in similar_documents(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert got[i]["n_links"] == sum(_similar(text, other) for j, other in rows if j != i)
    assert got[904]["class_id"] == 903 and not got[904]["kept"] and got[903]["kept"] and got[None]["kept"]


def test_similar_documents_of_an_empty_table(documents):
    assert similar_documents(documents([])).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    assert 0 < fewest_matches(96) < 0.8 * 96
    assert fewest_matches(16) <= fewest_matches(96)


def test_pruning_drops_unrelated_long_texts():
    rng = np.random.default_rng(6)
    words = rng.integers(-(2**63), 2**63, (60, 1000))
    words[1] = words[0]
    words[1, 500] += 1
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array(list(words))], ["id", "words"])
    codes = next(ngram_join._sketch([batch])).column("code").to_pylist()
    codes = np.frombuffer(b"".join(codes), "u1").reshape(60, -1)
    assert [ngram_join.likely_similar(codes[k : k + 1], codes).nonzero()[0].tolist() for k in range(60)] == [[0, 1], [0, 1], *([k] for k in range(2, 60))]


def test_large_buckets_and_clusters_are_compared_block_by_block(spark):
    near = lambda a, b: np.abs(a.astype(int) - b.astype(int)).max(1) <= 1
    rows = [(7, k, bytes([k])) for k in range(60)]
    links = candidate_links(spark.createDataFrame(rows, "bucket long, id long, code binary"), near, "u1", most=10)
    assert {r["component"] for r in components(links).collect()} == {0}

    def exact(group):
        ids = group.column("id").to_numpy()
        return lambda i: np.abs(ids - ids[i]) <= 2

    members = spark.createDataFrame([(1, k, 1, 1) for k in range(60)], "cluster long, id long, copies long, size long")
    counted = count_links(members, exact, most=10).groupBy("id").sum("links").collect()
    assert {r[0]: r[1] for r in counted} == {k: min(k, 2) + min(59 - k, 2) for k in range(60)}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (9, 9)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {k: 0 for k in range(201)} | {500: 500, 501: 500}


def test_equal_texts(documents):
    rows = [(5, "a b"), (3, "a  b"), (4, "ab\n "), (9, None), (8, ""), (7, "\t"), (1, "A b"), (2, "a b"), (6, "x" * 50_000), (None, "x" * 50_000)]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in equal_texts(documents(rows)).collect()}
    assert got == {
        5: (3, 3, False), 3: (3, 3, True), 4: (3, 3, False), 9: (7, 3, False), 8: (7, 3, False), 7: (7, 3, True),
        1: (1, 1, True), 2: (2, 1, True), 6: (6, 2, True), None: (6, 2, False)}
    assert equal_texts(documents([])).count() == 0


def test_neighbours_decide_groups_inside_a_range():
    texts = ["a", "a", "b", "b", "b", "c", "d", "d"]
    columns = {"norm": texts, "id": list(range(8)), "hash": [ord(t) for t in texts], "sha": [f"unlike {k}" for k in range(8)], "points": [1] * 8}
    for size in (1, 3, 8):
        got = pa.Table.from_batches(content_dedup._runs(pa.table(columns).to_batches(max_chunksize=size))).to_pydict()
        assert got["head"] == [0, 0, 2, 2, 2, 5, 6, 6] and got["size"] == [2, 2, 3, 3, 3, 1, 2, 2]
        assert got["open"] == [True, True, False, False, False, False, True, True]


def test_equal_texts_across_ranges(spark, documents):
    rows = [(k, f"text {k % 7 if k % 3 else 0}" + " " * (k % 5 == 4)) for k in range(600)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = equal_texts(documents(rows)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for k, text in rows:
        groups.setdefault(text.strip(), []).append((-len(text), k))
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        group = groups[texts[r["doc_id"]].strip()]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(group)[1], len(group), r["doc_id"] == min(group)[1])


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 32))
    rows = [(k, (base[k % 30] + rng.normal(size=32) * rng.choice([0, 0.05, 0.15, 0.3])).tolist(), k % 3 % 2) for k in range(200)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, rows[0][1], None), (904, [], 0), (905, [1.0, None], 0),
           (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0), (None, rows[0][1], rows[0][2])]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows] + [rows[0][1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows] + [rows[0][2]])
    want = ((unit @ unit.T >= 0.98) & (labels[:, None] == labels)).sum(1) - 1
    found = np.array([got[k]["n_links"] for k in range(200)])
    assert (found <= want[:200]).all() and found.sum() >= 0.99 * want[:200].sum() > 0
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(900, 906))
    assert got[907]["component_id"] == 906 and got[907]["n_links"] == 1


def test_vectors_just_above_the_threshold_are_found_and_unrelated_ones_never_meet(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    cosine = np.linspace(0.9801, 0.9999, len(a))[:, None]
    b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(k, v, 1) for k, v in enumerate(np.vstack([a, b]).tolist())], "vec_id long, embedding array<double>, label int")
    found = [r for r in near_vectors(vectors).collect() if r["n_links"]]
    assert len(found) >= 0.99 * 6000 and all(r["n_links"] == 1 and r["component_id"] == r["vec_id"] % 3000 for r in found)
