"""Every corpus job over small tables that hold odd rows, against results worked out in plain Python, and over empty tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import regex

from ledgerloom.llm import queries

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn int, role string, text string",
}
JOBS = {
    "documents": [queries.encoded_documents, queries.duplicate_documents, queries.shuffled_documents, queries.packed_documents,
                  queries.near_duplicate_documents, queries.filter_interactions, queries.pattern_packed_documents, queries.token_lengths],
    "embeddings": [queries.near_duplicate_vectors, queries.clustered_vectors],
    "pages": [queries.web_archive],
}


def _documents():
    """Made-up texts: prose, copies, white space variants, control strings, scripts and one long run."""
    words = [f"w{k}" for k in range(400)]
    prose = [" ".join(np.random.default_rng(k).choice(words, 30 + 90 * k)) for k in range(8)]
    texts = [None, "", " \n", *prose, prose[3], prose[3], prose[5].replace(" ", "\n "), "A $ B", "<|endoftext|> it's  12\r\n", "中文 ΑΣ 🙂\x1f", "ab" * 9_000, "The End"]
    return [(7 * k, t, "en", None if k == 4 else f"s{k % 3}", 0) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders of small tables and of empty ones."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 64))
    vectors = [(k, (base[k % 30] + rng.normal(scale=0.02 * (k // 30), size=64)).astype(np.float32).tolist(), k % 2) for k in range(90)]
    odd = [None, [], [1.0] * 63, [0.0] * 64, [float("nan")] * 64, [None] * 64]
    vectors += [(100 + k, v, 1) for k, v in enumerate(odd)] + [(200, vectors[0][1], 0), (201, vectors[0][1], None)]
    rows = {
        "documents": _documents(), "embeddings": vectors,
        "labels": [(7 * k, k % 2, int(k % 5 == 0)) for k in range(0, 20, 2)],
        "pages": [(1, "u", None), (2, "u", "x" * 120), (3, "v", "x" * 120), (4, "v", "short"), (5, "w", "short")],
        "conversations": [],
    }
    full, empty = tmp_path_factory.mktemp("full"), tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return str(full), str(empty), rows


@pytest.mark.parametrize("job", [j for jobs in JOBS.values() for j in jobs], ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, tables, job):
    assert job(spark, tables[1]).count() == 0


def test_clusters_match_plain_arithmetic(spark, tables):
    usable = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v, _ in tables[2]["embeddings"] if v and len(v) == 64 and all(x is not None and x == x for x in v)]
    ids, vectors = [i for i, _ in usable], np.array([v for _, v in usable])
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest())[:16]
    centroids = vectors[first].copy()

    def nearest():
        away = ((vectors[:, None] - centroids) ** 2).sum(2)
        return away.argmin(1), away.min(1)

    for _ in range(3):
        cluster, _distance = nearest()
        for k in set(cluster):
            centroids[k] = vectors[cluster == k].sum(0) // (cluster == k).sum()
    cluster, distance = nearest()
    got = {r["vec_id"]: r for r in queries.clustered_vectors(spark, tables[0]).collect()}
    assert sorted(got) == sorted(ids)
    for k, i in enumerate(ids):
        digest = hashlib.sha256(",".join(map(str, centroids[cluster[k]].tolist())).encode()).hexdigest()
        assert got[i][1:] == (cluster[k], distance[k], distance[cluster == cluster[k]].sum(), distance.sum(), digest)


def test_filter_interactions_match_every_order_applied_in_turn(spark, tables):
    docs = [(i, t or "", source or "") for i, t, _, source, _ in tables[2]["documents"]]
    labels = {i: (q == 1, t == 1) for i, q, t in tables[2]["labels"]}
    first, parts = {}, defaultdict(list)
    for i, text, _ in docs:
        first[text] = min(i, first.get(text, i))
    for i, text, source in docs:
        words = [w for w in SPACE.split(text) if w]
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 re.search(r"[#$%&*|]", text), first[text] < i]
        parts[source].append(("".join(f for f, failed in zip("ABCDE", fails, strict=True) if failed), *labels.get(i, (False, False))))
    want = {}
    for part, rows in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                total[f] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(f == r[0] for r in rows),
                                                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    got = {tuple(r[:3]): list(r[3:]) for r in queries.filter_interactions(spark, tables[0]).collect()}
    assert got == want


def _ids(text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize(("job", "end"), [(queries.packed_documents, 1), (queries.pattern_packed_documents, 0)], ids=["vectors", "patterns"])
def test_packed_pieces_hold_every_id_once_with_little_padding(spark, tables, job, end):
    rows = job(spark, tables[0]).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text, *_ in tables[2]["documents"]:
        ids, own = _ids(text, end), sorted(pieces[i], key=lambda r: r["start"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 2048))
        assert all(r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()) for r in own)
        assert sum(r["length"] for r in own) == len(ids)
    for held in sequences.values():
        held.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == [sum(x["length"] for x in held[:k]) for k in range(len(held))]
        assert sum(r["length"] for r in held) <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 2048) + 1


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _merged(word, ranks):
    """Join the neighbours of lowest rank again and again."""
    parts = [bytes([b]) for b in word]
    while True:
        found = [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[p] for p in parts]
        k = min(found)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


def test_encoding_follows_the_merge_ranks(spark, tables):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    # The vocabulary's own way of cutting text into words.
    word = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    got = {r["doc_id"]: r for r in queries.encoded_documents(spark, tables[0]).collect()}
    for i, text, *_ in tables[2]["documents"]:
        if len(text or "") < 15_000:
            ids = [t for w in word.findall(text or "") for t in _merged(w.encode(), ranks)]
            assert got[i][1:3] == (len(ids), _sha(",".join(map(str, ids))))
        assert got[i]["decoded_sha256"] == _sha(text or "")


def test_duplicates_are_texts_equal_but_for_white_space(spark, tables):
    groups = defaultdict(list)
    for i, text, *_ in tables[2]["documents"]:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], _sha(key)) for key, g in groups.items() for _, i in g}
    assert {r["doc_id"]: tuple(r[1:]) for r in queries.duplicate_documents(spark, tables[0]).collect()} == want


def test_shards_hold_every_document_once_in_even_counts(spark, tables):
    rows = queries.shuffled_documents(spark, tables[0]).collect()
    want = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for i, t, *_ in tables[2]["documents"]}
    assert {r["doc_id"]: tuple(r[1:4]) for r in rows} == want and len(rows) == len(want)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 16 and len(rows) // 16 <= min(map(len, slots.values())) <= max(map(len, slots.values())) <= -(-len(rows) // 16)


def test_near_vectors_match_all_pairs(spark, tables):
    rows = {i: (label, np.array(v, float)) for i, v, label in tables[2]["embeddings"] if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j, (b, w) in rows.items() if j != i and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98}
             for i, (a, v) in rows.items()}
    got = {r["vec_id"]: tuple(r[1:4]) for r in queries.near_duplicate_vectors(spark, tables[0]).collect()}
    assert len(got) == len(tables[2]["embeddings"]) and any(links.values())
    for i in got:
        seen, new = {i}, {i}
        while new:
            new = set().union(*(links.get(k, set()) for k in new)) - seen
            seen |= new
        assert got[i] == (len(links.get(i, ())), min(seen), i == min(seen))


def test_archive_stores_long_payloads_once(spark, tables):
    got = {r["page_id"]: tuple(r[1:5]) for r in queries.web_archive(spark, tables[0]).collect()}
    bodies = {i: html or "" for i, _, html in tables[2]["pages"]}
    want = {i: (len(b), _sha(b), "revisit" if i == 3 else "response", 2 if i == 3 else None) for i, b in bodies.items()}
    assert got == want


def test_conversation_digests_read_back_what_was_said(spark):
    # Made-up turns: control strings as text, an empty one, and one without words.
    turns = [(1, 0, "user", "hello"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, "assistant", None), (2, 0, "user", "\\")]
    rows = queries.conversation_digests(spark.createDataFrame(turns, SCHEMAS["conversations"])).collect()
    for r in rows:
        own = [(role, text or "") for conv, _, role, text in turns if conv == r["conv_id"]]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r[1:5] == (len(own), _sha("".join(f"{role}\n{text}\n" for role, text in own)), len(loss), _sha(loss))
    assert len(rows) == 2 and queries.conversation_digests(spark.createDataFrame([], SCHEMAS["conversations"])).count() == 0


def test_quality_holds_out_a_quarter_of_the_ids(spark, tables):
    rows = queries.document_quality(spark, tables[0]).collect()
    assert len(rows) == len(tables[2]["documents"])
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)
    assert queries.document_quality(spark, tables[1]).count() == 0
