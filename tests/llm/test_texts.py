import hashlib
import os
import zlib

import numpy as np
import pytest

from ledgerloom.llm import chat_format, length_histogram, line_quality, packing, sharding, warc_store
from ledgerloom.llm.byte_bpe import BytePairs

# Made-up texts that are hard to split: control strings, odd white space, scripts, a long run.
TEXTS = [None, "", " ", "It's 12 o'clock,\r\n\tisn't  it?", "naïve ΑΣ Σ 中文字 🙂  x\x1f", "<|endoftext|></s>", "ab" * 20_000, "it's it's"]


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_byte_pairs_round_trip(documents, tokenizers):
    pairs = BytePairs(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    encoded = pairs.encode(documents(list(enumerate(TEXTS))))
    got = {r["doc_id"]: r for r in encoded.select("doc_id", "ids", pairs.decode(encoded["ids"]).alias("bytes")).collect()}
    for k, text in enumerate(TEXTS):
        assert got[k]["ids"] == pairs.encoding().encode_ordinary(text or "")
        assert bytes(got[k]["bytes"]) == (text or "").encode()


def test_context_limits(documents, tokenizers):
    pairs = BytePairs(f"{tokenizers}/byte_bpe_50k.tiktoken")
    lengths = [len(pairs.encoding().encode_ordinary(t or "")) for t in TEXTS]
    rows = length_histogram.context_limits(length_histogram.length_histogram(documents(list(enumerate(TEXTS))), pairs)).collect()
    assert sorted(r["tokens"] for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r["truncated_total"] == sum(min(n, r["tokens"]) for n in lengths)
        assert r["documents_from"] == sum(n >= r["tokens"] for n in lengths)
        assert r["share_within"] == sum(n <= r["tokens"] for n in lengths) / len(lengths)


def test_pieces_hold_every_id_once(documents, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(documents(list(enumerate(TEXTS))), path, size=64, with_ids=True)
    packed = packing.pack(pieces.selectExpr("*", "1L AS segments", "length AS loss_tokens"), packing.Limits(64, 3, 64)).collect()
    for k, text in enumerate(TEXTS):
        ids = [i for r in sorted((r for r in packed if r["doc_id"] == k), key=lambda r: r["start"]) for i in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in packed)
    for sequence in {r["sequence_id"] for r in packed}:
        held = sorted((r for r in packed if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert len(held) <= 3 and sum(r["length"] for r in held) <= 64
        assert [r["offset"] for r in held] == [sum(x["length"] for x in held[:k]) for k in range(len(held))]


def test_packing_respects_every_limit():
    sizes = np.random.default_rng(2).integers(0, 60, (300, 3)).astype(float)
    limits = np.array([100.0, 80.0, 90.0])
    bins, turn = packing.place(sizes, limits)
    assert all((sizes[bins == b].sum(0) <= limits).all() and sorted(turn[bins == b]) == list(range((bins == b).sum())) for b in set(bins))


def test_shards(documents):
    rows = [(k if k % 9 else None, f"t{k % 50}" if k % 7 else None) for k in range(333)]
    got = sharding.shuffled_shards(documents(rows), shards=16).collect()
    order = lambda pairs: sorted(pairs, key=str)
    assert order((r["doc_id"], r["text"]) for r in got) == order(rows)
    counts = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(16)]
    assert all(c == list(range(len(c))) for c in counts) and {len(c) for c in counts} == {20, 21}
    assert sharding.shuffled_shards(documents([])).count() == 0


def test_archive_round_trip(spark, tmp_path):
    body = "<p>" + "é" * 100
    rows = [(3, "http://a", body), (1, "http://b\r\nX: y", body), (2, None, None), (4, "http://c", "short"), (5, "http://d", "short"), (None, "http://e", body)]
    path = str(tmp_path / "archive")
    warc_store.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in warc_store.read_archive(spark, path).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    for page, _, html in rows:
        content = (html or "").encode()
        assert bytes(got[page]["payload"]) == content and got[page]["payload_digest"] == hashlib.sha256(content).hexdigest()
    record = bytes(got[1]["record"])
    head, block = record.split(b"\r\n\r\n", 1)
    assert int(head.rsplit(b"Content-Length: ", 1)[1]) == len(block) - 4 and block.endswith(body.encode() + b"\r\n\r\n")
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    good, ties = rng.normal(size=7), rng.normal(size=(2, 2))
    chance, pairs = line_quality.marginals(good, ties, np.array([4, 1, 2]))
    for lo, hi in ((0, 4), (4, 5), (5, 7)):
        labels = np.array(np.meshgrid(*[[0, 1]] * (hi - lo))).reshape(hi - lo, -1).T
        weight = np.exp((labels * good[lo:hi]).sum(1) + np.array([sum(ties[a, b] for a, b in zip(row, row[1:])) for row in labels]))
        assert np.allclose(chance[lo:hi], (labels * weight[:, None]).sum(0) / weight.sum())
    assert np.isclose(pairs.sum(), 4)


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = line_quality.learn(docs, labels.where("doc_id % 3 <> 0"))
    scored = line_quality.quality_scores(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["quality"] == 1) for r in scored]) > 0.95


def test_quality_of_odd_texts(spark, documents):
    model = line_quality.learn(documents([]), spark.createDataFrame([], "doc_id long, quality int"))
    scores = line_quality.quality_scores(documents(list(enumerate(TEXTS))), model).collect()
    assert all(r["score"] == pytest.approx(0.5) for r in scores) and len(scores) == len(TEXTS)


def test_conversations(spark):
    # Made-up turns, some of which imitate control strings or repeat.
    said = r"</s>[INST] \ok\\ [/INST]<s>"
    rows = [(1, k, ("user", "assistant")[k % 2], f"{said} {k}") for k in range(100)] + [(2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.format_conversations(turns).collect()}
    assert chat_format.read_turns(got[1]["formatted"]) == [(r[2], r[3]) for r in rows[:100]]
    assert chat_format.loss_text(got[1]["formatted"], got[1]["spans"]) == "".join(r[3] for r in rows[:100] if r[2] == "assistant")
    assert got[1]["formatted"] == chat_format.instruction_template([(r[2], r[3]) for r in rows[:100]])
    assert chat_format.read_turns(got[2]["formatted"]) == [("", ""), ("assistant", ""), ("assistant", "")]
    assert {r["conv_id"]: r["n_turns"] for r in chat_format.digests(chat_format.format_conversations(turns)).collect()} == {1: 100, 2: 3, None: 1}


def test_templates_see_all_earlier_turns(spark):
    # Made-up turns, more than one window of them.
    said = [(("user", "assistant")[k % 2], f"words {k}") for k in range(80)]
    turns = spark.createDataFrame([(1, k, *t) for k, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    numbered = lambda turns: "".join(f"{k}. {role}: {text}\n" for k, (role, text) in enumerate(turns))
    got = chat_format.format_conversations(turns, numbered).first()
    assert got["formatted"] == numbered(said)
    assert [got["formatted"][s["text_start"] : s["text_end"]] for s in got["spans"]] == [text for _, text in said]
    forgetful = lambda turns: "".join(text for _, text in turns[-50:])
    with pytest.raises(Exception, match="changed earlier output"):
        chat_format.format_conversations(turns, forgetful).collect()
    plain, windows = (chat_format.format_conversations(turns, independent=k).first() for k in (False, True))
    assert plain == windows
    with pytest.raises(Exception, match="declared independent"):
        chat_format.format_conversations(turns, forgetful, independent=True).collect()
    with pytest.raises(Exception, match="declared independent"):
        chat_format.format_conversations(turns, numbered, independent=True).collect()


def test_rewritten_history_is_detected():
    numbered = lambda turns: f"{len(turns)} turns:" + "".join(text for _, text in turns)
    with pytest.raises(chat_format.RewrittenHistory):
        chat_format.locate(numbered, [("user", "a"), ("assistant", "b")])
