"""Fixed-size training sequences: tokenised pieces placed by vector bin packing."""

from __future__ import annotations

import json
import os
import re
import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_LATIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]+")
_CACHED_WORDS = 250_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class WordIds:
    """Token ids of texts as little-endian 32-bit integers, for a lower-casing byte-level BPE with word ends.

    Such a tokenizer never joins text across white space, so each distinct word
    is encoded once per process and kept while there is room. Words of Latin
    letters and common marks are merged in bulk from the tokenizer's own merge
    list; any other word goes through the tokenizer itself, with the same ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            self._load_merges(json.load(file))

    def _load_merges(self, model: dict) -> None:
        """Restate the merges as ranks over bytes, a zero byte standing for the end of a word."""
        import tiktoken

        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary, suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        letters = [c for c, b in spelled.items() if b]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["model"]["merges"]]
        order = [*(c + suffix for c in letters), *merged, *letters]
        ranks: dict[bytes, int] = {}
        for token in order:
            word, end = (token[: -len(suffix)], b"\0") if token.endswith(suffix) else (token, b"")
            ranks.setdefault(bytes(spelled[c] for c in word) + end, len(ranks))
        self.ids = np.array([vocabulary.get(t, 0) for t in dict.fromkeys(order)] + [0], "<u4")
        self.space = ranks[b" "]
        ranks[b"\0"] = len(ranks)
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, new: list[str]) -> None:
        latin = [w for w in new if _LATIN.fullmatch(w)]
        if latin:
            ranks = np.array(self.merges.encode_ordinary(self.words.sub("\\g<0>\0", " ".join(latin))))
            gaps = np.append(np.flatnonzero(ranks == self.space), len(ranks))
            ids, starts = self.ids[ranks], np.append(0, gaps[:-1] + 1)
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(latin, starts, gaps, strict=True))
        rest = [w for w in new if w not in self.known]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, encoded, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        # A final sigma keeps its plain form, as in character-wise lower case.
        words = [_CHUNK.findall(text.replace("\u03a3", "\u03c3").lower()) for text in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, size: int = Limits.tokens, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, ``end_id`` last, into pieces of ``size`` and a shorter rest.

    Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens, and on
    request the ids. A null or empty text is the end id alone.
    """

    def cut_up(batches):
        words, end = _word_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
            for k in range(0, len(texts), 256):
                rows = []
                for doc, coded in zip(ids[k : k + 256], words.encode(texts[k : k + 256]), strict=True):
                    coded += end
                    for at in range(0, len(coded), 4 * size):
                        piece = coded[at : at + 4 * size]
                        row = (doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(coded) // 4)
                        rows.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(cut_up, schema).withColumnRenamed("id", id_col)


def place(sizes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and order in the bin for each row of ``sizes``, none over ``limits`` in any column.

    Fills one bin at a time with the item that fits and whose demand, weighted by
    how scarce each resource is overall, has the largest dot product with what the
    bin has left. An item over a limit on its own gets a bin to itself.
    """
    share = sizes / limits
    order = np.lexsort([*share.T])[::-1]
    share, weight = share[order], share.mean(0)
    bins, turn = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_, current = np.arange(len(sizes)), 0
    while open_.size:
        left, count, fits = np.ones(sizes.shape[1]), 0, np.arange(open_.size)
        taken = np.zeros(open_.size, bool)
        while fits.size:
            best = fits[np.argmax(share[open_[fits]] @ (weight * left))]
            taken[best] = True
            bins[order[open_[best]]], turn[order[open_[best]]] = current, count
            left, count = left - share[open_[best]], count + 1
            fits = fits[~taken[fits] & (share[open_[fits]] <= left + 1e-9).all(1)]
        open_, current = open_[~taken], current + 1
    return bins, turn


def pack(pieces: DataFrame, limits: Limits = Limits(), group_rows: int = 2_000) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have length, segments and loss_tokens.

    Rows are dealt at random into groups of about ``group_rows``; each group is
    packed by itself, so only its last sequences may stay short. A null size is 0.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    groups = pieces.count() // group_rows + 1

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in group.column_names if not pa.types.is_nested(group.schema.field(c).type)])
        sizes = np.stack([group[c].to_numpy() for c in ("length", "segments", "loss_tokens")], 1).astype(np.float64)
        bins, turn = place(sizes, np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64))
        order = np.lexsort((turn, bins))
        before = np.cumsum(sizes[order, 0]) - sizes[order, 0]
        first = np.flatnonzero(turn[order] == 0)
        offset = np.zeros(len(order), np.int64)
        offset[order] = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
        sequence = bins + (group["group"][0].as_py() << 32)
        return group.select(columns).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    sized = pieces.select(*columns).fillna(0, ["length", "segments", "loss_tokens"])
    dealt = sized.withColumn("group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.select(*columns).dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("group").applyInArrow(fill, schema)
