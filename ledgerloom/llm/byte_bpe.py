"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes by joining pieces."""

from __future__ import annotations

import base64
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Contractions, letters, numbers, other marks, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """A byte-level BPE vocabulary, given as a file of base64 pieces and ranks that is read where the job is started."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}

    def encoding(self):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, ids) per row of ``docs``; null and empty texts have no ids."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def encoded(batches):
            encoding = shared.value.encoding()
            for batch in batches:
                for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                    ids = [np.array(encoding.encode_ordinary(text), np.int32) for text in part.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        return texts.mapInArrow(encoded, "id long, ids array<int>").withColumnRenamed("id", id_col)

    def decode(self, ids: Column) -> Column:
        """The bytes that ``ids`` stand for, end to end; an unknown id adds nothing."""
        pieces: list[str | None] = [None] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = base64.b64encode(piece).decode()
        table = F.from_json(F.lit(json.dumps(pieces)), "array<binary>")
        return F.array_join(F.transform(ids, lambda k: F.get(table, k).cast("string")), "").cast("binary")
