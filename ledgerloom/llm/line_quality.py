"""Document quality from line labels: a linear-chain conditional random field over the lines of a text.

Each line is good or bad. Its evidence is a few shares counted on the line and on
its two neighbours; a transition weight ties neighbouring labels. A document's
score is the mean of its lines' good marginals, weighted by length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 2_000
CHAIN_LINES = 64

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_DIGITS = string.digits.encode()
_MARKS = "".join(c for c in string.punctuation if c not in ".,;:'\"-()?").encode()


@dataclass
class LineModel:
    """Weights of the line features for the label good, the label transitions, and the feature scales."""

    weights: np.ndarray
    transitions: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of ``text``, neighbours included, and the length of each line."""
    rows, sizes = [], []
    for line in text.encode(errors="replace").split(b"\n"):
        size, words = len(line), line.split()
        n, m = max(size, 1), max(len(words), 1)
        share = [(size - len(line.translate(None, kind))) / n for kind in (_UPPER, _LOWER, _DIGITS, _MARKS)]
        repeated = 1 - len(set(words)) / m
        same = sum(map(bytes.__eq__, words, words[1:])) / m
        marked = sum(w[-1] in _MARKS for w in words) / m
        rows.append([*share, repeated, same, marked, min(size / m, 40) / 40, np.log1p(size) / 10, size == 0])
        sizes.append(max(size, 1))
    own = np.array(rows, np.float64)
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    return np.hstack([own, before, after]), np.array(sizes, np.float64)


def marginals(good: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains laid end to end.

    ``good`` is the log-odds of each line on its own. Returns the probability
    that each line is good, and the expected number of each label transition.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    unary = np.stack([np.zeros_like(good), good], 1)
    forward, backward, pairs = unary.copy(), np.zeros_like(unary), np.zeros((2, 2))
    steps = [starts[: np.searchsorted(-lengths, -t)] + t for t in range(1, int(lengths.max(initial=0)))]
    for at in steps:
        forward[at] += np.logaddexp(*(forward[at - 1, k, None] + transitions[k] for k in (0, 1)))
    for at in reversed(steps):
        backward[at - 1] = np.logaddexp(*((unary[at, k] + backward[at, k])[:, None] + transitions[:, k] for k in (0, 1)))
    total = forward + backward
    chance = 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -700, 700)))
    whole = np.logaddexp(total[:, 0], total[:, 1])
    for at in steps:
        joint = forward[at - 1][:, :, None] + transitions + (unary[at] + backward[at])[:, None, :]
        pairs += np.exp(joint - whole[at][:, None, None]).sum(0)
    return chance, pairs


def fit(texts: list[str], good: list[bool], rounds: int = 150, penalty: float = 1e-3) -> LineModel:
    """Fit the field on texts whose lines all carry their document's label; long texts are several chains."""
    parts = [line_features(t)[0] for t in texts]
    if not parts or len(set(good)) < 2:
        width = line_features("")[0].shape[1]
        return LineModel(np.zeros(width + 1), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    features = np.vstack(parts)
    labels = np.repeat(np.array(good, np.int64), [len(p) for p in parts])
    lengths = np.array([min(CHAIN_LINES, len(p) - k) for p in parts for k in range(0, len(p), CHAIN_LINES)])
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
    inside = np.ones(len(labels), bool)
    inside[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:-1][inside[1:]], labels[1:][inside[1:]]), 1)
    theta = np.zeros(x.shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        chance, pairs = marginals(x @ theta[:-4], theta[-4:].reshape(2, 2), lengths)
        slope = np.concatenate([x.T @ (labels - chance), (seen - pairs).ravel()]) / len(x) - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2), mean, scale)


def score(model: LineModel, texts: list[str]) -> np.ndarray:
    """Length-weighted share of good lines of each text, from 0 to 1."""
    if not texts:
        return np.zeros(0)
    parts = [line_features(t) for t in texts]
    x = (np.vstack([p[0] for p in parts]) - model.mean) / model.scale
    lengths = np.array([len(p[1]) for p in parts])
    chance, _ = marginals(x @ model.weights[:-1] + model.weights[-1], model.transitions, lengths)
    sizes, starts = np.concatenate([p[1] for p in parts]), np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return np.clip(np.add.reduceat(chance * sizes, starts) / np.add.reduceat(sizes, starts), 0, 1)


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> LineModel:
    """Fit on a random sample of about ``most`` labelled documents of either quality; other labels are ignored."""
    labels = labels.where("quality in (0, 1)").select(F.col(id_col).alias("id"), "quality")
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    chosen = labels.sampleBy("quality", {k: min(1.0, most / n) for k, n in counts.items()}, seed=5)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("text", "quality").collect()
    return fit([r["text"] for r in rows], [r["quality"] == 1 for r in rows])


def quality_scores(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row of ``docs``; a null text scores as an empty one, which is a single empty line."""

    def scored(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            values = np.concatenate([score(model, texts[k : k + 256]) for k in range(0, len(texts), 256)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(scored, "id long, score double").withColumnRenamed("id", id_col)


def quality(model: LineModel, text: Column) -> Column:
    """The score of each row's text, as ``quality_scores`` gives it."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        values = [score(model, texts.slice(k, 256).to_pylist()) for k in range(0, len(texts), 256)]
        return pa.array(np.concatenate([*values, np.zeros(0)]), pa.float64())

    return scored(F.coalesce(text, F.lit("")))
