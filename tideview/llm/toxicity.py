"""Toxicity scores from subword embeddings and a linear softmax.

A text is the bag of its character n-grams (3 to 5 bytes, lower-cased, word ends
marked by a space).  Each n-gram has a vector; a text's vectors are averaged and
a linear softmax tells toxic from other text.  Vectors and softmax are trained
together with numpy, on a bounded number of labelled texts.  A misspelling that
no training text had still shares most n-grams with the word it stands for.

The model is linear in the averaged vectors, so scoring needs one number per
n-gram: its vector's contribution to the toxic class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.llm.tokens import LOWER, SPACED, mix, text_bytes, text_chunks

BUCKET_BITS = 16
SIZES = (3, 4, 5)
# Labelled texts that are read for training, at most this many of each class.
TRAINING_ROWS = 2_000
DIMENSIONS = 8
EPOCHS = 8
BATCH = 128
DECAY = 1e-4

_FOLD = np.where(SPACED == 0, 32, LOWER).astype(np.uint8)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per size: bucket of the n-gram from each byte, and whether it lies in one word of one text."""
    data = _FOLD[data]
    eight = np.ndarray((len(data),), "<u8", buffer=np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    spaces = np.concatenate([[0], np.cumsum(data == 32, dtype=np.int32)])
    for size in SIZES:
        n = max(0, len(data) - size + 1)
        inside = spaces[size - 1 : size - 1 + n] == spaces[1 : 1 + n]
        for k in range(1, size):
            cut = offsets[1:] - k
            inside[cut[(cut >= 0) & (cut < n)]] = False
        grams = mix((eight[:n] & np.uint64((1 << (8 * size)) - 1)) + np.uint64(size))
        yield (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), inside


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text and their share of its n-grams."""
    for batch in batches:
        buckets, shares = [], []
        for i in range(len(batch)):
            data, offsets = text_bytes(batch["text"].slice(i, 1))
            seen = np.concatenate([g[inside] for g, inside in _ngrams(data, offsets)])
            ids, counts = np.unique(seen, return_counts=True)
            buckets.append(ids.astype(np.uint16).tobytes())
            shares.append((counts / max(1, len(seen))).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["toxic"], pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], ["toxic", "buckets", "shares"]
        )


@dataclass
class ToxicityModel:
    """Contribution of each n-gram to the toxic class, and the constant term."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for grams, inside in _ngrams(data, offsets):
            ends = np.minimum(offsets, len(grams))
            upto = lambda values: np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[ends]
            total += np.diff(upto(np.where(inside, self.weights[grams], 0)))
            count += np.diff(upto(inside))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Fit vectors and softmax together, by Adam on small batches in a fixed order.

    ``prior`` is the toxic share among all labelled texts; the constant term is
    set back to it from the share among the training texts.
    """
    draw = np.random.default_rng(7)
    buckets = 1 << BUCKET_BITS
    state = {
        "vectors": draw.normal(0, 0.1, (buckets, DIMENSIONS)),
        "softmax": draw.normal(0, 0.1, (DIMENSIONS, 2)),
        "bias": np.zeros(2),
    }
    first = {k: np.zeros_like(v) for k, v in state.items()}
    second = {k: np.zeros_like(v) for k, v in state.items()}
    # An average over thousands of n-grams is small; the factor brings it to the softmax's scale.
    scale, step = 100.0, 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            ids = np.concatenate([bags[i][0] for i in rows])
            shares = np.concatenate([bags[i][1] for i in rows]) * scale
            owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
            hidden = np.stack(
                [np.bincount(owner, state["vectors"][ids, d] * shares, len(rows)) for d in range(DIMENSIONS)], axis=1
            )
            logits = hidden @ state["softmax"] + state["bias"]
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            error = (p - np.eye(2)[toxic[rows]]) / len(rows)
            back = error @ state["softmax"].T
            slopes = {
                "vectors": np.stack([np.bincount(ids, back[owner, d] * shares, buckets) for d in range(DIMENSIONS)], axis=1),
                "softmax": hidden.T @ error,
                "bias": error.sum(axis=0),
            }
            step += 1
            rate = 0.03 * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, slope in slopes.items():
                slope = slope + DECAY * state[name]
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                state[name] -= rate * first[name] / (np.sqrt(second[name]) + 1e-6)
    side = state["softmax"][:, 1] - state["softmax"][:, 0]
    seen = float(np.mean(toxic)) if len(toxic) else 0.5
    odds = lambda share: np.log(max(share, 1e-6) / max(1 - share, 1e-6))
    bias = state["bias"][1] - state["bias"][0] + odds(prior) - odds(seen)
    return ToxicityModel((state["vectors"] @ side * scale).astype(np.float32), float(bias))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all bags of one task; its rows are the model's weights and constant term."""
    found = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("toxic", "buckets", "shares", "prior")))]
    # The order of arrival may differ between runs; training must not.
    found.sort()
    toxic = np.array([r[0] for r in found], np.int64)
    if len(set(toxic.tolist())) == 2:
        bags = [(np.frombuffer(r[1], np.uint16).astype(np.int64), np.frombuffer(r[2], np.float32)) for r in found]
        model = train(bags, toxic, found[0][3])
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` toxic and ``rows`` other texts, chosen by hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; others, null included, are passed
    over).  With texts of one class only, or none, every score is the prior.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    picked = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    # At most twice ``rows`` ids, so the list is small enough for every task.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
    bags = texts.mapInArrow(_bags, "toxic int, buckets binary, shares binary").withColumn("prior", F.lit(float(prior)))
    # One task trains on the bounded sample; the driver gets only the model.
    model = bags.repartition(1).mapInArrow(_fit, "weights binary, bias double").first()
    if model is None:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    return ToxicityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``documents``; null and empty texts get the prior."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(*text_bytes(batch["text"].slice(a, b - a))) for a, b in text_chunks(batch["text"])]
            scores = pa.array(np.concatenate([np.zeros(0), *parts]))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    kept = documents.drop("toxicity")
    schema = kept.withColumn("toxicity", F.lit(0.0)).schema
    schema["toxicity"].nullable = True
    return kept.mapInArrow(score, schema)
