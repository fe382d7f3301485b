"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its character n-grams; a softmax
over that average gives the score. Embeddings and softmax are trained jointly.
An unseen misspelling still shares most of its n-grams with the word it comes
from, so it lands near it.

After training, an embedding only matters through the softmax, so scoring
looks up one number per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import slices

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
EPOCHS = 150
LEARNING_RATE = 0.3
# Shares of n-grams are small; this brings them near 1.
SCALE = 100.0
# How many standard deviations above chance an n-gram must be to get an embedding.
LEAST_EXCESS = 4.0
# The model is fitted on at most this many labelled texts of at most this many
# characters, chosen by a hash of their ids. Scoring has no such limits.
TRAINING_ROWS = 6000
TRAINING_CHARS = 20_000

_BLANK = 32
_FACTOR = np.uint32(0x01000193)


def ngram_buckets(codes: np.ndarray) -> list[np.ndarray]:
    """Bucket of the n-gram that starts at each character, for each n; ``BUCKETS`` where there is none.

    ``codes`` are code points with white space as blanks. An n-gram may begin
    or end with a blank, which marks the edge of a word, but not span one.
    """
    blank = codes == _BLANK
    out, value, broken = [], codes.copy(), np.zeros(len(codes), bool)
    for n in range(2, max(NGRAMS) + 1):
        size = max(0, len(codes) - n + 1)
        value = value[:size] * _FACTOR + codes[n - 1 :][:size]
        if n > 2:
            broken = broken[:size] | blank[n - 2 :][:size]
        if n in NGRAMS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            bucket = (mixed ^ (mixed >> np.uint32(13))) & np.uint32(BUCKETS - 1)
            out.append(np.where(broken[:size], BUCKETS, bucket).astype(np.int32))
    return out


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case in one array, with a blank around each, and where each starts."""
    lowered = [(x or "").lower() for x in texts]
    joined = " ".join(["", *lowered, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *(len(x) + 1 for x in lowered)])
    codes = np.where((codes >= 9) & (codes <= 13), np.uint32(_BLANK), codes)
    return codes, starts


@dataclass
class Model:
    """What a text's score needs: one number per n-gram, with a last 0 for none, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for every text; a text without n-grams gets the one of the bias."""
        codes, starts = code_points(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets in ngram_buckets(codes):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            counts = np.concatenate([[0], np.cumsum(buckets != BUCKETS)])
            edges = np.minimum(starts, len(buckets))
            total += np.diff(sums[edges])
            count += np.diff(counts[edges])
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))


def counted(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and the share of each in all of its n-grams."""
    found = np.concatenate(ngram_buckets(code_points([text])[0]))
    bucket, n = np.unique(found[found != BUCKETS], return_counts=True)
    return bucket, (n / max(1, n.sum())).astype(np.float32)


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS, seed: int = 1) -> Model:
    """Fit embeddings and softmax together by gradient descent with a step size per parameter.

    Only n-grams that texts of label 1 hold clearly more often than chance
    would have it get an embedding; the others are 0 and still count in the
    average. With one class only, or none, every text gets the same score.
    """
    y = np.asarray(labels, np.float64)
    prior = (y.sum() + 0.5) / (len(y) + 1)
    bias = np.log([1 - prior, prior])
    if not 0 < y.sum() < len(y):
        return Model(np.zeros(BUCKETS + 1, np.float32), float(bias[1] - bias[0]))
    bags = [counted(text) for text in texts]
    column = np.concatenate([b for b, _ in bags])
    row = np.repeat(np.arange(len(y)), [len(b) for b, _ in bags])
    held = np.bincount(column, minlength=BUCKETS)
    expected = held * prior
    excess = np.bincount(column, y[row], BUCKETS) - expected
    vocabulary = np.flatnonzero(excess > LEAST_EXCESS * np.sqrt(expected * (1 - prior) + 1))
    number = np.full(BUCKETS, -1)
    number[vocabulary] = np.arange(len(vocabulary))
    known = number[column] >= 0
    column, row = number[column[known]], row[known]
    value = SCALE * np.concatenate([v for _, v in bags])[known]

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (len(vocabulary), DIMENSIONS))
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2))
    past = [np.full(x.shape, 1e-12) for x in (embedding, softmax, bias)]
    for _ in range(epochs):
        average = np.stack([np.bincount(row, value * e[column], len(y)) for e in embedding.T], 1)
        logits = average @ softmax + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - np.stack([1 - y, y], 1)) / len(y)
        back = error @ softmax.T
        to_embedding = np.stack([np.bincount(column, value * b[row], len(vocabulary)) for b in back.T], 1)
        for parameter, gradient, sum_ in zip(
            (embedding, softmax, bias), (to_embedding, average.T @ error, error.sum(0)), past
        ):
            sum_ += gradient**2
            parameter -= LEARNING_RATE * gradient / np.sqrt(sum_)
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[vocabulary] = SCALE * embedding @ (softmax[:, 1] - softmax[:, 0])
    return Model(weights, float(bias[1] - bias[0]))


def held_out() -> Column:
    """A fifth of all documents, by id, whose labels no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    An id that is marked both ways counts as 1. The bounded set of ids is sent
    to the documents, so no text moves but those of the training set.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(TRAINING_ROWS)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARS)
        .limit(TRAINING_ROWS)
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, from its whole text; null counts as empty."""

    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                scores = pa.array(model.score(part.column("text").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")
