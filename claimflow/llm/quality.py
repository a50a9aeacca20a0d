"""Quality scores from random-indexing word vectors and a small neural network.

Every word gives two tokens: its letters and its shape (runs of capitals, small
letters, digits and signs; or "same as the word before"). Each token has a fixed
sparse random vector, and its word vector is the sum of the random vectors of its
neighbours over the whole corpus. A document is the mean of its word vectors and
the mean of its shape vectors. A network with one hidden layer, fitted on a bounded
number of labelled documents, turns that into a score; a temperature chosen on
documents it was not fitted on calibrates the probability.

Defined results: null and empty texts are documents with zero vectors and get the
network's score for those; repeated rows get equal scores; without labels of both
kinds every score is the share of good labels (one half without any label); an
empty table gives an empty result; a column named like a new one gives way to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import documents, extend, extended, stored
from claimflow.llm.labels import TRAINING_ROWS, in_fold, training_rows
from claimflow.llm.words import SOLID, by_bytes, find_words, hash_spans, text_bytes

THRESHOLD = 0.3
WORDS, SHAPES, DIMENSIONS, NONZERO = 8192, 1024, 32, 4
SAME_AS_BEFORE = WORDS + SHAPES - 1
BATCH = 1 << 20
_HIDDEN, _EPOCHS, _STEP = 32, 40, 0.01

# One byte for each kind of character in a shape; signs stand for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[0x80:] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each token the places and signs of the few values of its random vector that are not 0."""
    draw = np.random.default_rng(7)
    places = draw.random((WORDS + SHAPES, DIMENSIONS)).argsort(1)[:, :NONZERO]
    return places, draw.choice([-1.0, 1.0], (WORDS + SHAPES, NONZERO))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter tokens and shape tokens of all words, and the word offsets of the texts."""
    raw, offsets = text_bytes(column)
    first, end = find_words(raw, offsets, SOLID)
    at = np.searchsorted(first, offsets)
    hashes = hash_spans(raw, first, end)
    kind = _KIND[raw]
    starts = np.zeros(len(raw), bool)
    starts[first] = True
    keep = starts.copy()
    keep[1:] |= kind[1:] != kind[:-1]
    upto = np.concatenate([[0], np.cumsum(keep)])
    shape = hash_spans(kind[keep], upto[first], upto[end], np.arange(256, dtype=np.uint8))
    shape = (WORDS + shape % np.uint64(SHAPES - 1)).astype(np.int64)
    again = np.zeros(len(first), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[at[:-1][at[:-1] < len(first)]] = False
    shape[again] = SAME_AS_BEFORE
    return (hashes % np.uint64(WORDS)).astype(np.int64), shape, at


def word_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """A unit vector for every token, from its neighbours in all texts.

    Each task adds up the texts that it reads; Spark adds up the tasks. The result
    has a row per token, however large the corpus.
    """

    def add_up(batches):
        places, signs = _random_vectors()
        total = np.zeros((WORDS + SHAPES) * DIMENSIONS)
        for batch in by_bytes(batches, text, BATCH):
            word, shape, offsets = tokens(batch.column(text))
            inner = np.ones(max(len(word) - 1, 0), bool)
            edges = offsets[1:-1] - 1
            inner[edges[(edges >= 0) & (edges < len(inner))]] = False
            left = np.flatnonzero(inner)
            for a, b in ((left, left + 1), (left + 1, left)):
                for own in (word, shape):
                    for other in (word, shape):
                        at = (own[a] * DIMENSIONS)[:, None] + places[other[b]]
                        total += np.bincount(at.ravel(), signs[other[b]].ravel(), len(total))
        rows = total.reshape(-1, DIMENSIONS)
        used = np.flatnonzero(rows.any(1))
        columns = [pa.array(used)] + [pa.array(rows[used, i]) for i in range(DIMENSIONS)]
        yield pa.RecordBatch.from_arrays(columns, ["token", *names])

    names = [f"v{i}" for i in range(DIMENSIONS)]
    parts = df.select(text).mapInArrow(add_up, "token bigint, " + ", ".join(f"{n} double" for n in names))
    rows = parts.groupBy("token").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    out = np.zeros((WORDS + SHAPES, DIMENSIONS), np.float32)
    if len(rows):
        out[rows["token"]] = rows[names]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the means of its word vectors and of its shape vectors; zeros where it has no words."""
    word, shape, offsets = tokens(column)
    n = np.diff(offsets)
    out = np.zeros((len(n), 2 * DIMENSIONS), np.float32)
    full = np.flatnonzero(n)
    if len(full):
        for i, token in enumerate((word, shape)):
            out[full, i * DIMENSIONS : (i + 1) * DIMENSIONS] = np.add.reduceat(vectors[token], offsets[full], axis=0) / n[full, None]
    return out


@dataclass
class Network:
    """Two layers over standardized inputs, and the temperature that calibrates them."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 1) -> Network:
    """Fit by Adam on four fifths of the rows; the rest chooses the temperature."""
    draw = np.random.default_rng(seed)
    size = x.shape[1]
    if len(np.unique(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        flat = [np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])]
        return Network(np.zeros(size), np.ones(size), flat)
    order = draw.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    weights = [draw.normal(0, size**-0.5, (size, _HIDDEN)), np.zeros(_HIDDEN), draw.normal(0, _HIDDEN**-0.5, _HIDDEN), np.zeros(1)]
    net = Network(x[used].mean(0), x[used].std(0) + 1e-3, weights)
    z, t = (x - net.mean) / net.scale, y.astype(float)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(max(_EPOCHS, 1000 * 128 // max(len(used), 1))):
        for part in np.array_split(draw.permutation(used), max(len(used) // 128, 1)):
            w1, b1, w2, b2 = weights
            h = np.maximum(z[part] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2[0], -30, 30))) - t[part]) / len(part)
            back = error[:, None] * w2 * (h > 0)
            slopes = [z[part].T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for w, m, v, g in zip(weights, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= _STEP * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda c: _loss(logits / c, t[held])))
    return net


def train(rows: DataFrame, vectors: np.ndarray) -> Network:
    """Fit the network on ``text`` and ``label`` of a bounded number of documents."""
    shared = rows.sparkSession.sparkContext.broadcast(vectors)

    def features(batches):
        for batch in by_bytes(batches, "text", BATCH):
            x = pool(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column("label")], ["x", "label"])

    seen = rows.mapInArrow(features, "x binary, label int").toPandas()
    x = np.frombuffer(b"".join(map(bytes, seen["x"])), np.float32).reshape(-1, 2 * DIMENSIONS)
    order = np.lexsort((*x.T[:4], seen["label"].to_numpy()))  # whatever the order of tasks
    return fit_network(x[order].astype(float), seen["label"].to_numpy()[order])


def score_quality(df: DataFrame, vectors: np.ndarray, network: Network, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability of a good document; the text goes unless it is to be kept."""
    schema = extended(df, "score double", drop=[] if keep_text else [text])
    shared = df.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches):
        vectors, network = shared.value
        for batch in by_bytes(batches, text, BATCH):
            yield extend(batch, schema, {"score": pa.array(network.score(pool(batch.column(text), vectors)))})

    return df.mapInArrow(score, schema)


def quality_model(spark: SparkSession, folder: str, limit: int = TRAINING_ROWS) -> tuple[np.ndarray, Network]:
    """Word vectors of all stored documents and a network fitted on the stored labels, without the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in ("documents", "labels"))
    vectors = word_vectors(docs)
    return vectors, train(stored(training_rows(docs, labels, "quality", limit), "quality-training"), vectors)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, and whether it is at least 0.3."""
    scored = score_quality(documents(spark, folder, "doc_id", "text"), *quality_model(spark, folder))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
