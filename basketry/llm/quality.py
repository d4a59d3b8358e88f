"""A document quality classifier: a factorisation machine over words and text statistics.

A document is a sparse vector of hashed words, statistics of its structure
and its stored length.  Beside one weight per feature, the model gives each
feature a short vector; the dot product of two features' vectors is the
weight of their pair.  The identity

    sum over pairs = ((sum of v x)^2 - sum of (v x)^2) / 2

scores all pairs in time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table

WORD_BUCKETS = 1 << 14
# Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 8_000
# Words whose bucket a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000
ACCEPT_SCORE = 0.3
# Groups of bytes whose share of a text is a feature.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b"\t\r", b".", b",",
               b"!?", b"|", b"#$%&*", b"<>{}[]()=;/\\", b"@", b"'\"", b"-_:", b"+~^`", bytes(range(128, 256))]
_GROUP_OF_BYTE = np.zeros((256, len(BYTE_GROUPS)))
for _k, _group in enumerate(BYTE_GROUPS):
    _GROUP_OF_BYTE[list(_group), _k] = 1.0
STATISTICS = len(BYTE_GROUPS) + 8
FEATURES = WORD_BUCKETS + STATISTICS


class _WordBuckets(dict):
    """Bucket of each word, computed when it is first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        bucket = self[word] = zlib.crc32(word) % WORD_BUCKETS
        return bucket


def _features(text: bytes, stored_chars: int | None, buckets: _WordBuckets) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a document's features."""
    words = text.lower().split()
    size = max(1, len(text))
    # Square roots spread out small shares, where texts differ most.
    shares = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUP_OF_BYTE / size)
    lines = text.split(b"\n")
    chars = size if stored_chars is None else max(0, stored_chars)
    more = [1.0, np.log1p(len(words)) / 10, np.log1p(chars) / 12, min(2.0, size / max(1, len(words)) / 10),
            len(set(words)) / max(1, len(words)), sum(map(eq, words, words[1:])) / max(1, len(words)), len(set(lines)) / len(lines), min(2.0, size / len(lines) / 500)]
    counts = np.bincount(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)), minlength=WORD_BUCKETS)
    present = np.flatnonzero(counts)
    weights = np.log1p(counts[present])
    norm = np.sqrt(weights @ weights) or 1.0
    return (np.concatenate([present, np.arange(WORD_BUCKETS, FEATURES)]).astype(np.int32),
            np.concatenate([weights / norm, shares, more]).astype(np.float32))


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, one weight per feature and one vector per feature for the pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        scaled = self.vectors[indices] * values[:, None]
        sums = scaled.sum(axis=0)
        margin = self.bias + self.weights[indices] @ values + 0.5 * (sums @ sums - np.einsum("ij,ij->", scaled, scaled))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 6, steps: int = 1500,
                rate: float = 0.1, decay: float = 1e-5, batch: int = 64, seed: int = 5) -> FactorisationMachine:
    """Fit by logistic loss with per-feature step sizes (AdaGrad) on ``steps`` mini-batches."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(FEATURES)
    vectors = random.normal(0, 0.05, (FEATURES, rank))
    order = np.empty(0, np.int64)
    weight_steps, vector_steps = np.full(FEATURES, 1e-2), np.full((FEATURES, rank), 1e-2)
    for _ in range(steps if len(set(labels.tolist())) > 1 else 0):
        if len(order) < min(batch, len(rows)):
            order = random.permutation(len(rows))
        chosen, order = order[:batch], order[batch:]
        indices = np.concatenate([rows[k][0] for k in chosen])
        values = np.concatenate([rows[k][1] for k in chosen]).astype(float)
        lengths = np.array([len(rows[k][0]) for k in chosen])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        scaled = vectors[indices] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1)
        margin = bias + np.add.reduceat(weights[indices] * values, starts) + pairs
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
        each = np.repeat(error, lengths)
        touched, place = np.unique(indices, return_inverse=True)
        weight_slope = np.bincount(place, each * values) + decay * weights[touched]
        slopes = (each * values)[:, None] * (np.repeat(sums, lengths, axis=0) - scaled)
        vector_slope = np.stack([np.bincount(place, column) for column in slopes.T], axis=1) + decay * vectors[touched]
        weight_steps[touched] += weight_slope ** 2
        vector_steps[touched] += vector_slope ** 2
        weights[touched] -= rate * weight_slope / np.sqrt(weight_steps[touched])
        vectors[touched] -= rate * vector_slope / np.sqrt(vector_steps[touched])
        bias -= rate * error.sum()
    return FactorisationMachine(bias, weights.astype(np.float32), vectors.astype(np.float32))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _inputs(docs: DataFrame) -> DataFrame:
    stored = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), stored.alias("stored_chars"))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit the classifier on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is no label).
    At most ``max_rows`` labels are used, the same on every run.  Without
    documents of both labels the model scores every text alike.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out())
              .select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _WordBuckets()
        for batch in batches:
            rows = [_features(text.as_py() or b"", stored, buckets)
                    for text, stored in zip(batch.column(1), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(3), pa.array([i.tobytes() for i, _ in rows], pa.binary()),
                pa.array([v.tobytes() for _, v in rows], pa.binary())], ["doc_id", "label", "indices", "values"])

    sample = (_inputs(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
              .select("doc_id", "text", "stored_chars", "label")
              .mapInArrow(vectorise, "doc_id long, label int, indices binary, values binary").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")]))
    rows = [(np.frombuffer(i.as_py(), np.int32), np.frombuffer(v.as_py(), np.float32))
            for i, v in zip(sample.column("indices"), sample.column("values"), strict=True)]
    return fit_machine(rows, sample.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) of every document; null and empty texts are scored by their statistics alone."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _WordBuckets()
        for batch in batches:
            scores = [model.score(*_features(text.as_py() or b"", stored, buckets))
                      for text, stored in zip(batch.column(1), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return _inputs(docs).mapInArrow(score, "doc_id long, score double")


def accept_documents(docs: DataFrame, model: FactorisationMachine, least_score: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``, unchanged.

    Rows are filtered where they are read, so no text is shuffled.
    """
    columns = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _WordBuckets()
        # Small slices keep few whole texts in memory on their way back.
        for batch in (whole.slice(first, 512) for whole in batches for first in range(0, whole.num_rows, 512)):
            stored = batch.column(columns.index("n_chars")).to_pylist() if "n_chars" in columns else [None] * batch.num_rows
            texts = batch.column(columns.index("text")).cast(pa.binary())
            good = [model.score(*_features(text.as_py() or b"", chars, buckets)) >= least_score
                    for text, chars in zip(texts, stored, strict=True)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, fit_quality_model(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
