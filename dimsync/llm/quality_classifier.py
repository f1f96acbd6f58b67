"""Scores documents for quality as labelled documents teach it.

Words are learned by random indexing: every word has a fixed sparse random vector, and the
random vectors of its neighbours, summed over all documents, say how it is used. Words share
``WORD_ROWS`` such sums by their hash, so what is broadcast has a fixed size. A document is the
mean and the spread of its words' vectors. A two-layer network turns that into a probability,
which a temperature, fitted on labelled documents that the network did not see, calibrates.

The network learns from at most ``SAMPLE_ROWS`` labelled documents, those with the smallest
hash of their id. Words are runs of letters and digits, and runs of other characters, as
written. A null or empty text gets the score of a document without words. Labels that are
null are ignored; of repeated ones the lowest counts. Without any labels all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import ALPHANUMERIC, SPACED, slices, split_words

WORD_ROWS = 16_384
DIMENSIONS = 32
NEIGHBOURS = 2

#: Most labelled documents that the network learns from.
SAMPLE_ROWS = 20_000

#: The score from which a document counts as good.
THRESHOLD = 0.7

_KINDS = SPACED.astype(np.uint8) + (SPACED & ~ALPHANUMERIC)
_POOL_BYTES = 300_000


def _rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and row of each word, and where each text's words begin."""
    words = split_words(data, offsets, _KINDS)
    hashes = words.hashes(fold=False)
    return hashes, (hashes % np.uint64(WORD_ROWS)).astype(np.int64), words.first


def word_vectors(docs: DataFrame) -> np.ndarray:
    """How the words of each row are used in all texts, as unit vectors around their mean."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_ROWS * DIMENSIONS, np.float64)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                hashes, rows, first = _rows(data, offsets)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for k in range(1, NEIGHBOURS + 1):
                    near = text[k:] == text[:-k]
                    for own, other in ((rows[:-k][near], hashes[k:][near]), (rows[k:][near], hashes[:-k][near])):
                        for shift, sign in ((20, 1), (30, -1), (40, 1), (50, -1)):
                            place = (other >> np.uint64(shift)) % np.uint64(DIMENSIONS)
                            total += sign * np.bincount(own * DIMENSIONS + place.astype(np.int64), minlength=len(total))
        found = total.reshape(WORD_ROWS, DIMENSIONS)
        used = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.FixedSizeListArray.from_arrays(found[used].reshape(-1), DIMENSIONS).cast(pa.list_(pa.float64()))], ["row", "v"])

    parts = docs.select("text").mapInArrow(count, "row long, v array<double>")
    sums = parts.groupBy("row").agg(*(F.sum(F.col("v")[k]).alias(str(k)) for k in range(DIMENSIONS))).toArrow()
    vectors = np.zeros((WORD_ROWS, DIMENSIONS))
    vectors[sums["row"].to_numpy()] = np.stack([sums[str(k)].to_numpy() for k in range(DIMENSIONS)], axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return (vectors - vectors.mean(axis=0)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean and the standard deviation of each text's word vectors."""
    found = [np.zeros((0, 2 * DIMENSIONS), np.float32)]
    for _, data, offsets in slices(texts, _POOL_BYTES):
        _, rows, first = _rows(data, offsets)
        used = vectors[rows]
        some = np.flatnonzero(np.diff(first))
        out = np.zeros((len(offsets) - 1, 2 * DIMENSIONS), np.float32)
        if len(some):
            n = np.diff(first)[some, None]
            mean = np.add.reduceat(used, first[some]) / n
            square = np.add.reduceat(used * used, first[some]) / n
            out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
        found.append(out)
    return np.concatenate(found)


class Network:
    """Two layers on scaled inputs, with a temperature for its logits."""

    def __init__(self, x: np.ndarray, y: np.ndarray, held: np.ndarray, hidden: int = 32, steps: int = 600, decay: float = 1e-4):
        random = np.random.default_rng(7)
        self.shift, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-4
        x = (x - self.shift) / self.scale
        self.weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        fit_x, fit_y = x[~held], y[~held]
        speed, size = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            h = np.tanh(fit_x @ self.weights[0] + self.weights[1])
            off = (1 / (1 + np.exp(-(h @ self.weights[2] + self.weights[3]))) - fit_y) / max(1, len(fit_y))
            back = np.outer(off, self.weights[2]) * (1 - h * h)
            for k, slope in enumerate((fit_x.T @ back, back.sum(axis=0), h.T @ off, off.sum(keepdims=True))):
                slope = slope + decay * self.weights[k]
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                size[k] = 0.999 * size[k] + 0.001 * slope**2
                self.weights[k] = self.weights[k] - 0.01 * speed[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            logits, truth = self._logits(x[held]), y[held]
            losses = {t: np.mean(np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t)) for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The probability of each row to be good."""
        return 1 / (1 + np.exp(-self._logits((x - self.shift) / self.scale) / self.temperature))


def learn(docs: DataFrame, labels: DataFrame, vectors: np.ndarray) -> Network | None:
    """A network fitted on labelled documents (``doc_id``, ``quality``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    pool = F.arrow_udf(lambda texts: pa.array(list(pooled(texts, shared.value)), pa.list_(pa.float32())), "array<float>")
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", pool("text").alias("x"), (F.crc32(F.concat(F.lit("held"), F.col("doc_id"))) % 5 == 0).alias("held")).toArrow()
    if not len(rows):
        return None
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return Network(x.astype(np.float64), rows["quality"].to_numpy().astype(np.float64), rows["held"].to_numpy())


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of the column ``text``, learned from all of ``docs`` and the given labels."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast((vectors, learn(docs, labels, vectors)))

    def score(texts: pa.Array) -> pa.Array:
        vectors, network = shared.value
        return pa.array(network(pooled(texts, vectors)) if network else np.full(len(texts), 0.5), pa.float64())

    return F.arrow_udf(score, "double")(F.col("text"))


def is_held_out() -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that count as good, as they were."""
    return docs.where(quality_score(docs, labels.where(~is_held_out())) >= THRESHOLD)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(docs, labels.where(~is_held_out())).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
