"""Text quality by the votes of the most similar labelled documents.

Texts become latent-semantic vectors: counts of hashed three-byte runs and of a
few layout signals, weighted by rarity, projected on the leading directions of
a labelled sample. The sample's vectors are sent to every task, which multiplies
them with a block of documents at a time and so gets every cosine exactly. The
``NEIGHBOURS`` nearest examples vote, weighted by similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.text_arrays import find_words, gram_counts, text_blocks

GRAMS = 2048
SIGNALS = 4
DIMENSIONS = 48
NEIGHBOURS = 15
PER_LABEL = 2000


def term_counts(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Damped term counts per text: byte runs, words, repeated words, capitals and marks."""
    grams = np.log1p(gram_counts(chars, bounds, GRAMS, 3))
    grams /= np.maximum(np.linalg.norm(grams, axis=1, keepdims=True), 1e-9)
    words = find_words(chars, bounds)
    again = np.r_[False, words.hash[1:] == words.hash[:-1]]
    again[words.first[:-1][words.first[:-1] < len(again)]] = False
    capital = (chars >= 65) & (chars <= 90)
    mark = (chars > 32) & (chars < 48) & (chars != 44) & (chars != 46) | (chars == 124)
    total = np.maximum(np.diff(words.first), 1)

    def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][ends])

    signals = [per_text(again, words.first), per_text(capital, bounds), per_text(mark, bounds), np.minimum(np.diff(words.first), 20) / 20 * total]
    shares = np.stack([np.minimum(s / total, 1) for s in signals], axis=1)
    return np.hstack([grams, shares.astype(np.float32)])


@dataclass
class NeighbourModel:
    """Labelled vectors and the projection that makes them; a few megabytes at any input size."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts * self.rarity) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of good examples among the nearest; texts without a word get that among all examples."""
        likeness = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, near, axis=1), 1e-6) ** 8 * self.weights[near]
        scores = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
        return np.where(counts[:, -1] > 0, scores, self.weights @ self.labels / self.weights.sum())


def _fit(counts: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> NeighbourModel:
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    rarity[-SIGNALS:] = 0.7
    weighted = counts * rarity
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    directions = np.ascontiguousarray(directions[:, : -DIMENSIONS - 1 : -1])
    model = NeighbourModel(rarity, directions, counts[:0], labels.astype(np.float32), weights.astype(np.float32))
    model.vectors = model.project(counts)
    return model


def fit_neighbours(sample: DataFrame) -> NeighbourModel | None:
    """Fit on a bounded labelled sample (label 0 or 1, share, text); see ``labelled_sample``. None if it is empty.

    Tasks count the terms. One of them then gets the counts of the sample, a few
    tens of megabytes whatever the input, and finds the directions, so that the
    driver only ever holds the finished model.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chars, bounds in text_blocks(batch.column("text")):
                counts = term_counts(chars, bounds)
                part = batch.slice(row, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), part.column("share"), pa.array([c.tobytes() for c in counts])], names=["label", "share", "counts"]
                )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            counts = np.concatenate([np.frombuffer(c.as_buffer(), np.float32) for part in parts for c in part.column("counts")]).reshape(-1, GRAMS + SIGNALS)
            labels, weights = (np.concatenate([part.column(name).to_numpy() for part in parts]) for name in ("label", "share"))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_fit(counts, labels, weights))])], names=["model"])

    counted = sample.select("label", "share", "text").mapInArrow(rows, "label int, share double, counts binary")
    made = counted.repartition(1).sortWithinPartitions("counts", "label").mapInArrow(fit, "model binary").collect()
    return pickle.loads(made[0]["model"]) if made else None


def score_quality(docs: DataFrame, model: NeighbourModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score``: the weighted share of good examples among the nearest, 0 to 1.

    A text without a word, an empty or NULL one too, gets the share of good ones
    among all labelled documents. Other columns stay, but for an earlier
    ``score``. Without a model only an empty table can be scored.
    """
    docs = docs.drop("score")
    if model is None and not docs.isEmpty():
        raise ValueError("no labelled document to learn from")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(term_counts(chars, bounds)) for _, chars, bounds in text_blocks(batch.column(text_col))]
            scores = np.concatenate(scores or [np.zeros(0)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))
