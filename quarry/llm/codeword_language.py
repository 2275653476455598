"""Language identification by error-correcting output codes.

Each language has a codeword of bits. One linear classifier over hashed
three-byte runs predicts each bit. A text gets the language whose codeword
costs least, where a wrong bit costs its logistic loss, weighted by how often
that bit was right in training. A text whose two best languages cost nearly
the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quarry.llm.text_arrays import LOWER, gram_counts, text_blocks

GRAMS = 2048
PER_LANGUAGE = 1000
UNKNOWN = "und"


def features(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    counts = np.log1p(gram_counts(LOWER[chars], bounds, GRAMS, 3))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """A (languages, bits) array of -1 and 1 with well separated rows.

    Up to seven languages get every split into two sides; more get the best of
    many random codes.
    """
    if languages < 2:
        return np.ones((languages, 1), np.float32)
    if languages <= 7:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.float32)
    random = np.random.default_rng(11)
    bits = int(np.ceil(10 * np.log2(languages)))
    codes = [random.choice(np.array([-1, 1], np.float32), (languages, bits)) for _ in range(200)]
    return min(codes, key=lambda code: (code @ code.T - bits * 2 * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: index of the language, its probability, and the runner-up's."""
        outputs = inputs @ self.weights[:-1] + self.weights[-1]
        cost = np.stack([(np.logaddexp(0, -outputs * code) * self.trust).sum(axis=1) for code in self.codes], axis=1)
        odds = np.exp(cost.min(axis=1, keepdims=True) - cost)
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        return best, odds.max(axis=1), np.sort(odds, axis=1)[:, -2] if odds.shape[1] > 1 else np.zeros(len(odds))


def fit_languages(sample: DataFrame) -> LanguageModel | None:
    """Fit on a bounded sample (label: the language, text); see ``labelled_sample``. None if it is empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chars, bounds in text_blocks(batch.column("text")):
                found = features(chars, bounds)
                part = batch.slice(row, len(found))
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([x.tobytes() for x in found])], names=["label", "features"])

    made = sample.select("label", "text").mapInArrow(rows, "label string, features binary").toArrow()
    if not made.num_rows:
        return None
    inputs = np.frombuffer(b"".join(made["features"].to_pylist()), np.float32).reshape(made.num_rows, -1)
    names, label = np.unique(made["label"].to_pylist(), return_inverse=True)
    codes = codewords(len(names))
    wanted = codes[label]
    inputs = np.hstack([inputs, np.ones((len(inputs), 1), np.float32)])
    weights = np.zeros((inputs.shape[1], codes.shape[1]), np.float32)
    balance = (1 / np.bincount(label)[label] / len(names)).astype(np.float32)[:, None]
    speed = np.zeros_like(weights)
    for _ in range(200):  # gradient steps with momentum on the logistic loss
        slope = inputs.T @ (-wanted * balance / (1 + np.exp(np.clip(wanted * (inputs @ weights), -30, 30)))) + 1e-5 * weights
        speed = 0.9 * speed - 4 * slope
        weights += speed
    right = ((inputs @ weights) * wanted > 0).mean(axis=0)
    trust = np.log(np.clip(right, 0.5, 0.999) / (1 - np.clip(right, 0.5, 0.999))).astype(np.float32)
    return LanguageModel(names.tolist(), codes, weights, trust / max(trust.max(), 1e-9))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability, 0 to 1) and ``ambiguous``.

    A NULL text and a text without a letter get ``und``, score 0, and are
    flagged as ambiguous. Other columns stay, but for earlier ones of these names.
    Without a model only an empty table can be scored.
    """
    if model is None and not docs.isEmpty():
        raise ValueError("no document with a language to learn from")
    docs = docs.drop("lang_pred", "score", "ambiguous")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            best, score, second = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
            for _, chars, bounds in text_blocks(texts):
                for found, part in zip((best, score, second), shared.value.decode(features(chars, bounds)), strict=True):
                    found.append(part)
            best, score, second = map(np.concatenate, (best, score, second))
            lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
            names = [shared.value.languages[i] if known else UNKNOWN for i, known in zip(best, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0).astype(np.float64)), pa.array(~lettered | (score - second < 0.2))],
                names=[*batch.schema.names, "lang_pred", "score", "ambiguous"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))
