"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are all words of the examples and the beginnings of longer ones. Their
document frequencies come from every document. A term weighs more the more its
share of toxic examples differs from its share of others; without that, texts on
one subject are nearest, toxic or not. No term weighs nothing.

The examples' weighted terms form an inverted index. Terms of few examples have
postings; the others have a row of weights, cut into blocks of ``BLOCK``
examples with the greatest weight in each. A text adds up the postings of its
rare terms, looks at the blocks with the best score they could hold, and leaves
out those that cannot beat its nearest examples, so the result is exact. Many
texts go through the index together. Votes become scores by a curve fitted to
the examples, each judged by the others.

The index is built from a bounded labelled sample and sent to every task; its
size does not grow with the documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from quarry.llm.text_arrays import find_words, text_blocks

PER_LABEL = 2000
BEGINNINGS = (5, 6, 7, 8)
BLOCK = 64
FIRST_BLOCKS = 4
TEXTS = 256  # texts compared at a time
COMMON = 16  # a term in more than one of so many examples has a row of weights
NEIGHBOURS = 15
_FILTER = np.uint64((1 << 20) - 1)


def folded(texts: pa.Array) -> pa.Array:
    """Texts in lower case, so that a word in capitals is the same term; the capitals of ß are SS."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    return pc.replace_substring(pc.replace_substring(texts, "ß", "ss"), "ς", "σ")


def term_hashes(chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every word and of the beginnings of longer words."""
    words = find_words(chars, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    length = words.end - words.start
    longer = [length > size for size in BEGINNINGS]
    terms = [words.hash, *[words.prefix_hash(size)[more] for size, more in zip(BEGINNINGS, longer, strict=True)]]
    return np.concatenate([text, *[text[more] for more in longer]]), np.concatenate(terms)


@dataclass
class Vocabulary:
    terms: np.ndarray
    maybe: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.terms = np.sort(self.terms)
        self.maybe = np.zeros(int(_FILTER) + 1, bool)
        self.maybe[self.terms & _FILTER] = True

    def count(self, chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term number, occurrences), ordered by text and term."""
        text, term = term_hashes(chars, bounds)
        some = self.maybe[term & _FILTER]
        text, term = text[some], term[some]
        number = np.searchsorted(self.terms, term)
        known = self.terms[np.minimum(number, len(self.terms) - 1)] == term if len(self.terms) else np.zeros(0, bool)
        pairs, times = np.unique(text[known] * (len(self.terms) + 1) + number[known], return_counts=True)
        return *np.divmod(pairs, len(self.terms) + 1), times


@dataclass
class BlockMaxIndex:
    """Weights of each term by example: postings of rare terms, blocks with their greatest weight of common ones."""

    starts: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    row: np.ndarray
    blocks: np.ndarray  # (block, common term, example in the block)
    greatest: np.ndarray  # (common term, block)

    @staticmethod
    def build(example: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int) -> BlockMaxIndex:
        blocks = int(example.max(initial=0)) // BLOCK + 1
        common = np.bincount(term, minlength=terms) > blocks * BLOCK / COMMON
        row = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        rows = np.zeros((int(common.sum()), blocks * BLOCK), np.float32)
        often = common[term]
        rows[row[term[often]], example[often]] = weight[often]
        rows = rows.reshape(len(rows), blocks, BLOCK)
        example, term, weight = example[~often], term[~often], weight[~often]
        order = np.lexsort((example, term))
        starts = np.searchsorted(term[order], np.arange(terms + 1)).astype(np.int32)
        return BlockMaxIndex(
            starts, example[order].astype(np.int32), weight[order].astype(np.float32), row,
            np.ascontiguousarray(rows.transpose(1, 0, 2)), np.ascontiguousarray(rows.max(axis=2)),
        )

    def nearest(self, texts: int, text: np.ndarray, term: np.ndarray, weight: np.ndarray, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` examples of greatest cosine for each of ``texts`` texts, best first; ties go to the lower example.

        Terms and weights belong to the texts that ``text`` numbers. Where fewer
        examples share a term, the rest have cosine 0.
        """
        blocks = len(self.blocks)
        start, size = self.starts[term], self.starts[term + 1] - self.starts[term]
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        place = np.repeat(text * blocks * BLOCK, size) + self.example[at]
        scores = np.bincount(place, self.weight[at] * np.repeat(weight, size), texts * blocks * BLOCK)
        scores = scores.astype(np.float32).reshape(texts, blocks, BLOCK)
        often = self.row[term] >= 0
        shared = np.zeros((texts, self.blocks.shape[1]), np.float32)
        shared[text[often], self.row[term[often]]] = weight[often]
        most = scores.max(axis=2) + shared @ self.greatest
        full = np.zeros_like(scores)
        first = np.zeros((texts, blocks), bool)
        np.put_along_axis(first, np.argpartition(-most, min(FIRST_BLOCKS, blocks) - 1, axis=1)[:, :FIRST_BLOCKS], True, axis=1)

        def complete(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                some = np.flatnonzero(wanted[:, block])
                full[some, block] = scores[some, block] + shared[some] @ self.blocks[block]

        complete(first & (most > 0))
        if FIRST_BLOCKS < blocks:
            found = full[first].reshape(texts, -1)
            least = -np.partition(-found, count - 1, axis=1)[:, count - 1] if count <= found.shape[1] else np.zeros(texts)
            # Rounding may put a bound a little below the true value.
            complete(~first & (most > 0) & (most >= least[:, None] - 1e-5))
        full = full.reshape(texts, -1)
        count = min(count, full.shape[1])
        least = -np.partition(-full, count - 1, axis=1)[:, count - 1 : count]
        near, cosine = np.zeros((texts, count), np.int64), np.zeros((texts, count))
        for i, candidates in enumerate((full >= least) & (full > 0)):
            examples = np.flatnonzero(candidates)
            best = examples[np.argsort(-full[i, examples], kind="stable")[:count]]
            near[i, : len(best)], cosine[i, : len(best)] = best, full[i, best]
        return near, cosine


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    rarity: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    shares: np.ndarray
    usual: float
    slope: float = 1.0
    offset: float = 0.0

    def vectors(self, chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _weigh(*self.vocabulary.count(chars, bounds), self.rarity)

    def votes(self, near: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Share of toxic examples among the nearest, by cosine."""
        votes = cosine * self.shares[near]
        doubt = 0.05  # the usual share counts as one weak vote
        return ((votes * self.labels[near]).sum(axis=1) + doubt * self.usual) / (votes.sum(axis=1) + doubt)

    def calibrate(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        """Fit scores to the rate of toxic examples: each example is judged by the others."""
        parts = [np.zeros(0)]
        for start in range(0, len(self.labels), TEXTS):
            some = slice(*np.searchsorted(text, [start, start + TEXTS]))
            texts = min(TEXTS, len(self.labels) - start)
            near, cosine = self.index.nearest(texts, text[some] - start, term[some], weight[some], NEIGHBOURS + 1)
            cosine[near == start + np.arange(texts)[:, None]] = 0
            parts.append(self.votes(near, cosine))
        votes = _log_odds(np.concatenate(parts))
        inputs, fitted = np.stack([votes, np.ones_like(votes)], axis=1), np.array([self.slope, self.offset])
        for _ in range(30):  # Newton's method, held near the plain votes by a weak penalty
            rate = 1 / (1 + np.exp(-inputs @ fitted))
            slope = inputs.T @ (self.shares * (rate - self.labels)) + (fitted - [1, 0])
            fitted = fitted - np.linalg.solve((inputs.T * (self.shares * rate * (1 - rate))) @ inputs + np.eye(2), slope)
        self.slope, self.offset = max(float(fitted[0]), 0.1), float(fitted[1])

    def judge(self, texts: int, text: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Score of each text, and which examples are nearest to it."""
        near, cosine = self.index.nearest(texts, text, term, weight)
        scores = 1 / (1 + np.exp(-self.slope * _log_odds(self.votes(near, cosine)) - self.offset))
        alike = cosine > 0
        return np.where(alike.any(axis=1), scores, self.usual), [self.ids[n[a]] for n, a in zip(near, alike, strict=True)]


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def _weigh(text: np.ndarray, term: np.ndarray, times: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weight = (1 + np.log(times)) * rarity[term]
    norm = np.sqrt(np.bincount(text, weight**2))
    return text, term, weight / norm[text] if len(text) else weight


def _weighted_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All terms of the examples, in order, and how much each one tells about their labels."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            for row, chars, bounds in text_blocks(folded(batch.column("text"))):
                text, term = term_hashes(chars, bounds)
                pairs = np.unique(np.stack([term, text.astype(np.uint64)]), axis=1)
                terms, which = np.unique(pairs[0], return_inverse=True)
                toxic = np.bincount(which, label[row + pairs[1].astype(np.int64)], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(toxic), pa.array(np.bincount(which, minlength=len(terms)) - toxic)],
                    names=["term", "toxic", "other"],
                )

    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    found = sample.select("label", "text").mapInArrow(tally, "term long, toxic long, other long")
    found = found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rows = found.toArrow()
    in_toxic, in_other = (rows["toxic"].to_numpy() + 0.5) / (toxic + 1), (rows["other"].to_numpy() + 0.5) / (other + 1)
    terms = rows["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return terms[order], (0.05 + np.log(in_toxic / in_other) ** 2)[order]


def fit_toxicity(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel | None:
    """Fit on a bounded labelled sample (id, label 0 or 1, share, text); term frequencies come from all of ``docs``.

    None if the sample is empty.
    """
    terms, telling = _weighted_terms(sample)
    vocabulary = Vocabulary(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.terms) + 1, np.int64)  # the last entry counts documents
        for batch in batches:
            counts[-1] += batch.num_rows
            for _, chars, bounds in text_blocks(folded(batch.column(text_col))):
                counts[:-1] += np.bincount(vocabulary.count(chars, bounds)[1], minlength=len(vocabulary.terms))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "documents"])

    everywhere = docs.select(text_col).mapInArrow(frequencies, "term long, documents long")
    found = everywhere.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros(len(terms) + 1, np.int64)
    counts[found["term"].to_numpy()] = found["documents"].to_numpy()
    rarity = (np.log((1 + counts[-1]) / (1 + np.minimum(counts[:-1], counts[-1]))) + 1) * telling

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chars, bounds in text_blocks(folded(batch.column("text"))):
                text, term, weight = _weigh(*vocabulary.count(chars, bounds), rarity)
                ends = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
                part = batch.slice(row, len(bounds) - 1)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (term.astype(np.int32), weight.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *lists], names=["id", "label", "share", "terms", "weights"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            model = _build(pa.Table.from_batches(parts).sort_by("id").combine_chunks(), vocabulary, rarity, counts)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    plain = sample.select(F.col(id_col).cast("long").alias("id"), F.col("label").cast("int"), "share", "text")
    weighed = plain.mapInArrow(rows, "id long, label int, share double, terms array<int>, weights array<float>")
    # The sample is bounded, so one task can index it; the driver gets the finished model only.
    made = weighed.repartition(1).mapInArrow(index, "model binary").toArrow()
    return pickle.loads(made["model"][0].as_buffer()) if made.num_rows else None


def _build(examples: pa.Table, vocabulary: Vocabulary, rarity: np.ndarray, documents: np.ndarray) -> ToxicityModel:
    """Index the examples' terms and calibrate the votes; ``documents`` counts those that hold each term."""

    def frequent(terms: pa.ListScalar) -> list[int]:
        """The three terms of an example that most documents hold: texts in one language agree on them."""
        known = terms.values.to_numpy()
        return known[np.argsort(-documents[known], kind="stable")[:3]].tolist()

    # Blocks of like examples have lower bounds for all other texts.
    alike = [frequent(terms) for terms in examples["terms"]]
    examples = examples.take(pa.array(sorted(range(len(examples)), key=alike.__getitem__), pa.int64())).combine_chunks()
    labels, shares = examples["label"].to_numpy().astype(float), examples["share"].to_numpy()
    sizes = pc.list_value_length(examples["terms"]).to_numpy().astype(np.int64)
    example = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    flat = [pc.list_flatten(examples[c]).to_numpy() for c in ("terms", "weights")]
    index = BlockMaxIndex.build(example, *flat, len(vocabulary.terms))
    none = sizes == 0
    usual = float(shares[none] @ labels[none] / shares[none].sum()) if none.any() else 0.0
    model = ToxicityModel(vocabulary, rarity, index, examples["id"].to_numpy(), labels, shares, usual)
    model.calibrate(example, *flat)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples, best first.

    A text without a term of any example, an empty or NULL one too, has no evidence; its
    score is the share of toxic documents among examples without one. Other
    columns stay, but for earlier ones of these names. Without a model only an
    empty table can be scored.
    """
    docs = docs.drop("score", "evidence")
    if model is None and not docs.isEmpty():
        raise ValueError("no labelled document to learn from")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = [np.zeros(0)], []
            for _, chars, bounds in text_blocks(folded(batch.column(text_col))):
                for first in range(0, len(bounds) - 1, TEXTS):
                    ends = bounds[first : first + TEXTS + 1]
                    found = shared.value.judge(len(ends) - 1, *shared.value.vectors(chars[ends[0] : ends[-1]], ends - ends[0]))
                    scores.append(found[0])
                    evidence += found[1]
            scores = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], names=[*batch.schema.names, "score", "evidence"]
            )

    added = [StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))
