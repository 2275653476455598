"""Ranked lexical search by best positions in impact lists.

A document scores, for each term of a query that it holds, an integer impact
that grows with the term's rarity and frequency and falls with the document's
length. Each task goes through its documents in shards of bounded size. A shard
keeps one list of documents per query term, greatest impact first. A query reads
its lists from the top, in growing steps, and looks up the other impacts of every
document that it meets directly. Every such lookup marks a place in another list
as seen, so the first unseen place of a list often lies far below the last one
read. The impacts at the first unseen places add up to the most that a document
not yet met can score. Once that is strictly below the k-th best score, later
documents can neither win nor tie, and the query is done with the shard.

The best documents of all tasks are then ranked together, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.text_arrays import LOWER, find_words, text_blocks

QUERIES_AT_ONCE = 1000
SHARD_CELLS = 1 << 24  # documents times query terms
FIRST_STEP = 32
NO_ID = np.iinfo(np.int64).max
_GAPS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def find_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, first term of each text, term hashes) for runs of texts.

    Terms are runs of ASCII letters, digits and all other characters beyond
    ASCII; only A to Z are lower-cased.
    """
    for row, chars, bounds in text_blocks(texts):
        words = find_words(LOWER[chars], bounds, _GAPS)
        yield row, words.first, words.hash


def _query_terms(queries: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """(query number, term hash), once for each term of a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, terms in find_terms(batch.column("text")):
                query = np.repeat(batch.column("_query").to_numpy()[row : row + len(first) - 1], np.diff(first))
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(terms.view(np.int64))], names=["query", "term"])

    found = queries.select("_query", F.col(text_col).alias("text")).mapInArrow(run, "query long, term long").distinct().toArrow()
    return found["query"].to_numpy(), found["term"].to_numpy().view(np.uint64)


def _postings(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Each document's length in terms, and how often it holds each term of the sorted ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, terms in find_terms(batch.column("text")):
                texts = len(first) - 1
                number = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[number] == terms
                text = np.repeat(np.arange(texts), np.diff(first))
                pairs, times = np.unique(text[known] * len(vocabulary) + number[known], return_counts=True)
                text, number = np.divmod(pairs, len(vocabulary))
                ends = pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (number, times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, texts), pa.array(np.diff(first)), *lists], names=["id", "length", "terms", "times"]
                )

    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID)))
    found = docs.select(ids.alias("id"), F.col(text_col).alias("text"))
    return staged(found.mapInArrow(run, "id long, length long, terms array<int>, times array<int>"), "postings")


def _document_counts(postings: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "documents"])

    found = postings.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros(terms, np.int64)
    counts[found["term"].to_numpy()] = found["documents"].to_numpy()
    return counts


class Shard:
    """Impact lists over some documents, with the place of every document in them."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((doc, -impact, term))
        self.ids = ids
        self.docs = np.r_[-1, doc[order]]  # place 0 stands for documents without the term
        self.impacts = np.r_[0, impact[order]]
        self.starts = np.searchsorted(term[order], np.arange(terms + 1)) + 1
        self.places = np.zeros((len(ids), terms), np.int32)
        self.places[doc[order], term[order]] = np.arange(1, len(order) + 1)

    def best(self, terms: np.ndarray, count: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best documents with a score above 0, ties by id.

        Documents that score less than ``floor`` can be left out.
        """
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        ends, unseen = self.starts[terms + 1], self.starts[terms].copy()
        seen = np.zeros(len(self.docs), bool)
        met = np.zeros(len(self.ids), bool)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        step = FIRST_STEP
        while True:
            open_lists = unseen < ends
            most = int(self.impacts[unseen[open_lists]].sum())
            if not most or most < (scores[-1] if len(scores) == count else floor) or most < floor:
                return ids, scores
            reads = [self.docs[start : min(start + step, end)] for start, end in zip(unseen[open_lists], ends[open_lists], strict=True)]
            new = np.zeros(len(self.ids), bool)
            new[np.concatenate(reads)] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            places = self.places[new[:, None], terms]
            seen[places] = True
            ids, scores = _top(np.r_[ids, self.ids[new]], np.r_[scores, self.impacts[places].sum(axis=1)], count)
            for i in np.flatnonzero(open_lists):
                rest = seen[unseen[i] : ends[i]]
                gap = int(rest.argmin())
                unseen[i] = ends[i] if rest[gap] else unseen[i] + gap
            step *= 2


def _top(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > 4 * count:
        likely = scores >= np.partition(scores, -count)[-count]
        ids, scores = ids[likely], scores[likely]
    order = np.lexsort((ids, -scores))[:count]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def _search(postings: DataFrame, queries: dict[int, np.ndarray], weights: np.ndarray, documents: int, length: int, count: int) -> DataFrame:
    """The best documents of each task for every query: (query, id, score)."""
    terms = len(weights)

    def shard(rows: pa.Table) -> Shard:
        doc = np.repeat(np.arange(len(rows)), rows["terms"].combine_chunks().value_lengths().to_numpy())
        term, times = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        spread = 10 + 90 * rows["length"].to_numpy() * documents // length
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * spread[doc]))
        return Shard(rows["id"].to_numpy(), doc, term, impact, terms)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        size = max(1, SHARD_CELLS // terms)
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= size:
                rows = pa.Table.from_batches(waiting)
                yield shard(rows.slice(0, size))
                waiting = rows.slice(size).to_batches()
        if sum(map(len, waiting)):
            yield shard(pa.Table.from_batches(waiting))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in queries}
        for part in shards(batches):
            for query, of_query in queries.items():
                ids, scores = best[query]
                more_ids, more = part.best(of_query, count, int(scores[-1]) if len(scores) == count else 0)
                best[query] = _top(np.r_[ids, more_ids], np.r_[scores, more], count)
        for query, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query", "id", "score"])

    return postings.mapInArrow(run, "query long, id long, score long")


def search(
    docs: DataFrame, queries: DataFrame, count: int = 10,
    id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``count`` best documents for every row of ``queries``: (query id, rank, document id, score).

    Only scores above 0 count; equal scores are ranked by document id, NULL ids
    last. Document ids are whole numbers. Repeated rows are documents, or
    queries, of their own. Texts without a term, NULL ones too, match nothing.
    Queries are searched ``QUERIES_AT_ONCE`` or so at a time, each time over all
    documents. Terms are compared by 64-bit hashes.
    """
    queries = staged(queries.withColumn("_query", F.monotonically_increasing_id()), "queries")
    blocks = math.ceil(queries.count() / QUERIES_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    for block in range(blocks):
        query, term = _query_terms(queries.filter(F.pmod(F.xxhash64("_query"), F.lit(blocks)) == block), query_text_col)
        if not len(term):
            continue
        vocabulary, number = np.unique(term, return_inverse=True)
        postings = _postings(docs, vocabulary, id_col, text_col)
        documents, length = postings.filter("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not documents:
            break
        held = _document_counts(postings, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        of_query = {int(q): number[query == q] for q in np.unique(query)}
        found = found.unionByName(_search(postings, of_query, weights, documents, length, count))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    names = queries.select("_query", F.col(query_id_col).alias("_name"))
    return ranked.join(names, F.col("query") == F.col("_query")).select(
        F.col("_name").alias(query_id_col), "rank", F.nullif("id", F.lit(int(NO_ID))).alias(id_col), "score"
    )
