"""Near duplicates by order min-hashing, verified by banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it occurred before, so that no two are equal. Each of ``SKETCHES`` hash
orders picks the ``PICKS`` least shingles and keeps them in text order; two
texts agree on a sketch only if they share those shingles in the same order.
Texts that agree on a sketch are aligned. Their similarity is the number of
shingles matched in order over the number of distinct shingles of both, so it
is never above their Jaccard similarity. At similarity 0.8 a sketch of a long
text agrees with probability of about 0.8^10 = 0.11, and all 64 miss with less
than one in a thousand; at 0.85 it is one in a million. Texts that only share a
passage, at 0.5 say, agree on one sketch in a thousand.

The fewer shingles two texts have, the less often they agree on ten picks: at
100 shingles and similarity 0.8 all sketches miss 1.5 in a thousand, and texts
with fewer than ten in common never agree. So a text of under ``FEW`` shingles
also meets others by single shingles, its rarest, which misses none that is
alike; see ``_rarest_shingles``.

Equal texts are reduced to one before anything is compared. Texts that agree
on a sketch or a rare shingle are first aligned with one of them only, their
hub. Pairs that could still be alike are then found by what they share and the
hub lacks, see ``_pairs_beside_hubs``. So no link between two texts that met is
lost, yet a large group of copies never forms all its pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from quarry.llm.components import components
from quarry.llm.staging import staged, with_row
from quarry.llm.text_arrays import find_words, mix, text_blocks

SHINGLE = 5
SKETCHES = 64
PICKS = 10
FEW = 100
_random = np.random.default_rng(7)
_WORD_PLACES = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_PICK_PLACES = _random.integers(1, 2**63, PICKS, dtype=np.uint64) | np.uint64(1)
_FLIPS = _random.integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64)
_FACTORS = _random.integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Occurrence-labelled shingle hashes of a sequence of word hashes, in text order.

    Fewer than five words make one shingle; no word makes none.
    """
    n = len(words) - SHINGLE + 1
    if n < 1:
        return mix(np.array([np.sum(words * _WORD_PLACES[: len(words)])], np.uint64)) if len(words) else words
    plain = words[:n] * _WORD_PLACES[0]
    for i in range(1, SHINGLE):
        plain += words[i : n + i] * _WORD_PLACES[i]
    order = np.argsort(plain, kind="stable")
    ranked = plain[order]
    again = ranked[1:] == ranked[:-1]
    if again.any():
        at = np.arange(n)
        run = np.maximum.accumulate(np.where(np.r_[True, ~again], at, 0))
        plain[order] = ranked + (at - run).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(plain)


def sketch(labelled: np.ndarray) -> np.ndarray:
    """One hash per sketch: its least shingles, combined in text order."""
    ranks = (labelled ^ _FLIPS) * _FACTORS
    picks = min(PICKS, len(labelled))
    least = np.argpartition(ranks, picks - 1, axis=1)[:, :picks]
    least.sort(axis=1)
    return mix((labelled[least] * _PICK_PLACES[:picks]).sum(axis=1) + _FLIPS[:, 0])


def similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles matched in order over all shingles; 0 where it is surely under ``threshold``.

    If the similarity reaches the threshold, matched shingles lie at most
    (1 - threshold) * (shingles of both) apart, which is the width of the band.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(at_a - at_b) <= (1 - threshold) * total
    at_a, at_b = at_a[band], at_b[band]
    if len(at_a) < threshold * (total - len(at_a)):
        return 0.0
    places = at_b[np.argsort(at_a)]
    if (np.diff(places) > 0).all():
        matched = len(places)
    else:
        tails: list[int] = []
        for place in places.tolist():
            spot = bisect_left(tails, place)
            tails[spot : spot + 1] = [place]
        matched = len(tails)
    return matched / (total - matched)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.r_[0, np.cumsum([len(x) for x in parts])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def _of_each_text(batches: Iterator[pa.RecordBatch], **makers: Callable) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by the number of its shingles and lists made of them."""
    for batch in batches:
        for row, chars, bounds in text_blocks(batch.column(batch.num_columns - 1)):
            words = find_words(chars, bounds)
            labelled = [shingles(words.hash[i:j]) for i, j in pairwise(words.first)]
            kept = batch.slice(row, len(labelled)).columns[:-1]
            sizes = pa.array([len(x) for x in labelled], pa.int32())
            lists = [_lists([make(x) for x in labelled]) for make in makers.values()]
            yield pa.RecordBatch.from_arrays([*kept, sizes, *lists], names=[*batch.schema.names[:-1], "size", *makers])


def _sketch_rows(threshold: float) -> Callable:
    """Sketches of each text, and all shingles of one that may be alike to a text of under ``FEW``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _of_each_text(batches, sketches=lambda x: sketch(x) if len(x) else x, few=lambda x: x if len(x) * threshold < FEW else x[:0])

    return run


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _of_each_text(batches, shingles=lambda x: x)


def _align(threshold: float) -> Callable:
    """Compare texts a and b by their shingles; ``extra`` are those of b that a lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("of_a", "of_b"):
                lists = batch.column(name)
                values = lists.values.to_numpy().view(np.uint64)
                sides.append([values[i:j] for i, j in pairwise(lists.offsets.to_numpy())])
            alike = [similarity(x, y, threshold) >= threshold for x, y in zip(*sides, strict=True)]
            extra = [np.setdiff1d(y, x, assume_unique=True) for x, y in zip(*sides, strict=True)]
            sizes = pa.array([len(y) for y in sides[1]], pa.int32())
            columns = [*batch.select(["a", "b"]).columns, sizes, pa.array(alike, pa.bool_()), _lists(extra)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "size", "alike", "extra"])

    return run


def _rarest_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """Shingles by which texts with a list ``few`` of all their shingles meet every text alike to them: (node, shingle).

    Texts alike at threshold t share at least t times the shingles of each. With
    all shingles in one order, rarest first, such texts share one among the
    first of each, where as many are left out as must be shared, less one.
    """
    each = texts.select("node", "size", F.explode("few").alias("shingle"))
    often = staged(each.groupBy("shingle").agg(F.count("*").alias("times")).filter("times > 1"), "often")
    rarest = Window.partitionBy("node").orderBy(F.coalesce("times", F.lit(1)), "shingle")
    ranked = each.join(often, "shingle", "left").withColumn("rank", F.row_number().over(rarest))
    first = F.col("size") - F.ceil(threshold * F.col("size") - 1e-6) + 1
    return ranked.filter((F.col("rank") <= first) & F.col("times").isNotNull()).select("node", "shingle")


def _pairs_beside_hubs(aligned: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts that may be alike although at least one of them is not like their common hub.

    ``aligned`` has a hub a and a text b with its size, whether they are alike,
    and the shingles that b has and a lacks. Say x has size X and shares C
    shingles with the hub. A text y alike to x at threshold t has at least t * X
    shingles and shares at least t * X of them with x, so at least t * X - C of
    those that the hub lacks. Two texts that share so many of their extra
    shingles also share one among the rarest of each, with as many left out as
    must be shared, less one. If x and y share no extra shingle at all, they
    share at most C, and y has at most (1 + 1 / t) * C - X shingles. Both
    conditions together miss no pair, and edited copies of one text, which
    differ from it in different places, meet neither.
    """
    common = F.col("size") - F.size("extra")
    met = aligned.join(groups.withColumnRenamed("node", "b"), "b", "left").select(
        F.col("a").alias("hub"), F.col("b").alias("node"), "size", "alike", "extra", common.alias("common"), F.coalesce("component", "b").alias("component")
    )
    met = staged(met, "met")
    needed = F.greatest(F.lit(1), F.ceil(threshold * F.col("size") - F.col("common") - 1e-6))
    extra = met.select("hub", "node", "size", "alike", "component", (F.size("extra") - needed + 1).alias("first"), F.explode("extra").alias("shingle"))
    often = extra.groupBy("shingle").agg(F.count("*").alias("times"))
    rarest = Window.partitionBy("hub", "node").orderBy("times", "shingle")
    rare = extra.join(often, "shingle").withColumn("rank", F.row_number().over(rarest)).filter("rank <= first and times > 1")
    rare = staged(rare.select("hub", "node", "size", "alike", "component", "shingle"), "rare")

    def others(table: DataFrame) -> DataFrame:
        return table.select("hub", *[F.col(c).alias(f"{c}_b") for c in table.columns if c in ("node", "size", "alike", "component", "shingle")])

    apart = F.col("component") != F.col("component_b")
    near_size = F.least("size", "size_b") >= threshold * F.greatest("size", "size_b")
    once = F.col("alike_b") | (F.col("node") < F.col("node_b"))
    sharing = rare.filter("not alike").join(others(rare).withColumnRenamed("shingle_b", "shingle"), ["hub", "shingle"]).filter(apart & near_size & once)
    least = F.ceil(threshold * F.col("size") - 1e-6).cast("int")
    most = F.floor((1 + 1 / threshold) * F.col("common") - F.col("size") + 1e-6).cast("int")
    sized = met.filter(~F.col("alike") & (least <= most)).select("hub", "node", "component", F.explode(F.sequence(least, most)).alias("size_b"))
    inside = sized.join(others(met), ["hub", "size_b"]).filter(apart)
    return sharing.select("node", "node_b").unionByName(inside.select("node", "node_b")).distinct().toDF("a", "b")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are equal or alike: one row per document.

    Returns the id column, ``text_digest``, ``class_id`` (the least id in the
    class), ``class_size`` (rows) and ``is_first`` (whether the row has the
    class's least id and, among rows with that id, the least digest).

    Texts without a word, NULL too, are alike to no other and stay classes of
    their own. Repeated rows are equal texts and so share a class. Rows without
    an id are grouped like others; a class of such rows alone has a NULL id.
    """
    plain = docs.select(F.col(id_col).alias("_id"), F.md5(text_col).alias("_digest"), F.col(text_col).alias("_text"))
    schema = plain.select("_id", "_digest").schema.add("size", IntegerType()).add("sketches", ArrayType(LongType())).add("few", ArrayType(LongType()))
    rows = staged(plain.mapInArrow(_sketch_rows(threshold), schema), "sketches")

    texts = rows.filter("size > 0").groupBy("_digest").agg(
        F.min("_id").alias("_id"), F.min("size").alias("size"), F.first("sketches").alias("sketches"), F.first("few").alias("few")
    )
    texts = staged(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    # Hashes of sketches and of shingles do not meet, so both serve as keys of one table.
    agreed = texts.select("node", F.explode("sketches").alias("sketch")).union(_rarest_shingles(texts, threshold))
    # Edited copies agree most with the text they were made from, and less with each other. So the
    # text that agrees most often, over all sketches, is the one that the rest of a sketch is aligned with.
    shared = agreed.groupBy("sketch").agg(F.count("*").alias("texts")).filter("texts > 1")
    agreed = staged(agreed.join(shared, "sketch"), "agreed")
    weight = agreed.groupBy("node").agg(F.sum("texts").alias("weight"))
    most = F.max(F.struct("weight", F.col("node").alias("hub")))
    hubs = agreed.join(weight, "node").groupBy("sketch").agg(most.alias("most")).select("sketch", "most.hub")
    agreed = staged(agreed.drop("texts").join(hubs, "sketch"), "agreed")

    involved = texts.join(agreed.select("node").distinct(), "node").select("node", "_id", "_digest")
    with_text = plain.join(
        involved.withColumnsRenamed({"_id": "_first", "_digest": "_same"}),
        F.col("_id").eqNullSafe(F.col("_first")) & (F.col("_digest") == F.col("_same")),
    )
    with_text = with_text.select("node", "_text").dropDuplicates(["node"])
    shingled = staged(with_text.mapInArrow(_shingle_rows, "node long, size int, shingles array<long>"), "shingles")

    def align(pairs: DataFrame) -> DataFrame:
        left = shingled.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
        right = shingled.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
        both = pairs.join(left, "a").join(right, "b")
        return staged(both.mapInArrow(_align(threshold), "a long, b long, size int, alike boolean, extra array<long>"), "aligned")

    aligned = align(agreed.filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    found = aligned.filter("alike").select("a", "b")
    groups = components(found)
    more = align(_pairs_beside_hubs(aligned, groups, threshold)).filter("alike").select("a", "b")
    if not more.isEmpty():
        groups = components(found.unionByName(more))

    labelled = texts.select("node", F.col("_digest").alias("_same")).join(groups, "node")
    rows = rows.select("_id", "_digest", "size").join(labelled, F.col("_digest") == F.col("_same"), "left")
    # Texts in no component: one class for each text, or for each row without a word.
    own = F.when(F.col("size") > 0, F.col("_digest")).otherwise(F.concat_ws("-", F.lit("empty"), F.monotonically_increasing_id()))
    rows = staged(rows.select("_id", "_digest", F.coalesce(F.col("component").cast("string"), own).alias("_class")), "classes")
    least = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_digest").alias("digest")))
    classes = rows.groupBy("_class").agg(least.alias("first"), F.count("*").alias("class_size"))
    is_first = F.col("_id").eqNullSafe(F.col("first.id")) & (F.col("_digest").eqNullSafe(F.col("first.digest")))
    return rows.join(classes, "_class").select(
        F.col("_id").alias(id_col), F.col("_digest").alias("text_digest"), F.col("first.id").alias("class_id"), "class_size", is_first.alias("is_first")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Keep one document of each class: the one with the least id. All columns stay.

    Of repeated rows one stays. Documents without a word all stay.
    """
    first = near_duplicate_classes(docs, id_col, text_col, threshold).filter("is_first").select(
        F.col(id_col).alias("first"), F.col("text_digest").alias("same")
    ).distinct()
    has_word = F.coalesce(F.col(text_col).rlike("[^ \\t-\\r]"), F.lit(False))
    keyed = with_row(docs, id=F.col(id_col), digest=F.md5(text_col), has_word=has_word)
    kept = keyed.join(first, F.col("id").eqNullSafe(F.col("first")) & F.col("digest").eqNullSafe(F.col("same")), "left_semi")
    # Texts without a word are not compared, so each is numbered by itself instead of with all others.
    repeats = Window.partitionBy("id", "digest", F.when(~F.col("has_word"), F.monotonically_increasing_id())).orderBy(F.lit(1))
    return kept.withColumn("copy", F.row_number().over(repeats)).filter("copy = 1").select("row.*")
