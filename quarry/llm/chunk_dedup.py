"""Repeated passages by content-defined chunking.

A gear hash rolls over the words of a text: it doubles and adds the next word's
value. A chunk ends where the hash over the last few words is lower than at the
words around it. So chunk ends depend on nearby words only, and a passage falls
into the same chunks wherever it stands, whatever is inserted before it. Chunks
are compared by digest. A run of chunks that all occurred earlier and holds at least
``LEAST_WORDS`` words is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged, with_row
from quarry.llm.text_arrays import find_words, mix, text_blocks

GEAR_WORDS = 3
AROUND = 3  # a chunk holds at least one word more than this, about 2 * AROUND + 1 on average
LONGEST = 64
LEAST_WORDS = 20
_PLACES = np.random.default_rng(5).integers(1, 2**63, LONGEST, dtype=np.uint64) | np.uint64(1)


def chunk_words(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each chunk, and each chunk's digest, for the words of several texts.

    ``first`` has the first word of each text and the number of words. Without
    an end in 64 words, as in text that repeats one word, a chunk ends there.
    """
    words = len(hashes)
    place = np.arange(words) - np.repeat(first[:-1], np.diff(first))
    gear = hashes.copy()
    for back in range(1, min(GEAR_WORDS, words)):
        gear[back:] += np.where(place[back:] >= back, hashes[:-back] << np.uint64(back), np.uint64(0))
    gear, ends = mix(gear), np.ones(words, bool)
    for back in range(1, min(AROUND + 1, words)):
        apart = place[back:] < back  # in another text
        ends[back:] &= (gear[back:] < gear[:-back]) | apart
        ends[:-back] &= (gear[:-back] < gear[back:]) | apart
    starts = place == 0
    starts[1:] |= ends[:-1]
    begin = np.flatnonzero(starts)
    since = np.arange(words) - np.repeat(begin, np.diff(np.r_[begin, words]))
    begin = np.flatnonzero(since % LONGEST == 0)
    digest = np.add.reduceat(hashes * _PLACES[since % LONGEST], begin) if words else hashes
    return begin, mix(digest)


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, chars, bounds in text_blocks(batch.column("text")):
            words = find_words(chars, bounds)
            if not len(words.hash):
                continue
            begin, digest = chunk_words(words.hash, words.first)
            last = np.r_[begin[1:], len(words.hash)] - 1
            text = np.searchsorted(words.first, begin, "right") - 1
            letters = np.r_[0, np.cumsum((chars & 0xC0) != 0x80)]  # code points before each byte
            offset = letters[bounds[text]]
            chunk = np.arange(len(begin)) - np.searchsorted(text, text)
            ids = batch.select(["id", "hash"]).take(pa.array(row + text))
            # Chunk rows are most of what is shuffled, so two numbers share a column each.
            place = chunk * (2 * LONGEST) + last - begin + 1
            span = (letters[words.start[begin]] - offset) << 32 | letters[words.end[last]] - offset
            columns = [*ids.columns, pa.array(digest.view(np.int64)), pa.array(place), pa.array(span)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "hash", "digest", "place", "span"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that occurred earlier: one row per passage.

    Returns the id column, ``text_hash``, ``start`` and ``end`` (characters from
    0, end excluded), ``words`` and ``first_<id>``, the least id that holds a
    chunk of it. Earlier means in a document with a lower id, or before in the
    same one; rows without an id come last. Ids are whole numbers. Documents that
    share an id, or have none, are told apart by a 32-bit hash of the text.
    Repeated rows count as one document.
    NULL and empty texts have no passages.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text).alias("hash"), text.alias("text"))
    chunks = staged(plain.mapInArrow(_chunk_rows, "id long, hash int, digest long, place long, span long"), "chunks")
    rank = F.coalesce("id", F.lit(2**63 - 1))
    found = chunks.groupBy("digest").agg(F.count("*").alias("times"), F.min(rank).alias("first")).filter("times > 1").drop("times")
    repeated = staged(chunks.join(found, "digest").withColumn("rank", rank), "repeated")
    # In the first document itself, the first place of each chunk is the original.
    own = repeated.filter("rank = first").groupBy("rank", "digest").agg(F.min(F.struct("hash", "place")).alias("original"))
    own = own.select("rank", "digest", "original.hash", "original.place", F.lit(True).alias("is_original"))
    later = repeated.join(own, ["rank", "digest", "hash", "place"], "left").filter("is_original is null")
    later = later.dropDuplicates(["rank", "hash", "place"]).select(
        "id", "rank", "hash", "first", F.floor(F.col("place") / (2 * LONGEST)).alias("chunk"), (F.col("place") % (2 * LONGEST)).alias("words"),
        F.shiftright("span", 32).cast("int").alias("start"), F.col("span").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("end"),
    )
    in_text = Window.partitionBy("rank", "hash").orderBy("chunk")
    runs = later.withColumn("run", F.col("chunk") - F.row_number().over(in_text)).groupBy("id", "hash", "run")
    passages = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("first").alias("first"))
    return passages.filter(F.col("words") >= least_words).select(
        F.col("id").alias(id_col), F.col("hash").alias("text_hash"), "start", "end", "words", F.nullif("first", F.lit(2**63 - 1)).alias(f"first_{id_col}")
    )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Cut every repeated passage out of the texts but for its first occurrence. All rows and columns stay.

    A document that consists of repeated passages keeps an empty text.
    """
    passages = repeated_passages(docs, id_col, text_col, least_words)
    cuts = passages.groupBy(F.col(id_col).alias("of"), F.col("text_hash").alias("same")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    keyed = with_row(docs, id=F.col(id_col), text=F.col(text_col), hash=F.hash(F.coalesce(F.col(text_col), F.lit(""))))
    joined = keyed.join(cuts, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("same")), "left")
    froms = F.concat(F.array(F.lit(0)), F.col("cuts.end"))
    tos = F.concat(F.col("cuts.start"), F.array(F.length("text")))
    kept = F.zip_with(froms, tos, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.trim(F.array_join(kept, "")))
    return joined.withColumn("cut", text).select(*[F.col("cut").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
