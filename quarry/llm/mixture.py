"""Mix sources to target sizes by Efraimidis-Spirakis sampling.

Every source gets a target in words. Its documents are taken in whole epochs as
often as they fit. The rest of the target is filled by weighted sampling without
replacement: each document draws an exponential key scaled by its quality
weight, and documents are taken in key order until the budget is used up. The
last one gives only its first words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import running_total, staged, with_row

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: list[float], share: float, most_epochs: float) -> dict[str | None, float]:
    """Split ``share`` times all words among sources by weight, capped at ``most_epochs`` times a source's size.

    Sources take the weights in turn, in code point order with NULL last. What a
    cap leaves over is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = share * sum(sizes.values()), set(order), {}
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if each * weight[s] > most_epochs * sizes[s]}
        targets |= {s: float(most_epochs * sizes[s]) if s in full else each * weight[s] for s in (full or free)}
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of letters among a text's characters, 0.01 at least."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.01), F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.5, most_epochs: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", quality: Column | None = None,
) -> DataFrame:
    """How many words of each row the mix takes: one row per row of ``docs``.

    Returns the id column, ``text_digest``, ``size`` (words), ``source_size``,
    ``target`` and ``taken`` (words, repeats counted). NULL sources form one
    source. Texts without a word have size 0 and nothing is taken of them. Keys
    come from hashes of id and text, so runs agree; repeated rows share a key
    and follow each other. The list of sources, not of documents, is gathered
    to compute targets.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chance = (F.pmod(F.xxhash64(F.lit("mix"), id_col, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        F.col(id_col), F.col(source_col).alias("_source"), F.md5(text).alias("text_digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(chance) / (letter_share(text) if quality is None else quality)).alias("_key"),
    )
    rows = staged(rows, "keys")
    sizes = {r["_source"]: r["words"] for r in rows.groupBy("_source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(sizes, weights, share, most_epochs)
    plan = [(s, sizes[s], targets[s], int(targets[s] // sizes[s]) if sizes[s] else 0) for s in sizes]
    plan = docs.sparkSession.createDataFrame(plan, "of string, source_size long, target double, epochs long")
    ordered = running_total(rows, ["_source"], ["_key", id_col, "text_digest"], F.col("size"), "_before")
    rest = F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return ordered.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("of"))).select(
        id_col, "text_digest", "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(
    docs: DataFrame, weights: list[float], share: float = 1.5, most_epochs: float = 2.0, rated: DataFrame | None = None, quality: Column | None = None
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    ``docs`` has doc_id, text, source and n_chars. A document taken in part
    appears once more with its first words, joined by spaces. Repeated rows
    count as one document with the words of all of them. ``rated`` has the same
    rows with the columns that ``quality`` needs, where ``docs`` lacks them.
    """
    taken = mix_sources(docs if rated is None else rated, weights, share, most_epochs, quality=quality).filter("taken > 0")
    taken = taken.groupBy(F.col("doc_id").alias("of"), F.col("text_digest").alias("same")).agg(F.min("size").alias("size"), F.sum("taken").alias("taken"))
    keyed = with_row(docs, id=F.col("doc_id"), text=F.col("text"), digest=F.md5(F.coalesce("text", F.lit(""))))
    # Only documents of which something is taken are joined, so texts without a word meet in no task.
    joined = keyed.join(taken, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")))
    one = Window.partitionBy("id", "digest").orderBy(F.lit(1))
    joined = joined.withColumn("copy", F.row_number().over(one)).filter("copy = 1")
    last = F.when(F.col("taken") % F.col("size") > 0, F.array((F.col("taken") % F.col("size")).cast("int"))).otherwise(F.array().cast("array<int>"))
    whole = F.array_repeat(F.lit(-1), F.floor(F.col("taken") / F.col("size")).cast("int"))
    repeated = joined.withColumn("words", F.explode(F.concat(whole, last)))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.greatest("words", F.lit(0))), " ")
    made = repeated.withColumn("mixed", F.when(F.col("words") < 0, F.col("text")).otherwise(start))
    changed = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return made.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
