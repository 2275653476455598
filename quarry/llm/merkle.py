"""Document fingerprints: a Merkle tree over blocks, paragraphs and sections.

Sections lie between empty lines, paragraphs are lines, and a paragraph is cut
into blocks. A block ends with a word whose hash is a multiple of 8, so that an
insertion changes the blocks around it and no others; without such a word it ends
after 256 characters. A paragraph's digest comes from its text, a
section's from its paragraphs' digests and the root from the sections'. The
fingerprint is text: the root, a colon, then the sections separated by ``/``,
each with its digest, ``=`` and its paragraphs separated by ``;``, each a list
of block digests separated by ``.``. Equal roots mean equal texts; where roots
differ, the differing branches lead to the edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import running_total, staged

BLOCK_WORDS = 8  # on average
LONGEST_BLOCK = 256
END = "\x01"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a NULL text counts as empty."""

    def paragraph(line: Column) -> Column:
        marked = F.transform(F.split(line, " "), lambda w: F.when(F.xxhash64(w) % BLOCK_WORDS == 0, F.concat(w, F.lit(END))).otherwise(w))
        blocks = F.regexp_extract_all(F.array_join(marked, " "), F.lit(f"[^{END}]{{1,{LONGEST_BLOCK}}}"), F.lit(0))
        return F.struct(F.md5(line).alias("digest"), F.array_join(F.transform(blocks, lambda b: F.substring(F.md5(b), 1, 8)), ".").alias("shown"))

    def section(part: Column) -> Column:
        return F.transform(F.split(part, "\n"), paragraph)

    def summary(paragraphs: Column) -> Column:
        digest = F.md5(F.array_join(paragraphs["digest"], ""))
        return F.struct(digest.alias("digest"), F.array_join(paragraphs["shown"], ";").alias("shown"))

    def whole(sections: Column) -> Column:
        shown = F.transform(sections, lambda s: F.concat(F.substring(s["digest"], 1, 8), F.lit("="), s["shown"]))
        return F.concat(F.md5(F.array_join(sections["digest"], "")), F.lit(":"), F.array_join(shown, "/"))

    sections = F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section), summary)
    return F.element_at(F.transform(F.array(sections), whole), 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct block digests that two fingerprints have in common, 0 to 1; 1 for equal roots."""

    def leaves(print_: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(print_, F.lit(r"(?<=[=;.])[0-9a-f]{8}"), F.lit(0)))

    def share(pair: Column) -> Column:
        both = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.coalesce(2.0 * both / F.nullif(F.size(pair["a"]) + F.size(pair["b"]), F.lit(0)), F.lit(0.0))

    pair = F.array(F.struct(leaves(a).alias("a"), leaves(b).alias("b")))
    return F.when(a == b, 1.0).otherwise(F.element_at(F.transform(pair, share), 1))


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections whose digests differ, or that only one fingerprint has."""

    def digests(print_: Column) -> Column:
        return F.regexp_extract_all(print_, F.lit("[0-9a-f]{8}(?==)"), F.lit(0))

    numbered = F.zip_with(digests(a), digests(b), lambda x, y: ~x.eqNullSafe(y))
    return F.filter(F.transform(numbered, lambda changed, i: F.when(changed, i)), lambda i: i.isNotNull())


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare it with the next document.

    The edited text has its last quarter of characters, rounded down, replaced
    by as many from the start of the next document, or by all of that if it is
    shorter. Documents follow each other by id, NULL ids first, then by text
    hash; the first one follows the last. Repeated rows count as one document
    in that order. NULL texts count as empty.

    Only ids and lengths are put in order. Each text then gets the start and
    the fingerprint of its successor by a join on its id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    known = docs.select("id", "hash", F.length("text").alias("n_chars")).distinct()
    known = staged(running_total(known, [], ["id", "hash"], F.lit(1), "place"), "places")
    count = F.broadcast(known.agg(F.count("*").alias("documents")))
    donors = known.select(F.col("id").alias("next_id"), F.col("hash").alias("next_hash"), "place")
    wants = known.join(count).select(
        F.col("id").alias("for_id"), F.col("hash").alias("for_hash"), F.floor(F.col("n_chars") / 4).cast("int").alias("cut"),
        F.pmod(F.col("place") + 1, "documents").alias("place"),
    )
    wants = wants.join(donors, "place").drop("place")
    given = docs.join(wants, F.col("id").eqNullSafe(F.col("next_id")) & (F.col("hash") == F.col("next_hash")))
    given = given.select("for_id", "for_hash", "cut", F.substring("text", F.lit(1), F.col("cut")).alias("start"), fingerprint(F.col("text")).alias("next"))
    given = given.dropDuplicates(["for_id", "for_hash"])
    joined = docs.join(given, F.col("id").eqNullSafe(F.col("for_id")) & (F.col("hash") == F.col("for_hash")))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("cut")), F.col("start"))
    made = joined.select(
        "id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"), "next",
    )
    return made.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
