"""Line-first cleaning: drop lines that fail a rule, then texts that lose too much.

Everything is a column expression, so Spark evaluates it without Python.
Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# A line fails when runs of symbols or of exclamation marks number over a third of its words.
MARKS = r"[#*$%&|<>{}]+|!!+"
# Menus: at least three short entries between separators.
NAVIGATION = r"(?:^|[|»>•·/])(?:[^|»>•·/\n]{1,30}\s[|»>•·/]\s){3}"
# Phrases of notices and site furniture, counted in lines of up to 25 words only.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept cookies|enable javascript"
    r"|lorem ipsum|click here|log ?in to continue|subscribe to our|share on (?:facebook|twitter)|licensed under"
)
LEAST_KEPT = 0.5


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.element_at(F.transform(F.array(value), use), 1)


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of eight words found twice or more, the first included.

    Windows are compared by a 64-bit hash of their word hashes. Repeated
    windows are listed by position; each covers the words up to the next one,
    eight at most.
    """

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(pairs: Column) -> Column:
            def twice(pair: Column, at: Column) -> Column:
                before = (at > 0) & (F.get(pairs, at - 1)["h"] == pair["h"])
                return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(pairs, at + 1)["h"] == pair["h"], F.lit(False))

            return F.array_sort(F.transform(F.filter(pairs, twice), lambda pair: pair["i"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda x, y: x + y)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bind(_bind(ordered, places), total))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_bind(_bind(hashes, windows), covered))


def passes_rules(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules. Lines without a word pass."""
    words = F.regexp_count(line, F.lit(WORD))
    noisy = F.regexp_count(line, F.lit(MARKS)) * 3 > words
    notice = (words <= 25) & line.rlike(BOILERPLATE)
    return ~(noisy | line.rlike(NAVIGATION) | notice)


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts, ``cleaned_text``, ``base_failed`` and ``kept`` to every row.

    Counts: n_words, word_chars, n_symbols, n_dup_lines (lines with a word equal
    to an earlier line) and n_repeat_words (see ``repeated_words``).
    ``base_failed`` marks texts of under 20 words or with over 30% repeated
    words. Others are ``kept`` if the lines that pass hold at least half of the
    text's characters. A NULL or empty text has counts of 0, an empty cleaned
    text, and fails. Other columns stay, but for earlier ones of these names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned_text", "base_failed", "kept"]
    others = [c for c in docs.columns if c not in made]
    counted = docs.select(
        *others,
        _bind(
            split_words(text),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        ).alias("_words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(F.split(text, "\n"), passes_rules), "\n").alias("cleaned_text"),
    )
    failed = (F.col("_words.n_words") < 20) | (100 * F.col("_words.n_repeat_words") > 30 * F.col("_words.n_words"))
    enough = F.length("cleaned_text") >= LEAST_KEPT * F.length(text)
    return counted.select(
        *others, "_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words", "cleaned_text",
        failed.alias("base_failed"), (~failed & enough).alias("kept"),
    )
