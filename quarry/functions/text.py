"""Splitting text into words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SEPARATOR = " "


def split_words(text: Column | str) -> Column:
    """Split at every single space; empty pieces are kept as empty words.

    Case and punctuation are kept, so doubled, leading or trailing spaces and
    an empty line yield empty-text words.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, WORD_SEPARATOR, -1)


def words(df: DataFrame, text_col: str = "value", word_col: str = "word") -> DataFrame:
    """One row per word of ``text_col`` (a NULL text gives none)."""
    return df.select(F.explode(split_words(text_col)).alias(word_col))


def words_with_position(df: DataFrame, id_col: str, text_col: str = "value") -> DataFrame:
    """One row per word with its line id and position (0 for the first piece)."""
    return df.select(F.col(id_col), F.posexplode(split_words(text_col)).alias("position", "word"))
