"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
WORD_BREAKS = " \t\n\x0b\f\r"
WORD_BREAK_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(text_or_empty(text), WORD_BREAK_PATTERN), "")


def packed(df: DataFrame, *keys: Column) -> DataFrame:
    """``keys`` beside the whole row as one struct ``row``.

    Operators that keep all input columns work on ``keys`` and unpack with
    ``select("row.*")``, so that no name of theirs can clash with the input's.
    """
    return df.select(*keys, F.struct(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns]).alias("row"))


def salted(df: DataFrame, salts: int) -> DataFrame:
    """Every row ``salts`` times, told apart by ``salt``; the other side of a join draws one salt per row."""
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
