"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    A plain column expression used inside a lambda would be computed again for
    every element.
    """
    return F.transform(F.array(value), body)[0]


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns behind a generator, so a later filter or use never repeats their computation."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), f"{SPACE}+")
    return F.filter(parts, lambda word: word != "")


def count_chars(text: Column, characters: str) -> Column:
    """How many characters of ``text`` match a regular expression of one character."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"{characters}+", ""))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, 0 where ``whole`` is 0."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
