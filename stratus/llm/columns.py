"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"
NOT_BLANK_CLASS = r"[^\x20\x09-\x0D]"
DIGIT_WORD = rf"(?<!{NOT_BLANK_CLASS})[^\x20\x09-\x0D0-9]*+[0-9]{NOT_BLANK_CLASS}*+"  # a whole word that holds a digit


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text between white space; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK_CLASS + "+")).otherwise(F.array().cast("array<string>"))


def split_lines(text: Column) -> Column:
    """The lines of a text; an empty array for null text."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))
