"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def sanitize_text(column: str = "text") -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    for char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens, without using a regular expression."""
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")
