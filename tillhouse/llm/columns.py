"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
    try_divide,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
DIGEST_COLUMNS = ("digest_high", "digest_low")


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def tokenize_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words in order, returning an empty array for null."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a pattern, returning 0 for null text."""
    return regexp_count(or_empty(text), lit(pattern)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def digest(value: Column) -> dict[str, Column]:
    """Build ``DIGEST_COLUMNS``, a 96-bit hash used as a compact join or grouping key."""
    return dict(zip(DIGEST_COLUMNS, (xxhash64(value), F.hash(value))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
