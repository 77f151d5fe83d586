"""Column expressions for tokenising text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rlike,
    transform,
)

# One or more ASCII letters; in Java regexes this character class is ASCII-only.
_WORD = r"\p{Alpha}+"


def extract_words(text: Column | str) -> Column:
    """Extract maximal runs of ASCII letters, preserving order and duplicates; empty for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def words(text: Column | str) -> Column:
    """Return the tokens from :func:`extract_words` in lower case.

    Tokens are lower-cased after splitting, because lower-casing turns some separators, such as the
    Kelvin sign, into ASCII letters.
    """
    return transform(extract_words(text), lambda word: lower(word))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``; 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0))


def has_words(text: Column | str) -> Column:
    """Return whether ``text`` contains at least one word."""
    return rlike(text, lit(_WORD))
