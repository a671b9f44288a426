"""Tokenization and hashing of news titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: Column) -> Column:
    """Split `text` into lowercase tokens of Unicode letters and digits.

    Tokenization runs first because lowercasing can introduce combining marks, which would split a word.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
        lambda token: F.lower(token),
    )


def word_bigrams(words: Column) -> Column:
    """Return the space-joined bigrams of `words`, followed by the last word as a unigram."""
    return F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat_ws(" ", left, right),
    )


def null_to_empty(text: Column) -> Column:
    """Replace a null `text` with an empty string."""
    return F.coalesce(text, F.lit(""))


def title_hash(title: Column) -> Column:
    """Return the SHA-256 digest of a title's UTF-8 bytes as lowercase hex."""
    return F.sha2(title, 256)


def title_digest(title: Column) -> Column:
    """Return a title's SHA-256 digest as 32 bytes, for use as a fixed-size join key."""
    return F.unhex(title_hash(title))
