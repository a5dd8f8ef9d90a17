"""Substring matching by n-gram equi-join, for products with many query tokens and many values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha1,
    split,
    substring,
    unhex,
)

from shelfrank.columns import PRODUCT
from shelfrank.functions.text import remove_empty_tokens
from shelfrank.operators.skew import skew_join
from shelfrank.sources.scratch import materialize

_NGRAM_CHARS = 6
_SEGMENT_CHARS = 48
# Splits a word into overlapping segments, so n-grams that cross a segment boundary are kept.
_SEGMENT_PATTERN = (
    f"(?s)(?=(.{{1,{_SEGMENT_CHARS + _NGRAM_CHARS - 1}}})).{{1,{_SEGMENT_CHARS}}}"
)


def explode_words(value: Column) -> Column:
    """Explode a value into ``word`` rows. Query tokens have no spaces, so matches never span words."""
    return explode(remove_empty_tokens(split(value, " "))).alias("word")


def word_id() -> Column:
    """Return the SHA-1 hash of ``word`` as a fixed-size ID."""
    return unhex(sha1("word")).alias("word_id")


def find_words_containing(
    words: DataFrame, tokens: DataFrame, token_col: str
) -> DataFrame:
    """Return a row per product, ``word_id`` and query token of that product found in the word.

    Words are split into character n-grams, which are joined to token prefixes. The n-gram rows hold
    the word's ID instead of the word, so their size is linear in the text length. Only tokens longer
    than an n-gram are then verified against the full word. Empty tokens never match.
    """
    words = materialize(words.select(PRODUCT, word_id(), "word").distinct(), "words")
    segment = explode(regexp_extract_all("word", lit(_SEGMENT_PATTERN))).alias(
        "segment"
    )
    last_start = least(length("segment"), lit(_SEGMENT_CHARS))
    max_width = least(lit(_NGRAM_CHARS), length("segment") - col("start") + 1)
    ngrams = (
        words.select(PRODUCT, "word_id", segment)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("width", explode(sequence(lit(1), max_width)))
        .select(PRODUCT, "word_id", expr("substring(segment, start, width) AS gram"))
    )
    prefixes = tokens.select(
        PRODUCT, token_col, substring(token_col, 1, _NGRAM_CHARS).alias("gram")
    )
    candidates = skew_join(ngrams.distinct(), prefixes, [PRODUCT, "gram"], "inner")
    candidates = materialize(candidates, "met-pieces")
    columns = [PRODUCT, "word_id", token_col]
    is_full_match = col("gram") == col(token_col)
    verified = skew_join(
        candidates.filter(~is_full_match), words, [PRODUCT, "word_id"], "inner"
    )
    verified = verified.filter(col("word").contains(col(token_col)))
    return (
        candidates.filter(is_full_match)
        .select(*columns)
        .union(verified.select(*columns))
    )
