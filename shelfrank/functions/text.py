"""Splitting and matching raw text with built-in expressions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, expr, lit, size

# The characters that separate tokens. No-break and other Unicode spaces do not.
WHITESPACE = " \t\n\x0b\f\r"


def null_to_empty(text: Column | str) -> Column:
    """The text, with null as the empty string."""
    return coalesce(text, lit(""))


def _split(text: str, separators: str, fold: str = "") -> Column:
    """Split a text at each single separator and drop trailing empty pieces.

    ``text`` is a column name or a SQL expression, and ``fold`` a SQL function to apply to it first.
    A null or empty text is one empty piece, while a text of separators only has no pieces.
    """
    text = f"coalesce({text}, '')"
    pattern = separators if len(separators) == 1 else f"[{separators}]"
    trimmed = f"trim(TRAILING '{separators}' FROM {text})"
    listed = ", ".join(f"'{separator}'" for separator in separators)
    # Trimming is the costly part, and few texts need it.
    return expr(
        f"CASE WHEN substring({text}, -1) NOT IN ({listed}) THEN split({fold}({text}), '{pattern}')"
        f" WHEN {trimmed} != '' THEN split({fold}({trimmed}), '{pattern}')"
        " ELSE array() END"
    )


def tokenize(text: str) -> Column:
    """The lower-case tokens of a text column, in order. Leading and inner empty tokens stay."""
    return _split(text, WHITESPACE, fold="lower")


def without_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """The tokens that are no stop word, with order and repeats kept."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))


def remove_empty_tokens(tokens: Column | str) -> Column:
    """The tokens other than the empty string."""
    return array_remove(tokens, "")


def split_query(query: str) -> Column:
    """The query as typed, split at spaces: what literal matching looks for."""
    return _split(query, " ")


def count_term_hits(pieces: Column | str, text: Column) -> Column:
    """How many pieces are a case-sensitive substring of the text.

    A repeated piece counts again, and an empty piece always counts.
    """
    return size(F.filter(pieces, lambda piece: text.contains(piece)))
