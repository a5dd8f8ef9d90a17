"""Query spelling correction against the catalog vocabulary, using symmetric deletion.

Two words within edit distance d, and likewise their prefixes, match after at most d deletions each.
Suspected misspellings are joined to the vocabulary on these prefix deletion variants, and the full
edit distance is computed only for the resulting candidate pairs.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from shelfrank.columns import QUERY
from shelfrank.functions.text import tokenize
from shelfrank.operators.skew import skew_join
from shelfrank.operators.vocabulary import count_tokens
from shelfrank.sources.scratch import materialize

MIN_SUSPECT_LETTERS = 4
# Tokens of at least this length are corrected up to edit distance 2; shorter ones up to 1.
LONG_SUSPECT_LETTERS = 8
_PREFIX_LENGTH = 10


def correct_queries(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each query from ``union_all_texts`` with its ``corrected`` text and token counts.

    ``suspects`` counts the a-z tokens of at least ``MIN_SUSPECT_LETTERS`` letters that are neither
    in any product text nor stop words. ``replaced`` counts those corrected to the nearest
    vocabulary word, with ties going to the most frequent.
    """
    is_query = col("field") == "query"
    is_word = col("token").rlike(r"\A[a-z]+\z")
    vocab = materialize(
        count_tokens(texts.filter(~is_query)).filter(is_word), "known-words"
    )
    query_cols = [
        monotonically_increasing_id().alias("query"),
        col("text").alias(QUERY),
    ]
    queries = materialize(texts.filter(is_query).select(*query_cols), "queries")
    tokens = queries.select(
        "query", posexplode(tokenize(QUERY)).alias("index", "token")
    )

    unknown = tokens.select("token").filter(
        is_word & (length("token") >= MIN_SUSPECT_LETTERS)
    )
    unknown = unknown.distinct().join(
        vocab.select("token").union(stop_words), "token", "anti"
    )
    unknown = materialize(unknown.withColumn("is_suspect", lit(True)), "suspects")
    corrections = materialize(
        unknown.join(_find_nearest_words(unknown, vocab), "token", "left"), "fixes"
    )
    indexed_token = struct("index", coalesce("word", "token").alias("chosen"))
    corrected = (
        skew_join(tokens, corrections, ["token"])
        .groupBy("query")
        .agg(
            array_join(sort_array(collect_list(indexed_token))["chosen"], " ").alias(
                "corrected"
            ),
            count("is_suspect").cast("int").alias("suspects"),
            count("word").cast("int").alias("replaced"),
        )
    )
    return queries.join(corrected, "query", "left").drop("query").fillna("").fillna(0)


def _find_nearest_words(unknown_tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    max_edits = when(length("token") >= LONG_SUSPECT_LETTERS, 2).otherwise(1)
    vocab_max_edits = when(length("token") >= LONG_SUSPECT_LETTERS - 2, 2).otherwise(1)
    token_variants = unknown_tokens.select(
        "token", _explode_prefix_deletions(max_edits)
    )
    vocab_variants = vocab.select(
        col("token").alias("word"),
        "occurrences",
        _explode_prefix_deletions(vocab_max_edits),
    )
    return (
        skew_join(vocab_variants, token_variants, ["shortened"], "inner")
        .filter(F.abs(length("token") - length("word")) <= max_edits)
        .drop("shortened")
        .distinct()
        .withColumn("distance", _edit_distance("token", "word"))
        .groupBy("token")
        .agg(F.min(struct("distance", -col("occurrences"), "word")).alias("best"))
        .filter(col("best.distance") <= max_edits)
        .select("token", "best.word")
    )


def _explode_prefix_deletions(max_deletions: Column) -> Column:
    """Explode the ``token`` prefix into variants with up to ``max_deletions`` (1 or 2) deletions."""

    def generate_deletions(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, lit(1)))

    deletions = generate_deletions(substring("token", 1, _PREFIX_LENGTH))
    variants = when(
        max_deletions > 1, flatten(transform(deletions, generate_deletions))
    ).otherwise(deletions)
    return explode(array_distinct(variants)).alias("shortened")


def _edit_distance(left_col: str, right_col: str, limit: int = 3) -> Column:
    """Count insertions, deletions, substitutions and adjacent transpositions, up to ``limit``."""

    def count_edits(a: str, b: str, max_edits: int) -> int:
        prefix_len = len(commonprefix([a, b]))
        a, b = a[prefix_len:], b[prefix_len:]
        if not (a and b and max_edits > 1):
            return min(len(a) + len(b), max_edits)
        steps = [(1, 1), (1, 0), (0, 1), *([(2, 2)] if a[:2] == b[1::-1] else [])]
        return 1 + min(count_edits(a[i:], b[j:], max_edits - 1) for i, j in steps)

    def compute_distances(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        pairs = zip(left_words.to_pylist(), right_words.to_pylist())
        return pa.array(
            [count_edits(left, right, limit) for left, right in pairs], pa.int32()
        )

    return arrow_udf(compute_distances, "int")(left_col, right_col)
