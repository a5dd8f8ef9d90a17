"""Vocabulary analysis over all queries and catalog texts.

Token counts are aggregated before stemming, so each distinct token is stemmed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from shelfrank.columns import FIELDS, PAIR_FIELDS, TEXT_COLUMNS
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.text import remove_empty_tokens, tokenize
from shelfrank.operators.idf import explode_by_field
from shelfrank.operators.reports import fill_missing_groups
from shelfrank.operators.skew import spread

# 2 ** 14 registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def union_all_texts(
    pairs: DataFrame, attributes: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Union non-null queries, titles, attribute values and descriptions as ``field`` and ``text``.

    Queries and titles repeat often, so they are deduplicated, with their row count in ``copies``.
    """
    exploded_fields = explode_by_field(
        {field: col(TEXT_COLUMNS[field]) for field in PAIR_FIELDS}, "text"
    )
    catalog_texts = attributes.select(lit("attributes"), "value", lit(1)).union(
        descriptions.select(lit("description"), "product_description", lit(1))
    )
    pair_texts = (
        pairs.select(exploded_fields)
        .groupBy("field", "text")
        .agg(count("*").alias("copies"))
    )
    return pair_texts.union(spread(catalog_texts)).dropna(subset="text")


def count_tokens(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` in the output of ``union_all_texts``."""
    tokens = texts.select(
        *group_cols, explode(tokenize("text")).alias("token"), "copies"
    )
    return tokens.groupBy(*group_cols, "token").agg(
        F.sum("copies").alias("occurrences")
    )


def build_stem_vocabulary(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct ``token`` with its ``stem`` and ``occurrences``, excluding stop words."""
    stem = explode(analyzer.terms_of_tokens(array("token"))).alias("stem")
    return count_tokens(texts).select("token", stem, "occurrences")


def find_hash_collisions(vocabulary: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return buckets shared by multiple stems, each with its most frequent stem and its share."""
    stem_counts = vocabulary.groupBy("stem").agg(F.sum("occurrences").alias("uses"))
    bucket_stats = stem_counts.groupBy(analyzer.bucket("stem").alias("bucket")).agg(
        count("*").alias("stems"),
        F.sum("uses").alias("occurrences"),
        min_by("stem", struct(-col("uses"), "stem")).alias("top_stem"),
        (F.max("uses") / F.sum("uses")).alias("top_share"),
    )
    return bucket_stats.filter("stems > 1")


def approx_vocabulary_size(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return exact token counts and approximate distinct counts, per field and overall (``all``).

    Fixed-size HyperLogLog sketches of tokens and terms are built per field and then merged, which
    avoids regrouping the vocabulary. Sketches ignore null and empty terms.
    """
    term = get(analyzer.terms_of_tokens(array("token")), 0)
    token_counts = (
        count_tokens(texts, "field").filter(col("token") != "").withColumn("term", term)
    )
    sketches = (
        fill_missing_groups(token_counts, field=FIELDS)
        .groupBy("field")
        .agg(
            zeroifnull(F.sum("occurrences")).alias("token_count"),
            hll_sketch_agg("token", _SKETCH_BITS).alias("tokens"),
            hll_sketch_agg("term", _SKETCH_BITS).alias("terms"),
        )
    )
    estimates = sketches.rollup("field").agg(
        F.sum("token_count").alias("token_count"),
        hll_sketch_estimate(hll_union_agg("tokens")).alias("distinct_tokens"),
        hll_sketch_estimate(hll_union_agg("terms")).alias("distinct_terms"),
    )
    return estimates.fillna({"field": "all"})


def find_unmatched_query_terms(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return query terms that appear in no product text, with their query frequencies."""
    is_query = col("field") == "query"
    term = explode(array_distinct(remove_empty_tokens(analyzer.terms("text")))).alias(
        "term"
    )
    query_terms = (
        texts.filter(is_query)
        .select(term, "text", "copies")
        .groupBy("term")
        .agg(
            F.sum("copies").alias("pair_rows"),
            count("*").alias("search_terms"),
            F.min("text").alias("example"),
        )
    )
    product_terms = build_stem_vocabulary(texts.filter(~is_query), analyzer).select(
        col("stem").alias("term")
    )
    return query_terms.join(product_terms, "term", "anti")
