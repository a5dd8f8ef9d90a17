"""Extract brand, color and material facets from queries and match them to product attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    struct,
    when,
)

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.functions.text import remove_empty_tokens, tokenize
from shelfrank.operators.skew import materialize_for_join, skew_join
from shelfrank.sources.scratch import materialize

FACETS = ("brand", "color", "material")


def match_facets(
    pairs: DataFrame, attributes: DataFrame, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Return the ``wanted`` phrase and match ``status`` for each pair and facet in its query.

    Candidate phrases are the facet's values across all products, and ``wanted`` is the longest one
    found in the query. The status is ``match`` if the product has that value, ``conflict`` if it
    has only other values for the facet, and ``unknown`` otherwise.
    """
    phrase = array_join(remove_empty_tokens(tokenize("value")), " ").alias("wanted")
    values = attributes.select(PRODUCT, lower("name").alias("facet"), phrase).dropna()
    values = values.filter(col("facet").isin(*facets) & ~col("wanted").isin("", "n/a"))
    values = materialize(values.distinct(), "facets")
    phrases = materialize(values.drop(PRODUCT).distinct(), "phrases")
    query_facets = materialize(_match_longest_phrases(pairs, phrases), "wishes")

    product_facets = materialize_for_join(
        values.drop("wanted").distinct().withColumn("states", lit(True)), "stated"
    )
    df = skew_join(
        pairs.select("id", PRODUCT, QUERY).distinct(), query_facets, [QUERY], "inner"
    )
    df = skew_join(
        materialize(df.drop(QUERY), "asked-facets"), product_facets, [PRODUCT, "facet"]
    )
    df = skew_join(
        df, values.withColumn("has", lit(True)), [PRODUCT, "facet", "wanted"]
    )
    status = (
        when(col("has"), "match").when(col("states"), "conflict").otherwise("unknown")
    )
    return df.select("id", "facet", PRODUCT, "wanted", status.alias("status"))


def _match_longest_phrases(pairs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the longest matching phrase for each query and facet.

    Only n-grams with the same first token and length as a known phrase are generated.
    """
    queries = (
        pairs.select(QUERY)
        .distinct()
        .withColumn("tokens", remove_empty_tokens(tokenize(QUERY)))
    )
    queries = materialize(
        queries.withColumn("query", monotonically_increasing_id()), "queries"
    )
    words = split("wanted", " ")
    first_tokens = phrases.select(
        words[0].alias("token"), size(words).alias("length")
    ).distinct()
    tokens = queries.select("query", posexplode("tokens").alias("index", "token"))
    spans = skew_join(tokens, first_tokens, ["token"], "inner").groupBy("query")
    spans = spans.agg(collect_list(struct("index", "length")).alias("cuts"))
    ngrams = (
        queries.join(spans, "query")
        .select("query", "tokens", inline("cuts"))
        .filter("index + length <= size(tokens)")
        .selectExpr(
            "query",
            "length",
            "array_join(slice(tokens, index + 1, length), ' ') wanted",
        )
    )
    longest = min_by("wanted", struct(-col("length"), "wanted")).alias("wanted")
    matches = (
        skew_join(ngrams, phrases, ["wanted"], "inner")
        .groupBy("query", "facet")
        .agg(longest)
    )
    return matches.join(queries, "query").select(QUERY, "facet", "wanted")
