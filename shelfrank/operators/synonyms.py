"""Synonym mining: map query terms to product terms using relevance judgments.

When a product is rated relevant but a query term is missing from all its texts, that term probably
corresponds to a title term absent from the query: a synonym (spanner, wrench), a misspelling or a
model code. True synonyms recur across products; chance co-occurrences do not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
)

from shelfrank.columns import CATALOG_FIELDS, LABEL, PRODUCT, QUERY, TEXT_COLUMNS
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.text import remove_empty_tokens
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.reports import descending, top_k_per_group
from shelfrank.operators.skew import materialize_for_join, skew_join, spread
from shelfrank.operators.vocabulary import build_stem_vocabulary
from shelfrank.sources.scratch import materialize


def learn_synonyms(
    judgments: DataFrame,
    catalog: Catalog,
    min_grade: float = 2.0,
    min_products: int = 3,
    min_score: float = 0.3,
    max_per_term: int = 3,
) -> DataFrame:
    """Return the top ``product_term`` synonyms for each ``query_term`` with enough support.

    Support is counted in distinct products, so frequent pairs weigh no more than rare ones.

    - ``products``: number of relevant products that lack the query term and have the product term.
    - ``confidence``: that count as a fraction of all relevant products that lack the query term.
    - ``base_rate``: fraction of all relevant products that have the product term.
    - ``score``: Wilson lower bound of the confidence, minus the base rate.
    - ``product_word``: most frequent surface form of the product term in titles.
    """
    evidence = _build_synonym_evidence(
        judgments.filter(col(LABEL) >= min_grade), catalog
    )

    def count_support(array_col: str, term_col: str, count_col: str) -> DataFrame:
        product_terms = evidence.select(
            PRODUCT, explode(array_col).alias(term_col)
        ).distinct()
        counts = product_terms.groupBy(term_col).agg(count("*").alias(count_col))
        return counts.filter(col(count_col) >= min_products)

    # Prune low-support terms, since no pair containing them can reach the threshold.
    query_support = count_support("missed_terms", "query_term", "missed_in")
    title_support = count_support("title_terms", "product_term", "titled")
    unmatched = evidence.select(
        PRODUCT, explode("missed_terms").alias("query_term"), "spare_terms"
    )
    cooccurrences = (
        skew_join(unmatched, query_support, ["query_term"], "inner")
        .withColumn("product_term", explode("spare_terms"))
        .groupBy("query_term", "product_term", "missed_in")
        .agg(count_distinct(PRODUCT).alias("products"))
        .filter(col("products") >= min_products)
    )
    base_rate = col("titled") / evidence.select(PRODUCT).distinct().count()
    score = _wilson_lower_bound(col("confidence"), col("missed_in")) - col("base_rate")
    scored = (
        skew_join(
            materialize(cooccurrences, "term-links"),
            title_support,
            ["product_term"],
            "inner",
        )
        .withColumns(
            {"confidence": col("products") / col("missed_in"), "base_rate": base_rate}
        )
        .withColumn("score", score)
        .filter(col("score") >= min_score)
    )
    top_k = top_k_per_group(
        scored, ["query_term"], [descending("score", 9), "product_term"], max_per_term
    )
    surface_forms = materialize_for_join(
        _get_most_frequent_tokens(judgments, catalog.analyzer), "title-words"
    )
    metric_cols = ("products", "confidence", "base_rate", "score")
    return skew_join(
        materialize(top_k, "best-links"), surface_forms, ["product_term"]
    ).select("query_term", "product_term", "product_word", "place", *metric_cols)


def expand_queries(
    pairs: DataFrame, synonyms: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Expand each query by appending the top synonym (``product_word``) of each term, if any."""
    top_synonyms = synonyms.filter("place = 1").select("query_term", "product_word")
    term = explode(analyzer.terms(QUERY)).alias("query_term")
    terms = materialize(
        pairs.select(QUERY).distinct().select(QUERY, term), "query-terms"
    )
    expansions = skew_join(
        terms, materialize(top_synonyms, "synonyms"), ["query_term"], "inner"
    )
    words = sort_array(collect_set("product_word"))
    expansions = expansions.groupBy(QUERY).agg(words.alias("added"))
    expanded = skew_join(pairs, materialize(expansions, "expansions"), [QUERY])
    return expanded.withColumn(QUERY, concat_ws(" ", QUERY, "added")).select(
        *pairs.columns
    )


def _get_most_frequent_tokens(pairs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each title stem's most frequent token, which unlike the stem is usable in a query."""
    titles = pairs.select(
        col("product_title").alias("text"), lit(1).alias("copies")
    ).distinct()
    top_token = min_by("token", struct(-col("occurrences"), "token")).alias(
        "product_word"
    )
    return (
        build_stem_vocabulary(titles, analyzer)
        .groupBy(col("stem").alias("product_term"))
        .agg(top_token)
    )


def _build_synonym_evidence(relevant_pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the unmatched query terms and unmatched title terms of each distinct relevant pair."""
    analyzer = catalog.analyzer
    pairs = relevant_pairs.select(PRODUCT, QUERY, "product_title").dropna().distinct()
    terms = spread(pairs, like=relevant_pairs).select(
        PRODUCT,
        remove_empty_tokens(analyzer.terms(QUERY)).alias("query_terms"),
        remove_empty_tokens(analyzer.terms("product_title")).alias("title_terms"),
    )
    terms = materialize(
        terms.withColumn("pair", monotonically_increasing_id()), "pair-terms"
    )
    term = explode(array_except("query_terms", "title_terms")).alias("term")
    catalog_terms = _get_catalog_terms(
        catalog, materialize_for_join(terms.select(PRODUCT).distinct(), "products")
    )
    unmatched = skew_join(
        terms.select("pair", PRODUCT, term), catalog_terms, [PRODUCT, "term"], "anti"
    )
    unmatched = unmatched.groupBy("pair").agg(
        collect_list("term").alias("missed_terms")
    )
    title_only_terms = array_except("title_terms", "query_terms").alias("spare_terms")
    evidence = skew_join(terms, unmatched, ["pair"])
    evidence = evidence.select(PRODUCT, "title_terms", "missed_terms", title_only_terms)
    return materialize(evidence, "synonym-evidence")


def _get_catalog_terms(catalog: Catalog, products: DataFrame) -> DataFrame:
    """Return every ``term`` in the descriptions and attribute values of the given products."""
    analyzer = catalog.analyzer
    catalog_rows = spread(skew_join(catalog.rows, products, [PRODUCT], "semi"))
    terms = array_union(
        *(analyzer.terms(TEXT_COLUMNS[field]) for field in CATALOG_FIELDS)
    )
    product_terms = catalog_rows.select(PRODUCT, terms.alias("terms")).select(
        PRODUCT, explode("terms")
    )
    if catalog.long:
        product_terms = product_terms.union(
            catalog.long.terms(analyzer).select(PRODUCT, "term")
        )
    return product_terms.toDF(PRODUCT, "term")


def _wilson_lower_bound(share: Column, n: Column, z: float = 1.96) -> Column:
    """Return the Wilson (1927) lower bound for a proportion of ``n`` trials (95% by default)."""
    margin = z * sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) - margin) / (1 + z * z / n)
