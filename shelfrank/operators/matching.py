"""Analyze literal term matching: hit rates per attribute and alternative matching rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count_if,
    covar_pop,
    exists,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfrank.columns import (
    CATALOG_FIELDS,
    LABEL,
    PAIR_FIELDS,
    PRODUCT,
    PRODUCT_FIELDS,
    QUERY,
    TEXT_COLUMNS,
)
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.text import (
    remove_empty_tokens,
    null_to_empty,
    split_query,
    count_term_hits,
)
from shelfrank.operators.attributes import MAX_JOINED_BYTES
from shelfrank.operators.catalog import CatalogText
from shelfrank.operators.features import match_terms
from shelfrank.operators.reports import fill_missing_groups
from shelfrank.operators.skew import skew_join, spread
from shelfrank.operators.substrings import word_id, find_words_containing, explode_words
from shelfrank.sources.scratch import materialize

MAX_SCANNED_VALUES = 2_000


def compute_attribute_hit_rates(
    pairs: DataFrame,
    attributes: DataFrame,
    max_scanned_values: int = MAX_SCANNED_VALUES,
) -> DataFrame:
    """Compute how often a value contains a token from a query for its product, per attribute name.

    Both sides are pre-aggregated to distinct rows with counts, which are multiplied to get the
    number of comparisons. Hits are found by scanning the product's values for each query. Products
    with more than ``max_scanned_values`` values or very long text use an inverted index instead.
    """
    name = null_to_empty("name").alias("attribute_name")
    values = attributes.dropna(subset=[PRODUCT, "value"]).groupBy(
        PRODUCT, name, "value"
    )
    values = values.agg(F.count("*").alias("value_rows"))
    values = materialize(
        values.withColumn("value_id", monotonically_increasing_id()), "values"
    )
    tokens = array_distinct(remove_empty_tokens(split_query(QUERY))).alias("pieces")
    queries = pairs.dropna(subset=PRODUCT).groupBy(PRODUCT, QUERY).count()
    queries = queries.select(PRODUCT, tokens, col("count").alias("pair_rows"))

    is_long = F.sum(octet_length("value")) > MAX_JOINED_BYTES
    is_oversized = ((F.count("*") > max_scanned_values) | is_long).alias("is_crowded")
    oversized = values.groupBy(PRODUCT).agg(is_oversized).filter("is_crowded")
    if oversized.isEmpty():
        matches = _match_by_scan(queries, values)
    else:
        oversized = materialize(oversized, "crowded-products")
        matches = _match_by_scan(
            queries, skew_join(values, oversized, [PRODUCT], "anti")
        ).union(
            _match_by_index(
                *(
                    skew_join(df, oversized, [PRODUCT], "semi")
                    for df in (queries, values)
                )
            )
        )

    total = F.sum(col("pair_rows") * col("value_rows"))
    pair_counts = pairs.groupBy(PRODUCT).agg(F.count("*").alias("pair_rows"))
    value_counts = values.groupBy(PRODUCT, "attribute_name").agg(
        F.sum("value_rows").alias("value_rows")
    )
    return (
        skew_join(value_counts, pair_counts, [PRODUCT], "inner")
        .groupBy("attribute_name")
        .agg(F.count("*").alias("products"), total.alias("comparisons"))
        .join(
            matches.groupBy("attribute_name").agg(total.alias("hits")),
            "attribute_name",
            "left",
        )
        .fillna({"hits": 0})
        .withColumn("hit_rate", col("hits") / col("comparisons"))
    )


def _match_by_scan(queries: DataFrame, values: DataFrame) -> DataFrame:
    attribute_list = collect_list(
        struct("attribute_name", "value", "value_rows")
    ).alias("facts")
    matches = F.filter(
        "facts",
        lambda attr: exists("pieces", lambda token: attr["value"].contains(token)),
    )
    return (
        skew_join(
            queries, values.groupBy(PRODUCT).agg(attribute_list), [PRODUCT], "inner"
        )
        .select("pair_rows", inline(matches))
        .select("attribute_name", "pair_rows", "value_rows")
    )


def _match_by_index(queries: DataFrame, values: DataFrame) -> DataFrame:
    """Match queries to values by index, counting each match once at its shortest shared token.

    Deduplication depends only on the preceding tokens in length order, so rows with the same prefix
    are pre-aggregated. The shortest tokens match the most rows but have the fewest prefixes.
    """

    def aggregate_by_prefix(
        df: DataFrame, prefix_col: str, count_col: str, *keys: str
    ) -> DataFrame:
        sort_keys = transform(
            "pieces", lambda token: struct(length(token), token.alias("piece"))
        )
        counts = (
            df.withColumn("pieces", sort_array(sort_keys)["piece"])
            .select("*", posexplode("pieces").alias("index", "piece"))
            .groupBy(
                PRODUCT,
                *keys,
                "piece",
                F.slice("pieces", 1, col("index")).alias(prefix_col),
            )
            .agg(F.sum(count_col).alias(count_col))
        )
        return materialize(
            counts.withColumn(f"{prefix_col}_id", xxhash64(prefix_col)), "prefixes"
        )

    query_prefixes = aggregate_by_prefix(queries, "asked_before", "pair_rows")
    tokens = materialize(query_prefixes.select(PRODUCT, "piece").distinct(), "pieces")
    keys = values.drop("value").columns
    words = values.select(*keys, explode_words(col("value")))
    word_hits = find_words_containing(words, tokens, "piece")
    value_hits = skew_join(
        words.select(*keys, word_id()), word_hits, [PRODUCT, "word_id"], "inner"
    )
    value_hits = value_hits.groupBy(*keys).agg(collect_set("piece").alias("pieces"))
    value_prefixes = aggregate_by_prefix(
        value_hits, "held_before", "value_rows", "attribute_name"
    )
    return (
        skew_join(spread(query_prefixes), value_prefixes, [PRODUCT, "piece"], "inner")
        .filter(~arrays_overlap("asked_before", "held_before"))
        .select("attribute_name", "pair_rows", "value_rows")
    )


def compare_term_hit_variants(
    labeled: DataFrame, catalog: CatalogText, analyzer: Analyzer
) -> DataFrame:
    """Correlate three hit count variants with the label for each product field.

    ``raw`` is the existing feature, ``any_case`` ignores case, and ``whole_term`` compares stems.
    """

    def analyze_fields(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
        term_cols = {
            f"{f}_terms": remove_empty_tokens(analyzer.terms(TEXT_COLUMNS[f]))
            for f in fields
        }
        lower_cols = {f"{f}_lower": lower(TEXT_COLUMNS[f]) for f in fields}
        return df.withColumns(term_cols | lower_cols)

    counts = {field: _count_hits_by_variant(field) for field in PRODUCT_FIELDS}
    lower_tokens = split_query(f"lower({QUERY})")
    lookups = {}
    if long_attrs := catalog.long:
        lookups["any_case"] = long_attrs.substrings(lower_tokens, lower("value"))
        lookups["whole_term"] = long_attrs.whole_terms(
            remove_empty_tokens(analyzer.terms(QUERY)), analyzer
        )
        for variant in lookups:
            counts["attributes"][variant] = greatest(
                counts["attributes"][variant], variant
            )

    pairs = analyze_fields(spread(labeled), PAIR_FIELDS).withColumn(
        "lower_pieces", lower_tokens
    )
    products = materialize(
        analyze_fields(catalog.rows, CATALOG_FIELDS), "catalog-terms"
    )
    variants = [
        struct(
            lit(field).alias("field"),
            lit(variant).alias("variant"),
            count.alias("hits"),
        )
        for field in PRODUCT_FIELDS
        for variant, count in counts[field].items()
    ]
    matched = match_terms(pairs, CatalogText(products, catalog.long), lookups)
    hits = matched.select(LABEL, inline(array(*variants)))
    hits = fill_missing_groups(
        hits, field=PRODUCT_FIELDS, variant=list(counts["title"])
    )
    return hits.groupBy("field", "variant").agg(
        zeroifnull(F.sum("hits")).alias("total_hits"),
        count_if(col("hits") > 0).alias("rows_with_hit"),
        _safe_correlation("hits", LABEL).alias("correlation"),
    )


def _count_hits_by_variant(field: str) -> dict[str, Column]:
    matched_terms = F.filter(
        "query_terms", lambda term: array_contains(f"{field}_terms", term)
    )
    return {
        "raw": col(f"{field}_hits"),
        "any_case": count_term_hits("lower_pieces", null_to_empty(f"{field}_lower")),
        "whole_term": size(matched_terms),
    }


def _safe_correlation(x: str, y: str) -> Column:
    """Compute Pearson correlation, returning null instead of failing on a constant column."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
