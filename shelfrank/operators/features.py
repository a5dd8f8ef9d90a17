"""Compute the twelve features comparing a query to a product's title, description and attributes.

Queries and titles are vectorized and compared within their partitions, while catalog text is
vectorized once per product. The join to the catalog is the only shuffle of the pairs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    when,
)

from shelfrank.columns import (
    CATALOG_FIELDS,
    FEATURE_VECTOR,
    FEATURES,
    LABEL,
    PAIR_FIELDS,
    PRODUCT,
    PRODUCT_FIELDS,
    QUERY,
    TEXT_COLUMNS,
)
from shelfrank.functions.text import split_query, count_term_hits
from shelfrank.functions.vectors import (
    SIMILARITY_FUNCTIONS,
    constant_vector,
    cosine,
    inner_product,
    compute_tfidf,
)
from shelfrank.operators.attributes import LongTextLookup
from shelfrank.operators.catalog import (
    Catalog,
    CatalogText,
    fill_missing_text,
    has_long_attributes,
)
from shelfrank.operators.idf import Idf
from shelfrank.operators.skew import spread
from shelfrank.sources.scratch import materialize, use_small_arrow_batches

# Dot product and squared norm columns from ``compare_texts`` for each product field's similarities.
_SUM_COLUMNS = {
    field: (f"{field}_dot", "query_square", f"{field}_square")
    for field in PRODUCT_FIELDS
}


def featurize(
    pairs: DataFrame,
    catalog: Catalog,
    idf: Idf | None = None,
    keep: Sequence[str] = (),
    zero_cosine: float = 1.0,
) -> DataFrame:
    """Add the twelve features, returning one row per pair and product description.

    IDF weights are fitted on the pairs unless ``idf`` is provided. ``keep`` lists additional
    ``compare_texts`` columns to include. ``zero_cosine`` is the cosine similarity to use for a zero
    vector, such as that of a query containing only stop words.
    """
    measures = SIMILARITY_FUNCTIONS | {"cosine": partial(cosine, if_zero=zero_cosine)}
    pair_counts = None if idf else catalog.demand(pairs)
    df = compare_texts(
        pairs, catalog, idf or Idf.fit(pairs, catalog, pair_counts), pair_counts
    )
    similarities = {
        f"{field}_{measure}": similarity_fn(*sum_cols)
        for field, sum_cols in _SUM_COLUMNS.items()
        for measure, similarity_fn in measures.items()
    }
    return df.withColumns(similarities).select(*pairs.columns, *FEATURES, *keep)


def compute_field_similarities(
    pairs: DataFrame, catalog: Catalog, idf: Idf
) -> DataFrame:
    """Return the three similarities, dot product and squared norms per row and product field."""
    field_structs = [
        expr(
            f"struct('{field}' AS field, {dot} AS dot, {query_sq} AS qq, {doc_sq} AS dd)"
        )
        for field, (dot, query_sq, doc_sq) in _SUM_COLUMNS.items()
    ]
    df = compare_texts(pairs, catalog, idf).select("id", inline(array(*field_structs)))
    return df.withColumns(
        {
            name: measure("dot", "qq", "dd")
            for name, measure in SIMILARITY_FUNCTIONS.items()
        }
    )


def match_terms(
    pairs: DataFrame,
    catalog: CatalogText,
    lookups: Mapping[str, LongTextLookup] | None = None,
    pair_counts: DataFrame | None = None,
) -> DataFrame:
    """Join the catalog and add the query tokens (``pieces``) and match counts (``<field>_hits``).

    If the catalog has long attribute texts, any additional ``lookups`` are also run against them.
    """
    pairs = fill_missing_text(pairs)
    tokens = split_query(QUERY)
    hits = {
        field: count_term_hits("pieces", col(TEXT_COLUMNS[field]))
        for field in PRODUCT_FIELDS
    }
    if long_attrs := catalog.long:
        lookups = {
            "long_hits": long_attrs.substrings(tokens, col("value")),
            **(lookups or {}),
        }
        pairs = long_attrs.look_up(pairs, lookups)
        hits["attributes"] = greatest(hits["attributes"], col("long_hits").cast("int"))
    pairs = pairs.withColumn("pieces", tokens).withColumn("title_hits", hits["title"])
    return catalog.attach(pairs, pair_counts).withColumns(
        {f"{f}_hits": hits[f] for f in CATALOG_FIELDS}
    )


def compare_texts(
    pairs: DataFrame, catalog: Catalog, idf: Idf, pair_counts: DataFrame | None = None
) -> DataFrame:
    """Compute the intermediate feature columns, with one row per pair and product description.

    Extends the ``match_terms`` output with TF-IDF weights (``<field>_weights``) and squared norms
    (``<field>_square``) for all four fields, plus each product field's dot product with the query
    (``<field>_dot``). Spark computes and joins only the columns that the caller selects.
    """
    dot_products = {
        f: inner_product("query_weights", f"{f}_joined_weights") for f in CATALOG_FIELDS
    }
    lookups = {}
    if catalog.long:
        lookups["long_dot"] = _build_inner_product_lookup(catalog, idf)
        dot_products["attributes"] += col("long_dot")
    return (
        match_terms(
            _vectorize_pairs(pairs, catalog, idf),
            vectorize_catalog(catalog, idf),
            lookups,
            pair_counts,
        )
        .withColumns(_fill_missing_vectors(catalog, idf))
        .withColumns({f"{field}_dot": dot for field, dot in dot_products.items()})
    )


def _with_vectors(df: DataFrame, vectors: Mapping[str, Column]) -> DataFrame:
    flattened_cols = {
        f"{field}_{subfield}": col(f"{field}_vector.{subfield}")
        for field in vectors
        for subfield in ("weights", "square")
    }
    struct_cols = {f"{field}_vector": vector for field, vector in vectors.items()}
    return df.withColumns(struct_cols).withColumns(flattened_cols)


def _vectorize_pairs(pairs: DataFrame, catalog: Catalog, idf: Idf) -> DataFrame:
    """Add query and title TF-IDF vectors and their dot product.

    Both fields are stemmed, hashed and weighted in a single Python call.
    """
    vectors = {
        field: compute_tfidf(
            catalog.analyzer.buckets(TEXT_COLUMNS[field]), idf.weights(field)
        )
        for field in PAIR_FIELDS
    }
    vectorized = _with_vectors(spread(pairs), vectors)
    return vectorized.withColumn(
        "title_dot", inner_product("query_weights", "title_weights")
    )


def materialize_catalog_vectors(catalog: Catalog, idf: Idf) -> Catalog:
    """Materialize the catalog vectors for jobs that score many batches with the same weights."""
    vectorized = vectorize_catalog(catalog, idf)
    df = vectorized.rows.drop(*(f"{field}_vector" for field in CATALOG_FIELDS))
    with use_small_arrow_batches(df.sparkSession):
        return replace(vectorized, rows=materialize(df, "weighed-catalog"))


def vectorize_catalog(catalog: Catalog, idf: Idf) -> Catalog:
    """Add TF-IDF vectors to the catalog.

    The join copies ``<field>_joined_weights`` to each pair, so it is empty for long attribute text.
    """
    if catalog.weighed_by is idf:
        return catalog
    vectors = {
        "description": compute_tfidf("description_buckets", idf.weights("description")),
        "attributes": compute_tfidf(
            "attributes_buckets", idf.weights("attributes"), "attributes_repeats"
        ),
    }
    joined_weights = {
        "description_joined_weights": col("description_weights"),
        "attributes_joined_weights": when(
            has_long_attributes(), create_map()
        ).otherwise(col("attributes_weights")),
    }
    df = _with_vectors(catalog.rows, vectors).withColumns(joined_weights)
    return replace(catalog, rows=df, weighed_by=idf)


def _fill_missing_vectors(catalog: Catalog, idf: Idf) -> dict[str, Column]:
    """Return vector columns that default to the missing-text vector for unmatched products."""
    columns = {}
    for field in CATALOG_FIELDS:
        weights, norm_sq = constant_vector(
            catalog.analyzer.missing_text_buckets, idf.weights(field)
        )
        defaults = {"weights": weights, "joined_weights": weights, "square": norm_sq}
        for suffix, default in defaults.items():
            columns[f"{field}_{suffix}"] = coalesce(f"{field}_{suffix}", default)
    return columns


def _build_inner_product_lookup(catalog: Catalog, idf: Idf) -> LongTextLookup:
    """Build a lookup for the dot product of a query and a long attribute text.

    Each query term contributes its bucket's count in the text multiplied by its IDF in both fields.
    """
    idf_product = idf.weights("query") * idf.weights("attributes")
    weights = explode(
        compute_tfidf("attributes_buckets", idf_product, "attributes_repeats")[
            "weights"
        ]
    )
    buckets = catalog.rows.filter(has_long_attributes()).select(
        PRODUCT, weights.alias("probe", "worth")
    )
    return LongTextLookup(
        catalog.analyzer.buckets(QUERY), lambda probes: buckets.distinct()
    )


def feature_array() -> Column:
    """Return the twelve features as an array of doubles."""
    return array(*FEATURES).cast("array<double>")


def assemble_features(features: DataFrame) -> DataFrame:
    """Assemble the twelve features into a ``pyspark.ml`` vector column for the tree models."""
    return features.withColumn(FEATURE_VECTOR, array_to_vector(feature_array()))


def select_feature_columns(features: DataFrame, *keep: str) -> DataFrame:
    """Select the keys, the label (if present), the features and the columns in ``keep``."""
    label_cols = [LABEL] if LABEL in features.columns else []
    return features.select("id", PRODUCT, *label_cols, *FEATURES, *keep)


def materialize_features(features: DataFrame, *keep: str) -> DataFrame:
    """Materialize the ``select_feature_columns`` output so later passes skip text analysis."""
    with use_small_arrow_batches(features.sparkSession):
        return materialize(select_feature_columns(features, *keep), "features")
