"""TF-IDF vectors as standalone tables, for inspection and downstream tools."""

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    rtrim,
    sha2,
    size,
    struct,
    when,
)

from shelfrank.columns import CATALOG_FIELDS, PRODUCT, QUERY, TEXT_COLUMNS
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.text import WHITESPACE, null_to_empty
from shelfrank.functions.vectors import (
    count_buckets,
    densify,
    to_sparse_ml,
    compute_tfidf,
)
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import compare_texts, vectorize_catalog
from shelfrank.operators.idf import (
    Idf,
    explode_by_field,
    count_documents,
    count_pair_texts,
    with_idf,
)
from shelfrank.operators.reports import descending, top_k_per_group
from shelfrank.operators.skew import skew_join, spread
from shelfrank.sources.scratch import materialize

VECTOR_COLUMNS = {field: f"{column}_tfidf" for field, column in TEXT_COLUMNS.items()}


def distinct_texts(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the distinct texts in each ``field`` of the pairs.

    Each row has a ``text_id`` (the text's SHA-256), a document count ``n_rows``, an ``is_blank``
    flag, the hashed terms in ``buckets`` and their counts in ``repeats``. Catalog texts are
    deduplicated by ``text_id``, and long attribute texts are never concatenated.
    """
    analyzer = catalog.analyzer
    product_counts = catalog.demand(pairs)
    default_repeats = array_repeat(lit(1).cast("bigint"), size("buckets"))
    is_blank = (rtrim("text", lit(WHITESPACE)) == "").alias("is_blank")
    key_cols = [sha2("text", 256).alias("text_id"), is_blank]
    pair_texts = (
        spread(count_pair_texts(pairs, catalog.rows, product_counts), like=pairs)
        .select("field", *key_cols, analyzer.buckets("text").alias("buckets"), "n_rows")
        .withColumn("repeats", default_repeats)
    )

    default_buckets = lit(analyzer.missing_text_buckets).cast("array<int>")
    field_structs = {
        field: struct(
            null_to_empty(TEXT_COLUMNS[field]).alias("text"),
            coalesce(f"{field}_buckets", default_buckets).alias("buckets"),
        )
        for field in CATALOG_FIELDS
    }
    is_attributes = col("field") == "attributes"
    repeats = coalesce(when(is_attributes, col("attributes_repeats")), default_repeats)
    product_texts = (
        skew_join(product_counts, catalog.rows, [PRODUCT])
        .select(
            PRODUCT,
            "n_rows",
            "attributes_repeats",
            explode_by_field(field_structs, "part"),
        )
        .select("*", "part.*")
        .select(
            PRODUCT, "field", *key_cols, "buckets", repeats.alias("repeats"), "n_rows"
        )
    )
    if catalog.long:
        long_text_ids = catalog.long.identities().toDF(
            PRODUCT, "long_text_id", "long_is_blank"
        )
        product_texts = skew_join(product_texts, long_text_ids, [PRODUCT]).withColumns(
            {
                name: coalesce(when(is_attributes, col(f"long_{name}")), name)
                for name in ("text_id", "is_blank")
            }
        )
    product_texts = product_texts.groupBy("field", "text_id", "is_blank").agg(
        F.sum("n_rows").alias("n_rows"),
        *(first(name).alias(name) for name in ("buckets", "repeats")),
    )
    return materialize(pair_texts.unionByName(product_texts), "distinct-texts")


def _build_idf_table(texts: DataFrame) -> DataFrame:
    """Compute IDF from ``distinct_texts`` output, with at most one row per field and bucket."""
    return with_idf(count_documents(texts, col("buckets"))).select(
        "field", "bucket", "idf"
    )


def compute_tfidf_weights(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Compute ``term_count`` and TF-IDF ``weight`` per text and bucket of ``distinct_texts``."""
    entries = explode(count_buckets("buckets", n_buckets, "repeats"))
    counts = texts.select("field", "text_id", entries.alias("bucket", "term_count"))
    weight = (col("term_count") * col("idf")).alias("weight")
    joined = counts.join(broadcast(_build_idf_table(texts)), ["field", "bucket"])
    return joined.select(*counts.columns, weight)


def audit_zero_vectors(texts: DataFrame) -> DataFrame:
    """Count ``distinct_texts`` documents by cause of an uninformative vector (``normal`` if none).

    A zero vector has cosine 1 with everything, and two missing texts match perfectly.
    """
    zero_idf_buckets = _build_idf_table(texts).filter("idf = 0").groupBy("field")
    zero_idf_buckets = zero_idf_buckets.agg(collect_list("bucket").alias("weightless"))
    cause = (
        when(col("text_id") == sha2(lit(""), 256), "empty_text")
        .when(col("is_blank"), "no_tokens")
        .when(size("buckets") == 0, "only_stop_words")
        .when(array_size(array_except("buckets", "weightless")) == 0, "zero_idf")
        .otherwise("normal")
    )
    return (
        texts.join(broadcast(zero_idf_buckets), "field", "left")
        .groupBy("field", cause.alias("cause"))
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("texts"))
        .withColumn(
            "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("field"))
        )
    )


def compute_idf_drift(
    train_counts: DataFrame, test_counts: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` shared buckets per field whose IDF differs most between train and test."""

    def with_prefixed_idf(counts: DataFrame, prefix: str) -> DataFrame:
        renames = {column: f"{prefix}_{column}" for column in ("doc_freq", "idf")}
        return with_idf(counts).drop("n_rows").withColumnsRenamed(renames)

    joined = with_prefixed_idf(train_counts, "train").join(
        with_prefixed_idf(test_counts, "test"), ["field", "bucket"]
    )
    joined = joined.withColumn("shift", col("test_idf") - col("train_idf"))
    top_k = top_k_per_group(
        joined, ["field"], [descending(F.abs("shift"), 9), "bucket"], k
    )
    metric_cols = ("train_doc_freq", "test_doc_freq", "train_idf", "test_idf", "shift")
    return top_k.select("field", "bucket", "place", *metric_cols)


def with_tfidf_columns(
    pairs: DataFrame, catalog: Catalog, idf: Idf, dense: bool = False
) -> DataFrame:
    """Add a ``pyspark.ml`` vector column ``<text column>_tfidf`` for each text field.

    Catalog vectors are converted before the join, so only missing texts need conversion after it.
    """
    vectors = {
        name: to_sparse_ml(col(f"{field}_weights"), catalog.analyzer.n_buckets)
        for field, name in VECTOR_COLUMNS.items()
    }
    catalog_vectors = {
        VECTOR_COLUMNS[field]: vectors[VECTOR_COLUMNS[field]]
        for field in CATALOG_FIELDS
    }
    vectors |= {
        name: coalesce(name, vector) for name, vector in catalog_vectors.items()
    }
    vectorized = vectorize_catalog(catalog, idf)
    compared = compare_texts(
        pairs,
        replace(vectorized, rows=vectorized.rows.withColumns(catalog_vectors)),
        idf,
    )
    columns = [
        (densify(vector) if dense else vector).alias(name)
        for name, vector in vectors.items()
    ]
    return compared.select(*pairs.columns, *columns)


def build_dense_query_vectors(
    pairs: DataFrame, descriptions: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return each distinct query with its TF-IDF weights as a dense array in ``vector``."""
    queries = count_pair_texts(pairs, descriptions).filter(col("field") == "query")
    queries = spread(queries, like=pairs).withColumn(
        "buckets", analyzer.buckets("text")
    )
    queries = materialize(queries.withColumnRenamed("text", QUERY), "queries")
    idf = Idf.from_counts(count_documents(queries, col("buckets")), analyzer.n_buckets)
    vectorized = queries.withColumn(
        "sparse", compute_tfidf("buckets", idf.weights("query"))
    )
    dense = vector_to_array(to_sparse_ml(col("sparse.weights"), analyzer.n_buckets))
    return vectorized.select(QUERY, dense.alias("vector"))


def describe_dense_vectors(vectors: DataFrame) -> DataFrame:
    """Return each dense vector's size, non-zero count, weight sum and index of its first maximum."""
    summary = vectors.select(
        QUERY,
        size("vector").alias("size"),
        array_remove("vector", 0.0).alias("weights"),
        (array_position("vector", array_max("vector")) - 1)
        .cast("int")
        .alias("top_position"),
    )
    weight_sum = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight)
    return summary.select(
        QUERY,
        "size",
        size("weights").alias("non_zero"),
        weight_sum.alias("weight_sum"),
        "top_position",
    )
