"""Queries for tokenization, stemming, feature hashing and TF-IDF weighting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.functions.text import tokenize, without_stop_words
from shelfrank.functions.vectors import sparse_entries
from shelfrank.operators import tfidf, vocabulary
from shelfrank.operators.attributes import count_attribute_terms
from shelfrank.operators.idf import compute_document_frequencies, with_idf
from shelfrank.operators.reports import union_with_label
from shelfrank.operators.skew import spread
from shelfrank.operators.spelling import correct_queries
from shelfrank.operators.synonyms import learn_synonyms
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.sinks import write_table


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each description into lowercase tokens, preserving order."""
    tokens = tokenize("product_description").alias("tokens")
    tokenized = ShopDataset(spark, data_dir).descriptions.select(PRODUCT, tokens)
    return tokenized.withColumn("token_count", size("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each unjudged pair's query and title, and count the removed tokens."""
    shop = ShopDataset(spark, data_dir)
    stop_words = shop.analyzer.stop_words
    tokenized = shop.unjudged.withColumns(
        {"query": tokenize(QUERY), "title": tokenize("product_title")}
    )
    filtered_cols = {
        f"{name}_tokens": without_stop_words(name, stop_words)
        for name in ("query", "title")
    }
    removed_count = (
        size("query") + size("title") - size("query_tokens") - size("title_tokens")
    )
    return tokenized.withColumns(filtered_cols).select(
        "id", *filtered_cols, removed_count.alias("removed")
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each description to stemmed terms, preserving order."""
    shop = ShopDataset(spark, data_dir)
    terms = shop.analyzer.terms("product_description").alias("terms")
    return spread(shop.descriptions).select(PRODUCT, terms)


def _union_all_texts(shop: ShopDataset) -> DataFrame:
    return vocabulary.union_all_texts(
        shop.all_pairs, shop.attributes, shop.descriptions
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the token-to-stem mapping for all queries and catalog texts."""
    shop = ShopDataset(spark, data_dir)
    return vocabulary.build_stem_vocabulary(_union_all_texts(shop), shop.analyzer)


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash buckets shared by multiple stems."""
    shop = ShopDataset(spark, data_dir)
    stems = vocabulary.build_stem_vocabulary(_union_all_texts(shop), shop.analyzer)
    return vocabulary.find_hash_collisions(stems, shop.analyzer)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct token and term counts per field, for sizing the hash space."""
    shop = ShopDataset(spark, data_dir)
    return vocabulary.approx_vocabulary_size(_union_all_texts(shop), shop.analyzer)


def unmatched_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query terms that appear in no product text, such as misspellings."""
    shop = ShopDataset(spark, data_dir)
    return vocabulary.find_unmatched_query_terms(_union_all_texts(shop), shop.analyzer)


def correct_query_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace out-of-vocabulary words in each distinct query with the closest catalog words."""
    shop = ShopDataset(spark, data_dir)
    return correct_queries(_union_all_texts(shop), shop.table("stop_words"))


def learn_term_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn product-term synonyms for unmatched query terms from highly graded pairs."""
    shop = ShopDataset(spark, data_dir)
    return learn_synonyms(shop.judged, shop.catalog)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's attribute terms per hash bucket."""
    shop = ShopDataset(spark, data_dir)
    return count_attribute_terms(shop.attributes, shop.analyzer)


def _compute_frequencies_by_pair_set(shop: ShopDataset) -> dict[str, DataFrame]:
    return {
        name: compute_document_frequencies(pairs, shop.catalog)
        for name, pairs in shop.pair_sets.items()
    }


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight IDF tables: one per text field, separately for the judged and unjudged pairs."""
    weights = with_idf(
        union_with_label(
            _compute_frequencies_by_pair_set(ShopDataset(spark, data_dir))
        ),
        ["pair_set", "field"],
    )
    return weights.select("pair_set", "field", "bucket", "n_rows", "doc_freq", "idf")


def idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 buckets per field whose IDF differs most between judged and unjudged pairs."""
    doc_freqs = _compute_frequencies_by_pair_set(ShopDataset(spark, data_dir))
    return tfidf.compute_idf_drift(doc_freqs["train"], doc_freqs["test"])


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF vectors for the judged pairs' distinct texts, one row per bucket."""
    shop = ShopDataset(spark, data_dir)
    texts = tfidf.distinct_texts(shop.judged, shop.catalog)
    return tfidf.compute_tfidf_weights(texts, shop.analyzer.n_buckets)


def tfidf_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each judged pair's four ``pyspark.ml`` TF-IDF vectors, and return their entries."""
    shop = ShopDataset(spark, data_dir)
    vectors = tfidf.with_tfidf_columns(shop.judged, shop.catalog, shop.train_idf)
    saved_vectors = write_table(vectors, shop.output("vectors"))
    entry_cols = [
        sparse_entries(name).alias(name) for name in tfidf.VECTOR_COLUMNS.values()
    ]
    return saved_vectors.select("id", PRODUCT, *entry_cols)


def zero_vector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs with missing text or a zero vector, which make similarities misleading."""
    shop = ShopDataset(spark, data_dir)
    texts_by_pair_set = shop.per_pair_set(
        partial(tfidf.distinct_texts, catalog=shop.catalog)
    )
    return union_with_label(
        {
            name: tfidf.audit_zero_vectors(texts)
            for name, texts in texts_by_pair_set.items()
        }
    )


def export_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each judged query's dense TF-IDF vector to a table and summarize its contents."""
    shop = ShopDataset(spark, data_dir)
    vectors = tfidf.build_dense_query_vectors(
        shop.judged, shop.descriptions, shop.analyzer
    )
    saved_vectors = write_table(
        vectors, shop.output("vectors"), row_bytes=8 * shop.analyzer.n_buckets
    )
    return tfidf.describe_dense_vectors(saved_vectors)
