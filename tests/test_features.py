"""Tests for TF-IDF weights, similarity measures and the feature pipeline's physical plan."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql.functions import col

from shelfrank.columns import FEATURE_VECTOR, FEATURES
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.vectors import (
    SIMILARITY_FUNCTIONS,
    inner_product,
    compute_tfidf,
)
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import assemble_features, featurize
from shelfrank.operators.tfidf import (
    distinct_texts,
    with_tfidf_columns,
    audit_zero_vectors,
)
from tests.compare import assert_same_rows, get_physical_plan

PAIRS_SCHEMA = "id int, product_uid int, product_title string, search_term string"
DESCRIPTIONS_SCHEMA = "product_uid int, product_description string"


@pytest.mark.parametrize(
    "q, d, expected",
    [
        ([0, 1, 1], [2, 0, 1, 0], (0.730297, 0.366025, 0.571429)),
        ([0, 1, 1], [], (1.0, 0.309017, 0.0)),
        ([], [], (1.0, 1.0, 1.0)),
    ],
)
def test_similarities(spark, q, d, expected):
    df = spark.createDataFrame([(q, d)], "q array<int>, d array<int>")
    df = df.select(*(compute_tfidf(name, np.ones(3)).alias(name) for name in "qd"))
    df = df.withColumn("dot", inner_product("q.weights", "d.weights"))
    input_columns = ("dot", "q.square", "d.square")
    measures = [measure(*input_columns) for measure in SIMILARITY_FUNCTIONS.values()]
    (actual,) = df.select(*measures).collect()
    assert tuple(actual) == pytest.approx(expected, abs=1e-6)


def test_identical_vectors_have_exactly_zero_distance(spark):
    rng = np.random.default_rng(1)
    bucket_rows = [(rng.integers(50, size=40).tolist(),) for _ in range(30)]
    df = spark.createDataFrame(bucket_rows, "buckets array<int>")
    df = df.select(compute_tfidf("buckets", rng.random(50) * 9).alias("v"))
    diffs = df.select(
        inner_product("v.weights", "v.weights") - col("v.square")
    ).collect()
    assert {diff for diff, in diffs} == {0.0}


def test_idf_matches_spark_ml(spark, tables, shop):
    vectors = [
        (SparseVector(20_000, dict(shop.counts(row.title))),) for row in shop.train
    ]
    idf_model = IDF(inputCol="tf", outputCol="idf").fit(
        spark.createDataFrame(vectors, ["tf"])
    )
    assert tables.train_idf.weights("title") == pytest.approx(idf_model.idf.toArray())


def test_dense_vectors_match_sparse_weights(tables, shop):
    pairs_df = tables.judged.filter(col("id") == shop.train[0].id)
    for row in with_tfidf_columns(
        pairs_df, tables.catalog, tables.train_idf, dense=True
    ).collect():
        expected = SparseVector(20_000, shop.weights.vector("query", row.search_term))
        assert isinstance(row.search_term_tfidf, DenseVector)
        assert row.search_term_tfidf.toArray() == pytest.approx(expected.toArray())


def test_feature_vector_preserves_feature_order(tables):
    for row in assemble_features(tables.train_features()).collect():
        assert list(row[FEATURE_VECTOR]) == [row[name] for name in FEATURES]


def test_term_in_every_row_has_zero_idf(spark):
    pairs_df = spark.createDataFrame(
        [(1, 1, "red deck", "decks"), (2, 2, "hose", "Deck the")], PAIRS_SCHEMA
    )
    attributes_df = spark.createDataFrame([], "product_uid int, value string")
    descriptions_df = spark.createDataFrame([(1, "deck")], DESCRIPTIONS_SCHEMA)
    analyzer = Analyzer(frozenset({"the"}))

    catalog = Catalog.build(attributes_df, descriptions_df, analyzer)
    audit_df = audit_zero_vectors(distinct_texts(pairs_df, catalog))
    assert_same_rows(
        audit_df.filter("field = 'query'"), [("query", "zero_idf", 2, 2, 1.0)]
    )

    for zero_cosine in (1.0, 0.0):
        (row,) = (
            featurize(pairs_df, catalog, zero_cosine=zero_cosine)
            .filter("id = 2")
            .collect()
        )
        assert (row.title_cosine, row.title_tanimoto) == (zero_cosine, 0.0)
        assert row.title_euclidean == pytest.approx(1 / (1 + math.log(3 / 2)))


def test_featurize_returns_no_rows_for_empty_input(tables):
    assert featurize(tables.unjudged.limit(0), tables.catalog).collect() == []


def test_featurize_joins_catalog_once(tables):
    plan = get_physical_plan(
        featurize(tables.unjudged, tables.catalog, tables.train_idf)
    )
    assert plan.count("Join ") == 1
    assert plan.count("ArrowEvalPython") == 2
    assert "BatchEvalPython" not in plan and "Exchange hashpartitioning" not in plan
