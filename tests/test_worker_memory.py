"""Tests that Python worker memory overhead does not grow with batch or vocabulary size."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from shelfrank.columns import FEATURES, FIELDS, LABEL
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.vectors import compute_tfidf
from shelfrank.models.trees import fit_boosted_trees
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import (
    featurize,
    materialize_features,
    materialize_catalog_vectors,
)
from shelfrank.operators.idf import Idf
from shelfrank.operators.ranking import rank_candidates
from shelfrank.streaming.ingest import DescriptionTermsJob
from tests.compare import get_physical_plan

N_TEXTS, N_WORDS = 200, 10_000


def measure_peak_memory(func):
    """Call `func` and return its result and the peak bytes of Python and NumPy allocations."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tfidf_memory_is_bounded_for_long_texts(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, return_type: func)
    buckets = pa.array([[3, 1] * 100] * 5000 + [[], None, [2] * 70_000])
    vectors, peak_bytes = measure_peak_memory(
        lambda: compute_tfidf(buckets, np.arange(4.0))
    )
    expected = [[(1, 100.0), (3, 300.0)]] * 5000 + [[], [], [(2, 140_000.0)]]
    assert vectors.field("weights").to_pylist() == expected
    assert peak_bytes < 8 << 20


def test_stemming_memory_is_bounded_as_vocabulary_grows(spark):
    stem_tokens = Analyzer(frozenset({"the"})).terms_of_tokens.func
    code_batches = [[f"m{batch}x{row}" for row in range(2000)] for batch in range(30)]
    batches = [
        pa.array([["the", code, "hoses"] for code in codes] + [None, []])
        for codes in code_batches
    ]
    terms, peak_bytes = measure_peak_memory(lambda: list(map(stem_tokens, batches)))
    for codes, actual in zip(code_batches, terms):
        assert actual.to_pylist() == [[code, "hose"] for code in codes] + [[], []]
    assert peak_bytes < 2 << 20


@pytest.fixture
def long_texts(spark, monkeypatch):
    """Return long synthetic descriptions and patch Arrow UDFs to fail on batches over 3 MB."""
    arrow_udf = F.arrow_udf

    def make_size_limited_udf(func, return_type):
        def wrapper(*columns: pa.Array) -> pa.Array:
            if sum(column.nbytes for column in columns) > 3 << 20:
                raise MemoryError("the batch is too large")
            return func(*columns)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_size_limited_udf)
    text_expr = f"repeat(concat('m', id, ' '), {N_WORDS}) AS product_description"
    return spark.range(N_TEXTS, numPartitions=1).selectExpr(
        "id AS product_uid", text_expr
    )


def test_long_catalog_texts_are_analyzed_in_small_batches(long_texts):
    df = Catalog.of_descriptions(long_texts, Analyzer(frozenset())).rows
    assert df.select(size("description_buckets")).collect() == [(N_WORDS,)] * N_TEXTS


def test_long_descriptions_are_loaded_and_streamed_in_small_batches(
    spark, long_texts, tmp_path
):
    cdc_columns = (
        "product_uid AS update_id",
        "false AS is_removed",
        "now() AS changed_at",
    )
    updates = long_texts.selectExpr("*", *cdc_columns)
    updates_dir = str(tmp_path / "updates")
    updates.write.parquet(updates_dir)
    job = DescriptionTermsJob(
        spark, str(tmp_path / "job"), Analyzer(frozenset()), long_texts
    )
    terms = job.catch_up(spark.readStream.schema(updates.schema).parquet(updates_dir))
    actual = sorted(terms.select("update_id", "term_count").collect())
    assert actual == [(update_id, N_WORDS) for update_id in range(N_TEXTS)]


def test_long_catalog_texts_are_vectorized_in_small_batches(long_texts):
    catalog = Catalog.of_descriptions(long_texts, Analyzer(frozenset(), n_buckets=8))
    df = materialize_catalog_vectors(
        catalog, Idf(1, dict.fromkeys(FIELDS, np.zeros(8)))
    ).rows
    squared_norms = [value for (value,) in df.select("description_square").collect()]
    assert squared_norms == pytest.approx([(N_WORDS * np.log(2)) ** 2] * N_TEXTS)


def test_candidates_with_long_texts_are_scored_in_small_batches(long_texts):
    score = size(Analyzer(frozenset()).terms("product_description")) + col(
        "product_uid"
    )
    scored_df = long_texts.withColumns({"search_term": lit("hose"), "score": score})
    top_candidates = rank_candidates(scored_df, "score", k=1).collect()
    assert top_candidates == [("hose", N_TEXTS - 1, 1, N_WORDS + N_TEXTS - 1, N_TEXTS)]


def test_features_of_long_texts_are_built_in_small_batches(long_texts):
    term_count = size(Analyzer(frozenset()).terms("product_description"))
    df = long_texts.withColumns({"id": col("product_uid"), "size": term_count})
    features_df = materialize_features(
        df.withColumns(dict.fromkeys(FEATURES, col("size")))
    )
    assert (
        features_df.select(*FEATURES).collect()
        == [(N_WORDS,) * len(FEATURES)] * N_TEXTS
    )


def test_stemming_and_tfidf_share_one_python_worker_per_task(spark):
    text_exprs = [f"'hoses' AS {name}" for name in ("search_term", "product_title")]
    pairs = spark.range(3).selectExpr("id AS product_uid", *text_exprs)
    descriptions = pairs.withColumnRenamed("product_title", "product_description")
    idf = Idf(1, dict.fromkeys(FIELDS, np.zeros(8)))
    catalog = materialize_catalog_vectors(
        Catalog.of_descriptions(descriptions, Analyzer(frozenset(), 8)), idf
    )
    assert (
        get_physical_plan(featurize(pairs, catalog, idf)).count("ArrowEvalPython") == 1
    )


def test_boosting_does_not_start_second_worker_pool(spark):
    df = spark.range(3, numPartitions=1)
    fit_boosted_trees(
        df.withColumns(dict.fromkeys((LABEL, *FEATURES), col("id"))), 1, 1
    )

    def get_daemon_pid(ids: pa.Array) -> pa.Array:
        return pa.array([os.getppid()] * len(ids))

    arrow_daemon_pids = df.select(F.arrow_udf(get_daemon_pid, "long")("id")).collect()
    assert df.rdd.map(lambda _: (os.getppid(),)).collect() == arrow_daemon_pids
