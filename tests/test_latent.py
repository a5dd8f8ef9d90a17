"""Check that the latent space matches a full SVD and processes a product's texts once per pass."""

import numpy as np

from shelfrank.columns import FIELDS
from shelfrank.functions.analyzer import Analyzer
from shelfrank.models import latent
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import compare_texts
from shelfrank.operators.idf import Idf
from shelfrank.sources.scratch import materialize


def test_fit_deduplicates_product_texts_and_matches_full_svd(spark, monkeypatch):
    texts = [(0, "a red garden hose"), (1, "steel nails for wood"), (2, None)]
    descriptions_df = spark.createDataFrame(
        texts, "product_uid int, product_description string"
    )
    catalog = Catalog.of_descriptions(descriptions_df, Analyzer(frozenset({"a"}), 64))
    queries = ["red hose", "nails", "a", None, "wood wood glue"]
    pairs = [(i % 4, f"title{i % 4}", queries[i % 5]) for i in range(203)]
    schema = "product_uid int, product_title string, search_term string"
    pairs_df = spark.createDataFrame(pairs, schema).coalesce(1)
    idf = Idf.fit(pairs_df, catalog)
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(latent, "materialize", materialize_spy)
    axes = latent.LatentSpace.fit(pairs_df, catalog, idf, rank=4, passes=3).axes
    assert [df.count() for df in materialized_dfs] == [4]

    matrix = np.zeros((len(pairs), 64))
    columns = [
        f"{field}_{suffix}" for field in FIELDS for suffix in ("weights", "square")
    ]
    for dense, row in zip(
        matrix, compare_texts(pairs_df, catalog, idf).select(columns).collect()
    ):
        for field in FIELDS:
            for bucket, weight in row[f"{field}_weights"].items():
                dense[bucket] += weight and weight / np.sqrt(row[f"{field}_square"])
    svd_axes = np.linalg.svd(matrix)[2][:4]
    np.testing.assert_allclose(axes @ axes.T, svd_axes.T @ svd_axes, atol=1e-8)
