"""Queries that score, rank and retrieve products for the unjudged search queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.jobs import batch, release
from shelfrank.models.explanation import Explainer
from shelfrank.operators import ranking
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import (
    select_feature_columns,
    featurize,
    materialize_features,
)
from shelfrank.operators.idf import Idf
from shelfrank.operators.reports import union_with_label
from shelfrank.operators.retrieval import DescriptionIndex, get_head_queries
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.delivery import unpack_lines


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: train on all judged pairs and write the unjudged pairs' scores as CSV."""
    shop = ShopDataset(spark, data_dir)
    input_paths = (
        shop.path("train_pairs"),
        shop.path("test_pairs"),
        *shop.catalog_paths,
    )
    return batch.train_and_predict(
        spark, *input_paths, shop.output("scores"), shop.settings
    ).predictions


def predict_from_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack a raw delivery into one CSV directory per feed and run the main job on it."""
    shop = ShopDataset(spark, data_dir)
    feed_paths = unpack_lines(shop.table("csv_lines"), shop.output("delivery"))
    settings = replace(shop.settings, input_format="csv", allow_lost_feeds=True)
    result = batch.train_and_predict(
        spark, **feed_paths, output=shop.output("scores"), settings=settings
    )
    return result.predictions


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then score the unjudged pairs using only the saved artifacts."""
    shop = ShopDataset(spark, data_dir)
    model_path = shop.output("model")
    scores_path = shop.output("scores")
    batch.train_model(
        spark, shop.path("train_pairs"), *shop.catalog_paths, model_path, shop.settings
    )
    return batch.score_pairs(
        spark, model_path, shop.path("test_pairs"), *shop.catalog_paths, scores_path
    )


def tune_and_release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and release the boosted trees, then score the unjudged pairs using only the release."""
    shop = ShopDataset(spark, data_dir)
    release_path = shop.output("release")
    catalog_paths = shop.catalog_paths
    settings = replace(shop.settings, quarantine=None)
    release.release_model(
        spark, shop.path("train_pairs"), *catalog_paths, release_path, settings
    )
    test_path = shop.path("test_pairs")
    scores_path = shop.output("scores")
    return release.predict_with_release(
        spark, release_path, test_path, *catalog_paths, scores_path
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the saved boosted model's scores into a base value and 12 feature contributions."""
    shop = ShopDataset(spark, data_dir)
    bundle = shop.saved_bundle(boosted=True)
    feature_sets = shop.per_pair_set(
        lambda pairs: featurize(pairs, shop.catalog, bundle.idf)
    )
    feature_sets = {
        "train": materialize_features(feature_sets["train"]),
        "test": select_feature_columns(feature_sets["test"]),
    }
    explanations = Explainer.fit(bundle.boosted, feature_sets["train"]).explain(
        union_with_label(feature_sets)
    )
    return explanations.select(
        "pair_set", "id", PRODUCT, "score", "base", "contributions"
    )


def _score_with_linear_model(shop: ShopDataset) -> DataFrame:
    return shop.linear_bundle().score(shop.unjudged, shop.catalog)


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidate products per query by linear model score."""
    return ranking.rank_candidates(
        _score_with_linear_model(ShopDataset(spark, data_dir)), "linear_score"
    )


def poorly_served_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries whose top candidate scores below the middle grade."""
    return ranking.find_poorly_served_queries(
        _score_with_linear_model(ShopDataset(spark, data_dir)), "linear_score"
    )


def _build_description_index(shop: ShopDataset) -> DescriptionIndex:
    catalog = Catalog.of_descriptions(shop.descriptions, shop.analyzer)
    return DescriptionIndex.build(catalog, Idf.fit(shop.judged, catalog))


def retrieve_for_head_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the exact 10 nearest descriptions for each of the 100 most frequent queries."""
    shop = ShopDataset(spark, data_dir)
    return _build_description_index(shop).search(get_head_queries(shop.unjudged))


def approx_retrieve_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve up to 10 descriptions per query using approximate nearest neighbor search."""
    shop = ShopDataset(spark, data_dir)
    queries = shop.unjudged.select(QUERY).dropna().distinct()
    return _build_description_index(shop).search_approximately(queries)
