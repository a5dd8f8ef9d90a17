"""Queries that build and analyze the twelve features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelfrank.columns import FEATURE_VECTOR, PRODUCT, PRODUCT_FIELDS
from shelfrank.jobs.batch import export_features
from shelfrank.models import diagnostics
from shelfrank.models.latent import LatentSpace
from shelfrank.operators import facets, features, matching, monitoring
from shelfrank.operators.catalog import CatalogText
from shelfrank.operators.reports import union_with_label
from shelfrank.operators.skew import spread
from shelfrank.plans.shop import ShopDataset


def _export_feature_table(
    shop: ShopDataset, table_name: str, judged: bool
) -> DataFrame:
    paths = (shop.path(table_name), *shop.catalog_paths, shop.output("features"))
    return export_features(shop.spark, *paths, shop.settings, judged).drop(
        FEATURE_VECTOR
    )


def featurize_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table for the judged pairs."""
    return _export_feature_table(
        ShopDataset(spark, data_dir), "train_pairs", judged=True
    )


def featurize_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table for the unjudged pairs, using IDF fitted on those pairs."""
    return _export_feature_table(
        ShopDataset(spark, data_dir), "test_pairs", judged=False
    )


def featurize_with_train_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize the unjudged pairs with the training IDF, so features are batch-independent."""
    shop = ShopDataset(spark, data_dir)
    return features.select_feature_columns(
        features.featurize(shop.unjudged, shop.catalog, shop.train_idf)
    )


def field_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three similarities and their underlying sums per judged pair and product field."""
    shop = ShopDataset(spark, data_dir)
    return features.compute_field_similarities(
        shop.judged, shop.catalog, shop.train_idf
    )


def term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the query words that appear literally in each product field, per unjudged pair."""
    shop = ShopDataset(spark, data_dir)
    catalog = CatalogText.join(shop.attributes, shop.descriptions)
    hit_cols = [f"{field}_hits" for field in PRODUCT_FIELDS]
    matched = features.match_terms(spread(shop.unjudged), catalog)
    return matched.select("id", PRODUCT, size("pieces").alias("pieces"), *hit_cols)


def term_hit_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well literal, case-insensitive and stemmed hit counts correlate with grades."""
    shop = ShopDataset(spark, data_dir)
    catalog = CatalogText.join(shop.attributes, shop.descriptions)
    return matching.compare_term_hit_variants(shop.judged, catalog, shop.analyzer)


def attribute_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each attribute type matches the unjudged queries."""
    shop = ShopDataset(spark, data_dir)
    return matching.compute_attribute_hit_rates(shop.unjudged, shop.attributes)


def match_query_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each unjudged pair's product matches the query's brand, color and material."""
    shop = ShopDataset(spark, data_dir)
    return facets.match_facets(shop.unjudged, shop.attributes)


def latent_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute query similarity to each product field in a latent space fitted on judged pairs."""
    shop = ShopDataset(spark, data_dir)
    latent_space = LatentSpace.fit(shop.judged, shop.catalog, shop.train_idf)
    return union_with_label(
        shop.per_pair_set(partial(latent_space.similarities, catalog=shop.catalog))
    ).select(
        "pair_set", "id", PRODUCT, *(f"{field}_latent" for field in PRODUCT_FIELDS)
    )


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vectors of the first 20 judged pairs by id."""
    return monitoring.preview_features(ShopDataset(spark, data_dir).train_features())


def _featurize_pair_sets(shop: ShopDataset) -> dict[str, DataFrame]:
    return shop.per_pair_set(partial(features.featurize, catalog=shop.catalog))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature summary statistics separately for the judged and unjudged pairs."""
    feature_sets = _featurize_pair_sets(ShopDataset(spark, data_dir))
    return union_with_label(
        {name: monitoring.profile_features(df) for name, df in feature_sets.items()}
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and unjudged pairs."""
    feature_sets = _featurize_pair_sets(ShopDataset(spark, data_dir))
    return monitoring.compute_feature_drift(feature_sets["train"], feature_sets["test"])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the other features and with the grade."""
    return diagnostics.feature_correlations(
        ShopDataset(spark, data_dir).train_features()
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 32 quantile bins per feature."""
    return monitoring.approx_feature_bins(ShopDataset(spark, data_dir).train_features())


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the grade distribution and how cosine similarities vary by grade."""
    return monitoring.compute_grade_distribution(
        ShopDataset(spark, data_dir).stored_train_features()
    )
