"""Queries that clean, join and audit the input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import LABEL, PRODUCT, QUERY
from shelfrank.functions.splits import draw
from shelfrank.operators import attributes, audits, catalog, labels
from shelfrank.operators.holdout import with_split
from shelfrank.operators.reports import union_with_label
from shelfrank.plans.shop import ShopDataset


def parse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's numeric value or rejection reason, and quarantine invalid pairs."""
    shop = ShopDataset(spark, data_dir)
    pairs = shop.table("train_pairs")
    labels.validate_labels(pairs, shop.quarantine)
    return labels.parse_labels(pairs).select("id", "raw_relevance", "status", LABEL)


def rollup_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each product's attribute values into a single string."""
    return attributes.rollup_attributes(ShopDataset(spark, data_dir).attributes)


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the judged and unjudged pairs with their product's attribute text and description."""
    shop = ShopDataset(spark, data_dir)
    judged = labels.filter_valid_labels(shop.table("train_pairs"), shop.quarantine)
    pairs = union_with_label({"train": judged, "test": shop.unjudged})
    text_cols = ("product_title", QUERY, "product_attributes", "product_description")
    enriched = catalog.enrich_pairs(pairs, shop.attributes, shop.descriptions)
    return enriched.select("pair_set", "id", PRODUCT, *text_cols, LABEL)


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each judgment's deterministic 70/30 split assignment and its pseudorandom draw."""
    ids = ShopDataset(spark, data_dir).table("train_pairs").select("id").distinct()
    return with_split(ids.withColumn("draw", draw("id")))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows missing catalog text and rows expected from the catalog join, per pair table."""
    shop = ShopDataset(spark, data_dir)
    return union_with_label(
        {
            name: audits.catalog_coverage(pairs, shop.attributes, shop.descriptions)
            for name, pairs in {
                "train": shop.table("train_pairs"),
                "test": shop.unjudged,
            }.items()
        }
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple titles or multiple description rows."""
    shop = ShopDataset(spark, data_dir)
    return audits.find_catalog_conflicts(shop.all_pairs, shop.descriptions)


def grade_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query-product pairs that were judged more than once with conflicting grades."""
    return audits.find_grade_conflicts(ShopDataset(spark, data_dir).judged)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and queries that occur in at least 1% of unjudged pairs and so skew the IDF."""
    return audits.find_heavy_keys(ShopDataset(spark, data_dir).unjudged)
