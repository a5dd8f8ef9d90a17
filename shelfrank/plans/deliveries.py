"""Queries that parse and validate the raw lines of a CSV delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators.reports import union_with_label
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.delivery import Delivery


def _validate_delivery(shop: ShopDataset, *feeds: str) -> Delivery:
    """Validate the given feeds (all by default) and quarantine rejected lines."""
    lines = shop.table("csv_lines")
    delivery = Delivery.from_lines(
        lines.filter(col("feed").isin(*feeds)) if feeds else lines
    )
    shop.quarantine.add("lines", delivery.rejected())
    return delivery


def read_pairs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the judged and unjudged pairs from the delivery, with all columns as strings."""
    feeds = ("train", "test")
    delivery = _validate_delivery(ShopDataset(spark, data_dir), *feeds)
    return union_with_label({feed: delivery.records(feed) for feed in feeds}, "feed")


def read_attributes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the attribute values from the delivery."""
    return _validate_delivery(ShopDataset(spark, data_dir), "attributes").records(
        "attributes"
    )


def read_descriptions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product descriptions from the delivery."""
    return _validate_delivery(ShopDataset(spark, data_dir), "descriptions").records(
        "descriptions"
    )


def validate_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid line counts and rejection reasons per file."""
    return _validate_delivery(ShopDataset(spark, data_dir)).report()
