"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.shop import ShopDataset
from shelfrank.streaming.ingest import CsvIngestJob, DescriptionTermsJob
from shelfrank.streaming.live_error import DailyRmseJob, requests_and_votes
from shelfrank.streaming.scoring import LatestScoresJob, RequestScoresJob
from shelfrank.streaming.traffic import HourlyMatchRatesJob, QueryIdfJob


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live request with the saved linear and boosted models."""
    shop = ShopDataset(spark, data_dir)
    job = RequestScoresJob(
        spark, shop.output("stream"), shop.saved_bundle(boosted=True), shop.catalog
    )
    return job.catch_up(shop.stream("pair_requests"))


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serving table with the latest linear model score per query and product."""
    shop = ShopDataset(spark, data_dir)
    job = LatestScoresJob(
        spark, shop.output("stream"), shop.saved_bundle(boosted=False), shop.catalog
    )
    return job.catch_up(shop.stream("pair_requests"))


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved linear model's RMSE against rater votes, grouped by vote date."""
    shop = ShopDataset(spark, data_dir)
    job = DailyRmseJob(
        spark, shop.output("stream"), shop.saved_bundle(boosted=False), shop.catalog
    )
    events = requests_and_votes(
        shop.stream("pair_requests"), shop.stream("request_grades")
    )
    return job.catch_up(events)


def stream_query_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequencies and IDF for the terms in all live queries."""
    shop = ShopDataset(spark, data_dir)
    job = QueryIdfJob(spark, shop.output("stream"), shop.analyzer)
    return job.catch_up(shop.stream("pair_requests"))


def stream_hourly_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly title matches, missing descriptions and late arrivals for live requests."""
    shop = ShopDataset(spark, data_dir)
    job = HourlyMatchRatesJob(spark, shop.output("stream"), shop.descriptions)
    return job.catch_up(shop.stream("pair_requests"))


def stream_description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog change stream and return each product's hashed description terms."""
    shop = ShopDataset(spark, data_dir)
    job = DescriptionTermsJob(
        spark, shop.output("stream"), shop.analyzer, shop.descriptions
    )
    return job.catch_up(shop.stream("description_updates"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files and report what was loaded into each feed's table."""
    shop = ShopDataset(spark, data_dir)
    return CsvIngestJob(spark, shop.output("stream")).catch_up(shop.stream("csv_lines"))
