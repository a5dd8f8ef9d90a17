"""Maintenance jobs for a deployed model: delivery validation, catalog updates and retraining."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.errors import BadInputError
from shelfrank.jobs.inputs import Inputs, Settings
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.retraining import run_champion_challenger
from shelfrank.sources.delivery import FEED_COLUMNS, Delivery
from shelfrank.sources.files import Location
from shelfrank.sources.sinks import Quarantine, write_table
from shelfrank.sources.tables import read_table
from shelfrank.stores.descriptions import DescriptionStore
from shelfrank.stores.judgments import graded_requests


def validate_delivery(spark: SparkSession, delivery: str, quarantine: str) -> DataFrame:
    """Validate the CSV files in a delivery directory with one subdirectory per feed."""
    feed_dirs = {feed: Location(spark, delivery) / feed for feed in FEED_COLUMNS}
    existing_dirs = {
        feed: str(path) for feed, path in feed_dirs.items() if path.exists()
    }
    if not existing_dirs:
        raise BadInputError(f"{delivery} has none of the subfolders {list(feed_dirs)}")
    parsed_delivery = Delivery.from_files(spark, existing_dirs)
    Quarantine(quarantine).add("lines", parsed_delivery.rejected())
    return parsed_delivery.report()


def update_descriptions(
    spark: SparkSession,
    descriptions: str,
    updates: str,
    store: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge a change feed into the description store and write the current snapshot as a table.

    ``descriptions`` is the export used for the initial load. Feeds may overlap or be replayed.
    """
    inputs = Inputs(spark, settings, descriptions=descriptions)
    description_store = DescriptionStore(spark, store)
    description_store.load_export(inputs.feeds["descriptions"])
    updates_df = read_table(spark, updates, "description_updates")
    description_store.merge(updates_df, inputs.quarantine.run, inputs.quarantine)
    return write_table(description_store.read(), output)


def retrain(
    spark: SparkSession,
    model: str,
    train: str,
    requests: str,
    grades: str,
    attributes: str,
    descriptions: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Retrain with newly labeled requests and save a new model version if it performs better."""
    champion = ModelBundle.load(spark, model)
    inputs = Inputs(
        spark, settings, train=train, attributes=attributes, descriptions=descriptions
    )
    new_pairs = graded_requests(
        read_table(spark, requests, "pair_requests"),
        read_table(spark, grades, "request_grades"),
    )
    result = run_champion_challenger(
        champion, inputs.judged, new_pairs, inputs.catalog(champion.analyzer)
    )
    if result.chosen is not champion:
        result.chosen.save(spark, model)
    return result.report
