"""Queries that merge catalog changes and new grades into stored tables and models."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import PRODUCT
from shelfrank.models.retraining import run_champion_challenger
from shelfrank.operators.idf import compute_document_frequencies, with_idf
from shelfrank.operators.skew import skew_join
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.scratch import materialize
from shelfrank.stores.descriptions import DescriptionStore
from shelfrank.stores.frequencies import FrequencyStore
from shelfrank.stores.judgments import JudgmentStore, graded_requests
from shelfrank.stores.scores import ScoreStore


def _merge_descriptions(shop: ShopDataset, updates: DataFrame) -> DataFrame:
    store = DescriptionStore(shop.spark, shop.output("descriptions"))
    store.load_export(shop.descriptions)
    store.merge(updates, "description_updates", shop.quarantine)
    return store.read()


def merge_description_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored description table and return the updated table."""
    shop = ShopDataset(spark, data_dir)
    return _merge_descriptions(shop, shop.table("description_updates"))


def rescore_updated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore pairs whose description changed and return their old and new stored scores."""
    shop = ShopDataset(spark, data_dir)
    updates = shop.table("description_updates")
    store = ScoreStore(spark, shop.output("scores"), shop.linear_bundle())
    store.upsert(shop.unjudged, shop.catalog, "test_pairs")
    old_scores = skew_join(store.read(), updates, [PRODUCT], "semi")
    descriptions = _merge_descriptions(shop, updates)
    store.rescore(
        updates, shop.unjudged, shop.attributes, descriptions, "description_updates"
    )
    new_scores = store.read().selectExpr("id", "score AS new_score")
    return old_scores.selectExpr("id", PRODUCT, "score AS old_score").join(
        new_scores, "id"
    )


def append_graded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rater votes on live requests into the judgment store and return the stored pairs."""
    shop = ShopDataset(spark, data_dir)
    store = JudgmentStore(spark, shop.output("judgments"))
    store.merge(
        shop.table("pair_requests"), shop.table("request_grades"), "request_grades"
    )
    return store.read()


def _load_graded_requests(shop: ShopDataset) -> DataFrame:
    return graded_requests(shop.table("pair_requests"), shop.table("request_grades"))


def extend_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly judged requests to the stored training document frequencies and recompute IDF."""
    shop = ShopDataset(spark, data_dir)
    store = FrequencyStore(spark, shop.output("frequencies"))
    store.add(compute_document_frequencies(shop.judged, shop.catalog), "train_pairs")
    added_doc_freqs = materialize(
        compute_document_frequencies(_load_graded_requests(shop), shop.catalog),
        "new-counts",
    )
    store.add(added_doc_freqs, "request_grades")
    return (
        with_idf(store.read())
        .join(
            added_doc_freqs.withColumnRenamed("doc_freq", "added_doc_freq"),
            ["field", "bucket"],
            "left",
        )
        .fillna({"added_doc_freq": 0})
        .select("field", "bucket", "added_doc_freq", "doc_freq", "n_rows", "idf")
    )


def retrain_on_new_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with one retrained with newly judged requests; save the winner."""
    shop = ShopDataset(spark, data_dir)
    result = run_champion_challenger(
        shop.linear_bundle(), shop.judged, _load_graded_requests(shop), shop.catalog
    )
    result.chosen.save(spark, shop.output("model"))
    return result.report
