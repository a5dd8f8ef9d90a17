"""Product descriptions and their term counts, maintained from a change feed.

A product's latest update is chosen by ``changed_at``, with ties broken by the highest
``update_id``. Deletes are kept as tombstones, so a late-arriving older update cannot undo them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    struct,
)

from shelfrank.columns import PRODUCT
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.vectors import count_buckets
from shelfrank.operators.catalog import repeated_products
from shelfrank.operators.reports import top_k_per_group
from shelfrank.operators.skew import skew_join, spread
from shelfrank.sources.journal import JournalTable, MergeRule, latest_by
from shelfrank.sources.scratch import use_small_arrow_batches
from shelfrank.sources.sinks import Quarantine

_PRECEDENCE_COLUMNS = ("changed_at", "update_id")
_CHANGE_COLUMNS = (*_PRECEDENCE_COLUMNS, "is_removed")


def deciding_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each product."""
    newest_first = [desc(name) for name in _PRECEDENCE_COLUMNS]
    return top_k_per_group(
        updates.dropna(subset=PRODUCT), [PRODUCT], newest_first, 1
    ).drop("place")


def _with_default_change_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
            "is_removed": lit(False),
        }
    )


def _apply_changes(rows: DataFrame) -> DataFrame:
    """Replace each updated product's exported rows with its latest update; keep all other rows."""
    is_change = col("update_id").isNotNull()
    changes = rows.filter(is_change)
    unchanged_df = skew_join(rows.filter(~is_change), changes, [PRODUCT], "anti")
    return unchanged_df.unionByName(deciding_updates(changes))


class DescriptionStore:
    """A table of product descriptions, built from an initial export and incremental updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = JournalTable(spark, folder, MergeRule([PRODUCT], _apply_changes))

    def load_export(self, descriptions: DataFrame) -> None:
        """Load the initial export, unless it is already loaded."""
        export_df = _with_default_change_columns(
            descriptions.select(PRODUCT, "product_description")
        )
        self._table.merge(export_df, "export")

    def merge(
        self, updates: DataFrame, source: str, quarantine: Quarantine | None = None
    ) -> None:
        """Merge a batch of updates. Rows with a null product key go to ``quarantine``, if given."""
        if self._table.has(source):
            return
        if quarantine:
            quarantine.add("updates", updates.filter(col(PRODUCT).isNull()))
        changes = deciding_updates(
            updates.select(PRODUCT, "product_description", *_CHANGE_COLUMNS)
        )
        self._table.merge(changes, source)

    def read(self) -> DataFrame:
        """Return the current descriptions with their latest ``update_id``, or null if never updated."""
        active_df = self._table.read().filter(~col("is_removed"))
        return active_df.select(PRODUCT, "product_description", "update_id")


class DescriptionTermStore:
    """A table of description term counts per product and hash bucket.

    Each product's counts are stored in a single row, so an update replaces them atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, analyzer: Analyzer):
        self._table = JournalTable(
            spark, folder, latest_by([PRODUCT], _PRECEDENCE_COLUMNS)
        )
        self._analyzer = analyzer

    def load_export(self, descriptions: DataFrame) -> None:
        """Load term counts from the initial export, unless they are already loaded.

        Only products with multiple descriptions are shuffled, to sum their counts.
        """
        if self._table.has("export"):
            return
        valid_df = descriptions.dropna(subset=PRODUCT)
        duplicate_keys = repeated_products(descriptions)
        unique_df = skew_join(spread(valid_df), duplicate_keys, [PRODUCT], "anti")
        summed_counts = (
            skew_join(valid_df, duplicate_keys, [PRODUCT], "semi")
            .select(PRODUCT, explode(self._term_counts()).alias("bucket", "n"))
            .groupBy(PRODUCT, "bucket")
            .agg(F.sum("n").alias("n"))
            .groupBy(PRODUCT)
            .agg(map_from_entries(collect_list(struct("bucket", "n"))))
        )
        counts = unique_df.select(PRODUCT, self._term_counts().alias("terms")).union(
            summed_counts
        )
        with use_small_arrow_batches(descriptions.sparkSession):
            self._table.merge(_with_default_change_columns(counts), "export")

    def merge(self, updates: DataFrame, source: str, sequence: int = 0) -> None:
        changes = deciding_updates(updates).withColumn("terms", self._term_counts())
        self._table.merge(
            changes.select(PRODUCT, "terms", *_CHANGE_COLUMNS), source, sequence
        )

    def read(self) -> DataFrame:
        """Return one row per product and bucket, with the latest update's ``update_id``, if any."""
        entries = explode("terms").alias("bucket", "term_count")
        return (
            self._table.read()
            .filter(~col("is_removed"))
            .select(PRODUCT, entries, "update_id")
        )

    def _term_counts(self) -> Column:
        analyzer = self._analyzer
        return count_buckets(
            analyzer.buckets("product_description"), analyzer.n_buckets
        )
