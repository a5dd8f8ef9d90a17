"""Per-pair score store, updated incrementally when products change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.columns import PRODUCT
from shelfrank.models.bundle import ModelBundle
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.skew import materialize_for_join, skew_join
from shelfrank.sources.journal import JournalTable, latest_by


class ScoreStore:
    """A table of ``id``, ``product_uid`` and ``score`` (the pair's maximum linear score)."""

    def __init__(self, spark: SparkSession, folder: str, model: ModelBundle):
        self._table = JournalTable(spark, folder, latest_by(["id"]))
        self._model = model

    def upsert(self, pairs: DataFrame, catalog: Catalog, source: str) -> None:
        """Score the pairs and upsert the results by id, leaving other ids unchanged."""
        scored = self._model.score(pairs, catalog).groupBy("id", PRODUCT)
        self._table.merge(scored.agg(F.max("linear_score").alias("score")), source)

    def rescore(
        self,
        changes: DataFrame,
        pairs: DataFrame,
        attributes: DataFrame,
        descriptions: DataFrame,
        source: str,
    ) -> None:
        """Rescore the pairs of the products in ``changes``, analyzing only those products."""
        if self._table.has(source):
            return
        products = materialize_for_join(
            changes.select(PRODUCT).distinct(), "changed-products"
        )
        pairs, attributes, descriptions = (
            skew_join(df, products, [PRODUCT], "semi")
            for df in (pairs, attributes, descriptions)
        )
        self.upsert(
            pairs, Catalog.build(attributes, descriptions, self._model.analyzer), source
        )

    def read(self) -> DataFrame:
        return self._table.read()
