"""Access to a directory of input tables, and the preparation steps shared by queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.analyzer import Analyzer
from shelfrank.jobs.inputs import Settings
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.linear import fit_linear
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import featurize, materialize_features
from shelfrank.operators.holdout import split_train_validation, with_split
from shelfrank.operators.idf import Idf
from shelfrank.operators.labels import filter_valid_labels
from shelfrank.sources.scratch import create_scratch_folder
from shelfrank.sources.sinks import Quarantine
from shelfrank.sources.tables import read_stream, read_table

_persistent_folder: ContextVar[str | None] = ContextVar("kept_folder", default=None)


@contextmanager
def working_in(folder: str | None) -> Iterator[None]:
    """Persist a query's models, tables and checkpoints in ``folder`` instead of scratch space.

    Use a separate folder per query. A stream rerun in the same folder resumes from its checkpoint.
    """
    token = _persistent_folder.set(folder)
    try:
        yield
    finally:
        _persistent_folder.reset(token)


class ShopDataset:
    """The tables at ``<data_dir>/<name>.parquet``. Shared steps are memoized on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def path(self, table_name: str) -> str:
        return f"{self._data_dir}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.path(table_name), table_name)

    def stream(self, table_name: str) -> DataFrame:
        return read_stream(self.spark, self.path(table_name), table_name)

    def output(self, name: str) -> str:
        """Return the path of a named output in the query's working directory."""
        return f"{self._work_folder}/{name}"

    @cached_property
    def _work_folder(self) -> str:
        return _persistent_folder.get() or create_scratch_folder(self.spark, "query")

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.output("quarantine"))

    @property
    def settings(self) -> Settings:
        return Settings(
            stop_words=self.path("stop_words"), quarantine=self.output("quarantine")
        )

    @property
    def catalog_paths(self) -> tuple[str, str]:
        return self.path("product_attributes"), self.path("product_descriptions")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.table("product_attributes")

    @cached_property
    def descriptions(self) -> DataFrame:
        return self.table("product_descriptions")

    @cached_property
    def judged(self) -> DataFrame:
        """The training pairs that have a valid label."""
        return filter_valid_labels(self.table("train_pairs"))

    @cached_property
    def unjudged(self) -> DataFrame:
        return self.table("test_pairs")

    @property
    def pair_sets(self) -> dict[str, DataFrame]:
        return {"train": self.judged, "test": self.unjudged}

    def per_pair_set(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        """Apply ``transform`` to the judged and unjudged pairs concurrently."""
        tasks = {
            name: partial(transform, pairs) for name, pairs in self.pair_sets.items()
        }
        return dict(zip(tasks, run_concurrently(self.spark, tasks.values())))

    @property
    def all_pairs(self) -> DataFrame:
        """The union of both pair tables, including rows with invalid labels."""
        return (
            self.table("train_pairs")
            .select(*self.unjudged.columns)
            .union(self.unjudged)
        )

    @cached_property
    def analyzer(self) -> Analyzer:
        return Analyzer.from_table(self.table("stop_words"))

    @cached_property
    def catalog(self) -> Catalog:
        loaders = [
            lambda: self.attributes,
            lambda: self.descriptions,
            lambda: self.analyzer,
        ]
        return Catalog.build(*run_concurrently(self.spark, loaders))

    @cached_property
    def train_idf(self) -> Idf:
        return Idf.fit(self.judged, self.catalog)

    def train_features(self, *extra_cols: str) -> DataFrame:
        """Return the judged pairs with features and ``split``, unmaterialized for single-pass use."""
        return with_split(
            featurize(self.judged, self.catalog, self.train_idf, extra_cols)
        )

    def stored_train_features(self, *extra_cols: str) -> DataFrame:
        """Materialize ``train_features`` for reuse, dropping text columns not in ``extra_cols``."""
        derived_cols = [name for name in extra_cols if name not in self.judged.columns]
        return materialize_features(
            self.train_features(*derived_cols), "split", *extra_cols
        )

    def linear_validation(self, *extra_cols: str) -> DataFrame:
        """Fit a least squares model on the training split and score the validation split."""
        train_df, validation_df = split_train_validation(
            self.stored_train_features(*extra_cols)
        )
        return fit_linear(train_df).score(validation_df)

    def linear_bundle(self) -> ModelBundle:
        """Fit IDF weights and a least squares model on all judged pairs."""
        return ModelBundle.train(self.judged, self.catalog, boosted=False)

    def saved_bundle(self, boosted: bool) -> ModelBundle:
        """Load the saved bundle, first training it on all judged pairs if it does not exist."""
        model_path = self.output("model")
        if not ModelBundle.is_saved(self.spark, model_path):
            ModelBundle.train(self.judged, self.catalog, boosted).save(
                self.spark, model_path
            )
        return ModelBundle.load(self.spark, model_path)
