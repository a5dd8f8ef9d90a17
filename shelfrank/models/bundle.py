"""The model artifacts required for scoring, saved and loaded as one folder.

Each save creates a version: first a subfolder with the IDF tables and the trees, then a manifest
with the analyzer settings, the linear model and the size of each artifact. Loading reads the latest
manifest, so an interrupted save leaves the previous version active.
"""

from dataclasses import asdict, dataclass, field

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import FEATURES, LABEL
from shelfrank.errors import BadInputError, IncompleteModelError
from shelfrank.functions.analyzer import Analyzer
from shelfrank.models.linear import LinearModel, fit_linear
from shelfrank.models.trees import BoostedModel, fit_boosted_trees
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import featurize
from shelfrank.operators.idf import COUNTS_SCHEMA, Idf
from shelfrank.sources.files import Location, VersionLog, unique_name
from shelfrank.sources.scratch import materialize, use_small_arrow_batches

_MANIFEST_KEYS = {
    "folder",
    "part_bytes",
    "stop_words",
    "n_buckets",
    "linear",
    "settings",
}


@dataclass(frozen=True)
class ModelBundle:
    """Fitted models with the analyzer settings and IDF weights used to train them.

    For tuned trees, ``settings`` holds the hyperparameters and ``search`` the tuning results.
    """

    analyzer: Analyzer
    idf: Idf
    linear: LinearModel
    boosted: BoostedModel | None = None
    settings: dict = field(default_factory=dict)
    search: list[dict] = field(default_factory=list)

    @classmethod
    def train(
        cls, labeled_pairs: DataFrame, catalog: Catalog, boosted: bool = True
    ) -> "ModelBundle":
        """Fit IDF weights, a linear model and, optionally, boosted trees on all labeled pairs."""
        with use_small_arrow_batches(labeled_pairs.sparkSession):
            idf = Idf.fit(labeled_pairs, catalog)
            features = featurize(labeled_pairs, catalog, idf).select(
                "id", LABEL, *FEATURES
            )
            if not boosted:
                return cls(catalog.analyzer, idf, fit_linear(features))
            features = materialize(features, "train-features")
        return cls(
            catalog.analyzer, idf, fit_linear(features), fit_boosted_trees(features)
        )

    @property
    def score_columns(self) -> list[str]:
        return ["linear_score", "boosted_score"] if self.boosted else ["linear_score"]

    def score(self, pairs: DataFrame, catalog: Catalog) -> DataFrame:
        """Add the ``score_columns``, returning one row per pair and product description.

        A pair's scores do not depend on the other pairs in the batch.
        """
        if catalog.analyzer != self.analyzer:
            raise BadInputError(
                "the catalog was analyzed with other text settings than the model"
            )
        scored = self.linear.score(featurize(pairs, catalog, self.idf), "linear_score")
        if self.boosted:
            scored = self.boosted.score(scored, "boosted_score")
        return scored.select(*pairs.columns, *self.score_columns)

    def save(self, spark: SparkSession, folder: str) -> None:
        version_name = unique_name()
        version_dir = Location(spark, folder) / version_name
        self.idf.to_counts(spark).coalesce(1).write.parquet(f"{version_dir}/idf")
        if self.boosted:
            self.boosted.fitted.save(f"{version_dir}/boosted")
        artifacts = ["idf", "boosted"] if self.boosted else ["idf"]
        manifest = {
            "folder": version_name,
            "part_bytes": {
                name: (version_dir / name).total_bytes() for name in artifacts
            },
            "stop_words": sorted(self.analyzer.stop_words),
            "n_buckets": self.analyzer.n_buckets,
            "linear": asdict(self.linear),
            "settings": self.settings,
            "search": self.search,
        }
        versions = VersionLog(spark, folder)
        versions.publish(versions.latest()[0] + 1, manifest)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return VersionLog(spark, folder).latest()[0] > 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelBundle":
        """Load the latest version, raising an error if any artifact is missing or truncated."""
        _, manifest = VersionLog(spark, folder).latest()
        if not _MANIFEST_KEYS <= manifest.keys():
            raise IncompleteModelError(f"{folder} holds no complete manifest")
        version_dir = Location(spark, folder) / manifest["folder"]
        for name, size in manifest["part_bytes"].items():
            if (
                not (version_dir / name).exists()
                or (version_dir / name).total_bytes() != size
            ):
                raise IncompleteModelError(
                    f"{version_dir / name} is missing or damaged"
                )
        analyzer = Analyzer(frozenset(manifest["stop_words"]), manifest["n_buckets"])
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{version_dir}/idf")
        has_trees = "boosted" in manifest["part_bytes"]
        return cls(
            analyzer,
            Idf.from_counts(counts, analyzer.n_buckets),
            LinearModel(**manifest["linear"]),
            (
                BoostedModel(GBTRegressionModel.load(f"{version_dir}/boosted"))
                if has_trees
                else None
            ),
            manifest["settings"],
            manifest.get("search", []),
        )
