"""Champion/challenger evaluation of a model retrained with newly judged requests."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.columns import FEATURES, LABEL, PRODUCT, QUERY
from shelfrank.concurrency import run_concurrently
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.linear import Moments
from shelfrank.models.trees import fit_boosted_trees
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import featurize
from shelfrank.operators.holdout import split_train_validation, with_split
from shelfrank.operators.reports import create_small_dataframe
from shelfrank.sources.scratch import materialize


@dataclass(frozen=True)
class ChallengerResult:
    """Both models' validation errors, and the bundle selected for serving."""

    report: DataFrame
    chosen: ModelBundle


def run_champion_challenger(
    champion: ModelBundle,
    judged: DataFrame,
    graded_requests: DataFrame,
    catalog: Catalog,
) -> ChallengerResult:
    """Retrain on old and new pairs, and compare the linear models on a holdout of the new pairs.

    The holdout is featurized with each model's own IDF weights. The challenger is promoted only if
    its RMSE is lower at six decimal places. Boosted trees, if any, are refitted only on promotion.
    """
    spark = judged.sparkSession
    columns = [col("id").cast("string"), PRODUCT, "product_title", QUERY, LABEL]
    new_pairs = with_split(graded_requests.withColumnRenamed("request_id", "id"))
    new_pairs = materialize(new_pairs, "graded-requests")
    train, validation = (
        split.select(*columns) for split in split_train_validation(new_pairs)
    )
    train = judged.select(*columns).unionByName(train)
    validation_catalog = catalog.narrowed_to(validation)

    def evaluate(bundle: ModelBundle) -> tuple[ModelBundle, int, float | None]:
        moments = Moments.of(featurize(validation, validation_catalog, bundle.idf))
        return bundle, moments.n_rows, moments.rmse(bundle.linear)

    (_, n_validation, champion_rmse), (challenger, _, challenger_rmse) = (
        run_concurrently(
            spark,
            [
                lambda: evaluate(champion),
                lambda: evaluate(ModelBundle.train(train, catalog, boosted=False)),
            ],
        )
    )
    should_promote = n_validation > 0 and round(challenger_rmse, 6) < round(
        champion_rmse, 6
    )
    if should_promote and champion.boosted:
        features = featurize(train, catalog, challenger.idf).select(
            "id", LABEL, *FEATURES
        )
        trees = fit_boosted_trees(
            materialize(features, "train-features"), **champion.settings
        )
        challenger = replace(challenger, boosted=trees, settings=champion.settings)
    rows = [
        ("saved", champion.idf.n_rows, n_validation, champion_rmse, not should_promote),
        (
            "retrained",
            challenger.idf.n_rows,
            n_validation,
            challenger_rmse,
            should_promote,
        ),
    ]
    schema = "model string, fit_rows bigint, validation_rows bigint, rmse double, is_chosen boolean"
    return ChallengerResult(
        create_small_dataframe(spark, rows, schema),
        challenger if should_promote else champion,
    )
