"""Tests that every model meets its documented accuracy on the sample shop dataset."""

import numpy as np
import pytest

from shelfrank.cli import main
from shelfrank.models import selection
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.linear import Moments, fit_linear
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import featurize
from shelfrank.operators.holdout import split_train_validation
from shelfrank.operators.labels import filter_valid_labels
from shelfrank.plans import evaluation, scoring
from shelfrank.plans.shop import ShopDataset, working_in
from shelfrank.sources.delivery import Delivery
from tests.brute_force.shop import LocalShopDataset
from tests.processes import run_in_subprocess


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def local(folder):
    return LocalShopDataset(folder)


@pytest.fixture(scope="module")
def features(spark, folder):
    return ShopDataset(spark, folder).stored_train_features()


@pytest.fixture(scope="module")
def baseline(features):
    """Return the validation RMSE of a model that always predicts the training mean."""
    train, validation = map(Moments.of, split_train_validation(features))
    return validation.rmse(train.least_squares(features=()))


def correlation(rows, reference_by_id):
    return np.corrcoef(
        [(row.prediction, reference_by_id[row.id]) for row in rows], rowvar=False
    )[0, 1]


def test_all_regressors_beat_baseline_on_held_out_pairs(features, baseline):
    assert all(
        row.rmse <= 0.75 * baseline
        for row in selection.compare_models(features).collect()
    )


def test_all_regressors_beat_baseline_in_every_fold(features):
    folds = selection.cross_validate(features).collect()
    assert all(row.rmse <= 0.8 * row.baseline_rmse for row in folds)


def test_best_boosting_iteration_beats_baseline(features, baseline):
    best = selection.boosting_curve(features).filter("is_best").first()
    assert best.validation_rmse <= 0.75 * baseline


def test_saves_tuned_model_with_hyperparameters(spark, folder, baseline, tmp_path):
    path_args = [f"--data={folder}", f"--work={tmp_path}", f"--output={tmp_path}/grid"]
    main(["query", "--name=tune_boosted_trees", *path_args])
    best = spark.read.parquet(f"{tmp_path}/grid").filter("is_best").first()
    assert best.validation_rmse <= 0.75 * baseline
    bundle = ModelBundle.load(spark, f"{tmp_path}/tune_boosted_trees/model")
    assert bundle.settings == {"max_depth": best.max_depth, "n_trees": best.trees}
    assert (
        bundle.boosted.fitted.getMaxDepth(),
        bundle.boosted.fitted.getNumTrees,
    ) == best[:2]


def test_released_model_reproduces_predictions_in_subprocess(
    spark, folder, local, baseline, tmp_path
):
    with working_in(str(tmp_path)):
        rows = scoring.tune_and_release_model(spark, folder).collect()
    assert (
        rows[0].validation_rmse <= 0.75 * baseline
        and len({row[2:] for row in rows}) == 1
    )
    assert (
        correlation(rows, {row.id: local.saved_model(row) for row in local.test}) >= 0.7
    )
    assert len(ModelBundle.load(spark, f"{tmp_path}/release").search) == 9
    assert spark.read.parquet(f"{tmp_path}/release/quarantine/labels").count() > 0

    run_in_subprocess(
        "predict-released",
        model=f"{tmp_path}/release",
        test=f"{folder}/test_pairs.parquet",
        attributes=f"{folder}/product_attributes.parquet",
        descriptions=f"{folder}/product_descriptions.parquet",
        output=f"{tmp_path}/later",
    )
    subprocess_rows = (
        spark.read.schema("id long, prediction double")
        .csv(f"{tmp_path}/later")
        .collect()
    )
    assert sorted(subprocess_rows) == sorted(row[:2] for row in rows)


def test_main_job_predictions_correlate_with_least_squares(spark, folder, local):
    linear_scores = (
        local.test_weights.matrix(local.test) @ local.saved_model.coefficients
    )
    reference_by_id = dict(zip((row.id for row in local.test), linear_scores))
    assert (
        correlation(scoring.train_and_predict(spark, folder).collect(), reference_by_id)
        >= 0.7
    )


def test_saved_linear_and_boosted_model_scores_correlate(spark, folder):
    scores = scoring.score_with_saved_model(spark, folder)
    assert scores.corr("linear_score", "boosted_score") >= 0.7


def test_csv_delivery_predictions_correlate_with_least_squares(spark, sample_dir):
    shop = ShopDataset(spark, sample_dir("sf0.1"))
    get_records = Delivery.from_lines(shop.table("csv_lines")).records
    catalog = Catalog.build(
        get_records("attributes"), get_records("descriptions"), shop.analyzer
    )
    labelled_pairs = filter_valid_labels(get_records("train"))
    assert labelled_pairs.count() >= 2000
    linear_scores = fit_linear(featurize(labelled_pairs, catalog)).score(
        featurize(get_records("test"), catalog)
    )
    reference_by_id = dict(
        linear_scores.select("id", "prediction").fillna("").collect()
    )
    rows = scoring.predict_from_csv_delivery(spark, sample_dir("sf0.1")).collect()
    assert correlation(rows, reference_by_id) >= 0.7


def test_batch_idf_shifts_boosted_scores_more_than_linear_scores(spark, folder):
    report = evaluation.score_shift_by_idf(spark, folder)
    shifts = dict(report.select("model", "rms_shift").collect())
    assert shifts["linear"] == pytest.approx(0.052, abs=0.001)
    assert shifts["boosted_trees"] == pytest.approx(0.15, abs=0.02)
