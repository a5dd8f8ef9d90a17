"""End-to-end tests for the batch jobs, run through the CLI where a command exists."""

import csv
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from shelfrank.cli import main
from shelfrank.columns import FEATURE_VECTOR, FEATURES
from shelfrank.errors import BadInputError, IncompleteModelError, MissingColumnError
from shelfrank.functions.analyzer import Analyzer
from shelfrank.jobs import batch
from shelfrank.jobs.inputs import Inputs, Settings
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.linear import LinearModel
from shelfrank.operators.labels import parse_labels
from shelfrank.plans import all_queries
from shelfrank.sources.delivery import FEED_COLUMNS
from shelfrank.sources.journal import JournalTable
from tests.awkward_shop import write_rows
from tests.compare import assert_same_rows

# Synthetic delivery with one invalid label and one line with too many fields.
_PRODUCT_TITLES = ["deck screw", "garden hose", '3" nail, zinc', "paint brush"]
_LABELED_ROWS = [
    (
        4 * product + query_index,
        product,
        title,
        query,
        3 if product == query_index else 1,
    )
    for product, title in enumerate(_PRODUCT_TITLES)
    for query_index, query in enumerate(_PRODUCT_TITLES)
]
FEEDS = {
    "train": [
        *_LABELED_ROWS,
        (98, 0, "deck screw", "deck", "n/a"),
        (99, 0, "deck", "screw", "deck", 3),
    ],
    "test": [
        ("a", 0, _PRODUCT_TITLES[0], _PRODUCT_TITLES[0]),
        ("b", 1, _PRODUCT_TITLES[1], "saw"),
        ("c", 9, "saw", "tap"),
    ],
    "attributes": list(enumerate(_PRODUCT_TITLES)),
    "descriptions": [
        (product, f"The best {title}") for product, title in enumerate(_PRODUCT_TITLES)
    ],
}


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    for feed, rows in FEEDS.items():
        with open(delivery_dir / f"{feed}.csv", "w", newline="") as file:
            csv.writer(file).writerows([FEED_COLUMNS[feed], *rows])
    return {feed: str(delivery_dir / f"{feed}.csv") for feed in FEEDS}


@pytest.fixture(scope="module")
def run(spark, files):
    def run_command(command, *feeds):
        input_args = [
            f"--{feed}={files[feed]}" for feed in (*feeds, "attributes", "descriptions")
        ]
        main([*command.split(), *input_args])

    return run_command


@pytest.fixture(scope="module")
def model(spark, files, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    paths = (files["train"], files["attributes"], files["descriptions"])
    return model_dir, batch.train_model(
        spark, *paths, str(model_dir), Settings(n_buckets=999)
    )


def test_predict_from_four_csv_files(spark, run, tmp_path, capsys, caplog):
    run(
        f"predict --output {tmp_path}/out --quarantine {tmp_path}/bad --reuse-idf",
        "train",
        "test",
    )
    lines = [
        line
        for part in tmp_path.glob("out/*.csv")
        for line in part.read_text().splitlines()
    ]
    scores = {pair_id: float(score) for pair_id, score in csv.reader(lines)}
    assert scores == pytest.approx({"a": 3.0, "b": 1.0, "c": 1.0})
    assert "Fitted the boosted trees in" in capsys.readouterr().out
    assert "set aside 1 unusable labels" in caplog.text
    labels_df = spark.read.parquet(f"{tmp_path}/bad/labels")
    rejected_df = spark.read.parquet(f"{tmp_path}/bad/lines")
    assert_same_rows(
        labels_df.select("id", "raw_relevance", "status"), [("98", "n/a", "invalid")]
    )
    assert_same_rows(
        rejected_df.select("feed", "line_id", "reason"), [("train", 19, "wrong_width")]
    )


def test_strict_mode_fails_on_invalid_label(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("evaluate --strict", "train")
    assert "n/a" in capsys.readouterr().err


def test_numeric_labels_must_be_finite(spark):
    pairs_df = spark.createDataFrame(
        [(1e10,), (float("nan"),), (None,)], "relevance double"
    )
    parsed_df = parse_labels(pairs_df).select("status", "relevance")
    assert_same_rows(parsed_df, [("ok", 1e10), ("invalid", None), ("missing", None)])


def test_feature_table_excludes_text_columns(spark, run, files, tmp_path):
    run(f"features --judged --pairs {files['train']} --output {tmp_path}/features")
    columns = spark.read.parquet(f"{tmp_path}/features").columns
    assert columns == ["id", "product_uid", "relevance", *FEATURES, FEATURE_VECTOR]


def test_table_columns_are_resolved_by_name(spark):
    spark.sql(
        "SELECT 'x' AS value, 0 AS extra, 1 AS product_uid"
    ).createOrReplaceTempView("facts")
    settings = Settings(input_format="table")
    assert Inputs(spark, settings, attributes="facts").feeds[
        "attributes"
    ].collect() == [(1, "x")]
    with pytest.raises(MissingColumnError, match="product_description"):
        Inputs(spark, settings, descriptions="facts")


def test_csv_options_select_spark_csv_reader(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'value;product_uid\n"två ""x""\nrader";1\n'.encode("latin-1")
    )
    settings = Settings(
        csv_options={"multiLine": True, "sep": ";", "encoding": "ISO-8859-1"}
    )
    inputs = Inputs(spark, settings, attributes=str(tmp_path / "a.csv"))
    assert inputs.feeds["attributes"].collect() == [("1", 'två "x"\nrader')]


def test_model_round_trip_preserves_scores(spark, run, files, model, tmp_path):
    model_dir, bundle = model
    run(f"score --model {model_dir} --output {tmp_path}/scores", "test")
    inputs = Inputs(spark, Settings(), **files)
    expected_df = bundle.score(inputs.feeds["test"], inputs.catalog(bundle.analyzer))
    actual_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns), tolerance=0)
    with pytest.raises(BadInputError):
        bundle.score(inputs.feeds["test"], inputs.catalog(Analyzer(frozenset())))


def test_streaming_scores_match_batch_scores(spark, run, model, tmp_path):
    requests = [(i, *pair[1:], None, None) for i, pair in enumerate(FEEDS["test"])]
    write_rows(tmp_path / "in" / "1.parquet", "pair_requests", requests * 2)
    run(
        f"score-stream --model {model[0]} --requests {tmp_path}/in --output {tmp_path}/live"
    )
    run(f"score --model {model[0]} --output {tmp_path}/batch", "test")
    live_df = JournalTable(spark, f"{tmp_path}/live/scores").read()
    columns = model[1].score_columns
    assert_same_rows(
        live_df.select(columns), spark.read.parquet(f"{tmp_path}/batch").select(columns)
    )


@pytest.mark.parametrize(
    "left_out", ["versions", "idf", "boosted", "treesMetadata", "*.parquet"]
)
def test_load_rejects_incomplete_model_directory(spark, model, tmp_path, left_out):
    shutil.copytree(
        model[0], tmp_path / "copy", ignore=shutil.ignore_patterns(left_out)
    )
    with pytest.raises(IncompleteModelError):
        ModelBundle.load(spark, f"{tmp_path}/copy")


def test_load_returns_latest_model_version(spark, model, tmp_path):
    path = str(
        shutil.copytree(
            model[0], tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
        )
    )
    assert ModelBundle.load(spark, path).boosted
    newer = replace(
        model[1], linear=LinearModel(2.0, {}), boosted=None, settings={"n_trees": 3}
    )
    newer.save(spark, path)
    loaded = ModelBundle.load(spark, path)
    assert (loaded.linear, loaded.boosted, loaded.settings) == (
        newer.linear,
        None,
        newer.settings,
    )


def test_retrain_saves_version_trained_on_new_grades(spark, run, model, tmp_path):
    model_dir = shutil.copytree(model[0], tmp_path / "model")
    requests = [(i, 0, _PRODUCT_TITLES[0], "screw", None, None) for i in range(30)]
    write_rows(tmp_path / "asked.parquet", "pair_requests", requests)
    votes = [(i, i, 1, None, None) for i in range(30)]
    write_rows(tmp_path / "votes.parquet", "request_grades", votes)
    feedback_args = (
        f"--requests {tmp_path}/asked.parquet --grades {tmp_path}/votes.parquet"
    )
    run(f"retrain --model {model_dir} {feedback_args}", "train")
    retrained = ModelBundle.load(spark, str(model_dir))
    assert retrained.idf.n_rows > model[1].idf.n_rows
    assert retrained.boosted and retrained.analyzer == model[1].analyzer


def test_validate_delivery_directory(spark, files, tmp_path, capsys):
    args = ["validate", "--delivery", str(tmp_path), "--quarantine", f"{tmp_path}/bad"]
    with pytest.raises(SystemExit, match="1"):
        main(args)
    (tmp_path / "train").mkdir()
    shutil.copy(files["train"], tmp_path / "train")
    main(args)
    assert "wrong_width" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/bad/lines").count() == 1


def test_description_updates_accumulate_across_runs(spark, files, tmp_path):
    dir_args = [
        f"--{name}={tmp_path}/{name}" for name in ("updates", "store", "output")
    ]
    timestamp = datetime(2024, 3, 4)
    for update_id, change in enumerate([(0, "Rewritten", False), (1, None, True)]):
        path = tmp_path / "updates" / f"{update_id}.parquet"
        write_rows(
            path, "description_updates", [(update_id, *change, timestamp, timestamp)]
        )
        main(
            [
                "update-descriptions",
                f"--descriptions={files['descriptions']}",
                *dir_args,
            ]
        )
    unchanged = [
        (str(product), text, None) for product, text in FEEDS["descriptions"][2:]
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output"), [("0", "Rewritten", 0), *unchanged]
    )


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"| `{name}` |" not in text] == []


def test_cli_runs_query_by_name(spark, sample_dir, tmp_path, capsys):
    args = ["query", "--name", "catalog_coverage", "--data", sample_dir("sf0.001")]
    main(args)
    assert "joined_rows" in capsys.readouterr().out
    main([*args, "--output", f"{tmp_path}/coverage"])
    assert Path(f"{tmp_path}/coverage/_SUCCESS").exists()
