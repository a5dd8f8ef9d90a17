"""Tests for output directories, scratch tables and idempotent journal table merges."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shelfrank.errors import StorageError
from shelfrank.sources import journal
from shelfrank.sources.journal import JournalTable, latest_by, sum_by
from shelfrank.sources.scratch import get_checkpoint_root, materialize, scratch_scope
from shelfrank.sources.sinks import write_predictions, write_table
from tests.compare import assert_same_rows


@pytest.fixture
def counters(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, n bigint"
    ).coalesce(1)


def with_failing_column(df):
    """Replace the last column with an expression that raises an error when evaluated."""
    last_field = df.schema[-1]
    return df.withColumn(
        last_field.name, raise_error("stopped").cast(last_field.dataType)
    )


def test_predictions_round_trip(spark, tmp_path):
    rows = [(' 7, "a" ', 1 / 3), ("#1", -2e-9), ("back\\slash", 3.5), (None, 1.0)]
    predictions_df = spark.createDataFrame(rows, "id string, prediction double")
    written_df = write_predictions(predictions_df, f"{tmp_path}/scores")
    assert_same_rows(
        written_df, [(key or "", value) for key, value in rows], tolerance=0
    )


def test_rerun_replaces_output_directory_and_keeps_backup(spark, tmp_path):
    output_dir = tmp_path / "scores"
    write_predictions(
        spark.range(9).withColumn("prediction", lit(1.0)), str(output_dir)
    )
    (output_dir / "_temporary").mkdir()
    write_predictions(
        spark.range(1).withColumn("prediction", lit(2.0)), f"{output_dir}/"
    )
    assert "".join(part.read_text() for part in output_dir.glob("part-*")) == "0,2.0\n"
    assert not (output_dir / "_temporary").exists()
    (backup_dir,) = tmp_path.glob("scores.previous-*")
    assert spark.read.csv(str(backup_dir)).count() == 9


def test_failed_rerun_preserves_previous_output(spark, tmp_path, counters):
    write_table(counters(("a", 1)), f"{tmp_path}/table")
    with pytest.raises(PySparkException):
        write_table(with_failing_column(counters(("b", 2))), f"{tmp_path}/table")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), [("a", 1)])


@pytest.mark.parametrize("name", ["train.csv", "parts", "p"])
def test_unrelated_files_are_not_overwritten(tmp_path, counters, name):
    (tmp_path / name).write_text("precious")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(StorageError):
            write_table(counters(("a", 1)), str(target))
    assert (tmp_path / name).read_text() == "precious"


def test_scratch_tables_use_configured_checkpoint_directory(spark, set_conf, tmp_path):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_conf("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other").mkdir()
    retained_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        temp_file, *_ = materialize(spark.range(3), "passing").inputFiles()
    assert all(str(tmp_path) in file for file in [temp_file, *retained_df.inputFiles()])
    assert not Path(temp_file.removeprefix("file://")).exists()
    assert retained_df.count() == 3 and (tmp_path / "other").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_merge_is_idempotent(spark, tmp_path, counters):
    table = JournalTable(spark, str(tmp_path), sum_by(["key"]))
    for source, sequence in [
        ("load", 0),
        ("feed", 0),
        ("feed", 1),
        ("load", 0),
        ("feed", 0),
    ]:
        table.merge(counters(("a", 1), (source, 1)), source, sequence)
    assert_same_rows(table.read(), [("a", 3), ("load", 1), ("feed", 2)])


def test_upsert_preserves_other_keys_and_earlier_snapshots(spark, tmp_path, counters):
    table = JournalTable(spark, str(tmp_path), latest_by(["key"]))
    table.merge(counters(("a", 5), ("b", 5)), "first")
    snapshot_df = table.read()
    table.merge(counters(("a", 1), ("c", 1)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 5), ("c", 1)])
    assert_same_rows(snapshot_df, [("a", 5), ("b", 5)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, counters):
    table = JournalTable(spark, str(tmp_path))
    with pytest.raises(StorageError):
        table.read()
    table.merge(counters(("a", 1)), "first")
    with pytest.raises(PySparkException):
        table.merge(with_failing_column(counters(("b", 2))), "second")
    assert_same_rows(table.read(), [("a", 1)])
    table.merge(counters(("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize(
    "rule, total", [(sum_by(["key"]), 15), (latest_by(["key"]), 1)]
)
def test_compaction_preserves_rows(spark, tmp_path, counters, monkeypatch, rule, total):
    monkeypatch.setattr(journal, "COMPACT_AFTER", 2)
    table = JournalTable(spark, str(tmp_path), rule)
    for sequence in [0, 1, 2, 3, 4, 2]:
        table.merge(counters(("a", 5 - sequence)), "feed", sequence)
    assert_same_rows(table.read(), [("a", total)])
    assert len(table.read().inputFiles()) < 5


def test_recent_key_lookup_cost_does_not_grow_with_history(spark, tmp_path):
    table = JournalTable(spark, str(tmp_path), sorted_by="id")
    rows_scanned = []
    for batch_id in range(40):
        batch_df = spark.range(2000 * batch_id, 2000 * (batch_id + 1))
        table.merge(batch_df, "feed", batch_id)
        lookup_df = table.read_near(
            batch_df.selectExpr("id - 1000 AS id").union(spark.range(1))
        )
        assert len(lookup_df.collect()) == (2001 if batch_id else 1000)
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned.append(scan.longMetric("numOutputRows").value())
    assert max(rows_scanned) < 6000
    assert table.read().count() == 80_000
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 15
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/batches"
    )
    assert written_df.count() <= 2 * 80_000
