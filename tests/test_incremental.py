"""Check that stream and store results are unaffected by batching, duplicates and restarts."""

import os
import random
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce, col, lit

from shelfrank.cli import main
from shelfrank.jobs.live_tables import LiveTables, keep_live_table
from shelfrank.operators.features import materialize_catalog_vectors
from shelfrank.sources import journal
from shelfrank.sources.files import VersionLog
from shelfrank.sources.sinks import Quarantine
from shelfrank.sources.tables import read_stream
from shelfrank.stores.descriptions import DescriptionStore
from shelfrank.stores.judgments import JudgmentStore
from shelfrank.stores.scores import ScoreStore
from shelfrank.streaming.ingest import CsvIngestJob, DescriptionTermsJob
from shelfrank.streaming.live_error import DailyRmseJob, requests_and_votes
from shelfrank.streaming.scoring import LatestScoresJob, RequestScoresJob
from shelfrank.streaming.traffic import HourlyMatchRatesJob, QueryIdfJob
from tests.awkward_shop import write_rows
from tests.brute_force import queries as brute_force
from tests.compare import assert_same_rows, get_physical_plan
from tests.processes import run_in_subprocess


@pytest.fixture(scope="module")
def scoring(tables):
    return tables.linear_bundle(), tables.catalog


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch, set_conf):
    monkeypatch.setattr(journal, "COMPACT_AFTER", 1)
    set_conf("spark.sql.shuffle.partitions", 2)


def backdate_file(path, days):
    timestamp = time.time() - days * 24 * 3600
    os.utime(path, (timestamp, timestamp))


@pytest.fixture
def replay(spark, shop, tmp_path, monkeypatch):
    """Return a runner that feeds a job two randomly ordered batches, restarting in the second.

    The second batch is a backfill whose files are a month older than those of the first.
    A failure is injected after a table commits the batch but before the stream checkpoints it.
    """

    def write_batch(batch_id, table_names):
        for name in table_names:
            rows = [tuple(vars(row).values()) for row in getattr(shop, name)]
            random.Random(5).shuffle(rows)
            write_rows(tmp_path / name / f"{batch_id}.parquet", name, rows[batch_id::2])
            backdate_file(tmp_path / name / f"{batch_id}.parquet", days=30 * batch_id)

    def publish_then_fail(*args, publish=VersionLog.publish):
        publish(*args)
        raise InterruptedError("stopped")

    def run_job(
        job_cls, *args, table_names=("pair_requests",), combine=lambda stream: stream
    ):
        def catch_up():
            streams = [
                read_stream(spark, f"{tmp_path}/{name}", name) for name in table_names
            ]
            return job_cls(spark, f"{tmp_path}/job", *args).catch_up(combine(*streams))

        write_batch(0, table_names)
        assert not catch_up().isEmpty()
        write_batch(1, table_names)
        with monkeypatch.context() as patch:
            patch.setattr(VersionLog, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                catch_up()
        return catch_up()

    return run_job


def test_request_scores(shop, scoring, replay):
    requests = shop.requests.values()
    expected = [
        (r.request_id, r.product_uid, brute_force.score_request(shop, r))
        for r in requests
    ]
    assert_same_rows(replay(RequestScoresJob, *scoring), expected)


def test_latest_scores(shop, scoring, replay):
    assert_same_rows(
        replay(LatestScoresJob, *scoring), brute_force.stream_latest_scores(shop)
    )


def test_daily_rmse(shop, scoring, replay):
    table_names = ("pair_requests", "request_grades")
    rmse_df = replay(
        DailyRmseJob, *scoring, table_names=table_names, combine=requests_and_votes
    )
    assert_same_rows(rmse_df, brute_force.stream_daily_rmse(shop))


def test_query_idf(shop, tables, replay):
    assert_same_rows(
        replay(QueryIdfJob, tables.analyzer), brute_force.stream_query_idf(shop)
    )


def test_hourly_match_rates(shop, tables, replay):
    match_rates_df = replay(HourlyMatchRatesJob, tables.descriptions)
    assert_same_rows(match_rates_df, brute_force.stream_hourly_match_rates(shop))


def test_description_terms(shop, tables, replay):
    args = (tables.analyzer, tables.descriptions)
    terms_df = replay(DescriptionTermsJob, *args, table_names=["description_updates"])
    assert_same_rows(terms_df, brute_force.stream_description_terms(shop))


def test_expiring_deduplication_state_does_not_drop_late_rows(
    spark, shop, tables, tmp_path
):
    rows = [tuple(vars(row).values()) for row in shop.pair_requests]
    for name, batch_rows in {"a": rows[::2], "b": rows}.items():
        write_rows(tmp_path / "in" / f"{name}.parquet", "pair_requests", batch_rows)
    job = HourlyMatchRatesJob(spark, f"{tmp_path}/job", tables.descriptions)
    stream = read_stream(spark, f"{tmp_path}/in", "pair_requests", files_per_batch=1)
    job.start(stream, forget_ids_after="1 hour").awaitTermination()
    assert_same_rows(job.read(), brute_force.stream_hourly_match_rates(shop))


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    command = ["ingest", "--delivery", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    # Synthetic files: the second has a malformed line and the third has an invalid header.
    deliveries = [
        {"attributes/1.csv": "product_uid,value\n1,red\n1,red\n"},
        {
            "attributes/2.csv": 'value,product_uid\noak,2\n3" nail,2\n',
            "test/1.csv": "id\n7\n",
        },
        {},
    ]
    for delivery_index, files in enumerate(deliveries):
        for name, text in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_text(text)
            backdate_file(tmp_path / "in" / name, days=30 * delivery_index)
        main(command)
    job = CsvIngestJob(spark, f"{tmp_path}/out")
    assert_same_rows(job.read(), [("attributes", 2, 3, 2, 1), ("test", 1, 0, 0, 1)])
    assert_same_rows(
        job.records["attributes"].read(), [("1", "red"), ("1", "red"), ("2", "oak")]
    )
    rejected_df = job.rejected.read().select("line_id", "reason")
    assert_same_rows(rejected_df, [(3, "malformed"), (2, "bad_header")])


def test_new_process_resumes_live_table_without_training_data(
    spark, shop, tables, tmp_path
):
    rows = [tuple(vars(row).values()) for row in shop.pair_requests]
    job_name = "stream_latest_scores"
    work_dir = f"{tmp_path}/work"
    input_dir = f"{tmp_path}/in"
    catalog_paths = dict(zip(("attributes", "descriptions"), tables.catalog_paths))
    write_rows(f"{input_dir}/1.parquet", "pair_requests", rows[::2])
    train_kwargs = {"train": tables.path("train_pairs"), "settings": tables.settings}
    keep_live_table(
        spark, job_name, work_dir, requests=input_dir, **catalog_paths, **train_kwargs
    )
    write_rows(f"{input_dir}/2.parquet", "pair_requests", rows)
    run_in_subprocess(
        "live", job=job_name, work=work_dir, requests=input_dir, **catalog_paths
    )
    stored_df = LiveTables(spark, work_dir, **catalog_paths).read(job_name)
    assert_same_rows(stored_df, brute_force.stream_latest_scores(shop))


def test_scoring_reuses_materialized_catalog_vectors(tables, scoring):
    model, catalog = scoring
    baseline_udf_nodes, materialized_udf_nodes = (
        get_physical_plan(model.score(tables.unjudged, variant)).count(
            "ArrowEvalPython"
        )
        for variant in (catalog, materialize_catalog_vectors(catalog, model.idf))
    )
    assert materialized_udf_nodes == baseline_udf_nodes - 1


def test_description_merge_is_order_independent(spark, shop, tables, tmp_path):
    updates_df = tables.table("description_updates")
    store = DescriptionStore(spark, f"{tmp_path}/store")
    store.load_export(tables.descriptions)
    store.merge(updates_df.filter("update_id % 2 = 1"), "odd ids")
    store.merge(updates_df, "all", Quarantine(f"{tmp_path}/bad"))
    store.merge(updates_df.filter("NOT is_removed"), "again, without the removals")
    store.load_export(tables.descriptions)
    assert_same_rows(store.read(), brute_force.merge_description_updates(shop))
    null_key_count = sum(
        update.product_uid is None for update in shop.description_updates
    )
    assert spark.read.parquet(f"{tmp_path}/bad/updates").count() == null_key_count


def test_merge_handles_duplicate_votes_and_late_requests(spark, shop, tables, tmp_path):
    requests_df = tables.table("pair_requests")
    votes_df = tables.table("request_grades")
    store = JudgmentStore(spark, str(tmp_path))
    store.merge(
        requests_df.filter("request_id % 2 = 0"),
        votes_df.filter("grade_id % 3 > 0"),
        "first",
    )
    for _ in range(2):
        store.merge(requests_df, votes_df.filter("grade_id % 3 < 2"), "second")
    assert_same_rows(store.read(), brute_force.append_graded_requests(shop))
    reasons = {row.reason for row in store.set_aside().collect()}
    assert reasons == {"unusable_grade", "unknown_request"}


def test_rescore_updates_only_changed_products(spark, tables, scoring, tmp_path):
    model, catalog = scoring
    ScoreStore(spark, str(tmp_path), model).upsert(tables.unjudged, catalog, "all")
    shifted_linear = replace(model.linear, intercept=model.linear.intercept + 1)
    store = ScoreStore(spark, str(tmp_path), replace(model, linear=shifted_linear))
    is_changed = coalesce(col("product_uid") % 5 == 1, lit(False))
    expected_df = store.read().withColumn(
        "score", col("score") + is_changed.cast("int")
    )
    inputs = (tables.unjudged, tables.attributes, tables.descriptions)
    for _ in range(2):
        store.rescore(tables.unjudged.filter(is_changed), *inputs, "changes")
        assert_same_rows(store.read(), expected_df)
