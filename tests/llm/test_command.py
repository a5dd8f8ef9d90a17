"""Tests for the report CLI. The credential in this file is fake."""

import pytest

from shelfrank.llm.__main__ import REPORTS, main
from shelfrank.llm.token_store import TokenStore
from tests.llm.corpus import SCHEMA

FAKE_SECRET = "password=made-up"


def run(spark, base_dir, report_name: str, texts: list[str]):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    data_dir = base_dir / f"corpus-of-{len(texts)}"
    docs.write.parquet(f"{data_dir}/documents.parquet")
    main(
        [
            report_name,
            f"--data={data_dir}",
            f"--output={base_dir}/report",
            f"--keep-in={base_dir}/kept",
        ]
    )
    return spark.read.parquet(f"{base_dir}/report")


def test_incremental_scan_appends_only_new_texts_to_ledger(spark, tmp_path):
    run(spark, tmp_path, "secret_findings", [FAKE_SECRET, "clean"])
    report = run(spark, tmp_path, "secret_findings", ["clean", "new", FAKE_SECRET])
    assert sorted(report.select("doc_id", "n_assign").collect()) == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/kept").count() == 3


def test_persists_token_shards(spark, tmp_path):
    report = run(spark, tmp_path, "token_shards", ["one two", ""]).drop("ids_crc32")
    stored_docs = TokenStore(spark, f"{tmp_path}/kept").documents().drop("ids")
    assert (
        sorted(stored_docs.collect())
        == sorted(report.collect())
        == [(0, 0, 3), (1, 3, 1)]
    )


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)
