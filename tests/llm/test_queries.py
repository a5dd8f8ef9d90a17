"""Tests for the built-in reports on a sample corpus."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import queries, statements
from tests.compare import assert_same_rows
from tests.llm.brute_force import find_baseline_secrets, remove_duplicate_substrings


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")


def assign_folds(ids: pd.Series, n_folds: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["embeddings", "benchmark", "shingles"],
)
def test_report_matches_reference_sql(spark, folder, report, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(statement)
        actual = report(spark, folder)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_repeated_substrings(spark, folder, docs):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, text, (spans, deduplicated) in zip(
            docs.doc_id,
            docs.text.str.encode("utf-8"),
            remove_duplicate_substrings(docs.text, 400),
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, folder), expected)


def test_secret_findings(spark, folder, docs):
    def summarize_findings(findings):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    expected = [
        (row.doc_id, *summarize_findings(find_baseline_secrets(row.text)))
        for row in docs.itertuples()
    ]
    assert_same_rows(queries.secret_findings(spark, folder), expected)


def test_source_mix(spark, folder):
    mix = queries.source_mix(spark, folder).toPandas()
    sources = mix.groupby("source_size").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_token_shards(spark, folder, docs, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    ids = [
        np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in docs.text
    ]
    sizes = [len(doc_tokens) for doc_tokens in ids]
    expected = zip(
        docs.doc_id, accumulate(sizes, initial=0), sizes, map(zlib.crc32, ids)
    )
    assert_same_rows(queries.token_shards(spark, folder), expected)


def test_language_accuracy_on_held_out_documents(spark, folder, docs):
    predictions = queries.document_languages(spark, folder).toPandas().merge(docs)
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 4) == 2)).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99


@pytest.mark.parametrize(
    "report, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, report, label
):
    labels = pd.read_parquet(f"{sample_dir('sf0.1')}/labels.parquet")
    scores = report(spark, sample_dir("sf0.1"))
    held_out = scores.where("held_out").toPandas().merge(labels)
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.groupby(held_out[label]).mean() >= 0.92
    ).all() and is_correct.mean() >= 0.98

    labels[label] ^= assign_folds(labels.doc_id, 5) == 0
    labels.astype(int).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_dir('sf0.1')}/documents.parquet"
    )
    assert_same_rows(report(spark, str(tmp_path)), scores)
