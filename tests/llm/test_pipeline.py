"""Pipeline tests on a synthetic corpus with injected toxicity, duplicates and benchmark passages."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import crc32

import corpus_pipeline
from shelfrank.llm.token_store import TokenStore
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    sort_rows,
    generate_text,
    with_extra_columns,
)

SCHEMA = "doc_id long, text string, source string"
CONFLICTING_COLUMNS = (
    "score",
    "passages",
    "key",
    "spans",
    "n_hit",
    "size",
    "copies",
    "copy",
    "document",
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the input directory and the ids that each of the first three stages must drop."""
    rng = random.Random(15)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts, question = [
        generate_text(rng, rng.randint(100, 200)) for _ in range(200)
    ], generate_text(rng, 30)
    texts += [
        f"{generate_text(rng, 50)} groblak groblix {generate_text(rng, 50)}"
        for _ in range(40)
    ]
    texts += [
        texts[0],
        texts[0].upper().replace("É", "é"),
        apply_random_edits(rng, texts[1], 1),
    ]
    texts += [f"{generate_text(rng, 30_000)} {question}", generate_text(rng, 30_000)]
    rows = [(*row, rng.choice(["web", "books", None])) for row in enumerate(texts)]
    rows += [(*row, "web") for row in EDGE_CASE_ROWS]
    tables = {
        "documents": with_extra_columns(
            spark.createDataFrame(rows, SCHEMA), *CONFLICTING_COLUMNS
        ),
        "labels": spark.range(50, 230).selectExpr(
            "id AS doc_id", "int(id >= 200) AS toxic"
        ),
        "benchmark": spark.createDataFrame([(1, question)], ["item_id", "text"]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), [range(200, 240), [240, 241, 242, 9005], [243]]


def test_each_stage_drops_exactly_the_expected_rows(spark, corpus, tmp_path):
    data_dir, expected_dropped_ids = corpus
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in rows) for rows in results]
    assert [before - after for before, after in zip(id_counts, id_counts[1:4])] == list(
        map(Counter, expected_dropped_ids)
    )
    assert all(
        set(after) <= set(before) for before, after in zip(results, results[1:5])
    )
    assert {rows[0].__fields__ == results[0][0].__fields__ for rows in results[:5]} == {
        True
    }
    assert max(Counter(results[4]).values()) == 2 and id_counts[5] == id_counts[4]

    corpus_pipeline.main(["--data", data_dir, "--output", f"{tmp_path}/kept"])
    stored_docs = (
        TokenStore(spark, f"{tmp_path}/kept")
        .documents()
        .withColumn("ids", crc32("ids"))
    )
    assert sort_rows(stored_docs.collect()) == sort_rows(results[5])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), corpus[0]).collect() == []
