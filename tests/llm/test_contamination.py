import random

import pytest

from shelfrank.llm.contamination import remove_contaminated_spans, find_contamination
from tests.compare import get_physical_plan
from tests.llm.brute_force import leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    apply_random_edits,
    sort_rows,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("settings", [{}, {"shard_bytes": 3000, "block_bytes": 900}])
def test_contamination_matches_brute_force(spark, settings):
    rng = random.Random(10)
    questions = [generate_text(rng, rng.randint(9, 40)) for _ in range(12)]
    items = [
        *enumerate(questions),
        (0, questions[0]),
        (100, questions[2]),
        (20, "A ROW"),
        (21, ""),
    ]
    items += [
        (22, None),
        (23, "?!"),
        (None, "other text"),
        (24, "ha " * 10),
        (25, "without an"),
    ]
    texts = [
        f"{generate_text(rng, 20)} {apply_random_edits(rng, rng.choice(questions), 1)}"
        for _ in range(60)
    ]
    words = questions[3].split(" ")
    texts += [
        " ".join(questions),
        questions[1].upper().replace(" ", "_,\n"),
        "ha " * 500,
    ]
    texts += [
        " ".join(words[:5]),
        " ".join(words[5:10]),
        f"{generate_text(rng, 50_000)} {questions[4]}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (0, texts[0])]

    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "key", "item_id", "spans"
    )
    actual = find_contamination(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), **settings
    ).collect()
    expected = leaks([text for _, text in rows], items)
    assert sort_rows(
        (row.doc_id, row.n_words, [span[:2] for span in row.spans], row.item_ids)
        for row in actual
    ) == sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected))
    assert all(
        row.n_hit == sum(stop - start for start, stop, *_ in row.spans)
        for row in actual
    )
    assert preserves_extra_columns(actual, "key", "item_id")


def test_searches_documents_without_shuffle(spark):
    docs, items = (
        spark.createDataFrame([(1, "a b")], schema) for schema in (SCHEMA, ITEMS_SCHEMA)
    )
    plan = get_physical_plan(find_contamination(docs, items))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_removes_spans_by_code_point_offset(spark):
    docs = spark.createDataFrame(
        [(1, "😀é [Où, est] ici: où est"), (2, None), (3, "où")], SCHEMA
    )
    cleaned = remove_contaminated_spans(
        docs, spark.createDataFrame([(1, "où est")], ITEMS_SCHEMA)
    )
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == [
        "😀é [] ici: ",
        None,
        "où",
    ]


def test_handles_empty_documents_or_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], SCHEMA)
    items = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), items).collect() == []
    assert find_contamination(docs, items.limit(0)).collect() == [
        (1, "a b", 2, [], [], 0)
    ]
