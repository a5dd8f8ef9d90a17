import random
from collections import Counter

import numpy as np
import pytest

from shelfrank.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    pivotal_round,
    plan_mix,
)
from tests.llm.brute_force import split_on_whitespace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    preserves_extra_columns,
    with_extra_columns,
)

SCHEMA = "doc_id long, text string, source string"
# Sorted by code point, which differs from UTF-16 sort order.
SOURCES = ["B", "a10", "a2", "blank", "ｚ", "😀", None]


def make_multi_source_rows() -> list[tuple]:
    rng = random.Random(7)
    sources = rng.choices(SOURCES, [1, 12, 3, 0, 2, 4, 3], k=900)
    rows = [
        (i, "word " * rng.randint(1, 40), source) for i, source in enumerate(sources)
    ]
    edge_cases = [(doc_id, text, "a2") for doc_id, text in EDGE_CASE_ROWS]
    return [
        *rows,
        *edge_cases,
        (1000, " ", "blank"),
        (1001, "long " * 900 + "g" * 3_000_000, "B"),
    ]


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


@pytest.mark.parametrize("group_rows", [4096, 8])
def test_sources_meet_targets_regardless_of_partitioning(spark, group_rows):
    rows = make_multi_source_rows()
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "weight", "mass", "size"
    )
    weights = assign_round_robin_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights, group_rows=group_rows).collect()
    assert sort_rows(row[:3] for row in plan) == sort_rows(rows)
    assert all(
        row.size == len(split_on_whitespace(row.text)) and 0 <= row.copies <= 2
        for row in plan
    )
    assert preserves_extra_columns(plan, "weight", "mass")

    by_source = {name: [row for row in plan if row.source == name] for name in SOURCES}
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    targets = compute_capped_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 3)))
    for name, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[name]) <= 20
        )

    repartitioned_plan = plan_mix(
        docs.repartition(5), weights, group_rows=group_rows
    ).collect()
    assert sort_rows(repartitioned_plan) == sort_rows(plan)


def test_pivotal_rounding_preserves_total_and_expected_values():
    fractions = [0.1, 0.5, 0.9, 0.3, 0.0, 0.7]
    masses = [9, 1, 4, 4, 2, 30]
    draws = np.random.default_rng(8).random((20_000, len(masses))).tolist()
    rounded = np.array(
        [pivotal_round(fractions, masses, trial_draws) for trial_draws in draws]
    )
    assert rounded @ masses == pytest.approx(np.dot(fractions, masses))
    assert (rounded % 1 != 0).sum(axis=1).max() == 1
    assert rounded.mean(axis=0) == pytest.approx(fractions, abs=0.015)


def test_mix_upsamples_rows_and_skips_sources_without_weight(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "x"), (2, "c", "x"), (3, "d e f", "y")], SCHEMA
    )
    weights = spark.createDataFrame(
        [("x", 1.0), ("y", None)], "source string, weight double"
    )
    assert Counter(row.doc_id for row in mix_sources(docs, weights).collect()) == {
        1: 2,
        2: 2,
    }


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert plan_mix(docs, assign_round_robin_weights(docs, [1])).collect() == []
