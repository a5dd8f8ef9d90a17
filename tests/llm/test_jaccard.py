import random

import pytest

from shelfrank.llm import jaccard
from shelfrank.llm.components import find_component_roots
from shelfrank.llm.jaccard import drop_near_duplicates, jaccard_join
from shelfrank.llm.voronoi import join_regions
from shelfrank.sources.files import Location
from tests.llm.brute_force import connected_components, is_similar, shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    apply_random_edits,
    sort_rows,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)


def generate_overlapping_texts(
    rng: random.Random, n_texts: int, n_words: int
) -> list[str]:
    """Generate texts from a vocabulary small enough that unrelated texts share shingles."""
    return [" ".join(rng.choices("abcdef", k=n_words)) for _ in range(n_texts)]


def make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(3)
    base = generate_text(rng, 120)
    boilerplate = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(60):
        edit_chain.append(
            apply_random_edits(rng, rng.choice(edit_chain[-3:]), rng.randint(1, 3))
        )
    numbers = [str(number) for number in range(15)]
    overlapping = generate_overlapping_texts(rng, 80, 400)
    texts = [
        *overlapping,
        *(
            apply_random_edits(rng, text, rng.randint(0, 12))
            for text in overlapping[:10] * 2 + overlapping[:1] * 30
        ),
        *(overlapping[11][:length] for length in range(620, 660, 4)),
        *(apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(70)),
        *edit_chain,
        *(f"{boilerplate} {generate_text(rng, rng.randint(5, 30))}" for _ in range(30)),
        *[generate_text(rng, 50)] * 40,
        *(" ".join(numbers[:size]) for size in (8, 9, 12, 15)),
        *("Two Words", "two\twords ", "words two", "É", "é"),
        *(long_text, apply_random_edits(rng, long_text, 300)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base)]


@pytest.mark.parametrize(
    "percent, width, settings",
    [
        (80, 5, {"count_links": False}),
        (80, 5, {"count_links": True, "leaf_sets": 4, "pivots": 3}),
        (80, 5, {"count_links": False, "task_items": 4000, "leaf_sets": 4}),
        (95, 2, {"count_links": True, "task_items": 2000, "leaf_sets": 2}),
        (50, 3, {"count_links": True, "task_items": 6000}),
    ],
)
def test_components_match_brute_force(spark, percent, width, settings):
    rows = make_near_duplicate_rows()
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "key", "first", "component_id"
    )
    actual = jaccard_join(docs, percent / 100, width, **settings).collect()

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = connected_components(
        ids, shingle_sets, lambda a, b: is_similar(a, b, percent)
    )
    expected = [
        (i, len(shingle_set), min_id, n)
        for i, shingle_set, (n, min_id) in zip(ids, shingle_sets, components)
    ]
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][
        : 3 + settings["count_links"]
    ]
    assert sort_rows(
        [row[column] for column in columns] for row in actual
    ) == sort_rows(row[: len(columns)] for row in expected)
    assert preserves_extra_columns(actual, "key", "first")


def test_near_duplicate_group_exceeding_task_limit_forms_one_component(spark):
    rng = random.Random(16)
    base = generate_text(rng, 150)
    docs = spark.createDataFrame(
        [(i, apply_random_edits(rng, base, 1)) for i in range(3000)], SCHEMA
    )
    components = jaccard_join(docs, count_links=False, task_items=50_000)
    assert components.groupBy("component_id").count().collect() == [(0, 3000)]


def test_replication_is_bounded_for_texts_with_common_shingles(spark, monkeypatch):
    member_counts = []

    def spy_join_regions(members, join):
        member_counts.append(members.count())
        return join_regions(members, join)

    monkeypatch.setattr(jaccard, "join_regions", spy_join_regions)
    texts = generate_overlapping_texts(random.Random(17), 80, 400)
    texts += [f"{text} more" for text in texts[:20]]
    actual = jaccard_join(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    assert sorted(actual.select("doc_id", "component_id", "n_links").collect()) == [
        (i, i % 80, int(i % 80 < 20)) for i in range(100)
    ]
    assert sum(member_counts) <= 2 * len(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(4), 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    deduplicated = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sort_rows(deduplicated) == sort_rows({rows[1], *EDGE_CASE_ROWS})


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_span_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
    assert sorted(roots) == sorted(expected.items())


def test_deletes_shingle_sample_files_before_shuffling_texts(spark, monkeypatch):
    original_stored = jaccard.stored
    original_links = jaccard._links
    sample_files = []
    remaining_files = []

    def spy_stored(df, label):
        table = original_stored(df, label)
        if label == "shingle-samples":
            sample_files.extend(table.inputFiles())
        return table

    def spy_links(*args):
        remaining_files.extend(
            path for path in sample_files if Location(spark, path).exists()
        )
        return original_links(*args)

    monkeypatch.setattr(jaccard, "stored", spy_stored)
    monkeypatch.setattr(jaccard, "_links", spy_links)
    text, other_text = (generate_text(random.Random(seed), 100) for seed in (1, 2))
    docs = spark.createDataFrame(
        [(1, text), (2, f"{text} end"), (3, other_text)], ["doc_id", "text"]
    )
    actual = jaccard_join(docs).select("doc_id", "component_id").collect()
    assert dict(actual) == {1: 1, 2: 1, 3: 3}
    assert sample_files and not remaining_files
