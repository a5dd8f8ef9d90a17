"""Tests for adaptive approximate search, synonym learning and spelling correction."""

import random

import pytest

from shelfrank.functions.analyzer import Analyzer
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.idf import COUNTS_SCHEMA, Idf
from shelfrank.operators.retrieval import DescriptionIndex
from shelfrank.operators.synonyms import expand_queries, learn_synonyms
from shelfrank.plans.evaluation import evaluate_synonym_expansion
from shelfrank.plans.text import correct_query_spelling, learn_term_synonyms
from shelfrank.sources import scratch
from tests.awkward_shop import generate_edge_case_tables, write_shop_tables
from tests.brute_force import queries as brute_force
from tests.brute_force.shop import LocalShopDataset
from tests.compare import assert_same_rows

ANALYZER = Analyzer(frozenset())
JUDGMENTS_SCHEMA = (
    "product_uid int, product_title string, search_term string, relevance double"
)


def build_catalog(spark, texts):
    df = spark.createDataFrame(
        enumerate(texts), "product_uid int, product_description string"
    )
    return Catalog.of_descriptions(df.coalesce(2), ANALYZER)


@pytest.mark.parametrize("n_decoys", [6, 15, 40])
def test_search_finds_best_match_deep_in_posting_lists(spark, n_decoys):
    """Each decoy has a higher weight for one term, so it precedes the best match in that list."""
    catalog = build_catalog(spark, ["red hose", *["red", "hose"] * n_decoys])
    uniform_counts = spark.createDataFrame([("query", -1, 9)], COUNTS_SCHEMA)
    index = DescriptionIndex.build(
        catalog, Idf.from_counts(uniform_counts, ANALYZER.n_buckets)
    )
    queries = spark.createDataFrame([("red hose",), ("unknown",)], "search_term string")
    assert_same_rows(
        index.search_approximately(queries, k=1), [("red hose", 0, 1, 1.0)]
    )


def test_search_results_are_independent_of_query_batch(tables):
    catalog = Catalog.of_descriptions(tables.descriptions, tables.analyzer)
    index = DescriptionIndex.build(catalog, tables.train_idf)
    queries = tables.unjudged.select("search_term").distinct()
    is_short = "length(search_term) < 15"
    expected = index.search_approximately(queries.dropna(), k=1).filter(is_short)
    assert_same_rows(
        index.search_approximately(queries.filter(is_short), k=1), expected
    )


def build_index_with_long_postings(spark, n_products):
    """Index two synthetic descriptions per product. A small vocabulary makes posting lists long."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]

    def make_text(max_words):
        return " ".join(rng.choices(words, k=rng.randint(1, max_words)))

    descriptions = [(i // 2, make_text(3)) for i in range(2 * n_products)] + [(0, None)]
    df = spark.createDataFrame(
        descriptions, "product_uid int, product_description string"
    )
    uniform_counts = spark.createDataFrame([("query", -1, 9)], COUNTS_SCHEMA)
    idf = Idf.from_counts(uniform_counts, ANALYZER.n_buckets)
    queries = spark.createDataFrame(
        sorted({(make_text(6),) for _ in range(40)}), "search_term string"
    )
    return DescriptionIndex.build(Catalog.of_descriptions(df, ANALYZER), idf), queries


def test_long_posting_lists_do_not_increase_materialized_rows(spark, monkeypatch):
    index, queries = build_index_with_long_postings(spark, 1500)
    write_and_read = scratch.write_and_read
    row_counts = []

    def write_and_count(*args):
        df = write_and_read(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "write_and_read", write_and_count)
    results = index.search_approximately(queries).collect()
    assert len(results) == 10 * queries.count()
    assert sum(row_counts) < 2 * len(results)


@pytest.mark.parametrize("min_recall", [0.9, 1.0])
def test_sharded_search_meets_min_recall_at_every_rank(spark, min_recall):
    index, queries = build_index_with_long_postings(spark, 150)
    exact = index.search(queries, k=150).collect()
    cosine_by_rank = {
        (row.search_term, row.place): row.cosine for row in exact if row.place <= 10
    }
    cosine_by_product = {
        (row.search_term, row.product_uid): row.cosine for row in exact
    }
    results = index.search_approximately(
        queries, 10, min_recall, shard_postings=120
    ).collect()
    assert sorted((row.search_term, row.place) for row in results) == sorted(
        cosine_by_rank
    )
    for query, product, rank, cosine in results:
        assert cosine == pytest.approx(cosine_by_product[query, product])
        assert cosine >= min_recall * cosine_by_rank[query, rank] - 1e-9


@pytest.mark.parametrize("n_buckets", [1, 20_000])
def test_term_is_unmatched_only_if_no_description_contains_exact_term(spark, n_buckets):
    title_queries = [
        ("Shovel", "spade"),
        ("Wrench", "spanner"),
        *[("Hammer", "hammer")] * 6,
    ]
    pairs = [(i, *title_queries[i % 8], 3.0) for i in range(48)]
    judgments = spark.createDataFrame(pairs, JUDGMENTS_SCHEMA)
    texts = [(i, text) for i in range(48) for text in ("a spade", None)]
    descriptions = spark.createDataFrame(texts, ["product_uid", "product_description"])
    catalog = Catalog.of_descriptions(descriptions, Analyzer(frozenset(), n_buckets))
    actual = learn_synonyms(judgments, catalog).select(
        "query_term", "product_term", "products"
    )
    assert_same_rows(actual, [("spanner", "wrench", 6)])


def test_synonym_requires_multiple_relevant_products(spark):
    pairs = [(i, f"Steel brand{i} Wrenches", "steel spanners", 3.0) for i in range(6)]
    pairs += [(i, f"Steel brand{i} Hammer", "spanner", 1.0) for i in range(10, 40)]
    pairs += [(i, f"Steel brand{i} Hammer", "hammer", 3.0) for i in range(10, 40)]
    pairs += [(50, "Steel Gutter", "downpipe", 3.0)] * 99
    pairs += [(i, "Steel Shovel", "spade", 3.0) for i in range(60, 66)]
    judgments = spark.createDataFrame(pairs, JUDGMENTS_SCHEMA).coalesce(2)
    catalog = build_catalog(spark, [""] * 60 + ["also called a spade"] * 6)

    synonyms = learn_synonyms(judgments, catalog)
    actual = synonyms.select(
        "query_term", "product_term", "product_word", "products", "confidence"
    )
    assert_same_rows(actual, [("spanner", "wrench", "wrenches", 6, 1.0)])
    expanded = (
        expand_queries(judgments, synonyms, ANALYZER).select("search_term").collect()
    )
    assert len(expanded) == len(pairs)
    changed_queries = {query for query, in expanded} - {pair[2] for pair in pairs}
    assert changed_queries == {"steel spanners wrenches", "spanner wrenches"}


def test_spelling_correction_matches_brute_force_for_typos_at_any_position(
    spark, tmp_path
):
    rng = random.Random(17)

    def add_typos(word):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(word) + 1)
            head = word[:pos]
            tail = word[pos:]
            letter = rng.choice("abcd")
            transposed = tail[1::-1] + tail[2:]
            word = head + rng.choice(
                [tail[1:], letter + tail, letter + tail[1:], transposed]
            )
        return word

    # Use a small alphabet so that many synthetic words tie on edit distance.
    words = ["".join(rng.choices("abcd", k=rng.randint(3, 14))) for _ in range(60)]
    queries = [f" {add_typos(rng.choice(words)).title()} x9" for _ in range(400)]
    pairs = [
        (pair_id, 1, rng.choice(words), query) for pair_id, query in enumerate(queries)
    ]
    data_dir = write_shop_tables(
        tmp_path, generate_edge_case_tables() | {"test_pairs": pairs}
    )
    expected = list(brute_force.correct_query_spelling(LocalShopDataset(data_dir)))
    assert 100 < sum(row[3] for row in expected) < sum(row[2] for row in expected)
    assert_same_rows(correct_query_spelling(spark, data_dir), expected)


def test_synonyms_learned_from_sample_data_reduce_validation_rmse(spark, sample_dir):
    top_synonyms = learn_term_synonyms(spark, sample_dir("sf0.1")).filter("place = 1")
    synonyms = dict(top_synonyms.select("query_term", "product_term").collect())
    assert synonyms.items() >= {
        ("spanner", "wrench"),
        ("spade", "shovel"),
        ("chissel", "chisel"),
    }
    baseline, expanded = evaluate_synonym_expansion(
        spark, sample_dir("sf0.1")
    ).collect()
    assert expanded.validation_rmse < baseline.validation_rmse
