"""Tests that skew handling redistributes hot keys without changing results."""

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfrank.operators import matching, skew
from shelfrank.operators.attributes import count_attribute_terms
from shelfrank.operators.catalog import Catalog, CatalogText
from shelfrank.operators.features import select_feature_columns, featurize
from shelfrank.operators.reports import top_k_per_group
from shelfrank.operators.skew import skew_join
from shelfrank.operators.tfidf import (
    distinct_texts,
    compute_tfidf_weights,
    audit_zero_vectors,
)
from shelfrank.plans import deliveries, features, maintenance, preparation, scoring
from shelfrank.sources.scratch import materialize
from tests.awkward_shop import generate_edge_case_tables, write_shop_tables
from tests.brute_force import queries as brute_force
from tests.brute_force.shop import LocalShopDataset
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def nothing_is_small(set_conf, monkeypatch):
    """Force the large-table code path: disable broadcast joins and salt even low-count keys."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 5)


def make_keyed_df(spark, n_rows, key_expr, value_col):
    return spark.range(n_rows, numPartitions=16).selectExpr(
        f"{key_expr} AS key", f"id % 3 AS {value_col}"
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "full", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = make_keyed_df(
        spark, 600, "element_at(array(1, 2, 3, NULL, id), int(id / 120) + 1)", "a"
    )
    right = make_keyed_df(
        spark, 500, "element_at(array(1, 4, 481, id + 200), int(id / 125) + 1)", "b"
    )
    right = right.union(make_keyed_df(spark, 2, "2", "b"))
    assert_same_rows(skew_join(left, right, ["key"], how), left.join(right, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, set_conf, hot_key):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    left = make_keyed_df(spark, 60_000, f"if(id % 3 = 0, {hot_key}, id)", "a")
    joined = skew_join(left, make_keyed_df(spark, 100, "id", "b"), ["key"])
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 60_000 / 8
    assert "NestedLoop" not in get_physical_plan(joined)


@pytest.mark.parametrize("hot_left, hot_right", [(20_000, 1), (600, 600)])
def test_single_partition_or_high_fanout_hot_key_is_redistributed(
    spark, set_conf, nothing_is_small, hot_left, hot_right
):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    left, right = (
        spark.range(60_000, numPartitions=2).selectExpr(
            f"if(id < {n}, 0, id) key", f"id {name}"
        )
        for name, n in {"a": hot_left, "b": hot_right}.items()
    )
    counts_df = (
        skew_join(left, right, ["key"], "inner").groupBy(spark_partition_id()).count()
    )
    sizes = [row["count"] for row in counts_df.collect()]
    assert (
        sum(sizes) == hot_left * hot_right + 60_000 - hot_left
        and max(sizes) < sum(sizes) / 8
    )


def test_exploded_side_is_never_broadcast(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 3000000)) AS key")
    small_df = make_keyed_df(spark, 1000, "id", "b")
    assert not skew.is_broadcastable(exploded_df)
    for join_inputs in [(exploded_df, small_df), (small_df, exploded_df)]:
        plan = get_physical_plan(skew_join(*join_inputs, ["key"], "inner"))
        assert "Generate" not in plan.partition("BroadcastExchange")[2]


@pytest.mark.usefixtures("nothing_is_small")
def test_featurize_scans_pairs_three_times(spark, tables, shop):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    pairs = tables.unjudged.mapInArrow(count_rows, tables.unjudged.schema)
    featurize(pairs, tables.catalog).collect()
    assert rows_scanned.value == 3 * len(shop.test_pairs)


def test_small_side_is_broadcast_without_counting_keys(spark):
    large = make_keyed_df(spark, 10**14, "id % 2", "a")
    small = make_keyed_df(spark, 9, "id", "b")
    plan = get_physical_plan(skew_join(large, small, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_table_of_repeated_long_text_is_not_broadcastable(spark):
    df = spark.range(30_000).selectExpr("id", "repeat('long text ', 1000) AS text")
    assert not skew.is_broadcastable(materialize(df, "copies"))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_applies_partial_limit_before_shuffle(spark, k):
    df = spark.range(9000, numPartitions=4).selectExpr("id", "if(id < 2, id, 9) AS key")
    top_k = top_k_per_group(df, ["key"], [desc("id")], k)
    assert_same_rows(
        top_k, [(0, 0, 1), (1, 1, 1), *((8999 - i, 9, i + 1) for i in range(k))]
    )
    assert "Partial" in get_physical_plan(
        top_k
    ) or "SPARK_PARTITION_ID" in get_physical_plan(top_k)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "plan",
    [
        features.featurize_test_pairs,
        preparation.enrich_pairs,
        deliveries.validate_csv_delivery,
        maintenance.merge_description_updates,
        scoring.retrieve_for_head_queries,
    ],
)
def test_salted_joins_preserve_query_results(spark, shop_dir, shop, plan):
    assert_same_rows(plan(spark, shop_dir), getattr(brute_force, plan.__name__)(shop))


def test_catalog_is_pruned_to_products_in_small_batch(tables, shop, set_conf):
    catalog, idf = tables.catalog, tables.train_idf
    ids = sorted({row.id for row in shop.test})[:20]
    batch = materialize(tables.unjudged.filter(col("id").isin(ids)), "batch")
    set_conf(
        "spark.sql.autoBroadcastJoinThreshold",
        skew.estimate_size_bytes(catalog.rows) - 1,
    )
    pruned_catalog = catalog.narrowed_to(batch)
    assert pruned_catalog.rows.count() < catalog.rows.count()
    expected = [
        row for row in brute_force.featurize_with_train_idf(shop) if row[0] in ids
    ]
    assert_same_rows(
        select_feature_columns(featurize(batch, pruned_catalog, idf)), expected
    )


@pytest.mark.parametrize(
    "plan",
    [
        features.term_hits,
        features.featurize_test_pairs,
        features.term_hit_variants,
        features.attribute_hit_rates,
    ],
)
def test_handles_megabyte_token_on_hot_product(spark, tmp_path, plan):
    table_rows = generate_edge_case_tables()
    markup = "".join(f"<td>XK{number}🔨</td>" for number in range(50_000))
    table_rows["product_attributes"].append(
        (1, "Markup", f"{markup}generously</cordlesz>")
    )
    data_dir = write_shop_tables(tmp_path, table_rows)
    assert_same_rows(
        plan(spark, data_dir),
        getattr(brute_force, plan.__name__)(LocalShopDataset(data_dir)),
    )


class TestLongAttributeTexts:
    """Use low limits to exercise the code path for products with very many attribute values."""

    def test_term_counts(self, tables, shop):
        counts = count_attribute_terms(tables.attributes, tables.analyzer, max_bytes=0)
        assert_same_rows(counts, brute_force.hashed_term_counts(shop))

    def test_trailing_whitespace(self, spark, tables, shop):
        products = [
            ["a ", "a ", "", " "],
            ["\tb  ", " ", " ", "\t", "\n\n"],
            [" ", ""],
            ["", ""],
        ]
        rows = [(uid, value) for uid, values in enumerate(products) for value in values]
        attributes = spark.createDataFrame(rows, "product_uid int, value string")
        counts = [shop.counts(" ".join(sorted(values))) for values in products]
        expected = [
            (uid, *entry) for uid, freqs in enumerate(counts) for entry in freqs.items()
        ]
        assert_same_rows(
            count_attribute_terms(attributes, tables.analyzer, max_bytes=0), expected
        )

    def test_features(self, tables, shop):
        catalog = Catalog.build(
            tables.attributes, tables.descriptions, tables.analyzer, 20
        )
        assert catalog.long
        features_df = select_feature_columns(featurize(tables.unjudged, catalog))
        assert_same_rows(features_df, brute_force.featurize_test_pairs(shop))

    def test_vectors(self, tables, shop):
        catalog = Catalog.build(
            tables.attributes, tables.descriptions, tables.analyzer, 0
        )
        texts = distinct_texts(tables.judged, catalog)
        assert_same_rows(
            compute_tfidf_weights(texts, 20_000), brute_force.tfidf_weights(shop)
        )
        expected_audit = [
            row[1:] for row in brute_force.zero_vector_audit(shop) if row[0] == "train"
        ]
        assert_same_rows(audit_zero_vectors(texts), expected_audit)

    def test_hit_variants(self, tables, shop):
        catalog = CatalogText.join(
            tables.attributes, tables.descriptions, max_joined_bytes=20
        )
        variants = matching.compare_term_hit_variants(
            tables.judged, catalog, tables.analyzer
        )
        assert_same_rows(variants, brute_force.term_hit_variants(shop))

    def test_hit_rates(self, tables, shop):
        inputs = (tables.unjudged, tables.attributes)
        rates = matching.compute_attribute_hit_rates(*inputs, max_scanned_values=2)
        assert_same_rows(rates, brute_force.attribute_hit_rates(shop))
