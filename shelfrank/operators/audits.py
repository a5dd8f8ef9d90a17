"""Data quality checks to run before training. Both sides of each join are pre-aggregated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    min_by,
    sha2,
    struct,
    when,
)

from shelfrank.columns import LABEL, PRODUCT, QUERY
from shelfrank.functions.text import null_to_empty
from shelfrank.operators.idf import explode_by_field


def catalog_coverage(
    pairs: DataFrame, attributes: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return one row counting pairs with missing catalog text and the catalog join's output rows."""
    description_counts = descriptions.groupBy(PRODUCT).agg(
        count("*").alias("descriptions")
    )
    attribute_counts = attributes.groupBy(PRODUCT).agg(count("value").alias("values"))
    products = (
        pairs.groupBy(PRODUCT)
        .agg(count("*").alias("n_rows"))
        .join(description_counts, PRODUCT, "left")
        .join(attribute_counts, PRODUCT, "left")
        .fillna({"descriptions": 0, "values": 0})
    )

    def count_weighted_rows(weight: Column, name: str) -> Column:
        return coalesce(F.sum(col("n_rows") * weight.cast("bigint")), lit(0)).alias(
            name
        )

    n_descriptions = col("descriptions")
    totals = products.agg(
        count_weighted_rows(lit(1), "pair_rows"),
        count(PRODUCT).alias("products"),
        count_weighted_rows(col(PRODUCT).isNull(), "null_product"),
        count_weighted_rows(n_descriptions == 0, "no_description"),
        count_weighted_rows(n_descriptions > 1, "several_descriptions"),
        count_weighted_rows(col("values") == 0, "no_attributes"),
        count_weighted_rows(greatest(n_descriptions, lit(1)), "joined_rows"),
    )
    n_pair_ids = pairs.agg(count_distinct("id")).scalar().alias("pair_ids")
    return totals.select("pair_rows", n_pair_ids, *totals.columns[1:])


def find_catalog_conflicts(pairs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return products with multiple distinct titles or multiple description rows."""
    title = col("product_title")
    n_rows = col("count")
    title_stats = pairs.dropna(subset=PRODUCT).groupBy(PRODUCT, title).count()
    title_stats = title_stats.groupBy(PRODUCT).agg(
        F.sum(n_rows).alias("pair_rows"),
        count(title).alias("titles"),
        min_by(title, struct(title.isNull(), -n_rows, title)).alias("usual_title"),
    )
    description_hash = sha2("product_description", 256).alias("text")
    description_stats = (
        descriptions.dropna(subset=PRODUCT).groupBy(PRODUCT, description_hash).count()
    )
    description_stats = description_stats.groupBy(PRODUCT).agg(
        F.sum(n_rows).alias("description_rows"), count("text").alias("descriptions")
    )
    count_cols = ["pair_rows", "titles", "description_rows", "descriptions"]
    products = title_stats.join(description_stats, PRODUCT, "full").fillna(
        0, count_cols
    )
    return products.filter("titles > 1 OR description_rows > 1")


def find_grade_conflicts(judged: DataFrame) -> DataFrame:
    """Return query-product pairs with conflicting grades, after deduplicating judgments."""
    judgments = judged.select("id", null_to_empty(QUERY).alias(QUERY), PRODUCT, LABEL)
    pairs = (
        judgments.dropna(subset=PRODUCT)
        .distinct()
        .groupBy(QUERY, PRODUCT)
        .agg(
            count("*").alias("judgments"),
            F.min(LABEL).alias("min_relevance"),
            F.max(LABEL).alias("max_relevance"),
            avg(LABEL).alias("mean_relevance"),
        )
    )
    return pairs.filter("min_relevance < max_relevance")


def find_heavy_keys(pairs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return skewed keys: products and queries that account for at least ``min_share`` of the rows.

    A fixed-size frequent-items sketch finds the candidates, and a second pass counts only those, so
    the long tail of keys is never shuffled.
    """
    keys = pairs.select(col(PRODUCT).cast("string"), QUERY)
    candidates = keys.freqItems(keys.columns, support=min_share / 2).first()
    candidate_cols = {
        name: when(
            col(name).isin([item for item in items if item is not None]), col(name)
        )
        for name, items in zip(keys.columns, candidates)
    }
    total_rows = pairs.count()
    return (
        keys.select(explode_by_field(candidate_cols, "key_value"))
        .dropna()
        .groupBy(col("field").alias("key_column"), "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
