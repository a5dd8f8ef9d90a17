"""Per-query score reports: top-k products, ranking quality and poorly served queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    least,
    lit,
    log2,
    when,
)

from shelfrank.columns import LABEL, PREDICTION, PRODUCT, QUERY
from shelfrank.operators.reports import descending, top_k_per_group
from shelfrank.sources.scratch import materialize, use_small_arrow_batches


def _score_ordering() -> list[Column | str]:
    return [descending("score", 6), PRODUCT]


def rank_candidates(scored: DataFrame, score_col: str, k: int = 10) -> DataFrame:
    """Return each query's top ``k`` products by maximum score, with its ``candidates`` count."""
    candidates = scored.dropna(subset=PRODUCT).groupBy(QUERY, PRODUCT)
    with use_small_arrow_batches(scored.sparkSession):
        candidates = materialize(
            candidates.agg(F.max(score_col).alias("score")), "candidates"
        )
    counts = candidates.groupBy(QUERY).agg(count("*").alias("candidates"))
    top_k = top_k_per_group(candidates, [QUERY], _score_ordering(), k)
    return top_k.join(counts, QUERY).select(
        QUERY, PRODUCT, "place", "score", "candidates"
    )


def compute_ndcg(scored: DataFrame, k: int = 10) -> DataFrame:
    """Compute NDCG@k for queries with multiple products, using mean relevance as the gain."""
    products = scored.dropna(subset=PRODUCT).groupBy(QUERY, PRODUCT)
    products = products.agg(avg(LABEL).alias("gain"), F.max(PREDICTION).alias("score"))
    products = materialize(products, "judged-products")

    def compute_dcg(order_by: list[Column | str], name: str) -> DataFrame:
        total = F.sum(col("gain") / log2(col("place") + 1))
        return (
            top_k_per_group(products, [QUERY], order_by, k)
            .groupBy(QUERY)
            .agg(total.alias(name))
        )

    dcg, idcg = col("dcg"), col("ideal_dcg")
    return (
        products.groupBy(QUERY)
        .agg(count("*").alias("products"))
        .filter("products > 1")
        .join(compute_dcg(_score_ordering(), "dcg"), QUERY)
        .join(compute_dcg([desc("gain")], "ideal_dcg"), QUERY)
        .withColumn("ndcg", when(idcg > 0, least(dcg / idcg, lit(1.0))))
    )


def find_poorly_served_queries(
    scored: DataFrame, score_col: str, threshold: float = 2.0
) -> DataFrame:
    """Return the queries whose best candidate scores below the threshold."""
    query_stats = scored.groupBy(QUERY).agg(
        count_distinct("id").alias("pair_ids"),
        count_distinct(PRODUCT).alias("products"),
        F.max(score_col).alias("best_score"),
    )
    return query_stats.filter(F.round("best_score", 6) < threshold)
