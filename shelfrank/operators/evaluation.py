"""Evaluation reports for prediction error, score shift between runs and inter-rater agreement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    size,
    sqrt,
    var_samp,
)

from shelfrank.columns import LABEL, PREDICTION, QUERY
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.text import remove_empty_tokens
from shelfrank.operators.reports import (
    descending,
    share_of_total,
    union_with_label,
    top_k_rows,
)


def _squared_error(prediction_col: str = PREDICTION) -> Column:
    error = col(prediction_col) - col(LABEL)
    return error * error


def rmse(prediction_col: str = PREDICTION) -> Column:
    """Return a root mean squared error aggregate, which is null for empty input."""
    return sqrt(avg(_squared_error(prediction_col))).alias("rmse")


def _count_and_mean_aggs() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        avg(LABEL).alias("mean_relevance"),
        avg(PREDICTION).alias("mean_prediction"),
    ]


def compute_errors_by_split(scored: DataFrame, model_cols: list[str]) -> DataFrame:
    """Compute RMSE, MAE and maximum absolute error per split for each column in ``model_cols``."""
    abs_error = F.abs(col(PREDICTION) - col(LABEL))
    return (
        scored.unpivot(["split", LABEL], model_cols, "model", PREDICTION)
        .groupBy("model", "split")
        .agg(
            count("*").alias("n_rows"),
            rmse(),
            avg(abs_error).alias("mae"),
            F.max(abs_error).alias("max_error"),
        )
    )


def compute_errors_by_segment(
    scored: DataFrame, analyzer: Analyzer, max_terms: int = 6
) -> DataFrame:
    """Compute errors by query term count (capped at ``max_terms``) and catalog coverage.

    Rows are pre-aggregated by query to avoid analyzing the same query for every row.
    """
    coverage_cols = ["has_description", "has_attributes"]
    query_totals = scored.groupBy(QUERY, *coverage_cols).agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("grades"),
        F.sum(PREDICTION).alias("predictions"),
        F.sum(_squared_error()).alias("squares"),
    )
    term_count = least(size(remove_empty_tokens(analyzer.terms(QUERY))), lit(max_terms))
    n_rows = F.sum("n")
    return (
        query_totals.withColumn("query_terms", term_count)
        .groupBy("query_terms", *coverage_cols)
        .agg(
            n_rows.alias("n_rows"),
            (F.sum("grades") / n_rows).alias("mean_relevance"),
            (F.sum("predictions") / n_rows).alias("mean_prediction"),
            sqrt(F.sum("squares") / n_rows).alias("rmse"),
        )
    )


def compute_rater_agreement(votes: DataFrame) -> DataFrame:
    """Compute inter-rater agreement from valid votes, grouped by vote count per request.

    ``vote_stddev`` is the pooled standard deviation of a single vote. ``rmse_floor`` is the
    standard error of the mean vote, a lower bound on any model's expected RMSE against that mean.
    """
    request_stats = votes.groupBy("request_id").agg(
        count("*").alias("votes"), var_samp("grade").alias("variance")
    )
    agreement = (
        request_stats.filter("votes > 1")
        .groupBy("votes")
        .agg(
            count("*").alias("requests"),
            (count_if(col("variance") == 0) / count("*")).alias("unanimous_share"),
            sqrt(avg("variance")).alias("vote_stddev"),
        )
    )
    return agreement.withColumn("rmse_floor", col("vote_stddev") / sqrt("votes"))


def compute_score_shift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the shift in max prediction per id between two scoring runs on the same pairs."""
    runs = {"before": before, "after": after}
    scores = {
        name: df.select("id", df[PREDICTION].alias(name)) for name, df in runs.items()
    }
    is_after = col("scoring") == "after"
    shifts = (
        union_with_label(scores, "scoring")
        .dropna(subset="id")
        .groupBy("id")
        .agg(
            (F.max("after") - F.max("before")).alias("shift"),
            (F.min(is_after) != F.max(is_after)).alias("in_both"),
        )
    )
    shift = col("shift")
    return shifts.filter("in_both").agg(
        count("*").alias("pair_ids"),
        avg(shift).alias("mean_shift"),
        sqrt(avg(shift * shift)).alias("rms_shift"),
        F.max(F.abs(shift)).alias("max_shift"),
    )


def find_worst_queries(scored: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` queries by sum of squared errors."""
    total_squared_error = F.sum(_squared_error()).alias("squared_error")
    query_stats = scored.groupBy(QUERY).agg(
        total_squared_error, *_count_and_mean_aggs()
    )
    return top_k_rows(query_stats, [descending("squared_error", 6), QUERY], k).select(
        QUERY, "place", "n_rows", "squared_error", "mean_relevance", "mean_prediction"
    )


def build_calibration_table(scored: DataFrame, bins_per_grade: int = 4) -> DataFrame:
    """Bin rows by predicted score and compare the mean label and mean prediction in each bin."""
    score_bin = floor(col(PREDICTION) * bins_per_grade).alias("band")
    bin_stats = scored.groupBy(score_bin).agg(*_count_and_mean_aggs(), rmse())
    return bin_stats.select(
        "band",
        "n_rows",
        share_of_total(bin_stats),
        "mean_prediction",
        "mean_relevance",
        "rmse",
    )
