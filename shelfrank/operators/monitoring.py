"""Profile feature tables to detect constant features and drift before training or scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    percentile_approx,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from shelfrank.columns import FEATURE_VECTOR, FEATURES, LABEL, PRODUCT, PRODUCT_FIELDS
from shelfrank.operators.features import feature_array
from shelfrank.operators.reports import (
    share_of_total,
    union_with_label,
    top_k_rows,
    fill_missing_groups,
)
from shelfrank.sources.scratch import materialize

_TOLERANCE = 1e-12
# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000
_STEPS_PER_BLOCK = 4_000


def unpivot_features(features: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the twelve features to long format, with ``feature`` and ``value`` columns."""
    df = features.select(*keys, *(col(name).cast("double") for name in FEATURES))
    return df.unpivot(list(keys), list(FEATURES), "feature", "value")


def profile_features(features: DataFrame) -> DataFrame:
    """Compute each feature's range, mean, standard deviation and counts of zeros and ones."""
    value = col("value")
    return (
        unpivot_features(features)
        .groupBy("feature")
        .agg(
            count("*").alias("n_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("stddev_value"),
            count_if(F.abs(value) <= _TOLERANCE).alias("zero_rows"),
            count_if(F.abs(value - 1) <= _TOLERANCE).alias("one_rows"),
        )
    )


def compute_feature_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the train and test means and the Kolmogorov-Smirnov distance for each feature.

    The distance is exact for values rounded to six decimal places.
    """
    datasets = {"train": train.select(*FEATURES), "test": test.select(*FEATURES)}
    values = fill_missing_groups(
        unpivot_features(union_with_label(datasets), "pair_set"), feature=FEATURES
    )
    value_cols = {
        name: when(col("pair_set") == name, col("value")) for name in datasets
    }
    quantized_value = floor(col("value") * 1e6 + 0.5)
    histogram = values.groupBy("feature", quantized_value.alias("step")).agg(
        *(count(value).alias(name) for name, value in value_cols.items()),
        *(F.sum(value).alias(f"{name}_sum") for name, value in value_cols.items()),
    )
    histogram = materialize(histogram, "value-counts")
    totals = histogram.groupBy("feature").agg(
        *(F.sum(name).alias(f"{name}_rows") for name in datasets),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(name)).alias(f"{name}_mean")
            for name in datasets
        ),
    )
    freq_diff = try_divide("train", "train_rows") - try_divide("test", "test_rows")
    freq_diffs = histogram.join(broadcast(totals), "feature").withColumn(
        "change", freq_diff
    )
    max_cdf_diffs = _max_abs_running_sum(
        freq_diffs, ["feature", "train_mean", "test_mean"]
    )
    ks_distance = when(col("widest") > 1, 1.0).otherwise(col("widest"))
    return max_cdf_diffs.withColumn("ks_distance", ks_distance).drop("widest")


def _max_abs_running_sum(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the maximum absolute running sum of ``change`` per key, ordered by ``step``.

    Sums are computed within small blocks of steps and then across blocks, so no single task has to
    sort all the steps for a key.
    """
    running_sum = F.sum("change").over(
        Window.partitionBy(*keys, "block").orderBy("step")
    )
    blocks = (
        df.withColumn("block", floor(col("step") / _STEPS_PER_BLOCK))
        .withColumn("sum", running_sum)
        .groupBy(*keys, "block")
        .agg(
            F.sum("change").alias("change"),
            F.min("sum").alias("low"),
            F.max("sum").alias("high"),
        )
    )
    offset = F.sum("change").over(Window.partitionBy(*keys).orderBy("block")) - col(
        "change"
    )
    max_abs = greatest(F.abs(offset + col("low")), F.abs(offset + col("high")))
    return (
        blocks.withColumn("widest", max_abs)
        .groupBy(*keys)
        .agg(F.max("widest").alias("widest"))
    )


def approx_feature_bins(features: DataFrame, n_bins: int = 32) -> DataFrame:
    """Estimate each feature's inner equal-frequency bin edges using mergeable quantile sketches."""
    quantiles = [edge / n_bins for edge in range(1, n_bins)]
    edges = percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias("edges")
    bins = (
        unpivot_features(features)
        .groupBy("feature")
        .agg(count("*").alias("n_rows"), edges)
    )
    exploded = bins.select(
        "feature", "n_rows", posexplode("edges").alias("index", "edge")
    )
    return exploded.select(
        "feature", (col("index") + 1).alias("edge_no"), "n_rows", "edge"
    )


def compute_grade_distribution(features: DataFrame) -> DataFrame:
    """Compute row and product counts and mean cosine similarities per grade (in hundredths)."""
    grade = F.round(col(LABEL) * 100).try_cast("bigint").alias("grade_hundredths")
    means = {f"mean_{field}_cosine": avg(f"{field}_cosine") for field in PRODUCT_FIELDS}
    grades = features.groupBy(grade).agg(
        count("*").alias("n_rows"),
        count_distinct(PRODUCT).alias("products"),
        *(mean.alias(name) for name, mean in means.items()),
    )
    return grades.select(
        "grade_hundredths", "n_rows", share_of_total(grades), "products", *means
    )


def preview_features(features: DataFrame, k: int = 20) -> DataFrame:
    """Return the first ``k`` rows by id with their feature vectors, in deterministic order."""
    sort_keys = ["id", *(F.round(name, 6) for name in FEATURES), *FEATURES]
    return top_k_rows(
        features.select("id", PRODUCT, LABEL, *FEATURES), sort_keys, k
    ).select(
        col("place").alias("row_no"),
        "id",
        PRODUCT,
        LABEL,
        feature_array().alias(FEATURE_VECTOR),
    )
