"""Reporting helpers: top-k selection, shares of totals and small result DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def descending(column: Column | str, decimals: int) -> Column:
    """Return a descending sort expression on the column rounded to ``decimals`` places.

    Floating-point sums vary slightly between runs, so rounding keeps rankings stable.
    """
    return F.round(column, decimals).desc()


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Each task emits only its local top ``k`` per group, so a large group never lands on one task.
    Spark applies this optimization up to ``windowGroupLimitThreshold``; for a larger ``k``, the
    per-partition limit is applied explicitly.
    """

    def rank_and_limit(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", rank).where(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("task", spark_partition_id()), *group_cols, "task"
        ).drop("task")
    return rank_and_limit(df, *group_cols)


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top ``k`` rows with a 1-based ``place``, limiting before the window."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("place", rank)


def share_of_total(group_counts: DataFrame, count_col: str = "n_rows") -> Column:
    """Return each group's count as a fraction of the total, aliased as ``share``."""
    return (col(count_col) / group_counts.agg(F.sum(count_col)).scalar()).alias("share")


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "pair_set"
) -> DataFrame:
    """Union the DataFrames by name, prepending a source label. Missing columns are null."""
    labelled = [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def fill_missing_groups(df: DataFrame, **keys: Sequence[str]) -> DataFrame:
    """Append a null-filled row for each combination of key values, so every group is present."""
    schema = ", ".join(f"{name} string" for name in keys)
    all_groups = create_small_dataframe(
        df.sparkSession, product(*keys.values()), schema
    )
    return df.unionByName(all_groups, allowMissingColumns=True)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows computed on the driver, such as model error metrics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
