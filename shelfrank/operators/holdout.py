"""Split labeled rows into training and validation sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from shelfrank.functions.splits import (
    FIT,
    FIT_PERCENT,
    SEED,
    VALIDATION,
    assign_holdout_split,
)


def with_split(
    df: DataFrame, key: str = "id", fit_percent: int = FIT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column that is deterministic per key, regardless of run or partitioning."""
    return df.withColumn("split", assign_holdout_split(key, fit_percent, seed))


def split_train_validation(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets."""
    return df.filter(col("split") == FIT), df.filter(col("split") == VALIDATION)


def count_split_rows(df: DataFrame) -> tuple[int, int]:
    """Return the training and validation row counts."""
    counts = (count_if(col("split") == split) for split in (FIT, VALIDATION))
    return tuple(df.agg(*counts).first())
