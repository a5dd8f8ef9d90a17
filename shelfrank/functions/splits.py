"""Deterministic data splits based on a key hash, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, conv, lit, md5, substring, when

FIT = "fit"
VALIDATION = "validation"

# Percentage of labeled pairs used for training, and the seed for that split.
FIT_PERCENT = 70
SEED = 42


def draw(key: str, seed: int = SEED) -> Column:
    """Hash the seed and the ``key`` column to a deterministic integer from 0 to 99."""
    digest = md5(concat(lit(f"{seed}:"), coalesce(col(key).cast("string"), lit(""))))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def assign_holdout_split(
    key: str, fit_percent: int = FIT_PERCENT, seed: int = SEED
) -> Column:
    """Assign about ``fit_percent`` percent of keys to ``fit`` and the rest to ``validation``."""
    return when(draw(key, seed) < fit_percent, FIT).otherwise(VALIDATION)
