"""Join and partitioning helpers that keep tasks balanced under data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from shelfrank.sources.scratch import materialize

# Minimum target size for each slice of a salted key. This keeps the rows replicated on the other
# side of the join negligible compared with the output they produce.
MIN_SLICE_ROWS = 500
_SLICES_PER_TASK = 4
_MIN_TASK_BYTES = 64 << 10
_COALESCED_PARTITION_BYTES = 512 << 10
_ROW_GROUP_BYTES = 64 << 20
# These types are deterministic on recomputation, unlike floating-point sums or collected lists.
_EXACT_TYPES = (IntegralType, StringType, BinaryType)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for scans, usually an overestimate otherwise."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is known to fit within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold and not _has_generator(rows)


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate unless it is broadcastable, so joins are planned on its true size."""
    return rows if is_broadcastable(rows) else materialize(rows, label)


def spread(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition across cores before expensive per-row work, if parallelism would be too low.

    Large inputs are never repartitioned. File scans need it only with fewer row groups than cores.
    Shuffle output needs it only when it is small enough for Spark to coalesce its partitions;
    its size cannot be estimated, so pass a materialized DataFrame of similar size as ``like``.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows if like is None else like)
    max_bytes = n_cores * (
        _ROW_GROUP_BYTES if like is None else _COALESCED_PARTITION_BYTES
    )
    if not 2 * _MIN_TASK_BYTES <= size_bytes < max_bytes:
        return rows
    return rows.repartition(min(n_cores, size_bytes // _MIN_TASK_BYTES))


def packed(rows: DataFrame, task_bytes: int) -> DataFrame:
    """Coalesce a small materialized DataFrame into partitions of about ``task_bytes`` each.

    Model training scans the data hundreds of times, and launching a task costs more than scanning
    a few thousand rows. Large DataFrames keep their partitioning.
    """
    n_tasks = estimate_size_bytes(rows) // task_bytes + 1
    return (
        rows.coalesce(n_tasks)
        if n_tasks < get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    left_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``full``, ``semi`` or ``anti`` equi-join, salting hot keys.

    A right side known to be small is broadcast. Otherwise rows are counted per join key first; pass
    the left side's ``n_rows`` per key as ``left_counts`` to skip that scan. Any key, including null,
    with more than a task's share of the input or output rows is salted into slices, and its rows on
    the other side are replicated to every slice. Right rows with a null key are dropped.
    """
    keys = list(keys)
    right = right.dropna(subset=keys)
    if how in ("semi", "anti"):
        right = right.select(*keys).distinct()
    if _has_generator(right):
        right = materialize(right, "exploded")
    if is_broadcastable(right) and (how != "full" or is_broadcastable(left)):
        return left.join(right if how == "full" else broadcast(right), keys, how)
    hot_keys = _find_hot_keys(left, right, keys, left_counts)
    if hot_keys is None:
        return left.join(
            right.hint("merge") if _has_generator(left) else right, keys, how
        )

    salt_cols = ["_left_slice", "_right_slice"]
    joined = _slice(left, hot_keys, keys, "left", "right").join(
        _slice(right, hot_keys, keys, "right", "left").hint("merge"),
        [*keys, *salt_cols],
        how,
    )
    if how in ("left", "full"):
        # Drop unmatched replicas: a row replicated to an empty slice is matched in another slice.
        left_replicated = col("_left_copy")
        right_replicated = col("_right_copy")
        is_matched = left_replicated.isNotNull() & right_replicated.isNotNull()
        joined = joined.filter(
            is_matched | ~coalesce(left_replicated, right_replicated)
        )
    return joined.drop(*salt_cols, "_left_copy", "_right_copy")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def _has_generator(rows: DataFrame) -> bool:
    """Return whether the plan has a generator (e.g. explode). Size estimates ignore its fan-out."""
    patterns = rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    return (
        rows._jdf.queryExecution().optimizedPlan().containsPattern(patterns.GENERATE())
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], left_counts: DataFrame | None
) -> DataFrame | None:
    """Return the join keys that need salting with slice counts per side, or None if there are none.

    Each hot key exceeds one slice's share of the input or output, so there are fewer than
    ``2 * _SLICES_PER_TASK`` hot keys per task, regardless of table size.
    """
    spark = left.sparkSession
    key = struct(*keys).alias("_key")
    left_rows = (
        left.withColumn("n_rows", lit(1)) if left_counts is None else left_counts
    )
    sides = left_rows.select(key, col("n_rows").alias("_left"), lit(0).alias("_right"))
    sides = sides.union(right.select(key, lit(0), lit(1))).select(
        "_key.*", "_left", "_right"
    )
    sums = [F.sum(side).cast("double").alias(side) for side in ("_left", "_right")]
    key_counts = sides.groupBy(*keys).agg(*sums)

    n_left, n_right = col("_left"), col("_right")
    total_slices = _SLICES_PER_TASK * get_shuffle_partitions(spark)
    slice_limits = struct(
        greatest(F.sum(n_left + n_right) / total_slices, lit(MIN_SLICE_ROWS)).alias(
            "rows"
        ),
        greatest(
            F.sum(n_left * n_right) / total_slices, lit(MIN_SLICE_ROWS**2)
        ).alias("pairs"),
    )
    key_counts = key_counts.withColumn("_share", key_counts.agg(slice_limits).scalar())
    max_rows = col("_share.rows")
    max_pairs = col("_share.pairs")
    # Split each key's cross product into roughly square tiles to minimize replication.
    n_tiles = n_left * n_right / max_pairs
    right_slices = greatest(
        n_right / max_rows, least(n_right / sqrt(max_pairs), n_tiles), lit(1)
    )
    left_slices = greatest(n_left / max_rows, n_tiles / ceil(right_slices), lit(1))
    slice_counts = key_counts.select(
        key,
        ceil(left_slices).cast("int").alias("_left_slices"),
        ceil(right_slices).cast("int").alias("_right_slices"),
    )
    hot_keys = slice_counts.filter("_left_slices > 1 OR _right_slices > 1").toArrow()
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _slice(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], side: str, other: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    The salt is a hash of the row's deterministic columns and its input partition ID, which also
    spreads out duplicate rows. A task retried after executor loss assigns the same salts.
    """
    n_slices = coalesce(f"_{side}_slices", lit(1))
    n_other_slices = coalesce(f"_{other}_slices", lit(1))
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hash_cols), n_slices).cast("int")
    join_condition = [col(key).eqNullSafe(col("_key")[key]) for key in keys]
    return rows.join(broadcast(hot_keys), join_condition, "left").select(
        *rows.columns,
        when(n_slices > 1, salt).otherwise(0).alias(f"_{side}_slice"),
        explode(sequence(lit(0), n_other_slices - 1)).alias(f"_{other}_slice"),
        (n_other_slices > 1).alias(f"_{side}_copy"),
    )
