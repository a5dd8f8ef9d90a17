"""Mix sources to target weights using pivotal sampling (dependent rounding).

Every document in a source has the same fractional expected copy count. Rounding these counts
independently would add random error to the source total. Instead, they are rounded in pairs: mass
(words) moves between two documents in a random direction until one has an integer copy count. Each
step preserves the source total and each document's expected value. Groups of bounded size are
reduced to one fractional residual each, and the residuals are combined in a tree reduction.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.llm.arrays import mix64
from shelfrank.llm.frames import attach, stored, word_count
from shelfrank.llm.words import NON_SPACE
from shelfrank.sources.scratch import materialize_result

_SAMPLING_UNIT_COLUMNS = ["source", "doc_id", "size"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    group_rows: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Reads ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight``. A budget
    of ``total_share`` times the corpus word count is allocated to sources by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed. Adds ``size``
    (word count, split on ASCII whitespace), ``source_size``, ``target`` and ``copies``. A source's
    final residual is rounded to the nearest integer, so it misses its target by at most half a
    document. The result depends on the rows and the seed, not on row order or partitioning.

    Null is treated as its own source. Sources without a positive weight get no copies. A null or
    blank text has size 0 and no copies. Rows with the same source, id and size get the same number
    of copies.
    """
    sized_docs = docs.withColumn("size", word_count(NON_SPACE))

    def build_plan() -> DataFrame:
        units = stored(
            sized_docs.groupBy(*_SAMPLING_UNIT_COLUMNS).agg(
                F.sum("size").alias("mass")
            ),
            "units",
        )
        sources = units.groupBy("source").agg(
            F.sum("mass").alias("source_size"),
            ceil(F.count("*") / group_rows).alias("groups"),
        )
        sources = stored(
            _with_targets(sources, weights, total_share, max_copies), "targets"
        )
        expected_copies = when(
            col("mass") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        unit_hash = xxhash64(lit(seed), *_SAMPLING_UNIT_COLUMNS)
        units = attach(units, {"source": col("source")}, sources).withColumns(
            {
                "due": expected_copies,
                "ticket": unit_hash,
                "group": pmod(unit_hash, "groups"),
            }
        )
        max_groups = sources.agg(F.max("groups")).first()[0] or 1
        copies = col("due").cast("int").alias("copies")
        return _round_hierarchically(units, max_groups, group_rows).select(
            *_SAMPLING_UNIT_COLUMNS, "source_size", "target", copies
        )

    plan = materialize_result(docs.sparkSession, "mix", build_plan)
    return attach(
        sized_docs, {name: col(name) for name in _SAMPLING_UNIT_COLUMNS}, plan
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **plan_kwargs) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, numbered from 0 in ``copy``."""
    sampled_docs = plan_mix(docs, weights, **plan_kwargs).filter("copies > 0")
    return sampled_docs.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def assign_round_robin_weights(docs: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(source_order)
    sources = stored(sources.withColumn("part", spark_partition_id()), "sources")
    partition_counts = sorted(sources.groupBy("part").count().collect())
    offsets = np.cumsum([0, *(count for _, count in partition_counts)]).tolist()
    partition_ids = lit([partition_id for partition_id, _ in partition_counts]).cast(
        "array<int>"
    )
    rank = element_at(
        lit(offsets), array_position(partition_ids, col("part")).cast("int")
    )
    rank += row_number().over(Window.partitionBy("part").orderBy(source_order)) - 1
    weight = lit([float(weight) for weight in weight_cycle])[
        (rank % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def pivotal_round(
    fractions: list[float], masses: list[int], draws: list[float]
) -> list[float]:
    """Round fractions to 0 or 1, preserving their mass-weighted sum; one may remain fractional."""
    allocated = [fraction * mass for fraction, mass in zip(fractions, masses)]
    pivot = None
    for current, draw in enumerate(draws):
        if not 0 < allocated[current] < masses[current]:
            continue
        if pivot is not None:
            total = allocated[pivot] + allocated[current]
            upper = min(masses[pivot], total)
            lower = max(0.0, total - masses[current])
            pivot_increases = draw * (upper - lower) < allocated[pivot] - lower
            recipient, donor = (pivot, current) if pivot_increases else (current, pivot)
            allocated[recipient] = min(masses[recipient], total)
            allocated[donor] = min(masses[donor], total - allocated[recipient])
        pivot = next(
            (
                i
                for i in (pivot, current)
                if i is not None and 0 < allocated[i] < masses[i]
            ),
            None,
        )
    return [amount / mass if mass else 0.0 for amount, mass in zip(allocated, masses)]


def _with_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count by water-filling, reallocating any excess to uncapped sources."""
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = stored(attach(sources, {"source": col("source")}, weights), "sources")
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_copies)

    def deterministic_sum(values: Column) -> Column:
        # Sum as decimals so the result does not depend on row order.
        return coalesce(F.sum(values.cast("decimal(38, 18)")).cast("double"), lit(0.0))

    level = 0.0
    while True:
        is_capped = weight * level > cap
        sum_cols = col("source_size"), when(is_capped, cap), when(~is_capped, weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(deterministic_sum, sum_cols)
        ).first()
        next_level = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _round_hierarchically(units: DataFrame, max_groups: int, fan_in: int) -> DataFrame:
    """Apply pivotal rounding as a tree reduction until each source has a single group."""
    finalized = []
    while True:
        rounded = units.groupBy("source", "group").applyInArrow(
            _round_group, units.schema
        )
        rounded = stored(rounded, "duels")
        finalized.append(rounded.filter("due = floor(due)"))
        if max_groups == 1:
            return reduce(DataFrame.union, finalized)
        max_groups = -(-max_groups // fan_in)
        units = rounded.filter("due != floor(due)").withColumns(
            {
                "group": floor(col("group") / fan_in),
                "groups": ceil(col("groups") / fan_in),
                "ticket": xxhash64("ticket"),
            }
        )


def _round_group(units: pa.Table) -> pa.Table:
    # Round long documents first, so the residual tends to be a short document.
    units = units.sort_by([("mass", "descending"), ("ticket", "ascending")])
    fractions, integer_parts = np.modf(units["due"].to_numpy())
    draws = mix64(units["ticket"].to_numpy()) / 2.0**64
    copies = integer_parts + pivotal_round(
        fractions.tolist(), units["mass"].to_pylist(), draws.tolist()
    )
    if units["groups"][0].as_py() == 1:
        copies = np.floor(copies + 0.5)
    return units.set_column(
        units.schema.get_field_index("due"), "due", pa.array(copies)
    )
