"""A merge-on-read Parquet table with atomic, exactly-once batch commits."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct
from pyspark.sql.types import StructType

from shelfrank.errors import StorageError
from shelfrank.sources.files import Location, VersionLog, unique_name

# The table version that wrote a row. Available to merge rules but hidden from readers.
VERSION_COLUMN = "_version"
COMPACT_AFTER = 7
_KEY_RANGES = 32
# Parquet readers skip pages using min/max statistics, so smaller pages reduce the data scanned.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows by ``keys``. Pre-merging some batches must not change the result."""

    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]


def latest_by(keys: Sequence[str], order_by: Sequence[str] = ()) -> MergeRule:
    """Build an upsert rule that keeps the latest row per key, by ``order_by`` and then version."""

    def resolve(rows: DataFrame) -> DataFrame:
        order_columns = [*order_by, VERSION_COLUMN]
        value_columns = [
            name for name in rows.columns if name not in (*keys, *order_columns)
        ]
        latest_row = max_by(
            struct(*order_columns, *value_columns), struct(*order_columns)
        ).alias("winner")
        return (
            rows.groupBy(*keys)
            .agg(latest_row)
            .select(*keys, "winner.*")
            .select(*rows.columns)
        )

    return MergeRule(keys, resolve)


def sum_by(keys: Sequence[str]) -> MergeRule:
    """Build a merge rule that sums all non-key columns per key."""

    def resolve(rows: DataFrame) -> DataFrame:
        counter_columns = [
            name for name in rows.columns if name not in (*keys, VERSION_COLUMN)
        ]
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in counter_columns)
        )

    return MergeRule(keys, resolve)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None


class JournalTable:
    """A folder of immutable Parquet batches, combined on read by a merge rule.

    A merge writes only its own rows, then commits by publishing a small version file. Readers see
    the previous snapshot until then, so an interrupted merge is safe to retry. Without a rule
    the table is append-only. Concurrent writers are not supported.

    Compaction is size-tiered, so each row is rewritten a logarithmic number of times. Set
    ``sorted_by`` to a numeric column to sort batches by it for range scans with ``read_near``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: MergeRule | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._rule, self._sorted_by = rule, sorted_by
        self._versions = VersionLog(spark, folder)

    def exists(self) -> bool:
        return self._current().number > 0

    def has(self, source: str, sequence: int = 0) -> bool:
        """Return whether the given batch has already been merged."""
        return self._current().applied.get(source, -1) >= sequence

    def read(self) -> DataFrame:
        """Return the current snapshot, which is unaffected by later merges.

        Rows in the base batch (the oldest and largest) are re-aggregated only if a delta has their key.
        """
        version = self._current()
        base_folders = version.folders[:1]
        delta_folders = version.folders[1:]
        if not (self._rule and delta_folders):
            return self._scan(version, version.folders).drop(VERSION_COLUMN)
        base_df = self._scan(version, base_folders)
        delta_df = self._scan(version, delta_folders)
        join_condition = [
            base_df[key].eqNullSafe(delta_df[key]) for key in self._rule.keys
        ]
        unmatched_df, matched_df = (
            base_df.join(delta_df, join_condition, how) for how in ("anti", "semi")
        )
        merged_df = self._rule.resolve(matched_df.union(delta_df))
        return unmatched_df.drop(VERSION_COLUMN).unionByName(
            merged_df.drop(VERSION_COLUMN)
        )

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read all rows in a few ``sorted_by`` ranges that cover the keys in ``lookup_df``."""
        key = col(self._sorted_by)
        numeric_key = key.cast("double")
        keys = lookup_df.select(key).dropna()
        bin_width = keys.agg(
            (F.max(numeric_key) - F.min(numeric_key)) / _KEY_RANGES + 1
        ).scalar()
        bins = keys.withColumn("stretch", floor(numeric_key / bin_width)).groupBy(
            "stretch"
        )
        range_filters = [
            key.between(*row[1:]) for row in bins.agg(F.min(key), F.max(key)).collect()
        ]
        return self.read().filter(reduce(operator.or_, range_filters, lit(False)))

    def merge(self, rows: DataFrame, source: str, sequence: int = 0) -> None:
        """Merge a batch idempotently, skipping it if it has already been applied.

        A batch is identified by ``source``, plus an increasing ``sequence`` for multi-batch sources.
        The merge rule resolves conflicts across batches; each batch must already conform to it.
        """
        current = self._current()
        if current.applied.get(source, -1) >= sequence:
            return
        if current.schema:
            rows = rows.withColumn(VERSION_COLUMN, lit(0)).to(
                StructType.fromJson(current.schema)
            )
        self._publish(
            current, rows, current.folders, {**current.applied, source: sequence}
        )
        self._compact()

    def _compact(self) -> None:
        """Compact the newest batches once enough accumulate. Old files are retained for readers."""
        current = self._current()
        if len(current.folders) <= COMPACT_AFTER:
            return
        retained = list(current.folders)
        to_compact = []
        max_size = 0
        while retained:
            size = Location(self.spark, f"{self.folder}/{retained[-1]}").total_bytes()
            if to_compact and size > 2 * max_size:
                break
            to_compact = [retained.pop(), *to_compact]
            max_size = max(max_size, size)
        if len(to_compact) > COMPACT_AFTER:
            df = self._scan(current, to_compact)
            df = self._rule.resolve(df) if self._rule else df
            df = df.sort(self._sorted_by) if self._sorted_by else df.hint("rebalance")
            self._publish(current, df, retained, current.applied)

    def _scan(self, version: _Version, folders: list[str]) -> DataFrame:
        if version.schema is None:
            raise StorageError(f"nothing has been written to the table {self.folder}")
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*(f"{self.folder}/{name}" for name in folders))

    def _publish(
        self,
        before: _Version,
        rows: DataFrame,
        kept: list[str],
        applied: dict[str, int],
    ) -> None:
        version_number = before.number + 1
        batch_folder = f"batches/{unique_name()}"
        rows = rows.withColumn(VERSION_COLUMN, lit(version_number))
        writer = rows.write
        if self._sorted_by:
            writer = rows.sortWithinPartitions(self._sorted_by).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.parquet(f"{self.folder}/{batch_folder}")
        version = _Version(
            version_number,
            [*kept, batch_folder],
            applied,
            rows.schema.toNullable().jsonValue(),
        )
        self._versions.publish(version_number, asdict(version))

    def _current(self) -> _Version:
        return _Version(**self._versions.latest()[1])
