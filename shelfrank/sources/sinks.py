"""Output sinks for predictions, tables and quarantined rows."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import PREDICTION
from shelfrank.errors import StorageError
from shelfrank.sources.files import Location, unique_name

log = logging.getLogger(__name__)

# Double embedded quotes and preserve whitespace so that ids round-trip unchanged.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches everything except Spark's own output: part files and hidden entries.
_NON_PART_FILE_GLOB = "{[!p_.]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"
_DECODED_ROW_GROUP_BYTES = 4 << 20


def replace_folder(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Populate a folder using ``write``, replacing any output of a previous or interrupted run.

    The previous output stays readable until the new one is complete, then is retained as
    ``<folder>.previous-<time>`` for rollback. Raises ``StorageError`` if the folder contains
    anything other than Spark output, since the path is most likely a mistake.
    """
    target = Location(spark, folder)
    if not target.exists():
        write(str(target))
        return
    if not target.is_folder() or target.last_match(_NON_PART_FILE_GLOB):
        raise StorageError(f"{target} is not the output folder of an earlier run")
    suffix = unique_name()
    staging_folder = Location(spark, f"{target}.next-{suffix}")
    write(str(staging_folder))
    target.rename(Location(spark, f"{target}.previous-{suffix}"))
    staging_folder.rename(target)


def write_table(df: DataFrame, folder: str, row_bytes: int | None = None) -> DataFrame:
    """Create or replace the Parquet table at ``folder`` and read it back.

    Readers decode thousands of rows of a row group at once. For very wide rows, pass the decoded
    row size as ``row_bytes`` to keep row groups small enough to fit in memory.
    """
    spark, writer = df.sparkSession, df.write
    if row_bytes:
        writer.option(
            "parquet.block.row.count.limit",
            max(1, _DECODED_ROW_GROUP_BYTES // row_bytes),
        )
    replace_folder(spark, folder, writer.parquet)
    return spark.read.schema(df.schema).parquet(folder)


def write_predictions(scored_df: DataFrame, folder: str) -> DataFrame:
    """Write ``id`` and ``prediction`` as CSV without a header, and read the result back."""
    spark = scored_df.sparkSession
    predictions = scored_df.select("id", PREDICTION)
    replace_folder(spark, folder, predictions.write.options(**_CSV_DIALECT).csv)
    return (
        spark.read.schema(predictions.schema)
        .options(**_CSV_DIALECT)
        .csv(folder)
        .fillna("")
    )


@dataclass(frozen=True)
class Quarantine:
    """A sink for a run's invalid rows, stored as Parquet in ``<folder>/<kind>/run=<run>``."""

    folder: str
    run: str = field(default_factory=unique_name)

    def add(self, kind: str, df: DataFrame) -> None:
        """Quarantine rows of one kind, such as ``labels``, and log a warning if there are any."""
        path = f"{self.folder}/{kind}/run={self.run}"
        df.write.mode("append").parquet(path)
        if n_rows := df.sparkSession.read.schema(df.schema).parquet(path).count():
            log.warning("set aside %d unusable %s in %s", n_rows, kind, path)
