"""Intermediate tables in the cluster's shared checkpoint folder.

A DataFrame used in several passes is materialized once and read back. This truncates its lineage,
protects it from executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.errors import StorageError
from shelfrank.sources.files import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Join planning relies on file sizes. Dictionary encoding could shrink a string repeated in a third
# of the rows to almost nothing; Snappy alone compresses text by at most about 20x.
_SIZE_PRESERVING_OPTIONS = {"parquet.enable.dictionary": False, "compression": "snappy"}

_LOW_RESOURCE_CONF = {
    # Delete shuffle files when their action completes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python holds several copies of it off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Terms and weights use several times the memory of their input batch, and workers do not release it.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session in a single process may do without; it gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise StorageError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        temp_folder = ManagedFolder(spark, f"file:{tempfile.gettempdir()}", "shelfrank")
        temp_folder.remove_at_exit()
        root = str(temp_folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def get_persistent_root(spark: SparkSession) -> str:
    """Return a shared, persistent folder: the checkpoint folder if set, otherwise the warehouse."""
    return spark.conf.get(CHECKPOINT_DIR, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    scope = _scope.get()
    if scope is not None:
        return str(ManagedFolder(spark, str(scope), label))
    folder = ManagedFolder(spark, get_checkpoint_root(spark), f"shelfrank-{label}")
    folder.remove_at_exit()
    return str(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch folders on exit. Streams must do this for every micro-batch."""
    folder = ManagedFolder(spark, get_checkpoint_root(spark), "shelfrank-scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write the rows to a scratch table and read it back, using the ``reader`` session if given."""
    folder = create_scratch_folder(reader or rows.sparkSession, label)
    return write_and_read(rows, f"{folder}/rows", reader)


def write_and_read(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write a new Parquet table whose file size reflects its data size, and read it back."""
    rows.write.options(**_SIZE_PRESERVING_OPTIONS).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark), use_low_resource_conf(spark):
        return write_and_read(build(), f"{folder}/rows")


def use_low_resource_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply Spark settings that reduce disk and memory usage."""
    return _override_conf(spark, _LOW_RESOURCE_CONF)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce the Arrow batch size for actions and streams started in this context."""
    return _override_conf(spark, _SMALL_ARROW_BATCH_CONF)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    overrides = {
        key: value for key, value in settings.items() if original_conf[key] != value
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.set(key, original_conf[key])
