"""Input table schemas, with batch and streaming readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.errors import MissingColumnError
from shelfrank.sources.files import Location, escape_glob

_PAIR_SCHEMA = {
    "product_uid": "bigint",
    "product_title": "string",
    "search_term": "string",
}

# Batch jobs accept any key type; streams declare these types. Timestamps are timezone-naive UTC.
SCHEMAS = {
    "train_pairs": {"id": "bigint", **_PAIR_SCHEMA, "relevance": "string"},
    "test_pairs": {"id": "bigint", **_PAIR_SCHEMA},
    "product_attributes": {
        "product_uid": "bigint",
        "name": "string",
        "value": "string",
    },
    "product_descriptions": {"product_uid": "bigint", "product_description": "string"},
    "stop_words": {"word": "string"},
    "csv_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_text": "string",
    },
    "pair_requests": {
        "request_id": "bigint",
        **_PAIR_SCHEMA,
        "requested_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "request_grades": {
        "grade_id": "bigint",
        "request_id": "bigint",
        "grade": "int",
        "graded_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "description_updates": {
        "update_id": "bigint",
        "product_uid": "bigint",
        "product_description": "string",
        "is_removed": "boolean",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
}

# By default, file streams skip files over a week older than the newest, which can drop backfills.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def select_required_columns(
    df: DataFrame, columns: Sequence[str], source: str
) -> DataFrame:
    """Select columns in the given order, raising ``MissingColumnError`` if any are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{source} lacks {missing}; its columns are {df.columns}"
        )
    return df.select(*columns)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder as one of the tables in ``SCHEMAS``."""
    return select_required_columns(
        spark.read.parquet(path), list(SCHEMAS[table_name]), path
    )


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a growing folder of Parquet files, or a single file, as a stream."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table_name].items())
    reader = spark.readStream.schema(schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = Location(spark, path)
    if source.exists() and not source.is_folder():
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        folder, _, name = escape_glob(str(source)).rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    return reader.parquet(path)
