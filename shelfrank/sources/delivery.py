"""Line-level validation and parsing for deliveries of CSV files with headers.

A delivery has four feeds, each with any number of files. It arrives as folders of files, or as a
table of raw lines (``line_id``, ``feed``, ``file_name``, ``line_text``). Every file has its own
header, so columns are resolved by name per file. Validation does not shuffle lines by file: only
the headers are aggregated per file, so files can be arbitrarily large.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    element_at,
    every,
    explode,
    forall,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    right,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shelfrank.errors import MissingColumnError
from shelfrank.functions.csv_syntax import field_value, split_raw_fields
from shelfrank.operators.skew import materialize_for_join, skew_join, spread
from shelfrank.sources.files import Location
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

# Required columns per feed. Each must appear exactly once in the header.
FEED_COLUMNS = {
    "train": ("id", "product_uid", "product_title", "search_term", "relevance"),
    "test": ("id", "product_uid", "product_title", "search_term"),
    "attributes": ("product_uid", "value"),
    "descriptions": ("product_uid", "product_description"),
}

# Listed in order of precedence; the first matching reason becomes the line's verdict.
REJECTION_REASONS = (
    "bad_header",
    "blank",
    "repeated_header",
    "malformed",
    "wrong_width",
)
ACCEPTED = "accepted"

LINES_PER_FILE = 1_000_000
_FILE_KEYS = ["feed", "file_name"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Delivery:
    """A validated delivery.

    ``lines`` contains every line with its ``line_id``, ``verdict`` and ``is_header`` flag.
    ``accepted`` contains the parsed ``values`` of each valid line, in its feed's column order.
    """

    lines: DataFrame
    accepted: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Delivery":
        """Validate a table of raw lines. The lowest ``line_id`` in each file marks its header."""
        validated = _validate_lines(spread(lines), _extract_headers(lines))
        validated = validated.withColumn(
            "is_header", col("line_id") == col("header_id")
        )
        validated = materialize(validated.drop("header_id"), "delivery")
        return cls(validated, validated.filter(col("verdict") == ACCEPTED))

    @classmethod
    def from_files(cls, spark: SparkSession, paths: Mapping[str, str]) -> "Delivery":
        """Read and validate the file or folder given for each feed."""
        return cls.from_text(scan_text(spark.read, paths))

    @classmethod
    def from_text(cls, text_df: DataFrame) -> "Delivery":
        """Validate the output of ``scan_text``, using each file's line numbers as ``line_id``."""
        text_df = text_df.withColumn("position", monotonically_increasing_id())
        headers = text_df.filter(col("block") == 0).groupBy(*_FILE_KEYS)
        headers = headers.agg(min_by("line_text", "position").alias("header"))
        validated = materialize(_validate_lines(text_df, headers), "delivery")
        lines = _number_lines(validated).withColumn("is_header", col("line_id") == 1)
        return cls(lines, validated.filter(col("verdict") == ACCEPTED))

    def records(self, feed: str) -> DataFrame:
        """Return a feed's parsed records. All columns are strings, and empty fields are null."""
        columns = [
            col("values")[i].alias(name) for i, name in enumerate(FEED_COLUMNS[feed])
        ]
        return self.accepted.filter(col("feed") == feed).select(*columns)

    def rejected(self) -> DataFrame:
        """Return the rejected data lines with their file, ``line_id`` and ``reason``."""
        lines = self.lines.filter(~col("is_header") & (col("verdict") != ACCEPTED))
        return lines.select(
            *_FILE_KEYS, "line_id", col("verdict").alias("reason"), "line_text"
        )

    def report(self) -> DataFrame:
        """Report each file's header validity and data line counts by verdict."""
        is_data = ~col("is_header")
        verdict = col("verdict")
        return self.lines.groupBy(*_FILE_KEYS).agg(
            every(verdict != "bad_header").alias("header_ok"),
            count_if(is_data).alias("data_lines"),
            *(
                count_if(is_data & (verdict == name)).alias(name)
                for name in (*REJECTION_REASONS, ACCEPTED)
            ),
        )

    def require_columns(self) -> None:
        """Raise ``MissingColumnError`` if a feed has files but none with a valid header."""
        all_headers_invalid = every(col("verdict") == "bad_header").alias("is_lost")
        if (
            invalid_feed := self.lines.groupBy("feed")
            .agg(all_headers_invalid)
            .filter("is_lost")
            .first()
        ):
            required = list(FEED_COLUMNS.get(invalid_feed.feed, ()))
            raise MissingColumnError(
                f"no file of the feed {invalid_feed.feed!r} has the columns {required}"
            )


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: Mapping[str, str]
) -> DataFrame:
    """Read each feed's files as lines, with the start offset of each line's file ``block``."""
    reader = reader.options(recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS)
    scans = [
        reader.text(path).select(
            lit(feed).alias("feed"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line_text"),
        )
        for feed, path in paths.items()
    ]
    return reduce(lambda acc, df: acc.union(df), scans)


def unpack_lines(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> dict[str, str]:
    """Write a table of raw lines as files in a new folder, and return each feed's subfolder.

    Large files are split across tasks into parts that each start with the header. Validating the
    written files gives every line the same verdict as validating the table.
    """
    lines = lines.filter(col("feed").isin(*FEED_COLUMNS))
    file_stats = lines.groupBy(*_FILE_KEYS).agg(
        F.min("line_id").alias("header_id"),
        ceil(count("*") / lines_per_file).alias("parts"),
    )
    is_header = col("line_id") == col("header_id")
    hashed_part = array(pmod(xxhash64("line_id"), col("parts")))
    part_ids = when(is_header, sequence(lit(0), col("parts") - 1)).otherwise(
        hashed_part
    )
    sanitized_name = right(regexp_replace("file_name", r"[^\w.-]", "_"), lit(100))
    partition_columns = ["feed", "file", "part"]
    (
        skew_join(lines, materialize_for_join(file_stats, "files"), _FILE_KEYS)
        .withColumn("file", concat_ws("-", sanitized_name, md5("file_name")))
        .withColumn("part", explode(part_ids))
        .select(
            *partition_columns,
            "line_id",
            _to_physical_line(col("line_text"), is_header).alias("value"),
        )
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_id")
        .drop("line_id")
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    feed_folders = {feed: f"{folder}/feed={feed}" for feed in FEED_COLUMNS}
    for path in feed_folders.values():
        Location(lines.sparkSession, path).make_folder()
    return feed_folders


def _to_physical_line(line: Column, is_header: Column) -> Column:
    """Escape a raw line so it can be written as a single physical line.

    A line with embedded line breaks is malformed. The breaks are replaced so its fragments cannot
    parse as records, and a stray quote is added to keep it malformed. Readers strip one byte order
    mark (BOM) from the start of a file, so a header's leading BOM is doubled.
    """
    escaped = concat(lit('line break" '), translate(line, "\r\n", "␍␊"))
    bom = lit(_BYTE_ORDER_MARK)
    return (
        when(line.rlike(r"[\r\n]"), escaped)
        .when(is_header & line.startswith(bom), concat(bom, line))
        .otherwise(coalesce(line, lit("")))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_FILE_KEYS).agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header"),
    )


def _resolve_header_columns(headers: DataFrame) -> DataFrame:
    """Add each header's ``width`` and, if it is valid, the ``positions`` of the required columns."""
    map_args = [
        lit(item)
        for feed, names in FEED_COLUMNS.items()
        for item in (feed, list(names))
    ]
    required = create_map(*map_args)[col("feed")]
    names = col("names")
    is_valid = forall(
        required, lambda name: size(F.filter(names, lambda x: x == name)) == 1
    )
    positions = transform(
        required, lambda name: array_position(names, name).cast("int")
    )
    return (
        headers.withColumn(
            "names", transform(split_raw_fields(col("header")), field_value)
        )
        .withColumns({"width": size(names), "positions": when(is_valid, positions)})
        .drop("names")
    )


def _validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Assign each line a ``verdict``. Accepted lines get parsed ``values`` and null ``line_text``."""
    line, fields = col("line_text"), col("fields")
    verdict = (
        when(col("positions").isNull(), "bad_header")
        .when(line.isNull() | (line == ""), "blank")
        .when(line == col("header"), "repeated_header")
        .when(fields.isNull(), "malformed")
        .when(size(fields) != col("width"), "wrong_width")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("verdict") == ACCEPTED
    values = transform(
        transform("positions", lambda pos: element_at(fields, pos)), field_value
    )
    return (
        skew_join(
            lines,
            materialize_for_join(_resolve_header_columns(headers), "headers"),
            _FILE_KEYS,
        )
        .withColumn("fields", split_raw_fields(line))
        .withColumn("verdict", verdict)
        .withColumn("values", when(is_accepted, values))
        .withColumn("line_text", when(~is_accepted, line))
        .drop("fields", "header", "positions", "width")
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, using each line's position within its block."""
    block_keys = [*_FILE_KEYS, "block"]
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(*_FILE_KEYS).orderBy("block"))
    offsets = block_stats.select(
        *block_keys, (cumulative_count - col("last")).alias("shift")
    )
    return lines.join(offsets, block_keys).withColumn(
        "line_id", col("position") + col("shift")
    )
