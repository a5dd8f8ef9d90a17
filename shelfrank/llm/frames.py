"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, md5, unhex, xxhash64

from shelfrank.llm.words import CHUNK_BYTES, Alphabet, count_words, text_slices
from shelfrank.sources.scratch import materialize_result


def row_key() -> Column:
    """Return a non-null join key shared only by documents with the same id and text."""
    parts = [xxhash64("text").cast("string"), col("doc_id").cast("string")]
    return unhex(md5(concat_ws(":", *parts)))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in size-limited chunks, without splitting any text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in text_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(col("text").cast("string"))


def word_count(alphabet: Alphabet) -> Column:
    return map_text_chunks(partial(count_words, alphabet=alphabet), "long")


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = _make_unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def attach(
    rows: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame
) -> DataFrame:
    """Left-join ``lookup``, which must have at most one row per key, using null-safe equality.

    ``join_keys`` maps each key column of ``lookup`` to an expression over ``rows``.
    """
    left_keys = {
        name: _make_unique_column_name(rows, f"own_{name}") for name in join_keys
    }
    right_keys = {
        name: _make_unique_column_name(rows, f"other_{name}") for name in join_keys
    }
    keyed = rows.withColumns(
        {left_keys[name]: expr for name, expr in join_keys.items()}
    )
    keyed = keyed.drop(*(name for name in lookup.columns if name not in join_keys))
    conditions = [
        col(left_keys[name]).eqNullSafe(col(right_keys[name])) for name in join_keys
    ]
    joined = keyed.join(lookup.withColumnsRenamed(right_keys), conditions, "left")
    return joined.drop(*left_keys.values(), *right_keys.values())


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each ``row_key`` in ``keys``."""
    key_col = _make_unique_column_name(docs, "key")
    matched_docs = docs.withColumn(key_col, row_key()).join(
        keys.toDF(key_col), key_col, "semi"
    )
    return matched_docs.dropDuplicates([key_col]).drop(key_col)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and release the upstream shuffle files.

    Joins on materialized tables are planned from actual sizes, and adaptive query execution can
    split their skewed partitions.
    """
    return materialize_result(rows.sparkSession, label, lambda: rows)


def _make_unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
