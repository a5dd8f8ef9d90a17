"""Compute document frequencies and inverse document frequencies for the four text fields.

A document is a pair row after the catalog join: a product referenced by 50 pairs counts 50 times,
and a pair whose product has two descriptions counts twice. Counts are stored in a table of
``field``, ``bucket`` and ``doc_freq``, where the sentinel bucket ``ALL_ROWS`` holds the document
total. These tables are additive, so they can be updated incrementally from a batch or a stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    log,
    when,
)

from shelfrank.columns import CATALOG_FIELDS, FIELDS, PAIR_FIELDS, PRODUCT, TEXT_COLUMNS
from shelfrank.functions.text import null_to_empty
from shelfrank.operators.catalog import Catalog, repeated_products
from shelfrank.operators.skew import skew_join

ALL_ROWS = -1
COUNTS_SCHEMA = "field string, bucket int, doc_freq bigint"


def explode_by_field(values: dict[str, Column], value_col: str) -> Column:
    """Explode ``values`` into one row per field, with columns ``field`` and ``value_col``."""
    entries = [expr for field, value in values.items() for expr in (lit(field), value)]
    return explode(create_map(*entries)).alias("field", value_col)


def count_pair_texts(
    pairs: DataFrame, product_rows: DataFrame, pair_counts: DataFrame | None = None
) -> DataFrame:
    """Return each distinct query and title ``text`` with its document count, ``n_rows``.

    ``product_rows`` has one row per product description.
    """
    texts = {field: null_to_empty(TEXT_COLUMNS[field]) for field in PAIR_FIELDS}
    return (
        skew_join(
            pairs, repeated_products(product_rows), [PRODUCT], left_counts=pair_counts
        )
        .select(explode_by_field(texts, "text"), "copies")
        .groupBy("field", "text")
        .agg(F.sum(coalesce("copies", lit(1))).alias("n_rows"))
    )


def count_documents(texts: DataFrame, buckets: Column) -> DataFrame:
    """Compute document frequencies per ``field`` and bucket, weighting each text by ``n_rows``."""
    bucket = explode(array_append(array_distinct(buckets), ALL_ROWS)).alias("bucket")
    exploded = texts.select("field", bucket, "n_rows")
    return exploded.groupBy("field", "bucket").agg(F.sum("n_rows").alias("doc_freq"))


def compute_document_frequencies(
    pairs: DataFrame, catalog: Catalog, pair_counts: DataFrame | None = None
) -> DataFrame:
    """Count the documents containing each bucket, per field.

    Pairs are pre-aggregated by text and by product to avoid copying catalog text onto pair rows
    or analyzing the same text twice.
    """
    analyzer = catalog.analyzer
    pair_counts = pair_counts or catalog.demand(pairs)
    pair_buckets = count_pair_texts(pairs, catalog.rows, pair_counts).select(
        "field", analyzer.buckets("text").alias("buckets"), "n_rows"
    )
    default_buckets = lit(analyzer.missing_text_buckets).cast("array<int>")
    columns = {field: f"{field}_buckets" for field in CATALOG_FIELDS}
    buckets = {
        field: coalesce(column, default_buckets) for field, column in columns.items()
    }
    products = skew_join(
        pair_counts, catalog.rows.select(PRODUCT, *columns.values()), [PRODUCT]
    )
    product_buckets = products.select(explode_by_field(buckets, "buckets"), "n_rows")
    return count_documents(pair_buckets.unionByName(product_buckets), col("buckets"))


def with_idf(counts: DataFrame, group_cols: Sequence[str] = ("field",)) -> DataFrame:
    """Move each group's ``ALL_ROWS`` count into an ``n_rows`` column and add ``idf``.

    Each group has at most one row per bucket, so window partition size is bounded.
    """
    is_total = col("bucket") == ALL_ROWS
    n_rows = F.max(when(is_total, col("doc_freq"))).over(
        Window.partitionBy(*group_cols)
    )
    idf = log((col("n_rows") + 1) / (col("doc_freq") + 1))
    return counts.withColumn("n_rows", n_rows).filter(~is_total).withColumn("idf", idf)


@dataclass(frozen=True, eq=False)
class Idf:
    """Fitted IDF model. Its size depends on the bucket count, not the data volume."""

    n_rows: int
    doc_freq: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, pairs: DataFrame, catalog: Catalog, pair_counts: DataFrame | None = None
    ) -> "Idf":
        counts = compute_document_frequencies(pairs, catalog, pair_counts)
        return cls.from_counts(counts, catalog.analyzer.n_buckets)

    @classmethod
    def from_counts(cls, counts: DataFrame, n_buckets: int) -> "Idf":
        """Collect document frequencies (at most one row per field and bucket) to the driver."""
        table = counts.select("field", "bucket", "doc_freq").toArrow()
        fields, buckets, frequencies = (column.to_numpy() for column in table.columns)
        doc_freq = {field: np.zeros(n_buckets, np.int64) for field in FIELDS}
        for field, dense_counts in doc_freq.items():
            mask = (fields == field) & (buckets != ALL_ROWS)
            dense_counts[buckets[mask]] = frequencies[mask]
        return cls(int(frequencies[buckets == ALL_ROWS].max(initial=0)), doc_freq)

    def to_counts(self, spark: SparkSession) -> DataFrame:
        """Return the document frequencies in the format expected by ``from_counts``."""
        tables = []
        for field, dense_counts in self.doc_freq.items():
            nonzero_buckets = np.flatnonzero(dense_counts)
            columns = {
                "field": [field] * (len(nonzero_buckets) + 1),
                "bucket": np.append(nonzero_buckets, ALL_ROWS).astype(np.int32),
                "doc_freq": np.append(dense_counts[nonzero_buckets], self.n_rows),
            }
            tables.append(pa.table(columns))
        return spark.createDataFrame(pa.concat_tables(tables))

    def weights(self, field: str) -> np.ndarray:
        """Return ``ln((N + 1) / (df + 1))`` for every bucket, including unseen buckets."""
        return np.log((self.n_rows + 1) / (self.doc_freq[field] + 1))

    def __add__(self, other: "Idf") -> "Idf":
        """Merge two models, equivalent to fitting on their combined documents."""
        doc_freq = {
            field: self.doc_freq[field] + other.doc_freq[field] for field in FIELDS
        }
        return Idf(self.n_rows + other.n_rows, doc_freq)
