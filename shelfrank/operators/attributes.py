"""Product attribute text: non-null values sorted by code point and concatenated with spaces.

The number of values per product is unbounded. Features never need the text as a single string, so
products with long text keep their values as rows. Query matches for those products are computed
with aggregations and joins, which give exactly the same results as the concatenated text.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    lower,
    octet_length,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.text import WHITESPACE
from shelfrank.operators.reports import union_with_label
from shelfrank.operators.skew import skew_join
from shelfrank.operators.substrings import find_words_containing, explode_words
from shelfrank.sources.scratch import materialize

MAX_JOINED_BYTES = 128 << 10


def rollup_attributes(attributes: DataFrame) -> DataFrame:
    """Return one row per product with its full ``product_attributes`` text and ``value_count``.

    Duplicate values are aggregated into counts before ``collect_list``, so a task never holds more
    data for a product than the output text itself.
    """
    values = attributes.dropna(subset=PRODUCT).groupBy(PRODUCT, "value")
    values = values.agg(F.count("value").alias("copies"))
    value_counts = sort_array(
        collect_list(when(col("copies") > 0, struct("value", "copies")))
    )

    def repeat_value(entry: Column) -> Column:
        with_separator = concat(entry["value"], lit(" "))
        return concat(
            F.repeat(with_separator, (entry["copies"] - 1).cast("int")), entry["value"]
        )

    return values.groupBy(PRODUCT).agg(
        array_join(transform(value_counts, repeat_value), " ").alias(
            "product_attributes"
        ),
        F.sum("copies").alias("value_count"),
    )


def split_attributes(
    attributes: DataFrame, max_bytes: int = MAX_JOINED_BYTES
) -> tuple[DataFrame, "LongAttributes | None"]:
    """Return concatenated texts of at most ``max_bytes``, and the values of any other products."""
    values = attributes.select(PRODUCT, "value").dropna(subset=PRODUCT)
    sizes = values.groupBy(PRODUCT).agg(
        (F.sum(octet_length("value") + 1) - 1).alias("size")
    )
    long_products = sizes.filter(col("size") > max_bytes).select(PRODUCT)
    long_attrs = None
    if not long_products.isEmpty():
        long_products = materialize(long_products, "long-products")
        long_values = skew_join(values.dropna(), long_products, [PRODUCT], "semi")
        value_counts = long_values.groupBy(PRODUCT, "value").agg(
            F.count("*").alias("copies")
        )
        long_attrs = LongAttributes(
            long_products, materialize(value_counts, "long-attributes")
        )
        values = skew_join(values, long_products, [PRODUCT], "anti")
    text = array_join(sort_array(collect_list("value")), " ")
    return values.groupBy(PRODUCT).agg(text.alias("product_attributes")), long_attrs


def count_attribute_terms(
    attributes: DataFrame, analyzer: Analyzer, max_bytes: int = MAX_JOINED_BYTES
) -> DataFrame:
    """Return the attribute text's ``term_count`` per product and ``bucket``."""
    texts, long_attrs = split_attributes(attributes, max_bytes)
    bucket = explode(analyzer.buckets("product_attributes")).alias("bucket")
    terms = texts.select(PRODUCT, bucket)
    counts = terms.groupBy(PRODUCT, "bucket").agg(F.count("*").alias("term_count"))
    return (
        counts.unionByName(long_attrs.bucket_counts(analyzer)) if long_attrs else counts
    )


@dataclass(frozen=True)
class LongTextLookup:
    """A lookup that matches the parts of a query against long attribute text and sums their scores.

    ``probes`` is the array of those parts. ``find`` takes distinct rows of ``product_uid`` and
    ``probe``, and returns the matching rows with their score in ``worth``.
    """

    probes: Column
    find: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LongAttributes:
    """Products whose text is too long to concatenate, with their distinct values and counts."""

    products: DataFrame
    values: DataFrame

    def look_up(
        self, pairs: DataFrame, lookups: Mapping[str, LongTextLookup]
    ) -> DataFrame:
        """Add a column with each lookup's total score, or 0 for products without long text."""
        join_keys = [PRODUCT, QUERY]
        queries = skew_join(
            pairs.select(*join_keys), self.products, [PRODUCT], "semi"
        ).distinct()
        queries = queries.withColumns(
            {name: lookup.probes for name, lookup in lookups.items()}
        )
        queries = materialize(queries, "long-queries")
        scores = {}
        for name, lookup in lookups.items():
            probes = queries.select(*join_keys, explode(name).alias("probe"))
            matches = materialize(
                lookup.find(probes.drop(QUERY).distinct()), "found-probes"
            )
            scored_probes = skew_join(probes, matches, [PRODUCT, "probe"], "inner")
            scores[name] = scored_probes.select(*join_keys, col("worth").alias(name))
        totals = (
            union_with_label(scores, "lookup")
            .groupBy(*join_keys)
            .agg(*(F.sum(n).alias(n) for n in lookups))
        )
        return skew_join(pairs, materialize(totals, "lookups"), join_keys).fillna(
            0, list(lookups)
        )

    def substrings(self, query_parts: Column, value: Column) -> LongTextLookup:
        """Build a lookup that counts the ``query_parts`` that are a substring of any ``value``."""

        def find_matches(probes: DataFrame) -> DataFrame:
            words = self.values.select(PRODUCT, explode_words(value))
            matches = find_words_containing(words, probes, "probe").select(
                PRODUCT, "probe"
            )
            return (
                matches.union(probes.filter("probe = ''"))
                .distinct()
                .withColumn("worth", lit(1))
            )

        return LongTextLookup(query_parts, find_matches)

    def whole_terms(self, terms: Column, analyzer: Analyzer) -> LongTextLookup:
        """Build a lookup that counts the query ``terms`` that exactly match a term in the text."""
        product_terms = materialize(
            self.terms(analyzer).select(PRODUCT, "term"), "long-terms"
        )
        return LongTextLookup(
            terms,
            lambda probes: probes.intersect(product_terms).withColumn("worth", lit(1)),
        )

    def bucket_counts(self, analyzer: Analyzer) -> DataFrame:
        """Return the concatenated text's ``term_count`` per product and ``bucket``."""
        buckets = self.terms(analyzer).groupBy(
            PRODUCT, analyzer.bucket("term").alias("bucket")
        )
        return buckets.agg(F.sum("term_count").alias("term_count"))

    def identities(self) -> DataFrame:
        """Return the SHA-256 of each product's text as ``text_id``, with an ``is_blank`` flag.

        Values are hashed incrementally in sorted order, so the full text is never built.
        """
        whitespace = WHITESPACE

        def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*batch.columns))
            for product, product_rows in groupby(rows, lambda row: row[0]):
                digest = hashlib.sha256()
                separator = b""
                is_blank = True
                for _, value, count in product_rows:
                    is_blank = is_blank and not value.as_py().strip(whitespace)
                    for text in repeat(value.as_py().encode(), count.as_py()):
                        digest.update(separator + text)
                        separator = b" "
                columns = [pa.array([product]), [digest.hexdigest()], [is_blank]]
                yield pa.record_batch(columns, [PRODUCT, "text_id", "is_blank"])

        sorted_values = self.values.repartition(PRODUCT).sortWithinPartitions(
            PRODUCT, "value"
        )
        schema = f"{self.products.schema.toDDL()}, text_id string, is_blank boolean"
        return materialize(
            sorted_values.mapInArrow(hash_texts, schema), "long-identities"
        )

    def terms(self, analyzer: Analyzer) -> DataFrame:
        """Return ``term`` and ``term_count`` per product and distinct token, excluding stop words."""
        token = explode(split(lower("value"), f"[{WHITESPACE}]")).alias("token")
        counts = (
            self.values.select(PRODUCT, token, "copies")
            .union(
                self._trailing_empty_tokens().select(PRODUCT, lit(""), -col("tokens"))
            )
            .groupBy(PRODUCT, "token")
            .agg(F.sum("copies").alias("term_count"))
            .filter(col("term_count") > 0)
        )
        term = explode(analyzer.terms_of_tokens(array("token"))).alias("term")
        return counts.select(PRODUCT, term, "term_count")

    def _trailing_empty_tokens(self) -> DataFrame:
        """Count the concatenated text's trailing empty tokens, which the tokenizer would drop.

        They come from the trailing whitespace of the last non-blank value, and from the blank
        values that sort after it.
        """
        value = col("value")
        last_value = col("last_value")

        def count_trailing_whitespace(text: Column) -> Column:
            return length(text) - length(rtrim(text, lit(WHITESPACE)))

        is_blank = count_trailing_whitespace(value) == length(value)
        last_values = (
            self.values.filter(~is_blank)
            .groupBy(PRODUCT)
            .agg(F.max(value).alias("last_value"))
        )
        blank_values = skew_join(self.values.filter(is_blank), last_values, [PRODUCT])
        return last_values.select(
            PRODUCT, count_trailing_whitespace(last_value).alias("tokens")
        ).union(
            blank_values.filter(last_value.isNull() | (value > last_value)).select(
                PRODUCT, (length(value) + 1) * col("copies")
            )
        )
