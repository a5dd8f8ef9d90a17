"""Join product descriptions and attribute text to query-product pairs."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    struct,
    when,
)

from shelfrank.columns import CATALOG_FIELDS, PRODUCT, TEXT_COLUMNS
from shelfrank.functions.analyzer import Analyzer
from shelfrank.operators.attributes import (
    MAX_JOINED_BYTES,
    LongAttributes,
    rollup_attributes,
    split_attributes,
)
from shelfrank.operators.skew import (
    is_broadcastable,
    materialize_for_join,
    skew_join,
    spread,
)
from shelfrank.sources.scratch import materialize, use_small_arrow_batches


def fill_missing_text(df: DataFrame) -> DataFrame:
    """Fill nulls in the text columns with empty strings. Null keys are left unchanged."""
    return df.fillna("", [name for name in TEXT_COLUMNS.values() if name in df.columns])


def _join_descriptions(
    attribute_texts: DataFrame, descriptions: DataFrame
) -> DataFrame:
    valid_descriptions = descriptions.select(PRODUCT, "product_description").dropna(
        subset=PRODUCT
    )
    return fill_missing_text(
        skew_join(valid_descriptions, attribute_texts, [PRODUCT], "full")
    )


def product_texts(attributes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return each product's full attribute text, once per description or once if it has none."""
    return _join_descriptions(
        rollup_attributes(attributes).drop("value_count"), descriptions
    )


def enrich_pairs(
    pairs: DataFrame, attributes: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return the pairs with all four text fields in full, using empty strings for missing text.

    Each pair yields one row per product description, or one row if there is none. The two
    catalog tables are joined first so that the pairs go through only one join.
    """
    products = materialize_for_join(
        product_texts(attributes, descriptions), "product-texts"
    )
    return fill_missing_text(skew_join(pairs, products, [PRODUCT]))


def repeated_products(descriptions: DataFrame) -> DataFrame:
    """Return duplicate product keys with their row counts in ``copies``."""
    counts = descriptions.groupBy(PRODUCT).agg(count("*").alias("copies"))
    return materialize_for_join(counts.filter("copies > 1"), "repeated-products")


def has_long_attributes() -> Column:
    """Return whether a catalog row's attribute text was omitted for being too long to join."""
    return col("has_attributes") & (col("product_attributes") == "")


@dataclass(frozen=True)
class CatalogText:
    """Catalog text with one row per product description, or one for an attribute-only product.

    Attribute text is denormalized onto each row so that pairs need only one join. Products in
    ``long`` have empty attribute text here even though ``has_attributes`` is true.
    """

    rows: DataFrame
    long: LongAttributes | None

    @staticmethod
    def join(
        attributes: DataFrame,
        descriptions: DataFrame,
        max_joined_bytes: int = MAX_JOINED_BYTES,
    ) -> "CatalogText":
        texts, long_attrs = split_attributes(attributes, max_joined_bytes)
        texts = texts.withColumn("has_attributes", col("product_attributes") != "")
        if long_attrs:
            texts = texts.union(long_attrs.products.select(PRODUCT, lit(""), lit(True)))
        return CatalogText(_join_descriptions(texts, descriptions), long_attrs)

    def demand(self, pairs: DataFrame) -> DataFrame:
        """Count pairs per product as ``n_rows``, materializing if catalog joins need key counts."""
        counts = pairs.groupBy(PRODUCT).agg(count("*").alias("n_rows"))
        return counts if is_broadcastable(self.rows) else materialize(counts, "demand")

    def attach(
        self, pairs: DataFrame, pair_counts: DataFrame | None = None
    ) -> DataFrame:
        """Left join the pairs to the catalog on the product key.

        ``has_description`` and ``has_attributes`` flag which texts are non-empty.
        """
        joined = skew_join(pairs, self.rows, [PRODUCT], left_counts=pair_counts)
        return fill_missing_text(joined).withColumns(
            {
                "has_description": col("product_description") != "",
                "has_attributes": coalesce("has_attributes", lit(False)),
            }
        )


@dataclass(frozen=True)
class Catalog(CatalogText):
    """Catalog text with term buckets, analyzed once no matter how many pairs reference a product.

    Adds ``description_buckets``, ``attributes_buckets`` and ``attributes_repeats`` (the term count
    for each element of ``attributes_buckets``). If the rows also contain TF-IDF vectors,
    ``weighed_by`` is the ``Idf`` used to compute them.
    """

    analyzer: Analyzer
    weighed_by: object = None

    @staticmethod
    def build(
        attributes: DataFrame,
        descriptions: DataFrame,
        analyzer: Analyzer,
        max_joined_bytes: int = MAX_JOINED_BYTES,
    ) -> "Catalog":
        text = CatalogText.join(attributes, descriptions, max_joined_bytes)
        return Catalog._analyze(
            replace(text, rows=spread(text.rows, like=descriptions)), analyzer
        )

    @staticmethod
    def of_descriptions(descriptions: DataFrame, analyzer: Analyzer) -> "Catalog":
        """Build a catalog with one row per description and no attributes."""
        df = spread(
            descriptions.select(PRODUCT, "product_description").dropna(subset=PRODUCT)
        )
        df = df.withColumns(
            {"product_attributes": lit(""), "has_attributes": lit(False)}
        )
        return Catalog._analyze(CatalogText(df, None), analyzer)

    def narrowed_to(self, pairs: DataFrame) -> "Catalog":
        """Filter to the products in a small batch to avoid vectorizing and shuffling the rest."""
        products = pairs.select(PRODUCT)
        if is_broadcastable(self.rows) or not is_broadcastable(products):
            return self
        return replace(
            self, rows=materialize(self.rows.join(products, PRODUCT, "semi"), "catalog")
        )

    @staticmethod
    def _analyze(text: CatalogText, analyzer: Analyzer) -> "Catalog":
        df = text.rows.withColumns(
            {
                f"{field}_buckets": analyzer.buckets(TEXT_COLUMNS[field])
                for field in CATALOG_FIELDS
            }
        )
        unit_counts = array_repeat(lit(1).cast("bigint"), size("attributes_buckets"))
        df = df.withColumn("attributes_repeats", unit_counts)
        if text.long:
            df = _fill_long_attribute_buckets(df, text.long, analyzer)
        with use_small_arrow_batches(df.sparkSession):
            return Catalog(materialize(df, "catalog"), text.long, analyzer)


def _fill_long_attribute_buckets(
    df: DataFrame, long_attrs: LongAttributes, analyzer: Analyzer
) -> DataFrame:
    """Populate the buckets for long attribute texts. Buckets are unique within each array."""
    buckets = long_attrs.bucket_counts(analyzer).groupBy(PRODUCT)
    buckets = buckets.agg(collect_list(struct("bucket", "term_count")).alias("long"))
    source_cols = {
        "attributes_buckets": "long.bucket",
        "attributes_repeats": "long.term_count",
    }
    replacements = {
        name: when(has_long_attributes(), coalesce(source, array())).otherwise(
            col(name)
        )
        for name, source in source_cols.items()
    }
    joined = skew_join(df, materialize(buckets, "long-buckets"), [PRODUCT])
    return joined.withColumns(replacements).drop("long")
