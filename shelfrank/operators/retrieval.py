"""Top-k retrieval over all catalog descriptions by cosine similarity to a query.

Exact search sends a small block of queries to every partition of descriptions. Approximate search
routes many queries to indexed description shards, where they share the work on common terms.
In both cases, only each task's top matches are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    substring,
    try_divide,
    xxhash64,
)

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.functions import postings
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.vectors import compute_tfidf
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.idf import Idf
from shelfrank.operators.reports import descending, top_k_per_group
from shelfrank.sources.scratch import materialize, materialize_result

cloudpickle.register_pickle_by_value(postings)

# Each task's inverted index uses 12 bytes per posting.
SHARD_POSTINGS = 6_000_000

_QUERIES_PER_PASS = 256
_SHARDS_PER_PASS = 12


def get_head_queries(pairs: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent queries."""
    counts = pairs.dropna(subset=QUERY).groupBy(QUERY).count()
    return counts.orderBy(desc("count"), QUERY).limit(k).select(QUERY)


@dataclass(frozen=True)
class DescriptionIndex:
    """TF-IDF vectors of all descriptions, materialized for repeated searches.

    Searches take a DataFrame of distinct ``search_term`` values. They return each query's top
    products with their rank (``place``) and exact ``cosine``, the maximum over a product's
    descriptions.
    """

    documents: DataFrame
    analyzer: Analyzer
    idf: Idf

    @classmethod
    def build(cls, catalog: Catalog, idf: Idf) -> "DescriptionIndex":
        """Build the index by vectorizing the rows of ``Catalog.of_descriptions``."""
        vector = compute_tfidf("description_buckets", idf.weights("description")).alias(
            "vector"
        )
        documents = catalog.rows.select(PRODUCT, vector)
        return cls(materialize(documents, "description-vectors"), catalog.analyzer, idf)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the exact top ``k`` products, scanning the catalog once per block of queries."""
        vectors = self._weigh(queries)
        n_passes = vectors.count() // _QUERIES_PER_PASS + 1
        block = pmod(xxhash64(QUERY), lit(n_passes))
        matches = [
            self._best_per_batch(vectors.filter(block == i), k) for i in range(n_passes)
        ]
        return _top_k_products(reduce(DataFrame.union, matches), k)

    def search_approximately(
        self,
        queries: DataFrame,
        k: int = 10,
        min_recall: float = 0.9,
        shard_postings: int = SHARD_POSTINGS,
    ) -> DataFrame:
        """Return the approximate top ``k`` products, for query sets too large for exact search.

        All shards are searched, a few per pass. Once a query has ``k`` products, later passes
        emit only cosines above its k-th best divided by ``min_recall``. The cosine at each rank is
        therefore at least ``min_recall`` times the optimal one, and results are exact for a
        single-shard catalog. A query's results do not depend on the other queries in the batch.
        """
        spark = queries.sparkSession
        packed = materialize_result(spark, "query-terms", partial(self._pack, queries))
        vectors = packed.groupBy("terms").agg(F.max("length").alias("length"))
        vectors = materialize(
            vectors.withColumn("query", monotonically_increasing_id()), "asked"
        )
        n_postings = self.documents.agg(F.sum(size("vector.weights"))).first()[0] or 0
        n_shards = n_postings // shard_postings + 1

        pending = vectors.withColumn("bar", lit(0.0))
        n_searched = 0
        matches = []
        while n_searched < n_shards:
            # Scale each pass with the shards already searched, so it emits few products per query.
            step = max(1, min(3 * n_searched, _SHARDS_PER_PASS))
            shards = range(n_searched, min(n_searched + step, n_shards))
            search = partial(self._search_shards, pending, shards, n_shards, k)
            matches.append(materialize_result(spark, "matches", search))
            candidates = reduce(DataFrame.union, matches).repartition("query")
            top_k = _top_k_products(
                candidates.withColumnRenamed("product", PRODUCT), k, "query"
            )
            threshold = try_divide("cosine", lit(min_recall)).alias("bar")
            thresholds = top_k.filter(col("place") == k).select("query", threshold)
            pending = (
                vectors.join(thresholds, "query", "left")
                .fillna(0.0, "bar")
                .filter("bar < 1")
            )
            n_searched = shards.stop
        query_ids = packed.join(vectors, "terms").select(QUERY, "query")
        return query_ids.join(top_k, "query").select(QUERY, PRODUCT, "place", "cosine")

    def _weigh(self, queries: DataFrame) -> DataFrame:
        vector = compute_tfidf(self.analyzer.buckets(QUERY), self.idf.weights("query"))
        return materialize(
            queries.select(QUERY, vector.alias("query_vector")), "query-vectors"
        )

    def _best_per_batch(self, vectors: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` products within each Arrow batch of descriptions."""
        query_postings = (
            _build_postings(vectors, "query_vector", "weight")
            .toArrow()
            .sort_by("bucket")
        )
        queries = query_postings[QUERY].combine_chunks().dictionary_encode()
        buckets = query_postings["bucket"].to_numpy()
        weights = query_postings["weight"].to_numpy()

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_buckets, norms = (
                    batch["buckets"].flatten().to_numpy(),
                    batch["length"].to_numpy(),
                )
                matched = np.flatnonzero(np.isin(doc_buckets, buckets))
                matched = matched[np.argsort(doc_buckets[matched])]
                doc_indices = pc.list_parent_indices(batch["buckets"]).to_numpy()[
                    matched
                ]
                unit_weights = (
                    batch["weights"].flatten().to_numpy()[matched] / norms[doc_indices]
                )
                bounds = [
                    np.searchsorted(doc_buckets[matched], buckets, side)
                    for side in ("left", "right")
                ]
                cosines = np.zeros((len(queries.dictionary), len(batch)))
                for query_id, weight, span in zip(
                    queries.indices.to_numpy(), weights, map(slice, *bounds)
                ):
                    cosines[query_id, doc_indices[span]] += weight * unit_weights[span]

                product_codes = pc.rank(batch[PRODUCT], tiebreaker="dense").to_numpy()
                for query, scores in zip(queries.dictionary, np.minimum(cosines, 1)):
                    hits = np.flatnonzero(scores)
                    hits = hits[np.argsort(-scores[hits])]
                    hits = hits[np.unique(product_codes[hits], return_index=True)[1]]
                    hits = hits[np.argsort(-scores[hits].round(9), kind="stable")[:k]]
                    arrays = [
                        pa.repeat(query, len(hits)),
                        batch[PRODUCT].take(hits),
                        scores[hits],
                    ]
                    yield pa.record_batch(arrays, [QUERY, PRODUCT, "cosine"])

        docs = self.documents.filter("vector.square > 0").select(
            PRODUCT,
            map_keys("vector.weights").alias("buckets"),
            map_values("vector.weights").alias("weights"),
            sqrt("vector.square").alias("length"),
        )
        key_ddl = docs.select(PRODUCT).schema.toDDL()
        return docs.mapInArrow(
            search_batches, f"{QUERY} string, {key_ddl}, cosine double"
        )

    def _pack(self, queries: DataFrame) -> DataFrame:
        """Return queries with non-zero vectors, with packed ``terms`` and L2 norm ``length``."""
        doc_freq = self.idf.doc_freq["description"]
        pack_terms = postings.pack_terms

        def pack(buckets: pa.Array, weights: pa.Array) -> pa.Array:
            return pack_terms(buckets, weights, doc_freq)

        weights = col("query_vector.weights")
        terms = arrow_udf(pack, "binary")(map_keys(weights), map_values(weights))
        norm = sqrt("query_vector.square").alias("length")
        vectors = (
            self._weigh(queries).filter("query_vector.square > 0").dropna(subset=QUERY)
        )
        return vectors.select(QUERY, terms.alias("terms"), norm)

    def _search_shards(
        self, queries: DataFrame, shards: range, n_shards: int, k: int
    ) -> DataFrame:
        """Return each query's top products per shard, using one task per shard and query block."""
        n_blocks = -(
            -queries.sparkSession.sparkContext.defaultParallelism // len(shards)
        )
        # Co-locate a product's descriptions in one shard, so the emitted cosine is its maximum.
        shard = pmod(xxhash64(PRODUCT), lit(n_shards))
        docs = self.documents.filter("vector.square > 0").withColumn("shard", shard)
        docs = docs.filter(col("shard").between(shards[0], shards[-1])).selectExpr(
            f"{PRODUCT} AS product",
            "map_keys(vector.weights) AS buckets",
            "transform(map_values(vector.weights), raw -> raw / sqrt(vector.square)) AS units",
            "shard",
        )
        docs = docs.withColumn("block", explode(lit(list(range(n_blocks)))))
        terms_prefix = substring("terms", 1, 2 * postings.TERM_DTYPE.itemsize)
        queries = queries.withColumn(
            "block", pmod(xxhash64(terms_prefix), lit(n_blocks))
        )
        queries = queries.withColumn("shard", explode(lit(list(shards))))
        partition_id = ((col("shard") - shards[0]) * n_blocks + col("block")).cast(
            "int"
        )
        key_ddl = docs.select("product").schema.toDDL()
        return (
            docs.unionByName(queries, allowMissingColumns=True)
            .repartitionById(len(shards) * n_blocks, partition_id)
            .sortWithinPartitions(asc_nulls_first("terms"))
            .mapInArrow(
                partial(postings.search_shard, k=k),
                f"query long, {key_ddl}, cosine double",
            )
        )


def _build_postings(texts: DataFrame, vector_col: str, weight_col: str) -> DataFrame:
    """Explode vectors into one row per text and bucket with a positive, L2-normalized weight."""
    keys = [name for name in texts.columns if name != vector_col]
    norm = sqrt(f"{vector_col}.square").alias("length")
    entries = texts.select(
        *keys, norm, explode(f"{vector_col}.weights").alias("bucket", "raw")
    )
    unit_weight = (col("raw") / col("length")).alias(weight_col)
    return entries.filter(col("raw") > 0).select(*keys, "bucket", unit_weight)


def _top_k_products(scored: DataFrame, k: int, query_col: str = QUERY) -> DataFrame:
    products = scored.groupBy(query_col, PRODUCT).agg(F.max("cosine").alias("cosine"))
    top_k = top_k_per_group(
        products, [query_col], [descending("cosine", 9), PRODUCT], k
    )
    return top_k.select(query_col, PRODUCT, "place", "cosine")
