"""Latent semantic analysis (LSA): terms that co-occur in judged pairs get similar embeddings.

Each judged pair is a row of a sparse matrix: the sum of its four L2-normalized TF-IDF vectors. The
latent space is spanned by the top right singular vectors, computed by subspace iteration. Each pass
multiplies the materialized rows by a thin basis that scales with the bucket count, not the data.
Product text makes up most of a row, so it is stored and multiplied once for the pairs sharing it.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, map_entries, xxhash64

from shelfrank.columns import CATALOG_FIELDS, FIELDS, PAIR_FIELDS, PRODUCT_FIELDS
from shelfrank.functions import pieces, sparse
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import compare_texts, vectorize_catalog
from shelfrank.operators.idf import Idf
from shelfrank.sources.scratch import materialize

cloudpickle.register_pickle_by_value(pieces)
cloudpickle.register_pickle_by_value(sparse)

_MIN_NORM = 1e-6
_ZERO_EIGENVALUE = 1e-12
_PAIRS_PER_BATCH = 16_384
_BUCKETS_PER_BAND = 1024


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """Orthonormal ``axes`` with one row per bucket, and the IDF weights used to fit them."""

    idf: Idf
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        judged: DataFrame,
        catalog: Catalog,
        idf: Idf,
        rank: int = 50,
        passes: int = 8,
    ) -> "LatentSpace":
        """Fit by subspace iteration, oversampling to ``2 * rank`` vectors to converge faster."""
        rows = materialize(
            _build_matrix_rows(compare_texts(judged, catalog, idf)), "latent-rows"
        )
        # Each task returns a partial sum as large as the basis, so cap the task count by core count.
        rows = rows.coalesce(2 * judged.sparkSession.sparkContext.defaultParallelism)
        gram_product = np.random.default_rng(0).normal(
            size=(catalog.analyzer.n_buckets, 2 * rank)
        )
        for _ in range(passes):
            basis, _ = np.linalg.qr(gram_product)
            gram_product = _gram_product(rows, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        top_indices = np.flatnonzero(
            eigenvalues > _ZERO_EIGENVALUE * eigenvalues.max()
        )[-rank:]
        return cls(idf, np.linalg.qr(gram_product @ eigenvectors[:, top_indices])[0])

    def similarities(self, pairs: DataFrame, catalog: Catalog) -> DataFrame:
        """Add ``<field>_latent``: the query-field latent cosine similarity, or 0 if undefined."""
        vectorized = vectorize_catalog(catalog, self.idf)
        rows = vectorized.rows.withColumns(
            {f"{f}_point": self._point(f) for f in CATALOG_FIELDS}
        )
        embedded = compare_texts(pairs, replace(vectorized, rows=rows), self.idf)
        embedded = embedded.withColumn("_cosines", self._cosines(catalog))
        return embedded.select(*pairs.columns, "_cosines.*")

    def _point(self, field: str) -> Column:
        """Return a field's embedding as packed doubles, so it passes through joins as one value."""
        axes = self.axes

        def project(entries: pa.Array) -> pa.Array:
            embeddings = np.zeros((len(entries), axes.shape[1]))
            sparse.add_product(embeddings, sparse.normalize_rows(entries), axes)
            return pa.array(
                [embedding.tobytes() for embedding in embeddings], pa.binary()
            )

        return arrow_udf(project, "binary")(_entries(field))

    def _cosines(self, catalog: Catalog) -> Column:
        """Return a struct of the three cosines. Query and title embeddings stay task-local."""
        axes = self.axes
        names = [f"{field}_latent" for field in PRODUCT_FIELDS]

        def compute_cosines(*columns: pa.Array) -> pa.Array:
            shape = len(columns[0]), axes.shape[1]
            tfidf = columns[: len(PAIR_FIELDS)]
            precomputed = columns[len(PAIR_FIELDS) :]
            embeddings = [
                sparse.add_product(np.zeros(shape), sparse.normalize_rows(t), axes)
                for t in tfidf
            ]
            for packed in precomputed:
                buffer = b"".join(packed.to_numpy(zero_copy_only=False))
                embeddings.append(np.frombuffer(buffer).reshape(shape))
            norms = np.sqrt([np.einsum("rc,rc->r", emb, emb) for emb in embeddings])
            norms[norms < _MIN_NORM] = np.inf
            dots = np.array(
                [np.einsum("rc,rc->r", embeddings[0], emb) for emb in embeddings[1:]]
            )
            cosines = np.clip(dots / (norms[0] * norms[1:]), -1, 1)
            return pa.StructArray.from_arrays(list(cosines), names)

        missing_buckets = catalog.analyzer.missing_text_buckets
        columns = list(map(_entries, PAIR_FIELDS))
        for field in CATALOG_FIELDS:
            fallback = (
                np.sign(self.idf.weights(field)[missing_buckets])
                @ axes[missing_buckets]
            )
            columns.append(coalesce(f"{field}_point", lit(fallback.tobytes())))
        return arrow_udf(
            compute_cosines, ", ".join(f"{name} double" for name in names)
        )(*columns)


def _entries(field: str) -> Column:
    return map_entries(f"{field}_weights").alias(field)


def _build_matrix_rows(vectorized_pairs: DataFrame) -> DataFrame:
    """Group each batch by product text into ``shared`` unit vectors and a list of ``queries``."""

    def group_by_product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            parts = [
                sparse.normalize_rows(batch[field].take(first_indices))
                for field in PRODUCT_FIELDS
            ]
            product_vectors = sparse.sort_by_row(*map(np.concatenate, zip(*parts)))
            query_vectors = sparse.normalize_rows(batch["query"].take(np.argsort(keys)))
            offsets = np.append(0, counts.cumsum()).astype(np.int32)
            queries = pa.ListArray.from_arrays(
                offsets, sparse.to_lists(query_vectors, len(batch))
            )
            yield pa.record_batch(
                [sparse.to_lists(product_vectors, len(first_indices)), queries], names
            )

    names = ["shared", "queries"]
    vector_type = "array<struct<bucket: int, weight: double>>"
    rows = vectorized_pairs.select(*map(_entries, FIELDS)).withColumn(
        "key", xxhash64(*PRODUCT_FIELDS)
    )
    return rows.mapInArrow(
        group_by_product, f"shared {vector_type}, queries array<{vector_type}>"
    )


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the matrix ``A`` in ``rows``, reducing by band of buckets."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for chunk in pieces.list_slices(batch["queries"], _PAIRS_PER_BATCH):
                product_vectors = sparse.from_lists(batch["shared"][chunk])
                queries = batch["queries"][chunk]
                query_vectors = sparse.from_lists(queries.flatten())
                counts = queries.value_lengths().to_numpy()
                product_proj = sparse.add_product(
                    np.zeros((len(counts), basis.shape[1])), product_vectors, basis
                )
                product_idx = np.repeat(np.arange(len(counts)), counts)
                pair_proj = sparse.add_product(
                    product_proj[product_idx], query_vectors, basis
                )
                indicator = sparse.SparseMatrix(
                    product_idx, np.arange(len(product_idx)), np.ones(len(product_idx))
                )
                sums_by_product = sparse.add_product(
                    np.zeros(product_proj.shape), indicator, pair_proj
                )
                sparse.add_product(total, sparse.transpose(query_vectors), pair_proj)
                sparse.add_product(
                    total, sparse.transpose(product_vectors), sums_by_product
                )
        bands = range(0, len(total), _BUCKETS_PER_BAND)
        sums = [total[band : band + _BUCKETS_PER_BAND].tobytes() for band in bands]
        yield pa.record_batch({"band": bands, "sums": sums})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for band, sums in zip(batch["band"].to_pylist(), batch["sums"]):
                totals[band] = totals.get(band, 0) + np.frombuffer(sums.as_buffer())
        for band, total in totals.items():
            yield pa.record_batch({"band": [band], "sums": [total.tobytes()]})

    schema = "band long, sums binary"
    bands = (
        rows.mapInArrow(compute_partial_sums, schema)
        .repartition("band")
        .mapInArrow(merge_partial_sums, schema)
    )
    result = np.zeros(basis.shape)
    for band, sums in zip(*bands.toArrow().to_pydict().values()):
        result[band : band + _BUCKETS_PER_BAND].flat = np.frombuffer(sums)
    return result
