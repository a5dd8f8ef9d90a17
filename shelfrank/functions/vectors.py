"""Sparse TF-IDF vectors and similarity measures.

A vector is a struct of ``weights``, a bucket-to-weight map sorted by bucket, and ``square``, its
squared L2 norm. Storage size depends on the text, not on the number of buckets.

Similarity functions take three column names: ``dot``, the inner product of the query and document
vectors, and ``qq`` and ``dd``, their squared norms.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    create_map,
    expr,
    from_json,
    lit,
    map_keys,
    map_values,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import DoubleType, IntegerType, MapType, StructField, StructType

from shelfrank.functions import pieces

cloudpickle.register_pickle_by_value(pieces)

VECTOR_TYPE = StructType(
    [
        StructField("weights", MapType(IntegerType(), DoubleType())),
        StructField("square", DoubleType()),
    ]
)


def compute_tfidf(
    buckets: Column | str, idf: np.ndarray, counts: Column | str | None = None
) -> Column:
    """Compute a TF-IDF vector from a list of term buckets and per-bucket IDF weights.

    ``counts`` gives the term count for each list element; by default each element counts once.
    """
    n_buckets = len(idf)

    def compute_slice_tfidf(*lists: pa.Array) -> pa.Array:
        bucket_lists, *count_lists = lists
        n_rows = len(bucket_lists)
        keys = pc.list_parent_indices(bucket_lists).to_numpy() * n_buckets
        keys, inverse = np.unique(
            keys + bucket_lists.flatten().to_numpy(), return_inverse=True
        )
        term_counts = count_lists[0].flatten().to_numpy() if count_lists else None
        rows, bucket_ids = np.divmod(keys, n_buckets)
        weights = np.bincount(inverse, term_counts) * idf[bucket_ids]
        offsets = np.searchsorted(rows, np.arange(n_rows + 1))
        return pa.StructArray.from_arrays(
            [
                pa.MapArray.from_arrays(
                    offsets.astype(np.int32), bucket_ids.astype(np.int32), weights
                ),
                pa.array(np.bincount(rows, weights * weights, n_rows), pa.float64()),
            ],
            ["weights", "square"],
        )

    def weigh_buckets(*lists: pa.Array) -> pa.Array:
        return pieces.apply_in_slices(compute_slice_tfidf, *lists)

    input_cols = [buckets] if counts is None else [buckets, counts]
    return arrow_udf(weigh_buckets, VECTOR_TYPE)(*input_cols)


def count_buckets(
    buckets: Column | str, n_buckets: int, counts: str | None = None
) -> Column:
    """Map each bucket in a list to its occurrence count, without a shuffle."""
    return compute_tfidf(buckets, np.ones(n_buckets), counts)["weights"].cast(
        "map<int, bigint>"
    )


def constant_vector(buckets: Sequence[int], idf: np.ndarray) -> tuple[Column, Column]:
    """Return literal weight map and squared norm columns for a text with one term per bucket."""
    weights = {bucket: float(idf[bucket]) for bucket in buckets}
    entries = [lit(part) for entry in weights.items() for part in entry]
    return create_map(*entries), lit(
        sum(weight * weight for weight in weights.values())
    )


def inner_product(left_col: str, right_col: str) -> Column:
    """Compute the inner product of two weight map columns.

    This iterates over ``left_col``, so pass the smaller map first.
    """
    product = f"entry.value * coalesce({right_col}[entry.key], 0)"
    return expr(
        f"aggregate(map_entries({left_col}), 0D, (total, entry) -> total + {product})"
    )


def cosine(dot: str, qq: str, dd: str, if_zero: float = 1.0) -> Column:
    """Return the cosine similarity, or ``if_zero`` if either vector is zero."""
    return expr(f"if({qq} * {dd} = 0, {if_zero}D, least({dot} / sqrt({qq} * {dd}), 1))")


def euclidean(dot: str, qq: str, dd: str) -> Column:
    """Return the Euclidean similarity, ``1 / (1 + distance)``, of the unnormalized vectors."""
    return expr(f"1 / (1 + sqrt(greatest({qq} + {dd} - 2 * {dot}, 0)))")


def tanimoto(dot: str, qq: str, dd: str) -> Column:
    """Return the weighted Tanimoto coefficient, or 1 if both vectors are zero."""
    return expr(f"if({qq} + {dd} = 0, 1, least({dot} / ({qq} + {dd} - {dot}), 1))")


SIMILARITY_FUNCTIONS = {"cosine": cosine, "euclidean": euclidean, "tanimoto": tanimoto}


def to_sparse_ml(weights: Column, size: int) -> Column:
    """Convert an index-to-value map with ascending keys to a sparse ``pyspark.ml`` vector.

    Spark cannot cast to its vector type, but can parse one from JSON without leaving the JVM.
    """
    vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        map_keys(weights).alias("indices"),
        map_values(weights).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector.alias("vector"))), schema)["vector"]


def sparse_entries(ml_vector: str) -> Column:
    """Convert a sparse ``pyspark.ml`` vector to an array of (``bucket``, ``weight``) structs."""
    fields = unwrap_udt(ml_vector)
    return arrays_zip(
        fields["indices"].alias("bucket"), fields["values"].alias("weight")
    )


def densify(ml_vector: Column) -> Column:
    """Convert a ``pyspark.ml`` vector to a dense vector."""
    return array_to_vector(vector_to_array(ml_vector))
