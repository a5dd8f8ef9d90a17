"""Text analysis and feature hashing settings that must match between training and scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.types import ArrayType, IntegerType, StringType

from shelfrank.errors import BadInputError
from shelfrank.functions import murmur, pieces, porter2
from shelfrank.functions.text import tokenize

# Pickle these modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(porter2)
cloudpickle.register_pickle_by_value(pieces)
cloudpickle.register_pickle_by_value(murmur)

# Default TF-IDF vector dimension.
DEFAULT_BUCKETS = 20_000

MAX_STOP_WORDS = 100_000
_TOKEN_CACHE_SIZE = 1 << 18
# Result of Spark's hash() for the empty string.
_EMPTY_TERM_HASH = 142_593_372


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes text, drops stop words, stems the rest and hashes the stems into buckets."""

    stop_words: frozenset[str]
    n_buckets: int = DEFAULT_BUCKETS

    @classmethod
    def english(cls, n_buckets: int = DEFAULT_BUCKETS) -> "Analyzer":
        """Create an analyzer with Spark's default English stop words."""
        return cls(
            frozenset(StopWordsRemover.loadDefaultStopWords("english")), n_buckets
        )

    @classmethod
    def from_table(
        cls,
        stop_words_df: DataFrame,
        n_buckets: int = DEFAULT_BUCKETS,
        max_words: int = MAX_STOP_WORDS,
    ) -> "Analyzer":
        """Create an analyzer with stop words from a DataFrame's ``word`` column.

        The list is copied to every task, so more than ``max_words`` rows raises ``BadInputError``.
        """
        rows = stop_words_df.select("word").limit(max_words + 1).collect()
        if len(rows) > max_words:
            raise BadInputError(
                f"the stop word list has more than max_words={max_words} rows"
            )
        return cls(
            frozenset(row.word for row in rows if row.word is not None), n_buckets
        )

    def terms(self, text_col: str) -> Column:
        """Return the stemmed tokens of a text column in order, excluding stop words."""
        return self.terms_of_tokens(tokenize(text_col))

    def bucket(self, term: Column | str) -> Column:
        """Return a term's hash bucket, from 0 to ``n_buckets - 1``."""
        return pmod(F.hash(term), lit(self.n_buckets))

    def buckets(self, text_col: str) -> Column:
        """Return the hash bucket of each term in a text column, preserving duplicates."""
        return self._buckets_of_tokens(tokenize(text_col))

    @property
    def missing_text_buckets(self) -> list[int]:
        """Hash buckets for missing text, which is treated as a single empty term."""
        return [] if "" in self.stop_words else [_EMPTY_TERM_HASH % self.n_buckets]

    @cached_property
    def terms_of_tokens(self):
        """Arrow UDF that maps token lists to term lists."""
        return arrow_udf(
            self._per_token(porter2.stem, pa.string()), ArrayType(StringType())
        )

    @cached_property
    def _buckets_of_tokens(self):
        """Arrow UDF that stems and hashes tokens, so the same Python worker can compute TF-IDF.

        A built-in expression between the two UDFs would require a second worker for every task.
        """
        n_buckets = self.n_buckets

        def token_to_bucket(token: str) -> int:
            return murmur.term_hash(porter2.stem(token)) % n_buckets

        return arrow_udf(
            self._per_token(token_to_bucket, pa.int32()), ArrayType(IntegerType())
        )

    def _per_token(
        self, stem_fn: Callable, dtype: pa.DataType
    ) -> Callable[[pa.Array], pa.Array]:
        """Build a function that drops stop words from token lists and applies ``stem_fn``.

        Each batch is dictionary-encoded and results are cached per task, so Python runs about once
        per distinct token instead of once per occurrence. The cache is stored in Arrow arrays,
        which use a fraction of the memory of Python strings.
        """
        stop_words = self.stop_words
        cache_keys, cache_values = pa.array([], pa.string()), pa.array([], dtype)

        def stem_vocabulary(vocabulary: pa.Array) -> pa.Array:
            nonlocal cache_keys, cache_values
            if len(cache_keys) > _TOKEN_CACHE_SIZE:
                cache_keys, cache_values = pa.array([], pa.string()), pa.array(
                    [], dtype
                )
            hits, cache_idx = pc.index_in(cache_keys, vocabulary), np.full(
                len(vocabulary), -1
            )
            cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
                hits.is_valid()
            ).to_numpy()
            misses = vocabulary.filter(pa.array(cache_idx < 0))
            cache_idx[cache_idx < 0] = len(cache_keys) + np.arange(len(misses))
            tokens = misses.to_numpy(zero_copy_only=False)
            terms = pa.array(
                (None if t in stop_words else stem_fn(t) for t in tokens), dtype
            )
            cache_keys, cache_values = pa.concat_arrays(
                [cache_keys, misses]
            ), pa.concat_arrays([cache_values, terms])
            return cache_values.take(cache_idx)

        def stem_tokens(token_lists: pa.Array) -> pa.Array:
            tokens = token_lists.flatten().dictionary_encode()
            stems = stem_vocabulary(tokens.dictionary.cast(pa.string()))

            def decode_terms(index_lists: pa.Array) -> pa.Array:
                terms = stems.take(index_lists.flatten())
                rows = (
                    pc.list_parent_indices(index_lists)
                    .filter(terms.is_valid())
                    .to_numpy()
                )
                offsets = np.searchsorted(rows, np.arange(len(index_lists) + 1))
                return pa.ListArray.from_arrays(
                    offsets.astype(np.int32), terms.drop_null()
                )

            row_offsets = np.append(
                0, token_lists.value_lengths().fill_null(0).to_numpy().cumsum()
            )
            index_lists = pa.ListArray.from_arrays(
                row_offsets.astype(np.int32), tokens.indices
            )
            return pieces.apply_in_slices(decode_terms, index_lists)

        return stem_tokens
