"""Per-task search: build an inverted index over a shard of descriptions and run sorted queries.

Query terms are packed in descending document frequency order. Sorted queries therefore share
prefixes, and partial scores over the long posting lists are computed once and reused.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TERM_DTYPE = np.dtype([("bucket", "<i4"), ("weight", "<f8")])

# Row indices within a shard, and their scores (inner products with a query).
_Matches = tuple[np.ndarray, np.ndarray]
_NO_MATCHES = np.zeros(0, np.intp), np.zeros(0)


def pack_terms(buckets: pa.Array, weights: pa.Array, doc_freq: np.ndarray) -> pa.Array:
    """Pack each query's positive-weight terms as ``TERM_DTYPE`` records, most frequent first."""
    rows = pc.list_parent_indices(buckets).to_numpy()
    terms = np.empty(len(rows), TERM_DTYPE)
    terms["bucket"], terms["weight"] = (
        buckets.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )
    order = np.lexsort((terms["bucket"], -doc_freq[terms["bucket"]], rows))
    order = order[terms["weight"][order] > 0]
    offsets = (
        np.searchsorted(rows[order], np.arange(len(buckets) + 1)) * TERM_DTYPE.itemsize
    )
    packed = terms[order].tobytes()
    return pa.array(
        [packed[start:end] for start, end in pairwise(offsets.tolist())], pa.binary()
    )


def search_shard(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` products with cosine similarity above its ``bar`` threshold.

    Description rows must precede query rows in ``batches``.
    """
    doc_batches, shard = [], None
    for batch in batches:
        n_docs = batch["terms"].null_count
        if n_docs:
            doc_batches.append(
                batch.slice(0, n_docs).select(["product", "buckets", "units"])
            )
        if n_docs == len(batch) or not (shard or doc_batches):
            continue
        shard = shard or _Shard(doc_batches, k)
        queries = batch.slice(n_docs)
        norms = queries["length"].to_numpy()
        thresholds = (queries["bar"].to_numpy() * norms).tolist()
        rows, scores = zip(*map(shard.best, queries["terms"].to_pylist(), thresholds))
        query_idx = np.repeat(
            np.arange(len(queries)), [len(matches) for matches in rows]
        )
        cosines = np.minimum(np.concatenate(scores) / norms[query_idx], 1)
        columns = [
            queries["query"].take(query_idx),
            shard.products.take(np.concatenate(rows)),
            cosines,
        ]
        yield pa.record_batch(columns, ["query", "product", "cosine"])


@dataclass
class _TermUpdate:
    """The rows in a term's posting list, with their scores before and after adding the term.

    ``top`` is the maximum score of any row so far, and ``leaders`` caches the top-k matches.
    """

    term: tuple[int, float]
    rows: np.ndarray
    before: np.ndarray
    after: np.ndarray
    top: float
    leaders: _Matches | None = None


class _Shard:
    """Inverted index that caches partial scores for the most recent query's prefix.

    Adding a term only changes the scores of descriptions in its posting list, so the new top
    matches come from either that list or the previous top matches.
    """

    def __init__(self, doc_batches: list[pa.RecordBatch], k: int):
        """Build the index, emptying ``doc_batches`` as it goes to avoid holding the shard twice."""
        self.products = pa.concat_arrays([batch["product"] for batch in doc_batches])
        self._ranks = pc.rank(self.products, tiebreaker="dense").to_numpy()
        self._is_first = np.zeros(len(self.products))
        self._is_first[np.unique(self._ranks, return_index=True)[1]] = 1
        self._k, self._sums, self._path = k, np.zeros(len(self.products)), []

        batch_counts = [
            np.bincount(batch["buckets"].flatten().to_numpy()) for batch in doc_batches
        ]
        n_buckets = max(map(len, batch_counts))
        offsets = np.cumsum(
            sum(np.pad(counts, (1, n_buckets - len(counts))) for counts in batch_counts)
        )
        self._lists = dict(
            enumerate(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))
        )
        self._rows = np.empty(offsets[-1], np.int32)
        self._units = np.empty(offsets[-1])
        first_row = 0
        for counts in batch_counts:
            batch = doc_batches.pop(0)
            order = np.argsort(batch["buckets"].flatten().to_numpy(), kind="stable")
            positions = np.repeat(
                offsets[: len(counts)] + counts - counts.cumsum(), counts
            ) + np.arange(len(order))
            rows = pc.list_parent_indices(batch["buckets"]).to_numpy() + first_row
            self._rows[positions] = rows[order]
            self._units[positions] = batch["units"].flatten().to_numpy()[order]
            offsets[: len(counts)] += counts
            first_row += len(batch)
            pa.default_memory_pool().release_unused()

    def best(self, terms: bytes, threshold: float) -> _Matches:
        """Return the best row of each top-k product whose inner product exceeds ``threshold``."""
        *prefix, last_term = np.frombuffer(terms, TERM_DTYPE).tolist()
        path, n_shared = self._path, 0
        while (
            n_shared < min(len(path), len(prefix))
            and path[n_shared].term == prefix[n_shared]
        ):
            n_shared += 1
        while len(path) > n_shared:
            update = path.pop()
            self._sums[update.rows] = update.before
        for term in prefix[n_shared:]:
            update = self._step(term)
            self._sums[update.rows] = update.after
            path.append(update)
        update = self._step(last_term)
        return (
            self._leaders(update, len(path), threshold)
            if update.top > threshold
            else _NO_MATCHES
        )

    def _step(self, term: tuple[int, float]) -> _TermUpdate:
        posting_slice = self._lists.get(term[0], slice(0))
        rows = self._rows[posting_slice].astype(np.intp)
        old_scores = self._sums.take(rows)
        new_scores = old_scores + term[1] * self._units[posting_slice]
        max_score = new_scores.max(initial=self._path[-1].top if self._path else 0)
        return _TermUpdate(term, rows, old_scores, new_scores, max_score)

    def _earlier(self, depth: int, threshold: float) -> _Matches:
        """Return the top matches for the first ``depth`` terms, if any can exceed ``threshold``."""
        if not depth or (update := self._path[depth - 1]).top <= threshold:
            return _NO_MATCHES
        update.leaders = update.leaders or self._leaders(update, depth - 1, 0.0)
        return update.leaders

    def _leaders(self, update: _TermUpdate, depth: int, threshold: float) -> _Matches:
        """Select the top k from an update's rows and the preceding ``depth`` terms' top matches."""
        prev_rows, prev_scores = self._earlier(depth, threshold)
        new_mask = update.after > threshold
        prev_mask = prev_scores > threshold
        rows = update.rows[new_mask]
        scores = update.after[new_mask]
        k = self._k
        if not len(rows):
            return prev_rows[prev_mask], prev_scores[prev_mask]
        prev_mask &= rows.take(rows.searchsorted(prev_rows), mode="clip") != prev_rows
        rows = np.concatenate((rows, prev_rows[prev_mask]))
        scores = np.concatenate((scores, prev_scores[prev_mask]))
        if len(rows) > k:
            # Count one row per product to get a score cutoff that k distinct products reach.
            product_scores = scores * self._is_first.take(rows)
            product_scores.partition(-k)
            selected = scores >= product_scores[-k]
            rows, scores = rows[selected], scores[selected]
        if len(rows) > k:
            order = np.lexsort((self._ranks[rows], -scores))
            selected = order[
                np.sort(np.unique(self._ranks[rows[order]], return_index=True)[1])[:k]
            ]
            rows, scores = rows[selected], scores[selected]
        return rows, scores
