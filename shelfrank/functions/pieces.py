"""Process Arrow batches in slices to limit Python worker memory usage.

Spark sizes batches by row count regardless of row length, and a worker lives as long as its
executor. It would never release the memory used by temporary arrays for a full batch of long texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

MAX_SLICE_ELEMENTS = 1 << 16


def list_slices(lists: pa.Array, max_size: int = MAX_SLICE_ELEMENTS) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` total elements; a longer list gets its own slice."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    start = 0
    while start < len(lists):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def apply_in_slices(func: Callable[..., pa.Array], *lists: pa.Array) -> pa.Array:
    """Apply ``func`` to slices of the list columns and concatenate the results.

    Slice boundaries come from calling ``list_slices`` on the first column.
    """
    slices = list(list_slices(lists[0])) or [slice(0, 0)]
    result = pa.concat_arrays(
        [func(*(column[rows] for column in lists)) for rows in slices]
    )
    pa.default_memory_pool().release_unused()
    return result
