"""Split groups that are too large for one task into tiles that cover each row pair once."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

# Within a tile, two rows are compared unless both are LEFT or both are RIGHT.
BOTH, LEFT, RIGHT = 0, 1, 2


def assign_tiles(
    node: Column, is_active: Column, active_load: Column, passive_load: Column
) -> Column:
    """Return the tile assignments of a row as an array of (tile, side).

    Active rows must be compared with every row in their group; passive rows need not be compared
    with each other. ``active_load`` and ``passive_load`` are the sizes of the two subsets as
    multiples of one task's capacity.
    """
    active_buckets = ceil(2 * active_load)
    passive_buckets = ceil(2 * passive_load)
    n_buckets = active_buckets + passive_buckets
    bucket = when(is_active, pmod(xxhash64(node), active_buckets)).otherwise(
        active_buckets + pmod(xxhash64(node), passive_buckets)
    )

    def build_tile(peer_bucket: Column) -> Column:
        tile_id = least(bucket, peer_bucket) * n_buckets + greatest(bucket, peer_bucket)
        side = (
            when(bucket < peer_bucket, LEFT)
            .when(bucket > peer_bucket, RIGHT)
            .otherwise(BOTH)
        )
        return struct(tile_id.alias("tile"), side.alias("side"))

    peer_buckets = sequence(
        lit(0), when(is_active, n_buckets).otherwise(active_buckets) - 1
    )
    single_tile = struct(
        lit(0).cast("long").alias("tile"),
        when(is_active, BOTH).otherwise(RIGHT).alias("side"),
    )
    return (
        when(active_load == 0, array())
        .when(active_load + passive_load <= 1, array(single_tile))
        .otherwise(transform(peer_buckets, build_tile))
    )
