"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

Links are computed by the pivot join in ``voronoi``. Unrelated documents are all at distance 1, so
random pivots cannot separate them. The initial regions come from prefix filtering instead: each
shingle's pivot is the first set that contains it, and each set is assigned to the pivot regions of
enough of its rarest shingles that two similar sets always share a region. A set that would be
replicated to too many regions becomes a host, the pivot of its own region. The result is exact
apart from hash collisions.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from shelfrank.llm.arrays import find_run_starts, mix64
from shelfrank.llm.components import propagate_min_label
from shelfrank.llm.frames import attach, select_one_row_per_key, row_key, stored
from shelfrank.llm.voronoi import MetricJoin, join_regions
from shelfrank.llm.words import NON_SPACE, Words, text_chunks
from shelfrank.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    materialize_result,
    write_and_read,
)

_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_PRUNED_MARKER = -1
# The shingles a host does not look up account for less than this fraction of the required overlap.
_UNCHECKED_SHARE = Fraction(7, 8)
# Count shingles in separate passes so that only one pass's shuffle files are on disk at a time.
_COUNTING_PASSES = 2


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    **settings,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Reads ``doc_id`` and ``text``. Adds ``n_shingles``, ``n_links`` (the number of directly linked
    rows) and ``component_id`` (the minimum id in the connected component). ``count_links=False``
    omits ``n_links`` and is much cheaper on large near-duplicate clusters. See ``MetricJoin`` for
    additional settings.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; null or blank texts are never linked. The threshold
    is inclusive. Duplicate rows link to each other, and each gets its own result. ``component_id``
    is null only if every id in the component is null.
    """
    clusters = _find_duplicate_clusters(
        docs, threshold, shingle_words, {"count_links": count_links, **settings}
    )
    clusters = clusters.withColumn("component_id", col("first.doc_id")).drop("first")
    return attach(docs, {"key": row_key()}, clusters)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, **settings
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per ``jaccard_join`` component."""
    clusters = _find_duplicate_clusters(docs, threshold, shingle_words, settings)
    return select_one_row_per_key(
        docs, clusters.filter("key = first.key").select("key")
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts, NON_SPACE)
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    shingles = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for shift in range(width):
        shingles = (
            shingles * _WORD_HASH_MULTIPLIER
            + word_hashes[shift : shift + len(shingles)]
        )
    shingles = mix64(shingles).view(np.int64)
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[find_run_starts(sorted_shingles)]
        else:
            text_hash = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                if end > start
                else []
            )
            yield np.array(text_hash, np.uint64).view(np.int64)


def _find_duplicate_clusters(
    docs: DataFrame, threshold: float, width: int, settings: dict
) -> DataFrame:
    """Return ``n_shingles``, the component's ``first`` row and optional ``n_links`` per row key."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    join = MetricJoin(Fraction(threshold).limit_denominator(10_000), **settings)
    texts = docs.select(row_key().alias("key"), "doc_id", col("text").cast("string"))

    def build_clusters() -> DataFrame:
        doc_stats, exclusive_counts = _compute_set_stats(texts, width, join.threshold)
        sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key")
        sets = doc_stats.groupBy("digest", "n_shingles").agg(
            count("*").alias("weight"), F.min(sort_key).alias("first")
        )
        sets = stored(sets.withColumn("node", monotonically_increasing_id()), "sets")
        candidates = stored(
            _filter_candidate_sets(sets, exclusive_counts, join.threshold), "suspects"
        )
        links = materialize_result(
            spark, "links", lambda: _links(texts, candidates, width, join)
        )

        labelled = propagate_min_label(sets, links, "first")
        if join.count_links:
            degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            n_duplicates = when(col("n_shingles") > 0, col("weight") - 1).otherwise(0)
            labelled = labelled.join(degrees, "node", "left")
            labelled = labelled.withColumn(
                "n_links", coalesce("n_links", lit(0)) + n_duplicates
            )
        labelled = stored(labelled.drop("node", "weight"), "labelled")
        return (
            doc_stats.select("key", "digest")
            .distinct()
            .join(labelled, "digest")
            .drop("digest")
        )

    return materialize_result(spark, "families", build_clusters)


def _with_shingles(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its shingle set's digest, size and sampled ``items``.

    ``share`` is the fraction of the hash range to sample.
    """
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, digest binary, n_shingles long, items array<long>"
    return texts.mapInArrow(partial(_shingle_batches, width=width, share=share), schema)


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, share: float
) -> Iterator[pa.RecordBatch]:
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    for batch in text_chunks(batches):
        sets = list(shingle_sets(batch["text"], width))
        digests = [
            xxhash.xxh3_128_digest(items) if len(items) else key
            for items, key in zip(sets, batch["key"].to_pylist())
        ]
        samples = [items[: np.searchsorted(items, max_hash, "right")] for items in sets]
        yield (
            batch.drop_columns("text")
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            .append_column("items", pa.array(samples, pa.list_(pa.int64())))
        )


def _meets_shingle_fraction(part: Column, share: Fraction) -> Column:
    return part * share.denominator >= col("n_shingles") * share.numerator


def _compute_set_stats(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set digest and size, and the count of sampled shingles unique to each set.

    The shingle samples are deleted from disk before the texts are read again.
    """
    # Sample slightly more than the largest fraction of exclusive shingles a linked set can have.
    sample_fraction = min(1.0, 1.5 * float(1 - threshold))
    folder = create_scratch_folder(texts.sparkSession, "set-sizes")
    with scratch_scope(texts.sparkSession):
        samples = stored(
            _with_shingles(texts, width, sample_fraction), "shingle-samples"
        )
        partial_counts = [
            stored(_count_exclusive_shingles(samples, part), "own")
            for part in range(_COUNTING_PASSES)
        ]
        doc_stats = write_and_read(samples.drop("items"), f"{folder}/rows")
        exclusive_counts = (
            reduce(DataFrame.union, partial_counts)
            .groupBy("holder")
            .agg(F.sum("count").alias("count"))
        )
        return doc_stats, write_and_read(exclusive_counts, f"{folder}/own")


def _count_exclusive_shingles(samples: DataFrame, part: int) -> DataFrame:
    postings = samples.selectExpr("xxhash64(digest) AS holder", "items")
    postings = postings.select("holder", explode("items").alias("item"))
    by_shingle = postings.filter(pmod("item", lit(_COUNTING_PASSES)) == part).groupBy(
        "item"
    )
    by_shingle = by_shingle.agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last_holder")
    )
    return by_shingle.filter("holder = last_holder").groupBy("holder").count()


def _filter_candidate_sets(
    sets: DataFrame, exclusive_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets that are empty or have too many exclusive shingles to reach the threshold."""
    sets_with_counts = sets.join(
        exclusive_counts, xxhash64("digest") == col("holder"), "left"
    )
    max_overlap = col("n_shingles") - coalesce("count", lit(0))
    candidates = sets_with_counts.filter(
        _meets_shingle_fraction(max_overlap, threshold) & (col("n_shingles") > 0)
    )
    return candidates.select("first.key", "node", "weight")


def _links(
    texts: DataFrame, suspects: DataFrame, width: int, join: MetricJoin
) -> DataFrame:
    # The candidate table grows with the corpus, so force a sort-merge join instead of a broadcast.
    candidate_texts = (
        texts.drop("doc_id").join(suspects.hint("merge"), "key").dropDuplicates(["key"])
    )
    sets = stored(
        _with_shingles(candidate_texts, width).drop("key", "digest"), "suspect-sets"
    )
    return join_regions(
        sets.join(_assign_initial_regions(sets, join.threshold), "node"), join
    )


def _assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's region assignments as ``node``, ``region`` and ``tags``.

    With shingles ordered by ascending frequency, the suffix starting at the first shingle shared by
    two linked sets covers at least a ``threshold`` fraction of each set. Both sets are assigned to
    the region of that shingle's pivot. If either is a host, they are compared in the host's region
    instead.
    """
    postings = sets.select("node", "n_shingles", explode("items").alias("item"))
    shared_shingles = postings.groupBy("item").agg(
        count("*").alias("holders"), F.min("node").alias("region")
    )
    shared_shingles = stored(shared_shingles.filter("holders > 1"), "shared-shingles")
    routes = stored(
        _route_sets_to_regions(postings.join(shared_shingles, "item"), threshold),
        "routes",
    )

    assignments = routes.filter("NOT is_host").select(
        "node", "is_close", "regions", posexplode("regions").alias("earlier", "region")
    )
    # Compare each pair only in the first region the two sets share.
    prior_regions = F.slice("regions", 1, col("earlier"))
    tags = when(col("is_close"), prior_regions).otherwise(
        array_append(prior_regions, _PRUNED_MARKER)
    )
    assignments = assignments.select("node", "region", tags.alias("tags"))
    if not routes.filter("is_host").isEmpty():
        assignments = assignments.union(
            _build_host_regions(sets, shared_shingles, routes, threshold)
        )
    assignments = stored(assignments, "entered")
    singleton_regions = (
        assignments.groupBy("region").count().filter("count = 1").select("region")
    )
    return assignments.join(stored(singleton_regions, "lonely"), "region", "anti")


def _route_sets_to_regions(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Route each set that could have a link to the ``regions`` of its rarest shingles.

    A text assembled from many other texts has about as many regions as rare shingles. However, any
    match must contain at least ``needed`` of its shingles that occur in at most ``most_holders``
    sets, which bounds the number of candidates. If that bound is below the number of regions, the
    set is marked ``is_host`` and its candidates are routed to it instead.
    """
    node_window = Window.partitionBy("node")
    suffix_size = F.sum("count").over(
        node_window.orderBy(desc("holders"), desc("region"))
    )
    shingle_groups = postings.groupBy("node", "n_shingles", "holders", "region").count()
    shingle_groups = shingle_groups.withColumn("led", suffix_size)
    probe_frequency = when(
        _meets_shingle_fraction(col("led"), threshold * _UNCHECKED_SHARE),
        col("holders"),
    )
    prefix_region = when(_meets_shingle_fraction(col("led"), threshold), col("region"))
    routes = (
        shingle_groups.withColumn(
            "most_holders", F.max(probe_frequency).over(node_window)
        )
        .groupBy("node", "n_shingles", "most_holders")
        .agg(
            array_sort(collect_set(prefix_region)).alias("regions"),
            F.sum("count").alias("shared"),
            F.sum(when(col("holders") <= col("most_holders"), col("count"))).alias(
                "rare"
            ),
        )
        .filter("size(regions) > 0")
    )
    min_overlap = expr(
        f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    min_rare_overlap = min_overlap - (col("shared") - col("rare"))
    return routes.withColumns(
        {
            # The smaller of two linked sets must share at least this fraction of its shingles.
            "is_close": _meets_shingle_fraction(
                col("shared"), 2 * threshold / (1 + threshold)
            ),
            "needed": min_rare_overlap,
            "is_host": col("rare") * col("most_holders")
            < min_rare_overlap * size("regions"),
        }
    )


def _build_host_regions(
    sets: DataFrame, shared_shingles: DataFrame, routes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build one region per host, containing the host and its candidate matches.

    The candidates share a tag, so they are compared only with the host. Two hosts are compared in
    the region of the one with the lower node id.
    """
    hosts = routes.filter("is_host").selectExpr(
        "node AS host", "n_shingles AS host_shingles", "most_holders", "needed"
    )
    hosts = stored(hosts, "hosts")
    item = explode("items").alias("item")
    probes = sets.join(hosts, col("node") == col("host")).select(
        "host", "most_holders", item
    )
    # Spark underestimates the size of exploded tables, so use merge hints to prevent broadcasts.
    probes = probes.join(shared_shingles.hint("merge"), "item").filter(
        "holders <= most_holders"
    )
    overlaps = sets.select("node", item).join(
        probes.select("item", "host").hint("merge"), "item"
    )
    overlaps = (
        overlaps.groupBy("host", "node").count().join(hosts.hint("merge"), "host")
    )
    members = (
        stored(overlaps.filter("count >= needed"), "partners")
        .join(routes.select("node", "n_shingles", "is_host"), "node")
        .filter("host <= node OR NOT is_host")
        .filter(_meets_shingle_fraction(col("host_shingles"), threshold))
    )
    region = _PRUNED_MARKER - 1 - col("host")
    tags = when(col("node") == col("host"), array()).otherwise(array(region))
    return members.select("node", region.alias("region"), tags.alias("tags"))
