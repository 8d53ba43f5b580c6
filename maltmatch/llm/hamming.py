"""Linking 64-bit fingerprints by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each the key of one hash table. Two fingerprints that are
close overall must be very close in some segment, so it is enough to probe a small Hamming ball
around each segment and verify the full distance of the resulting candidates.

Near-duplicates skew a few buckets, and no index can avoid that, since their fingerprints really are
close. The first pass therefore fetches one page per bucket, which covers a normal bucket entirely
and connects most of a skewed one. A second pass searches the skewed buckets in full, skipping
fingerprints that are already connected.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.batches import expand_sizes, sizes_to_offsets, slice_by_size
from maltmatch.operators.graphs import find_connected_components
from maltmatch.operators.skew import salted_join
from maltmatch.workspace import materialize

BITS = 64

# A bucket with more fingerprints than this is split into pages of about this size.
FINGERPRINTS_PER_PAGE = 256

# Page pairs with up to this many candidate pairs are checked in the join, which drops most of them.
_MAX_PAIRS_IN_JOIN = 64
_PAIR_BATCH_SIZE = 500_000
_BUCKET_KEY = ["segment", "value"]


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the XOR masks for the Hamming ball of this radius, including the zero mask."""
        flips = (
            itertools.combinations(range(self.width), n) for n in range(self.radius + 1)
        )
        return [sum(1 << bit for bit in bits) for bits in itertools.chain(*flips)]


def plan_segments(count: int, max_distance: int) -> list[Segment]:
    """Split a fingerprint into ``count`` segments and return those to search, each with its radius.

    To be missed, a pair would have to differ in at least ``radius + 1`` bits of every segment. The
    radii are chosen so that this adds up to ``max_distance + 1``.
    """
    if not (2 <= count <= BITS and 0 <= max_distance < BITS):
        raise ValueError(
            f"need 2 to {BITS} segments and a distance from 0 to {BITS - 1}"
        )
    bounds = [BITS * index // count for index in range(count + 1)]
    radii = [(max_distance + 1 + index) // count - 1 for index in range(count)]
    segments = map(Segment, bounds, np.diff(bounds).tolist(), radii)
    return [segment for segment in segments if segment.radius >= 0]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    page_size: int = FINGERPRINTS_PER_PAGE,
) -> DataFrame:
    """Return edges ``(low, high)`` with the same connected components as the close pairs.

    The pairs of distinct fingerprints are never emitted in full: each task reduces those it finds
    to a spanning forest. The default is three segments, or two once the input is large enough to
    overload buckets keyed on a third of the bits.
    """
    if segments is None:
        segments = 3 if math.log2(fingerprints.count() + 1) < BITS / 2.5 else 2
    plan = plan_segments(segments, max_distance)
    values = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1)
        for shift, width, _ in plan
    ]
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*values)).alias(*_BUCKET_KEY)
    )
    skewed_buckets = materialize(
        _count_pages(entries, _BUCKET_KEY, page_size).filter("pages > 1")
    )
    table = _build_pages(entries, skewed_buckets, _BUCKET_KEY)
    probe_page = F.expr("pmod(own.page DIV 2, nvl(pages, 1))")
    probes = (
        _build_probes(table, plan)
        .join(skewed_buckets, _BUCKET_KEY, "left")
        .withColumn("page", probe_page)
    )
    edges = _verified(
        probes.join(table, [*_BUCKET_KEY, "page"]), max_distance
    ).distinct()
    if skewed_buckets.isEmpty():
        return edges

    components = find_connected_components(edges)
    unresolved = _join_unresolved_pages(
        _with_known_groups(entries, components, page_size),
        skewed_buckets,
        plan,
        page_size,
    )
    return (
        _verified(unresolved, max_distance)
        .union(components.select("group_id", "member"))
        .distinct()
    )


def _count_pages(entries: DataFrame, key: list[str], page_size: int) -> DataFrame:
    return entries.groupBy(key).agg(F.ceil(F.count("*") / page_size).alias("pages"))


def _build_pages(
    entries: DataFrame, page_counts: DataFrame, key: list[str]
) -> DataFrame:
    """Collect fingerprints into ``stored`` by key and ``page``. The page count defaults to one."""
    return (
        entries.join(page_counts, key, "left")
        .groupBy(*key, F.expr("pmod(xxhash64(fingerprint), nvl(pages, 1)) AS page"))
        .agg(F.collect_list("fingerprint").alias("stored"))
    )


def _build_probes(table: DataFrame, plan: list[Segment]) -> DataFrame:
    """Explode each page into one probe per bucket in its Hamming ball.

    ``probing`` holds the page's fingerprints and ``own`` its key. Distance is symmetric, so a page
    probes only the buckets whose value is at least its own.
    """
    masks = [F.lit(np.array(segment.ball(), np.int64)) for segment in plan]
    source_key = F.struct(table.drop("stored").columns).alias("own")
    return (
        table.select(
            "*", source_key, F.explode(F.get(F.array(*masks), "segment")).alias("mask")
        )
        .filter("value ^ mask >= value")
        .selectExpr("segment", "value ^ mask AS value", "own", "stored AS probing")
    )


def _with_known_groups(
    entries: DataFrame, components: DataFrame, min_members: int
) -> DataFrame:
    """Add a ``known`` struct holding the entry's ``group_id``, which is null for small components."""
    large_components = (
        components.groupBy("group_id").count().filter(F.col("count") >= min_members)
    )
    members = salted_join(components, large_components, ["group_id"], "member")
    joined = entries.join(
        members.withColumnRenamed("member", "fingerprint"), "fingerprint", "left"
    )
    return joined.select(*entries.columns, F.struct("group_id").alias("known"))


def _join_unresolved_pages(
    entries: DataFrame, skewed_buckets: DataFrame, plan: list[Segment], page_size: int
) -> DataFrame:
    """Join each page to all pages of skewed buckets in its ball, skipping same-component pairs."""
    key = [*_BUCKET_KEY, "known"]
    page_counts = materialize(
        _count_pages(
            entries.join(skewed_buckets, _BUCKET_KEY, "left_semi"), key, page_size
        )
    )
    table = _build_pages(entries, page_counts, key)
    first_page = "IF(own.value = value AND own.known = known, own.page, 0)"
    probes = (
        _build_probes(table, plan)
        .join(page_counts, _BUCKET_KEY)
        .filter("nvl(own.known.group_id != known.group_id, true)")
        .filter("own.value < value OR own.known <= known")
        .selectExpr(
            *key, f"explode(sequence({first_page}, pages - 1)) AS page", "probing"
        )
    )
    return probes.join(table, [*key, "page"])


def _verified(fetched: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning forests of the close pairs between each row's ``probing`` and ``stored``."""
    may_match = F.expr(
        f"size(probing) * size(stored) > {_MAX_PAIRS_IN_JOIN} OR exists(probing, a ->"
        f" exists(stored, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"
    )
    fetched = fetched.filter(may_match).select("probing", "stored")

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [
                column.value_lengths().to_numpy().astype(np.int64)
                for column in batch.columns
            ]
            chunks = (
                batch[rows].columns
                for rows in slice_by_size(sizes[0] * sizes[1], _PAIR_BATCH_SIZE)
            )
            low, high = _build_spanning_forest(
                _find_close_pairs(*pages, max_distance) for pages in chunks
            )
            yield pa.record_batch({"low": low, "high": high})

    return fetched.mapInArrow(verify_batches, "low long, high long")


def _find_close_pairs(
    probing: pa.ListArray, stored: pa.ListArray, max_distance: int
) -> np.ndarray:
    n_stored = stored.value_lengths().to_numpy()
    row_indexes, _ = expand_sizes(probing.value_lengths().to_numpy())
    n_candidates = n_stored[row_indexes]
    left = np.repeat(probing.flatten().to_numpy(), n_candidates)
    shifts = np.repeat(
        sizes_to_offsets(n_stored)[row_indexes] - sizes_to_offsets(n_candidates)[:-1],
        n_candidates,
    )
    right = stored.flatten().to_numpy()[np.arange(len(left)) + shifts]
    is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return np.stack([left[is_close], right[is_close]])


def _build_spanning_forest(edge_batches: Iterator[np.ndarray]) -> np.ndarray:
    """Reduce edge batches with :func:`to_star_edges`, compacting when new edges exceed the forest."""
    buffer = [np.empty((2, 0), np.int64)]
    pending_size = 0
    for edges in edge_batches:
        buffer.append(edges)
        pending_size += edges.size
        if pending_size > buffer[0].size:
            buffer = [to_star_edges(np.hstack(buffer))]
            pending_size = 0
    return to_star_edges(np.hstack(buffer))


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to edges from each component's minimum node to its other nodes."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return np.stack([nodes[root[is_leaf]], nodes[is_leaf]])
