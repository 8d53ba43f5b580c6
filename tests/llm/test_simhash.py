import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from maltmatch.llm import hamming, reports
from maltmatch.llm.hamming import find_spanning_edges, plan_segments, to_star_edges
from maltmatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    override_spark_conf,
)
from tests.llm import brute_force
from tests.llm.odd_texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def collect_edges(spark, fingerprints: set[int], **options) -> np.ndarray:
    values = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": values})), 4, **options
    )
    return np.array([column.to_numpy() for column in edges.toArrow().columns])


def test_fingerprints_and_components_match_brute_force(spark, data_folder):
    near_duplicates = [
        generate_text(7, 900) + " " + generate_text(seed, seed // 4 + 1)
        for seed in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, LONG_TEXT]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    component_ids = brute_force.find_connected_components(fingerprints, 4)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    docs = add_conflicting_columns(documents(spark, texts), "fingerprint", "group_id")
    assert_same_rows(
        reports.simhash_components(spark, data_folder(documents=docs)),
        [(i, f"{fingerprints[i]:016x}", component_ids[i]) for i in fingerprints],
    )


@given(st.integers(2, 6), st.sets(st.integers(0, 63), max_size=5))
def test_pairs_within_max_distance_match_in_at_least_one_segment(
    num_segments, flipped_bits
):
    xor_mask = sum(1 << bit for bit in flipped_bits)
    plan = plan_segments(num_segments, len(flipped_bits))
    assert any(
        xor_mask >> segment.shift & (1 << segment.width) - 1 in segment.ball()
        for segment in plan
    )


@pytest.mark.parametrize("segments", [2, 3])
def test_spanning_edges_match_brute_force_components(spark, segments):
    rng, fingerprints = random.Random(1), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in fingerprints}
    component_ids = brute_force.find_connected_components(signed_to_unsigned, 4)
    expected = {(root, node) for node, root in component_ids.items() if root < node}
    edges = collect_edges(spark, fingerprints, segments=segments, page_size=2)
    assert set(zip(*to_star_edges(edges).tolist())) == expected


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = {
        sum(bits) for bits in itertools.product(*[(0, 1 << bit) for bit in range(11)])
    }
    edges = collect_edges(spark, fingerprints, page_size=200)
    assert to_star_edges(edges).shape[1] == len(fingerprints) - 1
    assert edges.shape[1] <= 8 * len(fingerprints)


def test_skewed_buckets_preserve_connectivity_and_skip_connected_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    original_verify = hamming._verified
    comparison_counts = []
    # Two dense clusters plus outliers, all in the same bucket of the most significant segment.
    bit_flips = rng.random((3000, 42)) < np.repeat([0.06, 0.16], [2800, 200])[:, None]
    fingerprints = np.unique(
        bit_flips @ (1 << np.arange(42)) ^ (np.arange(3000) % 10 == 0) * (2**30 - 1)
    )

    def count_and_verify(candidates_df, max_distance):
        comparison_counts.append(
            candidates_df.selectExpr("sum(size(probing) * size(stored))").first()[0]
        )
        return original_verify(candidates_df, max_distance)

    monkeypatch.setattr(hamming, "_verified", count_and_verify)
    edges = collect_edges(spark, set(fingerprints.tolist()), page_size=16)
    close_pairs = np.array(
        np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
    )
    np.testing.assert_array_equal(
        to_star_edges(edges), to_star_edges(fingerprints[close_pairs])
    )
    assert sum(comparison_counts) < len(fingerprints) ** 2 / 2


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, first.upper()),
        (5, second),
        (None, third),
    ]
    ids, texts = zip(*rows, (None, third), (8, None), (9, ""))
    docs = add_conflicting_columns(documents(spark, texts, ids), "leader")
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(docs)
        plan = get_executed_plan(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    # The join and the deduplication share one shuffle of the texts and one of the group leaders' keys.
    assert len(re.findall(r"Exchange hashpartitioning\((?:cast\()?_\d", plan)) == 2
    expected = [(5, first), (5, second), (None, third), (8, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
