import os.path
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from maltmatch.llm import reports
from maltmatch.llm.batches import sizes_to_offsets
from maltmatch.llm.suffix_dedup import _Network, remove_duplicate_substrings
from maltmatch.llm.suffix_runs import (
    common_prefix_lengths,
    merge_sorted_runs,
    restore_prefixes,
)
from maltmatch.llm.suffixes import Suffixes, build_anchored_suffixes
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.odd_texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5)
SORTED_RUNS = st.lists(
    st.lists(STRINGS, min_size=1, max_size=8).map(sorted), min_size=1, max_size=9
)


def flatten_runs(runs: list[list]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    strings = np.array(sum(runs, []), np.uint8)
    offsets = sizes_to_offsets([len(run) for run in runs])
    lcp = common_prefix_lengths(strings)
    lcp[offsets[:-1]] = 0
    return strings, lcp, offsets


@given(SORTED_RUNS)
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    strings, lcp, offsets = flatten_runs(runs)
    order, merged_lcp = merge_sorted_runs(strings, lcp, offsets)
    expected = sorted(strings.tolist())
    assert (
        sorted(order) == list(range(len(strings)))
        and strings[order].tolist() == expected
    )
    assert list(merged_lcp) == [
        len(os.path.commonprefix(p)) for p in zip([[], *expected], expected)
    ]


@given(SORTED_RUNS)
def test_loser_tree_skips_common_prefixes_and_front_coding_restores_them(runs):
    strings, lcp, offsets = flatten_runs(runs)
    corrupted = np.where(np.arange(5) < lcp[:, None], 7, strings).astype(np.uint8)
    np.testing.assert_equal(
        *[merge_sorted_runs(rows, lcp, offsets) for rows in (corrupted, strings)]
    )
    restore_prefixes(corrupted, lcp)
    np.testing.assert_equal(corrupted, strings)


def test_report_matches_brute_force_on_edge_cases(spark, data_folder):
    passage = generate_text(9, 40, "cc").encode()
    truncated_texts = [
        f"<{n}{passage[:n].decode(errors='ignore')}" for n in (99, 100, 101, 102)
    ]
    cross_document_texts = [
        generate_text(8, 40)[:70],
        generate_text(8, 40)[70:140],
        generate_text(8, 40),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        passage.decode(),
        *truncated_texts,
        *cross_document_texts,
        "\0" * 150,
        "\0" * 100,
    ]
    texts += [LONG_TEXT + LONG_TEXT[32_700:32_800], LONG_TEXT[5000:90_000]]
    docs = add_conflicting_columns(documents(spark, texts), "digest", "kept")
    sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (
            i,
            sizes[i],
            sizes[i] - len(deduplicated),
            len(spans),
            brute_force.sha256(deduplicated),
        )
        for i, (spans, deduplicated) in enumerate(
            brute_force.without_repeats(texts, 100)
        )
    ]
    assert_same_rows(
        reports.repeated_passages(spark, data_folder(documents=docs)), expected
    )


@pytest.mark.parametrize(
    ("window", "fan_out", "sample"),
    [(13, 2, 0.0), (13, 99, 1.0), (100, 99, 0.0), (100, 4, 1.0)],
)
def test_matches_brute_force_with_small_runs_extra_hops_and_hot_anchors(
    spark, window, fan_out, sample
):
    rng = random.Random(window)
    phrases = ["".join(rng.choices("ab\0", k=window // n)) for n in (2, 3, 3, 4, 9)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 25))) for _ in range(150)]
    result_df = remove_duplicate_substrings(
        documents(spark, texts), window, 2000, fan_out, sample
    )
    rows = [
        (list(map(tuple, row.removed)), row.kept) for row in sorted(result_df.collect())
    ]
    assert rows == brute_force.without_repeats(texts, window)


@given(st.integers(1, 10**8), st.integers(2, 5000))
def test_waves_cover_all_buckets_and_hold_at_most_one_copy_of_the_data(
    num_buckets, max_fan_out
):
    network = _Network.covering(num_buckets, max_fan_out)
    assert (
        network.waves * network.buckets >= num_buckets
        and network.fan_out <= max_fan_out
    )
    assert network.hops <= network.waves and (network.waves == 1) == (
        num_buckets <= max_fan_out
    )


def test_waves_partition_suffixes_evenly_and_use_all_buckets():
    data = np.random.default_rng(0).integers(0, 256, 200_000, np.uint8)
    zeros = np.zeros(1, np.int64)
    no_hot_anchors = np.empty(0, np.uint64)
    batches = build_anchored_suffixes(
        data, sizes_to_offsets([len(data)]), zeros, zeros, 100, no_hot_anchors
    )
    suffixes = Suffixes.concat(list(batches))
    network = _Network(fan_out=3, hops=2, waves=3)
    keys_by_wave = [
        network.share(suffixes, wave).route for wave in range(network.waves)
    ]
    assert sorted(np.concatenate(keys_by_wave)) == sorted(suffixes.route)
    assert sum(len(set(keys)) for keys in keys_by_wave) == len(set(suffixes.route))
    for keys in keys_by_wave:
        assert len(keys) < 0.4 * len(suffixes) and len(set(keys % 9)) == network.buckets


def test_hot_anchors_are_spread_across_partition_keys():
    phrase = "a notice that is shorter than a window, so no two of its windows agree"
    texts = [
        f"{generate_text(i, 30)} {phrase} {generate_text(999 + i, 30)}".encode()
        for i in range(200)
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))

    def count_partition_keys(hot_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        batches = build_anchored_suffixes(
            data, offsets, np.arange(200), np.zeros(200), 100, hot_anchors
        )
        return np.unique(Suffixes.concat(list(batches)).route, return_counts=True)

    keys, counts = count_partition_keys(np.empty(0, np.uint64))
    assert counts.max() > 100 and count_partition_keys(keys[counts > 40])[1].max() <= 40


def test_null_and_duplicate_ids_are_ordered_deterministically(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    docs = documents(
        spark,
        [text, text, text, other_text + "a", other_text + "b"],
        [None, 5, 5, 7, 7],
    )
    result_df = remove_duplicate_substrings(docs).selectExpr(
        "doc_id", "length(kept) AS n"
    )
    assert_same_rows(
        result_df, [(None, 0), *[(5, len(text))] * 2, (7, len(other_text) + 1), (7, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
