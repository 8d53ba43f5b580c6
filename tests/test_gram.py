import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from maltmatch.operators.gram import Shard, Sharding
from maltmatch.operators.similarity import (
    compute_cell_moments,
    generate_corated_pairs,
    aggregate_pair_moments,
)
from maltmatch.workspace import materialize
from tests.helpers import (
    SMALL_BATCH_CONF,
    Traffic,
    assert_same_rows,
    measure_max_task_share,
    override_spark_conf,
    to_pandas,
)

POWERS = [(1, 1), (2, 0), (0, 2), (2, 2), (3, 1), (0, 4), (1, 0)]
POWER_SUBSETS = st.lists(st.sampled_from(POWERS), unique=True)
CORE_SHARES = st.sampled_from([0, 0.4, 0.7, 1, 2])
BEER_IDS = st.sampled_from([-(2**63), -5, 0, 3, 4, 20, 2**53 + 1, 2**63 - 1])
HISTORIES = st.dictionaries(
    st.integers(-(2**63), 2**63 - 1),
    st.dictionaries(BEER_IDS, st.sampled_from([-1.0, 0.0, 2.5, 4.0]), min_size=1),
    min_size=1,
)


def table(histories: dict, lead_beers: set | None = None) -> pa.Table:
    rows = [
        (user, beer, rating, lead_beers is None or beer in lead_beers)
        for user, history in histories.items()
        for beer, rating in history.items()
    ]
    return pa.table(dict(zip(("user_id", "beer_id", "rating", "leads"), zip(*rows))))


def with_lead_flags(cells: pa.Table, flags) -> pa.Table:
    return cells.drop_columns("leads").append_column("leads", pa.array(flags))


def reference_pair_sums(
    histories: dict, lead_beers: set | None = None, min_support: int = 1
) -> list[tuple]:
    terms_by_pair = defaultdict(list)
    for history in histories.values():
        for (beer_a, a), (beer_b, b) in itertools.combinations(
            sorted(history.items()), 2
        ):
            if lead_beers is None or {beer_a, beer_b} & lead_beers:
                terms_by_pair[beer_a, beer_b].append((1, a * b, a * a, b * b))
    sums = [(*pair, *map(sum, zip(*terms))) for pair, terms in terms_by_pair.items()]
    return sorted(row for row in sums if row[2] >= min_support)


def batches_to_sorted_rows(batches) -> list[tuple]:
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


def generate_histories(sizes: list[int], n_beers: int) -> dict:
    """Generate random rating histories of the given sizes, then add beer 0 to each."""
    rng = np.random.default_rng(0)
    beers_per_user = [
        [0, *rng.choice(n_beers, size, replace=False).tolist()] for size in sizes
    ]
    return {
        user: {beer: float(rng.integers(0, 11)) / 2 for beer in beers}
        for user, beers in enumerate(beers_per_user)
    }


@given(
    HISTORIES,
    st.none() | st.sets(BEER_IDS),
    CORE_SHARES,
    *[st.integers(1, n) for n in (3, 5, 20)],
)
def test_each_pair_is_emitted_once_across_stripes_and_batches(
    histories, lead_beers, core_share, min_support, n_stripes, batch_terms
):
    shard = Shard(table(histories, lead_beers), core_share=core_share)
    batches = [
        shard.sums(stripe, n_stripes, min_support, batch_terms)
        for stripe in range(n_stripes)
    ]
    assert batches_to_sorted_rows(itertools.chain(*batches)) == reference_pair_sums(
        histories, lead_beers, min_support
    )


@given(HISTORIES, st.randoms(), POWER_SUBSETS, CORE_SHARES, st.integers(1, 3))
def test_arbitrary_powers_are_summed_over_coratings_with_lead_flag(
    histories, rng, powers, core_share, n_stripes
):
    lead_flags = {
        (user, beer): rng.random() < 0.4
        for user in histories
        for beer in histories[user]
    }
    expected = defaultdict(list)
    actual = defaultdict(list)
    for user, history in histories.items():
        for (beer_a, a), (beer_b, b) in itertools.combinations(
            sorted(history.items()), 2
        ):
            if lead_flags[user, beer_a] or lead_flags[user, beer_b]:
                expected[beer_a, beer_b].append((1, *(a**i * b**j for i, j in powers)))

    shard = Shard(
        with_lead_flags(table(histories), list(lead_flags.values())), powers, core_share
    )
    for row in batches_to_sorted_rows(
        batch
        for stripe in range(n_stripes)
        for batch in shard.sums(stripe, n_stripes, 1, 4)
    ):
        actual[row[:2]].append(row[2:])
    assert actual.keys() == expected.keys()
    for pair, partial_sums in actual.items():
        assert len(partial_sums) <= 2 and list(np.sum(partial_sums, 0)) == list(
            np.sum(expected[pair], 0)
        )


@pytest.mark.parametrize(("longest", "shard_cells"), [(9, 10_000), (60, 100)])
def test_sharded_moments_match_corated_pairs_with_per_cell_lead_flags(
    spark, longest, shard_cells
):
    cells = table(generate_histories([*range(10)] * 12 + [longest] * 2, n_beers=60))
    lead_flags = np.random.default_rng(1).random(len(cells)) < 0.3
    cells_df = materialize(spark.createDataFrame(with_lead_flags(cells, lead_flags)))
    expected = aggregate_pair_moments(
        generate_corated_pairs(cells_df, involving="leads"), POWERS
    ).where("support >= 3")
    assert_same_rows(
        compute_cell_moments(cells_df, 3, "leads", shard_cells, POWERS),
        expected.toArrow(),
    )


def test_sums_are_complete_when_popular_beers_exceed_core_capacity():
    rng = np.random.default_rng(2)
    rated = rng.random((600, 1100)) < 0.2
    ratings = rng.integers(0, 11, rated.shape) / 2 * rated
    users, beers = np.nonzero(rated)
    cells = {
        "user_id": users,
        "beer_id": beers,
        "rating": ratings[rated],
        "leads": beers >= 0,
    }
    actual = pa.Table.from_batches(Shard(pa.table(cells)).sums(0, 1, 1)).to_pandas()
    pair_idx = (actual.beer_a, actual.beer_b)
    mask = rated.astype(float)
    support = np.triu(mask.T @ mask, 1)
    squares = (ratings * ratings).T @ mask
    assert len(actual) == len(set(zip(*pair_idx))) == np.count_nonzero(support)
    expected = [
        matrix[pair_idx]
        for matrix in (support, ratings.T @ ratings, squares, squares.T)
    ]
    np.testing.assert_array_equal(actual.iloc[:, 2:].to_numpy().T, expected)


def test_rating_overflow_does_not_affect_other_users_pairs():
    histories = {1: {0: 1e200, 1: 2.0}, 2: {0: 3.0, 2: 4.0}, 3: {1: 1.0, 2: 5.0}}
    assert batches_to_sorted_rows(
        Shard(table(histories)).sums(0, 1, 1)
    ) == reference_pair_sums(histories)


def test_large_catalog_is_summed_in_small_batches_and_balanced_stripes():
    histories = generate_histories([20] * 200, n_beers=100_000)
    shard = Shard(table(histories))
    stripes = [list(shard.sums(stripe, 4, 1, batch_terms=500)) for stripe in range(4)]
    assert batches_to_sorted_rows(itertools.chain(*stripes)) == reference_pair_sums(
        histories
    )
    sizes = [sum(map(len, batches)) for batches in stripes]
    assert max(sizes) < 1.1 * min(sizes)
    assert max(map(len, itertools.chain(*stripes[1:]))) < 600


@pytest.mark.parametrize("marked", [None, {0, 7, 31}])
@pytest.mark.parametrize(("longest", "shard_cells"), [(9, 10_000), (9, 100), (60, 100)])
def test_sums_match_reference_across_shard_sizes_and_history_lengths(
    spark, marked, longest, shard_cells
):
    histories = generate_histories([*range(10)] * 12 + [longest] * 2, n_beers=60)
    cells_df = materialize(spark.createDataFrame(table(histories, marked)))
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        actual = compute_cell_moments(cells_df, 2, marked and "leads", shard_cells)
        assert_same_rows(actual, reference_pair_sums(histories, marked, min_support=2))


@pytest.mark.parametrize("shard_cells", [10_000, 9, 4])
def test_string_ids_are_preserved_and_paired_in_lexicographic_order(spark, shard_cells):
    beers = ["7", "007", "20", "x7", "Z", "é"]
    histories = {
        user: {beer: float(i + size) for i, beer in enumerate(beers[-size:])}
        for user, size in {"1": 6, "01": 5, "u1": 4, "u2": 3}.items()
    }
    cells_df = spark.createDataFrame(table(histories))
    assert_same_rows(
        compute_cell_moments(cells_df, shard_cells=shard_cells),
        reference_pair_sums(histories),
    )


def test_single_shard_shuffles_cells_but_not_pairs(spark):
    cells_df = materialize(
        spark.createDataFrame(table(generate_histories([60] * 20, n_beers=5000)))
    )
    metrics = Traffic.of(compute_cell_moments(cells_df))
    assert len(metrics.shuffles) == 1 and metrics.shuffles[0] < metrics.rows / 5


def test_hot_pair_is_preaggregated_to_one_row_per_shard(spark):
    cells_df = spark.range(8000).selectExpr(
        "id DIV 2 AS user_id", "id % 2 AS beer_id", "1D AS rating"
    )
    partial_sums = to_pandas(
        Sharding.covering(8000, tasks=8, shard_cells=1000).sums(cells_df)
    )
    assert (
        len(partial_sums) == 8
        and partial_sums.support.sum() == 4000
        and partial_sums.support.max() < 600
    )


def test_single_shard_pairs_are_distributed_across_tasks(spark):
    cells_df = spark.createDataFrame(table(generate_histories([30] * 50, n_beers=5000)))
    assert measure_max_task_share(Sharding.covering(1550, tasks=8).sums(cells_df)) < 0.3


def test_returns_no_rows_without_cells_or_pairs(spark):
    unpaired_df = spark.createDataFrame(table({1: {5: 1.0}, 2: {6: 1.0}}))
    assert (
        compute_cell_moments(unpaired_df).isEmpty()
        and compute_cell_moments(unpaired_df.limit(0)).isEmpty()
    )
