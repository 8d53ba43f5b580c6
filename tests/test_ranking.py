import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from maltmatch.functions.arrays import top_n_per_row
from maltmatch.operators.ranking import (
    encode_ids,
    explode_ordered_lists,
    with_row_number,
    collect_ordered_lists,
    top_n,
    with_group_size,
)
from maltmatch.operators.tiles import Grid
from tests.helpers import (
    SMALL_BATCH_CONF,
    assert_same_rows,
    get_executed_plan,
    override_spark_conf,
)

KEYS = st.sampled_from([math.nan, -2.0, -0.0, 0.0, 1.0, 1.5, 3.0])


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half of the rows have key 5."""
    return spark.range(600).selectExpr(
        "IF(id % 2 = 0, 5, id % 37) AS key", "hash(id) AS seq"
    )


def add_positions_with_window(df):
    return df.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY key ORDER BY seq)) AS position",
        "count(*) OVER (PARTITION BY key) AS group_size",
    )


def test_row_number_matches_window_when_group_spans_partitions(spark, skewed):
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        assert_same_rows(
            with_row_number(skewed, ["key"], ["seq"]),
            add_positions_with_window(skewed).toArrow(),
        )


def test_long_lists_are_paginated_and_round_trip(skewed):
    pages_df = collect_ordered_lists(
        add_positions_with_window(skewed), "key", ["seq"], "entries", page_entries=64
    )
    assert max(len(row.entries) for row in pages_df.collect()) == 64
    exploded_df = explode_ordered_lists(pages_df, "key", "entries")
    assert_same_rows(
        exploded_df,
        add_positions_with_window(skewed).select(exploded_df.columns).toArrow(),
    )


def test_salted_group_sizes_match_window(skewed):
    actual = with_group_size(skewed, ["key"], spread="seq", name="group_size")
    assert_same_rows(
        actual, add_positions_with_window(skewed).drop("position").toArrow()
    )


def test_top_n_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(top_n(skewed, ["key"], ["seq"], 3)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_encoded_ids_are_contiguous_and_in_numeric_order(spark):
    ids_df = spark.range(300).selectExpr("nullif(id % 100 * 3 - 30, 0) AS id")
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        codes_df = encode_ids(ids_df, "id", "code")
    keys = [key for key in range(-30, 270, 3) if key]
    assert_same_rows(codes_df, [(key, code) for code, key in enumerate(keys)])


@given(
    arrays(float, array_shapes(min_dims=2, max_dims=2), elements=KEYS),
    st.integers(1, 8),
)
def test_top_n_per_row_matches_truncated_stable_sort(keys, n):
    expected = []
    for row, values in enumerate(keys):
        ranked_columns = sorted(
            np.flatnonzero(~np.isnan(values)), key=(-values).__getitem__
        )
        expected += [
            (row, column, rank) for rank, column in enumerate(ranked_columns[:n], 1)
        ]
    assert list(zip(*top_n_per_row(keys, n))) == expected


@given(
    st.integers(0, 10**12),
    st.integers(0, 10**12),
    st.integers(1, 10**7),
    st.integers(0, 4000),
)
def test_grid_bounds_block_size_on_both_sides(
    left_rows, right_rows, block_size, min_tiles
):
    grid = Grid.covering(left_rows, right_rows, block_size, min_tiles)
    assert (
        left_rows <= grid.rows * block_size
        and right_rows <= grid.columns * block_size
        and grid.tiles >= min_tiles
    )


def test_each_key_pair_joins_in_exactly_one_tile(spark):
    grid = Grid(rows=20, columns=3)
    left_df = grid.spread_left(spark.range(40).toDF("a"), "a")
    joined_df = left_df.join(grid.spread_right(spark.range(9).toDF("b"), "b"), "tile")
    actual = joined_df.select(
        "a", "b", (grid.tile_of("a", "b") == joined_df.tile).alias("expected")
    )
    assert_same_rows(actual, [(a, b, True) for a in range(40) for b in range(9)])
