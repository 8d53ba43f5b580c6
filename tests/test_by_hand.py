"""Job tests on small synthetic inputs, with hand-computed expected results."""

import math
from datetime import datetime

import pytest

from maltmatch.plans import neighborhood
from tests.helpers import assert_same_rows
from tests.odd_data import write_empty_tables, write_table

# Beer 30 has similarity 24/25 to beer 10 and 1 to beer 20. Only user 9 co-rates 10 and 20,
# which gives that pair similarity 1.
CELLS = [(1, 10, 3), (1, 30, 4), (2, 10, 4), (2, 30, 3), (3, 20, 5), (3, 30, 2)]
CELLS += [(9, 10, 5), (9, 20, 2)]


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes input tables with a recommendation request for user 9."""

    def write_inputs(cells=(), **tables) -> str:
        write_empty_tables(tmp_path)
        ratings = [
            (seq, *[score] * 5, user, beer)
            for seq, (user, beer, score) in enumerate(cells)
        ]
        requests = [(1, datetime(2024, 1, 1), 9)]
        for name, rows in {
            "beer_ratings": ratings,
            "rec_requests": requests,
            **tables,
        }.items():
            write_table(tmp_path, name, rows)
        return str(tmp_path)

    return write_inputs


def vector(first: float) -> list[float]:
    return [first, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_contributions_sum_to_each_score(spark, folder):
    score = (0.96 * 5 + 2) / 1.96
    assert_same_rows(
        neighborhood.explain_recommendations(spark, folder(CELLS)),
        [
            (9, 1, 1, 20, 5.0, 10, 5.0),
            (9, 2, 1, 30, score, 10, 4.8 / 1.96),
            (9, 2, 2, 30, score, 20, 2 / 1.96),
            (9, 3, 1, 10, 2.0, 20, 2.0),
        ],
    )


def test_recommendations_change_only_when_aspect_weight_changes_top_beer(spark, folder):
    # Beers 1 and 2 each have 20 other neighbors. User 9 prefers beer 1 unless the taste weight
    # is doubled.
    user_ratings = [(-2, 3, 4, 4, 3, 1, 9, 1), (-1, 3, 3, 3, 3, 2.75, 9, 2)]
    cells = [(user, beer) for user in range(100, 140) for beer in (user, 1 + user % 2)]
    other_ratings = [(seq, *[3] * 5, *cell) for seq, cell in enumerate(cells)]
    assert_same_rows(
        neighborhood.preference_sensitivity(
            spark, folder(beer_ratings=[*user_ratings, *other_ratings])
        ),
        [
            (9, "taste", 20, 0),
            *[(9, name, 20, 20) for name in ("aroma", "appearance", "palate")],
        ],
    )


def test_user_neighbors_require_three_corated_beers_and_are_weighted_by_similarity(
    spark, folder
):
    histories = {9: (1, 2, 2), 1: (2, 4, 4, 5), 2: (2, 2, 1, 1), 3: (0, 0, 0, 0, 5)}
    cells = [
        (user, *cell)
        for user, ratings in histories.items()
        for cell in enumerate(ratings)
    ]
    data_dir = folder(
        [*cells, (4, 0, 1), (4, 1, 2), (4, 4, 5)], catalog_lines=[(1, "3,Pale")]
    )
    assert_same_rows(
        neighborhood.recommend_user_based(spark, data_dir),
        [(9, 1, 3, "Pale", (5 + 8 / 9) / (1 + 8 / 9), 2)],
    )
