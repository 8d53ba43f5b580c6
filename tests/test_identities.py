"""Tests for identity resolution when merging ratings and reviews. All names are synthetic."""

import math

from maltmatch.plans.ingest import unify_rating_sources
from maltmatch.sources.tables import OutputDirectory
from tests.helpers import assert_same_rows
from tests.odd_data import write_empty_tables, write_table

REVIEWERS = [(1, " Zoë"), (2, "twin"), (3, "Twin "), (4, None)]
# RATINGS rows are (seq, user, beer, score) and REVIEWS rows are (seq, name, beer, score).
# Every rating has a higher seq than every review.
RATINGS = [
    (90, 1, 7, 1.0),
    (91, 1, 7, 2.0),
    (92, 1, 8, 3.0),
    (93, 1, 8, 0.0),
    (94, 1, 8, math.nan),
]
RATINGS += [(95, 2, 7, 4.0), (96, 99, 7, 5.0), (97, None, 7, 5.0)]
REVIEWS = [
    (2, "ZOË ", 7, -1.0),
    (1, "zoë", 7, 4.5),
    (0, "zoë", 7, 4.5),
    (3, "zoë", 7, math.inf),
]
REVIEWS += [
    (4, "zoe", 7, 1.5),
    (5, "zoë\t", 7, 2.5),
    (6, "twin", 7, 3.5),
    (7, "TWIN", 7, 2.0),
]
REVIEWS += [
    (8, "  ", 7, 1.0),
    (9, "99", 7, 3.0),
    (10, None, 7, 3.0),
    (11, "zoë", None, 3.0),
]


def test_profile_names_are_resolved_and_reviews_take_precedence_over_ratings(
    spark, tmp_path
):
    write_empty_tables(tmp_path)
    write_table(tmp_path, "reviewers", REVIEWERS)
    write_table(
        tmp_path, "beer_ratings", [(i, *[x] * 5, user, b) for i, user, b, x in RATINGS]
    )
    write_table(
        tmp_path,
        "beer_reviews",
        [(i, b, "", name, *[x] * 5) for i, name, b, x in REVIEWS],
    )
    output = OutputDirectory(spark)
    merged_df = unify_rating_sources(spark, str(tmp_path), output.folder)
    expected = [
        ("user", "1", 7, -1.0, 2, 3),
        ("user", "1", 8, 0.0, 2, 0),
        ("user", "2", 7, 4.0, 1, 0),
        ("user", "99", 7, 5.0, 1, 0),
        ("profile", "99", 7, 3.0, 0, 1),
        ("profile", "zoe", 7, 1.5, 0, 1),
        ("profile", "zoë\t", 7, 2.5, 0, 1),
        ("profile", "twin", 7, 2.0, 0, 2),
        ("profile", "", 7, 1.0, 0, 1),
    ]
    assert_same_rows(
        merged_df, [(*row[:3], *[row[3]] * 5, *row[4:]) for row in expected]
    )

    resolved_df = output.table("profile_owners").read().filter("side = 'user'")
    assert_same_rows(
        resolved_df.select("profile_name", "id"), [("ZOË ", "1"), ("zoë", "1")]
    )
    expected_unmatched = [
        (name, "no_user", 0, 1) for name in ("99", "zoe", "zoë\t", "")
    ]
    unresolved_df = output.table("unresolved_profiles").read()
    assert_same_rows(
        unresolved_df, [*expected_unmatched, ("twin", "several_users", 2, 2)]
    )
