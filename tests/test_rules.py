import itertools
import random
from collections import Counter

import pytest

from maltmatch.operators.rules import FrequentSets
from maltmatch.plans.associations import recommend_by_rules
from maltmatch.sources.tables import OutputDirectory
from tests.helpers import NO_BROADCAST_CONF, assert_same_rows, override_spark_conf
from tests.odd_data import write_empty_tables, write_table


def reference_rules(baskets: dict[int, set], min_support: int) -> list[tuple]:
    """Return ``(antecedent, beer, support, confidence)`` rules by counting every subset of every basket."""
    supports = Counter(
        subset
        for basket in baskets.values()
        for size in range(1, len(basket) + 1)
        for subset in itertools.combinations(sorted(basket), size)
    )
    return [
        (antecedent, beer, support, support / supports[antecedent])
        for itemset, support in supports.items()
        for beer in itemset
        if support >= min_support
        and (antecedent := tuple(b for b in itemset if b != beer))
    ]


def reference_recommendations(
    baskets: dict[int, set], rules: list[tuple], n: int
) -> list[tuple]:
    def sort_key(rule: tuple) -> tuple:
        antecedent, _, support, confidence = rule
        return -confidence, -support, len(antecedent), ",".join(map(str, antecedent))

    recommendations = []
    for user, basket in baskets.items():
        best_rule_by_beer = {}
        for rule in sorted(rules, key=sort_key):
            if basket.issuperset(rule[0]) and rule[1] not in basket:
                best_rule_by_beer.setdefault(rule[1], rule)
        ranked = sorted(
            best_rule_by_beer.values(), key=lambda rule: (*sort_key(rule)[:2], rule[1])
        )
        recommendations += [
            (user, rank, *rule) for rank, rule in enumerate(ranked[:n], 1)
        ]
    return recommendations


def test_rules_and_recommendations_match_brute_force(spark):
    # As strings, these IDs sort as -3, 10, 9, unlike numeric order. Beer 9 is in most baskets.
    probabilities = {
        9: 0.9,
        10: 0.6,
        -3: 0.5,
        2**40: 0.5,
        **dict.fromkeys(range(20, 27), 0.25),
    }
    rng = random.Random(5)
    baskets = {
        u: {b for b, prob in probabilities.items() if rng.random() < prob}
        for u in range(90)
    }
    rows = [(user, beer) for user, basket in baskets.items() for beer in basket]
    expected = reference_rules(baskets, 5)
    assert max(len(antecedent) for antecedent, *_ in expected) >= 3

    with override_spark_conf(spark, NO_BROADCAST_CONF):
        itemsets = FrequentSets.mine(
            spark.createDataFrame(rows, "user_id long, beer_id long"), 5
        )
        rules_df = itemsets.rules()
        assert sorted(
            (tuple(antecedent), *rest) for antecedent, *rest in rules_df.collect()
        ) == sorted(expected)
        assert_same_rows(
            itemsets.recommend(rules_df, 2),
            reference_recommendations(baskets, expected, 2),
        )


def test_job_publishes_rules_and_prefers_highest_confidence(spark, tmp_path):
    baskets = [(1, 2, 3)] * 5 + [(1, 2), (1,), (2,), (None,)]
    user_beer_pairs = [
        (user, beer) for user, basket in enumerate(baskets) for beer in basket
    ]
    write_empty_tables(tmp_path)
    rows = [
        (seq, *[None] * 5, *pair)
        for seq, pair in enumerate([*user_beer_pairs, *user_beer_pairs, (None, 1)])
    ]
    write_table(tmp_path, "beer_ratings", rows)
    write_table(tmp_path, "catalog_lines", [(0, "3,Stout")])
    output = OutputDirectory(spark)
    assert_same_rows(
        recommend_by_rules(spark, str(tmp_path), output.folder).filter(
            "user_id IN (0, 5, 6, 8)"
        ),
        [
            (5, 1, 3, "Stout", "1,2", 5, 5 / 6),
            (6, 1, 2, None, "1", 6, 6 / 7),
            (6, 2, 3, "Stout", "1", 5, 5 / 7),
        ],
    )
    assert output.table("beer_rules").read().count() == 9


def test_rejects_zero_min_support(spark):
    with pytest.raises(ValueError, match="support"):
        FrequentSets.mine(
            spark.range(1).selectExpr("id AS user_id", "id AS beer_id"), 0
        )


def test_partition_count_scales_with_candidates_without_changing_results(spark):
    baskets = {
        user: {beer for beer in range(4) if user >> beer & 1} for user in range(160)
    }
    rows = [(user, beer) for user, basket in baskets.items() for beer in basket]
    itemsets = FrequentSets.mine(
        spark.createDataFrame(rows, "user_id long, beer_id long"), 30
    )
    for max_broadcast_rules in (0, 100):
        recommendations_df = itemsets.recommend(
            itemsets.rules(), 2, 50, max_broadcast_rules
        )
        assert recommendations_df.rdd.getNumPartitions() > 20
        assert_same_rows(
            recommendations_df,
            reference_recommendations(baskets, reference_rules(baskets, 30), 2),
        )
