"""Frequent itemset mining and association rules over the beers each user has tried.

Itemsets are mined level by level, as in Apriori (Agrawal and Srikant, 1994). Each level stores the
itemsets of each user, so only itemsets that occur in a basket are extended, and only with beers
that also extended the parent itemset, as in Eclat (Zaki, 2000). Counts are partially aggregated
before the shuffle, and no task needs a prefix tree of all baskets. The same user-itemset rows later
turn matching a rule's antecedent (the ``basis`` column) into an equi-join.
"""

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.operators.ranking import with_row_number, top_n
from maltmatch.operators.ratings import CELL_KEY
from maltmatch.workspace import materialize, release_tables, get_target_partition_count

# Approximate maximum number of candidate (user, beer) rows per task during rule selection.
CANDIDATES_PER_TASK = 5_000_000

# Broadcast up to this many rules (about 100 bytes each) to avoid shuffling the user rows.
MAX_BROADCAST_RULES = 500_000


@dataclass(frozen=True)
class FrequentSets:
    """Frequent itemsets, each stored as a ``beers`` array in ascending order.

    ``supports`` has ``(beers, support)``. ``holdings`` has ``(user_id, beers)`` for each user who
    tried every beer in an itemset. ``baskets`` has ``(user_id, basket)``, where ``basket`` lists
    all of the user's frequent beers.
    """

    supports: DataFrame
    holdings: DataFrame
    baskets: DataFrame

    @classmethod
    def mine(cls, interactions: DataFrame, min_support: int) -> "FrequentSets":
        """Mine itemsets of any size from materialized, distinct ``(user_id, beer_id)`` rows.

        There are at most ``rows / min_support`` frequent beers, which bounds the basket size.
        """
        if min_support < 1:
            raise ValueError("the minimum support must be positive")
        empty_parent = F.slice(F.array("beer_id"), 1, 0).alias("parent")
        level_counts = [
            _filter_frequent_itemsets(
                interactions.select(empty_parent, "beer_id"), min_support
            )
        ]
        baskets = materialize(
            interactions.join(level_counts[0], "beer_id", "left_semi")
            .repartition(
                get_target_partition_count(interactions.sparkSession), "user_id"
            )
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list("beer_id")).alias("basket"))
        )

        # In each row, `parent` plus any one beer of `added` is a frequent itemset the user has.
        levels = [
            baskets.selectExpr(
                "user_id", "slice(basket, 1, 0) AS parent", "basket AS added"
            )
        ]
        while True:
            extendable = _find_extension_candidates(levels[-1])
            candidates = extendable.selectExpr("parent", "explode(later) AS beer_id")
            frequent = _filter_frequent_itemsets(candidates, min_support)
            if frequent.isEmpty():
                release_tables(frequent)
                break
            level_counts.append(frequent)
            levels.append(materialize(_extend_itemsets(extendable, frequent)))

        supports, all_levels = (
            functools.reduce(DataFrame.union, dfs) for dfs in (level_counts, levels)
        )
        itemset_expr = "array_append(parent, beer_id) AS beers"
        holdings = all_levels.withColumn("beer_id", F.explode("added")).selectExpr(
            "user_id", itemset_expr
        )
        return cls(supports.selectExpr(itemset_expr, "support"), holdings, baskets)

    def rules(self) -> DataFrame:
        """Return association rules as ``(basis, beer_id, support, confidence)``.

        Each itemset of two or more beers yields one rule per beer, with that beer as consequent.
        """
        antecedents = self.supports.toDF("basis", "basis_support")
        return (
            self.supports.filter("size(beers) > 1")
            .withColumn("beer_id", F.explode("beers"))
            .withColumn("basis", F.array_remove("beers", F.col("beer_id")))
            .join(antecedents, "basis")
            .selectExpr(
                "basis", "beer_id", "support", "support / basis_support AS confidence"
            )
        )

    def recommend(
        self,
        rules: DataFrame,
        n: int,
        candidates_per_task: int = CANDIDATES_PER_TASK,
        max_broadcast_rules: int = MAX_BROADCAST_RULES,
    ) -> DataFrame:
        """Return each user's top ``n`` untried beers, with their ``rank`` and best matching rule.

        ``rules`` is any materialized subset of :meth:`rules`. A beer's best rule has the highest
        confidence, then the highest support, the shortest antecedent and the lowest
        :func:`format_antecedent`. Beers are ranked by that confidence and support, with ties broken
        by the lowest id.

        Each ``holdings`` row explodes into about ``n`` candidates, which Spark cannot infer from
        the stored size. Users are therefore repartitioned so that each task processes about
        ``candidates_per_task``.
        """
        # One global ordering ranks both rules and beers, so the lowest rule number is always best.
        order = [
            F.desc("confidence"),
            F.desc("support"),
            "beer_id",
            F.size("basis"),
            format_antecedent(),
        ]
        ranked_rules = with_row_number(
            rules.withColumn("all_rules", F.lit(True)), ["all_rules"], order
        )
        ranked_rules = materialize(
            ranked_rules.select(*rules.columns, F.col("position").alias("rule"))
        )
        sorted_rules = F.sort_array(F.collect_list(F.struct("rule", "beer_id")))
        by_antecedent = materialize(
            ranked_rules.groupBy("basis").agg(sorted_rules.alias("leads"))
        )

        n_partitions = math.ceil(self.holdings.count() * n / candidates_per_task)
        n_partitions = max(n_partitions, get_target_partition_count(rules.sparkSession))
        use_broadcast = ranked_rules.count() <= max_broadcast_rules
        if use_broadcast:
            ranked_rules = F.broadcast(ranked_rules)
            by_antecedent = F.broadcast(by_antecedent)

        def repartition_by_user(df: DataFrame) -> DataFrame:
            """Restore partitioning by user after a rules join, unless it was a broadcast join."""
            return df if use_broadcast else df.repartition(n_partitions, "user_id")

        # This many of an antecedent's top rules already cover n untried beers, so prune the rest.
        top_rules = F.slice("leads", 1, F.size("basket") - F.size("basis") + n).alias(
            "leads"
        )
        itemsets = self.holdings.toDF("user_id", "basis").repartition(
            n_partitions, "user_id"
        )
        itemsets = itemsets.join(
            self.baskets.repartition(n_partitions, "user_id"), "user_id"
        )
        best_rules = (
            repartition_by_user(
                itemsets.join(by_antecedent, "basis").select(
                    "user_id", "basket", top_rules
                )
            )
            .select("user_id", "basket", F.inline("leads"))
            .filter("NOT array_contains(basket, beer_id)")
            .groupBy(*CELL_KEY)
            .agg(F.min("rule").alias("rule"))
        )
        ranked = top_n(best_rules.drop("beer_id"), ["user_id"], ["rule"], n)
        return repartition_by_user(ranked.join(ranked_rules, "rule")).select(
            "user_id", "rank", *rules.columns
        )


def format_antecedent() -> Column:
    """Format a rule's antecedent (``basis``) as comma-separated beer ids."""
    return F.array_join(F.col("basis").cast("array<string>"), ",")


def _filter_frequent_itemsets(candidates: DataFrame, min_support: int) -> DataFrame:
    counts = candidates.groupBy("parent", "beer_id").agg(F.count("*").alias("support"))
    return materialize(counts.filter(F.col("support") >= min_support))


def _find_extension_candidates(level: DataFrame) -> DataFrame:
    """Return each user's itemsets as ``parent``, with the ``later`` beers that may extend them."""
    return (
        level.select("*", F.posexplode("added").alias("place", "beer_id"))
        .filter("place + 1 < size(added)")
        .selectExpr(
            "user_id",
            "array_append(parent, beer_id) AS parent",
            "slice(added, place + 2, size(added)) AS later",
        )
    )


def _extend_itemsets(extendable: DataFrame, frequent: DataFrame) -> DataFrame:
    extensions = frequent.groupBy("parent").agg(
        F.collect_list("beer_id").alias("extensions")
    )
    return (
        extendable.join(extensions, "parent")
        .selectExpr(
            "user_id",
            "parent",
            "sort_array(array_intersect(extensions, later)) AS added",
        )
        .filter("size(added) > 0")
    )
