"""Association rule recommendations based on beer co-occurrence, regardless of rating values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.operators.catalog import attach_names
from maltmatch.operators.ratings import get_distinct_interactions
from maltmatch.operators.rules import FrequentSets, format_antecedent
from maltmatch.plans.inputs import InputTables
from maltmatch.plans.neighborhood import LIST_LENGTH
from maltmatch.sources.tables import OutputDirectory
from maltmatch.workspace import materialize

# Minimum rule support: the larger of MIN_RULE_USERS and the user count / RULE_SUPPORT_DIVISOR.
MIN_RULE_USERS = 5
RULE_SUPPORT_DIVISOR = 500


def recommend_by_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``rule_lists``: each user's top 20 unrated beers, with the rule behind each.

    A rule's ``confidence`` is the fraction of users who rated every beer in its antecedent
    (``basis``) who also rated the recommended beer. An antecedent may have any size. All rules are
    published as ``beer_rules``.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputDirectory(spark, out_dir)
    interactions_df = materialize(
        get_distinct_interactions(inputs.ratings()).drop("seq")
    )
    n_users = interactions_df.agg(F.count_distinct("user_id")).first()[0]
    itemsets = FrequentSets.mine(
        interactions_df, max(MIN_RULE_USERS, -(-n_users // RULE_SUPPORT_DIVISOR))
    )

    ranked_df = itemsets.recommend(
        output.publish("beer_rules", itemsets.rules()), LIST_LENGTH
    )
    recommendations_df = (
        attach_names(ranked_df, inputs.catalog())
        .withColumn("basis", format_antecedent())
        .select(
            "user_id", "rank", "beer_id", "beer_name", "basis", "support", "confidence"
        )
    )
    return output.publish(
        "rule_lists", recommendations_df.sortWithinPartitions("user_id", "rank")
    )
