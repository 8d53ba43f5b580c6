"""Recommendation jobs that use neighbourhood-based collaborative filtering."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.functions.ordering import NUMERIC_ID_ASC
from maltmatch.functions.scores import (
    ASPECTS,
    NEIGHBORHOOD_WEIGHTS,
    PREFERENCE_LEVELS,
    AspectWeights,
    weighted_rating,
)
from maltmatch.operators.catalog import format_ranked_lists
from maltmatch.operators.graphs import random_walk_with_restart
from maltmatch.operators.link_product import ROWS_PER_TILE
from maltmatch.operators.neighborhood import (
    compute_all_scores,
    compute_top_n_scores,
    join_score_sources,
)
from maltmatch.operators.peers import nearest_peers, peer_favorites
from maltmatch.operators.ranking import top_n
from maltmatch.operators.ratings import (
    CELL_KEY,
    compute_ratings,
    build_rating_matrix,
    build_score_matrix,
    filter_by_users,
)
from maltmatch.operators.requests import number_settings, screen_requests
from maltmatch.operators.similarity import (
    cosine_similarity,
    get_first_corated_pair,
    select_top_k_links,
    compute_pair_similarity,
    pairs_to_links,
    compute_variant_similarity,
)
from maltmatch.operators.skew import salted_join
from maltmatch.plans.ingest import load_catalog, load_ratings
from maltmatch.plans.inputs import InputTables
from maltmatch.plans.similarity import WELL_SUPPORTED
from maltmatch.sources.exports import write_scored_list
from maltmatch.sources.quarantine import publish_with_quarantine
from maltmatch.sources.tables import OutputDirectory
from maltmatch.workspace import materialize

LIST_LENGTH = 20
PRUNED_NEIGHBORS = 30
MAX_EXPLANATION_SOURCES = 3
NUM_PEERS = 30

# Random walk parameters: neighbours per beer, number of steps, and restart probability per step.
WALK_NEIGHBORS = 10
WALK_STEPS = 5
WALK_RESTART_PROBABILITY = 0.15


def recommend(
    submissions: DataFrame,
    weights: AspectWeights = NEIGHBORHOOD_WEIGHTS,
    *,
    users: DataFrame | Collection | None = None,
    n: int = LIST_LENGTH,
    exclude_seen: bool = False,
    first_pair_only: bool = False,
) -> DataFrame:
    """Rank beers for ``users`` (default: all) using item similarities from all submissions.

    By default, ratings are deduplicated to the latest per user and beer, and every pair of beers
    a user rated is linked in both directions. With ``first_pair_only``, all submissions are kept
    and each user contributes one directed link, from their first beer to their second.
    """
    rating_expr = weighted_rating(weights)
    if first_pair_only:
        ratings = compute_ratings(submissions, rating_expr)
        pairs = materialize(compute_pair_similarity(get_first_corated_pair(ratings)))
        links = pairs_to_links(pairs, symmetric=False)
        agg_exprs = F.avg("rating").alias("rating"), F.count("*").alias("copies")
        histories = materialize(ratings.groupBy(*CELL_KEY).agg(*agg_exprs))
    else:
        histories = materialize(
            build_rating_matrix(submissions, rating_expr).drop("seq")
        )
        links = build_all_links(histories)
    if users is not None:
        histories = materialize(filter_by_users(histories, users))
    return compute_top_n_scores(
        histories, links, n, exclude_seen=exclude_seen, sparse=first_pair_only
    )


def recommend_from_files(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    user: str | None = None,
    weights: AspectWeights = NEIGHBORHOOD_WEIGHTS,
    out_dir: str | None = None,
    *,
    only_user: bool = False,
    **options,
) -> DataFrame:
    """Load the ratings and catalog, quarantine invalid lines, and publish ``item_lists``.

    If ``user`` is given, also overwrite ``item_list.csv`` with their recommended beer names and
    scores; an unknown user produces an empty file. With ``only_user``, only that user is scored
    and ``item_lists`` is left unchanged. ``options`` are passed to :func:`recommend`.
    """
    if only_user:
        if user is None:
            raise ValueError("scoring only one user needs that user")
        options["users"] = [user]
    output = OutputDirectory(spark, out_dir)
    ranked = recommend(
        load_ratings(spark, ratings_path, output.folder), weights, **options
    )
    catalog = load_catalog(spark, catalog_path, output.folder)
    recs = format_ranked_lists(ranked, catalog, "user_id", in_order=True)
    recs = materialize(recs) if only_user else output.publish("item_lists", recs)
    if user is not None:
        write_scored_list(
            filter_by_users(recs, [user]), f"{output.folder}/item_list.csv"
        )
    return recs


def build_all_links(ratings: DataFrame) -> DataFrame:
    """Build similarity links in both directions for every pair of co-rated beers."""
    return pairs_to_links(materialize(cosine_similarity(ratings).drop("support")))


def pruned_lists(ratings: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Rank each user's unrated beers using each beer's top-k neighbours with enough support."""
    links = pairs_to_links(cosine_similarity(ratings, WELL_SUPPORTED))
    top_k_links = materialize(select_top_k_links(links, PRUNED_NEIGHBORS))
    return compute_top_n_scores(ratings, top_k_links, n, exclude_seen=True, sparse=True)


def recommend_by_setting(
    scored: DataFrame, requests: DataFrame, settings: Sequence[AspectWeights]
) -> DataFrame:
    """Rank beers for each user and ``variant`` (an index into ``settings``) in ``requests``."""
    rating_array = F.array(*map(weighted_rating, settings))
    ratings = scored.withColumn("rating", rating_array)
    pairs = materialize(
        compute_variant_similarity(ratings, len(settings), settings=settings)
    )
    links = pairs_to_links(pairs)
    user_variants = requests.select("user_id", "variant").distinct()
    histories = ratings.select(*CELL_KEY, "rating").join(user_variants, "user_id")
    histories = materialize(histories.withColumn("rating", F.get("rating", "variant")))
    # Each link row holds two ids plus one similarity per setting, so fewer rows fit in a tile.
    tile_rows = ROWS_PER_TILE * 3 // (2 + len(settings))
    return compute_top_n_scores(histories, links, LIST_LENGTH, tile_rows=tile_rows)


def answer_item_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one recommendation list per request to ``item_answers``.

    All users' ratings are recomputed with each request's weights. Requests with invalid weights
    or an unknown user are written to ``item_requests_quarantine``.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputDirectory(spark, out_dir)
    score_matrix = materialize(build_score_matrix(inputs.ratings()))
    requests = publish_with_quarantine(
        screen_requests(inputs.requests(), score_matrix, "user_id"),
        output,
        "item_requests",
    )
    settings, requests = number_settings(requests)
    recs = recommend_by_setting(
        score_matrix, requests, settings or [NEIGHBORHOOD_WEIGHTS]
    )
    responses = requests.join(materialize(recs), ["user_id", "variant"])
    return output.publish(
        "item_answers", format_ranked_lists(responses, inputs.catalog(), "request_id")
    )


def neighborhood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every beer linked to a requesting user's rating history, without a top-N limit."""
    inputs = InputTables(spark, data_dir)
    ratings = materialize(inputs.cells())
    return compute_all_scores(
        get_requested_histories(ratings, inputs), build_all_links(ratings)
    )


def recommend_unseen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each user's top unrated beers to ``unseen_lists`` using the full similarity graph."""
    inputs = InputTables(spark, data_dir)
    ranked = recommend(inputs.ratings(), exclude_seen=True)
    recs = format_ranked_lists(ranked, inputs.catalog(), "user_id", in_order=True)
    return OutputDirectory(spark, out_dir).publish("unseen_lists", recs)


def recommend_unseen_pruned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each user's top unrated beers to ``pruned_lists`` using 30 neighbours per beer."""
    inputs = InputTables(spark, data_dir)
    recs = format_ranked_lists(
        pruned_lists(materialize(inputs.cells())), inputs.catalog(), "user_id"
    )
    return OutputDirectory(spark, out_dir).publish("pruned_lists", recs)


def recommend_user_based(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each requesting user's top unrated beers, ranked by peer ratings, to ``peer_lists``.

    A user's peers are the 30 most similar users with at least three co-rated beers.
    """
    inputs = InputTables(spark, data_dir)
    ratings = materialize(inputs.cells().drop("seq"))
    peers = nearest_peers(
        get_requested_histories(ratings, inputs), ratings, NUM_PEERS, WELL_SUPPORTED
    )
    ranked = peer_favorites(materialize(peers), ratings, LIST_LENGTH)
    recs = format_ranked_lists(ranked, inputs.catalog(), "user_id", "n_peers")
    return OutputDirectory(spark, out_dir).publish("peer_lists", recs)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated beers contributing most to each recommendation for requesting users.

    The contributions of all source beers, not just the top three, sum to the score.
    """
    inputs = InputTables(spark, data_dir)
    ratings = materialize(inputs.cells())
    histories = get_requested_histories(ratings, inputs)
    links = build_all_links(ratings)
    recs = materialize(compute_top_n_scores(histories, links, LIST_LENGTH))

    key_cols = ["user_id", "rank"]
    sources = materialize(join_score_sources(recs, histories, links))
    similarity_sums = sources.groupBy(key_cols).agg(
        F.sum("similarity").alias("divisor")
    )
    sources = salted_join(
        sources, similarity_sums, key_cols, spread="source_beer_id"
    ).withColumn("contribution", F.expr("try_divide(similarity * rating, divisor)"))
    order_by = NUMERIC_ID_ASC.best_first("contribution", "source_beer_id")
    return top_n(
        sources, key_cols, order_by, MAX_EXPLANATION_SOURCES, "source_rank"
    ).select(
        *key_cols, "source_rank", "beer_id", "score", "source_beer_id", "contribution"
    )


def preference_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendations each requesting user retains when one aspect weight is toggled."""
    inputs = InputTables(spark, data_dir)
    base_weights = NEIGHBORHOOD_WEIGHTS
    toggled_weights = [
        replace(base_weights, **{aspect: sum(PREFERENCE_LEVELS) - weight})
        for aspect, weight in asdict(base_weights).items()
    ]
    user_variants = inputs.requests().selectExpr(
        "user_id", f"explode(sequence(0, {len(toggled_weights)})) AS variant"
    )
    recs = recommend_by_setting(
        materialize(build_score_matrix(inputs.ratings())),
        user_variants,
        [base_weights, *toggled_weights],
    )

    agg_exprs = [
        F.expr(f"collect_list(beer_id) FILTER (WHERE variant = {variant}) AS {name}")
        for variant, name in enumerate(["base", *ASPECTS])
    ]
    return (
        recs.groupBy("user_id")
        .agg(*agg_exprs)
        .filter(F.size("base") > 0)
        .unpivot(["user_id", "base"], list(ASPECTS), "aspect", "switched")
        .select(
            "user_id",
            "aspect",
            F.size("base").alias("n_base"),
            F.size(F.array_intersect("base", "switched")).alias("n_kept"),
        )
    )


def refresh_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``requested_lists`` from the incoming ratings batch and return the changed rows.

    A missing table is initialized with the requesting users' recommendations before the batch.
    Only inserts, rank updates and deletes are written, so a rerun produces no changes.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputDirectory(spark, out_dir)

    def compute_rankings(ratings: DataFrame) -> DataFrame:
        ranked = compute_top_n_scores(
            get_requested_histories(ratings, inputs),
            build_all_links(ratings),
            LIST_LENGTH,
        )
        return ranked.select(*CELL_KEY, "rank")

    existing = materialize(inputs.cells().drop("seq"))
    incoming = inputs.delivered_cells(output)
    merged = materialize(
        existing.join(incoming, list(CELL_KEY), "left_anti").union(incoming)
    )
    target_table = output.table("requested_lists")
    if not target_table.exists():
        target_table.replace(compute_rankings(existing))

    old_ranks = target_table.read().withColumnRenamed("rank", "old_rank")
    new_ranks = compute_rankings(merged).withColumnRenamed("rank", "new_rank")
    changes = materialize(
        old_ranks.join(new_ranks, list(CELL_KEY), "full").filter(
            "NOT old_rank <=> new_rank"
        )
    )
    upserts = changes.filter("new_rank IS NOT NULL").selectExpr(
        *CELL_KEY, "new_rank AS rank"
    )
    target_table.upsert(upserts, CELL_KEY, deleted=changes.filter("new_rank IS NULL"))
    return changes


def walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unrated beers by a random walk with restart from each requesting user's rated beers.

    The walk also scores beers that are not direct neighbours of a rated beer.
    """
    inputs = InputTables(spark, data_dir)
    ratings = materialize(inputs.cells())
    pairs = cosine_similarity(ratings, WELL_SUPPORTED).filter("similarity > 0")
    links = select_top_k_links(pairs_to_links(pairs), WALK_NEIGHBORS)

    histories = get_requested_histories(ratings, inputs).select(*CELL_KEY)
    seed_weights = histories.groupBy("user_id").agg((1 / F.count("*")).alias("rating"))
    visit_probs = random_walk_with_restart(
        histories, links, WALK_STEPS, WALK_RESTART_PROBABILITY
    )
    seeds = materialize(histories.join(seed_weights, "user_id"))
    ranked = compute_top_n_scores(
        seeds,
        visit_probs,
        LIST_LENGTH,
        exclude_seen=True,
        ties=NUMERIC_ID_ASC,
        average=False,
        sparse=True,
    )
    return ranked.select("user_id", "rank", "beer_id", "score")


def get_requested_histories(ratings: DataFrame, inputs: InputTables) -> DataFrame:
    """Return the ratings of users who have requested recommendations."""
    return materialize(filter_by_users(ratings, inputs.requests()))
