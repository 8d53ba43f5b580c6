import itertools
import posixpath
import random
from collections import Counter

import pytest

from maltmatch.filesystem import HadoopPath
from maltmatch.operators.graphs import (
    find_connected_components,
    compute_k_core,
    large_star,
    small_star,
    random_walk_with_restart,
)
from maltmatch.plans.matrix import dense_rating_core
from maltmatch.workspace import materialize, new_scratch_path, scratch_scope
from tests.helpers import (
    SMALL_BATCH_CONF,
    NO_BROADCAST_CONF,
    assert_same_rows,
    measure_max_task_share,
    load_rating_cells,
    override_spark_conf,
)


def test_k_core_matches_iterative_degree_filtering(spark, data_dir):
    cells = load_rating_cells(data_dir)
    edges, previous_edges = set(zip(cells.user_id, cells.beer_id)), None
    while edges != previous_edges:
        user_degrees, beer_degrees = Counter(u for u, _ in edges), Counter(
            b for _, b in edges
        )
        edges, previous_edges = {
            (u, b) for u, b in edges if min(user_degrees[u], beer_degrees[b]) >= 5
        }, edges
    expected = [("user", *item) for item in user_degrees.items()]
    expected += [("beer", *item) for item in beer_degrees.items()]
    assert_same_rows(dense_rating_core(spark, data_dir), expected)


def test_k_core_can_be_empty_and_cleans_up_intermediate_results(spark):
    path_graph_df = spark.range(9).selectExpr(
        "id DIV 2 AS user_id", "(id + 1) DIV 2 AS beer_id"
    )
    with scratch_scope(spark):
        assert compute_k_core(path_graph_df, min_degree=2).isEmpty()
        assert (
            len(
                HadoopPath(spark, posixpath.dirname(new_scratch_path(spark))).children()
            )
            == 1
        )


def test_long_chains_and_cycles_each_form_one_connected_component(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    components = [chain, [2003, 2001, 2004, 2002, 2003], [3001, 3000]]
    edges = [sorted(edge) for nodes in components for edge in itertools.pairwise(nodes)]
    actual = find_connected_components(
        spark.createDataFrame(edges, "low long, high long")
    )
    expected = [
        (node, min(nodes)) for nodes in components for node in set(nodes) - {min(nodes)}
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("step", [large_star, small_star])
@pytest.mark.parametrize("hub", [-1, 2000, 4000])
def test_giant_component_edges_are_distributed_across_tasks(spark, step, hub):
    spokes_df = spark.range(4000).filter(f"id != {hub}")
    edges_df = spokes_df.selectExpr(
        f"least(id, {hub}) AS low", f"greatest(id, {hub}) AS high"
    )
    with override_spark_conf(spark, NO_BROADCAST_CONF | SMALL_BATCH_CONF):
        assert measure_max_task_share(step(materialize(edges_df))) < 0.45


def test_random_walk_weights_by_similarity_and_drops_mass_at_dangling_nodes(spark):
    links_df = spark.sql(
        "VALUES (1, 2, 0.75D), (1, 3, 0.25D), (2, 4, 0.1D) AS t(beer_id, neighbor_id, similarity)"
    )
    seeds_df = spark.sql("VALUES (1), (1), (9) AS t(beer_id)")
    assert_same_rows(
        random_walk_with_restart(seeds_df, links_df, steps=2, restart=0.5),
        [(1, 1, 0.5), (1, 2, 0.1875), (1, 3, 0.0625), (1, 4, 0.1875), (9, 9, 0.5)],
    )
