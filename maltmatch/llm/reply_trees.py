"""Select the top-scoring root-to-leaf paths of reply trees, using binary lifting with self-joins.

Each iteration doubles the distance of every message's ancestor pointer and accumulates the length
and scores of the skipped segment. After log2(depth) iterations each leaf has the score of its full
path, and no iteration holds more than one row per message. Only the selected paths are then
expanded into messages, using the same ancestor pointers.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.operators.ranking import top_n
from maltmatch.workspace import materialize

NODE_KEY = ["tree", "message"]

# Number of joins to chain in one query plan before materializing the result.
_JOINS_PER_PLAN = 4


def select_top_paths(edges: DataFrame, paths_per_tree: int) -> DataFrame:
    """Return ``(tree, leaf, rank, score, length, message, height)`` for each node of the top paths.

    ``edges`` is a materialized table of ``(tree, message, parent, score)``, one row per message.
    Paths are ranked by mean score descending, then length descending, then leaf id. ``height`` is
    the distance from the leaf. A message with a missing parent is a root; descendants of a cycle
    have no path.
    """
    lifting_tables = _build_binary_lifting_tables(edges)
    root_paths = functools.reduce(
        DataFrame.union, (table.filter("above IS NULL") for table in lifting_tables)
    )
    parents = edges.selectExpr(
        "tree", "parent AS message", "true AS answered"
    ).distinct()
    # Avoid an anti-join, which Spark would push down into the union and run once per level.
    leaves = root_paths.join(parents, NODE_KEY, "left").filter("answered IS NULL")
    scored_paths = leaves.selectExpr(
        "tree",
        "message AS leaf",
        "round(try_divide(total, scored), 9) AS score",
        "length",
    )
    top_paths = top_n(
        scored_paths,
        ["tree"],
        [F.desc("score"), F.desc("length"), "leaf"],
        paths_per_tree,
    )

    # Expand the paths from the highest level down: each node adds its (2 ** level)-th ancestor.
    path_nodes = top_paths.withColumns(
        {"message": F.col("leaf"), "height": F.lit(0).cast("long")}
    )
    for level, table in reversed(list(enumerate(lifting_tables[:-1]))):
        stack_expr = f"stack(2, message, height, above, height + {2**level}) AS (message, height)"
        ancestors = table.select(*NODE_KEY, "above").filter("above IS NOT NULL")
        path_nodes = path_nodes.join(ancestors, NODE_KEY, "left").selectExpr(
            *top_paths.columns, stack_expr
        )
        path_nodes = path_nodes.filter("height < length")
        if level and level % _JOINS_PER_PLAN == 0:
            path_nodes = materialize(path_nodes)
    return path_nodes


def _build_binary_lifting_tables(edges: DataFrame) -> list[DataFrame]:
    """Build a table per level k, with sums over the 2 ** k messages from each message upwards.

    ``above`` is the next ancestor after that segment, or null once the segment includes the root.
    Such rows are final and are not copied into later tables. No path is longer than its tree's
    size, which bounds the iterations if there is a cycle. Both sides of each join are materialized,
    so Spark can split the skewed partition of a message with many replies.
    """
    max_tree_size = edges.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    accumulators = {
        "length": "1L",
        "total": "nvl(score, 0D)",
        "scored": "bigint(score IS NOT NULL)",
    }
    initial_exprs = [f"{expr} AS {name}" for name, expr in accumulators.items()]
    tables = [edges.selectExpr(*NODE_KEY, "parent AS above", *initial_exprs)]
    state = tables[0]
    for _ in range(max_tree_size.bit_length()):
        active = tables[-1].filter("above IS NOT NULL")
        if active.isEmpty():
            break
        ancestors = state.select(*NODE_KEY, F.struct("above", *accumulators)).toDF(
            "tree", "above", "up"
        )
        sum_exprs = [f"{name} + nvl(up.{name}, 0) AS {name}" for name in accumulators]
        joined = active.join(ancestors, ["tree", "above"], "left")
        tables.append(materialize(joined.selectExpr(*NODE_KEY, "up.above", *sum_exprs)))
        state = state.filter("above IS NULL").union(tables[-1])
    return tables
