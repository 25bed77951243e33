"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and the number of iterations is logarithmic in component size, even for a path graph.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.joins import skew_join_groups
from wickline.storage import checkpoint, materialize

# Checkpointing preserves Spark's size estimate, which is squared at every step until planning outweighs execution.
# Materializing to a table resets the estimate to the actual size.
_STEPS_PER_CHECKPOINT = 6


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each `doc_id` with its `component_id`, the smallest reachable id.

    The smallest id of each component is omitted. Edges are undirected and may contain duplicates.
    """
    edges = _canonical_edges(pairs)
    steps = enumerate(cycle([_small_star, _large_star]), 1)
    while not _is_star_forest(edges):
        step_num, step = next(steps)
        edges = _canonical_edges(
            step(edges)
            if step_num % _STEPS_PER_CHECKPOINT
            else materialize(step(edges), "links")
        )
    return edges.toDF("doc_id", "component_id")


def _canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from `high` to `low` id, drop self-loops and duplicates, and checkpoint the result."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return checkpoint(oriented.filter("high > low").distinct())


def _symmetric_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as (`node`, `other`)."""
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetric_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter("smallest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    pairs = _symmetric_edges(edges)
    nodes = pairs.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("smallest"), F.count("*").alias("n_rows")
    )
    return skew_join_groups(pairs.filter("other > node"), nodes, ["node"]).select(
        "other", "smallest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    nodes = edges.groupBy("high").agg(
        F.min("low").alias("smallest"), F.count("*").alias("n_rows")
    )
    return skew_join_groups(edges, nodes, ["high"]).selectExpr(
        "if(low = smallest, high, low) AS moved", "smallest"
    )
