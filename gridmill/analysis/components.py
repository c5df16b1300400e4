"""Distributed connected components for graphs too large for one machine.

Implements the alternating large-star and small-star algorithm of Kiveris et al., *Connected Components
in MapReduce and Beyond* (2014). The number of iterations is logarithmic in path length, and the edge
count never grows. Each component converges to a star, so joins on high-degree nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from gridmill.hot_keys import HotKeys
from gridmill.workspace import materialize_and_count


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node of its component."""
    pairs = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    edges, n_edges = materialize_and_count(pairs.distinct(), lit(True))
    n_changed = n_edges
    while n_changed:
        hot_keys = HotKeys.among(
            edges.selectExpr("explode(array(node, neighbour)) AS node"),
            "node",
            2 * n_edges,
        )
        edges, n_changed = materialize_and_count(
            _small_star(_large_star(edges, hot_keys), hot_keys), col("moved")
        )
    return edges.selectExpr("node", "neighbour AS root")


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node from its smaller neighbour, ``former``, to the minimum of ``former`` and its neighbours."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "former")
    return hot_keys.join(
        edges.selectExpr("node", "neighbour AS former"),
        min_neighbours,
        "former",
        "node",
        "left",
    ).selectExpr(
        "node",
        "former",
        "ifnull(lowest, former) AS neighbour",
        "lowest IS NOT NULL AS moved",
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    updated_edges = hot_keys.join(
        edges, _min_neighbour(edges), "node", "former"
    ).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node",
        "lowest AS neighbour",
        "moved OR neighbour != lowest AS moved",
    )
    return updated_edges.groupBy("node", "neighbour").agg(
        bool_or("moved").alias("moved")
    )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
