"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup
from skytill.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every non-isolated node; ``edges`` has two node columns.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    contracts the graph. This shrinks the graph by a constant fraction regardless of topology, so
    even a long path needs only a logarithmic number of iterations. Each component is identified
    by one of its nodes.
    """
    graph = materialize(edges.toDF("node", "neighbour").filter("node != neighbour"))
    mappings = []
    while not graph.isEmpty():
        endpoints = array("node", "neighbour")
        hashed_nodes = [
            struct(xxhash64(c, lit(len(mappings))), col(c).alias("end"))
            for c in graph.columns
        ]
        candidates = graph.select(
            least(*hashed_nodes).alias("offer"), explode(endpoints).alias("node")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("offer")["end"].alias("component"))
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(graph, "node", mapping), "neighbour", mapping
        ).filter("node != neighbour")
        graph = materialize(
            contracted.select(array_min(endpoints), array_max(endpoints))
            .toDF(*graph.columns)
            .distinct()
        )

    # Compose the mappings in reverse so that the lookup side of each join is the smaller table.
    components = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    return components


def _relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    other_cols = [name for name in df.columns if name != node_col]
    joined = join_lookup(
        df,
        components.toDF(node_col, "_new"),
        [node_col],
        "left",
        spread_by=other_cols,
        copies=LOW_SALT_FACTOR,
    )
    return joined.withColumn(node_col, coalesce("_new", node_col)).select(*df.columns)
