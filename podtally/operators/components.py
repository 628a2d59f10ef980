"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from podtally.operators.joins import Lookup, join_lookup

_ORDERED_PASSES = 2
_TASK_BYTES = 4 * 1024 * 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between nodes ``a`` and ``b``.

    A component is identified by one of its nodes. Each pass maps every node to the minimum of
    itself and its neighbours under a new pseudo-random ordering. That shrinks the graph by a
    constant factor, so even a long chain takes a logarithmic number of passes. The first passes
    use the natural ordering, which contracts a star centred on its smallest node in one pass.
    """
    mappings = []
    graph = Lookup.of_result(edges.select("a", "b"))
    while not (mappings and graph.is_empty):
        neighbour_hash = xxhash64("neighbour", lit(len(mappings)))
        order_key = "neighbour" if len(mappings) < _ORDERED_PASSES else neighbour_hash
        current_edges = _resize_partitions(graph.rows, graph)
        mapping = (
            current_edges.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
            )
            .groupBy("node")
            .agg(min_by("neighbour", order_key).alias("component"))
        )
        mappings.append(mapping := Lookup.of_result(_resize_partitions(mapping, graph)))
        contracted = (
            _relabel_nodes(_relabel_nodes(current_edges, "a", mapping), "b", mapping)
            .filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        graph = Lookup.of_result(_resize_partitions(contracted, graph))

    # Compose the mappings in reverse, so each join is only as large as the graph at that pass.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = Lookup.of_result(
            _relabel_nodes(mapping.rows, "component", components)
        )
    return components.rows


def _resize_partitions(df: DataFrame, graph: Lookup) -> DataFrame:
    """Coalesce partitions to match the graph's size, so that later passes run fewer tasks."""
    return df.coalesce(1 + graph.size // _TASK_BYTES)


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    targets = Lookup(mapping.rows.toDF(column, "_into"), mapping.size)
    joined = join_lookup(df, targets, [column], "left")
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")
