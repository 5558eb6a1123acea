"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node follows two hops, each to the neighbour with the lowest hash, and merges into
whichever of the two has the lower hash. Stars and cliques collapse in one iteration and any other
graph shrinks by a constant factor, so the iteration count is logarithmic even for long chains.
High-degree nodes are handled by partial aggregation and a salted join; their neighbours are never
collected.
"""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.operators.skew import salted_join
from tillstream.storage import ScratchScope, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with a ``component``.

    The label is one of the component's nodes. Nodes that have only self-loops are omitted.
    """
    with ScratchScope() as scratch:
        mapping_stack: list[DataFrame] = []
        edges = materialize(edges.filter("a != b").select("a", "b"))
        while not edges.isEmpty():
            mapping_df, contracted_df = _contract_edges(edges, seed=len(mapping_stack))
            mapping_stack.append(mapping_df)
            scratch.release(edges)
            edges = contracted_df
        labels = (
            mapping_stack.pop() if mapping_stack else edges.toDF("node", "component")
        )
        while mapping_stack:
            labels = apply_component_labels(mapping_stack.pop(), "component", labels)
        return scratch.export(labels.select("node", "component"))


def apply_component_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` of the materialized ``df`` with its component label, if any."""
    mapping_df = project(labels, **{column: "node"}, new_name="component")
    joined_df = salted_join(df, mapping_df, [column], "left")
    return project(
        joined_df,
        f"* EXCEPT ({column}, new_name)",
        **{column: f"coalesce(new_name, {column})"},
    )


def _contract_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction iteration and return the node-to-component mapping and remaining edges."""

    def sort_key_expr(node_col: str) -> str:
        return f"named_struct('hash', xxhash64({seed}, {node_col}), 'id', {node_col})"

    with ScratchScope() as scratch:
        neighbours_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        one_hop_df = materialize(
            summarize(
                neighbours_df, "node", near=f"min({sort_key_expr('neighbour')}).id"
            )
        )
        two_hop_df = salted_join(one_hop_df, one_hop_df.toDF("near", "far"), ["near"])
        representative_expr = (
            f"least({sort_key_expr('near')}, {sort_key_expr('far')}).id"
        )
        mapping_df = scratch.export(
            project(two_hop_df, "node", component=representative_expr)
        )
        contracted_df = apply_component_labels(
            materialize(apply_component_labels(edges, "a", mapping_df)), "b", mapping_df
        ).filter("a != b")
        return mapping_df, scratch.export(
            project(contracted_df, a="least(a, b)", b="greatest(a, b)").distinct()
        )
