"""Distributed connected components for graphs of any size, using only joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.keyed import skew_join, summarize
from snapflow.sources.folders import ScratchDir


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` in the edge list (``a``, ``b``) to its ``root``, the smallest node in its component.

    Each iteration makes a node's smallest neighbour its parent. The parent edge is redirected to the grandparent, and
    every other edge to the parents of its endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components"). The edge count never grows, and each iteration halves the length of a chain.
    """
    edges = scratch.keep(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        parents = summarize(edges, "high", "min(low) AS parent")
        joined = skew_join(edges, parents, "high")
        joined = skew_join(
            joined,
            parents.selectExpr("high AS low", "parent AS low_parent"),
            "low",
            "left",
        )
        updated_edges = joined.selectExpr(
            "if(low = parent, high, parent) AS a", "coalesce(low_parent, low) AS b"
        )
        edges = scratch.keep(_orient_edges(updated_edges))
    return edges.selectExpr("high AS node", "low AS root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        summarize(endpoints, "node", "any(is_high) AND count(*) > 1 AS unsettled")
        .filter("unsettled")
        .isEmpty()
    )
