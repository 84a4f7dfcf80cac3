"""Compute connected components for graphs of any size and topology."""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from termloom.operators.pieces import (
    MAX_CHUNK_ROWS,
    find_oversized_scopes,
    solve_pieces,
    assign_chunks,
)
from termloom.operators.skew import lookup_join
from termloom.session import materialize


def connected_components(
    links: DataFrame, scope: Sequence[str], piece_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Compute (*scope, node, component) from an edge list (*scope, one, other). Isolated nodes need a self-loop.

    Each iteration runs union-find per chunk and contracts each node into one of its roots. Roots are chosen
    by a hash that is reseeded every iteration, so even a long path shrinks by a roughly constant factor each
    time. A school that fits in one chunk converges in the first iteration.
    """
    links, mappings = materialize(links), []
    node_type = dict(links.dtypes)["one"]
    for iteration in count():
        seed = lit(iteration)
        ranked_edges = assign_chunks(
            links,
            find_oversized_scopes(links, scope, piece_rows),
            scope,
            "one",
            "other",
        ).withColumns(
            {"one_rank": xxhash64("one", seed), "other_rank": xxhash64("other", seed)}
        )
        roots = materialize(
            solve_pieces(
                ranked_edges, scope, _find_roots, f"node {node_type}, root {node_type}"
            )
        )
        mapping = materialize(
            roots.groupBy(*scope, "node").agg(
                min_by("root", xxhash64("root", seed)).alias("component"),
                (F.min("root") != F.max("root")).alias("is_bridge"),
            )
        )
        mappings.append(mapping.drop("is_bridge"))
        if mapping.filter("is_bridge").isEmpty():
            break
        contracted_edges = _relabel(
            _relabel(roots.toDF(*scope, "one", "other"), mappings[-1], "one"),
            mappings[-1],
            "other",
        )
        links = materialize(
            contracted_edges.filter(col("one") != col("other")).distinct()
        )

    # Later mappings are smaller, so composing them in reverse order keeps the total work linear.
    components = mappings.pop()
    while mappings:
        components = materialize(_relabel(mappings.pop(), components, "component"))
    return components


def _relabel(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    scope = components.columns[:-2]
    mapping = components.select(
        *scope, col("node").alias(column), col("component").alias("renamed")
    )
    joined = lookup_join(df, mapping, [*scope, column], "left")
    return joined.withColumn(column, coalesce("renamed", column)).select(df.columns)


def _find_roots(links: list[Any]) -> Iterator[tuple]:
    """Run union-find on one chunk. Nodes are (rank, name) tuples, and each set's minimum is its root."""
    parent: dict[tuple, tuple] = {}

    def find(node: tuple) -> tuple:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in links:
        min_root, max_root = sorted(
            (find((edge.one_rank, edge.one)), find((edge.other_rank, edge.other)))
        )
        parent[max_root] = min_root
    return ((node[1], find(node)[1]) for node in parent)
