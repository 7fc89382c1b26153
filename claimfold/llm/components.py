"""Compute connected components of an edge table without collecting it on one machine.

Each iteration contracts every batch of edges to stars using union-find, then applies pointer
jumping to redirect each edge to its target's parent. Path lengths at least halve, so the iteration
count is logarithmic in the longest path. A large star's centre is a hot key, so the join is salted.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.llm.staging import LOAD, Staging, salted_join
from claimfold.session import ship_package

LINK_SCHEMA = "node long, root long"


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root (smallest member) of the node's set."""
        while (parent := self._parents.get(node)) is not None:
            self._parents[node] = node = self._parents.get(parent, parent)
        return node

    def union(self, left: int, right: int) -> None:
        """Merge the sets containing the two nodes."""
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self._parents[high] = low

    def __len__(self) -> int:
        return len(self._parents)

    def links(self) -> pa.RecordBatch:
        """Return an edge from every non-root node to its root."""
        nodes = list(self._parents)
        columns = {"node": nodes, "root": [self.find(node) for node in nodes]}
        return pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``edges`` has the same two columns and may contain duplicates. If an edge has a high-degree
    endpoint, that endpoint must be in the ``root`` column.
    """
    ship_package(edges.sparkSession)
    while True:
        edges = staging.table(
            edges.repartition("node").mapInArrow(_contract_links, LINK_SCHEMA)
        )
        endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
        nodes = endpoints.groupBy("node").agg(
            F.min("root").alias("parent"),
            F.count("root").alias("n_parents"),
            F.count_if(F.isnull("root")).alias(LOAD),
        )
        # At convergence the graph is a star forest: a node with a parent has no other edges.
        unconverged = staging.table(
            nodes.filter(f"n_parents > 0 AND n_parents + {LOAD} > 1")
        )
        if unconverged.isEmpty():
            return edges
        parents = unconverged.select(F.col("node").alias("root"), "parent", LOAD)
        edges_with_parents = salted_join(
            edges, parents, ["root"], F.hash("node"), "left"
        )
        edges = edges_with_parents.select(
            "node", F.coalesce("parent", "root").alias("root")
        )


def _contract_links(
    batches: Iterator[pa.RecordBatch], max_nodes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        for node, root in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            union_find.union(node, root)
        if len(union_find) >= max_nodes:
            yield union_find.links()
            union_find = UnionFind()
    yield union_find.links()
