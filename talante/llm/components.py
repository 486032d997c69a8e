"""Distributed connected components over an edge list, without collecting any component.

Each iteration contracts the edges in a partition into stars rooted at their smallest node, then
points every leaf at its grandparent (pointer jumping). These are the small-star and large-star
steps of Kiveris et al. (2014), which converge in a few iterations even on a long chain. Edges are
partitioned by leaf, so the root of a huge component does not cause partition skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import materialize
from talante.llm.joins import skew_join
from talante.llm.workers import ship_package

EDGE_SCHEMA = "node bigint, other bigint"
_MAX_BUFFERED_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, links_at_once: int = _MAX_BUFFERED_EDGES
) -> DataFrame:
    """Map each `node` to its component's root (smallest node), `other`. Roots get no row."""
    ship_package(edges.sparkSession)
    edges = edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            partitioned.mapInArrow(
                lambda batches: _contract_edges(batches, links_at_once), EDGE_SCHEMA
            )
        )
        unconverged = _unconverged_nodes(edges)
        if unconverged.isEmpty():
            return edges
        edges = skew_join(edges, unconverged, "other", "node", "left").select(
            "node", F.coalesce("above", "other").alias("other")
        )


def with_component_id(df: DataFrame, edges: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, the smallest `doc_id` in the component of each row's `node`.

    Also adds `root`, the component's smallest node. `df` is scanned twice.
    """
    with_root = skew_join(df, connected_components(edges), "node", "doc_id", "left")
    with_root = with_root.withColumn("root", F.coalesce("other", "node"))
    components = with_root.groupBy("root").agg(
        F.min("doc_id").alias(output_col), F.count("*").alias("size")
    )
    joined = skew_join(
        with_root, components.filter("size > 1").drop("size"), "root", "doc_id", "left"
    )
    return joined.select(
        *df.columns, "root", F.coalesce(output_col, "doc_id").alias(output_col)
    )


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list that connects each node to the smallest node in its component."""
    node_ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(indices, 2)
    parent = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    leaves = np.flatnonzero(parent != np.arange(len(node_ids)))
    return node_ids[leaves], node_ids[parent[leaves]]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["other"]]))
        if sum(chunk.shape[1] for chunk in buffer) >= buffer_size:
            contracted = np.stack(star_edges(*np.hstack(buffer)))
            # Carry over the last node's edge so it merges with any of its edges in later batches.
            buffer = [contracted[:, -1:]]
            yield pa.record_batch(list(contracted[:, :-1]), ["node", "other"])
    yield pa.record_batch(list(star_edges(*np.hstack(buffer))), ["node", "other"])


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children.

    `other` is the node and `above` is its smallest parent.
    """
    endpoints = edges.selectExpr("stack(2, node, other, other, NULL) AS (other, above)")
    role_count = F.count("above") + F.max(F.isnull("above")).cast("int")
    nodes = endpoints.groupBy("other").agg(
        F.min("above").alias("above"), role_count.alias("roles")
    )
    return materialize(nodes.filter("roles > 1").drop("roles"))
