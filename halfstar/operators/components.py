"""Connected components of a graph whose edges do not fit on one machine."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.operators.skew import lookup
from halfstar.session import register_module_by_value
from halfstar.sources.scratch import WriteResult, materialize

register_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000
STAR_EDGE_SCHEMA = "node BIGINT, component BIGINT"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> WriteResult:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two BIGINT columns. Each iteration contracts bounded shards of the edges to
    star graphs and then applies pointer jumping, until only disjoint stars remain.
    """
    # Contract each input batch first, so a high-degree node shuffles at most one edge per batch.
    star_edges = materialize(
        edges.mapInArrow(
            lambda batches: map(_contract_to_stars, batches), STAR_EDGE_SCHEMA
        )
    )
    while star_edges.rows:
        n_shards = math.ceil(star_edges.rows / edges_per_task)
        shards = star_edges.frame.selectExpr(
            "*", f"{bucket(n_shards, 'node')} AS shard"
        )
        star_edges = materialize(
            shards.groupBy("shard").applyInArrow(_contract_shard, STAR_EDGE_SCHEMA)
        )
        if n_shards == 1:
            break
        parents = materialize(
            star_edges.frame.groupBy("node").agg(
                *aliased_columns(component="min(component)")
            )
        )
        grandparents = replace(parents, frame=parents.frame.toDF("component", "above"))
        compressed = materialize(
            lookup(star_edges.frame, grandparents, ["component"])
            .groupBy("node", *aliased_columns(component="coalesce(above, component)"))
            .agg(*aliased_columns(moved="count(above)")),
            moved="sum(moved)",
        )
        if compressed.rows == parents.rows and not compressed.figures["moved"]:
            return parents
        star_edges = replace(compressed, frame=compressed.frame.drop("moved"))
    return star_edges


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with their component's smallest node, within one task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_to_stars(edges: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges.column(0).to_numpy(), edges.column(1).to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    components = nodes[label_local_components(len(nodes), *np.split(node_indices, 2))]
    is_leaf = nodes != components
    return pa.record_batch({"node": nodes[is_leaf], "component": components[is_leaf]})


def _contract_shard(edges: pa.Table) -> pa.Table:
    return pa.table(_contract_to_stars(edges))
