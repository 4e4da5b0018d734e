"""Build pruned proximity graphs on overlapping shards and search them for candidate pairs.

Each built shard is shuffled as a single row holding its codes and bit-packed adjacency matrix. A
search never leaves its shard, so from the union of a point's neighbour lists it can only use edges
with both endpoints in that shard. Only those edges are exchanged between shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import list_array, lengths_to_offsets, concat_ranges
from halfstar.llm.cluster_shards import cluster_shards
from halfstar.llm.proximity_graph import medoid, pruned_neighbours, range_search
from halfstar.llm.vector_codes import decode, max_angular_error

# Graph search runs in single precision, so it accepts pairs up to this far below the threshold.
WALK_SLACK = 1e-4
POINT_COLUMNS = ["point", "vec_id"]
SHARD_KEYS = ["cell", "part", "n_parts"]
TILE_KEYS = ["cell", "searched", "asking"]

ID_LIST_TYPE = pa.list_(pa.int64())
GRAPH_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "part": pa.int32(),
        "n_parts": pa.int64(),
        "point": ID_LIST_TYPE,
        "vec_id": ID_LIST_TYPE,
        "code": pa.list_(pa.binary()),
        "adjacency": pa.binary(),
        "lent_edges": ID_LIST_TYPE,
    }
)
CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys([*TILE_KEYS, *POINT_COLUMNS, "place"], pa.int64())
    | {"partners": pa.binary()}
)


@dataclass(frozen=True)
class GraphSettings:
    """Shard size and overlap, pruning candidate counts and relaxation factor, and beam width."""

    shard_rows: int = 1_024
    overlap: int = 2
    n_near: int = 24
    n_far: int = 8
    alpha: float = 1.2
    beam: int = 12


def build_graphs(
    points: DataFrame, width: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return a graph row per shard of the encoded points, plus rows of edges from other shards."""

    def build_graph(shard: pa.Table) -> pa.Table:
        return build_shard_graph(
            shard.sort_by("point").combine_chunks(), width, settings
        )

    radius = math.sqrt(2 - 2 * threshold)
    encoded_points = points.select(*POINT_COLUMNS, "cell", "code")
    return (
        cluster_shards(
            encoded_points, width, radius, settings.shard_rows, settings.overlap
        )
        .groupBy(*POINT_COLUMNS, "code")
        .agg(*aliased_columns(shards=f"collect_list(struct({', '.join(SHARD_KEYS)}))"))
        .selectExpr("*", "inline(shards)")
        .groupBy("cell", "part")
        .applyInArrow(build_graph, from_arrow_schema(GRAPH_SCHEMA))
    )


def search_graphs(
    graphs: DataFrame, width: int, threshold: float, beam_width: int
) -> DataFrame:
    """Query each shard's graph with its own points and those of each later part of its cell.

    Returns the candidate points of each tile, identified by ``TILE_KEYS``. ``place`` is a point's
    index among the tile's candidates, and ``partners`` is a bitmap of the indices it is paired
    with. Each pair is recorded on only one of its endpoints.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, width, threshold, beam_width)

    return (
        graphs.selectExpr("*", "explode(sequence(0, n_parts - 1)) AS other")
        .selectExpr(
            "*", "least(part, other) AS searched", "greatest(part, other) AS asking"
        )
        .where("lent_edges IS NULL OR part = searched")
        .groupBy(TILE_KEYS)
        .applyInArrow(search_tile, from_arrow_schema(CANDIDATE_SCHEMA))
    )


def unpack_bit_matrix(packed: bytes, n_rows: int) -> np.ndarray:
    """Unpack a square boolean matrix from consecutive bit-packed rows."""
    rows = np.frombuffer(packed, np.uint8).reshape(n_rows, -1)
    return np.unpackbits(rows, axis=1, count=n_rows).view(bool)


def build_shard_graph(shard: pa.Table, width: int, settings: GraphSettings) -> pa.Table:
    """Return a shard's graph row and the edges it shares with others. Points must be sorted."""
    unit_vectors = decode(shard["code"], width)
    sources, targets = pruned_neighbours(
        unit_vectors, settings.n_near, settings.n_far, settings.alpha
    )
    adjacency = np.zeros((len(shard), len(shard)), bool)
    adjacency[sources, targets] = True
    offsets = np.array([0, len(shard)])
    graph_row = {name: shard[name][:1] for name in SHARD_KEYS}
    graph_row |= {
        name: list_array(offsets, shard[name].chunk(0))
        for name in (*POINT_COLUMNS, "code")
    }
    graph_row["adjacency"] = [np.packbits(adjacency, axis=1).tobytes()]
    tables = [pa.table(graph_row), _shared_edges(shard, sources, targets)]
    return pa.concat_tables(tables, promote_options="default").cast(GRAPH_SCHEMA)


def _shared_edges(
    shard: pa.Table, sources: np.ndarray, targets: np.ndarray
) -> pa.Table:
    """Return a row of endpoint pairs for each other shard containing both endpoints of an edge."""
    memberships = pa.Table.from_struct_array(pc.list_flatten(shard["shards"]))
    point_indices = pc.list_parent_indices(shard["shards"]).to_numpy()
    cells = memberships["cell"].to_numpy()
    parts = memberships["part"].to_numpy()
    keys = np.unique_inverse(cells).inverse_indices * (parts.max() + 1) + parts
    _, first_rows, shard_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    contains_point = np.zeros((len(first_rows), len(shard)), bool)
    contains_point[shard_indices, point_indices] = True

    external_rows = np.flatnonzero(cells != shard["cell"][0].as_py())
    external_rows = external_rows[
        np.argsort(shard_indices[external_rows], kind="stable")
    ]
    degrees = np.bincount(sources, minlength=len(shard))
    edges = concat_ranges(
        lengths_to_offsets(degrees)[point_indices[external_rows]],
        degrees[point_indices[external_rows]],
    )
    destination_shards = np.repeat(
        shard_indices[external_rows], degrees[point_indices[external_rows]]
    )
    is_shared = contains_point[destination_shards, targets[edges]]
    destination_shards, n_edges = np.unique_counts(destination_shards[is_shared])
    endpoints = np.column_stack([sources, targets])[edges[is_shared]].ravel()
    shared_edges = list_array(
        lengths_to_offsets(2 * n_edges), shard["point"].to_numpy()[endpoints]
    )
    return memberships.take(first_rows[destination_shards]).append_column(
        "lent_edges", shared_edges
    )


def _search_tile(
    tile: pa.Table, width: int, threshold: float, beam_width: int
) -> pa.Table:
    """Return the points of candidate pairs found by searching from the searched shard's medoid."""
    shards = tile.filter(tile["lent_edges"].is_null()).sort_by("part")
    if len(shards) < len({tile["searched"][0], tile["asking"][0]}):
        return CANDIDATE_SCHEMA.empty_table()
    points = pa.table(
        {name: pc.list_flatten(shards[name]) for name in (*POINT_COLUMNS, "code")}
    )
    unit_vectors = decode(points["code"], width)
    n_nodes = len(shards["point"][0])
    first_query = len(points) - len(shards["point"][-1])

    adjacency = unpack_bit_matrix(shards["adjacency"][0].as_py(), n_nodes)
    shared_edges = pc.list_flatten(tile["lent_edges"]).to_numpy()
    endpoints = np.searchsorted(points["point"].to_numpy()[:n_nodes], shared_edges)
    adjacency[endpoints[::2], endpoints[1::2]] = True
    entry_points = np.zeros((len(points) - first_query, n_nodes), bool)
    entry_points[:, medoid(unit_vectors[:n_nodes])] = True
    min_similarity = (
        math.cos(
            min(math.acos(threshold) + 2 * max_angular_error(unit_vectors), math.pi)
        )
        - WALK_SLACK
    )
    matches = np.zeros((len(points), len(points)), bool)
    matches[first_query:, :n_nodes] = range_search(
        adjacency | adjacency.T,
        unit_vectors[:n_nodes],
        unit_vectors[first_query:],
        entry_points,
        min_similarity,
        beam_width,
    )

    np.fill_diagonal(matches, False)
    matched_indices = np.flatnonzero(matches.any(axis=0) | matches.any(axis=1))
    matches = matches[np.ix_(matched_indices, matched_indices)]
    columns = {
        name: pa.repeat(tile[name][0], len(matched_indices)) for name in TILE_KEYS
    }
    columns |= {name: points[name].take(matched_indices) for name in POINT_COLUMNS}
    match_bitmaps = [
        row.tobytes() for row in np.packbits(np.triu(matches | matches.T), axis=1)
    ]
    return pa.table(
        columns | {"place": np.arange(len(matched_indices)), "partners": match_bitmaps},
        CANDIDATE_SCHEMA,
    )
