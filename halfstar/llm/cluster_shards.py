"""Shard vectors into overlapping clusters, hash-partitioning any that are too large for a task."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.llm.batches import list_array
from halfstar.llm.proximity_graph import normalize_rows
from halfstar.llm.vector_codes import decode
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import materialize, create_scratch_table

MAX_CENTROIDS = 256
SAMPLE_ROWS = 8_192
ROWS_PER_ASSIGNMENT = 8_192
LLOYD_STEPS = 6
# A cluster with more than this fraction of its parent's rows is too dense for k-means to split.
MAX_SHARE_OF_PARENT = 0.75


def cluster_shards(
    points_df: DataFrame, dim: int, radius: float, shard_rows: int, overlap: int
) -> DataFrame:
    """Return one row per point and assigned shard, with ``cell``, ``part`` and the cell's ``n_parts``.

    ``points_df`` has a ``point`` hash, its encoded vector ``code`` and its initial ``cell``. Cells
    larger than ``shard_rows`` are split recursively by k-means on a sample of about 8,192 points.
    Each point is assigned to up to ``overlap`` nearest centroids whose regions are within
    ``radius`` of it.
    """
    members_df = points_df.selectExpr("*", "double('inf') AS n_above")
    shard_dfs = []
    while True:
        should_split = f"count(*) > {shard_rows} AND count(*) <= {MAX_SHARE_OF_PARENT} * max(n_above)"
        cell_stats = materialize(
            members_df.groupBy("cell").agg(
                *aliased_columns(n_rows="count(*)", divides=should_split)
            ),
            n_dividing="count_if(divides)",
        )
        with_stats_df = lookup(members_df, cell_stats, ["cell"], "inner")
        n_parts = f"ceil(n_rows / {shard_rows})"
        part_columns = aliased_columns(part=bucket(n_parts, "point"), n_parts=n_parts)
        shard_dfs.append(
            with_stats_df.filter("NOT divides").select(
                *points_df.columns, *part_columns
            )
        )
        if not cell_stats.figures["n_dividing"]:
            return functools.reduce(DataFrame.union, shard_dfs)
        to_split_df = with_stats_df.filter("divides").select(
            *points_df.columns, "n_rows"
        )
        members_df = _split_cells(to_split_df, dim, radius, shard_rows, overlap)


def _split_cells(
    df: DataFrame, dim: int, radius: float, shard_rows: int, overlap: int
) -> DataFrame:
    def fit(sample: pa.Table) -> pa.Table:
        n_centroids = min(
            MAX_CENTROIDS, 2 * overlap * -(-sample["n_rows"][0].as_py() // shard_rows)
        )
        centroids = _fit_centroids(
            decode(sample.sort_by("point")["code"], dim), n_centroids, radius
        )
        flat_centroids = list_array(np.array([0, centroids.size]), centroids.ravel())
        return (
            sample.select(["cell", "n_rows"])
            .slice(0, 1)
            .append_column("centres", flat_centroids)
        )

    def assign(batch: pa.Table, centroid_table: pa.Table) -> pa.Table:
        centroids = centroid_table["centres"][0].values.to_numpy().reshape(-1, dim)
        row_indexes, centroid_ids = _assign_to_centroids(
            decode(batch["code"], dim), centroids, overlap, radius
        )
        return (
            batch.drop_columns("lot")
            .take(row_indexes)
            .append_column("centre", pa.array(centroid_ids))
        )

    n_buckets = f"ceil(n_rows / {ROWS_PER_ASSIGNMENT})"
    grouped_sample = df.filter(
        f"pmod(xxhash64(point, cell), n_rows) < {SAMPLE_ROWS}"
    ).groupBy("cell")
    centroids_df = create_scratch_table(
        grouped_sample.applyInArrow(fit, "cell LONG, n_rows LONG, centres ARRAY<FLOAT>")
    )
    replicated_df = centroids_df.selectExpr(
        "*", f"explode(sequence(0, CAST({n_buckets} AS INT) - 1)) AS lot"
    )
    salted_groups = df.selectExpr("*", f"{bucket(n_buckets, 'point')} AS lot").groupBy(
        "cell", "lot"
    )
    return create_scratch_table(
        salted_groups.cogroup(replicated_df.groupBy("cell", "lot"))
        .applyInArrow(assign, df.schema.toNullable().add("centre", "long"))
        .withColumn("cell", xxhash64("cell", "centre"))
        .selectExpr("* EXCEPT (centre, n_rows)", "n_rows AS n_above")
    )


def _fit_centroids(sample: np.ndarray, n_centroids: int, radius: float) -> np.ndarray:
    """Run spherical k-means, merging close centroids to avoid splitting near-duplicate groups."""
    centroids = sample[:n_centroids]
    for _ in range(LLOYD_STEPS):
        membership = (sample @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        centroids = normalize_rows(
            membership.astype(np.float32) @ sample + 1e-3 * centroids
        )
        is_close = 2 - 2 * centroids @ centroids.T < (2 * radius) ** 2
        centroids = centroids[~np.tril(is_close, -1).any(axis=1)]
    return centroids


def _assign_to_centroids(
    points: np.ndarray, centroids: np.ndarray, overlap: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired point and centroid indexes for up to ``overlap`` nearest centroids per point.

    A centroid is included if its boundary with the nearest one is within ``radius`` of the point.
    """
    cosines = points @ centroids.T
    nearest_ids = np.argsort(-cosines, axis=1, kind="stable")[:, :overlap]
    nearest_cosines = np.take_along_axis(cosines, nearest_ids, 1)
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
        nearest_ids[:, :1], nearest_ids
    ]
    is_near = nearest_cosines[:, :1] - nearest_cosines <= radius * centroid_distances
    return np.nonzero(is_near)[0], nearest_ids[is_near]
