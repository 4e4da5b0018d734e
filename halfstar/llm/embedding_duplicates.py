"""Find near-duplicate embeddings by searching robust-pruned proximity graphs on overlapping shards.

Sharding, graph construction and search use vectors quantized to one byte per dimension. A
full-precision vector is shuffled only if it is part of a candidate pair that needs verification.
"""

import logging
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, xxhash64

from halfstar.functions.sql import aliased_columns, number
from halfstar.llm.batches import flatten_lists, list_array, to_padded_matrix
from halfstar.llm.proximity_graph import paired_dots, normalize_rows
from halfstar.llm.shard_graphs import (
    POINT_COLUMNS,
    TILE_KEYS,
    GraphSettings,
    build_graphs,
    search_graphs,
    unpack_bit_matrix,
)
from halfstar.llm.vector_codes import encode_vector
from halfstar.operators.components import connected_components, label_local_components
from halfstar.operators.skew import NO_HOT_KEYS, lookup
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    scratch_scope,
    create_scratch_table,
)

ATTEMPTS = 3
AUDIT_BATCH_ROWS = 1_024
# Cosine distance from a synthetic probe to its source, as a fraction of the threshold distance.
PROBE_DISTANCE_RATIO = 0.95
# Also rejects null elements (array_contains returns null) and zero vectors (ln(0) is null).
CAN_LINK = """vec_id IS NOT NULL AND label IS NOT NULL AND NOT array_contains(vector, float('nan'))
    AND ln(greatest(array_max(vector), -array_min(vector))) < double('inf')"""
# Rows with the same label start in the same cell. A two-part hash identifies each distinct vector.
KEYS = {
    "cell": "xxhash64(label)",
    "point": "xxhash64(1, label, vector)",
    "check": "xxhash64(2, label, vector)",
}
LINK_RESULTS_SCHEMA = "point BIGINT, vec_id BIGINT, n_links BIGINT, n_points BIGINT, probed BOOLEAN, root BIGINT"


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    settings: GraphSettings = GraphSettings(),
    min_recall: float = 0.9,
    audit_rows: int = 1_000,
    max_audit_values: int = 1 << 21,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id``, ``kept`` and two recall metrics.

    Two rows are linked if they have the same label and their cosine similarity, verified in double
    precision, is at least ``threshold``. Identical vectors are indexed once. Links are counted
    within each task, so a group of near-duplicates is never expanded into a table of pairs.

    Recall is audited on a hash sample of about ``audit_rows`` vectors, or fewer if they would
    exceed ``max_audit_values`` elements. ``audited_recall`` is the fraction of the sample's true
    links that were found, measured by brute force against all vectors, or null if there are none.
    ``planted_recall`` does not depend on true links: a synthetic probe is indexed just inside the
    threshold of each sampled vector, and the search is expected to find it. Probes are excluded
    from all other results. If either recall is below ``min_recall``, the search is retried with
    more overlap and a wider beam. The third failed attempt raises ``RuntimeError``.

    A row whose id or label is null, or whose vector is null, zero or has a null or non-finite
    element, has no links and is kept. Shorter vectors are zero-padded. Duplicate rows are linked to
    each other, and rows with the same id belong to the same component. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = vectors.sparkSession
    is_float32 = vectors.select(vector_column).dtypes[0][1] == "array<float>"
    rows = vectors.select(
        col(id_column).cast("long").alias("vec_id"),
        col(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (col(label_column) if label_column else lit(0)).alias("label"),
    )
    valid_rows = rows.filter(CAN_LINK).select("*", *aliased_columns(**KEYS))
    with scratch_scope(spark) as retain:
        points = _distinct_points(valid_rows)
        dim = points.figures["width"]
        n_sampled = min(audit_rows, max_audit_values // dim)
        sampled = points.frame.filter(
            f"pmod(check, {max(points.rows, 1)}) < {n_sampled}"
        )
        sample = create_scratch_table(
            _with_vectors(materialize(sampled[*POINT_COLUMNS, "cell"]), rows)
        )
        probes = materialize(_generate_probes(sample, dim, threshold))
        n_true = _count_true_links(valid_rows, sample.toArrow(), dim, threshold)
        indexed = points.frame.unionByName(probes.frame, allowMissingColumns=True)
        for _ in range(ATTEMPTS):
            with scratch_scope(spark) as retain_pairs:
                graphs = build_graphs(indexed, dim, threshold, settings)
                pairs = retain_pairs(
                    materialize(search_graphs(graphs, dim, threshold, settings.beam))
                )
            links = _verified(pairs.frame, indexed, rows, dim, threshold)
            recalls = _estimate_recalls(
                links.join(sample, POINT_COLUMNS, "left_semi"), n_true, probes.rows
            )
            logging.getLogger(__name__).info("Recall %s with %s", recalls, settings)
            if all(
                recall is None or recall >= min_recall for recall in recalls.values()
            ):
                groups = retain(
                    materialize(_assign_components(rows, points.frame, links))
                ).frame
                return groups.select(
                    "*", *aliased_columns(**{k: number(v) for k, v in recalls.items()})
                )
            settings = replace(
                settings, overlap=settings.overlap + 1, beam=4 * settings.beam
            )
    raise RuntimeError(
        f"The audit found only {recalls}; use larger shards or more overlap"
    )


def _with_vectors(points: WriteResult, rows: DataFrame) -> DataFrame:
    """Left-join ``vector`` onto ``points``, hashing only the rows with a matching id."""
    vectors = (
        lookup(rows, points, ["vec_id"], "left_semi")
        .select(*aliased_columns(point=KEYS["point"]), "vec_id", "vector")
        .dropDuplicates(POINT_COLUMNS)
    )
    return points.frame.join(vectors.hint("merge"), POINT_COLUMNS, "left")


def _distinct_points(valid_rows: DataFrame) -> WriteResult:
    """Deduplicate vectors, returning each one's ``code``, smallest id and number of ``copies``."""
    return materialize(
        valid_rows.withColumn("code", encode_vector("vector"))
        .groupBy("point", "check", "cell", "code")
        .agg(
            *aliased_columns(
                vec_id="min(vec_id)", copies="count(*)", width="max(size(vector))"
            )
        ),
        width="coalesce(max(width), 1)",
    )


def _generate_probes(sample: DataFrame, dim: int, threshold: float) -> DataFrame:
    """Rotate each point in a random direction to make a probe with its id and zero ``copies``."""
    cosine = 1 - PROBE_DISTANCE_RATIO * (1 - threshold)

    def rotate_vectors(points: pa.Array, vectors: pa.Array) -> pa.Array:
        normalized = normalize_rows(_to_scaled_float64(vectors, dim)).astype(float)
        if dim > 1:
            seeds = points.to_numpy().view(np.uint64)
            noise = np.array(
                [np.random.default_rng(seed).normal(size=dim) for seed in seeds]
            )
            noise = normalize_rows(
                noise - normalized * (noise * normalized).sum(axis=1, keepdims=True)
            )
            normalized = cosine * normalized + math.sqrt(1 - cosine**2) * noise
        return list_array(np.arange(len(normalized) + 1) * dim, normalized.ravel())

    vector = arrow_udf(rotate_vectors, "array<double>")("point", "vector")
    vector_type = sample.schema["vector"].dataType
    return sample.withColumns(
        {
            "point": xxhash64("point"),
            "vector": vector.cast(vector_type),
            "copies": expr("0L"),
        }
    ).withColumn("code", encode_vector("vector"))


def _verified(
    pairs: DataFrame, indexed: DataFrame, rows: DataFrame, dim: int, threshold: float
) -> DataFrame:
    """Fetch the vectors of the candidate ``pairs`` and count the verified links in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_links(tile.sort_by("place"), dim, threshold)

    candidates = materialize(
        pairs.groupBy(POINT_COLUMNS).agg(*aliased_columns(cells="collect_set(cell)"))
    )
    points = indexed.selectExpr(*POINT_COLUMNS, "copies", "vector AS planted")
    fetched = _with_vectors(
        materialize(lookup(points, candidates, POINT_COLUMNS, "inner", NO_HOT_KEYS)),
        rows,
    )
    vectors = fetched.withColumn("vector", coalesce("planted", "vector")).drop(
        "planted"
    )
    tiles = pairs.join(vectors.hint("merge"), POINT_COLUMNS)
    return create_scratch_table(
        tiles.groupBy(TILE_KEYS).applyInArrow(verify_tile, LINK_RESULTS_SCHEMA)
    )


def _verify_tile_links(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Return each point's verified link counts and local component root within a tile."""
    vectors = _to_scaled_float64(tile["vector"], dim)
    ids = tile["vec_id"].to_numpy()
    left, right = _assigned_candidate_pairs(tile)
    norms = np.linalg.norm(vectors, axis=1)
    is_link = (
        paired_dots(vectors, vectors, left, right) / (norms[left] * norms[right])
        >= threshold
    )
    left, right, is_real = left[is_link], right[is_link], tile["copies"].to_numpy() > 0
    is_own_probe = (is_real[left] != is_real[right]) & (ids[left] == ids[right])
    probe_found = np.isin(
        np.arange(len(tile)), [left[is_own_probe], right[is_own_probe]]
    )
    left, right = (side[is_real[left] & is_real[right]] for side in (left, right))
    src = np.append(left, right)
    dst = np.append(right, left)
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile))
    return pa.table(
        {
            "point": tile["point"],
            "vec_id": ids,
            "n_links": n_links.astype(np.int64),
            "n_points": np.bincount(src, minlength=len(tile)),
            "probed": probe_found,
            "root": ids[label_local_components(len(tile), left, right)],
        }
    )


def _assigned_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's candidate pairs. Each pair is assigned only to its lowest shared cell."""
    adjacency = unpack_bit_matrix(b"".join(tile["partners"].to_pylist()), len(tile))
    offsets, cells = flatten_lists(tile["cells"])
    row_indices = np.repeat(np.arange(len(tile)), np.diff(offsets))
    for lower_cell in np.unique(cells[cells < tile["cell"][0].as_py()]):
        adjacency[
            np.ix_(row_indices[cells == lower_cell], row_indices[cells == lower_cell])
        ] = False
    return np.nonzero(adjacency)


def _assign_components(
    rows: DataFrame, points: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate link counts and component ids from the distinct points to all input rows."""
    totals = materialize(
        links.groupBy(POINT_COLUMNS).agg(*aliased_columns(n_links="sum(n_links)"))
    )
    linked = materialize(
        lookup(points, totals, POINT_COLUMNS, hot=NO_HOT_KEYS)
        .select(
            "point",
            "check",
            *aliased_columns(first_id="vec_id", n="coalesce(n_links, 0) + copies - 1"),
        )
        .filter("n > 0")
    )
    join_keys = aliased_columns(
        point=f"if({CAN_LINK}, {KEYS['point']}, NULL)", check=KEYS["check"]
    )
    joined = lookup(rows.select("vec_id", *join_keys), linked, ["point", "check"])
    members = create_scratch_table(joined.select("vec_id", "first_id", "n"))
    duplicate_edges = members.filter("first_id IS NOT NULL").select(
        "vec_id", "first_id"
    )
    components = connected_components(
        links.select("vec_id", "root").union(duplicate_edges)
    )
    labels = replace(components, frame=components.frame.toDF("vec_id", "component"))
    return lookup(members, labels, ["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(n, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def _estimate_recalls(
    sample: DataFrame, n_true: int, n_probes: int
) -> dict[str, float | None]:
    """Compute search recall on the sample's true links and on its synthetic probes."""
    n_links_found, n_probes_found = sample.selectExpr(
        "coalesce(sum(n_points), 0)", "count_if(probed)"
    ).first()
    return {
        "audited_recall": min(n_links_found / n_true, 1.0) if n_true > 0 else None,
        "planted_recall": n_probes_found / n_probes if n_probes else None,
    }


def _count_true_links(
    valid_rows: DataFrame, sample: pa.Table, dim: int, threshold: float
) -> int:
    """Count links from the sampled points to all other distinct points by brute force."""

    def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values = _to_scaled_float64(vectors, dim)
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    sample_arrays = (sample["cell"].to_numpy(), to_unit_vectors(sample["vector"]))
    sample_bc = valid_rows.sparkSession.sparkContext.broadcast(sample_arrays)

    def count_matches(cells: pa.Array, vectors: pa.Array) -> pa.Array:
        (sample_cells, sample_vectors), counts = sample_bc.value, np.zeros(
            len(cells), np.int64
        )
        for start in range(0, len(cells), AUDIT_BATCH_ROWS):
            batch = slice(start, start + AUDIT_BATCH_ROWS)
            is_match = to_unit_vectors(vectors[batch]) @ sample_vectors.T >= threshold
            is_match &= cells[batch].to_numpy()[:, None] == sample_cells
            counts[batch] = np.count_nonzero(is_match, axis=1)
        return pa.array(counts)

    match_counts = valid_rows.withColumn(
        "n", arrow_udf(count_matches, "long")("cell", "vector")
    )
    # Drop zero counts with explode, because a filter would make Spark evaluate the UDF twice.
    matched = match_counts.selectExpr(
        "point", "check", "explode(array_remove(array(n), 0)) AS n"
    )
    n_true = matched.distinct().selectExpr("coalesce(sum(n), 0)").first()[0] - len(
        sample
    )
    sample_bc.destroy()
    return n_true


def _to_scaled_float64(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to float64, scaled by powers of two to avoid overflow when squared."""
    values = to_padded_matrix(vectors, dim).astype(float)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
