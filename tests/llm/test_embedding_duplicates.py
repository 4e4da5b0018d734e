"""Tests for graph-based near-duplicate detection against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.embedding_duplicates import embedding_duplicates
from halfstar.llm.proximity_graph import (
    medoid,
    pruned_neighbours,
    range_search,
    normalize_rows,
)
from halfstar.llm.shard_graphs import (
    GraphSettings,
    build_shard_graph,
    unpack_bit_matrix,
)
from halfstar.llm.vector_codes import decode, encode, max_angular_error
from tests.llm.support import (
    reference_components,
    sort_nulls_first,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def clumped(n_centres, n_duplicates, n_hot):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.normal(size=(n_centres, 32)))
    centre_ids = [
        *range(n_centres),
        *rng.integers(n_centres, size=n_duplicates),
        *[0] * n_hot,
    ]
    vectors = centres[centre_ids] + rng.normal(scale=0.022, size=(len(centre_ids), 32))
    return (
        vectors * rng.uniform(0.5, 2, (len(centre_ids), 1)),
        rng.integers(5, size=len(centre_ids)) // 4,
    )


def reference_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def run(spark, vectors, labels, **options):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = embedding_duplicates(
        make_dataframe(spark, rows, EMBEDDINGS_SCHEMA), **options
    )
    return result.orderBy("vec_id").toPandas()


def test_high_recall_without_false_positives_when_cluster_exceeds_shard_size(spark):
    vectors, labels = clumped(700, 300, 500)
    adjacency = reference_adjacency(vectors, labels)
    result = run(
        spark, vectors, labels, settings=GraphSettings(shard_rows=160), audit_rows=1_500
    )
    components = np.array(
        [
            *reference_components(
                range(len(adjacency)), zip(*np.nonzero(adjacency))
            ).values()
        ]
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.audited_recall[0] == pytest.approx(
        result.n_links.sum() / adjacency.sum()
    )
    assert result.audited_recall[0] > 0.99
    assert (components[result.component_id] == components).all()
    assert (result.component_id == components).mean() > 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_failed_recall_audit_widens_search(spark, caplog):
    vectors, labels = clumped(300, 300, 0)
    caplog.set_level("INFO", "halfstar")
    result = run(
        spark, vectors, labels, settings=GraphSettings(200, overlap=1), min_recall=0.999
    )
    assert caplog.text.count("Recall") > 1
    assert result.n_links.sum() >= 0.999 * reference_adjacency(vectors, labels).sum()


def test_synthetic_probes_detect_low_recall_when_input_has_no_duplicates(spark, caplog):
    vectors, labels = clumped(600, 0, 0)
    caplog.set_level("INFO", "halfstar")
    options = {
        "settings": GraphSettings(100, overlap=1),
        "min_recall": 0.99,
        "audit_rows": 200,
    }
    result = run(spark, vectors, labels, **options)
    assert caplog.text.count("Recall") > 1 and result.planted_recall[0] >= 0.99
    assert (
        result.kept.all()
        and not result.n_links.any()
        and result.audited_recall.isna().all()
    )


def test_handles_edge_case_rows(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 0.0],
    ]
    rows = [(1, [1.0, 0.0], 1)] * 2 + [
        (2, [1.0, 0.0], 1),
        (3, [5.0], 1),
        (4, [1.0, 0.0], 2),
    ]
    rows += [(5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows += [(None, [1.0, 0.0], 1), (7, [1.0, 0.21], 1)]
    rows += [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    df = with_conflicting_columns(
        make_dataframe(spark, rows, EMBEDDINGS_SCHEMA), "point", "cell"
    )
    expected = [
        (i, 3, 1, i == 1) if i in (1, 2, 3) else (i, 0, i, True) for i, _, _ in rows
    ]
    result = embedding_duplicates(df).drop("audited_recall", "planted_recall")
    assert collect_sorted_rows(result) == sort_nulls_first(expected)


def test_classifies_pairs_within_quantization_error_of_threshold(spark):
    rng = np.random.default_rng(5)
    bases = np.linalg.qr(rng.normal(size=(100, 32, 2))).Q
    cosines = 0.98 + np.tile([1e-9, -1e-9], 50)[:, None]
    rotated = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    result = run(
        spark, np.vstack([bases[..., 0] * 1e200, rotated * 1e-200]), np.zeros(200, int)
    )
    assert result.n_links.tolist() == [1, 0] * 100


@pytest.mark.parametrize("width", [1, 3, 64, 1_000])
def test_quantization_error_is_within_angular_bound(width):
    vectors = np.random.default_rng(width).standard_cauchy((200, width))
    decoded = decode(encode(pa.array(vectors.tolist())), width)
    assert np.linalg.norm(
        decoded - normalize_rows(vectors), axis=1
    ).max() <= max_angular_error(decoded)


def test_shard_shares_exactly_the_edges_with_both_endpoints_in_another_shard():
    vectors, _ = clumped(90, 0, 0)
    shard_keys = [
        [(0, 0, 1), (-7, n % 2, 2), (1 + n % 5, 0, 1)][: 1 + n % 3] for n in range(90)
    ]
    shard = {
        "cell": [0] * 90,
        "part": pa.array([0] * 90, pa.int32()),
        "n_parts": [1] * 90,
    }
    shard["shards"] = pa.array(shard_keys, pa.list_(pa.struct(pa.table(shard).schema)))
    shard |= {
        "point": range(90),
        "vec_id": range(90),
        "code": encode(pa.array(vectors.tolist())),
    }
    graph_row, *shared_rows = build_shard_graph(
        pa.table(shard), 32, GraphSettings()
    ).to_pylist()
    edges = np.argwhere(unpack_bit_matrix(graph_row["adjacency"], 90))
    expected = {
        (*key[:2], a, b)
        for a, b in edges
        for key in shard_keys[a][1:]
        if key in shard_keys[b]
    }
    shared_edges = (
        (row, np.reshape(row["lent_edges"], (-1, 2))) for row in shared_rows
    )
    assert {
        (row["cell"], row["part"], *edge)
        for row, row_edges in shared_edges
        for edge in row_edges
    } == expected
    assert expected


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(make_dataframe(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_pruning_drops_edges_occluded_by_closer_neighbour():
    angles = np.linspace(0, 0.5, 30)
    arc = np.column_stack([np.cos(angles), np.sin(angles)])
    sources, targets = pruned_neighbours(arc, 29, 0, 1.0)
    assert set(np.abs(sources - targets)) == {1}


def test_range_search_has_high_recall_with_medoid_as_only_entry_point():
    vectors, _ = clumped(500, 200, 0)
    unit_vectors = normalize_rows(vectors)
    adjacency = np.zeros((700, 700), bool)
    entry_points = np.zeros((700, 700), bool)
    adjacency[pruned_neighbours(unit_vectors, 24, 8, 1.2)] = True
    entry_points[:, medoid(unit_vectors)] = True
    result = range_search(
        adjacency | adjacency.T, unit_vectors, unit_vectors, entry_points, 0.98, 12
    )
    assert result[unit_vectors @ unit_vectors.T >= 0.98].mean() > 0.98
