"""Tests for exact top-k search against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from halfstar.llm import kd_tree
from halfstar.llm.kd_tree import HIGHEST, LOWEST, KdTree
from halfstar.llm.search import quantise, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(rows, k):
    valid_rows = [
        (i, v) for i, v in rows if i is not None and v is not None and None not in v
    ]
    expected = []
    for query_id, query in sorted(dict(sorted(valid_rows, reverse=True)).items()):
        scores = [
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in valid_rows
            if i != query_id
        ]
        best = sorted((-min(max(score, LOWEST), HIGHEST), i) for score, i in scores)[:k]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(best, 1)
        ]
    return expected


@pytest.mark.parametrize("shard_rows", [10_000, 12])
def test_top_k_matches_brute_force(spark, shard_rows):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (200, 4)).tolist()))
    rows += [(200 + i, [3, 3, 3, 3]) for i in range(100)]
    rows += [
        rows[5],
        (6, [9, 9]),
        (None, [5] * 4),
        (301, None),
        (302, [1, None]),
        (303, []),
    ]
    rows += [(304, [2**40, 1, 0, 0, 7]), (305, [2**40 + 1, 3])]
    rows += [(306, [-(2**62), 1]), (307, [2**20 + 1])]
    vectors = with_conflicting_columns(
        make_dataframe(spark, rows, VECTORS_SCHEMA), "id", "shard", "rank"
    )
    result = top_k(
        vectors, vectors, 7, shard_rows=shard_rows, block_rows=200, leaf_size=3
    )
    assert collect_sorted_rows(result) == brute_force_top_k(rows, 7)


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [-4])]])
def test_handles_fewer_than_k_rows(spark, rows):
    vectors = make_dataframe(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_rows(top_k(vectors, vectors)) == brute_force_top_k(rows, 10)


def test_quantise_floors_and_maps_non_finite_values_to_null(spark):
    vectors = make_dataframe(
        spark, [([-0.0001, 0.5, None, np.nan, -np.inf],)], "v ARRAY<FLOAT>"
    )
    assert vectors.select(quantise(col("v"), 1024)).first()[0] == [
        -1,
        512,
        None,
        None,
        None,
    ]


@pytest.fixture
def scored(monkeypatch):
    """Record the size of each leaf scanned during a search."""
    leaf_sizes = []

    def products_spy(queries, members, reach):
        leaf_sizes.append(len(members))
        return queries @ members.T

    monkeypatch.setattr(kd_tree, "_products", products_spy)
    return leaf_sizes


def test_bounding_boxes_and_score_threshold_prune_leaves(scored):
    points = np.random.default_rng(2).integers(-1000, 1000, (4096, 3))
    tree = KdTree(np.arange(4096), points, 16)
    query = np.array([[5, -2, 1]])
    _, _, scores = tree.search(np.array([-1]), query, 3, np.array([LOWEST]))
    assert scores.tolist() == sorted(points @ query[0])[:-4:-1]
    assert sum(scored) < 200
    scored.clear()
    assert (
        not len(tree.search(np.array([-1]), query, 3, np.array([8_001]))[0])
        and not scored
    )


def test_scans_only_first_leaf_of_duplicate_vectors(scored):
    tree = KdTree(
        np.random.default_rng(3).permutation(4096) + 100, np.full((4096, 3), 2), 16
    )
    search_args = (np.array([101]), np.array([[2, 2, 2]]), 3)
    assert tree.search(*search_args, np.array([LOWEST]))[1].tolist() == [100, 102, 103]
    assert scored == [16]
    assert not len(tree.search(*search_args, np.array([12]), np.array([99]))[1])
    assert scored == [16]


@settings(max_examples=300, deadline=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 30), *[st.integers(-2, 2)] * 2), min_size=1),
    floor=st.tuples(st.integers(-9, 5), st.integers(0, 30)),
    k=st.integers(1, 4),
)
def test_pruning_preserves_tie_break_by_smallest_id(rows, floor, k):
    ids = np.array(rows)[:, 0]
    points = np.array(rows)[:, 1:]
    min_scores, tie_break_ids = (np.full(len(ids), value) for value in floor)
    expected = []
    for query_id, query in zip(ids, points):
        ranked = sorted(
            (-score, i) for score, i in zip(points @ query, ids) if i != query_id
        )
        expected += [
            (query_id, i, -s) for s, i in ranked[:k] if (s, i) <= (-floor[0], floor[1])
        ]
    assert (
        list(
            zip(
                *KdTree(ids, points, 2).search(
                    ids, points, k, min_scores, tie_break_ids
                )
            )
        )
        == expected
    )
