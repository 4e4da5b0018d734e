"""Test push-based random walks with restart against an exact dense-matrix solution."""

import numpy as np
import pytest

from halfstar.operators.metrics import get_liked_pairs
from halfstar.plans import modelling
from halfstar.plans.inputs import load_history
from tests.support import collect_sorted_rows

LIKES_SCHEMA = "user_id BIGINT, movie_id BIGINT"


def compute_underestimates(neighbours, likes, restart_prob):
    """Return the exact probability minus the estimated probability for each movie pair."""
    (_, user_idx), (movie_ids, movie_idx) = (
        np.unique_inverse(ids) for ids in zip(*likes, strict=True)
    )
    adjacency = np.zeros((len(movie_ids) + user_idx.max() + 1,) * 2)
    adjacency[movie_idx, len(movie_ids) + user_idx] = adjacency[
        len(movie_ids) + user_idx, movie_idx
    ] = 1
    transitions = (1 - restart_prob) * adjacency / adjacency.sum(axis=1, keepdims=True)
    exact = restart_prob * np.linalg.inv(np.eye(len(adjacency)) - transitions)
    source_idx, target_idx = np.searchsorted(
        movie_ids, [neighbours.movie_id, neighbours.neighbour_id]
    )
    return exact[source_idx, target_idx] - neighbours.probability


def test_walk_probabilities_are_within_reported_error_bound(spark, odd_dir):
    neighbours = (
        modelling.walk_based_neighbours(spark, odd_dir)
        .orderBy("movie_id", "place")
        .toPandas()
    )
    errors = compute_underestimates(
        neighbours,
        collect_sorted_rows(get_liked_pairs(load_history(spark, odd_dir))),
        0.3,
    )
    assert errors.between(-1e-12, neighbours.max_error).all()
    assert errors.sum() < neighbours.probability.sum()
    by_movie = neighbours.groupby("movie_id")
    assert (
        neighbours.place == by_movie.cumcount() + 1
    ).all() and neighbours.place.max() == 10
    assert by_movie.similarity.diff().max() < 1e-9
