"""Tests for lockstep group detection against a pure-Python graph peeling reference."""

import itertools
import random
from collections import Counter

import pytest

from halfstar.operators.lockstep import find_lockstep_groups
from halfstar.plans import exploration
from halfstar.sources.tables import RATING_SCHEMA, read_table
from tests.support import make_dataframe, collect_sorted_rows

SECONDS_PER_DAY = 86_400


def reference_groups(rows, min_users, min_events):
    edges = {
        (user, (movie, ts // SECONDS_PER_DAY))
        for user, movie, _, ts in rows
        if ts is not None
    }
    initial_degree = Counter(user for user, _ in edges)
    prev_edges = None
    while edges != prev_edges:
        degree, prev_edges = Counter(itertools.chain(*edges)), edges
        eligible_users = {
            u
            for u, n in initial_degree.items()
            if degree[u] >= min_events and degree[u] / n >= 0.2
        }
        edges = {
            (u, e) for u, e in edges if u in eligible_users and degree[e] >= min_users
        }
    while edges:
        users, component_edges = {min(edges)[0]}, None
        while component_edges != (
            component_edges := {edge for edge in edges if edge[0] in users}
        ):
            events = {event for _, event in component_edges}
            users = {user for user, event in edges if event in events}
        edges -= component_edges
        group_stats = (
            len(users),
            len(events),
            len(component_edges) / len(users) / len(events),
        )
        yield from (
            (u, min(users), *group_stats, degree[u], degree[u] / initial_degree[u])
            for u in users
        )


def test_detects_injected_group_in_noise_and_prunes_chain(spark, as_if_huge):
    rng = random.Random(5)
    noise = [
        (rng.randrange(300), rng.randrange(40), rng.randrange(90)) for _ in range(3_000)
    ]
    hot_event = [(user, 99, 0) for user in range(1_500)]
    injected_group = [
        (user, movie, -movie) for user in range(50, 56) for movie in range(1, 9)
    ][1:]
    chain = [(2**40 + n + k, 200 + n, 5) for n in range(6) for k in range(4)]
    rows = [
        (u, m, None, day * SECONDS_PER_DAY + u % SECONDS_PER_DAY)
        for u, m, day in noise + hot_event + injected_group * 2 + chain
    ]
    rows += [(user, movie, 3.0, None) for user in range(5) for movie in range(9)]
    actual = collect_sorted_rows(
        find_lockstep_groups(make_dataframe(spark, rows, RATING_SCHEMA), 3, 4)
    )
    assert actual == sorted(reference_groups(rows, 3, 4))
    assert [row[:4] for row in actual] == [(user, 50, 6, 9) for user in range(50, 56)]


def test_job_matches_reference_implementation(spark, medium_dir):
    expected = sorted(
        reference_groups(read_table(spark, medium_dir, "ratings").collect(), 2, 5)
    )
    assert len({row[1] for row in expected}) > 1
    assert (
        collect_sorted_rows(exploration.lockstep_rating_groups(spark, medium_dir))
        == expected
    )


def test_handles_empty_input_and_rejects_min_users_below_two(spark):
    assert find_lockstep_groups(make_dataframe(spark, [], RATING_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="two users"):
        find_lockstep_groups(make_dataframe(spark, [], RATING_SCHEMA), min_users=1)
