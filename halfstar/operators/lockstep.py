"""Detect groups of users who rate the same movies on the same days, as paid or bot accounts do.

An *event* is a (movie, UTC day) pair. Low-degree users and events are iteratively pruned from the
bipartite user-event graph, as in k-core decomposition. The groups are the connected components of
the remaining core. No step enumerates all user pairs, so the cost of an event is linear in its row
count, even if a million users share it.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.functions.sql import aliased_columns, number
from halfstar.operators.components import connected_components
from halfstar.operators.skew import lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    drop_scratch_tables,
    scratch_scope,
    create_scratch_table,
)

MIN_USERS = 2
MIN_EVENTS = 5
MIN_SHARE = 0.2
USER, EVENT = ["user_id"], ["movie_id", "day"]


def find_lockstep_groups(
    ratings: DataFrame,
    min_users: int = MIN_USERS,
    min_events: int = MIN_EVENTS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Find the largest set of users who each have ``min_events`` or more shared events.

    An event is shared if at least ``min_users`` of the set took part. Very active users overlap by
    chance, so shared events must also make up at least ``min_share`` of each user's events.

    Returns one row per user with ``group_id`` (the group's smallest user id); the group's
    ``n_users``, ``n_events`` and ``density`` (1 if every user took part in every event); and the
    user's ``n_shared`` events and their ``share`` of the user's total. Rows with a null timestamp
    are excluded, and each user counts once per event.
    """
    if min_users < 2 or min_events < 1:
        raise ValueError("A group needs at least two users and one event")
    timestamped = ratings.filter("ts IS NOT NULL")
    events = timestamped.select(
        "user_id", "movie_id", *aliased_columns(day=f"floor(ts / {SECONDS_PER_DAY})")
    )
    with scratch_scope(ratings.sparkSession) as retain:
        edges = create_scratch_table(events.distinct())
        user_degrees = materialize(
            edges.groupBy(USER).agg(*aliased_columns(n_own="count(*)"))
        )
        user_condition = (
            f"count >= {min_events} AND count / n_own >= {number(min_share)}"
        )
        candidate_edges = materialize(
            lookup(edges, user_degrees, USER).filter(f"n_own >= {min_events}")
        )
        core_edges = create_scratch_table(
            _with_group_ids(
                _prune_to_core(
                    candidate_edges, user_condition, f"count >= {min_users}"
                ).frame
            )
        )
        members = core_edges.groupBy("user_id", "group_id", "n_own").agg(
            *aliased_columns(n_shared="count(*)")
        )
        group_aggregates = aliased_columns(
            n_users="count(DISTINCT user_id)",
            n_events="count_if(user_id = first)",
            density="count(*) / count(DISTINCT user_id) / count_if(user_id = first)",
        )
        member_stats = lookup(
            members,
            materialize(core_edges.groupBy("group_id").agg(*group_aggregates)),
            ["group_id"],
        )
        result = member_stats.selectExpr(
            "user_id",
            "* EXCEPT (user_id, n_own, n_shared)",
            "n_shared",
            "n_shared / n_own share",
        )
        return retain(materialize(result)).frame


def _prune_to_core(
    edges: WriteResult, user_condition: str, event_condition: str
) -> WriteResult:
    """Prune users and events by degree (``count``). Each iteration reads only remaining edges."""

    def filter_by_degree(
        keys: list[str], condition: str, *extra_columns: str
    ) -> WriteResult:
        return materialize(
            edges.frame.groupBy(*keys, *extra_columns).count().filter(condition)[keys]
        )

    while True:
        users, events = run_concurrently(
            edges.frame.sparkSession,
            lambda: filter_by_degree(USER, user_condition, "n_own"),
            lambda: filter_by_degree(EVENT, event_condition),
        )
        user_edges = lookup(edges.frame, users, USER, "left_semi")
        remaining_edges = materialize(
            lookup(user_edges, events, EVENT, "left_semi", like=edges.frame)
        )
        logging.getLogger(__name__).info(
            "Peeled %d edges down to %d", edges.rows, remaining_edges.rows
        )
        drop_scratch_tables(users, events, edges)
        if remaining_edges.rows in (0, edges.rows):
            return remaining_edges
        edges = remaining_edges


def _with_group_ids(core_edges: DataFrame) -> DataFrame:
    """Link users to each event's smallest user id (``first``) and add the component ``group_id``."""
    first_users = materialize(
        core_edges.groupBy(EVENT).agg(*aliased_columns(first="min(user_id)"))
    )
    user_links = create_scratch_table(lookup(core_edges, first_users, EVENT))
    components = connected_components(
        user_links.selectExpr("bigint(user_id)", "bigint(first)")
    )
    groups = replace(components, frame=components.frame.toDF("user_id", "component"))
    return lookup(user_links, groups, USER).selectExpr(
        "*", "coalesce(component, user_id) AS group_id"
    )
