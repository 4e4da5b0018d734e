"""Sequential pattern mining over rating sessions with PrefixSpan (Pei et al., 2001).

Each iteration extends patterns by one movie. A pattern's *projected database* holds the ratings
after its earliest match in each session. Movies that are infrequent there are also infrequent for
every extension, so they are pruned. Sessions are stored as rows, not arrays, to allow any length.
"""

import functools
import math
from dataclasses import replace

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns, number
from halfstar.operators.feed import merge_sittings, rating_spans
from halfstar.operators.running import compute_running_aggregates
from halfstar.operators.skew import find_hot_keys, lookup
from halfstar.session import compute_bound_partitions
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    drop_scratch_tables,
    scratch_scope,
)

MIN_SHARE = 0.0005
MIN_SESSIONS = 10
MAX_PATTERN_LENGTH = 4
SESSION_KEY = ["user_id", "start_ts"]


def mine_session_patterns(
    ratings: DataFrame,
    min_support: float = MIN_SHARE,
    min_sessions: int = MIN_SESSIONS,
    max_length: int = MAX_PATTERN_LENGTH,
) -> DataFrame:
    """Find frequent sequences of up to ``max_length`` ``movie_ids`` rated within a session.

    Matches may have gaps, and ratings in the same second are unordered. A pattern's session count
    (``n_sittings``) must reach ``min_sessions``, and its ``share`` of all sessions must reach
    ``min_support``. ``confidence`` is the conditional probability of the last movie given the
    prefix. Rows with a null timestamp are excluded.
    """
    if max_length < 1:
        raise ValueError(f"A pattern has at least one movie, not {max_length}")
    with scratch_scope(ratings.sparkSession) as keep:
        sessions = materialize(
            merge_sittings(rating_spans(ratings)).select(SESSION_KEY)
        )
        min_count = max(min_sessions, math.ceil(round(min_support * sessions.rows, 6)))
        initial_cols = aliased_columns(
            prefix="CAST(array() AS ARRAY<BIGINT>)", n_before=number(sessions.rows)
        )
        projected, results, scratch_tables = (
            _assign_sessions(ratings, sessions.frame).select("*", *initial_cols),
            [],
            [],
        )
        for length in range(1, max_length + 1):
            candidates = projected.filter("is_first").groupBy(
                "prefix", "n_before", "movie_id"
            )
            frequent = materialize(candidates.count().filter(f"count >= {min_count}"))
            results.append(frequent.frame)
            if not frequent.rows or length == max_length:
                break
            support_counts = replace(frequent, frame=frequent.frame.drop("n_before"))
            pruned_projection = materialize(
                lookup(projected, support_counts, ["prefix", "movie_id"], "inner")
            )
            drop_scratch_tables(*scratch_tables)
            projected, scratch_tables = _extend_patterns(pruned_projection), [
                pruned_projection
            ]
        patterns = functools.reduce(DataFrame.union, results).selectExpr(
            "array_append(prefix, movie_id) AS movie_ids",
            "count AS n_sittings",
            f"try_divide(count, {sessions.rows}) AS share",
            "count / n_before AS confidence",
        )
        return keep(materialize(patterns)).frame


def _assign_sessions(ratings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Assign each distinct timestamped rating to its session.

    ``before`` is when the user previously rated the movie. A rating is the movie's first occurrence
    after time t unless ``before`` is after t, so sessions can be counted without a distinct count.
    """
    events = materialize(
        ratings.filter("ts IS NOT NULL")["user_id", "movie_id", "ts"].distinct()
    )
    rows = events.frame.selectExpr("*", "true AS is_rating")
    # Emit a marker one second after each rating for the user's next rating of that movie to match.
    markers = events.frame.select(
        "user_id", "movie_id", *aliased_columns(before="ts", ts="ts + 1")
    )
    session_starts = sessions.selectExpr("*", "start_ts AS ts")
    for keys, column, lookup_rows in (
        (["movie_id"], "before", markers),
        ([], "start_ts", session_starts),
    ):
        combined = rows.unionByName(
            lookup_rows.selectExpr("*", "false AS is_rating"), True
        )
        forward_filled = compute_running_aggregates(
            combined, ["user_id", *keys], ["ts", "is_rating"], **{column: "max"}
        )
        rows = materialize(forward_filled.filter("is_rating")).frame
    return rows.selectExpr(
        "* EXCEPT (is_rating)", "(before >= start_ts) IS NOT TRUE AS is_first"
    )


def _extend_patterns(pruned_projection: WriteResult) -> DataFrame:
    """Extend each pattern by one frequent movie and return the new projected databases."""
    join_keys = ["prefix", *SESSION_KEY]
    first_matches = pruned_projection.frame.filter("is_first").select(
        *join_keys,
        *aliased_columns(
            grown="array_append(prefix, movie_id)", n_before="count", matched="ts"
        ),
    )
    rows = pruned_projection.frame.select(*join_keys, "movie_id", "ts", "before")
    if not (hot_keys := find_hot_keys(rows, join_keys)):
        rows = rows.repartition(
            compute_bound_partitions(rows.sparkSession, pruned_projection.rows),
            *join_keys,
        )
    suffixes = lookup(rows, first_matches, join_keys, "inner", hot_keys).filter(
        "ts > matched"
    )
    return suffixes.selectExpr(
        "* EXCEPT (prefix, grown, matched)",
        "grown AS prefix",
        "(before > matched) IS NOT TRUE AS is_first",
    )
