"""Streaming materialized views, each defined by a batch transform, a merge and a final query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import utc_date
from halfstar.functions.sql import aliased_columns, number
from halfstar.functions.stars import on_scale
from halfstar.models.bias import BiasModel
from halfstar.models.recipes import FINAL, TARGET_RMSE
from halfstar.operators import feed
from halfstar.operators.metrics import SQUARED_ERROR
from halfstar.operators.profiles import bulk_days
from halfstar.operators.upserts import UpsertTable
from halfstar.sources.scratch import create_scratch_table
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming.events import deduplicate_events, start_upserts

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamingView:
    """A materialized view that is incrementally updated from a stream.

    ``to_changes`` converts a batch to change rows, ``merge`` reduces them by ``keys``, and
    ``present`` derives the result from the merged rows. If ``counts_events`` is set, events are
    deduplicated first. ``source`` is the name of the input table.
    """

    keys: Sequence[str]
    to_changes: Transform
    merge: Transform = _identity
    present: Transform = _identity
    counts_events: bool = True
    source: str = "rating_feed"

    def start(
        self, events: DataFrame, path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that updates the view under ``path``."""
        if self.counts_events:
            events = deduplicate_events(events)
        return start_upserts(
            events,
            self._table(events.sparkSession, path),
            self.to_changes,
            trigger_interval,
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the view as of the last committed batch. It is empty before the first commit."""
        table = self._table(spark, path)
        if table.exists():
            return self.present(table.read())
        empty_df = spark.createDataFrame([], SCHEMAS[self.source]).limit(0)
        return self.present(self.merge(self.to_changes(empty_df)))

    def _table(self, spark: SparkSession, path: str) -> UpsertTable:
        return UpsertTable(spark, path, self.keys, self.merge)


def current_ratings() -> StreamingView:
    """Build a view of the latest rating or withdrawal for each user-movie pair.

    Deduplication is unnecessary because duplicates cannot change a maximum.
    """
    return StreamingView(
        keys=feed.PAIR,
        to_changes=feed.feed_changes,
        merge=feed.latest_changes,
        present=lambda latest: latest.selectExpr("*", "rating IS NULL AS withdrawn"),
        counts_events=False,
    )


def movie_effects(penalty: float = FINAL.by_effect["movie"]) -> StreamingView:
    """Build a view of the global mean rating and each movie's effect.

    Only sums are stored, because every event changes the mean.
    """

    def to_changes(events: DataFrame) -> DataFrame:
        return events.filter(on_scale()).selectExpr(
            "movie_id", "1L AS n_ratings", "rating AS total"
        )

    def compute_effects(sums: DataFrame) -> DataFrame:
        global_mean = sums.selectExpr("sum(total) / sum(n_ratings)").scalar()
        return sums.withColumn("mu", global_mean).selectExpr(
            "movie_id",
            "n_ratings",
            "total / n_ratings AS avg_rating",
            "mu",
            f"(total - n_ratings * mu) / (n_ratings + {number(penalty)}) AS b_i",
        )

    return _summing_view(["movie_id"], to_changes, compute_effects)


def bulk_rating_days() -> StreamingView:
    """Build a view of the UTC days on which a user rated in bulk, excluding withdrawals."""

    def to_changes(events: DataFrame) -> DataFrame:
        ratings = events.filter("rating IS NOT NULL")
        return ratings.selectExpr(
            "user_id", f"{utc_date()} AS rating_date", "1L AS n_ratings"
        )

    return _summing_view(["user_id", "rating_date"], to_changes, bulk_days)


def rating_sessions() -> StreamingView:
    """Build a view of each user's sessions. A late event may extend a session or merge two."""

    def to_changes(events: DataFrame) -> DataFrame:
        return feed.rating_spans(events.filter("rating IS NOT NULL"))

    return StreamingView(
        ["user_id"], to_changes, feed.merge_sittings, feed.with_sitting_kind
    )


def daily_rmse(model: BiasModel, target_rmse: float = TARGET_RMSE) -> StreamingView:
    """Build a view of a fixed model's RMSE on incoming ratings, per UTC day."""

    def to_changes(events: DataFrame) -> DataFrame:
        return _predict_batch(model, events.filter(on_scale())).selectExpr(
            f"{utc_date()} AS rating_date",
            "1L AS n_ratings",
            "if(pred IS NULL, 0L, 1L) AS n_scored",
            f"{SQUARED_ERROR} AS squares",
        )

    def compute_daily_rmse(sums: DataFrame) -> DataFrame:
        return sums.selectExpr(
            "rating_date",
            "n_ratings",
            "n_scored",
            "sqrt(try_divide(squares, n_scored)) AS rmse",
            f"rmse >= {number(target_rmse)} AS misses_target",
        )

    return _summing_view(["rating_date"], to_changes, compute_daily_rmse)


def scored_requests(model: BiasModel) -> StreamingView:
    """Build a view of a fixed model's predictions. Requests are unique, so it is append-only."""

    def to_changes(requests: DataFrame) -> DataFrame:
        return _predict_batch(model, requests).select(
            "request_id", "user_id", "movie_id", "pred"
        )

    return StreamingView(
        keys=[], to_changes=to_changes, counts_events=False, source="score_requests"
    )


def _predict_batch(model: BiasModel, batch: DataFrame) -> DataFrame:
    materialized_df = create_scratch_table(batch)
    return model.narrowed_to(materialized_df).predict(materialized_df)


def _summing_view(
    keys: Sequence[str], to_changes: Transform, present: Transform
) -> StreamingView:
    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = {
            column: f"sum({column})" for column in df.columns if column not in keys
        }
        return df.groupBy(*keys).agg(*aliased_columns(**sum_exprs))

    return StreamingView(keys, to_changes, sum_by_key, present)
