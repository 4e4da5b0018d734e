"""Match each served prediction to the user's subsequent rating of that movie.

A request's outcome is a minimum over events, so merging candidates gives the same result regardless
of batching. Each batch therefore only joins its own user-movie pairs against the stored data, and
only reads the partitions that contain those pairs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.sql import aliased_columns
from halfstar.functions.stars import on_scale
from halfstar.models.bias import BiasModel
from halfstar.operators.feed import PAIR
from halfstar.operators.running import compute_running_aggregates
from halfstar.operators.upserts import UpsertTable
from halfstar.sources.scratch import create_scratch_table
from halfstar.streaming.events import start_upserts

RESULT = "request_id BIGINT, pred DOUBLE, event_id BIGINT, rating DOUBLE, error DOUBLE"
REQUEST = ("request_id", *PAIR, "ts", "pred")
EVENT = ("event_id", *PAIR, "ts", "rating")
# The request time, rounded up to a whole second.
ANSWERABLE_FROM = "unix_seconds(requested_at + INTERVAL 999999 MICROSECONDS) AS ts"


@dataclass(frozen=True)
class RequestOutcomes:
    """Request outcomes stored under ``path``, with an event log for late-arriving requests."""

    spark: SparkSession
    path: str

    def start(
        self,
        model: BiasModel,
        requests: DataFrame,
        events: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query over the request and event streams."""
        combined = requests.selectExpr(
            "request_id", *PAIR, ANSWERABLE_FROM
        ).unionByName(
            events.filter(on_scale()).select(*EVENT), allowMissingColumns=True
        )
        return start_upserts(
            combined,
            self._outcomes,
            lambda batch: self._match(model, batch),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return each request's ``pred`` and its outcome's ``event_id``, ``rating`` and ``error``."""
        if not self._outcomes.exists():
            return self.spark.createDataFrame([], RESULT)
        outcomes = self._outcomes.read().select("request_id", "pred", "outcome.*")
        return outcomes.selectExpr("* EXCEPT (ts)", "rating - pred AS error")

    @property
    def _outcomes(self) -> UpsertTable:
        def keep_earliest(df: DataFrame) -> DataFrame:
            return df.groupBy(*REQUEST).agg(*aliased_columns(outcome="min(outcome)"))

        return UpsertTable(
            self.spark, f"{self.path}/outcomes", ["request_id"], keep_earliest, PAIR
        )

    def _match(self, model: BiasModel, batch: DataFrame) -> DataFrame:
        """Store the batch's events and return new or affected requests with their outcomes."""
        batch = create_scratch_table(batch)
        event_log = UpsertTable(
            self.spark, f"{self.path}/events", ["event_id"], DataFrame.distinct, PAIR
        )
        new_requests = batch.filter("request_id IS NOT NULL")
        new_events = batch.filter("event_id IS NOT NULL")
        requests = (
            model.narrowed_to(new_requests).predict(new_requests).select(*REQUEST)
        )
        events = new_events.select(*EVENT)
        if self._outcomes.exists():
            requests = requests.union(
                self._outcomes.matching(new_events).select(*REQUEST)
            )
            events = events.union(event_log.matching(new_requests).select(*EVENT))
        event_log.upsert(new_events.select(*EVENT))
        return first_events_after(requests, events)


def first_events_after(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Add each request's ``outcome``: the first event for its user and movie at or after ``ts``."""
    candidates = events.select(
        *PAIR, "ts", *aliased_columns(outcome="struct(ts, event_id, rating)")
    )
    combined = requests.unionByName(candidates, allowMissingColumns=True)
    timeline = create_scratch_table(
        combined.select("*", *aliased_columns(age="~ts", asks="request_id IS NOT NULL"))
    )
    matched = compute_running_aggregates(timeline, PAIR, ["age", "asks"], outcome="min")
    return matched.filter("asks").select(*requests.columns, "outcome")
