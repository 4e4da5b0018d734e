"""Persistent table holding the current rating for each user and movie."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import feed
from halfstar.operators.upserts import UpsertTable
from halfstar.session import run_concurrently


@dataclass(frozen=True)
class CurrentRatings:
    """Ratings kept current by idempotent, order-independent upserts of change feed batches."""

    spark: SparkSession
    path: str

    def start_from(self, history: DataFrame) -> None:
        """Create the table, if missing, from the latest valid rating per user and movie."""
        if not self._ratings.exists():
            self._ratings.upsert(feed.history_changes(history))

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of insert, update and delete events, and quarantine the invalid ones."""
        run_concurrently(
            self.spark,
            lambda: self._ratings.upsert(feed.feed_changes(batch)),
            lambda: self._quarantine.upsert(feed.unusable_events(batch)),
        )

    def read(self) -> DataFrame:
        """Return the current ratings. ``event_id`` is null for rows from the historical load."""
        return self._ratings.read().filter("rating IS NOT NULL")

    def quarantined(self) -> DataFrame:
        """Return the deduplicated events that had an invalid rating."""
        return self._quarantine.read()

    @property
    def _ratings(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.path}/ratings", feed.PAIR, feed.latest_changes
        )

    @property
    def _quarantine(self) -> UpsertTable:
        path = f"{self.path}/quarantine"
        return UpsertTable(
            self.spark, path, ["event_id"], lambda events: events.distinct()
        )
