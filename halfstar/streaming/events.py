"""Exactly-once table upserts from an at-least-once event stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.functions.sql import aliased_columns
from halfstar.operators.upserts import UpsertTable
from halfstar.sources.scratch import scratch_scope

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event once, in the first batch that contains it. Requires ``update`` output mode.

    There is no watermark, because a duplicate may arrive years late. Unlike ``dropDuplicates``, an
    aggregation combines duplicates before the shuffle, so mass redelivery cannot overload one task.
    """
    agg_exprs = {
        name: f"first({name})" for name in events.columns if name != "event_id"
    }
    return (
        events.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy("event_id")
        .agg(
            *aliased_columns(
                **agg_exprs, first_seen="min(batch_time)", last_seen="max(batch_time)"
            )
        )
        .filter("first_seen = last_seen")
        .select(*events.columns)
    )


def start_upserts(
    events: DataFrame,
    table: UpsertTable,
    to_changes: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts ``to_changes(batch)``, skipping batches already applied."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                table.upsert(to_changes(batch), batch_id)

    conf = events.sparkSession.conf
    # State grows with the event count, so keep it on disk in RocksDB unless a provider is set.
    use_default = conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    if use_default:
        conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        writer = events.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return start(writer, f"{table.path}/checkpoint", trigger_interval)
    finally:
        if use_default:
            conf.unset(STATE_STORE_PROVIDER_KEY)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if None."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
