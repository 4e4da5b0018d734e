"""Streaming ingestion of rating files into a typed table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.sql import aliased_columns
from halfstar.sources.archive import (
    bad_lines,
    filter_valid_rows,
    parse_ratings,
    stream_lines,
)
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.streaming.events import start


def start_ingest(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append the lines of incoming files to ``ratings`` and ``quarantine`` under ``output_dir``.

    Each table has its own query and file sink, whose commit log guarantees exactly-once output.
    """
    parsed = parse_ratings(stream_lines(spark, inbox_dir))
    return [
        start(
            df.writeStream.format("parquet").option("path", f"{output_dir}/{name}"),
            f"{output_dir}/checkpoints/{name}",
            trigger_interval,
        )
        for name, df in [
            ("ratings", filter_valid_rows(parsed)),
            ("quarantine", bad_lines(parsed)),
        ]
    ]


def summarize_ingested_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize the valid and quarantined rows of each ingested file."""
    ratings_reader = spark.read.schema(f"file_name STRING, {RATING_SCHEMA}")
    quarantine_reader = spark.read.schema("file_name STRING, bad_line STRING")
    lines = ratings_reader.parquet(f"{output_dir}/ratings").unionByName(
        quarantine_reader.parquet(f"{output_dir}/quarantine"), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        *aliased_columns(
            n_good="count(user_id)",
            n_bad="count(bad_line)",
            rating_sum="coalesce(sum(rating), 0D)",
            min_ts="min(ts)",
            max_ts="max(ts)",
        )
    )
