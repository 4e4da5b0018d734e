"""Readers for a rating site's Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.stars import on_scale
from halfstar.sources import folders

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "eval_ratings": RATING_SCHEMA,
    "wide_ratings": f"{RATING_SCHEMA}, title STRING, genres STRING",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_feed": f"event_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP",
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP",
}

# A backlog is processed in micro-batches of this size, so a restart replays at most one batch.
BYTES_PER_BATCH = 16 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_ratings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a ratings table, keeping only rows whose rating is on the star scale."""
    return read_table(spark, data_dir, name).filter(on_scale())


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    path = f"{data_dir}/{name}.parquet"
    if not folders.is_folder(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)
