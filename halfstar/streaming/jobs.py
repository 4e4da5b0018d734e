"""Jobs that refresh a streaming view from all available files and return the result.

Rerun a job with the same ``output_dir`` to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.plans.inputs import load_or_fit_final_model
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import stream_table
from halfstar.streaming import ingest, views
from halfstar.streaming.outcomes import RequestOutcomes


def stream_ingest_rating_lines(
    spark: SparkSession, inbox_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new rating files from ``inbox_dir`` and summarize all files ingested so far."""
    output_dir = output_dir or new_scratch_path(spark)
    _await_queries(*ingest.start_ingest(spark, inbox_dir, output_dir))
    return ingest.summarize_ingested_files(spark, output_dir)


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating or withdrawal for each user-movie pair in the feed."""
    return _refresh_view(spark, data_dir, output_dir, views.current_ratings())


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the global mean rating and each movie's regularised effect."""
    return _refresh_view(spark, data_dir, output_dir, views.movie_effects())


def stream_bulk_rating_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the days on which a user submits more than ten ratings."""
    return _refresh_view(spark, data_dir, output_dir, views.bulk_rating_days())


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group incoming ratings into sessions, which may span midnight."""
    return _refresh_view(spark, data_dir, output_dir, views.rating_sessions())


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the saved final model's daily RMSE and flag the days that miss the target."""
    output_dir = output_dir or new_scratch_path(spark)
    view = views.daily_rmse(load_or_fit_final_model(spark, data_dir, output_dir))
    return _refresh_view(spark, data_dir, f"{output_dir}/daily_rmse", view)


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming prediction requests with the saved final model."""
    output_dir = output_dir or new_scratch_path(spark)
    view = views.scored_requests(load_or_fit_final_model(spark, data_dir, output_dir))
    return _refresh_view(spark, data_dir, f"{output_dir}/predictions", view)


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each served prediction to the user's subsequent rating of that movie."""
    output_dir = output_dir or new_scratch_path(spark)
    outcomes = RequestOutcomes(spark, f"{output_dir}/request_outcomes")
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("score_requests", "rating_feed")
    )
    _await_queries(
        outcomes.start(load_or_fit_final_model(spark, data_dir, output_dir), *streams)
    )
    return outcomes.read()


def _refresh_view(
    spark: SparkSession, data_dir: str, path: str | None, view: views.StreamingView
) -> DataFrame:
    path = path or new_scratch_path(spark)
    _await_queries(view.start(stream_table(spark, data_dir, view.source), path))
    return view.read(spark, path)


def _await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to finish, stopping them all if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
