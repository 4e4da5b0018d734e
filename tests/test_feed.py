"""Tests that feed results are independent of arrival order, batching and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from halfstar.models import bias, store
from halfstar.operators import upserts
from halfstar.operators.current import CurrentRatings
from halfstar.operators.upserts import UpsertTable
from halfstar.plans import exploration, serving_sql
from halfstar.plans.inputs import load_history, load_or_fit_final_model
from halfstar.plans.inputs_sql import IS_USABLE
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_SCHEMA, read_table
from halfstar.streaming import jobs, jobs_sql, outcomes, views
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
)


class FeedSimulator:
    """Copies the source tables, delivering one of them in batches of randomly ordered rows."""

    def __init__(self, source: str, folder: Path, table: str, n_batches: int):
        self.data_dir = str(folder)
        self.inbox = folder / f"{table}.parquet"
        self.inbox.mkdir(parents=True)
        for file in Path(source).glob("*.parquet"):
            if file.stem != table:
                shutil.copyfile(file, folder / file.name)
        rows = pq.read_table(f"{source}/{table}.parquet")
        permutation = np.random.default_rng(0).permutation(len(rows))
        self.waiting = [
            rows.take(indices) for indices in np.array_split(permutation, n_batches)
        ]

    def deliver(self) -> None:
        pq.write_table(self.waiting.pop(), self.inbox / f"{len(self.waiting)}.parquet")


@pytest.mark.parametrize(
    ("name", "table", "stop_after_commit"),
    [
        ("stream_current_ratings", "rating_feed", False),
        ("stream_movie_effects", "rating_feed", True),
        ("stream_bulk_rating_days", "rating_feed", False),
        ("stream_rating_sessions", "rating_feed", True),
        ("stream_daily_rmse", "rating_feed", False),
        ("stream_score_requests", "score_requests", True),
    ],
)
def test_stream_processes_exactly_once_after_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, name, table, stop_after_commit
):
    feed = FeedSimulator(odd_dir, tmp_path / "site", table, 3)
    job = getattr(jobs, name)
    original_upsert = UpsertTable.upsert

    def failing_upsert(*args):
        if stop_after_commit:
            original_upsert(*args)
        raise RuntimeError("stopped by the test")

    feed.deliver()
    job(spark, feed.data_dir, f"{tmp_path}/out")
    feed.deliver()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        job(spark, feed.data_dir, f"{tmp_path}/out")
    feed.deliver()
    result = job(spark, feed.data_dir, f"{tmp_path}/out")
    assert_matches_sql(result, getattr(jobs_sql, name.upper()), odd_dir)


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(jobs_sql) if "STREAM_" in name]
)
def test_stream_without_input_files_returns_empty_table(
    spark, small_dir, tmp_path, name
):
    table = "score_requests" if "request" in name else "rating_feed"
    result = getattr(jobs, name)(
        spark, FeedSimulator(small_dir, tmp_path / "site", table, 1).data_dir
    )
    assert_matches_sql(
        result, f"FROM ({getattr(jobs_sql, name.upper())}) LIMIT 0", small_dir
    )


def test_outcomes_are_matched_regardless_of_arrival_order(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "FOLDER_BYTES", 8_000)
    rating_feed = FeedSimulator(odd_dir, tmp_path / "site", "rating_feed", 2)
    request_feed = FeedSimulator(odd_dir, tmp_path / "requests", "score_requests", 2)
    (tmp_path / "site" / request_feed.inbox.name).unlink()
    (tmp_path / "site" / request_feed.inbox.name).symlink_to(request_feed.inbox)

    def run_job():
        return jobs.stream_request_outcomes(
            spark, rating_feed.data_dir, f"{tmp_path}/out"
        )

    for feed in (rating_feed, request_feed):
        feed.deliver()
    run_job()
    rating_feed.deliver()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(outcomes, "first_events_after")
        run_job()
    request_feed.deliver()
    result = run_job()
    assert_matches_sql(result, jobs_sql.STREAM_REQUEST_OUTCOMES, odd_dir)
    assert not result.filter("error IS NOT NULL").isEmpty()


def test_small_batch_prunes_user_partitions_and_avoids_user_shuffle(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "RATINGS_PER_USER_FILE", 500)
    model = load_or_fit_final_model(spark, small_dir, str(tmp_path))
    batch = make_dataframe(spark, load_history(spark, small_dir).take(3), RATING_SCHEMA)
    expected = model.predict(batch).toArrow()
    plans = []
    required_buckets = (
        model.users.frame.join(batch, "user_id").select("user_bucket").collect()
    )
    for file in tmp_path.glob("model/*/users/*/part-*"):
        if file.parent.name not in [
            f"user_bucket={bucket}" for (bucket,) in required_buckets
        ]:
            file.write_text("corrupted on purpose, so that reading it would fail")

    def materialize_spy(df, **metrics):
        plans.append(physical_plan(df))
        return materialize(df, **metrics)

    monkeypatch.setattr(bias, "materialize", materialize_spy)
    predictions = views._predict_batch(model, batch)
    assert_same_rows(predictions, expected)
    user_table_plans = [
        plan for plan in [*plans, physical_plan(predictions)] if "tastes" in plan
    ]
    assert len(user_table_plans) == 2 and not any(
        "hashpartitioning" in plan for plan in user_table_plans
    )


def test_rating_sessions_include_all_timestamped_rows(spark, odd_dir):
    total = exploration.rating_sessions(spark, odd_dir).selectExpr(
        "sum(n_ratings) AS n"
    )
    assert_matches_sql(total, "SELECT count(ts) AS n FROM ratings", odd_dir)


def test_ingestion_processes_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert jobs.stream_ingest_rating_lines(
        spark, str(input_dir), f"{tmp_path}/out"
    ).isEmpty()
    # Synthetic lines, some deliberately malformed.
    (input_dir / "a.dat").write_text(
        "1::2::4.5::10\n1::2::4.5::10\nbroken\n1::3::NA::-1\n"
    )
    jobs.stream_ingest_rating_lines(spark, str(input_dir), f"{tmp_path}/out")
    (input_dir / "file_name=b.dat").mkdir()
    (input_dir / "file_name=b.dat" / "part-1").write_text("\n1;2;3;4\n")
    ingestion_log = jobs.stream_ingest_rating_lines(
        spark, str(input_dir), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(ingestion_log) == [
        ("a.dat", 3, 1, 9.0, -1, 10),
        ("b.dat", 0, 2, 0.0, None, None),
    ]


def test_current_ratings_handle_out_of_order_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.start_from(read_table(spark, odd_dir, "ratings"))
    events = read_table(spark, odd_dir, "rating_feed")
    for condition in [
        "rating IS NULL",
        "ts >= 1705000000",
        "ts < 1705000000",
        "ts >= 1705000000",
    ]:
        current_ratings.apply(events.filter(condition))
    assert_matches_sql(current_ratings.read(), serving_sql.MERGE_RATING_FEED, odd_dir)
    quarantine_sql = f"SELECT DISTINCT * FROM rating_feed WHERE NOT {IS_USABLE}"
    assert_matches_sql(current_ratings.quarantined(), quarantine_sql, odd_dir)
