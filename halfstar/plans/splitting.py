"""Jobs that sample the ratings, split them for evaluation and recombine the splits."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.stars import unusable
from halfstar.operators import ordering, sampling, splits
from halfstar.operators.catalogue import with_movie_details
from halfstar.operators.skew import lookup
from halfstar.plans.inputs import held_out, load_history
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import RATING_COLUMNS, read_table
from halfstar.sources.versions import new_version, publish_version

PREVIEW_ROWS = 10


def sample_rows(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return ten randomly sampled ratings joined with movie details."""
    sample = sampling.sample_rows(
        read_table(spark, data_dir, "ratings"), PREVIEW_ROWS, seed
    )
    materialized = materialize(sample)
    movies = lookup(
        read_table(spark, data_dir, "movies"), materialized, ["movie_id"], "left_semi"
    )
    return materialized.frame.join(movies, "movie_id", "left").select(
        *RATING_COLUMNS, "title", "genres"
    )


def stratified_holdout(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Flag a random 10% holdout set, stratified by rating quartile."""
    return splits.stratified_holdout(load_history(spark, data_dir), seed=seed)


def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move holdout ratings with an unseen user or movie back to the training set."""
    return splits.repair_holdout(
        load_history(spark, data_dir), held_out(spark, data_dir)
    )


def kfold_assign(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Randomly assign the ratings to five equal-sized folds, reproducibly for a given seed."""
    return splits.assign_random_folds(load_history(spark, data_dir), seed=seed)


def prepare_development_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Write ``development`` and ``validation`` with movie details, and the ``unusable`` ratings."""
    with scratch_scope(spark), new_version(spark, output_dir) as version:

        def write_splits() -> None:
            ratings = splits.split_development_validation(
                load_history(spark, data_dir), seed=seed
            )
            ratings = with_movie_details(ratings, read_table(spark, data_dir, "movies"))
            ratings = ratings.select(
                *RATING_COLUMNS, "title", "genres", "drawn", "split"
            )
            version.write_parts(
                "ratings", ratings, "split", ["development", "validation"]
            )

        invalid_ratings = read_table(spark, data_dir, "ratings").filter(unusable())
        run_concurrently(
            spark, write_splits, lambda: version.write(unusable=invalid_ratings)
        )
    return version.read("ratings")


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Write ``train``, ``test`` and ``validation``; every user and movie appears in ``train``."""
    with scratch_scope(spark), new_version(spark, output_dir) as version:
        ratings = splits.three_way_split(load_history(spark, data_dir), seed=seed)
        version.write_parts(
            "ratings", ratings, "split", ["train", "test", "validation"]
        )
    return version.read("ratings")


def rejoin_sorted_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the history and holdout set, and write them as ``ratings`` sorted by user and movie."""
    ratings = read_table(spark, data_dir, "ratings")
    ratings = ratings.unionByName(read_table(spark, data_dir, "eval_ratings"))
    sorted_ratings = ordering.sort_across_partitions(
        ratings, ["user_id", "movie_id", "ts", "rating"]
    )
    with ordering.positioned(sorted_ratings) as indexed:
        version = publish_version(
            spark, output_dir, ratings=indexed.select("position", *RATING_COLUMNS)
        )
    return version.read("ratings")
