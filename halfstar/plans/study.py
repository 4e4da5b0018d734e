"""Jobs that ingest a text archive: a directory of ``ratings*`` and ``movies*`` files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import aliased_columns, number
from halfstar.functions.stars import on_scale, unusable
from halfstar.models.bias import fit
from halfstar.models.cross_validation import choose_penalties
from halfstar.models.recipes import TARGET_RMSE
from halfstar.models.store import load_or_fit
from halfstar.operators import splits
from halfstar.operators.catalogue import movie_genres, with_movie_details
from halfstar.operators.metrics import RMSE
from halfstar.sources import archive
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.versions import (
    Version,
    fingerprint_input_files,
    pin_settings,
    publish_version,
    run_once,
)

LOG = logging.getLogger(__name__)


def read_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse the rating files into one row per line, including malformed lines."""
    return archive.parse_ratings(
        archive.read_lines(spark, f"{archive_dir}/{archive.RATING_FILES}")
    )


def read_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse the movie files into one row per line, leaving text fields unchanged."""
    lines = archive.read_lines(spark, f"{archive_dir}/{archive.MOVIE_FILES}")
    return archive.parse_movies(lines).select("movie_id", "title", "genres")


def load_rating_archive(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive to ``ratings`` with movie details; malformed lines go to ``quarantine``."""
    parsed = archive.read_archive(spark, archive_dir)
    wide_ratings = with_movie_details(parsed.ratings, parsed.movies)
    return publish_version(
        spark, output_dir, ratings=wide_ratings, quarantine=parsed.bad_lines
    ).read("ratings")


def archive_to_validation_score(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Run the full pipeline: load, split, cross-validate, refit and score the validation set.

    Each stage commits a directory under ``output_dir``, and a rerun skips committed stages. The
    last stage's metadata records the validation, cross-validation and target RMSE.
    Returns every valid rating with its split, the selected penalties and its prediction, if any.
    """
    output_dir = output_dir or new_scratch_path(spark)
    parsed = archive.read_archive(spark, archive_dir)
    pin_settings(
        spark,
        output_dir,
        inputs=fingerprint_input_files(parsed.ratings, parsed.movies),
        seed=seed,
    )

    def ingest_archive(version: Version) -> None:
        version.write(
            ratings=parsed.ratings.filter(on_scale()),
            movies=parsed.movies,
            unusable=parsed.ratings.filter(unusable()),
            quarantine=parsed.bad_lines,
        )

    ingest_output = run_once(spark, f"{output_dir}/loaded", ingest_archive)
    genres = movie_genres(ingest_output.read("movies"))

    def write_splits(version: Version) -> None:
        ratings = splits.split_development_validation(
            ingest_output.read("ratings"), seed=seed
        )
        version.write_parts("ratings", ratings, "split", ["development", "validation"])

    split_output = run_once(spark, f"{output_dir}/split", write_splits)
    development = split_output.read("development")
    train = development.drop("drawn", "split")
    cv_result = choose_penalties(
        train, genres, f"{output_dir}/cross_validation", seed=seed
    )
    model = load_or_fit(
        spark, f"{output_dir}/model", lambda: fit(train, cv_result.recipe, genres)
    )

    def score_validation_set(version: Version) -> None:
        validation = split_output.read("validation")
        predictions = model.predict(validation).select(*validation.columns, "pred")
        write_result = version.write_measured("predictions", predictions, rmse=RMSE)
        version.note["report"] = {
            **cv_result.recipe.columns,
            "validation_rmse": write_result.figures["rmse"],
            "cross_validated_rmse": cv_result.rmse,
            "target_rmse": TARGET_RMSE,
        }

    validation_output = run_once(
        spark, f"{output_dir}/validation", score_validation_set
    )
    report = validation_output.note["report"]
    LOG.info("Study finished: %s", report)
    all_ratings = development.unionByName(
        validation_output.read("predictions"), allowMissingColumns=True
    )
    return all_ratings.select(
        "user_id",
        "movie_id",
        "rating",
        "split",
        *aliased_columns(
            **{name: number(report[name]) for name in cv_result.recipe.columns}
        ),
        "pred",
        *aliased_columns(validation_rmse=number(report["validation_rmse"])),
    )
