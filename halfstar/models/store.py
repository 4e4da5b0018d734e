"""Save and load fitted models, so that scoring never has to reread the ratings.

A saved model is one committed version: the effect tables, plus metadata with the mean and
penalties. The user table is partitioned by a hash of the user id, which allows partition pruning
when reading a few users. Its files are bucketed by the same hash, so neither writing nor joining
the table shuffles the users.
"""

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.sql import bucket
from halfstar.models.bias import BiasModel, BucketedUsers
from halfstar.models.recipes import Recipe
from halfstar.models.sums import Sums
from halfstar.session import memory_bound_partitions, run_concurrently
from halfstar.sources.scratch import SizedTable, WriteResult, measure_size
from halfstar.sources.versions import Version, new_version, require_version, run_once

RATINGS_PER_USER_FILE = 2_000_000
MAX_USER_BUCKETS = 8192


def save_model(
    spark: SparkSession, model: BiasModel, path: str | None, **labels: Any
) -> BiasModel:
    """Atomically replace the model at ``path`` and return the reloaded model."""
    with new_version(spark, path) as version:
        version.note["labels"] = labels
        _write_model(model, version)
    return _read_model(version)


def load_model(spark: SparkSession, path: str) -> BiasModel:
    """Load the latest committed model from ``path``."""
    return _read_model(require_version(spark, path))


def load_or_fit(
    spark: SparkSession, path: str, fit: Callable[[], BiasModel]
) -> BiasModel:
    """Load the model from ``path``, first calling ``fit`` and saving the result if none exists."""
    return _read_model(
        run_once(spark, path, lambda version: _write_model(fit(), version))
    )


def write_sums(sums: Sums, version: Version) -> None:
    """Write the sums to a version, for models that derive their features from them."""
    leading = sums.leading
    attr_names = ("user_first", "leading_penalties", "n_ratings", "means")
    version.write(leading=leading.frame)
    version.write_bucketed("trailing", sums.trailing.frame, *sums.trailing_buckets)
    version.note.update(
        sums={name: getattr(sums, name) for name in attr_names},
        leading=[leading.n_bytes, leading.rows, {"most_genres": sums.most_genres}],
        trailing_bytes=measure_size(version.read("trailing")).n_bytes,
    )


def read_sums(version: Version) -> Sums:
    """Read the sums that :func:`write_sums` wrote to a version."""
    meta = version.note
    return Sums(
        **meta["sums"],
        leading=WriteResult(
            version.read("leading"), *meta["leading"], f"{version.path}/leading"
        ),
        trailing=SizedTable(version.read_bucketed("trailing"), meta["trailing_bytes"]),
        hot_users=None,
        hot_movies=None,
    )


def _write_model(model: BiasModel, version: Version) -> None:
    min_files = max(1, math.ceil(model.n_ratings / RATINGS_PER_USER_FILE))
    n_files = max(min_files, memory_bound_partitions(version.spark, model.n_ratings))
    n_buckets = min(min_files, MAX_USER_BUCKETS) if model.users else 0
    table_sizes = {}

    def write_movies() -> None:
        if model.movies:
            version.write(movies=model.movies.frame)
            table_sizes["movies"] = model.movies.n_bytes

    def write_users() -> None:
        if model.users:
            user_bucket = expr(_user_bucket_sql(n_buckets, n_files))
            users = model.users.frame.withColumn("user_bucket", user_bucket)
            version.write_bucketed("users", users, "user_id", n_files, "user_bucket")
            table_sizes["users"] = measure_size(version.read("users")).n_bytes

    run_concurrently(version.spark, write_movies, write_users)
    version.note.update(
        recipe=model.recipe.as_keywords(),
        mean=model.mean,
        n_ratings=model.n_ratings,
        most_genres=model.most_genres,
        n_user_buckets=n_buckets,
        n_user_files=n_files,
        n_bytes=table_sizes,
    )


def _read_model(version: Version) -> BiasModel:
    meta = version.note
    tables = {
        name: SizedTable(version.read_bucketed(name), n)
        for name, n in meta["n_bytes"].items()
    }
    n_buckets = meta.get("n_user_buckets", 0)
    bucketed_users = None
    if n_buckets:
        bucket_sql = _user_bucket_sql(n_buckets, meta.get("n_user_files"))
        bucketed_users = BucketedUsers(version.read("users"), bucket_sql)
        users = tables["users"]
        tables["users"] = SizedTable(
            users.frame.withColumn("user_bucket", expr(bucket_sql)), users.n_bytes
        )
    return BiasModel(
        recipe=Recipe.of(**meta["recipe"]),
        mean=meta["mean"],
        n_ratings=meta["n_ratings"],
        movies=tables.get("movies"),
        users=tables.get("users"),
        most_genres=meta["most_genres"],
        n_user_buckets=n_buckets,
        user_folders=bucketed_users,
    )


def _user_bucket_sql(n_buckets: int, n_files: int | None) -> str:
    """Build SQL for a user's partition. Models saved without a file count use a different hash."""
    if n_files is None:
        return bucket(n_buckets, "bigint(user_id)")
    return f"pmod(hash(bigint(user_id)), {n_files}) % {n_buckets}"
