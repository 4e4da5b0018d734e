"""Find users with similar sets of rated movies using MinHash LSH and exact verification.

Two users form a candidate pair when all MinHash values in a band match and the pair passes the
set-size and bitmap filters. Each LSH bucket is self-joined in tiles to spread large buckets across
tasks. Candidates are verified by intersecting their movie sets in chunks of bounded size.
"""

import math
import random
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.sql import array, bucket, aliased_columns, number
from halfstar.operators.skew import HotKeys, find_hot_keys, lookup
from halfstar.session import memory_bound_partitions
from halfstar.sources.scratch import WriteResult, materialize

MIN_MOVIES = 20
MIN_JACCARD = 0.5
HASHES_PER_BAND = 3
# Target false-negative rate for a pair at the similarity threshold. Sets the number of bands.
MISS_CHANCE = 0.02
TOKEN_MASK = 2**31 - 1
BITMAP_WORDS = 4
USERS_PER_TILE = 500
MOVIES_PER_CHUNK = 2048

BITMAP = tuple(f"bits_{word}" for word in range(BITMAP_WORDS))
SUMMARY = ("user_id", "size", *BITMAP)


def find_similar_users(
    ratings: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    min_movies: int = MIN_MOVIES,
    seed: int = 1,
) -> DataFrame:
    """Return similar pairs (``user_a`` < ``user_b``) with exact ``n_common`` and ``jaccard``."""
    if not 0 < min_jaccard < 1:
        raise ValueError(
            f"The least Jaccard ratio must lie between 0 and 1, not {min_jaccard}"
        )
    user_movies = ratings.select("user_id", "movie_id")
    n_bands = math.ceil(
        math.log(MISS_CHANCE) / math.log1p(-(min_jaccard**HASHES_PER_BAND))
    )
    # Most users have fewer than min_movies rows, so filter them out before computing signatures.
    counts = (
        user_movies.groupBy("user_id")
        .agg(*aliased_columns(n="count(*)"))
        .filter(f"n >= {min_movies}")
    )
    active_users = materialize(counts, n="coalesce(sum(n), 0)")
    hot = find_hot_keys(active_users.frame, ["user_id"], "n")
    active_user_movies = lookup(
        user_movies, active_users, ["user_id"], "left_semi", hot
    )
    signatures = _compute_signatures(
        active_user_movies, active_users.figures["n"], hot, n_bands, seed
    )
    users = materialize(signatures.filter(f"size >= {min_movies}"))
    bucket_members = users.frame.selectExpr(*SUMMARY, "explode(buckets) AS bucket")
    candidates = _generate_candidate_pairs(
        bucket_members, users.rows * n_bands, min_jaccard
    )
    overlaps = _compute_intersections(materialize(candidates.distinct()), user_movies)
    return overlaps.filter(f"jaccard >= {number(min_jaccard)}")


def _compute_signatures(
    user_movies: DataFrame, n_rows: int, hot: HotKeys, n_bands: int, seed: int
) -> DataFrame:
    """Compute the ``size``, bitmap and per-band LSH buckets of each user's movie set."""
    # Hash each movie once, then multiply the token by odd numbers to derive the permutations.
    multipliers = random.Random(seed).sample(
        range(1, TOKEN_MASK, 2), n_bands * HASHES_PER_BAND
    )
    min_hashes = [
        f"min(token * {multiplier}L & {TOKEN_MASK})" for multiplier in multipliers
    ]
    buckets = array(
        f"xxhash64({', '.join(min_hashes[band::n_bands])})" for band in range(n_bands)
    )
    bitmap = {
        name: f"bit_or(if(pmod(token >> 6, {BITMAP_WORDS}) = {word}, 1L << (token & 63), 0L))"
        for word, name in enumerate(BITMAP)
    }
    # Signatures are wider than ratings, so repartition by user before aggregating.
    n_partitions = memory_bound_partitions(user_movies.sparkSession, n_rows)
    if hot:
        rows = user_movies.distinct().selectExpr(
            "*", f"{bucket(hot.n_pieces, 'movie_id')} AS piece"
        )
        rows = rows.repartition(n_partitions, "user_id", "piece")
    else:
        rows = user_movies.repartition(n_partitions, "user_id").distinct()
    return (
        rows.selectExpr(
            "user_id", f"{bucket(TOKEN_MASK, number(seed), 'movie_id')} AS token"
        )
        .groupBy("user_id")
        .agg(*aliased_columns(size="count(*)", **bitmap, buckets=buckets))
    )


def _generate_candidate_pairs(
    bucket_members: DataFrame, n_rows: int, min_jaccard: float
) -> DataFrame:
    """Pair users in each ``bucket``, pruning by cheap lower bounds on the symmetric difference."""
    n_partitions = memory_bound_partitions(bucket_members.sparkSession, n_rows)
    by_bucket = bucket_members.repartition(n_partitions, "bucket").groupBy("bucket")
    grid_sizes = by_bucket.agg(
        *aliased_columns(side=f"int(ceil(count(*) / {USERS_PER_TILE}))")
    )
    large_buckets = materialize(grid_sizes.filter("side > 1"))
    tiled = lookup(bucket_members, large_buckets, ["bucket"]).selectExpr(
        *SUMMARY,
        "bucket",
        f"{bucket('coalesce(side, 1)', 'user_id')} AS own",
        "explode(sequence(0, coalesce(side, 1) - 1)) AS other",
    )
    right_side = tiled.repartition(n_partitions, "bucket", "other", "own")
    hamming_distance = " + ".join(f"bit_count(a.{word} ^ b.{word})" for word in BITMAP)
    max_difference = (
        f"{number((1 - min_jaccard) / (1 + min_jaccard))} * (a.size + b.size) + 1E-6"
    )
    join_condition = (
        "a.bucket = b.bucket AND a.own = b.other AND a.other = b.own AND a.user_id < b.user_id "
        f"AND greatest(abs(a.size - b.size), {hamming_distance}) <= {max_difference}"
    )
    return (
        tiled.repartition(n_partitions, "bucket", "own", "other")
        .alias("a")
        .join(right_side.alias("b").hint("merge"), expr(join_condition))
        .select(
            *aliased_columns(
                user_a="a.user_id", user_b="b.user_id", size_a="a.size", size_b="b.size"
            )
        )
    )


def _compute_intersections(
    candidates: WriteResult, user_movies: DataFrame
) -> DataFrame:
    """Compute each pair's exact overlap and Jaccard similarity from only those users' ratings."""
    n_common = "sum(size(array_intersect(movies_a, movies_b)))"
    return (
        _with_movie_chunks(candidates, user_movies)
        .groupBy("user_a", "user_b")
        .agg(
            *aliased_columns(
                n_common=n_common,
                jaccard=f"{n_common} / (max(size_a + size_b) - {n_common})",
            )
        )
    )


def _with_movie_chunks(candidates: WriteResult, user_movies: DataFrame) -> DataFrame:
    """Join both users' movies to each pair, with one row per chunk of the larger set.

    Sets are hashed into a power-of-two number of chunks, so each chunk of the larger set maps to
    exactly one chunk of the smaller. Users in many candidate pairs are salted across tasks.
    """
    users_sql = "inline(array(struct(user_a AS id, size_a AS n), struct(user_b AS id, size_b AS n)))"
    candidate_users = candidates.frame.selectExpr(
        f"{users_sql} AS (user_id, size)"
    ).distinct()
    chunks = materialize(
        lookup(user_movies, materialize(candidate_users), ["user_id"], "inner")
        .groupBy(
            "user_id", *aliased_columns(chunk=bucket(_n_chunks_sql("size"), "movie_id"))
        )
        .agg(*aliased_columns(movies="collect_set(movie_id)"))
    )
    pairs = candidates.frame.selectExpr(
        "*",
        "xxhash64(user_a, user_b) AS pair_id",
        f"explode(sequence(0, {_n_chunks_sql('greatest(size_a, size_b)')} - 1)) AS chunk",
    ).selectExpr(
        "*",
        *(f"chunk % {_n_chunks_sql(f'size_{side}')} AS chunk_{side}" for side in "ab"),
    )
    joined = pairs
    for side in "ab":
        join_keys = [f"user_{side}", f"chunk_{side}"]
        side_chunks = replace(
            chunks, frame=chunks.frame.toDF(*join_keys, f"movies_{side}")
        )
        joined = lookup(joined, side_chunks, join_keys, "inner", like=pairs)
    return joined


def _n_chunks_sql(size: str) -> str:
    return f"shiftleft(1, int(ceil(log2(ceil({size} / {MOVIES_PER_CHUNK})))))"
