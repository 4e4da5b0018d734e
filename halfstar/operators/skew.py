"""Skew-aware joins for data where one user or movie accounts for a large share of the rows."""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.session import shuffle_partitions, run_concurrently
from halfstar.sources.scratch import SizedTable, measure_bytes_by_group

# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = 64 << 20
# Fraction of the broadcast limit available to a larger table's most popular rows. Rows are selected
# by log-scale count level, with LEVELS_PER_DOUBLING levels per power of two.
POPULAR_SHARE = 0.5
LEVELS_PER_DOUBLING = 8
# Broadcast size of one 64-bit Bloom filter word, including its index and hash table overhead.
BYTES_PER_WORD_OF_BITS = 48
# Count keys in hash buckets so the statistics scale with the partition count, not the data size.
BUCKETS_PER_PARTITION = 16
# Split hot keys into salt groups sized to fit this many per partition, subject to a minimum size.
PIECES_PER_PARTITION = 4
MIN_PIECE_ROWS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for each skewed hash bucket of keys. Falsy if no bucket is skewed.

    ``clumped`` is true if a hot key's rows are concentrated in a few oversized input partitions.
    """

    bucket: str
    pieces: dict[int, int]
    clumped: bool

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def n_pieces(self) -> str:
        """SQL expression for the number of salt values for a row's key."""
        if not self:
            return "1"
        bucket_ids = ", ".join(str(bucket_id) for bucket_id in self.pieces)
        map_entries = ", ".join(
            f"{bucket_id}, {n}" for bucket_id, n in self.pieces.items()
        )
        return (
            f"if({self.bucket} IN ({bucket_ids}), map({map_entries})[{self.bucket}], 1)"
        )


NO_HOT_KEYS = HotKeys(bucket="0", pieces={}, clumped=False)


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], counts: str | None = None
) -> HotKeys:
    """Find the keys that would fill more than half a shuffle partition on their own.

    ``frame`` holds either raw rows or aggregates, with ``counts`` giving each key's row count.
    """
    n_partitions = shuffle_partitions(frame.sparkSession)
    dtypes = dict(frame.dtypes)
    # Cast so a key hashes to the same bucket in tables that store it as a wider or narrower type.
    key_bucket = bucket(
        n_partitions * BUCKETS_PER_PARTITION,
        *(f"try_cast({key} AS {dtypes[key]})" for key in keys),
    )
    bucket_stats = (
        frame.select(
            *aliased_columns(
                bucket=key_bucket, origin="spark_partition_id()", n=counts or "1"
            )
        )
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                n="coalesce(sum(n), 0)", n_origins="max(origin) - min(origin) + 1"
            )
        )
        .collect()
    )
    rows_per_partition = sum(stats.n for stats in bucket_stats) / n_partitions
    rows_per_salt = max(rows_per_partition / PIECES_PER_PARTITION, MIN_PIECE_ROWS)
    hot_buckets = sorted(
        (stats for stats in bucket_stats if stats.n > 2 * rows_per_salt),
        key=lambda stats: -stats.n,
    )
    max_partition_rows = (PIECES_PER_PARTITION + 1) * rows_per_salt
    return HotKeys(
        bucket=key_bucket,
        pieces={
            stats.bucket: math.ceil(stats.n / rows_per_salt) for stats in hot_buckets
        },
        clumped=not counts
        and any(
            stats.n / stats.n_origins > max_partition_rows for stats in hot_buckets
        ),
    )


def with_hot_users[T](action: Callable[[], T], rows: DataFrame) -> tuple[T, HotKeys]:
    """Run ``action`` while concurrently detecting hot user keys in ``rows``."""
    result, hot = run_concurrently(
        rows.sparkSession, action, lambda: find_hot_keys(rows, ["user_id"])
    )
    return result, hot


def can_broadcast(table: DataFrame | SizedTable) -> bool:
    """Return whether the table is known to fit the broadcast limit and broadcasts are enabled."""
    if (
        not isinstance(table, SizedTable)
        or table.n_bytes is None
        or table.n_bytes > BROADCAST_BYTES
    ):
        return False
    threshold = table.frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    return not threshold.startswith("-")


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    Broadcasts the table if its measured size is small enough. Otherwise uses a sort-merge join,
    salting hot keys across tasks and replicating their lookup rows for each salt value.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` if the hot keys of
    ``rows`` are already known, or ``like`` to detect them from a cheaper table with the same keys.
    """
    frame = table.frame if isinstance(table, SizedTable) else table
    if can_broadcast(table):
        return rows.join(broadcast(frame), list(keys), how)
    if hot is None:
        hot = find_hot_keys(rows if like is None else like, keys)
    # Force a sort-merge join: ratings compress so well that Spark would broadcast millions of rows.
    if not hot:
        return rows.join(frame.hint("merge"), list(keys), how)
    if hot.clumped:
        rows = rows.repartition(shuffle_partitions(rows.sparkSession))
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    id_columns = [column for column in rows.columns if column.endswith("_id")]
    salted = rows.selectExpr(
        "*", f"{bucket(hot.n_pieces, 'spark_partition_id()', *id_columns)} AS _salt"
    )
    replicated = frame.selectExpr(
        "*", f"explode(sequence(0, {hot.n_pieces} - 1)) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def lookup_popular(
    rows: DataFrame,
    table: SizedTable,
    key: str,
    counts: str | None,
    hot: HotKeys | None = None,
    move: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    elements: Mapping[str, str] | None = None,
) -> DataFrame:
    """Left-join a lookup table, using its optional ``counts`` column to rank keys by frequency.

    If the table is too large to broadcast, the most frequent keys are broadcast and only the
    remaining rows are shuffled. ``move`` applies a shuffle the rows already need and must preserve
    their columns. It runs before the broadcast join adds columns, keeping shuffled rows narrow.
    ``elements`` maps the table's array columns to the index of the single element each row needs.
    """

    def extract_elements(joined: DataFrame, prefix: str = "") -> DataFrame:
        indices = {prefix + column: index for column, index in (elements or {}).items()}
        return joined.withColumns(
            {name: expr(f"{name}[{i}]") for name, i in indices.items()}
        )

    popular, rare = _split_by_popularity(table, counts)
    if rare is None:
        return extract_elements(lookup(move(rows), popular, [key]))
    if popular is None:
        return move(extract_elements(lookup(rows, rare, [key], hot=hot)))
    value_columns = [column for column in rare.columns if column != key]
    popular_lookup, rare_lookup = (
        subset.selectExpr(
            key, *(f"{column} AS _{name}_{column}" for column in value_columns)
        )
        for name, subset in (("popular", popular.frame), ("rare", rare))
    )
    popular_keys = broadcast(popular.frame.select(key))
    shuffled = lookup(
        rows.join(popular_keys, key, "left_anti"), rare_lookup, [key], hot=hot
    )
    shuffled = extract_elements(shuffled, "_rare_")
    combined = rows.join(popular_keys, key, "left_semi").unionByName(
        shuffled, allowMissingColumns=True
    )
    coalesced_columns = (
        f"coalesce(_popular_{column}, _rare_{column}) AS {column}"
        for column in value_columns
    )
    joined = extract_elements(
        move(combined).join(broadcast(popular_lookup), key, "left"), "_popular_"
    )
    return joined.selectExpr("*", *coalesced_columns).drop(
        *popular_lookup.columns[1:], *rare_lookup.columns[1:]
    )


def lookup_movie_and_user(
    rows: DataFrame,
    movies: SizedTable,
    users: SizedTable,
    hot_users: HotKeys | None = None,
    hot_movies: HotKeys | None = None,
    movie_counts: str | None = None,
    elements: Mapping[str, str] | None = None,
) -> DataFrame:
    """Left-join the movie and user lookup tables in the order that minimizes shuffle size.

    ``elements`` selects elements from the movie array columns, as in :func:`lookup_popular`.
    """
    if hot_users is None and not can_broadcast(users):
        hot_users = find_hot_keys(rows, ["user_id"])

    def join_users(frame: DataFrame) -> DataFrame:
        return lookup(frame, users, ["user_id"], hot=hot_users)

    return lookup_popular(
        rows, movies, "movie_id", movie_counts, hot_movies, join_users, elements
    )


def mark_bloom_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for all rows with keys in ``table``, plus some false positives.

    Avoids shuffling ``rows`` by hashing the keys into a Bloom filter that fits the broadcast limit
    regardless of key count. The false-positive rate rises as the filter fills.
    """
    if not can_broadcast(SizedTable(table, 0)):
        return rows.withColumn(flag_column, lit(True))
    dtypes = dict(rows.dtypes)
    cast_keys = [f"try_cast({key} AS {dtypes[key]})" for key in keys]
    word_index = aliased_columns(
        _word=bucket(max(1, BROADCAST_BYTES // BYTES_PER_WORD_OF_BITS), *cast_keys)
    )
    bit_mask = f"shiftleft(1L, hash({', '.join(cast_keys)}) & 63)"
    bloom_filter = table.groupBy(*word_index).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    joined = rows.select("*", *word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *rows.columns, expr(f"((_bits & {bit_mask}) != 0) IS TRUE").alias(flag_column)
    )


def _split_by_popularity(
    table: SizedTable, counts: str | None
) -> tuple[SizedTable | None, DataFrame | None]:
    """Split a table into a broadcast subset and a shuffle subset. Either may be ``None``."""
    if can_broadcast(table):
        return table, None
    if (
        counts is None
        or table.n_bytes is None
        or not can_broadcast(SizedTable(table.frame, 0))
    ):
        return None, table.frame
    level_sql = f"int({LEVELS_PER_DOUBLING} * log2(1 + coalesce({counts}, 0)))"
    bytes_by_level = measure_bytes_by_group(table.frame, level_sql)
    if can_broadcast(
        full_table := SizedTable(table.frame, sum(bytes_by_level.values()))
    ):
        return full_table, None
    levels = sorted(bytes_by_level, reverse=True)
    cumulative_bytes = zip(
        levels, itertools.accumulate(map(bytes_by_level.get, levels)), strict=True
    )
    cutoffs = [
        (min_level, size)
        for min_level, size in cumulative_bytes
        if size <= POPULAR_SHARE * BROADCAST_BYTES
    ]
    if not cutoffs:
        return None, table.frame
    min_level, size = cutoffs[-1]
    popular, rare = (
        table.frame.filter(f"{level_sql} {op} {min_level}") for op in (">=", "<")
    )
    return SizedTable(popular, size), rare
