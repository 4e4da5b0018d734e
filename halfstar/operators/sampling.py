"""Deterministic sampling based on row values, independent of row order and partitioning."""

import bisect
import itertools
import math
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.session import shuffle_partitions

RANDOM_KEY_BOUNDS = (0, 2**63 - 1)
COPIES_PER_TASK = 10_000
SAMPLE_BUCKETS = 4096


def number_duplicate_rows(frame: DataFrame) -> DataFrame:
    """Add a 1-based ``copy`` number to distinguish duplicate rows.

    Duplicates are collapsed to counts before the shuffle and exploded after it. Heavily duplicated
    rows are exploded in chunks distributed across the cluster.
    """
    chunk_size = f"greatest({COPIES_PER_TASK}L, ceil(sqrt(count(*))))"
    row_counts = frame.groupBy(*frame.columns).agg(
        *aliased_columns(last_copy="count(*)", run=chunk_size)
    )
    first_chunks = row_counts.selectExpr("*", "1L AS first_copy")
    remaining_chunks = (
        row_counts.filter("last_copy > run")
        .selectExpr("*", "explode(sequence(run + 1, last_copy, run)) AS first_copy")
        .repartition(
            shuffle_partitions(frame.sparkSession), *frame.columns, "first_copy"
        )
    )
    copy_expr = (
        "explode(sequence(first_copy, least(last_copy, first_copy + run - 1))) AS copy"
    )
    return first_chunks.unionByName(remaining_chunks).selectExpr(
        *frame.columns, copy_expr
    )


def random_key_sql(columns: Sequence[str], salt: str, seed: int) -> str:
    """Build SQL for a uniform hash key in ``RANDOM_KEY_BOUNDS``, independent for each ``salt``."""
    # xxhash64 skips nulls, so hash a null indicator after each value.
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return (
        f"shiftrightunsigned(xxhash64(xxhash64('{salt}', {seed:d}L), {hash_inputs}), 1)"
    )


def estimate_key_ranges(
    fractions: Iterable[float], n_rows: int
) -> list[tuple[float, float]]:
    """Return, for each fraction, a range likely to contain that quantile of the random keys."""
    margin = 2.5 / math.sqrt(n_rows + 1)
    scale = RANDOM_KEY_BOUNDS[1]
    return [
        ((fraction - margin) * scale, (fraction + margin) * scale)
        for fraction in fractions
    ]


def sample_rows(frame: DataFrame, n_rows: int, seed: int = 1) -> DataFrame:
    """Sample ``n_rows`` rows uniformly without replacement, or all rows if there are fewer.

    One scan counts the rows per hash bucket to determine each bucket's sample size. Only the few
    selected buckets are shuffled to pick the actual rows.
    """
    row_bucket = bucket(SAMPLE_BUCKETS, *frame.columns)
    bucket_sizes = sorted(frame.groupBy(expr(row_bucket)).count().collect())
    offsets = list(itertools.accumulate((size for _, size in bucket_sizes), initial=0))
    sampled_indices = random.Random(seed).sample(
        range(offsets[-1]), min(n_rows, offsets[-1])
    )
    quotas = Counter(
        bucket_sizes[bisect.bisect_right(offsets, index) - 1][0]
        for index in sampled_indices
    )
    if not quotas:
        return frame.filter("false")
    numbered = number_duplicate_rows(
        frame.filter(f"{row_bucket} IN ({', '.join(map(str, quotas))})")
    )
    sort_key = random_key_sql(numbered.columns, "sample", seed)
    quota_expr = f"map({', '.join(f'{bucket_id}, {n}' for bucket_id, n in quotas.items())})[{row_bucket}]"
    return (
        numbered.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {row_bucket} ORDER BY {sort_key}) AS _place",
        )
        .filter(f"_place <= {max(quotas.values())} AND _place <= {quota_expr}")
        .select(*frame.columns)
    )
