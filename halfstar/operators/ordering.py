"""Exact global row numbers and order statistics without a single-partition sort."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, expr

from halfstar.functions.sql import array, aliased_columns, number, struct
from halfstar.sources.scratch import WriteResult, materialize, create_scratch_table

HISTOGRAM_BINS = 1024
EQUAL_WIDTH_BIN_SQL = f"floor((value - start) / (end - start) * {HISTOGRAM_BINS})"
BINS_PER_LIKELY_RANGE = 16_384
# Number of low bits monotonically_increasing_id() uses for the row index within a partition.
INDEX_BITS = 33
SLOT_SQL = "monotonically_increasing_id() AS slot"


class _ValueRange(NamedTuple):
    """A value range within a group, with the count of the group's values below it."""

    group: int
    low: float
    high: float
    below: int


def sort_across_partitions(frame: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, allowing a hot sort key to span multiple partitions."""
    sort_cols = [asc_nulls_last(column) for column in [*order_by, "_origin"]]
    return (
        frame.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_origin")
    )


def with_positions(frame: DataFrame) -> WriteResult:
    """Materialize ``frame`` in its current order and add a consecutive, 1-based ``position``."""
    materialized = materialize(frame.selectExpr("*", SLOT_SQL))
    return replace(materialized, frame=_slots_to_positions(materialized.frame))


@contextmanager
def positioned(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`with_positions`, but cached for the ``with`` block, with row order preserved."""
    cached = frame.selectExpr("*", SLOT_SQL).persist()
    try:
        yield _slots_to_positions(cached)
    finally:
        cached.unpersist()


def find_values_at_ranks(
    frame: DataFrame,
    value_expr: str,
    bounds: tuple[float, float],
    get_ranks: Callable[[int], Iterable[int]],
    group: str = "0",
    groups: Iterable[int] = (0,),
    likely: Sequence[tuple[float, float]] = (),
) -> dict[int, dict[int, float]]:
    """Return each group's exact values at the given ascending ranks, indexed ``[group][rank]``.

    ``get_ranks`` maps a group's row count to its 1-based target ranks. All values must be within
    ``bounds``; empty groups are omitted. Input rows are never sorted or shuffled: each scan builds
    a fixed-size histogram of the ranges containing an unresolved rank and narrows them to one bin.
    Only the first two scans read the full table; later ones read a copy of the remaining values.
    If ``likely`` gives estimated ranges for the results, the first scan bins those and may suffice.
    """
    values = frame.selectExpr(f"{group} AS grp", f"{value_expr} AS value")
    likely_bin_expr = " + ".join(
        f"width_bucket(value, {number(low)}, {number(high)}, {BINS_PER_LIKELY_RANGE})"
        for low, high in likely
    )
    initial_ranges = [_ValueRange(group_id, *bounds, below=0) for group_id in groups]
    histograms = _compute_histograms(
        values, initial_ranges, likely_bin_expr or EQUAL_WIDTH_BIN_SQL
    )
    target_ranks = {
        value_range.group: set(get_ranks(sum(bin_row.n for bin_row in bins)))
        for value_range, bins in histograms.items()
    }
    results = {group_id: {} for group_id in target_ranks}
    while histograms:
        next_ranges = {}
        for value_range, bins in histograms.items():
            n_below = value_range.below
            for bin_row in bins:
                for rank in (
                    r
                    for r in target_ranks[value_range.group]
                    if n_below < r <= n_below + bin_row.n
                ):
                    if bin_row.low == bin_row.high or rank == n_below + 1:
                        results[value_range.group][rank] = bin_row.low
                    elif rank == n_below + bin_row.n:
                        results[value_range.group][rank] = bin_row.high
                    else:
                        next_ranges[
                            _ValueRange(
                                value_range.group, bin_row.low, bin_row.high, n_below
                            )
                        ] = bin_row.n
                n_below += bin_row.n
        if max(next_ranges.values(), default=0) > HISTOGRAM_BINS // 4:
            values = create_scratch_table(
                _filter_to_ranges(values, sorted(next_ranges)).select("grp", "value")
            )
        histograms = (
            _compute_histograms(values, sorted(next_ranges)) if next_ranges else {}
        )
    return results


def compute_exact_quantiles(
    frame: DataFrame,
    value_expr: str,
    bounds: tuple[float, float],
    probabilities: Sequence[float],
) -> list[float]:
    """Return linearly interpolated quantiles of a column within ``bounds``, or ``[]`` if empty."""

    def get_fractional_ranks(n_rows: int) -> list[float]:
        return [1 + (n_rows - 1) * probability for probability in probabilities]

    def get_ranks(n_rows: int) -> list[int]:
        return [
            n_rows,
            *map(math.floor, get_fractional_ranks(n_rows)),
            *map(math.ceil, get_fractional_ranks(n_rows)),
        ]

    by_rank = find_values_at_ranks(frame, value_expr, bounds, get_ranks).get(0)
    if not by_rank:
        return []
    intervals = [
        (by_rank[math.floor(r)], by_rank[math.ceil(r)], r - math.floor(r))
        for r in get_fractional_ranks(max(by_rank))
    ]
    return [low + (high - low) * fraction for low, high, fraction in intervals]


def _slots_to_positions(frame: DataFrame) -> DataFrame:
    """Convert per-partition row indexes to global positions using cumulative partition sizes."""
    partition_id = f"CAST(shiftright(slot, {INDEX_BITS}) AS INT)"
    partition_sizes = dict(frame.groupBy(expr(partition_id)).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = array(map(number, itertools.accumulate(preceding_sizes, initial=0)))
    position = (
        f"{offsets}[{partition_id}] + (slot & {2**INDEX_BITS - 1}) + 1 AS position"
    )
    return frame.selectExpr("* EXCEPT (slot)", position)


def _filter_to_ranges(
    values: DataFrame, value_ranges: Sequence[_ValueRange]
) -> DataFrame:
    """Filter to disjoint ranges, adding the range's index (``span``), ``start`` and ``end``."""
    ranges_expr = array(
        struct(
            span=index,
            of_group=value_range.group,
            start=number(value_range.low),
            end=number(value_range.high),
        )
        for index, value_range in enumerate(value_ranges)
    )
    exploded = values.selectExpr("*", f"inline({ranges_expr})")
    return exploded.filter("grp = of_group AND value >= start AND value <= end")


def _compute_histograms(
    values: DataFrame,
    value_ranges: Sequence[_ValueRange],
    bin_expr: str = EQUAL_WIDTH_BIN_SQL,
) -> dict[_ValueRange, list[Row]]:
    """Return the count, min and max of every non-empty bin in each of the disjoint ranges."""
    bins = (
        _filter_to_ranges(values, value_ranges)
        .groupBy("span", *aliased_columns(bin=bin_expr))
        .agg(*aliased_columns(n="count(*)", low="min(value)", high="max(value)"))
        .collect()
    )
    histograms = {}
    for bin_row in sorted(bins):
        histograms.setdefault(value_ranges[bin_row.span], []).append(bin_row)
    return histograms
