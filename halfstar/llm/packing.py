"""Pack pieces into as few sequences as possible, with a lower bound for each partition."""

import functools
import itertools
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.llm.bins import best_fit_decreasing, lower_bound, offsets_in_bins
from halfstar.llm.columns import wrap_in_struct
from halfstar.operators.ordering import INDEX_BITS, with_positions
from halfstar.operators.skew import NO_HOT_KEYS, lookup
from halfstar.sources.scratch import WriteResult, materialize, scratch_scope

PLACEMENT_SCHEMA = (
    "size BIGINT, serial BIGINT, partition BIGINT, bin BIGINT, offset BIGINT, "
    "n_sequences BIGINT, lower_bound BIGINT"
)
ADDED_COLUMNS = ("sequence_id", "offset", "partition", "n_sequences", "lower_bound")
HAS_GAP = "n_sequences > lower_bound"


def pack(
    pieces: DataFrame,
    capacity: int,
    length_column: str = "length",
    partition_rows: int = 50_000,
    exchange_rounds: int | None = None,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` in a sequence of ``capacity``.

    Each task sorts its rows by length and distributes them round-robin, so all partitions get the
    same length distribution. Each partition is packed by best-fit decreasing. If its
    ``n_sequences`` equals its ``lower_bound`` from dual-feasible functions, it is provably optimal
    and final. Otherwise its full sequences move to a separate partition, which is also optimal.

    Partitions with an optimality gap are then paired in order of free capacity, and each pair is
    repacked together. One partition gets the fullest sequences and the other gets the rest, which
    concentrates free capacity in fewer partitions. An exchange never adds a sequence. Rounds
    continue until at most one partition has a gap, or the sequence count has not improved for as
    many rounds as it takes to concentrate all free capacity in one partition.
    ``exchange_rounds``, if given, caps the number of rounds.

    Every row is placed exactly once, including duplicates, and empty input produces empty output.
    Other columns pass through unless they share a name with an added column: ``sequence_id``,
    ``offset``, ``partition``, ``n_sequences`` or ``lower_bound``. The added columns are null for
    rows whose length is null or outside 1 to ``capacity``. Only lengths are exchanged, so rows may
    include their tokens.
    """
    wrapped = wrap_in_struct(
        pieces.drop(*ADDED_COLUMNS), size=col(length_column).cast("long")
    )
    indexed = materialize(wrapped.withColumn("serial", monotonically_increasing_id()))
    n_partitions = max(1, math.ceil(indexed.rows / partition_rows))

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("serial")
        bins = best_fit_decreasing(table["size"].to_numpy(), capacity)
        return _finalize_partition(
            table, table["partition"][0].as_py(), bins, capacity, n_partitions
        )

    start_partition = bucket(n_partitions, f"shiftright(turn, {INDEX_BITS})")
    partition_expr = f"(turn + {start_partition}) % {n_partitions} AS partition"
    grouped = (
        indexed.frame.filter(f"size BETWEEN 1 AND {capacity}")
        .select("size", "serial")
        .sortWithinPartitions("size", "serial")
        .withColumn("turn", monotonically_increasing_id())
        .selectExpr("size", "serial", partition_expr)
        .groupBy("partition")
    )
    with scratch_scope(pieces.sparkSession) as keep:
        packed, optimal_dfs, stalled_rounds = (
            _stored(grouped.applyInArrow(pack_partition, PLACEMENT_SCHEMA)),
            [],
            0,
        )
        for round_id in itertools.islice(itertools.count(2), exchange_rounds):
            n_with_gap, prev_n_sequences = (
                packed.figures["n_open"],
                packed.figures["n_open_sequences"],
            )
            if n_with_gap < 2 or stalled_rounds >= (n_with_gap - 1).bit_length():
                break
            optimal_dfs.append(packed.frame.filter(f"NOT {HAS_GAP}"))
            packed = _run_exchange_round(
                packed.frame.filter(HAS_GAP), capacity, round_id * n_partitions
            )
            stalled_rounds = (
                0
                if packed.figures["n_sequences"] < prev_n_sequences
                else stalled_rounds + 1
            )
        placements = keep(
            materialize(functools.reduce(DataFrame.union, optimal_dfs, packed.frame))
        )
    # Serial numbers are unique, so the join has no hot keys.
    joined = lookup(indexed.frame, placements, ["serial", "size"], hot=NO_HOT_KEYS)
    sequence_id = expr("shiftleft(partition, 32) + bin")
    return joined.withColumn("sequence_id", sequence_id).select("row.*", *ADDED_COLUMNS)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ``pieces`` metadata."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, piece, length, ids)))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*aliased_columns(parts=parts_expr))
        .select(
            "sequence_id",
            *aliased_columns(
                ids="aggregate(parts.ids, X'', (so_far, next) -> concat(so_far, next))",
                pieces="transform(parts, p -> struct(p.doc_id, p.piece, p.offset, p.length))",
            ),
        )
    )


def _stored(packed: DataFrame) -> WriteResult:
    """Materialize placements, counting all sequences, partitions with a gap and their sequences."""
    return materialize(
        packed,
        n_sequences="count_if(offset = 0)",
        n_open_sequences=f"count_if(offset = 0 AND {HAS_GAP})",
        n_open=f"count_if(offset = 0 AND bin = 0 AND {HAS_GAP})",
    )


def _run_exchange_round(
    packed: DataFrame, capacity: int, partition_offset: int
) -> WriteResult:
    """Pair adjacent partitions in descending order of free capacity and repack each pair."""
    fullness_expr = f"sum(size) - max(n_sequences) * {capacity}"
    partitions = packed.groupBy("partition").agg(
        *aliased_columns(fullness=fullness_expr)
    )
    ranked = with_positions(partitions.orderBy("fullness", "partition"))
    pairs = replace(
        ranked, frame=ranked.frame.selectExpr("partition", "(position - 1) DIV 2 pair")
    )

    def repack_pair(table: pa.Table) -> pa.Table:
        return _repack_partition_pair(
            table.sort_by("serial"), capacity, partition_offset
        )

    paired = lookup(packed, pairs, ["partition"], hot=NO_HOT_KEYS)
    return _stored(paired.groupBy("pair").applyInArrow(repack_pair, PLACEMENT_SCHEMA))


def _repack_partition_pair(
    table: pa.Table, capacity: int, partition_offset: int
) -> pa.Table:
    """Repack two partitions together, then split the bins between them by load."""
    partitions, side = np.unique(table["partition"].to_numpy(), return_inverse=True)
    if len(partitions) == 1:
        return table.drop_columns("pair")
    sizes = table["size"].to_numpy()
    bins = 2 * table["bin"].to_numpy() + side
    repacked = best_fit_decreasing(sizes, capacity)
    if len(np.unique(repacked)) <= len(np.unique(bins)):
        bins = repacked
    # Put the emptier half in one partition so that emptier halves are paired in the next round.
    load_order = np.argsort(np.bincount(bins, sizes), kind="stable")
    is_emptier = np.isin(
        bins, load_order[np.cumsum(np.bincount(bins)[load_order]) <= len(bins) // 2]
    )
    return pa.concat_tables(
        _finalize_partition(
            table.filter(mask), partition, bins[mask], capacity, partition_offset
        )
        for partition, mask in zip(partitions, (is_emptier, ~is_emptier))
    )


def _finalize_partition(
    table: pa.Table,
    partition: int,
    bins: np.ndarray,
    capacity: int,
    partition_offset: int,
) -> pa.Table:
    """Return a partition's placements and lower bound.

    If it has an optimality gap, its full bins move to ``partition + partition_offset``.
    """
    sizes = table["size"].to_numpy()
    if len(np.unique(bins)) <= lower_bound(sizes, capacity):
        return _with_placement_and_bound(table, partition, bins, capacity)
    is_full = np.bincount(bins, sizes)[bins] == capacity
    return pa.concat_tables(
        _with_placement_and_bound(
            table.filter(mask), target_partition, bins[mask], capacity
        )
        for target_partition, mask in (
            (partition, ~is_full),
            (partition + partition_offset, is_full),
        )
    )


def _with_placement_and_bound(
    table: pa.Table, partition: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Build one partition's placement rows, with its bin count and that count's lower bound."""
    sizes = table["size"].to_numpy()
    used_bins, bins = np.unique(bins, return_inverse=True)
    return pa.table(
        {
            "size": sizes,
            "serial": table["serial"],
            "partition": np.full(len(table), partition),
            "bin": bins,
            "offset": offsets_in_bins(sizes, bins),
            "n_sequences": np.full(len(table), len(used_bins)),
            "lower_bound": np.full(len(table), lower_bound(sizes, capacity)),
        }
    )
