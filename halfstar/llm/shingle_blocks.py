"""Assign documents to blocks by prefix filtering, so every similar pair shares at least one block.

Shingles are sorted in a global order, with common shingles last. Similar sets share many prefix
shingles, so blocking on prefixes is sufficient. A shingle's block id is the smallest id of the
documents containing it, which maps most of a prefix to the same block. A document may also skip its
lowest-weight blocks, as long as they total less than half of the required prefix overlap.
"""

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import (
    find_sorted,
    list_array,
    lengths_to_offsets,
    chunk_by_weight,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from halfstar.llm.words import mix64, hash_shingles
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import materialize, drop_scratch_tables

# Number of common shingles to broadcast, at 24 bytes each. Affects performance, not results.
MAX_COMMON_SHINGLES = 200_000
BANDS_PER_DOUBLING = 8
# Prefixes extend past the length that guarantees one shared shingle by this percentage of the set.
# Similar sets then share many prefix shingles, so one coincidental phrase does not make a document
# a candidate.
EXTRA_PREFIX_PERCENT = 12
SHINGLES_PER_CHUNK = 2_000_000
SHINGLES_PER_PART = 500_000

PREFIX_SCHEMA = (
    "part BIGINT, shingle ARRAY<BIGINT>, doc_id ARRAY<BIGINT>, needed ARRAY<INT>"
)
MATCH_SCHEMA = f"{PREFIX_SCHEMA}, block ARRAY<BIGINT>, n ARRAY<BIGINT>"
CANDIDATE_SCHEMA = (
    "doc_id BIGINT, first BIGINT, matched ARRAY<BIGINT>, counts ARRAY<BIGINT>"
)
BLOCK_ASSIGNMENT_SCHEMA = (
    "doc_id BIGINT, size BIGINT, tail ARRAY<BIGINT>, blocks ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class Similarity:
    """Sets of ``n_words``-word shingles match at a Jaccard similarity of at least ``percent``."""

    n_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity lies from 1 to 100 percent"
            )

    def can_link(
        self, overlap: np.ndarray, size: int, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size has with any matching set."""
        return _ceil_percent(sizes, self.percent)


class _CommonShingles(NamedTuple):
    """Common shingles in ascending order, with their 1-based frequency ranks and block ids."""

    shingles: np.ndarray
    ranks: np.ndarray
    blocks: np.ndarray


class _OrderedSets:
    """Shingle sets for a batch of texts in global order: ascending, with common shingles last."""

    def __init__(
        self, texts: pa.Array, similarity: Similarity, common: _CommonShingles
    ) -> None:
        self.offsets, shingles = hash_shingles(texts, similarity.n_words)
        self.sizes = np.diff(self.offsets)
        common_indices = find_sorted(common.shingles, shingles)
        is_common = common_indices >= 0
        sort_keys = np.repeat(np.arange(len(texts)) << 32, self.sizes)
        sort_keys[is_common] += common.ranks[common_indices[is_common]]
        order = np.argsort(sort_keys, kind="stable")
        self.shingles = shingles[order]
        self.listed = common_indices[order]

        min_overlaps = similarity.least_overlap(self.sizes)
        prefix_extensions = np.minimum(
            _ceil_percent(self.sizes, EXTRA_PREFIX_PERCENT), min_overlaps
        )
        self.fronts = self.sizes - min_overlaps + prefix_extensions
        self.n_rare = np.minimum(
            self.fronts, np.diff(lengths_to_offsets(~is_common)[self.offsets])
        )
        self.least_shared = _ceil_percent(min_overlaps, EXTRA_PREFIX_PERCENT)
        # Number of rare prefix shingles required in other prefixes; common ones count as matched.
        self.needed = self.least_shared - (self.fronts - self.n_rare)


def assign_blocks(
    texts: DataFrame, similarity: Similarity, max_common: int = MAX_COMMON_SHINGLES
) -> DataFrame:
    """Return the shingle set ``size`` and ``blocks`` (usually empty) for each row of ``texts``.

    A document with blocks also has a ``tail``: the suffix of its ordered shingles, starting at the
    first that also occurs in another prefix. No matching document shares an earlier shingle.
    """
    common, n_shingles = _find_common_shingles(texts, similarity, max_common)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(tuple(common))
    prefix_fraction = (100 - similarity.percent + EXTRA_PREFIX_PERCENT) / 100
    n_parts = max(1, math.ceil(n_shingles * prefix_fraction / SHINGLES_PER_PART))
    matches = materialize(
        texts.filter("doc_id IS NOT NULL")
        .mapInArrow(
            functools.partial(
                _extract_rare_prefixes, similarity, common_broadcast, n_parts
            ),
            PREFIX_SCHEMA,
        )
        .groupBy("part")
        .applyInArrow(lambda part: _match_prefixes(part, n_parts), MATCH_SCHEMA)
        .groupBy("part")
        .applyInArrow(_select_candidates, CANDIDATE_SCHEMA)
    )
    assign_partition_blocks = functools.partial(
        _assign_partition_blocks, similarity, common_broadcast
    )
    return lookup(texts, matches, ["doc_id"]).mapInArrow(
        assign_partition_blocks, BLOCK_ASSIGNMENT_SCHEMA
    )


def _find_common_shingles(
    texts: DataFrame, similarity: Similarity, limit: int
) -> tuple[_CommonShingles, int]:
    """Return the shingles repeated most within chunks of the corpus, and the total shingle count.

    Their blocks are assigned here, which keeps the hottest keys out of the prefix shuffle.
    """
    shingle_counts = materialize(
        texts.filter("doc_id IS NOT NULL")
        .mapInArrow(
            functools.partial(_count_repeated_shingles, similarity),
            "shingle LONG, n LONG, block LONG",
        )
        .groupBy("shingle")
        .agg(*aliased_columns(n="sum(n)", block="min(block)")),
        total="coalesce(sum(if(shingle IS NULL, n, 0)), 0)",
    )
    top_shingles = _most_frequent(
        shingle_counts.frame.filter("shingle IS NOT NULL"), limit
    ).toArrow()
    drop_scratch_tables(shingle_counts)
    top_shingles = top_shingles.sort_by([("n", "descending"), ("shingle", "ascending")])
    shingles, blocks = (top_shingles[name].to_numpy() for name in ("shingle", "block"))
    order = np.argsort(shingles)
    return (
        _CommonShingles(shingles[order], len(order) - order, blocks[order]),
        shingle_counts.figures["total"],
    )


def _most_frequent(shingle_counts: DataFrame, limit: int) -> DataFrame:
    """Select roughly the top ``limit`` shingles by ``n``, by histogram cutoff and hash sampling."""
    band_expr = f"int({BANDS_PER_DOUBLING} * log2(n))"
    histogram = (
        shingle_counts.groupBy(*aliased_columns(band=band_expr)).count().collect()
    )
    for band, n_shingles in sorted(histogram, reverse=True):
        if n_shingles > limit:
            is_sampled = f"pmod(xxhash64(shingle), {n_shingles}) < {limit}"
            return shingle_counts.filter(
                f"{band_expr} > {band} OR {band_expr} = {band} AND {is_sampled}"
            )
        limit -= n_shingles
    return shingle_counts


def _count_repeated_shingles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's repeated shingle counts, plus a null-shingle row with the chunk total."""
    shingle_batches = (
        (
            batch["doc_id"].to_numpy().copy(),
            *hash_shingles(batch["text"], similarity.n_words),
        )
        for batch in slice_text_batches(batches)
    )
    for chunk in chunk_by_weight(
        shingle_batches,
        lambda arrays: len(arrays[0]) + len(arrays[2]),
        SHINGLES_PER_CHUNK,
    ):
        sorted_shingles = np.sort(
            np.concatenate([shingles for _, _, shingles in chunk])
        )
        repeated, repeat_counts = np.unique_counts(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        )
        blocks = np.full(len(repeated), np.iinfo(np.int64).max)
        for doc_ids, offsets, shingles in chunk:
            indices = find_sorted(repeated, shingles)
            np.minimum.at(
                blocks,
                indices[indices >= 0],
                np.repeat(doc_ids, np.diff(offsets))[indices >= 0],
            )
        batch = pa.record_batch(
            {"shingle": repeated, "n": repeat_counts + 1, "block": blocks}
        )
        yield batch
        yield pa.RecordBatch.from_pylist([{"n": len(sorted_shingles)}], batch.schema)


def _extract_rare_prefixes(
    similarity: Similarity,
    shared: Broadcast,
    n_parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's rare prefix shingles, packed into hash partitions by shingle."""
    common = _CommonShingles(*shared.value)

    def extract_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _OrderedSets(batch["text"], similarity, common)
        return pa.record_batch(
            {
                "shingle": sets.shingles[concat_ranges(sets.offsets[:-1], sets.n_rare)],
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), sets.n_rare),
                "needed": np.repeat(sets.needed.astype(np.int32), sets.n_rare),
            }
        )

    for chunk in chunk_by_weight(
        map(extract_entries, slice_text_batches(batches)), len, SHINGLES_PER_PART
    ):
        yield from _pack_entries(
            pa.Table.from_batches(chunk), "shingle", n_parts
        ).to_batches()


def _match_prefixes(part: pa.Table, n_parts: int) -> pa.Table:
    """Return the first shared shingle and the shared shingle count per document and block."""
    entries = _unpack_entries(part)
    order = np.argsort(entries["shingle"].to_numpy())
    doc_ids = entries["doc_id"].to_numpy()[order]
    starts = run_starts(entries["shingle"].to_numpy()[order])
    lengths = np.diff(starts, append=len(order))
    blocks = np.repeat(np.minimum.reduceat(doc_ids, starts), lengths)
    is_shared = blocks < np.repeat(np.maximum.reduceat(doc_ids, starts), lengths)
    matches = (
        entries.take(order[is_shared])
        .append_column("block", pa.array(blocks[is_shared]))
        .group_by(["doc_id", "block"], use_threads=False)
        .aggregate([("shingle", "count"), ("shingle", "min"), ("needed", "min")])
        .rename_columns(
            {"shingle_count": "n", "shingle_min": "shingle", "needed_min": "needed"}
        )
    )
    return _pack_entries(matches, "doc_id", n_parts)


def _select_candidates(part: pa.Table) -> pa.Table:
    """Return documents with enough matches, with their first match and per-block match counts."""
    doc_aggregations = [("n_sum", "sum"), ("needed_min", "min"), ("shingle_min", "min")]
    return (
        _unpack_entries(part)
        .group_by(["doc_id", "block"], use_threads=False)
        .aggregate([("n", "sum"), ("needed", "min"), ("shingle", "min")])
        .group_by("doc_id", use_threads=False)
        .aggregate([*doc_aggregations, ("block", "list"), ("n_sum", "list")])
        .filter(pc.field("n_sum_sum") >= pc.field("needed_min_min"))
        .select(["doc_id", "shingle_min_min", "block_list", "n_sum_list"])
        .rename_columns(["doc_id", "first", "matched", "counts"])
    )


def _assign_partition_blocks(
    similarity: Similarity, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    common = _CommonShingles(*shared.value)
    for batch in slice_text_batches(batches):
        sets = _OrderedSets(batch["text"], similarity, common)
        has_matches = batch["first"].is_valid().to_numpy(zero_copy_only=False)
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        suffix_starts = sets.sizes.copy()
        blocks = [[]] * len(batch)
        for row in np.flatnonzero(
            has_id & (sets.sizes > 0) & (has_matches | (sets.needed <= 0))
        ):
            first_match, matched_blocks, counts = (
                batch[c][row].as_py() for c in ("first", "matched", "counts")
            )
            rare_shingles = sets.shingles[sets.offsets[row] :][: sets.n_rare[row]]
            suffix_starts[row] = (
                len(rare_shingles)
                if first_match is None
                else np.searchsorted(rare_shingles, first_match)
            )
            blocks[row] = _select_prefix_blocks(
                sets, row, dict(zip(matched_blocks or [], counts or [])), common
            )
        suffixes = sets.shingles[
            concat_ranges(sets.offsets[:-1] + suffix_starts, sets.sizes - suffix_starts)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sets.sizes,
                "tail": list_array(
                    lengths_to_offsets(sets.sizes - suffix_starts), suffixes
                ),
                "blocks": pa.array(blocks, pa.list_(pa.int64())),
            }
        )


def _select_prefix_blocks(
    sets: _OrderedSets, row: int, match_counts: dict[int, int], common: _CommonShingles
) -> list[int]:
    """Return a document's prefix blocks, dropping the lowest-weight ones that are safe to skip."""
    common_indices = sets.listed[sets.offsets[row] :][
        sets.n_rare[row] : sets.fronts[row]
    ]
    weights = Counter(common.blocks[common_indices].tolist()) + Counter(match_counts)
    n_skipped = np.searchsorted(
        2 * np.cumsum(sorted(weights.values())), sets.least_shared[row]
    )
    return sorted(weights, key=lambda block: (weights[block], -block))[n_skipped:]


def _pack_entries(entries: pa.Table, partition_key: str, n_parts: int) -> pa.Table:
    """Pack entries into a row of lists per hash partition, which shuffles faster than flat rows."""
    hashes = mix64(entries[partition_key].to_numpy().astype(np.uint64))
    partition_ids = (hashes % n_parts).astype(np.min_scalar_type(n_parts))
    order = np.argsort(partition_ids, kind="stable")
    starts = run_starts(partition_ids[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        c: list_array(offsets, entries[c].to_numpy()[order])
        for c in entries.column_names
    }
    return pa.table(
        {"part": partition_ids[order[starts]].astype(np.int64), **list_columns}
    )


def _unpack_entries(part: pa.Table) -> pa.Table:
    return pa.table(
        {name: pc.list_flatten(part[name]) for name in part.column_names[1:]}
    )


def _ceil_percent(values: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``ceil(values * percent / 100)`` using integer arithmetic."""
    return (values * percent + 99) // 100
