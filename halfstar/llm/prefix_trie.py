"""Build a prefix trie over all conversations to measure the savings from prefix caching.

Data is sharded by conversation rather than by prefix, so a common prefix does not become a hot key
and deeper tries need no extra iterations. A node's *owner* is its member with the smallest id. Each
shard builds a local trie as flat arrays indexed by a minimal perfect hash, counts each leaf or
child only for its owner, and aggregates bottom-up. Summing across shards gives each node's totals.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col

from halfstar.functions.sql import bucket, aliased_columns, struct
from halfstar.llm.batches import flatten_lists, list_array, run_starts
from halfstar.llm.conversations import IS_MULTI_SEGMENT, IS_SINGLE_SEGMENT
from halfstar.llm.digests import EMPTY_SHA256, joined_sha256
from halfstar.llm.perfect_hash import PerfectHash
from halfstar.llm.words import WORD_PATTERN
from halfstar.operators.running import compute_running_aggregates
from halfstar.operators.skew import lookup
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    scratch_scope,
    create_scratch_table,
)

PREFIXES_PER_SHARD = 250_000
# The ids of conversations ending at a node are checksummed in batches of up to 2 ** RUN_BITS.
RUN_BITS = 12

SEGMENT_COLUMNS = ("conv_id", "segment", "n_segments")
NODE_KEYS = ["conv_id", "depth"]
DIGEST_COLUMNS = ("high", "low")
SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")
SUM_COLUMNS = ("n_convs", "n_children", *SUBTREE_SUM_COLUMNS)
NODE_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in (*NODE_KEYS, "parent_conv_id", *SUM_COLUMNS)
)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie whose nodes are keyed by smallest member id (``conv_id``) and ``depth``.

    ``nodes`` also holds ``parent_conv_id``, the member count (``n_convs``), ``n_children``, the
    subtree's leaf count (``n_leaves``) and ``saved_tokens``: the number of words in the subtree that
    caching avoids reprocessing. ``ends`` maps each ``member`` to the node where it ends.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text`` (null for the root)."""
        segments = _with_turn_offsets(conversations.select(*SEGMENT_COLUMNS, "turns"))
        turns = segments.selectExpr("conv_id", "start", "posexplode(turns) AS (i, t)")
        turn_texts = turns.selectExpr(
            "conv_id", "start + i + 1 AS depth", "t.role", "t.text"
        )
        return self.nodes.join(turn_texts, NODE_KEYS, "left")

    def reuse(self) -> DataFrame:
        """Return prefix reuse statistics per conversation, assuming processing in id order.

        The first ``n_reused`` of its ``n_turns`` were first seen in ``reuses_conv_id``, which is
        null if no turns are reused. Training on the remaining turns visits every node exactly once.
        ``is_covered`` is true if the conversation is a prefix of a longer one or a duplicate of an
        earlier one, so it can be dropped without losing any nodes.
        """
        first_owned_expr = "min(struct(depth, parent_conv_id)) FILTER (WHERE depth > 0)"
        owners = self.nodes.groupBy(col("conv_id").alias("member")).agg(
            *aliased_columns(
                first_own=first_owned_expr, owns_leaf="any(n_children = 0)"
            )
        )
        return self.ends.join(owners.hint("merge"), "member", "left").selectExpr(
            "member AS conv_id",
            "depth AS n_turns",
            "coalesce(first_own.depth - 1, depth) AS n_reused",
            "if(n_reused > 0, coalesce(first_own.parent_conv_id, conv_id), NULL) AS reuses_conv_id",
            "owns_leaf IS NOT TRUE AS is_covered",
        )

    def with_end_checksums(self) -> DataFrame:
        """Add ``ends_sha256`` to each node: a hash of the sorted, comma-joined ids ending there."""
        id_batches = self.ends.groupBy(
            *NODE_KEYS, *aliased_columns(run=f"shiftright(member, {RUN_BITS})")
        ).agg(*aliased_columns(ids="array_join(sort_array(collect_list(member)), ',')"))
        digests = joined_sha256(id_batches, NODE_KEYS, "run", "ids", ",").toDF(
            *NODE_KEYS, "ends_sha256"
        )
        nodes = self.nodes.join(digests.hint("merge"), NODE_KEYS, "left")
        return nodes.fillna({"ends_sha256": EMPTY_SHA256})


def build_trie(
    conversations: DataFrame, shard_rows: int = PREFIXES_PER_SHARD
) -> PrefixTrie:
    """Build a prefix trie from gathered or repaired conversations.

    Each distinct sequence of leading turns, by role and full text, is a node whose members are the
    conversations that start with it. Prefixes are compared by 128-bit digests. Identical
    conversations end at the same node, and those without turns end at the root. Extra columns are
    ignored, and empty input produces no nodes, not even a root. See ``gather_conversations`` for
    the handling of nulls, ties and duplicate rows. ``shard_rows`` limits memory usage and does not
    affect the result.
    """
    spark = conversations.sparkSession
    with scratch_scope(spark) as retain:
        prefixes = _hash_prefixes(conversations)
        prefix_counts = _with_node_counts(prefixes.frame)
        ends = (
            prefix_counts.filter("is_end")
            .select("owner", "depth", "conv_id")
            .toDF(*NODE_KEYS, "member")
        )
        prefix_counts = prefix_counts.drop("is_end")
        if prefixes.figures["has_anchors"]:
            prefix_counts = prefix_counts.unionByName(
                _transfer_anchor_sums(prefix_counts), allowMissingColumns=True
            )
        n_shards = max(shuffle_partitions(spark), math.ceil(prefixes.rows / shard_rows))
        shard_expr = f"{bucket(n_shards, 'conv_id', 'segment')} AS shard"
        nodes = (
            prefix_counts.selectExpr("* EXCEPT (conv_id, segment)", shard_expr)
            .groupBy("shard")
            .applyInArrow(_build_shard_nodes, NODE_SCHEMA)
            .groupBy(NODE_KEYS)
            .agg(
                *aliased_columns(
                    parent_conv_id="max(parent_conv_id)",
                    **{name: f"sum({name})" for name in SUM_COLUMNS},
                )
            )
        )
        return PrefixTrie(
            retain(materialize(nodes)).frame, retain(materialize(ends)).frame
        )


def _hash_prefixes(conversations: DataFrame) -> WriteResult:
    """Materialize one row per conversation and prefix, with the prefix's digest.

    The digest is the XOR of the hashes of each turn and its depth. Every segment after the first
    starts with an *anchor*: a copy of the previous segment's last prefix.
    """
    turn_hash_expr = struct(
        **{name: f"xxhash64('{name}', t.role, t.text)" for name in DIGEST_COLUMNS},
        n_words=f"regexp_count(t.text, r'{WORD_PATTERN}')",
    )
    turns_expr = f"transform(turns, t -> {turn_hash_expr}) AS turns"
    hashed_segments = materialize(
        conversations.selectExpr(*SEGMENT_COLUMNS, turns_expr),
        any_cut=f"any({IS_MULTI_SEGMENT})",
    )
    any_cut = hashed_segments.figures["any_cut"]
    positional_hashes = {
        f"{name}s": f"transform(turns, (t, i) -> xxhash64(t.{name}, start + i))"
        for name in DIGEST_COLUMNS
    }
    segments = _with_turn_offsets(hashed_segments.frame, any_cut).select(
        "*", *aliased_columns(**positional_hashes)
    )
    segment_digests = {
        name: f"aggregate({name}s, 0L, (so_far, step) -> so_far ^ step)"
        for name in DIGEST_COLUMNS
    }
    segments = _with_preceding_aggregates(
        segments, any_cut, "bit_xor", "^", **segment_digests
    )
    running_xor_udf = arrow_udf(_running_xor, "array<bigint>")
    prefix_digests = {
        f"{name}s": running_xor_udf(array_prepend(f"{name}s", col(name)))
        for name in DIGEST_COLUMNS
    }
    prefix_struct = struct(
        depth="start + i",
        **{name: f"{name}s[i]" for name in DIGEST_COLUMNS},
        **{f"parent_{name}": f"get({name}s, i - 1)" for name in DIGEST_COLUMNS},
        n_words="coalesce(get(turns, i - 1).n_words, 0)",
        is_anchor="i = 0 AND segment > 0",
        is_end="start + i = n_turns AND (i > 0 OR segment = 0)",
    )
    prefixes_expr = f"inline(transform(sequence(0, size(turns)), i -> {prefix_struct}))"
    prefixes = segments.withColumns(prefix_digests).selectExpr(
        "conv_id", "segment", prefixes_expr
    )
    return materialize(prefixes, has_anchors="any(is_anchor)")


def _with_turn_offsets(segments: DataFrame, any_cut: bool = True) -> DataFrame:
    """Add the conversation's turn count (``n_turns``) and the segment's turn offset (``start``)."""
    with_counts = segments.filter(IS_SINGLE_SEGMENT).selectExpr(
        "*", "bigint(size(turns)) AS n_turns"
    )
    if any_cut:
        multi_segment = segments.filter(IS_MULTI_SEGMENT)
        turn_counts = materialize(
            multi_segment.groupBy("conv_id").agg(
                *aliased_columns(n_turns="sum(size(turns))")
            )
        )
        with_counts = with_counts.unionByName(
            lookup(multi_segment, turn_counts, ["conv_id"])
        )
    return _with_preceding_aggregates(
        with_counts, any_cut, "sum", "-", start="bigint(size(turns))"
    )


def _with_preceding_aggregates(
    segments: DataFrame, any_cut: bool, agg_func: str, inverse_op: str, **values: str
) -> DataFrame:
    """Add ``agg_func`` of each value over the conversation's preceding segments, or 0 if none."""
    single_segment = segments.filter(IS_SINGLE_SEGMENT).withColumns(
        dict.fromkeys(values, F.expr("0L"))
    )
    if not any_cut:
        return single_segment
    multi_segment = segments.filter(IS_MULTI_SEGMENT).select(
        "*", *aliased_columns(**values)
    )
    inclusive_aggs = compute_running_aggregates(
        multi_segment, ["conv_id"], ["segment"], **dict.fromkeys(values, agg_func)
    )
    exclusive_columns = {
        name: F.expr(f"{name} {inverse_op} {expr}") for name, expr in values.items()
    }
    return single_segment.unionByName(inclusive_aggs.withColumns(exclusive_columns))


def _running_xor(lists: pa.Array) -> pa.Array:
    offsets, values = flatten_lists(lists)
    prefix_xor = np.bitwise_xor.accumulate(np.append(0, values))
    return list_array(
        offsets, prefix_xor[1:] ^ np.repeat(prefix_xor[offsets[:-1]], np.diff(offsets))
    )


def _with_node_counts(prefixes: DataFrame) -> DataFrame:
    """Add each prefix's node ``owner`` and its contribution to that node's counts."""
    shared_prefixes = materialize(
        prefixes.filter("NOT is_anchor")
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            *aliased_columns(
                smallest="min(conv_id)", all_end="every(is_end)", n="count(*)"
            )
        )
        .filter("n > 1")
        .drop("n")
    )
    return lookup(prefixes, shared_prefixes, DIGEST_COLUMNS).selectExpr(
        "* EXCEPT (n_words, is_anchor, smallest, all_end)",
        "coalesce(smallest, conv_id) AS owner",
        "int(NOT is_anchor) AS n_convs",
        "n_convs * int(owner = conv_id) AS n_owned",
        "bigint(n_owned * int(coalesce(all_end, is_end))) AS n_leaves",
        "bigint((n_convs - n_owned) * n_words) AS saved_tokens",
    )


def _transfer_anchor_sums(prefix_counts: DataFrame) -> DataFrame:
    """Build adjustment rows moving each anchor's subtree sums to the previous segment's shard."""
    sum_columns = aliased_columns(
        **{name: f"sum({name})" for name in SUBTREE_SUM_COLUMNS}
    )
    segments = create_scratch_table(
        prefix_counts.filter("segment > 0")
        .groupBy("conv_id", "segment", *aliased_columns(backwards="-segment"))
        .agg(
            *sum_columns,
            *aliased_columns(anchor="min(struct(depth, high, low, owner))"),
        )
    )
    subtree_sums = compute_running_aggregates(
        segments,
        ["conv_id"],
        ["backwards"],
        **dict.fromkeys(SUBTREE_SUM_COLUMNS, "sum"),
    )
    return subtree_sums.selectExpr("*", "explode(array(1, -1)) AS sign").selectExpr(
        "conv_id",
        "segment - int(sign > 0) AS segment",
        "anchor.*",
        *(f"sign * {name} AS {name}" for name in SUBTREE_SUM_COLUMNS),
    )


def _build_shard_nodes(rows: pa.Table) -> pa.Table:
    """Build the trie nodes for one shard's conversations, with the shard's partial counts."""

    def stack_columns(table: pa.Table, *names: str) -> np.ndarray:
        return np.column_stack([table[name].fill_null(0).to_numpy() for name in names])

    hash_table = PerfectHash(
        stack_columns(
            rows.group_by(list(DIGEST_COLUMNS)).aggregate([]), *DIGEST_COLUMNS
        )
    )
    slots = hash_table.slots(stack_columns(rows, *DIGEST_COLUMNS))
    has_parent = rows["parent_high"].is_valid().to_numpy()
    parent_slots = hash_table.slots(
        stack_columns(rows, "parent_high", "parent_low")[has_parent]
    )
    node_keys = np.empty((len(hash_table), 2), np.int64)
    parents = np.full(len(hash_table), -1)
    row_keys = stack_columns(rows, "owner", "depth")
    node_keys[slots], parents[slots[has_parent]] = row_keys, parent_slots
    if (node_keys[slots] != row_keys).any() or (
        parents[slots[has_parent]] != parent_slots
    ).any():
        raise RuntimeError("Two different prefixes have the same digest")
    owners, depths = node_keys.T

    contributions = stack_columns(rows, "n_convs", "n_owned", *SUBTREE_SUM_COLUMNS)
    counts = np.zeros((len(hash_table), contributions.shape[1]), np.int64)
    np.add.at(counts, slots, contributions)
    n_convs = counts[:, 0]
    n_owned = counts[:, 1]
    subtree_sums = counts[:, 2:]
    children = np.flatnonzero(parents >= 0)
    children = children[np.argsort(-depths[children])]
    for level in np.split(children, run_starts(depths[children])[1:]):
        np.add.at(subtree_sums, parents[level], subtree_sums[level])
    owned_children = children[n_owned[children] > 0]
    return pa.table(
        {
            "conv_id": owners,
            "depth": depths,
            "parent_conv_id": pa.array(owners[parents], mask=parents < 0),
            "n_convs": n_convs,
            "n_children": np.bincount(
                parents[owned_children], minlength=len(hash_table)
            ),
            **dict(zip(SUBTREE_SUM_COLUMNS, subtree_sums.T)),
        }
    )
