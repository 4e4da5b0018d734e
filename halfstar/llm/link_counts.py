"""Node degrees in the shingle Jaccard join: the number of other rows each document links to.

Grouping needs only a spanning forest of the links (``jaccard``), but degrees need every link.
Identical texts are deduplicated and weighted by their count, and links are counted within tasks, so
no pair table is materialized. The cost is still quadratic in a group of distinct near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.llm.batches import flatten_lists, run_starts
from halfstar.llm.columns import select_id_and_text
from halfstar.llm.count_tree import find_linked_pairs
from halfstar.llm.jaccard import DOCUMENT_WEIGHT, SHARD_WEIGHT
from halfstar.llm.shingle_blocks import Similarity, assign_blocks
from halfstar.operators.skew import lookup
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import materialize, scratch_scope, create_scratch_table


def count_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_weight: int = SHARD_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows with similar text.

    Texts are linked as in ``jaccard_groups`` and identified by a 64-bit hash. Ids are not used for
    matching, so rows with a null or duplicate id are counted normally. A null or blank text has no
    links. ``shard_weight`` limits memory use and does not affect the result.
    """
    keyed_docs = select_id_and_text(docs, id_column, text_column).selectExpr(
        "*", "xxhash64(text) AS text_key"
    )
    with scratch_scope(docs.sparkSession) as keep:
        distinct_texts = create_scratch_table(
            assign_blocks(
                keyed_docs.selectExpr("text_key AS doc_id", "text"), similarity
            )
            .groupBy(*aliased_columns(text_key="doc_id"), "size", "tail", "blocks")
            .agg(*aliased_columns(copies="count(*)"))
        )
        duplicate_counts = distinct_texts.filter("size > 0 AND copies > 1").selectExpr(
            "text_key", "copies - 1"
        )
        counts = _count_partial_links(distinct_texts, similarity, shard_weight).union(
            duplicate_counts
        )
        totals = keep(
            materialize(
                counts.groupBy("text_key").agg(*aliased_columns(n_links="sum(n_links)"))
            )
        )
    joined = lookup(keyed_docs.drop("text"), totals, ["text_key"])
    return joined.selectExpr("doc_id", "coalesce(n_links, 0) AS n_links")


def _count_partial_links(
    distinct_texts: DataFrame, similarity: Similarity, shard_weight: int
) -> DataFrame:
    """Count each text's links per tile: a pair of shards in a block, including self-pairs."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        offsets, shingles = flatten_lists(tile["tail"])
        shingle_sets = np.split(shingles, offsets[1:-1])
        sizes = tile["size"].to_numpy()
        links = find_linked_pairs(
            shingle_sets, sizes, _assigned_pairs(tile), similarity.can_link
        )
        n_links = (links | links.T) @ tile["copies"].to_numpy()
        return pa.table({"text_key": tile["text_key"], "n_links": n_links}).filter(
            n_links > 0
        )

    members = distinct_texts.selectExpr("*", "explode(blocks) AS block")
    n_shards = f"ceil(sum(size(tail) + {DOCUMENT_WEIGHT}) / {shard_weight})"
    blocks = members.groupBy("block").agg(
        *aliased_columns(n_shards=n_shards, n_members="count(*)")
    )
    shard_columns = aliased_columns(
        shard=bucket("n_shards", "text_key"), other="explode(sequence(0, n_shards - 1))"
    )
    return (
        lookup(members, materialize(blocks.filter("n_members > 1")), ["block"], "inner")
        .select("*", *shard_columns)
        .selectExpr("*", "least(shard, other) AS low", "greatest(shard, other) AS high")
        .repartition(
            shuffle_partitions(distinct_texts.sparkSession), "block", "low", "high"
        )
        .groupBy("block", "low", "high")
        .applyInArrow(count_tile_links, "text_key BIGINT, n_links BIGINT")
    )


def _assigned_pairs(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs assigned to this tile, so that no pair is counted twice.

    A pair belongs to the tile for its texts' shards, in the first block that the texts share.
    """
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    shards = tile["shard"].to_numpy()
    is_assigned = np.tril((shards[:, None] != shards) | (low == high), -1)
    offsets, blocks = flatten_lists(tile["blocks"])
    earlier_entries = np.argsort(blocks)[: np.count_nonzero(blocks < block)]
    row_indices = np.repeat(np.arange(len(tile)), np.diff(offsets))[earlier_entries]
    for block_rows in np.split(row_indices, run_starts(blocks[earlier_entries])):
        is_assigned[np.ix_(block_rows, block_rows)] = False
    return is_assigned
