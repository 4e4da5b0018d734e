"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are assigned to blocks (``shingle_blocks``), and each block is joined using an R-tree of
count vectors (``count_tree``). Blocks too large for one task are split into shards. No step emits
all pairs in a group: tasks return a spanning forest of the links they find. For the total number of
links per document, see ``link_counts``.
"""

import functools
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    min_by,
    monotonically_increasing_id,
    struct,
)

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.llm.batches import flatten_lists
from halfstar.llm.columns import select_id_and_text, wrap_in_struct
from halfstar.llm.count_tree import link_sets
from halfstar.llm.shingle_blocks import MAX_COMMON_SHINGLES, Similarity, assign_blocks
from halfstar.operators.components import connected_components
from halfstar.operators.skew import lookup
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    scratch_scope,
    create_scratch_table,
)

# Target shard size in shingles, including a fixed overhead of DOCUMENT_WEIGHT per document.
SHARD_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 1_000
KINDS = ("rest", "passive", "core")


def jaccard_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_weight: int = SHARD_WEIGHT,
    max_common: int = MAX_COMMON_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    The full text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by
    length and a 57-bit hash. Documents are linked if their similarity is at or above the threshold.
    A null or blank text has no shingles and no links. Rows with the same id form one node, linked
    through any of their texts. A row with a null id has no links and a null component.
    Other columns are ignored, and empty input produces empty output.
    ``shard_weight`` and ``max_common`` limit memory use and do not affect the result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    with scratch_scope(docs.sparkSession) as retain:
        doc_blocks = assign_blocks(texts, similarity, max_common)
        doc_blocks = create_scratch_table(
            doc_blocks.withColumn("row_id", monotonically_increasing_id())
        )
        groups = _with_component_labels(
            doc_blocks["doc_id", "size"],
            _find_components(doc_blocks, similarity, shard_weight),
        )
        return retain(
            materialize(groups.toDF("doc_id", "n_shingles", "component_id"))
        ).frame


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by the smallest text. All rows with a null id are kept.
    """
    groups = jaccard_groups(docs, similarity, id_column, text_column)
    return deduplicate_by_group(docs, groups, id_column, text_column)


def deduplicate_by_group(
    docs: DataFrame,
    groups: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate like :func:`drop_near_duplicates`, using precomputed :func:`jaccard_groups`."""
    duplicate_ids = materialize(
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                is_copy="max(doc_id <> component_id)", is_repeated="count(*) > 1"
            )
        )
        .filter("is_copy OR is_repeated")
        .drop("is_repeated"),
        n_repeated="count_if(NOT is_copy)",
    )
    rows = lookup(
        wrap_in_struct(docs, doc_id=col(id_column).cast("long")),
        duplicate_ids,
        ["doc_id"],
    )
    deduplicated = rows.filter("is_copy IS NULL").select("row")
    if duplicate_ids.figures["n_repeated"]:
        first_row = min_by("row", struct(col("row")[text_column])).alias("row")
        deduplicated = deduplicated.union(
            rows.filter("NOT is_copy").groupBy("doc_id").agg(first_row).select("row")
        )
    return deduplicated.select("row.*")


def recompute_groups(
    docs: DataFrame, groups: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Update :func:`jaccard_groups` after rows are deleted, excluding rows with a null id.

    ``docs`` holds the remaining rows and ``groups`` the previous result. Deleting rows cannot add
    links, so only the groups that lost a row are recomputed.
    """
    previous_counts = groups.groupBy("doc_id", "component_id").count()
    deleted = previous_counts.join(
        docs.groupBy("doc_id").count(), ["doc_id", "count"], "left_anti"
    )
    stale_groups = materialize(deleted.select("component_id").distinct())
    ids = (
        lookup(groups, stale_groups, ["component_id"], "left_semi")
        .select("doc_id")
        .distinct()
    )
    texts = create_scratch_table(
        lookup(docs["doc_id", "text"], materialize(ids), ["doc_id"], "left_semi")
    )
    unchanged = lookup(
        groups.filter("doc_id IS NOT NULL"), stale_groups, ["component_id"], "left_anti"
    )
    return jaccard_groups(texts, similarity).unionByName(unchanged)


def _find_components(
    doc_blocks: DataFrame, similarity: Similarity, shard_weight: int
) -> WriteResult:
    weight = f"size(tail) + {DOCUMENT_WEIGHT} AS weight"
    # In a linked pair, the smaller set's tail also meets the threshold against a set of its size.
    can_be_smaller = f"{_tail_meets_threshold(similarity, 'size')} AS can_be_smaller"
    members = doc_blocks.selectExpr(
        "* EXCEPT (blocks)", weight, can_be_smaller, "explode(blocks) AS block"
    )
    links, oversized = _link_within_shards(members, similarity, shard_weight)
    components = connected_components(links)
    if oversized is None:
        return components
    cross_links = _link_across_shards(
        _with_component_labels(oversized, components), similarity, shard_weight
    )
    return (
        connected_components(components.frame.union(cross_links.frame))
        if cross_links.rows
        else components
    )


def _link_within_shards(
    members: DataFrame, similarity: Similarity, shard_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the links within each shard, and the members of multi-shard blocks, if any.

    In those blocks, each component's smallest id is resharded and joined again as long as the
    number of extra shards at least halves. This connects a very large duplicate group in a few
    iterations.
    """
    aggregates = aliased_columns(
        n_shards=f"ceil(sum(weight) / {shard_weight})",
        n_members="count(*)",
        smallest="min(size) FILTER (WHERE can_be_smaller)",
    )
    link_dfs = []
    oversized = None
    prev_n_extra = math.inf
    while True:
        blocks = materialize(
            members.groupBy("block")
            .agg(*aggregates)
            .filter("n_members > 1 AND smallest IS NOT NULL")
            .drop("n_members"),
            n_shards="coalesce(sum(n_shards - 1), 0)",
        )
        candidates = lookup(members, blocks, ["block"], "inner")
        candidates = candidates.filter(
            _tail_meets_threshold(similarity, "smallest")
        ).drop("smallest")
        shards = candidates.selectExpr(
            "*", "doc_id AS label", f"{bucket('n_shards', 'row_id')} AS tile"
        )
        links = materialize(_join_tiles(shards, similarity))
        link_dfs.append(links.frame.select("label", "root"))
        n_extra = blocks.figures["n_shards"]
        multi_shard = candidates.filter("n_shards > 1").drop("n_shards")
        if n_extra and oversized is None:
            oversized = multi_shard
        if not 0 < 2 * n_extra <= prev_n_extra:
            return functools.reduce(DataFrame.union, link_dfs), oversized
        non_roots = replace(
            links, frame=links.frame.selectExpr("block", "label AS doc_id")
        )
        members = create_scratch_table(
            lookup(multi_shard, non_roots, ["block", "doc_id"], "left_anti")
        )
        prev_n_extra = n_extra


def _link_across_shards(
    members: DataFrame, similarity: Similarity, shard_weight: int
) -> WriteResult:
    """Find links between components that share a block but were not compared within a shard.

    A block's members fall into three kinds, each sharded separately: ``core`` (the largest
    component), ``passive`` (cannot be the smaller set of a linked pair) and ``rest``. Only ``rest``
    is self-joined, so for duplicates of one text or documents generated from one template, the
    number of tiles grows linearly.
    """
    weights = members.groupBy("block", "label").agg(
        *aliased_columns(weight="sum(weight)")
    )
    aggregates = aliased_columns(
        core="max_by(label, struct(weight, label))", n_labels="count(*)"
    )
    cores = materialize(
        weights.groupBy("block").agg(*aggregates).filter("n_labels > 1")
    )
    kind = "CASE WHEN label = core THEN 'core' WHEN can_be_smaller THEN 'rest' ELSE 'passive' END"
    members = lookup(members, cores, ["block"], "inner").selectExpr(
        "*", f"{kind} AS kind"
    )
    counts = {
        f"n_{k}": f"ceil(sum(if(kind = '{k}', weight, 0)) / {shard_weight})"
        for k in KINDS
    }
    shard_counts = materialize(members.groupBy("block").agg(*aliased_columns(**counts)))
    shard_columns = aliased_columns(
        n_shards="n_rest + n_passive + n_core",
        first="CASE kind WHEN 'rest' THEN 0 WHEN 'passive' THEN n_rest ELSE n_shards - n_core END",
        n_own="CASE kind WHEN 'rest' THEN n_rest WHEN 'passive' THEN n_passive ELSE n_core END",
        n_skipped="if(kind = 'rest', 0, n_own)",
        shard=f"first + {bucket('n_own', 'row_id')}",
    )
    tiles = (
        lookup(members, shard_counts, ["block"], "inner")
        .select("*", *shard_columns)
        .selectExpr("*", "explode(sequence(0, n_shards - n_skipped - 1)) AS nth")
        .selectExpr("*", "if(nth < first, nth, nth + n_skipped) AS partner")
        .selectExpr(
            "*", "greatest(shard, partner) * n_shards + least(shard, partner) AS tile"
        )
        # Tiles are small but slow to process, so pin the partition count to prevent AQE coalescing.
        .repartition(shuffle_partitions(members.sparkSession), "block", "tile")
    )
    return materialize(_join_tiles(tiles, similarity).select("label", "root"))


def _tail_meets_threshold(similarity: Similarity, other_size: str) -> str:
    """Build SQL testing if a row would match a set of ``other_size`` containing its whole tail."""
    return f"100L * size(tail) >= {similarity.percent} * (size + {other_size} - size(tail))"


def _join_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Self-join each tile, mapping each non-root ``label`` to its component's minimum, ``root``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        offsets, shingles = flatten_lists(tile["tail"])
        sets = np.split(shingles, offsets[1:-1])
        labels = tile["label"].to_numpy()
        roots = link_sets(sets, tile["size"].to_numpy(), labels, similarity.can_link)
        first_indices = np.unique(labels, return_index=True)[1]
        non_roots = first_indices[roots[first_indices] != labels[first_indices]]
        return (
            tile.select(["block", "label"])
            .append_column("root", pa.array(roots))
            .take(non_roots)
        )

    grouped = tiles.select("block", "tile", "label", "size", "tail").groupBy(
        "block", "tile"
    )
    return grouped.applyInArrow(join_tile, "block BIGINT, label BIGINT, root BIGINT")


def _with_component_labels(rows: DataFrame, components: WriteResult) -> DataFrame:
    """Add each row's component id as ``label``, defaulting to its ``doc_id``."""
    labels = replace(components, frame=components.frame.toDF("doc_id", "label"))
    return lookup(rows, labels, ["doc_id"]).withColumn(
        "label", coalesce("label", "doc_id")
    )
