"""Tests for the Jaccard similarity join and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pytest

from halfstar.llm import jaccard
from halfstar.llm.count_tree import link_sets
from halfstar.llm.jaccard import drop_near_duplicates, jaccard_groups, recompute_groups
from halfstar.llm.link_counts import count_links
from halfstar.llm.shingle_blocks import Similarity
from halfstar.operators.components import connected_components
from tests.llm.support import (
    DOCS_SCHEMA,
    reference_components,
    make_near_duplicate,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_dataframe, collect_sorted_rows


def build_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def is_similar(x, y, percent):
    return (overlap := len(x & y)) > 0 and 100 * overlap >= percent * (
        len(x) + len(y) - overlap
    )


def brute_force_clusters(rows, percent=75):
    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    pairs = itertools.combinations(sets_with_id, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if is_similar(x, y, percent)]
    components = reference_components((doc_id for doc_id, _ in sets_with_id), edges)
    return sort_nulls_first(
        (doc_id, len(shingles), components.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


@pytest.fixture(scope="module")
def corpus():
    chain_words = generate_text("chain", 400).split()
    boilerplate = generate_text("notice", 60)
    long_text = generate_text("long", 30_000)
    texts = [
        *(
            make_near_duplicate(generate_text(i % 25, 20 + 8 * (i % 25)), i, i % 5)
            for i in range(150)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 300, 6)),
        *(f"{boilerplate} {generate_text(('own', i), 4 + i % 14)}" for i in range(60)),
        *(make_near_duplicate(generate_text("hot", 150), i, i % 2) for i in range(130)),
        *(generate_text(("small", i), 40, vocabulary=2) for i in range(30)),
        *(
            long_text,
            make_near_duplicate(long_text, 1, 300),
            " ".join(long_text.split()[:5_000]),
        ),
        *(None, None, "", " \t\n", "One two", "one\x0bTWO ", "É", "é", "a\xa0b", "a b"),
        *("a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"),
    ]
    ids = random.Random(1).sample(range(-(2**40), 2**40), len(texts))
    rows = list(zip(ids, texts))
    return [*rows, *[rows[3]] * 40, (ids[0], texts[24]), (None, texts[5]), (None, None)]


def test_jaccard_groups_match_brute_force(spark, corpus):
    docs = with_conflicting_columns(
        make_dataframe(spark, corpus, DOCS_SCHEMA), "block", "size", "label"
    )
    assert collect_sorted_rows(jaccard_groups(docs)) == brute_force_clusters(corpus)


@pytest.mark.parametrize(("percent", "max_common"), [(75, 0), (60, 100)])
def test_splitting_blocks_preserves_clusters(
    spark, corpus, as_if_huge, percent, max_common
):
    docs = make_dataframe(spark, corpus, DOCS_SCHEMA)
    similarity = Similarity(percent=percent)
    groups = jaccard_groups(
        docs, similarity, shard_weight=12_000, max_common=max_common
    )
    assert collect_sorted_rows(groups) == brute_force_clusters(corpus, percent)


@pytest.mark.parametrize(
    ("plan", "percent", "shard_weight"),
    [("spark", 75, 1_000_000), ("as_if_huge", 60, 12_000)],
)
def test_every_link_is_counted_once(
    spark, corpus, request, plan, percent, shard_weight
):
    request.getfixturevalue(plan)
    docs = with_conflicting_columns(
        make_dataframe(spark, corpus, DOCS_SCHEMA), "text_key", "n_links", "copies"
    )
    link_counts = count_links(
        docs, Similarity(percent=percent), shard_weight=shard_weight
    )
    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in corpus]
    expected = [
        (i, sum(x is not y and is_similar(x, y, percent) for _, y in shingle_sets))
        for i, x in shingle_sets
    ]
    assert collect_sorted_rows(link_counts) == sort_nulls_first(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, corpus):
    docs = with_conflicting_columns(
        make_dataframe(spark, corpus, DOCS_SCHEMA), "row", "is_copy"
    )
    deduplicated = drop_near_duplicates(docs)
    components = {component for _, _, component in brute_force_clusters(corpus)}
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id")) == sort_nulls_first(
        [(None,), *((c,) for c in components)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_text(spark, rows):
    assert collect_sorted_rows(
        jaccard_groups(make_dataframe(spark, rows, DOCS_SCHEMA))
    ) == brute_force_clusters(rows)
    assert collect_sorted_rows(
        count_links(make_dataframe(spark, rows, DOCS_SCHEMA))
    ) == [(i, 0) for i, _ in rows]


def test_count_tree_skips_verifying_dissimilar_and_already_connected_pairs():
    rng = np.random.default_rng(1)
    base_set = rng.integers(2**62, size=200)
    verification_flags = []
    sets = [np.append(base_set[5:], rng.integers(2**62, size=5)) for _ in range(300)]
    sets += list(rng.integers(2**62, size=(300, 200)))

    def spy_can_link(overlap, size, other_size):
        verification_flags.append(np.isscalar(overlap))
        return Similarity().can_link(overlap, size, other_size)

    labels = link_sets(sets, np.full(600, 200), np.arange(600), spy_can_link)
    assert labels.tolist() == [0] * 300 + list(range(300, 600))
    assert sum(verification_flags) == 299


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(2).sample(range(-1000, 1000), 400)
    edges = [
        *itertools.pairwise(nodes[:150]),
        *((max(nodes[150:300]), n) for n in nodes[150:300]),
    ]
    edges += [*zip(nodes[300::2], nodes[301::2])] * 2
    result = connected_components(
        make_dataframe(spark, edges, "a LONG, b LONG").repartition(7), 100
    )
    expected = {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }
    assert dict(result.frame.collect()) == expected


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    template = generate_text("template", 60)
    tile_row_counts = []
    original_join_tiles = jaccard._join_tiles
    rows = [(i, f"{template} {generate_text(i, 15)}") for i in range(300)]
    rows += [
        (i, " ".join(template.split()[4:] + [generate_text("end", 1)]))
        for i in (300, 301)
    ]

    def spy_join_tiles(tiles, similarity):
        tile_row_counts.append(tiles.count())
        return original_join_tiles(tiles, similarity)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    groups = jaccard_groups(
        make_dataframe(spark, rows, DOCS_SCHEMA), shard_weight=10_000
    )
    assert collect_sorted_rows(groups) == brute_force_clusters(rows) and sum(
        tile_row_counts
    ) < 5 * len(rows)


def test_recompute_groups_splits_clusters_when_connecting_rows_are_deleted(
    spark, corpus
):
    remaining_rows = [
        row for index, row in enumerate(corpus) if index % 7 and row[0] is not None
    ]
    schema = "doc_id BIGINT, n_shingles BIGINT, component_id BIGINT"
    previous_groups = make_dataframe(spark, brute_force_clusters(corpus), schema)
    assert collect_sorted_rows(
        recompute_groups(
            make_dataframe(spark, remaining_rows, DOCS_SCHEMA), previous_groups
        )
    ) == brute_force_clusters(remaining_rows)
