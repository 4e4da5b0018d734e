"""Tests for the prefix trie against a dictionary-based reference. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from halfstar.llm import jobs
from halfstar.llm.conversations import gather_conversations
from halfstar.llm.perfect_hash import PerfectHash
from halfstar.llm.prefix_trie import build_trie
from tests.llm.support import (
    TURNS_SCHEMA,
    group_by_conversation,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_dataframe, collect_sorted_rows

SEGMENTS_SCHEMA = (
    "conv_id BIGINT, segment BIGINT, n_segments BIGINT, "
    "turns ARRAY<STRUCT<turn: BIGINT, role: STRING, text: STRING>>"
)


def reference_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turn[1:] for turn in turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(i) for i in ids if len(conversations[i]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def make_branching_rows():
    rng, rows = random.Random(12), []
    messages = [
        ("user", "a b"),
        ("usera", " b"),
        ("", "one two three"),
        (None, None),
        ("", ""),
    ]
    for conv_id in [*range(-3, 60), 9_000, 10_000, 2**40]:
        for turn in range(rng.randrange(1, 5)):
            rows.append(
                (conv_id, rng.choice([*[turn] * 8, 0, None]), *rng.choice(messages))
            )
    for conv_id, n_turns, n_shared in [
        (100, 40, 40),
        (101, 60, 33),
        (102, 40, 40),
        (103, 16, 16),
    ]:
        texts = (generate_text((t, t < n_shared or conv_id), 2) for t in range(n_turns))
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
    long_rows = [
        (conv_id, 0, "user", generate_text("long", 100_000)) for conv_id in (200, 201)
    ]
    return [*rows, *rows[:5], *long_rows, (None, 0, "user", "whose?")]


@pytest.mark.parametrize("segment_turns", [1_000, 4])
def test_nodes_are_independent_of_segmentation_sharding_and_join_strategy(
    spark, request, segment_turns
):
    rows = make_branching_rows()
    turns = with_conflicting_columns(
        make_dataframe(spark, rows, TURNS_SCHEMA), "depth", "segment"
    )
    if segment_turns == 4:
        request.getfixturevalue("as_if_huge")
    conversations = with_conflicting_columns(
        gather_conversations(turns, segment_turns=segment_turns), "start"
    )
    trie = build_trie(conversations, shard_rows=10 * segment_turns)
    assert collect_sorted_rows(trie.with_end_checksums()) == sort_nulls_first(
        reference_nodes(group_by_conversation(rows))
    )


def test_reuse_reports_longest_previously_seen_prefix(spark):
    rows, first_id_by_prefix, expected = make_branching_rows(), {}, []
    conversations = {
        i: tuple(turn[1:] for turn in turns)
        for i, turns in group_by_conversation(rows).items()
    }
    proper_prefixes = {
        turns[:depth] for turns in conversations.values() for depth in range(len(turns))
    }
    for conv_id, turns in sorted(conversations.items()):
        prefixes = [turns[:depth] for depth in range(1, len(turns) + 1)]
        n_reused = sum(prefix in first_id_by_prefix for prefix in prefixes)
        is_covered = turns in proper_prefixes or turns in first_id_by_prefix
        expected.append(
            (
                conv_id,
                len(turns),
                n_reused,
                first_id_by_prefix.get(turns[:n_reused]),
                is_covered,
            )
        )
        first_id_by_prefix = dict.fromkeys(prefixes, conv_id) | first_id_by_prefix
    trie = build_trie(gather_conversations(make_dataframe(spark, rows, TURNS_SCHEMA)))
    assert collect_sorted_rows(trie.reuse()) == expected


def test_handles_empty_and_variable_length_segments(spark):
    a, b, c = ((0, "user", text) for text in ("a", "b b", "c c c"))
    segments_by_id = {
        1: [[], [a], [b, c], []],
        2: [[a, b], [], [c, a]],
        3: [[]],
        4: [[], []],
        5: [[a, b, c]],
    }
    rows = [
        (i, n, len(segments), turns)
        for i, segments in segments_by_id.items()
        for n, turns in enumerate(segments)
    ]
    conversations = make_dataframe(spark, rows, SEGMENTS_SCHEMA)
    trie = build_trie(conversations)
    expected = reference_nodes(
        {conv_id: sum(segments, []) for conv_id, segments in segments_by_id.items()}
    )
    assert collect_sorted_rows(trie.with_end_checksums()) == sort_nulls_first(expected)
    texts = trie.with_texts(conversations).select("depth", "text")
    assert collect_sorted_rows(texts) == list(
        enumerate([None, "a", "b b", "c c c", "a"])
    )


def test_job_returns_last_turn_for_each_node(spark, small_dir):
    conversations = group_by_conversation(
        jobs.read_corpus_table(spark, small_dir, "conversations").collect()
    )
    expected = [
        (
            *node[:-1],
            *(conversations[node[0]][node[1] - 1][1:] if node[1] else (None, None)),
        )
        for node in reference_nodes(conversations)
    ]
    assert collect_sorted_rows(
        jobs.conversation_prefixes(spark, small_dir)
    ) == sort_nulls_first(expected)


def test_empty_table_produces_empty_trie(spark):
    trie = build_trie(gather_conversations(make_dataframe(spark, [], TURNS_SCHEMA)))
    assert trie.with_end_checksums().isEmpty() and trie.reuse().isEmpty()


@pytest.mark.parametrize("n_digests", [0, 1, 2, 64, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n_digests):
    digests = np.random.default_rng(0).integers(-(2**63), 2**63, (n_digests + 20, 2))
    digests[1::2, 0] = 0
    table = PerfectHash(digests[:n_digests])
    assert sorted(table.slots(digests[:n_digests])) == list(range(n_digests))
    for unknown_digest in digests[n_digests:]:
        with pytest.raises(KeyError):
            table.slots(unknown_digest[None])


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.ones((2, 2), np.int64))
