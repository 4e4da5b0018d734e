"""Tests for tokenisation, chunking and packing: lossless round trips and bin-packing bounds."""

import functools
import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import jobs, tokens
from halfstar.llm.bins import best_fit_decreasing, lower_bound
from halfstar.llm.packing import pack
from halfstar.llm.token_shards import read_token_shards, write_token_shards
from halfstar.sources.versions import require_version
from tests.llm.support import (
    DOCS_SCHEMA,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  \n\n 42é\xa0 x",
    "漢字 😀  <|endoftext|>",
    generate_text(0, 9_000),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((10 + i, generate_text(i, i % 40)) for i in range(150)),
]
ROWS += [ROWS[3], (3, "another text"), (None, "no id"), (7, " a" * 63), (8, " a" * 64)]
FRAGMENTS = [
    *"as'e1. \n\t\r\x85\xa0é×́ 漢😀\x00\x1c",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@functools.cache
def tokenizer(name="byte_bpe_50k.json", spell_specials=False):
    instance = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    if spell_specials:
        instance.encode_special_tokens = True
    return instance


def reference_chunks(
    rows, max_tokens, eos_id, name="byte_bpe_50k.json", spell_specials=False
):
    encode = tokenizer(name, spell_specials).encode
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, eos_id]
        boundaries = [0, *sorted(range(len(ids), 0, -max_tokens))]
        for chunk_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous(packed, capacity):
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= capacity


def min_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    candidates = [
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    ]
    return min(
        min_bin_count(sizes[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TRICKY_TEXT | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(texts):
    slices = [pa.array([""]), pa.array(texts), pa.array([None], pa.string())]
    plain_text_tokenizer = tokenizer(spell_specials=True)
    _, (offsets, ids), _ = tokens._encode_by_word(plain_text_tokenizer, slices)
    expected = [
        plain_text_tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_per_word_encoding_matches_full_text_for_all_two_byte_characters():
    texts = pa.array(
        [f"a{c}b {c}{c}, {c}\n{c} x\n\n{c}'s" for c in map(chr, range(0x800))]
    )
    ((_, per_word_ids),) = tokens._encode_by_word(tokenizer(), [texts])
    ((_, full_text_ids),) = tokens._encode_whole(tokenizer(), [texts])
    assert (
        tokens._splits_into_words(tokenizer())
        and per_word_ids.tolist() == full_text_ids.tolist()
    )


@given(st.lists(st.integers(1, 37), max_size=60))
def test_segment_tree_selects_best_fit_bin(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 37), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins = best_fit_decreasing(np.array(sizes, int), 37)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 30), st.data())
def test_lower_bound_is_between_volume_bound_and_optimum(capacity, data):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=8))
    bound = lower_bound(np.array(sizes, int), capacity)
    assert sum(sizes) / capacity <= bound <= min_bin_count(sizes, capacity)


def test_lower_bound_accounts_for_unusable_capacity():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_chunking_and_packing_are_lossless(spark):
    docs = with_conflicting_columns(
        make_dataframe(spark, ROWS, DOCS_SCHEMA), "length", "piece", "ids"
    )
    packed = jobs.build_packing_plan(docs)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(ROWS, 2048, 0)
    ]
    assert collect_sorted_rows(packed.select(packed.columns[:5])) == sort_nulls_first(
        expected
    )
    assert_contiguous(packed.toPandas(), 2048)


def test_normalising_tokenizer_uses_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    chunks = tokens.split_documents(
        make_dataframe(spark, ROWS, DOCS_SCHEMA), 64, 5, path
    )
    assert collect_sorted_rows(chunks) == sort_nulls_first(
        reference_chunks(ROWS, 64, 5, "word_bpe_49k.json")
    )


def test_exchange_rounds_reduce_sequence_count_and_keep_partition_stats_correct(spark):
    lengths = np.random.default_rng(4).integers(100, 600, 1_600).tolist()
    chunks = with_conflicting_columns(
        make_dataframe(spark, enumerate(lengths), "row INT, length INT"), "offset"
    )
    before, after = (
        pack(chunks, 1000, "length", 200, rounds).toPandas() for rounds in (0, 3)
    )
    assert after.sequence_id.nunique() < before.sequence_id.nunique()
    assert after.sort_values("row").length.tolist() == lengths
    assert_contiguous(after, 1000)
    for _, partition in after.groupby("partition"):
        assert set(partition.n_sequences) == {partition.sequence_id.nunique()}
        assert set(partition.lower_bound) == {
            lower_bound(partition.length.to_numpy(), 1000)
        }


def test_exchange_rounds_leave_at_most_one_partition_above_lower_bound(spark):
    lengths = np.random.default_rng(4).integers(50, 500, 6_400)
    chunks = make_dataframe(spark, zip(lengths.tolist()), "length INT")
    packed = pack(chunks, 1000, partition_rows=100).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    assert_contiguous(packed, 1000)
    assert packed[packed.n_sequences > packed.lower_bound].partition.nunique() <= 1


def test_partitioning_overhead_is_about_one_sequence_per_partition(spark):
    lengths = np.random.default_rng(4).integers(1, 1000, 1_600)
    packed = pack(
        make_dataframe(spark, zip(lengths.tolist()), "length INT"),
        1000,
        partition_rows=200,
    )
    unpartitioned_count = len(set(best_fit_decreasing(lengths, 1000)))
    assert packed.toPandas().sequence_id.nunique() <= unpartitioned_count + 8


def test_rows_with_invalid_length_get_null_offset(spark):
    packed = pack(
        make_dataframe(spark, [(None,), (0,), (11,), (10,)], "length INT"), 10
    )
    assert collect_sorted_rows(packed["length", "offset"]) == [
        (None, None),
        (0, None),
        (10, 0),
        (11, None),
    ]


def test_token_shards_round_trip(spark, tmp_path):
    docs = with_conflicting_columns(make_dataframe(spark, ROWS, DOCS_SCHEMA), "shard")
    version = write_token_shards(
        docs, str(tmp_path), 50256, sequence_length=64, shard_tokens=1_000
    )
    sequences, actual_chunks = (
        read_token_shards(require_version(spark, str(tmp_path))).collect(),
        [],
    )
    for sequence in sequences:
        stored_ids = np.load(
            Path(version.path, "shards", f"{sequence.shard}.ids.npy"), mmap_mode="r"
        )
        assert stored_ids[sequence.row].tobytes() == sequence.input_ids
        assert sequence.cu_seqlens[-1] == 64
        segments = np.split(
            np.frombuffer(sequence.input_ids, "<u2"), sequence.cu_seqlens[1:-1]
        )
        positions = [
            position for segment in segments for position in range(len(segment))
        ]
        assert np.frombuffer(sequence.position_ids, "<u2").tolist() == positions
        assert all(
            set(padding) == {50256} for padding in segments[len(sequence.pieces) :]
        )
        actual_chunks += [
            (*chunk, ids.astype("<u4").tobytes())
            for chunk, ids in zip(sequence.pieces, segments)
        ]
    assert sort_nulls_first(actual_chunks) == sort_nulls_first(
        reference_chunks(ROWS, 64, 50256, spell_specials=True)
    )
    assert sum(chunk[3] for chunk in actual_chunks) > 0.98 * 64 * len(sequences)


def test_handles_empty_table(spark):
    docs = make_dataframe(spark, [], DOCS_SCHEMA)
    assert jobs.build_packing_plan(docs).isEmpty()
    assert read_token_shards(write_token_shards(docs, None, 0)).isEmpty()
