"""Tests for vectorised tokenization against a pure-Python reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.frequencies import document_frequencies
from halfstar.llm.words import (
    hash_shingles,
    tokenize_whitespace,
    hash_terms,
    tokenize_terms,
)
from tests.llm.support import DOCS_SCHEMA, generate_text, split_words
from tests.support import make_dataframe

TEXTS = st.lists(
    st.none() | st.text("abAB é\n\t\x00\x1c\xa0.—。漢😀", max_size=60), max_size=6
)


@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = (
        tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
        .hashes()
        .tolist()
    )
    expected = [word.encode().lower() for text in texts for word in split_words(text)]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    offsets, _ = hash_shingles(pa.array(texts, pa.string()), 2)
    words = [[word.encode().lower() for word in split_words(text)] for text in texts]
    sizes = [
        len({tuple(w[i : i + 2]) for i in range(max(len(w) - 1, 1))}) * bool(w)
        for w in words
    ]
    assert np.diff(offsets).tolist() == sizes


@given(TEXTS)
def test_term_offsets_are_in_code_points(texts):
    starts, ends = tokenize_terms(pa.array(texts, pa.string())).code_points()
    expected = [
        term.span() for text in texts for term in re.finditer(r"[\w😀]+", text or "")
    ]
    assert list(zip(starts, ends)) == expected


def test_document_frequencies_count_each_document_once(spark):
    texts = [None, "", *(generate_text(i, 30, vocabulary=40) for i in range(50))]
    expected = Counter(hash_terms(pa.array(texts), 2)[1].tolist())
    frequencies = document_frequencies(
        make_dataframe(spark, enumerate(texts), DOCS_SCHEMA), stem_letters=2
    )
    assert dict(frequencies.collect()) == expected
    assert expected[tokenize_terms(pa.array(["WB"])).hashes()[0]] == sum(
        "wb" in split_words(t) for t in texts
    )
