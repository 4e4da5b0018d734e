"""Tests for source mixing: target sizes and sampled totals against a reference implementation."""

from collections import Counter

import numpy as np
import pytest

from halfstar.llm.balancing import SOFTNESS
from halfstar.llm.mixing import mix_sources, rotating_weights
from tests.llm.support import with_conflicting_columns, split_words
from tests.support import assert_same_rows, make_dataframe

SOURCED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING"
N_DOCUMENTS = {"b": 5_000, "Z": 900, "é": 12, "😀": 700, "￮": 600, "": 500, None: 400}


@pytest.fixture(scope="module")
def corpus():
    rng, rows = np.random.default_rng(5), []
    for source, count in N_DOCUMENTS.items():
        lang_probs = [0.65, 0.2, 0.15] if source == "b" else [0.5, 0.3, 0.2]
        for lang in rng.choice(np.array(["en", "de", None]), count, p=lang_probs):
            rows.append(
                (len(rows), "w " * int(rng.lognormal(3, 0.8) + 1), source, lang)
            )
    edge_case_rows = [
        (None, "a\xa0b c", "b", "en"),
        (-1, None, "b", None),
        (-2, " ", "a", "en"),
    ]
    return rows + [rows[0]] * 3 + edge_case_rows


def reference_targets(rows):
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_mix_meets_source_targets_and_preserves_language_distribution(spark, corpus):
    docs = with_conflicting_columns(
        make_dataframe(spark, corpus, SOURCED_DOCS_SCHEMA), "copies", "draw", "row"
    )
    mix = mix_sources(docs, rotating_weights(docs, (1, 2, 3)), stratum_column="lang")
    plan = mix.plan().collect()
    mixed = mix.apply(docs)
    sizes, targets = reference_targets(corpus)
    assert Counter(r[:2] for r in plan) == Counter(
        (r[0], len(split_words(r[1]))) for r in corpus
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in plan)
    assert all(abs(row.copies - row.rate) < 1 for row in plan if row.size)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=1e-3)

    sampled_rows = mixed.collect()
    assert mixed.columns == docs.columns
    assert Counter(r[0] for r in sampled_rows) == Counter(
        r[0] for r in plan for _ in range(r.copies)
    )
    for lang in ("en", "de", None):
        words_before, words_after = (
            sum(len(split_words(row[1])) for row in rows if row[3] == lang)
            for rows in (corpus, sampled_rows)
        )
        assert words_after == pytest.approx(words_before, rel=0.03)


def test_mix_is_independent_of_partitioning_and_join_strategy(spark, corpus, request):
    docs = make_dataframe(spark, corpus, SOURCED_DOCS_SCHEMA)
    weight_rows = [("b", 1.0), (None, 1.0), ("Z", -1.0), ("x", 9.0)]
    weights = make_dataframe(spark, weight_rows, "source STRING, weight DOUBLE")
    baseline = mix_sources(docs, weights, total_share=0.5).plan()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        mix_sources(docs.repartition(5), weights, total_share=0.5).plan(), baseline
    )
    assert {row.source for row in baseline.filter("taken > 0").collect()} == {"b", None}


def test_mix_meets_targets_for_source_with_duplicate_rows_and_unique_language(spark):
    rows = [(0, "one two", "a", "x")] * 24_000 + [
        (i, "one two", "b", "y") for i in range(12_000)
    ]
    docs = make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    mix = mix_sources(docs, rotating_weights(docs, (1, 2)), stratum_column="lang")
    assert dict(mix.plan().groupBy("source").sum("taken").collect()) == {
        "a": 24_000,
        "b": 48_000,
    }
    assert dict(mix.apply(docs).groupBy("source").count().collect()) == {
        "a": 12_000,
        "b": 24_000,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    docs = make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    mix = mix_sources(docs, rotating_weights(docs, (1, 2, 3)))
    assert [row.taken for row in mix.plan().collect()] == [0] * len(rows)
    assert mix.apply(docs).isEmpty()


def test_sampling_rates_match_reference_dual_solution_with_100_strata(spark):
    word_counts = np.random.default_rng(8).integers(1, 600, (4, 100)) * [
        [1],
        [2],
        [9],
        [1],
    ]
    word_counts[0, :50] *= 6
    word_counts[2, 7] = 100_000
    rows = [
        (100 * s + k, "w " * n, str(s), str(k))
        for (s, k), n in np.ndenumerate(word_counts)
    ]
    docs = make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    plan = mix_sources(
        docs, rotating_weights(docs, (1, 2, 3)), stratum_column="lang"
    ).plan()

    def solve_by_bisection(residual_fn, shape):
        low = np.full(shape, -20.0)
        high = np.full(shape, 20.0)
        for _ in range(40):
            is_positive = residual_fn(mid := (low + high) / 2) > 0
            low = np.where(is_positive, low, mid)
            high = np.where(is_positive, mid, high)
        return low

    def compute_sampled_sizes(log_source_factors, log_stratum_factors):
        return word_counts * np.minimum(
            np.exp(log_source_factors[:, None] + log_stratum_factors), 3
        )

    targets, stratum_duals = [
        reference_targets(rows)[1][str(source)] for source in range(4)
    ], np.zeros(100)
    for _ in range(600):
        source_duals = solve_by_bisection(
            lambda a, b=stratum_duals: compute_sampled_sizes(a, b).sum(axis=1)
            - targets,
            4,
        )
        stratum_duals = solve_by_bisection(
            lambda b, a=source_duals: (
                compute_sampled_sizes(a, b) - word_counts * (1 - SOFTNESS * b)
            ).sum(0),
            100,
        )
    rates = [row.rate for row in plan.orderBy("doc_id").collect()]
    np.testing.assert_allclose(
        rates,
        (compute_sampled_sizes(source_duals, stratum_duals) / word_counts).ravel(),
        rtol=0.01,
        atol=1e-3,
    )
