"""Tests for the edit-distance join against a brute-force reference. All titles are synthetic."""

import itertools
import random

import pytest

from halfstar.operators import edit_join
from halfstar.operators.edit_join import find_similar_strings
from halfstar.plans import movies
from halfstar.sources.tables import SCHEMAS
from tests.support import make_dataframe, collect_sorted_rows


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_pairs(texts, max_edits):
    pairs = itertools.combinations(sorted(set(texts) - {None}), 2)
    candidates = (
        pair for pair in pairs if abs(len(pair[0]) - len(pair[1])) <= max_edits
    )
    return [
        (*pair, n_edits)
        for pair in candidates
        if (n_edits := distance(*pair)) <= max_edits
    ]


def add_typos(text, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "😀"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 1_000), (2, 1), (3, 20)])
def test_pairs_match_brute_force(spark, as_if_huge, max_edits, crowd):
    rng = random.Random(max_edits)
    base_texts = [
        "".join(rng.choices("abé😀", k=length)) for length in [*range(14), 30]
    ]
    texts = [add_typos(base_text, rng) for base_text in base_texts for _ in range(15)]
    texts += [None, "", "xy" * 400, "yx" * 400, *texts[:9]]
    actual = find_similar_strings(
        make_dataframe(spark, zip(texts), "text STRING"), max_edits, crowd
    )
    assert collect_sorted_rows(actual) == brute_force_pairs(texts, max_edits)


def test_titles_with_common_substrings_avoid_all_pairs_comparison(spark, monkeypatch):
    titles = spark.range(3_000).selectExpr(
        "concat('Part ', left(md5(string(id)), 8), ' (2008)')"
    )
    original_verify = edit_join._verified
    comparison_counts = []

    def verify_spy(df, max_edits):
        bucket_counts = (
            df.groupBy("bucket")
            .pivot("probes", [True, False])
            .count()
            .toDF("key", "a", "b")
        )
        comparison_counts.append(bucket_counts.selectExpr("sum(a * b)").first()[0])
        return original_verify(df, max_edits)

    monkeypatch.setattr(edit_join, "_verified", verify_spy)
    assert find_similar_strings(titles.toDF("text"), 1).count() < 5
    assert sum(comparison_counts) < 20 * 3_000


def test_identical_titles_are_grouped_before_pairing(spark, tmp_path):
    titles = [
        "Heist, The (1999)",
        "Hiest (1999)",
        "Heist (1998)",
        "Other (1999)",
        None,
        "",
        " ",
    ]
    rows = [
        (i, title, None)
        for i, title in enumerate([*titles, *["the HEIST (1999)"] * 5_000])
    ]
    make_dataframe(spark, rows, SCHEMAS["movies"]).write.parquet(
        f"{tmp_path}/movies.parquet"
    )
    assert collect_sorted_rows(movies.near_duplicate_titles(spark, str(tmp_path))) == [
        (0, titles[0], 1, 1, titles[1], 1, 2, True),
        (0, titles[0], 1, 7, "the HEIST (1999)", 5_000, 0, True),
        (2, titles[2], 1, 0, titles[0], 1, 1, False),
    ]


def test_empty_input_returns_no_pairs(spark):
    assert find_similar_strings(make_dataframe(spark, [], "text STRING")).isEmpty()
