"""Tests for the positive-unlabelled toxicity classifier, evaluated on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from halfstar.llm import jobs
from halfstar.llm.positive_unlabelled import (
    Examples,
    DistributedExamples,
    fit_weights,
    risk_gradient,
)
from halfstar.llm.toxicity import train_toxicity
from tests.llm.support import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import make_arrow_table, make_dataframe

# Insults made up for the tests.
INSULTS = ["grobnik", "Snarfle", "blörp", "zindle", "kraxx"]


def document(number):
    insults = random.Random(number).sample(INSULTS, 2) if number % 8 == 0 else []
    return f"{generate_text(number, 60, 500)} {', '.join(insults)}! {generate_text(-number, 20, 500)}"


@pytest.mark.parametrize(
    ("prior", "bounds"),
    [(1 / 8, {}), (1 / 8, {"max_positives": 40}), (None, {})],
)
def test_detects_unlabelled_toxic_documents(spark, prior, bounds):
    rows = [(i, document(i)) for i in [0, *range(1_200)]] + [(None, "x"), (1, None)]
    docs = with_conflicting_columns(make_dataframe(spark, rows, DOCS_SCHEMA), "draw")
    positive_ids = make_dataframe(
        spark, [(i,) for i in [*range(0, 480, 8), 0, None, -1]], "doc_id LONG"
    )
    model = train_toxicity(docs, positive_ids, prior, **bounds)
    long_text = generate_text("long", 100_000, 500)
    holdout_rows = [(i % 8 == 0, document(i)) for i in range(2_000, 2_400)]
    holdout_rows += [
        (False, None),
        (False, ""),
        (False, long_text),
        (True, f"{long_text} “GROBNIKS” Blörp zindle"),
    ]
    holdout_df = make_dataframe(spark, holdout_rows, "toxic BOOLEAN, text STRING")
    predictions = holdout_df.select("toxic", model.score("text"))
    assert all(
        0 <= score <= 1 and is_toxic == (score >= 0.7)
        for is_toxic, score in predictions.collect()
    )


@pytest.mark.parametrize("copies_labelled", [False, True])
def test_predictions_are_robust_to_heavily_duplicated_toxic_text(
    spark, tmp_path, copies_labelled
):
    duplicates = [document(0)] * 300 + [
        f"{document(0)} {generate_text(i, 2)}" for i in range(300)
    ]
    texts = [*map(document, range(1_200)), *duplicates]
    true_labels = [int(i % 8 == 0 or i >= 1_200) for i in range(len(texts))]
    labelled_ids = [*range(720), *(range(1_200, 1_800) if copies_labelled else [])]
    labels = make_dataframe(
        spark, [(i, true_labels[i]) for i in labelled_ids], "doc_id LONG, toxic INT"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    make_dataframe(spark, enumerate(texts), DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = jobs.toxicity_scores(spark, str(tmp_path)).collect()
    flagged_labels = [true_labels[row.doc_id] for row in predictions if row.predicted]
    assert (flagged_labels.count(1), flagged_labels.count(0)) == (750, 0)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b"), (2, "a c")]])
def test_insufficient_training_data_gives_low_scores(spark, rows):
    docs = make_dataframe(spark, rows, DOCS_SCHEMA)
    model = train_toxicity(docs, docs.filter("doc_id = 1"), prior=0.1)
    assert spark.range(1).select(model.score(lit("a b"))).first()[0] < 0.11


def test_negative_class_risk_stays_non_negative():
    positives = Examples(50, np.arange(50), np.arange(50))
    unlabelled = Examples(1_000, np.empty(0, int), np.empty(0, int))
    weights = fit_weights(positives, unlabelled, n_features=50, prior=0.3)
    assert (
        unlabelled.scores(weights).mean() - 0.3 * positives.scores(weights).mean()
        > -0.02
    )


@pytest.mark.parametrize("prior", [0.1, 0.95])
def test_local_and_distributed_gradients_match_finite_differences(spark, prior):
    rng = np.random.default_rng(7)
    schema = "features ARRAY<INT>, n BIGINT"
    positive_rows, unlabelled_rows = (
        [
            (np.flatnonzero(rng.random(6) < density).tolist(), 1 + i % 3)
            for i in range(60)
        ]
        for density in (0.6, 0.1)
    )
    weights = np.append(rng.uniform(0, 2, 6), -2)

    def reference_risk(w):
        positive_mean, unlabelled_mean = (
            np.mean(
                [
                    1 / (1 + np.exp(-w[-1] - w[f].sum()))
                    for f, n in rows
                    for _ in range(n)
                ]
            )
            for rows in (positive_rows, unlabelled_rows)
        )
        negative_risk = unlabelled_mean - prior * positive_mean
        assert (negative_risk < 0) == (prior > 0.5)
        return (
            -negative_risk
            if negative_risk < 0
            else prior * (1 - positive_mean) + negative_risk
        )

    positives, local = (
        Examples.of(make_arrow_table(rows, schema))
        for rows in (positive_rows, unlabelled_rows)
    )
    distributed = DistributedExamples(
        make_dataframe(spark, unlabelled_rows, schema).repartition(3)
    )
    perturbations = 1e-6 * np.eye(7)
    expected = [
        (reference_risk(weights + h) - reference_risk(weights - h)) / 2e-6
        for h in perturbations
    ]
    for unlabelled in (local, distributed):
        assert risk_gradient(positives, unlabelled, weights, prior) == pytest.approx(
            expected
        )
    assert distributed.totals(weights, step=3) == pytest.approx(
        local.totals(weights, step=3)
    )


def test_keeps_all_predictive_terms_and_does_not_flag_empty_text_with_high_prior(spark):
    def make_text(i):
        insults = [f"x{n}" for n in range(i // 40 * 1_000, (i // 40 + 1) * 1_000)] * (
            i % 5 == 0
        )
        return " ".join([*insults, generate_text(i, 1_000, 500)])

    docs = make_dataframe(spark, [(i, make_text(i)) for i in range(200)], DOCS_SCHEMA)
    model = train_toxicity(docs, docs.filter("doc_id % 5 = 0"), prior=0.95)
    assert len(model.vocabulary) >= 5_000
    empty_text_scores = make_dataframe(spark, [(1, None), (2, "")], DOCS_SCHEMA).select(
        model.score("text")
    )
    assert all(score <= 0.5 for (score,) in empty_text_scores.collect())


def test_estimates_prior_from_random_sample(spark):
    docs = make_dataframe(
        spark, [(i, generate_text(i, 9)) for i in range(20)], DOCS_SCHEMA
    )
    model = train_toxicity(docs, docs.limit(0), random_sample=docs.filter("doc_id < 4"))
    assert docs.select(model.score("text")).first()[0] == pytest.approx(0.5 / 5)
