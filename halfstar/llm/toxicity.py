"""A toxicity classifier trained only on confirmed toxic documents and unlabelled text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, pmod, xxhash64

from halfstar.functions.sql import aliased_columns, number
from halfstar.llm.batches import find_sorted, list_array, slice_text_batches
from halfstar.llm.columns import select_id_and_text
from halfstar.llm.frequencies import document_frequencies
from halfstar.llm.jaccard import deduplicate_by_group, jaccard_groups
from halfstar.llm.positive_unlabelled import (
    Examples,
    DistributedExamples,
    bias_from_prior,
    fit_weights,
)
from halfstar.llm.words import hash_terms
from halfstar.operators.skew import can_broadcast, lookup
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    scratch_scope,
    create_scratch_table,
)

STEM_LETTERS = 4
# Minimum G statistic for a feature being more frequent in toxic documents than in the corpus.
MIN_EVIDENCE = 8.0
# Minimum fraction of the documents containing a feature that are toxic, estimated by Bayes' rule.
MIN_PRECISION = 0.4
# Standard errors subtracted from each term's count when choosing the term that estimates the prior.
CONFIDENCE_MARGIN = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Term and stem hashes in ascending order, and their weights followed by the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null and empty texts get the lowest score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            examples = (
                _build_examples(batch["text"], self.vocabulary) for batch in slices
            )
            return pa.array(
                np.concatenate(
                    [[], *(batch.scores(self.weights) for batch in examples)]
                )
            )

        return arrow_udf(score_batch, "double")(text)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_positives: int = 20_000,
    random_sample: DataFrame | None = None,
    groups: DataFrame | None = None,
) -> ToxicityModel:
    """Train a model with the ``confirmed`` ids as positives and all of ``docs`` as unlabelled data.

    Each group of exact and near duplicates is treated as one document in all counts and in the
    prior. Otherwise a heavily duplicated toxic text would make its toxic terms look like ordinary
    words. Pass the result of :func:`find_duplicate_groups` as ``groups`` if already computed.

    ``prior`` is the fraction of ``docs`` that is toxic. If omitted, it is estimated from the texts,
    which assumes the confirmed documents are representative of all toxic ones. If ``random_sample``
    is given, the estimate is instead the confirmed fraction of its ids, all of which must have
    been reviewed.

    The features are all terms and stems that predict toxicity, based on their frequencies in the
    full corpus. The risk is computed over every document as unlabelled data and a hash sample of
    about ``max_positives`` confirmed documents. Documents with identical features are aggregated.
    If the aggregated table is small, training runs in NumPy; otherwise each step scans the table.

    Duplicate ids count once. Ids that are null or not in ``docs`` are ignored, as are other
    columns. Null text is treated as empty. If there are no positive examples, as with empty input,
    every text is scored as the prior, capped at 0.5.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1")
    texts = _fill_missing_ids(docs, id_column, text_column)
    with scratch_scope(docs.sparkSession):
        groups = jaccard_groups(texts) if groups is None else groups
        deduplicated = deduplicate_by_group(texts, groups)
        n_documents = groups.select("component_id").distinct().count()
        toxic_ids = _one_id_per_group(groups, confirmed.select(id_column))
        if prior is None and random_sample is not None:
            reviewed = random_sample.select(id_column)
            n_toxic = _one_id_per_group(
                groups, reviewed.intersect(confirmed[[id_column]])
            ).rows
            prior = (n_toxic + 0.5) / (_one_id_per_group(groups, reviewed).rows + 1)
        toxic_docs = lookup(texts, toxic_ids, ["doc_id"], "left_semi")
        positives = materialize(
            _sample_by_hash(toxic_docs, max_positives, toxic_ids.rows)
            .select("text")
            .distinct()
        )
        confirmed_share = (positives.rows + 0.5) / (
            max(n_documents, positives.rows) + 1
        )
        if not positives.rows:
            bias = bias_from_prior(prior or confirmed_share)
            return ToxicityModel(np.empty(0, np.int64), np.array([bias]))
        term_shares = _term_shares(positives, deduplicated, n_documents)
        prior = prior or max(
            _estimate_prior(term_shares, positives.rows), confirmed_share
        )
        vocabulary = _select_predictive_terms(term_shares, prior)
        examples = (
            _aggregate_examples(df, vocabulary)
            for df in (positives.frame, deduplicated)
        )
        weights = fit_weights(*examples, len(vocabulary), prior)
    return ToxicityModel(vocabulary, weights)


def find_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find the groups of exact and near duplicates that training counts as one document each."""
    return jaccard_groups(_fill_missing_ids(docs, id_column, text_column))


def _fill_missing_ids(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Replace null ids with a hash of the text, since grouping duplicates requires an id."""
    id_or_hash = coalesce("doc_id", xxhash64("text"))
    return select_id_and_text(docs, id_column, text_column).withColumn(
        "doc_id", id_or_hash
    )


def _one_id_per_group(groups: DataFrame, ids: DataFrame) -> WriteResult:
    """Return the smallest of ``ids`` in each duplicate group that contains any, as ``doc_id``."""
    distinct_ids = materialize(
        ids.toDF("doc_id").select(col("doc_id").cast("long")).distinct()
    )
    members = lookup(groups, distinct_ids, ["doc_id"], "left_semi").groupBy(
        "component_id"
    )
    return materialize(
        members.agg(*aliased_columns(doc_id="min(doc_id)")).select("doc_id")
    )


def _term_shares(
    positives: WriteResult, texts: DataFrame, n_documents: int
) -> DataFrame:
    """Return toxic and overall document shares of terms significantly more common in toxic text."""
    candidates = materialize(
        document_frequencies(positives.frame, STEM_LETTERS)
        .filter("n_documents > 1")
        .selectExpr("term", f"n_documents / {positives.rows} AS in_toxic")
    )
    g_statistic = (
        f"2 * {positives.rows} * (in_toxic * ln(in_toxic / in_all) - in_toxic + in_all)"
    )
    return create_scratch_table(
        document_frequencies(texts, STEM_LETTERS, candidates)
        .selectExpr("term", f"n_documents / {n_documents} AS in_all")
        .join(candidates.frame, "term")
        .selectExpr("*", f"{g_statistic} AS evidence")
        .filter(f"in_toxic > in_all AND evidence >= {MIN_EVIDENCE}")
    )


def _estimate_prior(term_shares: DataFrame, n_positives: int) -> float:
    """Estimate the prior from the term most likely exclusive to toxic documents, or 0 if none.

    For every term, ``in_all / in_toxic`` is an upper bound on the prior, with equality if no clean
    document contains the term (Blanchard, Lee and Scott, 2010). Sampling noise biases the minimum
    of many such ratios downwards, so the term's count is reduced by one standard error. If no term
    is frequent enough for a confident estimate, the one with the highest G statistic is used.
    """

    def ratio_sql(n_std_errors: int) -> str:
        return f"in_all / greatest(in_toxic - {n_std_errors} * sqrt(in_toxic / {n_positives}), in_all)"

    estimate = f"coalesce(min_by({ratio_sql(1)}, struct({ratio_sql(CONFIDENCE_MARGIN)}, -evidence, term)), 0)"
    return term_shares.filter(f"{ratio_sql(1)} < 1").selectExpr(estimate).first()[0]


def _select_predictive_terms(term_shares: DataFrame, prior: float) -> np.ndarray:
    """Return the term and stem hashes that meet ``MIN_PRECISION``, in ascending order."""
    selected = term_shares.filter(
        f"{number(prior)} * in_toxic >= {MIN_PRECISION} * in_all"
    ).select("term")
    return np.sort(selected.toArrow()["term"].to_numpy())


def _sample_by_hash(texts: DataFrame, sample_size: int, n_rows: int) -> DataFrame:
    """Sample about ``sample_size`` of the ``n_rows`` rows by hashing their values."""
    return texts.filter(pmod(xxhash64(*texts.columns), max(n_rows, 1)) < sample_size)


def _aggregate_examples(
    texts: DataFrame, vocabulary: np.ndarray
) -> Examples | DistributedExamples:
    """Group ``texts`` by feature set and count the texts in each group."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            examples = _build_examples(batch["text"], vocabulary)
            offsets = np.searchsorted(examples.rows, np.arange(len(batch) + 1))
            feature_lists = list_array(offsets, examples.features.astype(np.int32))
            yield pa.record_batch({"features": feature_lists})

    feature_sets = texts.select("text").mapInArrow(
        extract_features, "features ARRAY<INT>"
    )
    counts = materialize(
        feature_sets.groupBy("features").agg(*aliased_columns(n="count(*)"))
    )
    if can_broadcast(counts):
        return Examples.of(counts.frame.orderBy("features").toArrow())
    return DistributedExamples(counts.frame)


def _build_examples(texts: pa.Array, vocabulary: np.ndarray) -> Examples:
    offsets, hashes = hash_terms(texts, STEM_LETTERS)
    features = find_sorted(vocabulary, hashes)
    matches = np.flatnonzero(features >= 0)
    return Examples(
        len(texts), np.searchsorted(offsets, matches, "right") - 1, features[matches]
    )
