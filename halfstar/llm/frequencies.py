"""Term occurrences and document frequencies."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import find_sorted, chunk_by_weight, slice_text_batches
from halfstar.llm.words import hash_terms
from halfstar.operators.skew import can_broadcast, lookup
from halfstar.sources.scratch import SizedTable, create_scratch_table

TERMS_PER_CHUNK = 4_000_000


def document_frequencies(
    texts: DataFrame, stem_letters: int, vocabulary: SizedTable | None = None
) -> DataFrame:
    """Return each hashed term or stem (``term``) with its document frequency (``n_documents``).

    Counts are pre-aggregated in each task before the shuffle, so common words do not become hot
    keys. If ``vocabulary`` is given, only its terms are returned.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            hash_terms(batch["text"], stem_letters)[1]
            for batch in slice_text_batches(batches)
        )
        for chunk in chunk_by_weight(hashes, len, TERMS_PER_CHUNK):
            yield pa.record_batch(
                [*np.unique_counts(np.concatenate(chunk))], names=["term", "n"]
            )

    if vocabulary is None:
        return _aggregate_term_counts(texts, count_terms)
    if not can_broadcast(vocabulary):
        return _aggregate_term_counts(texts, count_terms).join(
            vocabulary.frame.hint("merge"), "term", "left_semi"
        )
    terms_bc = _broadcast_terms(vocabulary)
    return _aggregate_term_counts(
        texts,
        lambda batches: _sum_partition_counts(count_terms(batches), terms_bc.value),
    )


def term_occurrences(
    texts: DataFrame, stem_letters: int, vocabulary: SizedTable
) -> DataFrame:
    """Return a (``text_key``, ``term``) row for each ``vocabulary`` term or stem in each text."""
    terms_bc = _broadcast_terms(vocabulary) if can_broadcast(vocabulary) else None

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets, hashes = hash_terms(batch["text"], stem_letters)
            keys = np.repeat(batch["text_key"].to_numpy(), np.diff(offsets))
            rows = pa.record_batch({"text_key": keys, "term": hashes})
            yield (
                rows.filter(find_sorted(terms_bc.value, hashes) >= 0)
                if terms_bc
                else rows
            )

    occurrences = texts.mapInArrow(extract_terms, "text_key BIGINT, term BIGINT")
    return (
        occurrences
        if terms_bc
        else lookup(
            create_scratch_table(occurrences), vocabulary, ["term"], "left_semi"
        )
    )


def _broadcast_terms(vocabulary: SizedTable) -> Broadcast:
    """Broadcast the sorted, distinct terms of a table already known to be small enough."""
    terms = np.unique(vocabulary.frame.select("term").toArrow()["term"].to_numpy())
    return vocabulary.frame.sparkSession.sparkContext.broadcast(terms)


def _aggregate_term_counts(texts: DataFrame, count_fn: Callable) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(count_fn, "term BIGINT, n BIGINT")
    return partial_counts.groupBy("term").agg(*aliased_columns(n_documents="sum(n)"))


def _sum_partition_counts(
    counts: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's counts for the given ``terms``, which must be sorted in ascending order."""
    totals = np.zeros(len(terms), np.int64)
    for batch in counts:
        indices = find_sorted(terms, batch["term"].to_numpy())
        totals[indices[indices >= 0]] += batch["n"].to_numpy()[indices >= 0]
    yield pa.record_batch({"term": terms[totals > 0], "n": totals[totals > 0]})
