"""Redact personal data and the terms that could disclose it (Sánchez and Batet, 2016).

Protected entities are the direct identifiers in the texts, plus any listed names. In a corpus of N
documents, an entity that occurs in n(e) of them has information content log(N / n(e)). A term's
disclosure is its pointwise mutual information (PMI) with the entity, log(N n(e, t) / (n(e) n(t))),
where n(e, t) counts documents containing both at any distance and n(t) is its document frequency.

Exact duplicates count as one document. So do near-duplicates with the same entities (using the
union of their terms) and near-duplicates with no entities (using one representative's terms).
Otherwise, every word of a heavily duplicated text would appear either correlated with its entities
or too common to disclose anything.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from halfstar.functions.sql import aliased_columns, number
from halfstar.llm.batches import configure_arrow_batch_size, slice_text_batches
from halfstar.llm.columns import wrap_in_struct
from halfstar.llm.frequencies import document_frequencies, term_occurrences
from halfstar.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_entity,
    find_identifiers,
)
from halfstar.llm.jaccard import jaccard_groups
from halfstar.llm.names import NameMatcher
from halfstar.llm.words import tokenize_terms
from halfstar.operators.skew import lookup
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    scratch_scope,
    create_scratch_table,
)

STEM_LETTERS = 3
PAIRS_PER_SLICE = 1_000_000
REMOVED = "[REMOVED]"

HASHES = pa.list_(pa.int64())
HOLDERS = pa.schema(
    {"text_key": pa.int64(), "text": pa.string(), "entities": HASHES, "terms": HASHES}
)
SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
EDIT = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN)})


@dataclass(frozen=True)
class _Terms:
    """Code point offsets, term hashes and stem hashes for a text's non-entity terms."""

    starts: np.ndarray
    ends: np.ndarray
    whole: np.ndarray
    stems: np.ndarray


def sanitise(
    docs: DataFrame,
    text_column: str = "text",
    max_disclosure: float = 0.8,
    protected: Sequence[str] = (),
    everywhere: bool = False,
    has_near_copies: bool = True,
) -> DataFrame:
    """Sanitise each row's text and add ``spans``, the ranges replaced in the original text.

    Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, and ``protected`` names
    become ``[NAME]``. A term that occurs in the same text as such an entity is redacted throughout
    that text if it discloses more than ``max_disclosure`` of the entity's information content.
    Co-occurrence in a single document may be chance, so the threshold is then halfway between
    ``max_disclosure`` and full disclosure. With ``everywhere``, the term is redacted in all texts,
    even those that only imply the entity. A redacted term is generalised to its stem plus an
    asterisk, or becomes ``[REMOVED]`` if the stem also discloses too much.

    Each span has a ``kind`` and code point offsets ``start`` and ``end``. The kind is an identifier
    kind, ``name``, ``term``, or ``residual`` for an identifier detected only after adjacent text is
    redacted. Texts without spans, including null and empty ones, are unchanged. Duplicate rows are
    counted once and redacted identically. Other columns pass through, except an existing ``spans``
    column. Empty input produces empty output. Set ``has_near_copies`` to False to skip
    near-duplicate detection on a corpus that is already deduplicated.
    """
    configure_arrow_batch_size(docs.sparkSession)
    text = col(text_column).cast("string")
    rows = wrap_in_struct(docs.drop("spans"), text_key=xxhash64(text))
    texts = docs.select(text.alias("text"), xxhash64(text).alias("text_key"))
    names = NameMatcher(protected)
    find_entity_texts = functools.partial(_find_entity_texts, names)
    with scratch_scope(docs.sparkSession) as keep:
        distinct_texts = _deduplicate_texts(texts)
        entity_texts = create_scratch_table(
            distinct_texts.mapInArrow(find_entity_texts, from_arrow_schema(HOLDERS))
        )
        entity_texts, non_entity_texts = _assign_documents(
            distinct_texts, entity_texts, has_near_copies
        )
        disclosing_terms = keep(
            _find_disclosing_terms(
                distinct_texts,
                entity_texts,
                non_entity_texts,
                max_disclosure,
                everywhere,
            )
        )

    def redact_batch(texts: pa.Array, revealing: pa.Array) -> pa.Array:
        return _redact_texts(names, texts, revealing)

    original_text = col("row")[text_column]
    edit = arrow_udf(redact_batch, from_arrow_type(EDIT))(original_text, "revealing")
    return (
        lookup(rows, disclosing_terms, ["text_key"])
        .withColumn("edit", edit)
        .withColumn(
            "row",
            col("row").withField(text_column, coalesce("edit.text", original_text)),
        )
        .select("row.*", "edit.spans")
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Remove exact duplicates, shuffling only the texts that occur more than once."""
    duplicate_keys = materialize(
        texts.groupBy("text_key").count().where("count > 1").select("text_key")
    )
    deduplicated = create_scratch_table(
        lookup(texts, duplicate_keys, ["text_key"], "left_semi").distinct()
    )
    return lookup(texts, duplicate_keys, ["text_key"], "left_anti").unionByName(
        deduplicated
    )


def _assign_documents(
    texts: DataFrame, entity_texts: DataFrame, has_near_copies: bool
) -> tuple[DataFrame, DataFrame]:
    """Return ``entity_texts`` with a ``document`` key, and one text per entity-free document."""
    groups = entity_texts.selectExpr("text_key", "text_key AS component_id").limit(0)
    if has_near_copies:
        groups = jaccard_groups(texts, id_column="text_key")
        groups = groups.selectExpr("doc_id AS text_key", "component_id")
    non_entity_groups = groups.join(entity_texts, "text_key", "left_anti")
    representatives = non_entity_groups.groupBy("component_id").agg(
        *aliased_columns(text_key="min(text_key)")
    )
    redundant_keys = non_entity_groups.join(
        representatives, "text_key", "left_anti"
    ).select("text_key")
    near_duplicates = materialize(
        groups.where("text_key <> component_id").join(entity_texts, "text_key", "semi")
    )
    document_expr = "xxhash64(coalesce(component_id, text_key), entities) AS document"
    return (
        lookup(entity_texts, near_duplicates, ["text_key"]).selectExpr(
            "* EXCEPT (component_id)", document_expr
        ),
        lookup(
            texts,
            materialize(redundant_keys.union(entity_texts[["text_key"]])),
            ["text_key"],
            "left_anti",
        ),
    )


def _explode_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return a row per text and ``entity``, spreading texts with many term pairs across tasks."""
    rows = entity_texts.selectExpr(
        "* EXCEPT (text)",
        f"int(ceil({PAIRS_PER_SLICE} / (size(terms) + 1))) AS per_slice",
    )
    slices = (
        rows.where("size(entities) > per_slice")
        .selectExpr("*", "explode(sequence(1, size(entities), per_slice)) AS first")
        .withColumn("entities", F.slice("entities", "first", "per_slice"))
        .repartition(shuffle_partitions(entity_texts.sparkSession), "text_key", "first")
    )
    rebalanced = rows.where("size(entities) <= per_slice").union(slices.drop("first"))
    return rebalanced.selectExpr(
        "text_key", "document", "terms", "explode(entities) AS entity"
    )


def _find_disclosing_terms(
    texts: DataFrame,
    entity_texts: DataFrame,
    non_entity_texts: DataFrame,
    max_disclosure: float,
    everywhere: bool,
) -> WriteResult:
    """Return the hashes of the terms and stems that disclose an entity, per ``text_key``."""
    entity_counts = _count_entity_documents(
        entity_texts.selectExpr("text_key", "document", "explode(entities) AS entity")
    )
    cooccurrences = lookup(
        _explode_mentions(entity_texts), entity_counts, ["entity"], "inner"
    ).selectExpr("* EXCEPT (terms)", "explode(terms) AS term")
    by_pair = cooccurrences.groupBy("entity", "n_entity", "term")
    pair_counts = create_scratch_table(
        by_pair.agg(*aliased_columns(n_both="count(DISTINCT document)"))
    )
    candidate_terms = materialize(pair_counts.select("term").distinct())
    frequencies, n_documents = _count_term_documents(
        non_entity_texts, entity_texts, candidate_terms
    )
    information_content = f"ln({n_documents} / n_entity)"
    pmi = f"{information_content} + ln(n_both / n_documents)"
    threshold = (
        f"if(n_both > 1, {number(max_disclosure)}, {number((1 + max_disclosure) / 2)})"
    )
    disclosing_pairs = materialize(
        lookup(pair_counts, frequencies, ["term"], "inner")
        .where(f"{pmi} > {threshold} * {information_content}")
        .select("entity", "term")
    )
    if everywhere:
        occurrences = term_occurrences(
            texts,
            STEM_LETTERS,
            materialize(disclosing_pairs.frame.select("term").distinct()),
        )
    else:
        occurrences = lookup(
            cooccurrences, disclosing_pairs, ["entity", "term"], "left_semi"
        )
    return materialize(
        occurrences.groupBy("text_key").agg(
            *aliased_columns(revealing="collect_set(term)")
        )
    )


def _count_entity_documents(mentions: DataFrame) -> WriteResult:
    """Compute the document frequency, ``n_entity``, of each ``entity``.

    Entities that occur in the same texts are disclosed by the same terms, so only one
    representative is kept. The terms of a long address list are then processed once rather than
    once per address.
    """
    text_set_fingerprint = (
        "struct(bit_xor(xxhash64(1, text_key)), bit_xor(xxhash64(2, text_key)))"
    )
    return materialize(
        mentions.groupBy("entity")
        .agg(
            *aliased_columns(
                n_entity="count(DISTINCT document)", in_texts=text_set_fingerprint
            )
        )
        .groupBy("in_texts", "n_entity")
        .agg(*aliased_columns(entity="min(entity)"))
        .drop("in_texts")
    )


def _count_term_documents(
    non_entity_texts: DataFrame, entity_texts: DataFrame, candidate_terms: WriteResult
) -> tuple[WriteResult, int]:
    """Return ``n_documents`` for each candidate ``term``, and the total document count."""
    entity_text_terms = term_occurrences(
        entity_texts.selectExpr("document AS text_key", "text"),
        STEM_LETTERS,
        candidate_terms,
    )
    counts = document_frequencies(
        non_entity_texts, STEM_LETTERS, candidate_terms
    ).unionByName(entity_text_terms.distinct().selectExpr("term", "1L AS n_documents"))
    frequencies = materialize(
        counts.groupBy("term").agg(*aliased_columns(n_documents="sum(n_documents)"))
    )
    return (
        frequencies,
        non_entity_texts.count() + entity_texts.select("document").distinct().count(),
    )


def _find_entity_texts(
    names: NameMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the texts that contain entities, with hashes of the entities, other terms and stems."""
    for batch in slice_text_batches(batches):
        rows = [
            {
                "text_key": batch["text_key"][row].as_py(),
                "text": text,
                "entities": sorted({_entity_hash(text, span) for span in spans}),
                "terms": np.union1d(terms.whole, terms.stems),
            }
            for row, text, spans, terms in _extract_entities_and_terms(
                batch["text"], names
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, HOLDERS)


def _entity_hash(text: str, span: Span) -> int:
    return xxhash.xxh3_64_intdigest(normalize_entity(text, span).encode()) - 2**63


def _redact_texts(names: NameMatcher, texts: pa.Array, revealing: pa.Array) -> pa.Array:
    """Return each text's spans and its redacted text, which is null or unchanged if it has none."""
    chunks = [pa.array([], EDIT)]
    for batch in slice_text_batches(
        [pa.record_batch({"text": texts, "revealing": revealing})]
    ):
        edits = [{"spans": []}] * len(batch)
        has_disclosing_terms = (
            batch["revealing"].is_valid().to_numpy(zero_copy_only=False)
        )
        for row, text, spans, terms in _extract_entities_and_terms(
            batch["text"], names, has_disclosing_terms
        ):
            replacements = {span: f"[{span.kind.upper()}]" for span in spans}
            if hashes := batch["revealing"][row].as_py():
                replacements |= _term_replacements(text, terms, hashes)
            while residual_spans := find_identifiers(
                _mask_spans(text, list(replacements))
            ):
                replacements |= {
                    span._replace(kind="residual"): REMOVED for span in residual_spans
                }
            sorted_spans = sorted(replacements, key=lambda span: span.start)
            edits[row] = {
                "text": _replace_spans(text, sorted_spans, replacements),
                "spans": sorted_spans,
            }
        chunks.append(pa.array(edits, EDIT))
    return pa.concat_arrays(chunks)


def _extract_entities_and_terms(
    texts: pa.Array, names: NameMatcher, force_include: np.ndarray | bool = False
) -> Iterator[tuple[int, str, list[Span], _Terms]]:
    """Yield the row index, text, entity spans and non-entity terms of each text with entities.

    Rows flagged in ``force_include`` are yielded even if they contain no entities.
    """
    force_include = np.broadcast_to(force_include, len(texts))
    matches_prefilter = (
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    rows = np.flatnonzero(matches_prefilter | names.may_occur(texts) | force_include)
    candidates = texts.take(rows)
    words = tokenize_terms(candidates)
    columns = (*words.code_points(), words.hashes(), words.stem_hashes(STEM_LETTERS))
    for index, (row, text) in enumerate(zip(rows.tolist(), candidates.to_pylist())):
        term_columns = [
            column[words.offsets[index] : words.offsets[index + 1]]
            for column in columns
        ]
        starts, ends, hashes, _ = term_columns
        name_spans = [
            Span("name", int(starts[first]), int(ends[last]))
            for first, last in names.find(hashes)
        ]
        spans = sorted(find_identifiers(text) + name_spans, key=lambda span: span.start)
        if spans or force_include[row]:
            n_spans_started = np.searchsorted([span.start for span in spans], ends)
            max_span_ends = np.maximum.accumulate([0, *(span.end for span in spans)])
            is_outside_spans = max_span_ends[n_spans_started] <= starts
            yield row, text, spans, _Terms(
                *(column[is_outside_spans] for column in term_columns)
            )


def _term_replacements(
    text: str, terms: _Terms, revealing: list[int]
) -> dict[Span, str]:
    is_disclosing_stem = np.isin(terms.stems, revealing)
    replacements = {}
    for index in np.flatnonzero(is_disclosing_stem | np.isin(terms.whole, revealing)):
        start = int(terms.starts[index])
        end = int(terms.ends[index])
        can_generalise = end - start > STEM_LETTERS and not is_disclosing_stem[index]
        generalised = f"{text[start : start + STEM_LETTERS]}*"
        replacements[Span("term", start, end)] = (
            generalised if can_generalise else REMOVED
        )
    return replacements


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Mask the spans with asterisks, preserving character offsets."""
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span.start):
        parts += [text[cursor:start], "*" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _replace_spans(
    text: str, sorted_spans: Sequence[Span], replacements: dict[Span, str]
) -> str:
    """Apply the replacements. Overlapping spans are merged and use the first one's replacement."""
    parts, cursor = [], 0
    for span in sorted_spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
