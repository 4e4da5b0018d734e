"""Integration tests for the corpus jobs and pipeline using the sample tables."""

import base64
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm import jobs, jobs_sql
from halfstar.llm.identifiers import KINDS
from halfstar.sources.scratch import create_scratch_table
from halfstar.sources.versions import require_version
from tests.llm.support import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.llm.test_embedding_duplicates import reference_adjacency
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import assert_contiguous, reference_chunks, tokenizer
from tests.llm.test_sanitising import reference_identifier_spans
from tests.support import assert_matches_sql, make_dataframe, collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS),
    ],
    ids=["nearest_embeddings", "similar_documents"],
)
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


def test_pii_counts_and_checksums_match_reference(spark, medium_dir):
    texts = dict(
        jobs.read_corpus_table(spark, medium_dir, "documents")[
            "doc_id", "text"
        ].collect()
    )
    for row in jobs.personal_data(spark, medium_dir).collect():
        spans = reference_identifier_spans(texts.pop(row.doc_id))
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in KINDS}) == Counter(
            s[0] for s in spans
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)
    assert not texts


def test_toxicity_classifier_predicts_held_out_labels(spark, medium_dir):
    labels = jobs.read_corpus_table(spark, medium_dir, "labels")
    scored = jobs.toxicity_scores(spark, medium_dir).join(labels, "doc_id").toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scored.doc_id
    ]
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


@pytest.mark.parametrize("n_clean", [0, 1, 10])
def test_false_positive_rate_stays_low_with_mostly_toxic_labels(
    spark, medium_dir, tmp_path, n_clean
):
    labels = jobs.read_corpus_table(spark, medium_dir, "labels")
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    clean_labels = labels.where(f"toxic = 0 AND NOT {jobs.HELD_OUT}").limit(n_clean)
    labels.where("toxic = 1").union(clean_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    scored = (
        jobs.toxicity_scores(spark, str(tmp_path)).join(labels, "doc_id").toPandas()
    )
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    source_docs = jobs.read_corpus_table(spark, small_dir, "documents")
    # Synthetic edge-case rows.
    long_row = (-2, f"{generate_text(1, 20_000)} a@example.com", None, None, 1)
    edge_case_rows = [(None,) * 5, (-1, "", "en", "x", 0), long_row, long_row]
    docs = source_docs.union(
        make_dataframe(spark, edge_case_rows, source_docs.schema.toDDL())
    )
    docs = with_conflicting_columns(docs, "spans", "rest", "row", "score", "size")
    snapshots = [docs.collect()]
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage_input = docs
        docs = create_scratch_table(stage(spark, docs, small_dir))
        assert docs.dtypes == stage_input.dtypes
        snapshots.append(docs.collect())
    raw, non_toxic, deduplicated, sanitised, mixed = (
        [row[:2] for row in snapshot] for snapshot in snapshots
    )

    scores = jobs.toxicity_scores(spark, small_dir).collect()
    toxic_ids = {row.doc_id for row in scores if row.predicted}
    assert toxic_ids and Counter(non_toxic) == Counter(
        row for row in raw if row[0] not in toxic_ids
    )
    assert Counter(row[0] for row in deduplicated) == Counter(
        {row[2] for row in brute_force_clusters(non_toxic)}
    )
    pii_free = {
        row for row in deduplicated if not reference_identifier_spans(row[1] or "")
    }
    assert set(sanitised) & set(deduplicated) == pii_free
    assert len(pii_free) < len(sanitised) == len(deduplicated)
    assert not any(reference_identifier_spans(text or "") for _, text in sanitised)
    assert all(row.n_chars == len(row.text) for row in snapshots[3] if row.text)
    assert set(mixed) < set(sanitised) and set(Counter(mixed).values()) == {1, 2, 3}
    packed = corpus_pipeline.pack(spark, docs, small_dir).toPandas()
    checksums = (zlib.crc32(chunk[-1]) for chunk in reference_chunks(mixed, 2048, 0))
    assert sorted(packed.ids_crc32) == sorted(checksums)
    assert_contiguous(packed, 2048)


def test_pipeline_handles_empty_tables_and_cleans_up_intermediates(
    spark, small_dir, tmp_path
):
    for name in ("documents", "labels"):
        empty_df = jobs.read_corpus_table(spark, small_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("halfstar-*/*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(checkpoint_dir.glob("halfstar-*/*")) - existing_paths) == 1


def test_stored_sequences_decode_to_final_documents(spark, small_dir, tmp_path):
    corpus_pipeline.run(spark, small_dir, str(tmp_path))
    documents = require_version(spark, str(tmp_path)).read("documents").collect()
    chunks_by_doc, copy_counts = {}, Counter()
    for sequence in corpus_pipeline.read_sequences(spark, str(tmp_path)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids)
            == sum(chunk.length for chunk in sequence.pieces)
            <= jobs.SEQUENCE_LENGTH
        )
        for doc_id, chunk_index, offset, length in sequence.pieces:
            chunks_by_doc.setdefault(doc_id, {})[chunk_index] = ids[
                offset : offset + length
            ]
            copy_counts[doc_id] += chunk_index == 0
    assert (
        copy_counts == Counter(row.doc_id for row in documents)
        and max(copy_counts.values()) > 1
    )
    for row in documents:
        ids = [
            token_id
            for _, chunk in sorted(chunks_by_doc[row.doc_id].items())
            for token_id in chunk
        ]
        assert tokenizer().decode(
            ids[:-1]
        ) == row.text and not reference_identifier_spans(row.text)
    assert any(f"[{kind.upper()}]" in row.text for row in documents for kind in KINDS)


def test_redacts_pii_without_n_chars_column(spark, small_dir):
    # The email address is synthetic.
    docs = make_dataframe(
        spark, [(1, "to a@example.com"), (2, "to"), (3, None)], DOCS_SCHEMA
    )
    redacted = corpus_pipeline.remove_personal_data(spark, docs, small_dir)
    assert collect_sorted_rows(redacted) == [(1, "to [EMAIL]"), (2, "to"), (3, None)]


def test_duplicate_embeddings_reports_link_counts_and_recall(spark, medium_dir):
    rows = sorted(jobs.read_corpus_table(spark, medium_dir, "embeddings").collect())
    adjacency = reference_adjacency(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    actual = sorted(jobs.duplicate_embeddings(spark, medium_dir).collect())
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert actual[0].planted_recall > 0.99


def test_source_mix_and_training_shards_cover_all_documents(spark, small_dir):
    docs = jobs.read_corpus_table(spark, small_dir, "documents")
    _, targets = reference_targets(
        docs.select("doc_id", "text", "source", "lang").collect()
    )
    sampled_sizes = dict(
        jobs.source_mix(spark, small_dir).groupBy("source").sum("taken").collect()
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    expected_chunks = reference_chunks(
        docs.select("doc_id", "text").collect(), 2048, jobs.END_OF_TEXT_ID
    )
    stored_chunks = jobs.training_shards(spark, small_dir).selectExpr("inline(pieces)")
    assert collect_sorted_rows(stored_chunks) == sorted(
        chunk[:4] for chunk in expected_chunks
    )


def test_archived_pages_round_trip(spark, small_dir):
    pages = (
        jobs.read_corpus_table(spark, small_dir, "pages")
        .select("page_id", "html")
        .collect()
    )
    digests = [
        (i, base64.b32encode(hashlib.sha1(html.encode()).digest())) for i, html in pages
    ]
    records = jobs.archived_pages(spark, small_dir).selectExpr(
        "page_id", "binary(payload_digest)"
    )
    assert collect_sorted_rows(records) == sorted(digests)
