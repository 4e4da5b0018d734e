"""Command-line entry point for the corpus jobs."""

from halfstar.cli import main
from halfstar.llm import jobs

main(
    jobs=[
        jobs.toxicity_scores,
        jobs.similar_documents,
        jobs.document_links,
        jobs.personal_data,
        jobs.source_mix,
        jobs.packed_sequences,
        jobs.training_shards,
        jobs.archived_pages,
        jobs.url_verdicts,
        jobs.linked_conversations,
        jobs.repaired_conversations,
        jobs.conversation_prefixes,
        jobs.nearest_embeddings,
        jobs.duplicate_embeddings,
    ]
)
