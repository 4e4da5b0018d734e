"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir). All but the last preserve the columns of ``docs``,
regardless of their names. The first two both need duplicate groups, and accept ``groups``
precomputed for the full corpus to avoid repeating duplicate detection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from halfstar.llm import jobs
from halfstar.llm.columns import wrap_in_struct
from halfstar.llm.jaccard import (
    drop_near_duplicates,
    deduplicate_by_group,
    recompute_groups,
)
from halfstar.llm.packing import assemble_sequences
from halfstar.llm.sanitising import sanitise
from halfstar.llm.toxicity import find_duplicate_groups
from halfstar.sources.scratch import materialize, drop_scratch_tables, scratch_scope
from halfstar.sources.versions import new_version, require_version


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, groups: DataFrame | None = None
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus in ``sf_dir``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are kept. All columns are preserved, and empty input produces empty output.
    """
    return docs.filter(
        jobs.train_toxicity_model(spark, sf_dir, groups).score("text")
        < jobs.TOXICITY_THRESHOLD
    )


def drop_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, groups: DataFrame | None = None
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Rows with no words or a null id belong to no group and are kept.
    All columns are preserved, and empty input produces empty output.
    """
    if groups is None:
        return drop_near_duplicates(docs)
    return deduplicate_by_group(docs, recompute_groups(docs, groups))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, and update ``n_chars`` if present.

    No rows are dropped, and rows without identifiers are unchanged. Documents are counted
    individually because the previous stage has already removed near duplicates.
    All columns are preserved, and empty input produces empty output.
    """
    sanitised_df = sanitise(
        wrap_in_struct(docs, text=col("text")), has_near_copies=False
    )
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", n_chars)
    row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
    return sanitised_df.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so per-source word counts match the source weights.

    Rows with no words are dropped, and a null source is treated as a separate source.
    All columns are preserved, and empty input produces empty output.
    """
    return jobs.build_balanced_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences, treating duplicate rows independently.

    Null text is treated as empty, and long text is split without truncation. Other columns are
    ignored, and empty input produces no pieces.
    """
    return jobs.build_packing_plan(docs, with_ids=True)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", remove_personal_data),
    ("mixing", mix),
    ("packing", pack),
]
# Output table name for each stage whose result is published.
PUBLISHED_TABLES = {"mixing": "documents", "packing": "pieces"}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, each on the materialized output of the previous stage.

    Write the final ``documents`` and their packed ``pieces`` (with token ids) to a new version of
    ``output_dir``, and return the pieces. Each intermediate table is dropped as soon as the next
    one is written.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    previous_tables = []
    with scratch_scope(spark), new_version(spark, output_dir) as version:
        stage_kwargs = dict.fromkeys(
            (drop_toxic, drop_copies), {"groups": find_duplicate_groups(docs)}
        )
        for name, stage in PIPELINE_STAGES:
            with scratch_scope(spark) as keep:
                result_df = stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
                if name in PUBLISHED_TABLES:
                    stage_table = version.write_measured(
                        PUBLISHED_TABLES[name], result_df
                    )
                else:
                    stage_table = keep(materialize(result_df))
            drop_scratch_tables(*previous_tables)
            docs, previous_tables = stage_table.frame, (
                [] if name in PUBLISHED_TABLES else [stage_table]
            )
    return docs


def read_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the training sequences from the latest run in ``output_dir``, one per row."""
    return assemble_sequences(require_version(spark, output_dir).read("pieces"))
