"""Helpers that prevent name collisions between an operator's internal and input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from halfstar.llm.batches import configure_arrow_batch_size


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string, and configure the Arrow batch size."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )


def wrap_in_struct(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct alongside ``extra_columns``. Select ``row.*`` to unwrap."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return rows.select(struct("*").alias("row"), *aliased)
