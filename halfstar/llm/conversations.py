"""Group turns into ordered conversations, splitting long conversations into segments.

The output schema is ``conv_id``, ``segment`` (zero-based), ``n_segments`` and ``turns``, an array
of (turn, role, text). Nearly every conversation fits in one row, and no row is too large for a task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from halfstar.functions.sql import aliased_columns
from halfstar.operators.ordering import sort_across_partitions, with_positions
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import materialize, scratch_scope

SEGMENT_TURNS = 1_024
IS_SINGLE_SEGMENT = "n_segments = 1"
IS_MULTI_SEGMENT = "n_segments > 1"


def gather_conversations(
    turns_df: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Aggregate a table with one row per turn into one row per conversation segment.

    Turns are sorted by turn number (nulls first), then by role and text. Null roles and texts
    become empty strings, and duplicate rows are kept as separate turns. Rows with a null id are
    dropped. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (
        coalesce(col(column).cast("string"), lit(""))
        for column in (role_column, text_column)
    )
    turn_number = col(turn_column).cast("long")
    valid_df = turns_df.select(
        col(id_column).cast("long").alias("conv_id"),
        struct(turn_number.alias("turn"), role.alias("role"), text.alias("text")).alias(
            "said"
        ),
    ).filter("conv_id IS NOT NULL")
    long_conversations = materialize(
        valid_df.groupBy("conv_id")
        .agg(*aliased_columns(n_segments=f"ceil(count(*) / {segment_turns})"))
        .filter(IS_MULTI_SEGMENT)
    )
    short_df = (
        lookup(valid_df, long_conversations, ["conv_id"], "left_anti")
        if long_conversations.rows
        else valid_df
    )
    single_segment_df = _collect_sorted_turns(
        short_df.selectExpr("*", "0L AS segment", "1L AS n_segments")
    )
    if not long_conversations.rows:
        return single_segment_df
    return single_segment_df.union(
        _segment_long_conversations(
            lookup(valid_df, long_conversations, ["conv_id"], "inner"), segment_turns
        )
    )


def _segment_long_conversations(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Sort long conversations across partitions, then split them into segments."""
    with scratch_scope(turns_df.sparkSession) as keep:
        sorted_df = with_positions(
            sort_across_partitions(turns_df, ["conv_id", "said"])
        ).frame
        start_positions = materialize(
            sorted_df.groupBy("conv_id").agg(*aliased_columns(first="min(position)"))
        )
        segment_expr = f"(position - first) DIV {segment_turns} AS segment"
        segmented_df = lookup(sorted_df, start_positions, ["conv_id"]).selectExpr(
            "*", segment_expr
        )
        return keep(materialize(_collect_sorted_turns(segmented_df))).frame


def _collect_sorted_turns(turns_df: DataFrame) -> DataFrame:
    segments = turns_df.groupBy("conv_id", "segment", "n_segments")
    return segments.agg(*aliased_columns(turns="sort_array(collect_list(said))"))
