"""Running aggregates per key, used for as-of joins. Hot keys are split across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.operators.ordering import sort_across_partitions
from halfstar.operators.skew import find_hot_keys
from halfstar.sources.scratch import create_scratch_table


def compute_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **folds: str
) -> DataFrame:
    """Replace columns with their running ``sum``, ``min``, ``max`` or ``bit_xor`` per key.

    The ``order_by`` columns must be non-null, and ``rows`` is scanned more than once. If a key is
    hot, the rows are range-partitioned and each range starts from the aggregates of earlier ones.
    """
    passthrough_cols = [column for column in rows.columns if column not in folds]

    def build_window_exprs(
        partition_cols: Sequence[str], sort_cols: Sequence[str], frame_end: str
    ) -> dict[str, str]:
        window = (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(sort_cols)}"
        )
        window_frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return {
            name: f"{agg_fn}({name}) OVER ({window} {window_frame})"
            for name, agg_fn in folds.items()
        }

    if not find_hot_keys(rows, keys):
        return rows.select(
            *passthrough_cols,
            *aliased_columns(**build_window_exprs(keys, order_by, "CURRENT ROW")),
        )
    ordered = sort_across_partitions(rows, [*keys, *order_by])
    partitioned = create_scratch_table(
        ordered.selectExpr("*", "spark_partition_id() AS _range")
    )
    preceding_aggs = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            *aliased_columns(
                **{name: f"{agg_fn}({name})" for name, agg_fn in folds.items()}
            )
        )
        .select(
            *keys,
            "_range",
            *aliased_columns(**build_window_exprs(keys, ["_range"], "1 PRECEDING")),
        )
    )
    return (
        partitioned.unionByName(
            preceding_aggs.dropna("all", subset=list(folds)), allowMissingColumns=True
        )
        .select(
            *passthrough_cols,
            *aliased_columns(
                **build_window_exprs([*keys, "_range"], order_by, "CURRENT ROW")
            ),
        )
        .filter(f"{order_by[0]} IS NOT NULL")
    )
