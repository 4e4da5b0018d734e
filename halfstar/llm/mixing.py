"""Mix sources to target weights by sampling each document an integer number of times."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from halfstar.functions.sql import array, bucket, aliased_columns, number
from halfstar.llm.balancing import with_rates
from halfstar.llm.columns import wrap_in_struct
from halfstar.llm.words import WORD_PATTERN
from halfstar.operators.ordering import sort_across_partitions, with_positions
from halfstar.operators.skew import lookup
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    measure_size,
    scratch_scope,
    create_scratch_table,
)

ROWS_PER_BUCKET = 2_000
BORDERLINE_ROWS = 14
COPIES_PER_RUN = 10_000
PLAN_COLUMNS = (
    "doc_id",
    "size",
    "source_size",
    "target",
    "taken",
    "source",
    "rate",
    "copies",
)


@dataclass(frozen=True)
class Mix:
    """Sampling decisions for each group of identical rows.

    ``decisions`` holds each group's input count ``n_rows`` and total output count ``n_taken``.
    ``keys`` are the expressions that identify a group.
    """

    decisions: WriteResult
    keys: dict[str, Column]

    def plan(self) -> DataFrame:
        """Return ``PLAN_COLUMNS`` for each input row. ``taken`` is ``size`` times ``copies``."""
        rows = self.decisions.frame.filter("n_rows = 1").selectExpr("*", "0L AS copy")
        if self.decisions.figures["has_repeats"]:
            rows = rows.union(
                _replicate_rows(self.decisions.frame.filter("n_rows > 1"), "n_rows")
            )
        copies_expr = "int(n_taken DIV n_rows) + int(copy < n_taken % n_rows) AS copies"
        planned = rows.selectExpr(
            "*", "source_key.source", copies_expr, "size * copies AS taken"
        )
        return planned.select(*PLAN_COLUMNS)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus by dropping or replicating rows of the planned table."""
        changed = self.decisions.frame.filter("n_taken <> n_rows")[
            *self.keys, "n_rows", "n_taken"
        ]
        joined = lookup(
            wrap_in_struct(docs, **self.keys), measure_size(changed), list(self.keys)
        )
        copy_expr = "explode(array_repeat(0L, int(coalesce(n_taken, 1)))) AS copy"
        mixed = joined.filter("coalesce(n_rows, 1) = 1").selectExpr("row", copy_expr)
        if self.decisions.figures["has_repeats"]:
            duplicate_groups = joined.filter("n_rows > 1").groupBy(
                *self.keys, "n_taken"
            )
            deduplicated = duplicate_groups.agg(*aliased_columns(row="first(row)"))
            mixed = mixed.union(
                _replicate_rows(deduplicated, "n_taken").select("row", "copy")
            )
        return mixed.select("row.*")


def rotating_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources = create_scratch_table(
        docs.select(col(source_column).alias("source")).distinct()
    )
    ranked = with_positions(sort_across_partitions(sources, ["source"])).frame
    weight_expr = (
        f"{array(map(number, cycle))}[CAST((position - 1) % {len(cycle)} AS INT)]"
    )
    return ranked.selectExpr("source", f"{weight_expr} AS weight")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    stratum_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 1,
) -> Mix:
    """Compute each document's sample count so that word counts per source follow ``weights``.

    A budget of ``total_share`` of all words is allocated to the sources by weight. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed. As far as the
    targets allow, the mix preserves the corpus's distribution of ``stratum_column`` (e.g.
    language); the driver holds one number per stratum. Sampling rates come from entropy balancing
    and are rounded in bounded-size buckets within each source, to match each bucket's target word
    count. The result depends on the seed, not on partitioning.

    Null is treated as a regular source or stratum. Sources without a positive weight and null or
    blank texts are never sampled. Rows with the same id, text, source and stratum all count, and
    are output as copies of one of them. Other columns are ignored by the plan and passed through
    to the mixed corpus. Empty input produces empty output.
    """
    text = col(text_column).cast("string")
    source = col(source_column)
    doc_id = col(id_column).cast("long")
    stratum = xxhash64(stratum_column or lit(0))
    keys = {
        "key_id": coalesce(doc_id, lit(0)),
        "draw": xxhash64(lit(seed), doc_id, source.isNull(), source, stratum, text),
    }
    doc_sizes = docs.select(
        doc_id.alias("doc_id"),
        struct(source.alias("source")).alias("source_key"),
        stratum.alias("stratum"),
        coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        *(key.alias(name) for name, key in keys.items()),
    )
    with scratch_scope(docs.sparkSession) as keep:
        rows = create_scratch_table(doc_sizes)
        stratum_totals = (
            rows.groupBy("stratum").sum("size").toArrow().sort_by("stratum")
        )
        strata, word_counts = (column.to_numpy() for column in stratum_totals.columns)
        sources = _with_targets(
            rows, weights, total_share * word_counts.sum(), max_copies
        )
        target_words = sources.selectExpr("coalesce(sum(target), 0)").first()[0]
        source_rates = with_rates(
            sources,
            strata,
            word_counts * (target_words / max(word_counts.sum(), 1)),
            max_copies,
        )
        return Mix(keep(_round_rates(rows, source_rates)), keys)


def _with_targets(
    rows: DataFrame, weights: DataFrame, word_budget: float, max_copies: int
) -> DataFrame:
    """Return each source's word counts by stratum and its capped target, found by water-filling."""
    source_weights = weights.groupBy(*aliased_columns(source_key="struct(source)")).agg(
        *aliased_columns(weight="sum(weight)")
    )
    sources = create_scratch_table(
        rows.groupBy("source_key", "stratum")
        .agg(*aliased_columns(size="sum(size)", n_rows="count(*)"))
        .groupBy("source_key")
        .agg(
            *aliased_columns(
                cells="collect_list(struct(stratum, size))",
                source_size="sum(size)",
                n_lots=f"ceil(sum(n_rows) / {ROWS_PER_BUCKET})",
            )
        )
        .join(source_weights, "source_key", "left")
        .withColumn("weight", expr("greatest(CAST(weight AS DOUBLE), 0D)"))
        .selectExpr(
            "* EXCEPT (cells)", "cells.stratum AS strata", "cells.size AS words"
        )
    )
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_capped = f"{max_copies} * source_size <= {number(scale)} * weight"
        capped_words, uncapped_weight, n_uncapped = sources.selectExpr(
            f"sum(if({is_capped}, {max_copies} * source_size, 0))",
            f"sum(if({is_capped}, 0, weight))",
            f"count_if(NOT {is_capped})",
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            target_expr = (
                f"least({max_copies} * source_size, {number(scale)} * weight) AS target"
            )
            return sources.selectExpr("*", target_expr)
        scale = max(scale, (word_budget - capped_words) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _round_rates(rows: DataFrame, sources: DataFrame) -> WriteResult:
    rates_expr = "inline(arrays_zip(strata, rates)) AS (stratum, rate)"
    stratum_rates = materialize(
        sources.selectExpr("source_key", "source_size", "target", "n_lots", rates_expr)
    )
    distinct_rows = rows.groupBy(*rows.columns).agg(*aliased_columns(n_rows="count(*)"))
    bucketed = (
        lookup(distinct_rows, stratum_rates, ["source_key", "stratum"], like=rows)
        .selectExpr("*", f"{bucket('n_lots', 'draw')} AS lot")
        .drop("n_lots", "stratum")
    )
    schema = StructType([*bucketed.schema, StructField("n_taken", LongType())])
    decisions = bucketed.groupBy("source_key", "lot").applyInArrow(
        _round_bucket, schema
    )
    return materialize(decisions, has_repeats="max(n_rows > 1)")


def _round_bucket(lot: pa.Table) -> pa.Table:
    """Round expected counts down, then round some up to reach the bucket's target word count.

    Rows are ranked by Pareto sampling, so each is rounded up with probability close to its
    fractional part. The few rows around the cutoff are searched exhaustively for the subset that
    brings the total closest to the target.
    """
    lot = lot.sort_by([("draw", "ascending"), ("key_id", "ascending")])
    sizes = lot["size"].to_numpy()
    expected = lot["rate"].to_numpy().round(9) * lot["n_rows"]
    fractions, n_taken = np.modf(np.where(sizes > 0, expected, 0))
    word_deficit = fractions @ sizes
    candidates = np.flatnonzero(fractions)
    uniform = ((lot["draw"].to_numpy()[candidates] & (2**52 - 1)) + 0.5) / 2**52
    ranked = candidates[
        np.argsort(uniform / (1 - uniform) * (1 / fractions[candidates] - 1))
    ]
    cutoff = np.searchsorted(np.cumsum(sizes[ranked]), word_deficit)
    n_accepted = max(
        min(cutoff - BORDERLINE_ROWS // 2, len(ranked) - BORDERLINE_ROWS), 0
    )
    accepted = ranked[:n_accepted]
    borderline = ranked[n_accepted : n_accepted + BORDERLINE_ROWS]
    subsets = np.arange(1 << len(borderline))[:, None] >> np.arange(len(borderline)) & 1
    n_taken[accepted] += 1
    n_taken[borderline] += subsets[
        np.abs(
            sizes[accepted].sum() + subsets @ sizes[borderline] - word_deficit
        ).argmin()
    ]
    return lot.append_column("n_taken", pa.array(n_taken.astype(np.int64)))


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, adding a zero-based ``copy`` index.

    Copies are generated in chunks that are repartitioned to spread the work across the cluster.
    """
    run_expr = f"explode(sequence(0L, {count_column} - 1, {COPIES_PER_RUN})) AS run"
    copy_expr = f"explode(sequence(run, least(run + {COPIES_PER_RUN}, {count_column}) - 1)) AS copy"
    return (
        df.filter(f"{count_column} > 0")
        .selectExpr("*", run_expr)
        .repartition(shuffle_partitions(df.sparkSession), "draw", "run")
        .selectExpr("* EXCEPT (run)", copy_expr)
    )
