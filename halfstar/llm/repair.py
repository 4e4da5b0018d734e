"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

Faults are detected and edits applied in the JVM; only one character per row is sent to the parser
in ``repair_grammar``. Segments of a long conversation are parsed independently. Their CYK cells are
then merged bottom-up, level by level, and the optimal choice is propagated back to each segment.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.functions.sql import aliased_columns, struct
from halfstar.llm.conversations import IS_MULTI_SEGMENT, IS_SINGLE_SEGMENT
from halfstar.llm.digests import EMPTY_SHA256, joined_sha256
from halfstar.llm.repair_grammar import (
    ROLE_INITIALS,
    LEGAL_PAIRS,
    OTHER_ROLE,
    UNUSABLE,
    WELL_FORMED,
    EditCosts,
    RepairParser,
    summary_cell,
)
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import materialize, create_scratch_table

NON_WHITESPACE = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*+\z"
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
SPANS_PER_JOIN = 256

SEGMENT_KEYS = ["conv_id", "segment"]
ENTRY_TYPE = pa.struct({"cost": pa.int64(), "audit": pa.string(), "trace": pa.string()})
CELL_TYPE = pa.list_(ENTRY_TYPE)


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    spans_per_join: int = SPANS_PER_JOIN,
) -> DataFrame:
    """Repair the ``turns`` of gathered conversations and add ``COUNT_COLUMNS`` and ``audit``.

    Each row is assigned the first fault that applies: ``blank``, ``duplicate`` (same role and text
    as an earlier row) or ``truncated`` (not ending in ``.``, ``!`` or ``?``). Blank and duplicate
    rows are dropped. Other rows are kept, reassigned to user or assistant, or deleted, and empty
    turns are inserted, so that the role initials match ``(s?(ua)+)?`` at minimum ``cost``.
    ``audit`` encodes the edits as K (keep), R (reassign role), D (delete) and I (insert); cost ties
    go to the lexicographically smallest audit. ``gaps`` counts missing turn numbers and ``illegal``
    counts invalid role transitions, both before the repair. For conversation-level results, sum the
    segments' counts and concatenate their audits in order.

    A repaired conversation may have no turns. Inserted turns have a null turn number. Extra columns
    are ignored, and empty input produces empty output. See ``gather_conversations`` for the
    handling of nulls, ties and duplicate rows.
    """
    parser = RepairParser(costs)

    def find_min_cost_repairs(terminals: pa.Array) -> pa.Array:
        encoded = terminals.dictionary_encode()
        entries = [
            parser.cheapest(sequence) for sequence in encoded.dictionary.to_pylist()
        ]
        return pa.array(entries, ENTRY_TYPE).take(encoded.indices)

    conversations = conversations.select(*SEGMENT_KEYS, "n_segments", "turns")
    single_segment = _detect_faults(
        conversations.where(IS_SINGLE_SEGMENT), before="NULL", seen_before="false"
    )
    parse_udf = arrow_udf(find_min_cost_repairs, from_arrow_type(ENTRY_TYPE))
    repaired = _apply_edits(single_segment.withColumn("entry", parse_udf("terminals")))
    multi_segment = conversations.where(IS_MULTI_SEGMENT)
    if max_segments := multi_segment.selectExpr("max(n_segments)").first()[0]:
        multi_segment = create_scratch_table(
            _detect_faults(
                _with_segment_context(multi_segment),
                "before",
                "array_contains(seen, i)",
            )
        )
        entries = _select_min_cost_entries(
            _parse_segments(multi_segment, parser), max_segments, spans_per_join
        )
        return repaired.union(
            _apply_edits(
                multi_segment.join(entries.toDF(*SEGMENT_KEYS, "entry"), SEGMENT_KEYS)
            )
        )
    return repaired


def repair_report(repaired: DataFrame) -> DataFrame:
    """Return ``COUNT_COLUMNS``, ``audit`` and a checksum of ``role:text`` lines per conversation."""
    lines_expr = r"array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\n')"
    single_segment = repaired.where(IS_SINGLE_SEGMENT).selectExpr(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        f"sha2({lines_expr}, 256) AS repaired_sha256",
    )
    multi_segment = repaired.where(IS_MULTI_SEGMENT)
    digests = joined_sha256(
        multi_segment.where("size(turns) > 0"), ["conv_id"], "segment", lines_expr, "\n"
    )
    audit_expr = (
        "array_join(sort_array(collect_list(struct(segment, audit))).audit, '')"
    )
    return single_segment.union(
        multi_segment.groupBy("conv_id")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in COUNT_COLUMNS}, audit=audit_expr
            )
        )
        .join(digests, "conv_id", "left")
        .fillna({"sha256": EMPTY_SHA256})
    )


def edit_log(conversations: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return one row per change to the gathered ``conversations``, for review or rollback.

    ``step`` is the zero-based index of the ``edit`` in its segment's audit. ``before`` holds the
    original turn (null for an insertion) and ``after`` the repaired turn (null for a deletion).
    Unchanged conversations produce no rows, and extra columns are ignored.
    """

    def build_turn_expr(turns_column: str, null_on_edit: str) -> str:
        index_expr = f"length(replace(left(audit, step), '{null_on_edit}'))"
        return f"if(edit = '{null_on_edit}', NULL, {turns_column}[{index_expr}])"

    edit_struct = struct(
        step="step",
        edit="edit",
        before=build_turn_expr("old", "I"),
        after=build_turn_expr("turns", "D"),
    )
    edits_expr = f"transform(split(audit, ''), (edit, step) -> {edit_struct})"
    changed = repaired.where("audit RLIKE '[^K]'").select(
        *SEGMENT_KEYS, "turns", "audit"
    )
    return (
        changed.join(
            conversations.selectExpr(*SEGMENT_KEYS, "turns AS old").hint("merge"),
            SEGMENT_KEYS,
        )
        .selectExpr(*SEGMENT_KEYS, f"inline({edits_expr})")
        .where("edit <> 'K'")
    )


def _detect_faults(segments: DataFrame, before: str, seen_before: str) -> DataFrame:
    """Add fault counts and encode the turns as grammar ``terminals``.

    ``before`` is a SQL expression for the turn preceding the segment. ``seen_before`` is a SQL
    predicate that is true when turn ``i`` duplicates a turn from an earlier segment.
    """
    fault_expr = f"""CASE
        WHEN t.text NOT RLIKE r'{NON_WHITESPACE}' THEN 'blank'
        WHEN array_position(said, t) <= i OR {seen_before} THEN 'duplicate'
        WHEN t.text NOT RLIKE r'{SENTENCE_END}' THEN 'truncated'
    END"""
    role_initial_expr = f"if(left(t.role, 1) IN {tuple(ROLE_INITIALS)}, left(t.role, 1), '{OTHER_ROLE}')"
    terminal_expr = f"""CASE
        WHEN fault IS NULL THEN {role_initial_expr}
        WHEN fault = 'truncated' THEN upper({role_initial_expr})
        ELSE '{UNUSABLE}'
    END"""
    is_illegal = (
        f"concat(left(get(roles, i - 1), 1), left(role, 1)) NOT IN {LEGAL_PAIRS}"
    )
    gaps_expr = (
        "try_subtract(array_max(numbers), array_min(numbers)) - (size(numbers) - 1)"
    )
    count_exprs = {
        name: f"bigint(size(filter(faults, fault -> fault = '{name}')))"
        for name in FAULTS
    }
    return segments.select(
        "*",
        *aliased_columns(
            said="arrays_zip(turns.role, turns.text)",
            faults=f"transform(said, (t, i) -> {fault_expr})",
            roles=f"array_prepend(turns, {before}).role",
            numbers=f"array_compact(array_distinct(array_prepend(turns, {before}).turn))",
        ),
    ).select(
        *SEGMENT_KEYS,
        "n_segments",
        "turns",
        *aliased_columns(
            gaps=f"coalesce({gaps_expr}, 0)",
            **count_exprs,
            illegal=f"bigint(size(filter(roles, (role, i) -> {is_illegal})))",
            terminals=f"array_join(zip_with(said, faults, (t, fault) -> {terminal_expr}), '')",
        ),
    )


def _with_segment_context(segments: DataFrame) -> DataFrame:
    """Add the preceding turn (``before``) and the indices of turns ``seen`` in earlier segments."""
    digest_expr = (
        "unhex(sha2(concat(length(t.role), ':', t.role, t.text), 256)) AS digest"
    )
    turn_digests = create_scratch_table(
        segments.selectExpr(*SEGMENT_KEYS, "posexplode(turns) AS (i, t)").selectExpr(
            *SEGMENT_KEYS, "i", digest_expr
        )
    )
    cross_segment_digests = materialize(
        turn_digests.groupBy("conv_id", "digest")
        .agg(*aliased_columns(first="min(segment)", last="max(segment)"))
        .where("first < last")
    )
    duplicates = lookup(
        turn_digests, cross_segment_digests, ["conv_id", "digest"], "inner"
    ).where("segment > first")
    duplicate_indices = duplicates.groupBy(SEGMENT_KEYS).agg(
        *aliased_columns(seen="collect_list(i)")
    )
    preceding_turns = segments.select(
        "conv_id",
        *aliased_columns(segment="segment + 1", before="try_element_at(turns, -1)"),
    )
    return segments.join(duplicate_indices, SEGMENT_KEYS, "left").join(
        preceding_turns, SEGMENT_KEYS, "left"
    )


def _parse_segments(segments: DataFrame, parser: RepairParser) -> DataFrame:
    def compute_cells(terminals: pa.Array, is_last: pa.Array) -> pa.Array:
        return pa.array(
            map(parser.cell, terminals.to_pylist(), is_last.to_pylist()), CELL_TYPE
        )

    parse_udf = arrow_udf(compute_cells, from_arrow_type(CELL_TYPE))
    cell = parse_udf("terminals", expr("segment = n_segments - 1"))
    return segments.select(*SEGMENT_KEYS, cell).toDF("conv_id", "span", "cell")


def _select_min_cost_entries(
    cells: DataFrame, max_spans: int, spans_per_join: int
) -> DataFrame:
    """Select the cell ``entry`` used by the minimum-cost repair per ``conv_id`` and ``span``."""
    if max_spans == 1:
        min_entry_expr = (
            f"least({', '.join(f'cell[{shape}]' for shape in WELL_FORMED)})"
        )
        return cells.selectExpr("conv_id", "span", f"{min_entry_expr} AS entry")
    cells = create_scratch_table(cells)
    parent_cells = (
        cells.groupBy("conv_id", *aliased_columns(wider=f"span DIV {spans_per_join}"))
        .agg(
            *aliased_columns(parts="sort_array(collect_list(struct(span, cell))).cell")
        )
        .select(
            "conv_id",
            "wider",
            arrow_udf(_summary_cells, from_arrow_type(CELL_TYPE))("parts"),
        )
        .toDF(*cells.columns)
    )
    selected_shapes = (
        _select_min_cost_entries(
            parent_cells, math.ceil(max_spans / spans_per_join), spans_per_join
        )
        .selectExpr(
            "conv_id", "span", "posexplode(split(entry.trace, '')) AS (nth, shape)"
        )
        .selectExpr("conv_id", f"span * {spans_per_join} + nth AS span", "shape")
    )
    joined = cells.join(selected_shapes, ["conv_id", "span"])
    return joined.selectExpr("conv_id", "span", "cell[int(shape)] AS entry")


def _summary_cells(groups: pa.Array) -> pa.Array:
    def summarize_group(cells: list) -> list:
        return summary_cell(
            [[entry and tuple(entry.values()) for entry in cell] for cell in cells]
        )

    return pa.array((summarize_group(group.as_py()) for group in groups), CELL_TYPE)


def _apply_edits(segments: DataFrame) -> DataFrame:
    """Apply the edits in each segment's selected ``entry`` to its turns."""
    source_turn_expr = "turns[length(replace(left(entry.audit, i), 'I'))]"
    role_expr = "if(initial = 'u', 'user', 'assistant')"
    edited_turn_expr = f"""CASE substr(entry.audit, i + 1, 1)
        WHEN 'K' THEN {source_turn_expr}
        WHEN 'R' THEN {struct(turn=f"{source_turn_expr}.turn", role=role_expr, text=f"{source_turn_expr}.text")}
        WHEN 'I' THEN {struct(turn="bigint(NULL)", role=role_expr, text="''")}
    END"""
    turns_expr = f"array_compact(transform(split(entry.trace, ''), (initial, i) -> {edited_turn_expr}))"
    return segments.selectExpr("*", "entry.cost", "entry.audit").selectExpr(
        *SEGMENT_KEYS, "n_segments", f"{turns_expr} AS turns", *COUNT_COLUMNS, "audit"
    )
