"""Tests for conversation repair against an exhaustive edit search. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.conversations import gather_conversations
from halfstar.llm.repair import edit_log, repair_conversations, repair_report
from halfstar.llm.repair_grammar import EditCosts, RepairParser
from halfstar.sources.scratch import create_scratch_table
from tests.llm.support import (
    TURNS_SCHEMA,
    group_by_conversation,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

CHEAP_INSERTS = EditCosts(rerole=3, delete=2, insert=1, truncated=1)
ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_min_cost_edit_script(terminals, costs):
    """Return the optimal (cost, edit script, role initials) using uniform-cost search."""
    queue, visited = [(0, "", "", 0)], set()
    while True:
        cost, edit_script, roles, position = heapq.heappop(queue)
        if position == len(terminals) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edit_script, roles
        if not re.fullmatch("s?(ua)*u?", roles) or (position, roles[-1:]) in visited:
            continue
        visited.add((position, roles[-1:]))
        edits = [(costs.insert, "I", role, 0) for role in "ua"]
        for symbol in terminals[position : position + 1]:
            edits.append((costs.delete, "D", "", 1))
            if symbol != "-":
                truncation_penalty = costs.truncated if symbol.isupper() else 0
                edits.append((truncation_penalty, "K", symbol.lower(), 1))
                edits += [
                    (costs.rerole + truncation_penalty, "R", role, 1) for role in "ua"
                ]
        for edit_cost, opcode, role, step in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, edit_script + opcode, roles + role, position + step),
            )


def reference_report(turns, costs=EditCosts()):
    defects = []
    for index, (_, role, text) in enumerate(turns):
        stripped = text.strip(" \t\n\v\f\r")
        is_duplicate = (role, text) in [turn[1:] for turn in turns[:index]]
        defects.append(
            "b"
            if not stripped
            else "d" if is_duplicate else "" if stripped[-1] in ".!?" else "t"
        )
    initials = [
        role[:1] if role[:1] in ("s", "u", "a") else "o" for _, role, _ in turns
    ]
    terminals = [
        {"": i, "t": i.upper()}.get(defect, "-") for i, defect in zip(initials, defects)
    ]
    cost, edit_script, roles = find_min_cost_edit_script(terminals, costs)
    rows, roles, lines = iter(turns), iter(roles), []
    for edit in edit_script:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            new_role = next(roles)
            lines.append(f"{role if edit == 'K' else ROLE_NAMES[new_role]}:{text}")
    turn_numbers = {number for number, _, _ in turns if number is not None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def make_malformed_rows():
    rng, rows = random.Random(11), []
    roles = [*["user", "assistant"] * 4, "system", "tool", "User", "", None]
    endings = [".", ".", "!\n", "? \t", "", ",", ".\xa0"]
    for conv_id, n_turns in enumerate([*range(1, 13), *[4] * 40, 150]):
        for turn in range(n_turns):
            text = generate_text(rng.randrange(n_turns), 3) + rng.choice(endings)
            text = rng.choice([*[text] * 12, None, "", " \n"])
            turn_number = rng.choice([*[2 * turn] * 6, turn, None])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    long_rows = [
        (-1, 0, "user", f"{generate_text('long', 100_000)}."),
        (-1, 1, "assistant", "Yes."),
    ]
    return [
        *rows,
        *long_rows,
        *[(-2, None, None, None)] * 9,
        (None, 0, "user", "Whose?"),
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.text("suaoSUAO-", max_size=20),
    st.builds(
        EditCosts,
        st.integers(0, 4),
        st.integers(0, 6),
        st.integers(1, 5),
        st.integers(0, 5),
    ),
)
def test_parser_finds_min_cost_edit_script(terminals, costs):
    cost, edit_script, trace = RepairParser(costs).cheapest(terminals)
    assert (cost, edit_script, trace.replace("-", "")) == find_min_cost_edit_script(
        terminals, costs
    )


@pytest.mark.parametrize(
    ("costs", "segment_turns"),
    [(EditCosts(), 1_000), (EditCosts(), 3), (CHEAP_INSERTS, 5)],
)
def test_report_is_independent_of_segmentation(spark, costs, segment_turns):
    rows = make_malformed_rows()
    turns = with_conflicting_columns(
        make_dataframe(spark, rows, TURNS_SCHEMA), "segment", "said", "cost", "turns"
    )
    conversations = gather_conversations(turns, segment_turns=segment_turns)
    repaired = repair_conversations(
        with_conflicting_columns(conversations, "seen"), costs, spans_per_join=8
    )
    expected = [
        (i, *reference_report(conv_turns, costs))
        for i, conv_turns in group_by_conversation(rows).items()
    ]
    assert collect_sorted_rows(repair_report(repaired)) == expected


@pytest.mark.parametrize(
    ("costs", "letters"), [(EditCosts(), "DR"), (CHEAP_INSERTS, "DI")]
)
def test_edit_log_restores_original_turns(spark, costs, letters):
    conversations = gather_conversations(
        make_dataframe(spark, make_malformed_rows(), TURNS_SCHEMA), segment_turns=7
    )
    repaired = create_scratch_table(repair_conversations(conversations, costs))
    edits = edit_log(
        with_conflicting_columns(conversations, "old"),
        with_conflicting_columns(repaired, "step"),
    )
    log_entries = {row[:3]: row for row in edits.collect()}
    assert {row.edit for row in log_entries.values()} >= set(letters)
    restored = {}
    for row in repaired.collect():
        turns, restored[row[:2]] = iter(row.turns), []
        for step, edit in enumerate(row.audit):
            before = after = None if edit == "D" else next(turns)
            if edit != "K":
                *_, logged_edit, before, logged_after = log_entries.pop(
                    (*row[:2], step)
                )
                assert (logged_edit, logged_after) == (edit, after)
            restored[row[:2]] += [before] if before else []
    assert not log_entries and restored == {
        row[:2]: row.turns for row in conversations.collect()
    }


def test_returns_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 3, "user", "Why?"),
    ]
    conversations = gather_conversations(make_dataframe(spark, rows, TURNS_SCHEMA))
    (repaired,) = repair_conversations(conversations, CHEAP_INSERTS).collect()
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.illegal) == (
        "KIKKI",
        2,
        1,
        1,
    )
    system, answer, question = (row[1:] for row in rows)
    assert repaired.turns == [
        system,
        (None, "user", ""),
        answer,
        question,
        (None, "assistant", ""),
    ]


def test_job_report_matches_reference_when_writing_output(spark, small_dir, tmp_path):
    rows = jobs.read_corpus_table(spark, small_dir, "conversations").collect()
    expected = [
        (i, *reference_report(conv_turns))
        for i, conv_turns in group_by_conversation(rows).items()
    ]
    assert (
        collect_sorted_rows(
            jobs.repaired_conversations(spark, small_dir, str(tmp_path))
        )
        == expected
    )


def test_handles_empty_table(spark):
    conversations = gather_conversations(make_dataframe(spark, [], TURNS_SCHEMA))
    assert repair_report(repair_conversations(conversations)).isEmpty()
    assert edit_log(conversations, repair_conversations(conversations)).isEmpty()


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
