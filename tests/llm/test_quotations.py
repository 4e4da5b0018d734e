"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import col

from halfstar.llm import jobs
from halfstar.llm.quotations import link_quotations, quote_blocks
from tests.llm.support import sort_nulls_first, generate_text, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

MESSAGES_SCHEMA = "message_id BIGINT, sent INT, role STRING, text STRING"


def test_parses_quote_depth_and_strips_attribution_lines():
    text = "Top\nOn Monday, Kim wrote:\n> Lee wrote:\n> > old\n>>older\n > new\nIf a > b, I wrote:"
    assert list(quote_blocks(text)) == [
        (0, "Top"),
        (1, ""),
        (2, " old\nolder"),
        (1, " new"),
        (0, "If a > b, I wrote:"),
    ]


def test_original_message_separator_starts_quote_block():
    separator = "-----Original Message-----"
    lines = ["Fine", separator, "From: Kim", "Subject: Re: Lunch", "", "To: the park?"]
    lines += [f"> {separator}", "> Sent: Monday", "> Lunch?", "Or not"]
    assert list(quote_blocks("\n".join(lines))) == [
        (0, "Fine"),
        (1, "\nTo: the park?"),
        (3, " Lunch?"),
        (1, "Or not"),
    ]


def test_nested_quote_disambiguates_identical_replies(spark):
    answer = "Yes, that is just what I thought. Thank you very much for asking!"
    rows = []
    for thread_id in range(0, 60, 3):
        question = generate_text(thread_id, 3)
        texts = [
            question,
            f"> {question}\n{answer}",
            f">> {question}\n> {answer}\nGood",
        ]
        rows += [
            (thread_id + turn, turn, "user", text) for turn, text in enumerate(texts)
        ]
    turns = link_quotations(make_dataframe(spark, rows, MESSAGES_SCHEMA))
    expected = [(i - i % 3, i % 3, i) for i in range(60)]
    assert (
        collect_sorted_rows(turns.select("conversation_id", "turn", "message_id"))
        == expected
    )


def test_reconstructs_threads_from_rewrapped_partial_and_nested_quotes(
    spark, as_if_huge
):
    rng, rows, expected = random.Random(6), [], {}
    bodies = [
        f"{generate_text(i, 12)}. Thanks. {generate_text(-i - 1, 9)}!"
        for i in range(120)
    ]
    for i, body in enumerate(bodies):
        parent = None if i % 40 == 0 else i - 1 if i < 20 else rng.randrange(i)
        lines, root, depth = [body], i, 0
        if parent is not None:
            root, grandparent, depth = (
                expected[parent][0],
                expected[parent][2],
                expected[parent][3] + 1,
            )
            excerpt = (
                bodies[parent].upper() if i % 2 else bodies[parent].split("Thanks. ")[1]
            )
            nested = [] if grandparent is None else [f">> {bodies[grandparent]}"]
            quoted = [
                "Someone wrote:",
                *nested,
                textwrap.indent(textwrap.fill(excerpt, 30), "> "),
            ]
            lines = [*quoted, body] if i % 3 else [body, "", *quoted]
        rows.append((i, i, "user", "\n".join(lines)))
        expected[i] = (root, i, parent, depth, "user", body)
    turns = link_quotations(
        make_dataframe(spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA)
    )
    assert collect_sorted_rows(turns.drop("turn", "ambiguous")) == sort_nulls_first(
        expected.values()
    )
    for root in (0, 40, 80):
        expected_order = sorted(
            (row[3], i) for i, row in expected.items() if row[0] == root
        )
        thread_turns = turns.filter(col("conversation_id") == root).select(
            "turn", "message_id"
        )
        assert collect_sorted_rows(thread_turns) == [
            (turn, i) for turn, (_, i) in enumerate(expected_order)
        ]


def test_handles_edge_case_messages(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (None, None, None, long_text),
        *[(2, 1, "a", f"> {long_text}\nYes")] * 2,
        (3, 2, "b", "> lost message\n> > Yes\nNo"),
        (4, 5, "a", "> later words\nearlier words"),
        (5, 5, "b", "> earlier words\nlater words"),
        (6, 6, "a", None),
        (7, 7, "a", ">\n> unknown"),
    ]
    messages = with_conflicting_columns(
        make_dataframe(spark, rows, MESSAGES_SCHEMA), "node", "turn"
    )
    assert collect_sorted_rows(link_quotations(messages).drop("ambiguous")) == [
        (None, 0, None, None, 0, None, long_text),
        *[(None, 1, 2, None, 1, "a", "Yes")] * 2,
        (None, 2, 3, 2, 2, "b", "No"),
        (4, 0, 4, None, 0, "a", "> later words\nearlier words"),
        (4, 1, 5, 4, 1, "b", "later words"),
        (6, 0, 6, None, 0, "a", ""),
        (7, 0, 7, None, 0, "a", ">\n> unknown"),
    ]


def test_handles_empty_table(spark):
    assert link_quotations(make_dataframe(spark, [], MESSAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize("plan", ["spark", "as_if_huge"])
def test_job_matches_brute_force_search_of_earlier_messages(
    spark, request, tmp_path, plan
):
    request.getfixturevalue(plan)
    rng, rows, expected = random.Random(9), [], {}
    phrases = [
        *["Hello, can you help me?"] * 40,
        *(generate_text(i, 2) for i in range(80)),
    ]
    for sent, i in sorted((rng.randrange(100), i) for i in range(150)):
        quoted, body = rng.choice(phrases), rng.choice(phrases)
        candidate_ids = [row[0] for row in rows if row[3].endswith(f"\n{quoted}")]
        rows.append((i, sent, "user", f"Kim wrote:\n> {quoted}\n{body}"))
        if candidate_ids:
            expected[i] = (
                i,
                expected[candidate_ids[-1]][1],
                candidate_ids[-1],
                body,
                len(candidate_ids) > 1,
            )
        else:
            expected[i] = (i, i, None, rows[-1][3], False)
    make_dataframe(spark, rows, MESSAGES_SCHEMA).write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    turns = jobs.linked_conversations(spark, str(tmp_path))
    actual = turns.select(
        "message_id", "conversation_id", "reply_to", "text", "ambiguous"
    )
    assert collect_sorted_rows(actual) == sort_nulls_first(expected.values())


def test_separates_threads_with_identical_roots_and_preserves_repl_prompts(spark):
    greeting = "Hello, can you help me?"
    answer = "Try this:\n\n>>> 1 + 1\n2"
    texts = {
        1: greeting,
        2: f"> {greeting}\nNo.",
        5: greeting,
        6: f"> {greeting}\n{answer}",
    }
    turns = link_quotations(
        make_dataframe(
            spark, [(i, i, "a", t) for i, t in texts.items()], MESSAGES_SCHEMA
        )
    )
    assert collect_sorted_rows(
        turns.select("conversation_id", "message_id", "text", "ambiguous")
    ) == [
        (1, 1, greeting, False),
        (1, 2, "No.", False),
        (5, 5, greeting, False),
        (5, 6, answer, True),
    ]
