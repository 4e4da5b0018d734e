"""Reconstruct conversation threads from quoted text in messages such as emails and forum posts."""

import functools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.functions.sql import aliased_columns
from halfstar.operators.ordering import sort_across_partitions, with_positions
from halfstar.operators.running import compute_running_aggregates
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    scratch_scope,
    create_scratch_table,
)

QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
ATTRIBUTION_ENDINGS = ("wrote:", "writes:", "schrieb:", "a écrit :", "escribió:")
# Some email clients put this line and a few headers above a quoted message instead of using ">".
ORIGINAL_MESSAGE_MARKER = re.compile(
    r"\s*+-{2,}+ ?(original|forwarded) message ?-{2,}+\s*+", re.I
)
MAIL_HEADER = re.compile(r"\s*+(From|Sent|Date|To|Cc|Subject):")
SENTENCE_END = re.compile(r"[.!?。] ")
# Shorter sentences, such as greetings, are too generic to identify their source message.
MIN_SENTENCE_LETTERS = 20

# A message is split into parts. Each candidate quotation has an id, which its passages share.
PART_TYPE = pa.struct({"quotation": pa.int32(), "text": pa.string()})
QUOTED_PASSAGE_TYPE = pa.struct(
    {
        "quotation": pa.int32(),
        "level": pa.int32(),
        "passage": pa.int64(),
        "weight": pa.int32(),
    }
)
PARSED_MESSAGE_TYPE = pa.struct(
    {
        "parts": pa.list_(PART_TYPE),
        "own": pa.list_(pa.int64()),
        "quoted": pa.list_(QUOTED_PASSAGE_TYPE),
    }
)


def link_quotations(
    messages: DataFrame,
    id_column: str = "message_id",
    time_column: str = "sent",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return each message as a conversation turn, with quotations and attribution lines removed.

    The output columns are ``conversation_id`` (the root message's id), ``turn`` (zero-based),
    ``message_id``, ``reply_to``, ``depth``, ``role``, ``text`` and ``ambiguous``. Turns are ordered
    by depth, timestamp and id, so a reply always follows its parent.

    Each quoted passage is matched to the latest earlier message that contains it unquoted, ignoring
    case and line breaks. A message's parent is the source of the largest share of its outermost
    matched quote level. Passages with multiple sources are down-weighted, and ties go to the later
    message. Nested quotations disambiguate messages with identical text: a quoted "Yes" links to
    the message that answered the same question. A link is ``ambiguous`` if all its passages have
    multiple earlier sources, so it was resolved only by timestamp, with id as the tiebreaker.

    Lines with quote markers that match no earlier message, such as a ``>>>`` prompt, are preserved.
    A message with no matched quotations starts a new conversation, and null text is treated as
    empty. Null timestamps and ids sort first. Rows with the same id and timestamp are all returned
    with the same turn number. Extra columns are ignored, and empty input produces empty output.
    """
    node = struct(col(time_column).alias("sent"), col(id_column).alias("id")).alias(
        "node"
    )
    parsed_column = arrow_udf(_parse_all, from_arrow_type(PARSED_MESSAGE_TYPE))(
        col(text_column).cast("string")
    )
    rows = messages.select(
        node, col(role_column).alias("role"), parsed_column.alias("parsed")
    )
    parsed = create_scratch_table(rows.select("node", "role", "parsed.*"))
    with scratch_scope(messages.sparkSession) as retain:
        replies = materialize(_find_reply_links(parsed))
        links = parsed.select("node").distinct().join(replies.frame, "node", "left")
        sort_keys = ["root", "depth", "node"]
        ordered = with_positions(sort_across_partitions(_with_roots(links), sort_keys))
        root_positions = ordered.frame.where("depth = 0").selectExpr(
            "root", "position AS first"
        )
        with_root_positions = lookup(
            ordered.frame, replace(ordered, frame=root_positions), ["root"]
        )
        turns = retain(
            materialize(
                with_root_positions.join(replies.frame.drop("parent"), "node", "left")
            )
        )
    retained_parts_expr = (
        "filter(parts, part -> array_contains(traced, part.quotation) IS NOT TRUE).text"
    )
    return lookup(parsed.select("node", "role", "parts"), turns, ["node"]).selectExpr(
        "root.id AS conversation_id",
        "position - first AS turn",
        "node.id AS message_id",
        "parent.id AS reply_to",
        "depth",
        "role",
        rf"btrim(array_join({retained_parts_expr}, '\n'), '\r\n') AS text",
        "ambiguous IS TRUE AS ambiguous",
    )


def quote_blocks(text: str) -> Iterator[tuple[int, str]]:
    """Yield (quote level, text) per block of lines, without quote markers or attribution lines."""
    lines = (
        (level, line) for level, line in _parse_quote_levels(text) if line is not None
    )
    blocks = [
        (level, "\n".join(line for _, line in group))
        for level, group in groupby(lines, key=lambda pair: pair[0])
    ]
    for (level, block), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        has_attribution = next_level > level and block.rstrip().endswith(
            ATTRIBUTION_ENDINGS
        )
        yield level, block.rstrip().rpartition("\n")[0] if has_attribution else block


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str | None]]:
    """Yield each line's quote level and content.

    The level is the number of quote markers plus the number of enclosing "Original Message"
    sections. The content is None for "Original Message" separator lines and their headers.
    """
    separator_levels, in_headers = [], False
    for line in text.split("\n"):
        markers = QUOTE_MARKS.match(line)[0]
        n_markers = markers.count(">")
        content = line[len(markers) :]
        while separator_levels and separator_levels[-1] > n_markers:
            separator_levels.pop()
            in_headers = False
        if ORIGINAL_MESSAGE_MARKER.fullmatch(content):
            separator_levels.append(n_markers)
            in_headers = True
        elif not (in_headers and MAIL_HEADER.match(content)):
            in_headers = False
        yield n_markers + len(separator_levels), None if in_headers else content


def _split_message_parts(text: str) -> Iterator[tuple[int | None, str]]:
    """Split a message into verbatim parts, yielding (quotation id, text).

    Quoted parts include their attribution line. Unquoted parts have an id of None.
    """
    flagged_lines = zip(
        (level > 0 for level, _ in _parse_quote_levels(text)), text.split("\n")
    )
    pending_lines = []
    for quotation_id, (is_quoted, group) in enumerate(
        groupby(flagged_lines, key=lambda pair: pair[0])
    ):
        lines = [line for _, line in group]
        if not is_quoted:
            pending_lines = lines
            continue
        preceding_text = "\n".join(pending_lines).rstrip()
        n_unquoted = (
            preceding_text.count("\n")
            if preceding_text.endswith(ATTRIBUTION_ENDINGS)
            else len(pending_lines)
        )
        if n_unquoted:
            yield None, "\n".join(pending_lines[:n_unquoted])
        yield quotation_id, "\n".join([*pending_lines[n_unquoted:], *lines])
        pending_lines = []
    if pending_lines:
        yield None, "\n".join(pending_lines)


def _parse_all(texts: pa.Array) -> pa.Array:
    return pa.array((_parse(text.as_py() or "") for text in texts), PARSED_MESSAGE_TYPE)


def _parse(text: str) -> dict:
    blocks = list(quote_blocks(text))
    unquoted_text = "\n".join(
        block.strip("\r\n") for level, block in blocks if not level and block.strip()
    )
    parts = list(_split_message_parts(text))
    quoted_passages = [
        (quotation_id, level, passage_hash, length)
        for quotation_id, part in parts
        if quotation_id is not None
        for level, block in quote_blocks(part)
        if level
        for passage_hash, length in _hash_passages(block).items()
    ]
    unquoted_hashes = list(_hash_passages(unquoted_text))
    for level, exchange_hash, weight in _hash_nested_quotes(blocks):
        if level:
            quoted_passages.append((None, level, exchange_hash, weight))
        else:
            unquoted_hashes.append(exchange_hash)
    return {"parts": parts, "own": unquoted_hashes, "quoted": quoted_passages}


def _hash_nested_quotes(
    blocks: Sequence[tuple[int, str]],
) -> Iterator[tuple[int, int, int]]:
    """Yield (level, hash, weight) for each level that contains a nested quotation.

    The hash covers both the level's text and the text it quotes. The weight exceeds the combined
    weight of the level's passages, which count each character at most twice.
    """
    words_by_level = defaultdict(list)
    for level, block in blocks:
        words_by_level[level] += block.casefold().split()
    text_by_level = {
        level: " ".join(words) for level, words in words_by_level.items() if words
    }
    for level, answer in text_by_level.items():
        if question := text_by_level.get(level + 1):
            yield level, _hash(f"{question}\n{answer}"), 2 * len(answer) + len(question)


def _hash_passages(block: str) -> dict[int, int]:
    """Map hash to length for the full normalised block and each sufficiently long sentence."""
    sentences = SENTENCE_END.split(" ".join(block.casefold().split()) + " ")
    passages = [
        " ".join(sentences),
        *(s for s in sentences if len(s) >= MIN_SENTENCE_LETTERS),
    ]
    stripped = filter(None, map(str.strip, passages))
    return {_hash(passage): len(passage) for passage in stripped}


def _hash(passage: str) -> int:
    return xxhash.xxh3_64_intdigest(passage.encode()) - 2**63


def _find_reply_links(parsed: DataFrame) -> DataFrame:
    """Find the ``parent`` and matched (``traced``) quotations of each ``node`` that is a reply.

    Performs an as-of join by ordering each passage's source and quoting messages together by time.
    """
    unquoted_passages = (
        parsed["node", "own"].distinct().selectExpr("node", "explode(own) AS passage")
    )
    sources = unquoted_passages.select(
        "*", *aliased_columns(original="node", n_writers="1L", writes="true")
    )
    quotes = parsed.selectExpr("node", "inline(quoted)", "false AS writes")
    occurrences = sources.unionByName(quotes, allowMissingColumns=True)
    ranking_expr = "struct(-level, votes, original)"
    return (
        compute_running_aggregates(
            occurrences,
            ["passage"],
            ["node", "writes"],
            original="max",
            n_writers="sum",
        )
        .where("NOT writes AND original IS NOT NULL")
        .groupBy("node", "level", "original", "quotation")
        .agg(
            *aliased_columns(
                votes="sum(1024L * weight DIV n_writers)", fewest="min(n_writers)"
            )
        )
        .repartition("node")
        .groupBy("node", "level", "original")
        .agg(
            *aliased_columns(
                votes="sum(votes)",
                fewest="min(fewest)",
                traced="collect_list(quotation)",
            )
        )
        .groupBy("node")
        .agg(
            *aliased_columns(
                parent=f"max_by(original, {ranking_expr})",
                ambiguous=f"max_by(fewest, {ranking_expr}) > 1",
                traced="flatten(collect_list(traced))",
            )
        )
    )


def _with_roots(links: DataFrame) -> DataFrame:
    """Add each message's ``root`` and ``depth`` using pointer jumping.

    Each iteration doubles the distance covered and only updates messages with an unresolved root.
    """

    def materialize_state(
        df: DataFrame, root_expr: str, depth_expr: str, unresolved_expr: str
    ) -> WriteResult:
        columns = aliased_columns(
            root=root_expr, depth=depth_expr, climbing=unresolved_expr
        )
        return materialize(
            df.select("node", "parent", *columns), n_climbing="count_if(climbing)"
        )

    has_parent = "parent IS NOT NULL"
    initial_state = materialize_state(
        links, "coalesce(parent, node)", f"CAST({has_parent} AS BIGINT)", has_parent
    )
    state, resolved = initial_state, []
    while True:
        forest = functools.reduce(DataFrame.union, resolved, state.frame)
        if not state.figures["n_climbing"]:
            return forest.drop("climbing")
        ancestors = forest.selectExpr(
            "node AS root", "struct(root, depth, climbing) AS above"
        )
        joined = lookup(
            state.frame.where("climbing"),
            replace(initial_state, frame=ancestors),
            ["root"],
        )
        resolved.append(state.frame.where("NOT climbing"))
        state = materialize_state(
            joined, "above.root", "depth + above.depth", "above.climbing"
        )
