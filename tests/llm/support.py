"""Synthetic text generators and pure-Python reference implementations of several operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def generate_text(seed: object, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate a reproducible text of ``n_words`` random synthetic words."""
    rng = random.Random(str(seed))
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        f"w{n}".translate(str.maketrans("0123456789", "abcdefghij")) for n in word_ids
    )


def make_near_duplicate(text: str, seed: object, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` random word substitutions."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def group_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group sorted (turn, role, text) tuples by conversation, treating null strings as empty."""
    conversations = {}
    for conv_id, *turn in sort_nulls_first(
        (i, n, role or "", text or "") for i, n, role, text in rows
    ):
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append(tuple(turn))
    return conversations


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal ones, each set to its own name."""
    return df.withColumns({name: lit(name) for name in names})
