"""Tests for PII detection and redaction. All personal data here is synthetic."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import sanitising
from halfstar.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from halfstar.llm.sanitising import sanitise
from tests.llm.support import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import make_dataframe

FRAGMENTS = [*"a_.@+- (é019", "a@b.c", "@x.y", "1.2.3", ".255", ".256"]
FRAGMENTS += ["+1 555", "4111 1111 ", "1111 "]


def reference_identifier_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        doubled = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_background_texts(words):
    """Return distinct texts in which ``words`` and the ``generate_text`` vocabulary are common."""
    return [f"{words} {generate_text(i, 500)}" for i in range(200)]


def sanitise_texts(spark, texts):
    result = sanitise(make_dataframe(spark, enumerate(texts), DOCS_SCHEMA))
    return [row.text for row in sorted(result.collect())]


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_identifier_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_identifiers(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = (
        f"{'a' * 500_000} {'7' * 500_000}.1.1.1 {'0' * 9_000}1.2.3.4 {'@a' * 100_000}"
    )
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


@pytest.mark.parametrize("plan", ["spark", "as_if_huge"])
def test_terms_are_generalised_or_redacted_by_disclosure_risk(spark, request, plan):
    request.getfixturevalue(plan)
    filler = generate_text("far", 20)
    long_text = generate_text("long", 100_000)
    cases = {
        f"Ask Mörkhaven, the harpist, at jo@example.com {filler} MÖRKHAVEN": (
            f"Ask [REMOVED], the har*, at [EMAIL] {filler} [REMOVED]"
        ),
        "😀 The harpist Mörkhaven: JO@example.com": "😀 The har* [REMOVED]: [EMAIL]",
        "Ask Quillfeather at +1 (555) 555-0100": "Ask [REMOVED] at [PHONE]",
        "the 10.0.0.1 4111 1111 1111 1111": "the [IP] [REMOVED]",
        "at 10.0.0.2@example.com": "at [EMAIL]",
        f"{long_text} 4111-1111-1111-1111": f"{long_text} [CARD]",
        **{text: text for text in (None, "", "999.1.1.1 @ 1234 5678 9012 3")},
    }
    texts = [*cases, *make_background_texts("😀 Ask at the harbour")]
    docs = make_dataframe(spark, zip([None, *range(1, len(texts))], texts), DOCS_SCHEMA)
    docs_with_conflicts = with_conflicting_columns(
        docs, "row", "edit", "text_key", "spans"
    )
    result = sanitise(docs_with_conflicts).orderBy("doc_id").collect()
    assert [row.text for row in result] == [cases.get(text, text) for text in texts]
    assert result[1].spans == [("term", 6, 13), ("term", 14, 23), ("email", 25, 39)]
    assert result[-1][2:] == ("row", "edit", "text_key", [])


def test_cooccurrence_includes_distant_terms_and_counts_duplicates_once(spark):
    cases = {
        f"Dear Mörkhaven, {body} jo@example.com": f"Dear [REMOVED], {body} [EMAIL]"
        for body in (generate_text("first", 40), generate_text("second", 300))
    }
    shared_body = generate_text("copied", 100)
    for suffix in ["", *(generate_text(i, 2) for i in range(60))]:
        cases[f"al@example.com {shared_body} {suffix}"] = (
            f"[EMAIL] {shared_body} {suffix}"
        )
    exact_duplicates = [f"al@example.com {shared_body} ", "Dear Mörkhaven"] * 60
    texts = [*cases, *exact_duplicates, *make_background_texts("Dear")]
    assert sanitise_texts(spark, texts) == [cases.get(text, text) for text in texts]


def test_single_document_entities_are_protected(spark):
    body = generate_text("body", 300)
    emails = [f"u{i}@example.com" for i in range(500)]
    cases = {
        f"Dear Quillfeather, kayak {body} +1 555 555 0100": f"Dear [REMOVED], kayak {body} [PHONE]",
        " ".join(["Zolvex", *emails]): " ".join(["[REMOVED]", *["[EMAIL]"] * 500]),
    }
    texts = [*cases, "a kayak", *make_background_texts("Dear")]
    assert sanitise_texts(spark, texts) == [cases.get(text, text) for text in texts]


@pytest.mark.parametrize(
    ("plan", "everywhere"), [("spark", False), ("spark", True), ("as_if_huge", True)]
)
def test_redacts_protected_names_and_correlated_terms(spark, request, plan, everywhere):
    request.getfixturevalue(plan)
    text_without_name = "They take Zolvex"
    cases = {
        "They take zolvex for Grey Fever": "They take [REMOVED] for [NAME]",
        "😀 ZOLVEX, for grey-\nfever!": "😀 [REMOVED], for [NAME]!",
        "For grey fever take zolvex": "For [NAME] take [REMOVED]",
        "Émile Roux or émile@example.com, not Émiles": "[NAME] or [NAME], not Émiles",
        text_without_name: "They take [REMOVED]" if everywhere else text_without_name,
    }
    texts = [
        *cases,
        None,
        "",
        *make_background_texts("😀 They take a fever for grey, Émiles or not"),
    ]
    protected = ["grey fever", "Émile", "Émile Roux", "", None]
    docs = make_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
    result = (
        sanitise(docs, protected=protected, everywhere=everywhere)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [cases.get(text, text) for text in texts]
    assert result[1].spans == [("term", 2, 8), ("name", 14, 25)]


@pytest.mark.parametrize("options", [{}, {"protected": ["Jo"], "everywhere": True}])
def test_handles_empty_input(spark, options):
    assert sanitise(make_dataframe(spark, [], DOCS_SCHEMA), **options).isEmpty()


def test_near_duplicates_without_entity_do_not_prevent_redaction(spark):
    story = f"Mörkhaven {generate_text('story', 100)}"
    letters = [f"Dear Mörkhaven, {generate_text(i, 40)} jo@example.com" for i in (1, 2)]
    texts = [
        *letters,
        *(f"{story} {generate_text(i, 1)}" for i in range(20)),
        *make_background_texts("Dear"),
    ]
    result = sanitise_texts(spark, texts)
    assert all(text.startswith("Dear [REMOVED],") for text in result[:2])
    assert result[2:] == texts[2:]


def test_term_spans_match_reference_disclosure_computation(spark, monkeypatch):
    monkeypatch.setattr(sanitising, "PAIRS_PER_SLICE", 200)
    rng = random.Random(3)
    emails = [f"p{n}@example.com" for n in range(40)]
    doc_entities = [
        emails,
        *(rng.sample(emails, rng.choice([0, 0, 0, 1, 2])) for _ in range(150)),
    ]
    texts = [
        " ".join([generate_text(i, 25, 900), *entities])
        for i, entities in enumerate(doc_entities)
    ]
    doc_terms = [
        {t for w in re.findall(r"\bw\w+", text) for t in (w, f"{w[:3]}*")}
        for text in texts
    ]

    def discloses_entity(term, entity):
        n_entity = sum(entity in entities for entities in doc_entities)
        n_term = sum(term in terms for terms in doc_terms)
        n_both = sum(
            entity in entities and term in terms
            for entities, terms in zip(doc_entities, doc_terms)
        )
        self_information = math.log(len(texts) / n_entity)
        return (
            self_information + math.log(n_both / n_term)
            > (0.8 if n_both > 1 else 0.9) * self_information
        )

    expected = [
        [
            ("term", *word.span())
            for word in re.finditer(r"\bw\w+", text)
            if any(
                discloses_entity(t, entity)
                for entity in entities
                for t in (word[0], f"{word[0][:3]}*")
            )
        ]
        for text, entities in zip(texts, doc_entities)
    ]
    result = sorted(
        sanitise(make_dataframe(spark, enumerate(texts), DOCS_SCHEMA)).collect()
    )
    assert [
        [span for span in row.spans if span.kind == "term"] for row in result
    ] == expected
    assert expected[0] and sum(map(len, expected)) > 20
