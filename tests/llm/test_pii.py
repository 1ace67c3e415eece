"""Tests for PII detection. All names, addresses, numbers and secrets are synthetic."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgecast.llm.pii.crf import tag_texts
from surgecast.llm.pii.detection import (
    default_tagger,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from surgecast.llm.pii.examples import generate_synthetic_examples
from surgecast.llm.pii.patterns import find_pattern_spans
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_tuples,
)

TEXT_WITH_NAMES = (
    "Dr. Zorblat Quenn met us in Lisbon. The day was long. Quenn left. We thank QUÉNN."
)


@pytest.fixture(scope="module")
def tagger():
    return default_tagger()


def reference_spans(text):
    def digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_card_number(match):
        luhn_terms = [
            2 * d - 9 * (d > 4) if n % 2 else d
            for n, d in enumerate(digits(match)[::-1])
        ]
        return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a_@.-+ (😀07",
    "a@b.c",
    "256",
    "1.2.3.4",
    "4111111111111111",
    "+1 555 010 0199",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []
    assert time.process_time() - start_time < 10


def extract_tagged_text(tagger, text):
    return [text[start:end] for _, start, end in tag_texts(tagger, [text])[0]]


def test_skip_edges_propagate_labels_to_later_mentions(tagger):
    assert extract_tagged_text(tagger, TEXT_WITH_NAMES) == [
        "Zorblat Quenn",
        "Quenn",
        "QUÉNN",
    ]
    assert (
        extract_tagged_text(tagger, TEXT_WITH_NAMES.removeprefix("Dr. Zorblat Quenn"))
        == []
    )
    chain_only = tagger.couplings.copy()
    chain_only[1:] = 0
    assert "Quenn" not in extract_tagged_text(
        tagger._replace(couplings=chain_only), TEXT_WITH_NAMES
    )


def test_tags_repeated_mentions_consistently(tagger):
    text = "My name is Ilva Brandt. " + "The cat saw Brandt today. " * 300
    assert extract_tagged_text(tagger, text) == ["Ilva Brandt", *["Brandt"] * 300]


def test_held_out_accuracy_and_no_false_positives_on_clean_text(tagger):
    def to_char_labels(spans):
        return {
            (n, s.kind, i)
            for n, doc_spans in enumerate(spans)
            for s in doc_spans
            for i in range(*s[1:])
        }

    texts, expected_spans = generate_synthetic_examples(600, seed=99)
    expected = to_char_labels(expected_spans)
    predicted = to_char_labels(tag_texts(tagger, texts))
    assert len(expected & predicted) > 0.9 * max(len(expected), len(predicted))
    assert not any(
        tag_texts(tagger, [generate_prose(random.Random(n), 500) for n in range(100)])
    )


def test_masks_pii_edge_cases_and_preserves_clean_rows(spark, tagger):
    clean_rows = make_edge_case_rows()
    long_text = generate_prose(random.Random(0), 200_000)
    cases = {
        "😀 a@b.example, 10.0.0.1 and 10.0.0.256": "😀 [EMAIL], [IP] and 10.0.0.256",
        "x4111111111111111@b.example": "[EMAIL]",
        'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
        f"{long_text} +1 (555) 010-0199": f"{long_text} [PHONE]",
    }
    docs = make_documents_df(spark, clean_rows + [(3000, text, None) for text in cases])
    masked = mask_personal_data(docs, tagger)
    assert masked.columns == docs.columns
    assert collect_tuples(masked, "text") == [
        (t,) for t in [*(row[1] for row in clean_rows), *cases.values()]
    ]

    detected = collect_tuples(find_personal_data(docs, tagger), "spans")
    spans = [[tuple(span.values()) for span in doc_spans] for (doc_spans,) in detected]
    assert spans[: len(clean_rows)] == [[]] * len(clean_rows)
    assert spans[-4:-2] == [
        [("email", 2, 13), ("ip", 15, 23)],
        [("email", 0, 27), ("card", 1, 17)],
    ]
    assert find_personal_data(docs.limit(0), tagger).collect() == []


def test_tagger_learns_entity_types_from_annotations(spark):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    rows = [(f"in 2020 we saw ZX{n:04d} go by", [("plate", 15, 21)]) for n in range(50)]
    annotated = spark.createDataFrame([*rows, (None, []), ("x", None)], schema)
    assert tag_texts(fit_tagger(annotated), ["then QK7310 left in 1999"]) == [
        [("plate", 5, 11)]
    ]
    assert tag_texts(fit_tagger(annotated.limit(0)), [TEXT_WITH_NAMES]) == [[]]
