"""All names, numbers, addresses and keys in these tests are synthetic."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import crf, pii, queries
from rowtide.llm.pii_examples import create_examples_df, generate_labelled_examples
from rowtide.llm.pii_patterns import find_pattern_spans
from tests.llm.corpora import Doc, create_documents_df, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255",
    "256",
    "1.2.",
    "4111 1111",
    "11111111",
    "é",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(create_examples_df(spark))


def brute_force_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in (
            re.finditer(pattern, text) if kind != "email" or "@" in text else ()
        ):
            digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
            luhn_sum = sum(
                digit if n % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for n, digit in enumerate(digits)
            )
            is_valid = {
                "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if (
                max(map(int, match[0].split("."))) <= 255
                if kind == "ip"
                else is_valid.get(kind, True)
            ):
                yield kind, *match.span()


def extract_tagged_spans(tagger, text):
    return [
        (span.kind, text[span.start : span.end])
        for span in tagger.tag(pa.array([text]))[0]
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == list(brute_force_spans(text))


def test_long_character_runs_are_scanned_in_linear_time():
    text = (
        "a" * 10**6 + " @ " + "7" * 10**6 + " x " + "0" * 10**4 + "1.2.3.4 a@b.c_d@e.f"
    )
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "email", "ip"]


def test_report_counts_and_includes_all_pattern_matches(spark, corpus):
    report = queries.personal_data_report(spark, corpus.folder).collect()
    expected, spans_by_digest = Counter(), {}
    for row in corpus.rows:
        spans = list(brute_force_spans(row.text or ""))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        spans_by_digest[
            digest := hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        ] = formatted_spans
        expected[
            row.doc_id,
            *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
            digest,
        ] += 1
    assert Counter(row[:6] for row in report) == expected
    assert all(
        set(spans_by_digest[row.base_sha256]) <= set(row.spans.split(","))
        for row in report
    )


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1, 4, 3])
    emissions = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(4, 3))
    labels = rng.integers(3, size=lengths.sum())
    sequences = crf.PackedSequences(lengths)
    best_labels = []
    emission_grad = np.zeros_like(emissions)
    transition_grad = np.zeros_like(transitions)
    for tokens in filter(len, np.split(np.arange(lengths.sum()), np.cumsum(lengths))):
        paths = [list(path) for path in itertools.product(range(3), repeat=len(tokens))]
        scores = np.exp(
            [
                emissions[path, tokens].sum() + transitions[[3, *path[:-1]], path].sum()
                for path in paths
            ]
        )
        best_labels += paths[scores.argmax()]
        for path, weight in [
            (list(labels[tokens]), 1),
            *zip(paths, -scores / scores.sum()),
        ]:
            emission_grad[path, tokens] += weight
            np.add.at(transition_grad, ([3, *path[:-1]], path), weight)

    packed_emissions = emissions[:, sequences.tokens]
    assert (
        crf.viterbi(sequences, packed_emissions, transitions).tolist()
        == np.array(best_labels)[sequences.tokens].tolist()
    )
    actual = crf.log_likelihood_gradients(
        sequences, packed_emissions, transitions, labels[sequences.tokens]
    )
    assert actual[0] == pytest.approx(emission_grad[:, sequences.tokens]) and actual[
        1
    ] == pytest.approx(transition_grad)


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    texts, spans = zip(*generate_labelled_examples(1000, seed=99))
    expected = {(n, span) for n, doc_spans in enumerate(spans) for span in doc_spans}
    predicted = {
        (n, span)
        for n, doc_spans in enumerate(tagger.tag(pa.array(texts)))
        for span in doc_spans
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_tagger_detects_pii_not_covered_by_patterns(tagger):
    text = "Café 😀: ask Dr. Quilla Vexmore, of 42 Nowhere Street, or call (555) 010-0199.\n"
    text += 'Her number is 000-12-3456 and token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0".'
    assert extract_tagged_spans(tagger, text) == [
        ("name", "Quilla Vexmore"),
        ("address", "42 Nowhere Street"),
        ("phone", "(555) 010-0199"),
        ("national_id", "000-12-3456"),
        ("secret", "0f1e2d3c4b5a69788796a5b4c3d2e1f0"),
    ]


def test_tagger_has_no_false_positives_on_clean_text(tagger, crawl):
    lines = [
        "Licensed under the Apache License, Version 2.0.",
        "On 2024-05-17 it cost $19.99 in New Grendale.",
    ]
    lines += [
        generate_text(1, 20_000).replace("\n", " "),
        "word " * 5000,
        "Word " * 5000,
        "WORD!! " * 5000,
    ]
    lines += [row.text for row in crawl.rows if not re.search("[0-9@]", row.text)]
    assert extract_tagged_spans(tagger, "\n".join(lines)) == []


def test_redaction_replaces_spans_and_merges_overlaps(spark, tagger):
    texts = (
        "é Mail nobody@example.com or +1 555 010 0199.\nCard 1234567890123456!",
        "1.2.3.4@example.org",
    )
    docs = [Doc(n, text) for n, text in enumerate(texts)]
    redacted = [
        row.text
        for row in sorted(
            pii.redact(create_documents_df(spark, docs), tagger).collect()
        )
    ]
    assert redacted == ["é Mail [EMAIL] or [PHONE].\nCard [CARD]!", "[EMAIL]"]


def test_redaction_preserves_clean_rows_and_removes_all_pattern_matches(
    awkward, crawl, tagger
):
    assert Counter(pii.redact(awkward.docs, tagger).collect()) == Counter(
        awkward.docs.collect()
    )
    assert not any(
        list(brute_force_spans(row.text))
        for row in pii.redact(crawl.docs, tagger).collect()
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, (None, 0, 1)]), ("", [("name", 5, 9)])]]
)
def test_tagger_trained_without_valid_labels_returns_no_spans(spark, rows):
    labelled_df = spark.createDataFrame(
        rows, "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )
    assert (
        extract_tagged_spans(pii.train_tagger(labelled_df), "nobody@example.com") == []
    )
