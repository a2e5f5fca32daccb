"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.crf import OUTSIDE_SEQUENCE, LinearChainCrf
from clicktrail.llm.personal_data import (
    PATTERN_KINDS,
    SPANS_SCHEMA,
    PersonalDataTagger,
    pattern_spans,
)
from clicktrail.llm.personal_data_examples import generate_pii_examples
from clicktrail.llm.queries import personal_data
from clicktrail.operators.counting import create_literal_df
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.annotated import ANNOTATED_TEXT
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "a",
    "é",
    "b.c",
    "0",
    "1.",
    "25",
    "255.",
    "4111111111111111",
    "+49 30 ",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return PersonalDataTagger.fit(generate_pii_examples(spark))


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert list(pattern_spans(text)) == brute_force.find_pii(text)


def test_match_that_fails_validation_is_not_retried():
    text = "🙂 a@b.cd@e.fg 1.2.3.4 999.1.2.3.4; 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999, +1 23"
    assert [(kind, text[start:end]) for kind, start, end in pattern_spans(text)] == [
        ("email", "a@b.cd"),
        ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_finds_optimal_path_for_variable_length_sequences(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCrf(
        ((0, 0), (0, -1)), rng.normal(0, 2, size=(2, 9, 3)), rng.normal(size=(3, 3))
    )
    sequences = [
        rng.integers(2, 9, length).tolist() for length in (3, 1, 6, 0, 7, 2, 6, 5, 6, 6)
    ]

    def score_path(features, path):
        emissions = (
            crf.weights[0, features, path]
            + crf.weights[1, [OUTSIDE_SEQUENCE, *features[:-1]], path]
        )
        return emissions.sum() + crf.transitions[path[:-1], path[1:]].sum()

    expected = [
        label
        for features in filter(None, sequences)
        for label in max(
            itertools.product(range(3), repeat=len(features)),
            key=lambda path: score_path(features, list(path)),
        )
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert crf.decode(np.array([sum(sequences, [])]), offsets).tolist() == expected


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    tagged_df = tagger.find(generate_pii_examples(spark, examples=1_000, seed=99))
    count_exprs = (
        "size(array_intersect(spans, tagged_spans))",
        "size(spans)",
        "size(tagged_spans)",
    )
    true_positives, n_labelled, n_predicted = tagged_df.selectExpr(
        *(f"sum({expr})" for expr in count_exprs)
    ).first()
    assert true_positives > 0.9 * n_labelled and true_positives > 0.9 * n_predicted


def test_tagger_precision_and_recall_on_handwritten_sentences(tagger):
    texts = [re.sub("[«»]", "", line) for line in ANNOTATED_TEXT]
    labelled = {
        (row, value)
        for row, line in enumerate(ANNOTATED_TEXT)
        for value in re.findall("«(.*?)»", line)
    }
    spans_by_row = enumerate(tagger.spans(pa.array(texts))[1])
    predicted = {
        (row, texts[row][span.start : span.end])
        for row, spans in spans_by_row
        for span in spans
    }
    assert len(predicted & labelled) >= 0.85 * max(len(labelled), len(predicted))
    assert {(0, "John Smith"), (1, "Maria Garcia"), (2, "Robert Miller")} <= predicted


def test_viterbi_breaks_ties_by_lowest_label():
    crf = LinearChainCrf(
        ((0, 0),), np.array([[[0.0, 0, 0], [0, 0, 0], [0, 1, 1]]]), np.zeros((3, 3))
    )
    assert crf.decode(np.array([[2, 0, 2]]), np.array([0, 3])).tolist() == [1, 0, 1]


def test_crf_fit_maximises_regularised_log_likelihood():
    rng = np.random.default_rng(0)
    features = rng.integers(2, 5, (6, 3))
    labels = rng.integers(0, 2, (6, 3))
    crf = LinearChainCrf.fit(
        features.reshape(1, -1),
        np.arange(0, 19, 3),
        labels.ravel(),
        ((0, 0),),
        tolerance=1e-6,
    )

    def objective(weights, transitions):
        def score_path(sequence, path):
            return (
                weights[0, sequence, path].sum()
                + transitions[path[:-1], path[1:]].sum()
            )

        paths = np.array(list(itertools.product(range(2), repeat=3)))
        log_normalisers = [
            np.logaddexp.reduce([score_path(sequence, path) for path in paths])
            for sequence in features
        ]
        return (
            sum(map(score_path, features, labels))
            - sum(log_normalisers)
            - 0.05 * ((weights**2).sum() + (transitions**2).sum())
        )

    fitted_params = crf.weights.astype(float), crf.transitions.astype(float)
    perturbed_params = (
        [param + rng.normal(0, 1e-3, param.shape) for param in fitted_params]
        for _ in range(50)
    )
    assert all(
        objective(*params) < objective(*fitted_params) for params in perturbed_params
    )


def test_redacts_both_pattern_and_tagged_spans(spark, tagger):
    text = (
        "Write to Mrs. Zoë Quill, who lives at 12 Baker Street.\nCall me on (415) 555-0134 or +44 20 7946 0000, "
        "or mail zq@10.0.0.1. The Red Bridge opened in 1961."
    )
    assert tagger.redact(documents(spark, {1: text})).first().redacted == (
        "Write to Mrs. [NAME], who lives at [ADDRESS].\nCall me on [TELEPHONE] or [PHONE], "
        "or mail [EMAIL]. The Red Bridge opened in 1961."
    )


@pytest.mark.parametrize("separator", [", ", "; ", " ", " and "])
@pytest.mark.parametrize(
    ("kind", "form", "count"),
    [
        ("telephone", "(415) 555-01{}", 6),
        ("identifier", "987-65-43{}", 11),
        ("address", "{} Baker Street", 4),
    ],
)
def test_tags_each_list_item_as_separate_span(tagger, kind, form, count, separator):
    # The listed values are synthetic.
    for size in (count, 80):
        values = [form.format(11 + i) for i in range(size)]
        text = f"On file are {separator.join(values)}."
        _, (tagged_spans,) = tagger.spans(pa.array([text]))
        assert [(span.kind, text[span.start : span.end]) for span in tagged_spans] == [
            (kind, value) for value in values
        ]


def test_query_returns_all_pattern_spans_without_false_positives(
    spark, corpus_tables, corpus_texts
):
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        spans = brute_force.find_pii(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert rows_of(personal_data(spark, corpus_tables)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    long_text = f"{'a' * 500_000} {'7' * 500_000} {make_prose(1, 30_000)} x@y.z and my name is Ada Quill"
    rows = [
        (None, None),
        (1, long_text),
        (2, "x@y.z"),
        (2, "x@y.z"),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    tagged_df = tagger.find(
        with_conflicting_columns(documents(spark, rows), "PATTERN_SPANS")
    )
    assert rows_of(
        tagged_df.selectExpr("doc_id", "pattern_spans.end", "tagged_spans.end")
    ) == [
        (None, [], []),
        (1, [long_text.index(" and my")], [len(long_text)]),
        *[(2, [5], [])] * 2,
        *[(3, [], [])] * len(EDGE_CASE_TEXTS),
    ]
    assert tagger.find(documents(spark, {})).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("plain words", [None, {"kind": "name", "start": None}])]],
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, rows):
    untrained_tagger = PersonalDataTagger.fit(
        create_literal_df(spark, rows, f"text string, spans {SPANS_SCHEMA}")
    )
    assert (
        untrained_tagger.redact(documents(spark, {1: "Dr. Ada Quill, x@y.z"}))
        .first()
        .redacted
        == "Dr. Ada Quill, [EMAIL]"
    )
