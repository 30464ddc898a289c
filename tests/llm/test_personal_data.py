"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from matchlytics.llm.personal_data import aggregate_votes, find_personal_data
from matchlytics.llm.queries import personal_data_spans
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_texts, sample_rows, stored


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + position % 2), 10))
        for position, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = (
    "a@b.c|@|.|.|-|_|+|+1| | |\n|(|)|😀|é|x|0|007|25|255|256|1.2.3|"
    "4111111111111111|4111 1111|555-0100"
).split("|")

SENTENCES = {
    "My name is Zorba Quill, hello.": ["name:Zorba Quill"],
    "We met Maria Garcia and Dr. Okafor there.": [
        "name:Maria Garcia",
        "name:Dr. Okafor",
    ],
    "Ship it to 12 Maple Grove Lane today.": ["address:12 Maple Grove Lane"],
    "Her SSN: 123-45-6789, phone 020 7946 0000.": [
        "national_id:123-45-6789",
        "local_phone:020 7946 0000",
    ],
    "😀 write to jo.doe [at] example [dot] org": [
        "spelled_email:jo.doe [at] example [dot] org"
    ],
    "Call +1 (415) 555-0100 or (415) 555-0199.": [
        "phone:+1 (415) 555-0100",
        "local_phone:(415) 555-0199",
    ],
    "Licensed under the Apache License, Version 2.0. Green Tea. Ha Ha Ha. 3 Blind Mice": [],
    "Card 4111111111111112, version 1.2.3.400, order 000-12-3456, sizes 100 200 3000": [],
}


def find_base_spans(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(pattern, text if re.search("[@0-9]", text) else "")
        if is_valid(match[0])
    )
    return [span for *_, span in spans]


def test_base_spans_match_reference_regexes(spark, data_root, tmp_path):
    rng = random.Random(0)
    rows = sample_rows(data_root, "documents", "doc_id", "text") + make_edge_case_texts(
        5000
    )
    rows += [(6000 + n, "".join(rng.choices(FRAGMENTS, k=30))) for n in range(1500)]
    rows += [(9000, "é a@b.c 1.2.3.4, " * 3000)]
    result_df = personal_data_spans(
        spark, stored(tmp_path, documents=documents(spark, rows))
    )

    def build_expected_row(doc_id, spans):
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in BASE_DETECTORS
        )
        spans_csv = ",".join(spans)
        return (
            doc_id,
            *counts,
            hashlib.sha256(spans_csv.encode()).hexdigest(),
            spans_csv,
        )

    def filter_base_spans(spans_csv):
        return ",".join(
            span
            for span in spans_csv.split(",")
            if span.split(":")[0] in BASE_DETECTORS
        )

    actual_rows = result_df.collect()
    assert_same_rows(
        [(*row[:-1], filter_base_spans(row.spans)) for row in actual_rows],
        [
            build_expected_row(doc_id, find_base_spans(text or ""))
            for doc_id, text in rows
        ],
    )
    assert all(
        row.spans == filter_base_spans(row.spans)
        for row in actual_rows
        if row.doc_id in range(5000)
    )


@pytest.mark.parametrize("within_sample", [False, True])
def test_classifier_adds_spans_without_false_positives(spark, data_root, within_sample):
    rows = (
        sample_rows(data_root, "documents", "doc_id", "text") if within_sample else []
    )
    docs_df = documents(spark, rows + [(-1, sentence) for sentence in SENTENCES])
    actual_rows = (
        find_personal_data(docs_df, keep=["doc_id", "text"])
        .filter("doc_id = -1")
        .collect()
    )
    spans_by_text = {
        r.text: [f"{s.kind}:{r.text[s.start : s.end]}" for s in r.spans]
        for r in actual_rows
    }
    assert spans_by_text == SENTENCES


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    long_texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @ at]",
        "+1" + " " * 300_000,
    ]
    docs_df = documents(spark, enumerate(long_texts + ["a@b" + ".c" * 100_000]))
    actual_rows = (
        find_personal_data(docs_df).orderBy("doc_id").select("spans.end").collect()
    )
    assert [row.end for row in actual_rows] == [[], [], [], [], [200_003]]


def test_em_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 3)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    estimated_reliabilities, soft_labels = aggregate_votes(votes, np.ones(len(votes)))
    assert estimated_reliabilities == pytest.approx(reliabilities, abs=0.02)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0))
    assert (
        np.mean((soft_labels > 0.5) == (true_labels[:, 0] > 0))
        > majority_vote_accuracy + 0.02
    )


def test_empty_input_or_null_text_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    assert find_personal_data(documents(spark, [(1, None)])).collect() == [(1, [])]
