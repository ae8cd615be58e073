"""Tests for PII detection and masking. All names, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from kerbpin.llm.jobs import personal_data
from kerbpin.llm.label_model import LabelModel, SpanClassifier
from kerbpin.llm.pii import PiiDetector
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

MASKING_CASES = {
    "😀 write to ann@mail.example.org.": "😀 write to [EMAIL].",
    "root@192.0.2.7 and 192.0.2.256": "[EMAIL] and 192.0.2.256",
    "pay 4111 1111 1111 1111 or ring +1 (202) 555-0143": "pay [CARD] or ring [PHONE]",
    "+1 (202) 555-0143 4111111111111111": "[TELEPHONE] [ACCOUNT]",
    "call 202-555-0143 about order 202-555-0144": "call [TELEPHONE] about order 202-555-0144",
    'password=tr0ub4dor99 token = "changeme" id=a1b2c3d4e5': 'password=[SECRET] token = "changeme" id=a1b2c3d4e5',
    'token = "changeme1"': 'token = "[SECRET]"',
    "use sk_made0up0for0this0test in sk-learn-like-pipelines": "use [KEY] in sk-learn-like-pipelines",
    "Dr. Orla Quennell met Peter Vantongel in New Harbour": "Dr. [NAME] met [NAME] in New Harbour",
    "born 1984-03-09, released 2020-01-05": "born [BIRTHDATE], released 2020-01-05",
    "SSN 219-09-9999, IBAN GB82 WEST 1234 5698 7654 32": "SSN [SSN], IBAN [IBAN]",
    "she lives at 12 Quellmore Street": "she lives at [ADDRESS]",
    "see https://example.org/a1b2c3d4": "see https://example.org/a1b2c3d4",
    generate_prose(0, 2000): generate_prose(0, 2000),
    "": "",
    None: None,
}


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, matched_text: str) -> bool:
        digits = [int(char) for char in reversed(matched_text) if char.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind in BASE_PATTERNS
        for match in re.finditer(BASE_PATTERNS[kind], text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, tmp_path, rows):
    rng = random.Random(0)
    fragments = [
        *"@.._+- (é😀a",
        "b.c",
        "x@y.z",
        "1.2",
        "255",
        "256",
        "007",
        "4111111111111111",
        "+1 202",
        "555-0143",
    ]
    rows = rows + [
        (1000 + i, "".join(rng.choices(fragments, k=30)), None) for i in range(2000)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, _ in rows:
        spans = reference_base_spans(text or "")
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )

    actual = personal_data(spark, str(tmp_path)).collect()
    base_spans = [
        ",".join(
            span for span in row.spans.split(",") if span.split(":")[0] in BASE_PATTERNS
        )
        for row in actual
    ]
    assert_same_rows(
        [
            (*row[:6], row_spans)
            for row, row_spans in zip(actual, base_spans, strict=True)
        ],
        expected,
    )


@pytest.mark.parametrize("has_corpus", [True, False])
def test_masks_pii_without_false_positives(spark, no_docs, has_corpus):
    docs = documents(spark, [(None, text, None) for text in MASKING_CASES])
    detector = PiiDetector.fit(docs if has_corpus else no_docs)
    assert dict(docs.select("text", detector.masked("text")).collect()) == MASKING_CASES
    assert all(
        0.5 < reliability < 1
        for reliabilities in detector.reliabilities().values()
        for reliability in reliabilities.values()
    )


def test_spans_are_independent_of_corpus_size(spark, monkeypatch):
    docs = documents(spark, [(None, text, None) for text in MASKING_CASES])
    original_fit = SpanClassifier.fit

    def detect_spans(scale: int) -> dict:
        monkeypatch.setattr(
            SpanClassifier,
            "fit",
            lambda votes, features, counts: original_fit(
                votes, features, scale * counts
            ),
        )
        detector = PiiDetector.fit(docs)
        monkeypatch.undo()
        assert (
            dict(docs.select("text", detector.masked("text")).collect())
            == MASKING_CASES
        )
        return dict(docs.select("text", detector.spans("text")).collect())

    assert detect_spans(1) == detect_spans(100) == detect_spans(100_000)


@pytest.mark.parametrize(
    "counts",
    [(1, 1), (2, 2), (100, 100), (100_000, 100_000), (1, 100_000), (100_000, 1)],
)
@pytest.mark.parametrize(
    "votes", [[(0, 0, 1), (0, 0, -1)], [(0, 1, 0), (0, 0, 0)], [(1, 0, 0), (-1, 0, 0)]]
)
def test_unopposed_vote_determines_label_regardless_of_class_counts(votes, counts):
    votes, features = np.array(votes), np.ones((2, 1))
    classifier = SpanClassifier.fit(votes, features, np.array(counts))
    assert (classifier.label_model.soft_labels(votes) > 0.5).tolist() == [True, False]
    assert classifier.accepts(votes, features).tolist() == [True, False]


def test_very_long_tokens_are_scanned_in_linear_time(spark):
    docs = documents(
        spark,
        [
            (1, "@ 1.1 " + fragment * 300_000, None)
            for fragment in ("a", "1", "1.", "+1", "a=", "Ab ")
        ],
    )
    assert len(docs.select(PiiDetector.fit(docs).spans("text")).collect()) == 6


def test_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.4, 1, -1)
    accuracy = np.array([0.97, 0.9, 0.7])
    votes = np.where(
        rng.random((len(true_labels), 3)) < accuracy,
        true_labels[:, None],
        -true_labels[:, None],
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.reliabilities() == pytest.approx(accuracy, abs=0.03)

    feature = (rng.random(len(true_labels)) < np.where(true_labels > 0, 0.9, 0.1))[
        :, None
    ]
    rows, counts = np.unique(np.hstack([votes, feature]), axis=0, return_counts=True)
    classifier = SpanClassifier.fit(rows[:, :3], rows[:, 3:], counts)
    assert np.mean(classifier.accepts(votes, feature) == (true_labels > 0)) > 0.95
