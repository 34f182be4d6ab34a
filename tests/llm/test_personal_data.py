"""Tests for PII redaction. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    read_table_rows,
)
from tests.planning import get_physical_plan
from tillroll.llm import label_model
from tillroll.llm.personal_data import fit_span_classifiers, redact
from tillroll.llm.queries import personal_data_report

CARD = "4539 1488 0343 6467"
REDACTIONS = {
    "😀 ann@mail.example.org, 10.1.2.3\ufeff!": "😀 <EMAIL>, <IP>\ufeff!",
    f"{CARD} or +1 (437) 555-0689.": "<CARD> or <PHONE>.",
    "in 10.1.2.3@example.org out": "in <EMAIL> out",
    "+48 601 234 567@example.org": "<PHONE><EMAIL>",
    "write to ann [at] example [dot] org": "write to <MASKED_EMAIL>",
    "paid with 3782 822463 10005 today": "paid with <SHORT_CARD> today",
    "call me at 601 234 567 or (437) 555-0689": "call me at <LOCAL_PHONE> or <LOCAL_PHONE>",
    "SSN: 219-09-9998": "SSN: <NATIONAL_ID>",
    "to DE89 3704 0044 0532 0130 00 please": "to <IBAN> please",
    'token = "9f3a1c77d2e04b5f8a6c31d9"': 'token = "<SECRET>"',
    "born on 1984-03-07 at 12 Linden Hill Road": "born on <BIRTH_DATE> at <ADDRESS>",
    "ask Maria Nowak or Dr. Zofia Wilk": "ask <NAME> or Dr. <NAME>",
    "Dear Zofia Wilk,": "Dear <NAME>,",
}
NON_PII_TEXTS = [
    "commit 9f3a1c77d2e04b5f8a6c31d9 of 2021-03-07",
    "order no. 437-555-0689 cost 601 234 567 EUR",
    'token = "xxxxxxxxxxxxxxxxxxxxxxx1"',
    "the General Public License of the David Museum in Upper Silesia",
    "999.1.2.3 and 4539 1488 0343 6468 and +12 34",
    *EDGE_CASE_TEXTS,
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference_regexes(spark, medium_dir, tmp_path):
    rng = random.Random(8)
    fragments = [
        *"a@.. -+()%é😀\n0012",
        "255",
        "256",
        "007",
        "1.2.3",
        "a@b.c",
        "+4860",
        "12345",
        CARD,
    ]
    texts = [
        doc["text"] for doc in read_table_rows(medium_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4000)
    ]
    texts += ["1 " * 50_000, "a@b" + ".c" * 20_000, "é a@b.c" * 20_000]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    report_df = personal_data_report(spark, str(tmp_path))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    actual = by_id(report_df)
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(s[0] == pii_type for s in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ), text
        assert actual[doc_id].spans.startswith(serialized_spans)


def test_redaction_replaces_only_pii(spark):
    docs = create_documents_df(
        spark, [(None, text) for text in [*REDACTIONS, *NON_PII_TEXTS] * 3]
    )
    redacted_df = redact(docs, fit_span_classifiers(docs))
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ] * 3


def test_empty_corpus_gives_all_labelers_equal_reliability(spark):
    classifiers = fit_span_classifiers(create_documents_df(spark, []))
    assert {*classifiers["name"].reliabilities.values()} == {0.9}


def test_label_model_learns_reliabilities_and_classifier_from_votes_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.55])
    true_labels = np.where(rng.random(20_000) < label_model.PRIOR, 1, -1)
    is_correct = rng.random((len(true_labels), 4)) < true_reliabilities
    votes = (
        np.where(is_correct, 1, -1)
        * true_labels[:, None]
        * (rng.random(is_correct.shape) < 0.7)
    )
    counts = np.ones(len(votes))
    reliabilities = label_model.estimate_reliabilities(votes, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)

    features = np.c_[counts, votes]
    soft_labels = label_model.compute_posteriors(votes, reliabilities)
    weights = label_model.fit_soft_labels(features, soft_labels, counts, np.zeros(5))
    majority_vote = np.where(votes.sum(axis=1) > 0, 1, -1)
    assert (np.sign(features @ weights) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.02
