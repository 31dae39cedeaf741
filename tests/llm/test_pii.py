"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, read_parquet_rows
from wardflow.llm import queries
from wardflow.llm.pii import find_pii, redact_pii


def is_card(match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)[::-1]
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match, is_valid in matches
            if is_valid(match[0])
        ),
        key=lambda span: span[1],
    )


def collect_pii_spans(spark, texts):
    return [
        row.pii
        for row in find_pii(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "pii")
        .orderBy("doc_id")
        .collect()
    ]


def test_basic_pii_types_match_reference_regexes(spark):
    fragments = [
        *"0159.-+@ ()_a\n",
        "\N{HOSPITAL}",
        "٣",
        "255",
        "256",
        "00000000000001",
        "a@b.c",
        "1.2.3",
        "+49 30 ",
        "123456",
    ]
    fragments += ["4111 1111 1111 1111", " version ", " order "]
    rng = Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    actual_spans = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in actual_spans for span in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0.8)],
        "VISA 4111-1111-1111-1111": [("card", 1.0)],
        "advisable 4111-1111-1111-1111": [("card", 0.8)],
        "visa 4111-1111-1111-1112": [],
        "4111 1111 1111 1111 12/29": [("embedded_card", 0.6)],
        "+1 (202) 555-0143 4111111111111111": [
            ("embedded_phone", 0.6),
            ("embedded_card", 0.6),
        ],
        "version 10.2.3.4": [("ip", 0.5)],
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN NL91ABNA0417164300": [("iban", 1.0)],
        "IBAN NL92ABNA0417164300": [],
        "078-05-1120": [],
        "078-05-1120 is the SSN": [("ssn", 0.7)],
        "SSN 666-05-1120": [],
        "(202) 555-0143": [],
        "Call (202) 555-0143": [("local_phone", 0.6)],
        "Call +1 (202) 555-0143": [("phone", 1.0)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    long_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 150_000,
        "é a@b.c " * 30_000,
    ]
    assert list(map(len, collect_pii_spans(spark, long_texts))) == [0, 0, 0, 1, 30_000]
    assert (
        redact_pii(create_documents_df(spark, [(1, long_texts[-1])])).first().text
        == "é [EMAIL] " * 30_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_surrounding_text(spark):
    bom = "\N{BYTE ORDER MARK}"
    cases = {
        "a@b.c": "[EMAIL]",
        f"{bom}\N{HOSPITAL} x@10.0.0.1.example.org{bom} and 10.0.0.2!": f"{bom}\N{HOSPITAL} [EMAIL]{bom} and [IP]!",
        "+1 202 555 0143@example.org end": "[PHONE] end",
    }
    assert_same_rows(
        redact_pii(create_documents_df(spark, enumerate(cases))).select(
            "doc_id", "text"
        ),
        enumerate(cases.values()),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert_same_rows(redact_pii(docs_df), docs_df)
    assert_same_rows(
        find_pii(docs_df).select("doc_id", "pii"), [(doc_id, []) for doc_id, _ in rows]
    )


def test_job_matches_reference_without_python_udfs_or_shuffles(
    spark, medium_dir, capsys
):
    def build_expected_row(doc_id, text):
        spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *[sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES],
            sha256(serialized_spans.encode()).hexdigest(),
        )

    result_df = queries.personal_data(spark, medium_dir)
    assert_same_rows(
        result_df.drop("spans"),
        [
            build_expected_row(*row)
            for row in read_parquet_rows(medium_dir, "documents", "doc_id", "text")
        ],
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
