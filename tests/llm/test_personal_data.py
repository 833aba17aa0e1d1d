"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic or published test values."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cofferlake.llm.personal_data import (
    find_spans,
    mask_personal_data,
    with_personal_data,
)
from cofferlake.llm.queries import CORE_KINDS, personal_data_spans
from tests.compare import collect_rows, collect_values
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    read_table_records,
    with_clashing_columns,
)


def reference_core_spans(text):
    def get_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19
            and passes_luhn(get_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a_@.+- (0é😀",
    "b.c",
    "1.2",
    "255.",
    "256",
    "0007.",
    "4111111111111111",
    "+1 555 0100",
    " order ",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_core_spans_match_reference_patterns_regardless_of_context(text):
    assert [
        span[:3] for span in find_spans(text) if span[0] in CORE_KINDS
    ] == reference_core_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("a@b.test_c@d.test", ["email", "email"]),
        ("4111 1111 1111 1111, 4111 1111 1111 1112", ["card"]),
        ("GB82 WEST 1234 5698 7654 32, GB82WEST12345698765433", ["iban"]),
        ("from 2001:db8::1 at 2024:10:30", ["ipv6"]),
        ("SSN 219-09-9999", ["ssn"]),
        ("part 219-09-9999", []),
        ("SSN 000-09-9999", []),
        ("call (202) 555-0100", ["local_phone"]),
        ("call +1 (202) 555-0100", ["phone"]),
        ('token = "0a1b2c3d4e5f6a7b8c9d0e1f"', ["secret"]),
        ("commit 0a1b2c3d4e5f6a7b8c9d0e1f", []),
        ("the key to counterrevolutionaries", []),
    ],
)
def test_validates_matches_by_checksum_and_context(text, kinds):
    assert [span[0] for span in find_spans(text)] == kinds


def test_context_words_adjust_score():
    prefixes = ["order", "", "card" + " " * 50, "Card"]
    assert [find_spans(f"{prefix} 4111111111111111")[0][3] for prefix in prefixes] == [
        0.6,
        0.7,
        0.7,
        1.0,
    ]


@pytest.mark.parametrize("run", ["a", "1", "1.", "1 ", "+1(", "a@", "A1", "abcd:"])
def test_scans_long_repetitive_input_in_linear_time(run):
    start_time = time.process_time()
    assert find_spans(f"{run * 200_000}.1.1.1 ; x@y.test")[-1][0] == "email"
    assert time.process_time() - start_time < 10


def test_edge_case_rows_get_spans_with_code_point_offsets(spark):
    docs = with_clashing_columns(
        documents(spark, [None, "", *["😀 10.0.0.1@b.test!"] * 2], ids=[1, None, 2, 2])
    )
    result = with_personal_data(docs).collect()
    overlapping = [("email", 2, 17), ("ip", 2, 10)]
    assert sorted([span[:3] for span in row.spans] for row in result) == [
        [],
        [],
        overlapping,
        overlapping,
    ]
    assert_clashing_columns_kept(result)
    assert collect_values(mask_personal_data(docs), "text") == [
        "",
        "",
        "😀 <EMAIL>!",
        "😀 <EMAIL>!",
    ]
    assert with_personal_data(documents(spark, [])).isEmpty()


def test_report_contains_core_span_counts_and_digest(spark, medium_extracts):
    expected = []
    for doc in read_table_records(medium_extracts, "documents"):
        spans = reference_core_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *[sum(span[0] == kind for span in spans) for kind in CORE_KINDS],
                digest,
            )
        )
    assert collect_rows(
        personal_data_spans(spark, medium_extracts).drop("spans")
    ) == sorted(expected)


@pytest.mark.parametrize("after", ["", " BIC ABCDBEBB", " EUR 20", " BANK", " IBAN"])
def test_space_separated_iban_span_excludes_trailing_banking_terms(after):
    # The account number is synthetic test data.
    assert ("iban", 0, 19) in [
        span[:3] for span in find_spans(f"BE68 5390 0754 7034{after}")
    ]
