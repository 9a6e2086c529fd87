"""Test the PII parsers against a regex baseline. All personal data and secrets are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from paytally.llm import queries
from paytally.llm.pii import BASE_KINDS, PiiScanner, detect_pii, redact_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_kinds_match_regex_baseline():
    fragments = [
        *"@@..+- ()_aZé😀İ٣079",
        "255",
        "256",
        "007",
        "a.b",
        "1.2",
        "4111 1111",
        "+1 555",
    ]
    rng = Random(1)
    scanner = PiiScanner()
    seen_kinds = set()
    for _ in range(15_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 24)))
        spans = [span for span in scanner.find(text) if span.kind in BASE_KINDS]
        assert spans == find_baseline_spans(text), text
        seen_kinds.update(span.kind for span in spans)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "kind, text",
    [
        ("other_email", "write to «josé@example.com»."),
        ("other_email", "(«ann@münchen.example»)"),
        ("other_email", "or «ann.b [at] mail.example [dot] com», please"),
        ("other_email", "«ann(AT)example(dot)com»"),
        ("other_phone", '{"phone": "«555-555-0100»"}'),
        ("other_phone", "Téléphone :\n«01 99 00 12 34»"),
        ("url", "at «redis://:pw@host:6379»"),
        ("url", "«https://example.com/a?access_token=abc»"),
        ("account", '"iban": "«GB82 WEST 1234 5698 7654 32»"'),
        ("account", '{"account_id": «12345678»}'),
        ("account", "my account number is «12345678» 2 days on"),
        ("account", "Social Security Number:\t«000 12 3456»"),
        ("secret", "Authorization: Bearer «0123456789abcdef»"),
        ("secret", "SECRET_KEY=«0123456789abcdef»"),
        ("other_card", "10.0.0.1 «4111111111111111» paid"),
        ("other_phone", "«+1 (555) 555-0100» 192.168.100.200"),
        ("other_phone", "Tel: «(555) 555-0100»."),
        ("url", "see «https://ann:pw@host/db», or"),
        ("url", "«HTTP://example.com/a?x=1&token=abc»"),
        ("handle", "ask «@ann_b»."),
        ("account", "IBAN «GB82 WEST 1234 5698 7654 32» and more"),
        ("account", "Account no. «12-345678»."),
        ("account", "SSN: «000-12-3456»"),
        ("secret", 'AUTH_TOKEN = "«0123456789abcdef»"'),
    ],
)
def test_detects_extended_pii_kinds(kind, text):
    expected_span = (kind, text.index("«"), text.index("»") - 1)
    assert expected_span in PiiScanner().find(re.sub("[«»]", "", text))


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under https://example.org/licenses/2.0?lang=en, version 2.0.",
        "The hotel 1234567 has an account of 12 rooms; the secret: patience.",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "The bearer of news; we meet (at) noon. The account is 12 years old, the phone no older.",
        "5 @ 3.50, use @cache(1) or mail @example.com",
    ],
)
def test_no_false_positives_on_text_without_pii(text):
    assert PiiScanner().find(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "é@é.",
        "a [at] ",
        "+1",
        "token=",
        "http://",
        "iban ",
        "ssn 1 ",
        "tel 1 ",
    ],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert PiiScanner().find(unit * 50_000 + " ann@example.com")[0].kind == "email"


def test_detects_and_redacts_pii_in_edge_case_long_and_duplicate_rows(spark):
    pii_text = "😀 ann@10.0.0.1.example, +1 555 555 0100"
    long_text = "word " * 1_000_000
    texts = [*EDGE_CASE_TEXTS, pii_text, pii_text, long_text + "1.2.3.4"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None] * len(texts)), "spans"
    )
    rows = detect_pii(docs).drop("text").collect()
    pii_text_spans = [("email", 2, 22), ("ip", 6, 14), ("phone", 24, 39)]
    long_text_spans = [("ip", len(long_text), len(long_text) + 7)]
    assert [row.spans for row in rows] == [
        *[[]] * len(EDGE_CASE_TEXTS),
        pii_text_spans,
        pii_text_spans,
        long_text_spans,
    ]
    assert_conflicting_columns_preserved(rows)
    redacted = [row.text for row in redact_personal_data(docs).collect()]
    assert redacted == [
        *EDGE_CASE_TEXTS,
        *["😀 [EMAIL], [PHONE]"] * 2,
        long_text + "[IP]",
    ]


def test_sample_document_digests_match_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts_by_id = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    for row in queries.pii_spans(spark, data_dir).collect():
        serialized_spans = ",".join(
            "%s:%d:%d" % span
            for span in find_baseline_spans(texts_by_id.pop(row.doc_id))
        )
        assert row[1:5] == tuple(map(serialized_spans.count, BASE_KINDS))
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
    assert not texts_by_id
