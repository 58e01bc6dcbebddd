import random
import re

import pytest

from flowsurge.llm.credentials import STRONG_KINDS, find_credentials, redact_credentials
from tests.llm.corpora import collect_multiset, documents

# All keys, passwords and hosts in this file are fake test data.
ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef"
OPAQUE_SECRET = "MadeUp/For+TheTests0" * 2

LINKED_CREDENTIAL_CASES = {
    "key pair": (
        f"id {ACCESS}\nkey {OPAQUE_SECRET}",
        [("access", ACCESS), ("opaque", OPAQUE_SECRET)],
    ),
    "one digit in the middle": (
        f"{ACCESS} {'A' * 11}1{'z' * 12} {'A' * 12}1{'z' * 11}",
        [
            ("access", ACCESS),
            ("opaque", f"{'A' * 11}1{'z' * 12}"),
            ("opaque", f"{'A' * 12}1{'z' * 11}"),
        ],
    ),
    "lone string": (f"key {OPAQUE_SECRET}", []),
    "login": (
        "host: db.example.test:5432\nuser = ann\npassword = 'pw#1'",
        [
            ("endpoint", "host: db.example.test:5432"),
            ("user", "user = ann"),
            ("password", "password = 'pw#1"),
        ],
    ),
    "connection string": (
        "postgres://ann:pw1@db.example.test/shop",
        [("login", "://ann:pw1"), ("endpoint", "@db.example.test")],
    ),
    "no secret": ("user=ann at https://api.example.test", []),
    "only secrets": (f"pwd=abcd {OPAQUE_SECRET}", []),
    "ordinary link": (f"https://www.example.test/ {OPAQUE_SECRET}", []),
    "other paragraph": ("user=ann\n \npwd=abcd", []),
    "other section": ("[a]\nuser=ann\n[b]\npwd=abcd", []),
    "just in reach": (
        f"user=ann{' ' * 200}pwd=abcd",
        [("user", "user=ann"), ("password", "pwd=abcd")],
    ),
    "just out of reach": (f"user=ann{' ' * 201}pwd=abcd", []),
    "strong secret": (
        "😀 login:bo token=zzzzzzzzzzzz",
        [("user", "login:bo"), ("assign", "token=zzzzzzzzzzzz")],
    ),
}


def find_strong_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment = f"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assignment}", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(STRONG_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def linked(spark):
    result = find_credentials(
        documents(enumerate(text for text, _ in LINKED_CREDENTIAL_CASES.values()))
    )
    return {
        name: row.spans
        for name, row in zip(
            LINKED_CREDENTIAL_CASES, result.orderBy("doc_id").collect()
        )
    }


@pytest.mark.parametrize("name", LINKED_CREDENTIAL_CASES)
def test_weak_matches_require_nearby_counterpart_in_same_scope(linked, name):
    text, expected = LINKED_CREDENTIAL_CASES[name]
    assert [(kind, text[start:end]) for kind, start, end in linked[name]] == expected


def test_strong_spans_match_reference_regex_search():
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "AKIA",
        "X0Y1Z2W",
        "01234abc",
        *"=: \"'\n😀é",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1_500)]
    texts += [
        None,
        "",
        HEX,
        f"token=password: {HEX}",
        f"é {HEX} " * 5_000 + "x" * 10**6 + ACCESS,
    ]
    texts += [f"APIKEY'{' ' * gap}={'z' * 12}" for gap in range(12)]
    results = find_credentials(documents(enumerate(texts))).orderBy("doc_id").collect()
    strong_spans = [
        [span for span in row.spans if span.kind in STRONG_KINDS] for row in results
    ]
    assert strong_spans == list(map(find_strong_spans, texts))
    assert {span.kind for spans in strong_spans[:1_500] for span in spans} == set(
        STRONG_KINDS
    )


def test_null_and_duplicate_ids_keep_per_row_spans():
    result = find_credentials(
        documents([(1, HEX), (1, HEX), (1, "none"), (None, f" {HEX}")])
    )
    starts = result.selectExpr("doc_id", "get(spans.start, 0)", "size(spans)")
    assert collect_multiset(starts) == {(1, 0, 1): 2, (1, None, 0): 1, (None, 1, 1): 1}


def test_redaction_masks_values_once_and_preserves_other_data():
    rows = [
        (1, f'😀 secret="{HEX}{ACCESS}" and {HEX}', '😀 secret="#" and #'),
        (2, "mysql://ann:pw1@db.example.test/shop", "mysql://#@#/shop"),
        (None, f"{ACCESS} first", "# first"),
        (3, "pwd=abcd", "pwd=abcd"),
        (4, None, None),
        (5, "", ""),
    ] * 2
    redacted = redact_credentials(documents(row[:2] for row in rows), mask="#")
    assert collect_multiset(redacted) == collect_multiset(
        documents(row[::2] for row in rows)
    )


def test_redaction_preserves_other_characters_in_long_text_with_many_secrets():
    segments = ["\ufeff é ", "😀\n", "\ufffe\0 "] * 3_000
    redacted = redact_credentials(documents([(1, HEX.join(segments))]), mask="#")
    assert redacted.first().text.split("#") == segments


def test_empty_input_returns_no_rows():
    assert (
        find_credentials(documents([])).isEmpty()
        and redact_credentials(documents([])).isEmpty()
    )
