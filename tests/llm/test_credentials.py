"""All keys, tokens and passwords in this module are fake test data."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse.llm.credentials import (
    PATTERN_KINDS,
    SecretScanner,
    SecretRules,
    scan_secrets,
)
from routepulse.llm.queries import secret_findings
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import make_documents, prose, add_conflicting_columns

ASSIGNMENT_PATTERN = r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
FRAGMENTS = 'Token|api_KEY|ſecret|=|: |"| |AKIA|0123456|abcdef12|😀|QZ'.split("|")


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(SecretRules(), SecretRules().ranks())


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    for kind, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 18), (2, "[0-9a-f]+", 16)):
        matches = re.finditer(pattern, text)
        spans += [
            (m.start(), kind, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [(PATTERN_KINDS[kind], start, end) for start, kind, end in sorted(spans)]


@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=500)
def test_pattern_spans_match_reference(scanner, text):
    assert [
        span for span in scanner.spans(text) if span[0] != "random"
    ] == reference_spans(text)


def test_match_with_too_short_value_still_consumes_input(scanner):
    assert scanner.spans("token:secret: madeupmadeupmade") == []


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_letters + string.digits + "_-",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_strings(scanner, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(300)]
    detected = [
        ("random", 5, 5 + len(key)) in scanner.spans(f"für: {key}.") for key in keys
    ]
    assert sum(detected) > 0.95 * len(keys)


@pytest.mark.parametrize(
    "before, after",
    [
        ("https://example.org/repositories/organization/settings/", "/notifications"),
        ("production_database_connection_", "_backup"),
        (
            f"deliveries/{uuid.uuid5(uuid.NAMESPACE_DNS, 'example.org')}/confirmation/",
            "/download",
        ),
    ],
)
def test_detects_random_strings_surrounded_by_words(scanner, before, after):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(300)
    ]
    expected_span = ("random", len(before), len(before) + 24)
    assert sum(
        scanner.spans(before + key + after) == [expected_span] for key in keys
    ) > 0.95 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        hashlib.sha1(b"a commit").hexdigest(),
        hashlib.sha256(b"a file").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"a script").digest()).decode(),
        f"orders/{uuid.uuid5(uuid.NAMESPACE_DNS, 'example.org')}/items",
        "getElementsByTagNameNS2AbstractFactory",
        "MAX_RETRY_COUNT_PER_HOST_V2",
        "/usr/local/share/applications/x86_64",
        "Donaudampfschifffahrtsgesellschaft",
        "2023-11-27T08-00-00-123456789",
        "ISBN-978-3-16-148410-0",
        "IMG_20231127_081500_HDR",
        "TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256",
        "backup_20231127T081500Z_v2",
        "-" * 60,
    ],
)
def test_digests_and_identifiers_are_not_flagged_as_random(scanner, harmless):
    assert "random" not in {
        kind for kind, _, _ in scanner.spans(f"see {harmless} here")
    }


def test_edge_case_rows_are_scanned_in_full(spark):
    long_text = f"😀 {prose(0, 400_000)} "
    blob = base64.b64encode(random.Random(0).randbytes(300_000)).decode()
    duplicate_row = (1, "passwd='0123456789abcdef'")
    edge_cases = [
        duplicate_row,
        duplicate_row,
        (2, long_text + blob),
        (3, ""),
        (None, None),
    ]
    docs = add_conflicting_columns(make_documents(spark, edge_cases), "secrets")
    assert collect_sorted_tuples(scan_secrets(docs), "doc_id", "secrets") == [
        *[(1, [("assign", 0, 24), ("hex", 8, 24)])] * 2,
        (2, [("random", len(long_text), len(long_text + blob))]),
        (3, []),
        (None, []),
    ]
    assert scan_secrets(docs.limit(0)).count() == 0


def test_stored_document_findings_match_reference_counts_and_digest(spark, data):
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{data}/documents.parquet"), "doc_id", "text"
    )
    findings = collect_sorted_tuples(secret_findings(spark, data))
    for (doc_id, text), (*actual, spans) in zip(texts, findings, strict=True):
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERN_KINDS
        ]
        assert actual == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert set(expected_spans) <= set(spans.split(","))


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        SecretRules().ranks()
