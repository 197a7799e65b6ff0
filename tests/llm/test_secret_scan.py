"""Tests for secret detection and redaction. All credentials, hosts and names are fake."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F
from millrace.llm.secret_scan import (
    Detector,
    CredentialPart,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import make_documents_df, make_prose, with_clashing_columns
from tests.support import rows_of

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp/Key+4Tests" + "xY" * 11 + "z"
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_report(doc_id, text) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in BASE_RULES)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def get_detected_secrets(spark, texts, **options) -> list[list[tuple]]:
    secrets_df = find_secrets(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    rows = rows_of(secrets_df, "document.doc_id", "spans")
    return [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in rows
    ]


def test_low_confidence_credential_parts_require_cooccurrence(spark):
    cases = {
        "user=alice": [],
        "pwd=hunter2": [],
        f"{FAKE_SECRET_KEY} https://docs.example/page": [],
        "user=alice host=db.example": [],
        "user=alice\n\npwd=hunter2": [],
        "user=alice\n[other]\npwd=hunter2": [],
        f"user=alice {make_prose(100, 1)} pwd=hunter2": [],
        "host: db.example:5432\nuser=alice\npwd=hunter2": [
            ("endpoint", "db.example:5432"),
            ("account", "alice"),
            ("password", "hunter2"),
        ],
        f"{FAKE_SECRET_KEY},{FAKE_ACCESS_KEY_ID}": [
            ("key", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        "pg://bob:s3cr3t@db.example/x": [
            ("account", "bob"),
            ("url_password", "s3cr3t"),
            ("endpoint", "db.example"),
        ],
        "endpoint=https://api.example token=made_up_token": [
            ("endpoint", "api.example"),
            ("assign", "made_up_token"),
        ],
    }
    assert dict(zip(cases, get_detected_secrets(spark, list(cases)))) == cases


def test_interval_join_matches_brute_force(spark):
    detectors = [
        Detector("i", "(i+)", CredentialPart.IDENTIFIER, needs=CredentialPart.SECRET),
        Detector("s", "(s+)", CredentialPart.SECRET, needs=CredentialPart.IDENTIFIER),
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["i", "s", "s" * 30, ".", "." * 5, "." * 9, "\n\n"], k=40))
        for _ in range(100)
    ]

    def find_paired_matches(text: str):
        for scope in text.split("\n\n"):
            matches = list(re.finditer("i+|s+", scope))
            for match in matches:
                candidates = (other for other in matches if other[0][0] != match[0][0])
                if any(
                    max(match.start() - other.end(), other.start() - match.end()) <= 6
                    for other in candidates
                ):
                    yield match[0][0], match[0]

    assert get_detected_secrets(spark, texts, detectors=detectors, reach=6) == [
        list(find_paired_matches(text)) for text in texts
    ]


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(
    spark, either_join
):
    cases = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        FAKE_ACCESS_KEY_ID: "[REDACTED]",
        f'é token = "x{"ab" * 9}y{"cd" * 9}z" and {FAKE_ACCESS_KEY_ID}{"f" * 20}.': 'é token = "[REDACTED]" and [REDACTED].',
        "pg://bob:s3cr3t@db.example/x": "pg://[REDACTED]:[REDACTED]@[REDACTED]/x",
    }
    input_df = with_clashing_columns(
        make_documents_df(spark, list(enumerate(cases)))
    ).withColumn("n_chars", F.length("text"))
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in enumerate(cases.values())
    ]
    assert rows_of(redacted_df, "doc_id", "text", "n_chars") == expected
    assert get_detected_secrets(spark, [text or "" for text in cases.values()]) == [
        []
    ] * len(cases)


def test_redacts_long_text_with_many_secrets(spark):
    clean_segments = [
        make_prose(i % 40, i % 40) + " \U0001f600\n" for i in range(40_000)
    ] + [make_prose(2000, 1)]
    redacted_df = redact_secrets(
        make_documents_df(spark, [(1, f"{FAKE_ACCESS_KEY_ID} ".join(clean_segments))])
    )
    assert rows_of(redacted_df, "text") == [("[REDACTED] ".join(clean_segments),)]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(redact_secrets(make_documents_df(spark, []))) == []
