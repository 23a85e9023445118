"""Tests for incremental secret scanning across file versions. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_docs_df,
    make_document_rows,
    read_rows,
    with_extra_columns,
    write_corpus,
)
from tests.support import create_df, sort_rows, collect_sorted_rows
from tillroll.llm.secret_ledger import (
    BASE_RULES,
    LEDGER_TABLE,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    scan_new_blobs,
    secret_report,
)

_REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
VERSIONS_SCHEMA = "path string, commit int, text string"


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_chars)) in enumerate(
            _REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = [
        sum(kind == rule_kind for _, _, kind, _ in findings)
        for rule_kind in _REFERENCE_RULES
    ]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_report_matches_reference_scan(corpus):
    assert collect_sorted_rows(secret_report(*corpus)) == sort_rows(
        reference_scan(*row) for row in read_rows(corpus[1])
    )


def test_report_handles_length_thresholds_overlaps_and_unicode(as_if_large, tmp_path):
    texts = [
        '𝒳é PassWord\' = "made-up" token:12345 token:123456',
        "token:token: swallowed by the short match before it",
        "toKen=lookalike paſswd=lookalike",
        f"AKIA{'X' * 15} AKIA{'X' * 16}x AKIA{'1' * 30}",
        f"{'a' * 23} {'a' * 24} {'A' * 24} {'0' * 23}apikey={'f' * 24}",
    ]
    rows = list(enumerate(texts * 2))
    report_df = secret_report(
        as_if_large, write_corpus(tmp_path, documents=make_document_rows(rows))
    )
    assert collect_sorted_rows(report_df) == [reference_scan(*row) for row in rows]
    assert collect_sorted_rows(report_df.where("doc_id < 3").select("spans")) == [
        ("",),
        ("",),
        ("assign:3:23,assign:37:49",),
    ]


def test_scans_only_new_blobs_and_changed_rules(session, warehouse):
    history = [
        ("a", 1, "token=made-up-1"),
        ("b", 1, "token=made-up-1"),
        ("a", 2, "pin 1234"),
        (None, 2, None),
    ]
    versions_df = create_df(session, history, VERSIONS_SCHEMA)
    assert scan_new_blobs(versions_df, warehouse).count() == 3
    assert scan_new_blobs(versions_df, warehouse).count() == 0

    versions_df = create_df(
        session,
        [*history, ("c", 3, "pin 1234"), ("a", 3, "pin 123456")],
        VERSIONS_SCHEMA,
    )
    assert scan_new_blobs(versions_df, warehouse).count() == 1
    for min_digits, expected_versions in (
        (4, [("a", 2), ("a", 3), ("c", 3)]),
        (6, [("a", 3)]),
    ):
        rules = (*BASE_RULES, SecretRule("pin", r"\d+", min_chars=min_digits))
        assert [
            row.rules for row in scan_new_blobs(versions_df, warehouse, rules).collect()
        ] == [[rules[-1].version]] * 4
        findings_df = find_secrets(versions_df, warehouse, rules).selectExpr(
            "explode(secrets.kind)", "path", "commit"
        )
        assert collect_sorted_rows(findings_df) == [
            ("assign", "a", 1),
            ("assign", "b", 1),
            *(("pin", *version) for version in expected_versions),
        ]
    assert warehouse.read(LEDGER_TABLE).count() == 12


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("private_key", f"-----BEGIN OPENSSH PRIVATE KEY-----\n{'X' * 70}\n{'Y' * 25}"),
        (
            "private_key",
            "-----BEGIN PGP PRIVATE KEY BLOCK-----\nmade-up\n-----END PGP PRIVATE KEY BLOCK-----",
        ),
        *(
            ("service_token", prefix + "X" * 36)
            for prefix in ("ghp_", "github_pat_", "glpat-", "xoxb-1-", "sk_live_")
        ),
        ("service_token", "AIza" + "X" * 35),
        ("authorization", f"Authorization: Bearer {'X' * 16}=="),
        ("authorization", f'authorization": "Basic {"X" * 16}'),
    ],
)
def test_secret_span_excludes_surrounding_text(kind, secret):
    text = f"It read {secret} and then went on."
    assert [
        (rule.kind, text[start:end])
        for rule in RULES
        for start, end in rule.spans(text)
    ] == [(kind, secret)]


def test_mentions_of_secret_formats_are_not_flagged():
    text = "A key opens with -----BEGIN PRIVATE KEY----- and tokens with ghp_ or xoxb-. Send Authorization: Bearer <it>"
    assert not [span for rule in RULES for span in rule.spans(text)]


def test_skips_match_with_unmatched_capture_group():
    assert list(SecretRule("pin", r"pin(\d+)?", group=1).spans("pin pin12")) == [(4, 9)]


def test_redacts_each_secret_kind_and_preserves_other_text(session, warehouse):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"
    )
    texts = [
        (1, f'é token = "{"ab" * 20}" and AKIA{"X" * 16}.'),
        (
            2,
            f"{private_key} eyJ{'x' * 12}.eyJ{'y' * 12}.{'z' * 20} db://user:made-up@host",
        ),
        (3, "nothing here"),
        (4, None),
    ]
    docs_df = with_extra_columns(create_docs_df(session, texts), "secrets", "blob_key")
    redacted_df = redact_secrets(find_secrets(docs_df, warehouse), "#")
    expected = [(1, 'é #" and #.'), (2, "# # db#host"), *texts[2:]]
    assert collect_sorted_rows(redacted_df.select("doc_id", "text")) == expected
    assert_extra_columns_preserved(redacted_df)
