"""Tests for credential detection and redaction. All credentials, hosts and accounts are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    index_by_doc_id,
    documents,
    with_ids,
    random_text,
    records,
)
from wickwork.llm.credentials import find_credentials, redact_credentials
from wickwork.llm.queries import secret_scan

ACCESS_ID = "AKIA" + "MADEUP" * 2 + "0000"
KEY = "Made/Up9" * 5
HEX = "0123456789abcdef"

# Maps each standalone finding kind to (regex, reported capture group, minimum length).
STANDALONE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

PROXIMITY_CASES = {
    "password=hunter2": [],
    "user=alice at 10.1.2.3": [],
    f"blob {KEY}": [],
    "user=alice password=hunter2": [("account", "alice"), ("password", "hunter2")],
    f"{ACCESS_ID}\n{KEY}": [("access", ACCESS_ID), ("key", KEY)],
    f"{ACCESS_ID}\n\n{KEY}": [("access", ACCESS_ID)],
    "[one]\nuser=alice\n[two]\npassword=hunter2": [],
    f"10.1.2.3:22{'passwd: ':>200}abc": [
        ("address", "10.1.2.3:22"),
        ("password", "abc"),
    ],
    f"10.1.2.3:22{'passwd: ':>201}abc": [],
    f"passwd: abc{'host=':>200}db.example": [
        ("password", "abc"),
        ("host", "db.example"),
    ],
    "pg://bob:pw@db.example/x": [
        ("url", "://bob:pw@db.example/x"),
        ("userinfo", "//bob:pw@"),
    ],
}


def brute_force_findings(text):
    findings = [
        (match.start(group), rank, match.end(group), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STANDALONE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(findings)]


def test_standalone_findings_match_brute_force_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "TOKEN",
        "api_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "𝒳é",
    ]
    fragments += ["AKIA", ACCESS_ID[:17], HEX[:8], "9"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(200)),
    ]
    texts += [
        "token=secret: abcdefghijklm",
        f"{random_text(1, 50_000)} {f'{HEX} ' * 2000}",
    ]
    rows = records(
        find_credentials(
            documents(spark, [*with_ids(texts), (30, texts[30]), (None, HEX)])
        )
    )
    assert len(rows) == len(texts) + 1
    for row in rows:
        standalone = [
            (finding["kind"], finding["start"], finding["end"])
            for finding in row["findings"]
            if finding["alone"]
        ]
        assert standalone == brute_force_findings(
            HEX if row["doc_id"] is None else texts[row["doc_id"]]
        )


@pytest.fixture(scope="module")
def linked(spark):
    return index_by_doc_id(
        find_credentials(documents(spark, with_ids(PROXIMITY_CASES)))
    )


@pytest.mark.parametrize(
    "doc_id, text", with_ids(PROXIMITY_CASES), ids=range(len(PROXIMITY_CASES))
)
def test_weak_findings_require_nearby_counterpart_in_same_scope(linked, doc_id, text):
    assert [
        (finding["kind"], text[finding["start"] : finding["end"]])
        for finding in linked[doc_id]["findings"]
    ] == PROXIMITY_CASES[text]


def test_config_sections_and_blocks_link_findings_at_any_distance(spark):
    settings = "".join(f"option_{i} = {i}\n" for i in range(3000))
    filler = random_text(1, 100)
    cases = {
        f"user=alice\n{settings}password=hunter2": ["alice", "hunter2"],
        f"{ACCESS_ID}\n{settings}{KEY}": [ACCESS_ID, KEY],
        f"{filler}\nexport PASSWD=abc\r\n# {filler}\r\nexport HOST=db.example\r\n{filler}": [
            "abc",
            "db.example",
        ],
        f'{{\n  "login": "alice",\n  "note": "{filler}",\n  "passwd": "abc"\n}}': [
            "alice",
            "abc",
        ],
        f"user=alice;note={filler};passwd=abc": ["alice", "abc"],
        f"[one]\nask 10.1.2.3\n{filler}\nand then give it passwd=abc": [
            "10.1.2.3",
            "abc",
        ],
        f"{filler}\n---\nask 10.1.2.3\n{filler}\nand then give it passwd=abc": [
            "10.1.2.3",
            "abc",
        ],
        f"[one]\nuser=alice\n{settings}[two]\npassword=hunter2": [],
        f"user=alice\n{settings}\npassword=hunter2": [],
        f"user=alice\n{settings}host=db.example": [],
        f"user=alice\n{settings}{filler} password=hunter2": [],
        f"Note: ask 10.1.2.3 {filler}\n{filler} password=hunter2": [],
    }
    docs = documents(spark, with_ids(cases))
    scanned = index_by_doc_id(find_credentials(docs))
    redacted = index_by_doc_id(redact_credentials(docs))
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            text[finding["start"] : finding["end"]]
            for finding in scanned[doc_id]["findings"]
        ] == expected
        assert redacted[doc_id]["text"].count("[REDACTED]") == len(expected)
        assert not any(value in redacted[doc_id]["text"] for value in expected)


def test_overlapping_findings_are_redacted_once(spark):
    secret_text = f'𝒳 token = "{HEX}" and {ACCESS_ID}'
    docs = documents(
        spark, [(1, secret_text), (1, secret_text), (2, "password=short"), (3, None)]
    )
    texts = sorted(
        (row["doc_id"], row["text"])
        for row in assert_preserves_columns(redact_credentials(docs), docs)
    )
    assert texts == [(1, '𝒳 token = "[REDACTED]" and [REDACTED]')] * 2 + [
        (2, "password=short"),
        (3, None),
    ]


def test_secret_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'𝒳 Token = "{HEX}"': ((1, 0, 1), "assign:2:27,hex:11:27", ""),
        f"{ACCESS_ID}TOKEN=made-up-value": ((1, 1, 0), "access:0:25,assign:20:39", ""),
        f"{HEX}api_key:{ACCESS_ID}": (
            (1, 1, 1),
            "hex:0:17,assign:16:44,access:24:44",
            "",
        ),
        "secret=made-up-value user=alice": ((1, 0, 0), "assign:0:20", ",account:26:31"),
        "password=short": ((0, 0, 0), "", ""),
        None: ((0, 0, 0), "", ""),
    }
    documents(spark, with_ids(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, secret_scan(spark, str(tmp_path)).collect())) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(standalone_spans.encode()).hexdigest(),
            standalone_spans + weak_spans,
        )
        for doc_id, (counts, standalone_spans, weak_spans) in enumerate(cases.values())
    ]


def test_empty_table_has_no_findings(spark):
    assert records(find_credentials(documents(spark, []))) == []
