"""Compare the secret scanner with a Python regex reference. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import inline

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    random_text,
    read_table_records,
    with_clashing_columns,
)
from tillwatch.llm.jobs import secret_report
from tillwatch.llm.secret_scan import GENERIC_DETECTORS, scan_secrets

REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def fake_hex_secret(seed: object) -> str:
    return hashlib.md5(str(seed).encode()).hexdigest()


def test_secret_report_matches_regex_reference(spark, small_dir):
    report = collect_by_id(secret_report(spark, small_dir))
    n_spans = 0
    for doc in read_table_records(small_dir, "documents"):
        spans, row = reference_secret_spans(doc["text"]), report.pop(doc["doc_id"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert (row.spans, row.base_sha256) == (
            serialised_spans,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        n_spans += len(spans)
    assert n_spans > 10 and not report


def test_span_offsets_match_reference_on_texts_with_partial_matches(spark):
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "abc",
        "😀",
        "\n",
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d4e5f",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "token=token: abcdefgh"
    ]
    result = collect_by_id(
        scan_secrets(documents(spark, texts), detectors=GENERIC_DETECTORS)
    )
    actual = [
        [(secret.kind, secret.start, secret.end) for secret in result[n].secrets]
        for n in range(len(texts))
    ]
    assert actual == [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(
        REFERENCE_DETECTORS
    ) and actual[-1] == []


def test_ownership_distinguishes_example_keys_from_live_keys(spark):
    locations_by_secret = {
        fake_hex_secret("tutorial"): [
            (f"owner{n % 4}", f"repo{n // 4}") for n in range(6)
        ],
        fake_hex_secret("leak"): [("owner0", f"repo{n % 7}") for n in range(20)],
        fake_hex_secret("fork"): [("owner0", "repo0"), (None, None)],
        "password = changeme1": [("owner1", "repo0")],
    }
    rows = [
        (text, *location)
        for text, locations in locations_by_secret.items()
        for location in locations
    ]
    docs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "text", "who", "repo"]
    )
    secrets_df = scan_secrets(docs_df, repository="repo", owner="who").select(
        "text", inline("secrets")
    )
    verdicts = {
        row.text: (row.n_repositories, row.n_owners, row.verdict)
        for row in secrets_df.collect()
    }
    expected = [
        (6, 4, "example"),
        (7, 1, "live"),
        (2, 2, "shared"),
        (1, 1, "placeholder"),
    ]
    assert [verdicts[text] for text in locations_by_secret] == expected


def test_detects_tokens_url_passwords_and_private_keys(spark):
    payload = "Zq8Lm3Xv7Rk2Tn9Wp4Ys6Hd1"
    texts = {
        "service_token": f"use ghp_{payload} here",
        "web_token": f"Bearer eyJ{payload}.eyJ{payload}.{payload}",
        "url_password": f"db://admin:{payload}@host.example/",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{payload}\n{payload}\n-----END RSA PRIVATE KEY-----",
    }
    result = collect_by_id(scan_secrets(documents(spark, texts.values())))
    assert [
        [(secret.kind, secret.verdict) for secret in result[n].secrets]
        for n in range(4)
    ] == [[(k, "live")] for k in texts]


def test_handles_edge_case_rows(spark):
    key = fake_hex_secret(0)
    long_text = " ".join(
        f"{random_text(n, 5)} {fake_hex_secret(n)}" for n in range(1, 10_001)
    )
    texts = [None, "", long_text, key, key, f"é {key}", key]
    ids = [0, 1, 2, 3, 3, 3, None]
    rows = scan_secrets(with_clashing_columns(documents(spark, texts, ids))).collect()
    assert_clashing_columns_preserved(rows)
    assert len(rows) == len(texts)
    assert all(
        [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        == reference_secret_spans(row.text)
        for row in rows
    )
    assert {row.secrets[0].n_repositories for row in rows if row.text == key} == {2}
    assert scan_secrets(documents(spark, [])).select("secrets").collect() == []
