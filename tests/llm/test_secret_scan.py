"""All credentials in this module are fake test data."""

import hashlib
import random
import re
import string

from tallyglass.llm import queries
from tallyglass.llm.secret_scan import find_secrets, redact_secrets
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_stored_rows

KEY = "q7Zk2LwP9xVb4NcR8tYh3JmD"
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "TESTONLY" * 2

EXPECTED = {
    "😀 Password: 'hunter22' x": [("assign", 2, 21)],
    "api_key=short apikey = 12345": [],
    "token:token:abcdefg": [],
    "to\N{KELVIN SIGN}en=abcdefg": [],
    f"{ACCESS} {ACCESS[:-1]}": [("access", 0, 20)],
    f"{HEX} {'a' * 23}": [("hex", 0, 24)],
    f'secret="{HEX}"': [("assign", 0, 32), ("hex", 8, 32)],
    f"use {KEY}.": [("random", 4, 28)],
    f"token={KEY}": [("assign", 0, 30)],
    f"sha256: {KEY} sha512-{KEY}==": [],
    "123e4567-e89b-42d3-a456-426614174000 2023-07-05T00-12-00Z 4111111111111111": [],
    "docs/xz_v2/qt5-wx/gcc_x86 getXmlHttpRequestFactory internationalisation": [],
}


def find_secret_spans(spark, texts):
    rows = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def test_detects_each_secret_type_and_ignores_non_secrets(spark):
    assert dict(zip(EXPECTED, find_secret_spans(spark, EXPECTED))) == EXPECTED


def test_detects_random_keys_of_unknown_format(spark):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(200)]
    actual = find_secret_spans(spark, [f"see {key} here" for key in keys])
    assert (
        sum(spans == [("random", 4, 4 + len(key))] for key, spans in zip(keys, actual))
        >= 196
    )


def test_detects_secret_at_end_of_long_text(spark):
    text = f"{prose(0, 900_000)} {KEY}"
    assert find_secret_spans(spark, [text]) == [
        [("random", len(text) - len(KEY), len(text))]
    ]


def test_edge_case_rows_are_unchanged(spark):
    docs = documents(
        spark, [row for row in make_edge_case_rows() if row[1] != "a" * 5000]
    )
    assert_rows(redact_secrets(docs), docs.collect())
    assert_rows(find_secrets(docs).select("secrets").distinct(), [([],)])
    assert find_secrets(documents(spark, [])).isEmpty()


def test_overlapping_secrets_are_redacted_once(spark):
    docs = documents(spark, [(1, f'é token = "{HEX}", {KEY}')])
    assert_rows(redact_secrets(docs).select("text"), [('é [REDACTED]", [REDACTED]',)])


def test_query_matches_regex_reference(spark, medium_data):
    assignment_re = r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)"

    def reference_scan(text):
        matches = {
            "assign": [m for m in re.finditer(assignment_re, text) if len(m[2]) >= 6],
            "access": [
                m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
            ],
            "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        }
        spans = [
            (m.start(), f"{k}:{m.start()}:{m.end()}")
            for k in matches
            for m in matches[k]
        ]
        joined = ",".join(span for _, span in sorted(spans, key=lambda span: span[0]))
        return (
            *map(len, matches.values()),
            hashlib.sha256(joined.encode()).hexdigest(),
            joined,
        )

    docs = read_stored_rows(medium_data, "documents", "doc_id", "text")
    assert_rows(
        queries.secret_spans(spark, medium_data),
        [(n, *reference_scan(t)) for n, t in docs],
    )


def test_query_reports_random_strings_alongside_pattern_matches(spark, tmp_path):
    documents(spark, enumerate(EXPECTED)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(actual, EXPECTED.values(), strict=True):
        formatted_spans = [":".join(map(str, span)) for span in spans]
        pattern_spans = ",".join(
            span for span in formatted_spans if not span.startswith("random")
        )
        assert row.spans == ",".join(formatted_spans)
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()
