"""Test secret detection and redaction. All credentials in this module are fake test data."""

import base64
import bz2
import gzip
import json
import lzma
import textwrap
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from headroom.llm import secret_scan
from headroom.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents

PASSWORD_ASSIGNMENT = 'password = "made-up-value"'
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]


def encode_base64(data, encode=base64.b64encode):
    return encode(data.encode() if isinstance(data, str) else data).decode()


def detected_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end], secret.layers)
        for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 API_Key':  'abc.def'", [("assign", "abc.def")]),
        ("token=short", []),
        ("token\t=abcdefg", []),
        ("to\u212aen=abcdefg", []),
        ("secret=token=abcdef", [("assign", "token=abcdef")]),
        ("secret=token : abcdef", []),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:19]}", [("access", ACCESS_KEY)]),
        (f"{HEX[:23]} g{HEX[:24]}A", [("hex", HEX[:24])]),
        (f'apikey="{HEX}"', [("assign", HEX), ("hex", HEX)]),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert detected_secrets(text) == [(kind, value, ()) for kind, value in expected]


@pytest.mark.parametrize(
    ("text", "value", "depth"),
    [
        ("é " + quote(PASSWORD_ASSIGNMENT), "made-up-value", 1),
        (quote(quote(quote("é" + PASSWORD_ASSIGNMENT))), "made-up-value", 3),
        (quote_plus(quote_plus(PASSWORD_ASSIGNMENT)), "made-up-value", 2),
        (r"token=\x61b%63d&#101;f!", r"\x61b%63d&#101;f", 1),
        (r"{\"token\": \"abcdef\"}", "abcdef", 1),
        ("to\u200bken\uff1dabcde\uff46 ", "abcde\uff46", 1),
    ],
)
def test_escaped_secrets_map_to_original_offsets(text, value, depth):
    assert detected_secrets(text) == [("assign", value, ("escaped",) * depth)]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_nested_secrets_map_to_outermost_encoded_span(compress):
    blob = encode_base64(
        compress(
            ("see " * 50 + quote(encode_base64(f"{ACCESS_KEY} ???"), safe="")).encode()
        )
    )
    findings = {
        (kind, value, layers[:2])
        for kind, value, layers in detected_secrets(f"before {blob} after")
    }
    assert findings == {("access", blob, ("base64", "compressed"))}


def test_decoding_has_no_depth_limit():
    text = PASSWORD_ASSIGNMENT
    for _ in range(15):
        text = encode_base64(text, base64.urlsafe_b64encode).rstrip("=")
    assert detected_secrets(text) == [("assign", text, ("base64",) * 15)]


def test_detects_base64_in_url_path_and_across_lines():
    assert [
        kind
        for kind, _, _ in detected_secrets(
            "https://example.org/a/" + encode_base64(PASSWORD_ASSIGNMENT)
        )
    ] == ["assign"]
    assert [
        kind
        for kind, _, _ in detected_secrets(
            encode_base64(" " * 50 + ACCESS_KEY, base64.encodebytes)
        )
    ] == ["access"]


@pytest.mark.parametrize(
    "embed",
    [json.dumps, lambda lines: textwrap.indent(lines, "    ")],
    ids=["JSON", "indented"],
)
def test_joins_base64_lines_across_escaped_newlines_and_indentation(embed):
    lines = encode_base64(" " * 50 + ACCESS_KEY, base64.encodebytes)
    assert [kind for kind, _, _ in detected_secrets(embed(lines))] == ["access"]


@pytest.mark.parametrize(
    "encoding", ["utf-16", "utf-16-le", "utf-16-be", "utf-32", "utf-32-be"]
)
def test_decodes_utf16_and_utf32_inside_base64(encoding):
    blob = encode_base64("token=madeup".encode(encoding))
    assert detected_secrets(blob) == [("assign", blob, ("base64",))]


@pytest.mark.parametrize(
    "compress", [*COMPRESSORS, lambda data: zlib.compress(data, wbits=10)]
)
def test_scans_concatenated_compressed_streams_and_trailing_bytes(compress):
    first = b"see " * 200 + ACCESS_KEY[:10].encode()
    second = ACCESS_KEY[10:].encode()
    for payload in (compress(first) + compress(second), compress(first) + second):
        assert detected_secrets(encode_base64(payload)) == [
            ("access", encode_base64(payload), ("base64", "compressed"))
        ]


@pytest.mark.parametrize(
    "compress", [gzip.compress, zlib.compress, bz2.compress, lzma.compress]
)
def test_detects_secrets_in_compressed_data_with_corrupt_trailer(compress):
    compressed = compress(("see " * 200 + PASSWORD_ASSIGNMENT).encode())
    # Deliberately corrupt the trailer by overwriting or truncating it.
    for corrupted in (compressed[:-3] + b"???", compressed[:-3]):
        assert [kind for kind, _, _ in detected_secrets(encode_base64(corrupted))] == [
            "assign"
        ]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_reports_many_small_streams_as_one_decompression_bomb(compress):
    bomb = encode_base64(compress(bytes(10_000)) * 50)
    assert [secret.kind for secret in find_secrets(bomb, max_decoded=10_000)] == [
        "bomb"
    ]


def test_scan_terminates_when_data_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(secret_scan, "_unpack", lambda data, limit: data)
    assert detected_secrets(encode_base64(gzip.compress(b"nothing to see here"))) == []


def test_reports_decompression_bomb_and_ignores_corrupt_data():
    bomb = encode_base64(gzip.compress(gzip.compress(bytes(100_000))))
    assert [secret[:3] for secret in find_secrets(bomb, max_decoded=10_000)] == [
        ("bomb", 0, len(bomb))
    ]
    # Deliberately corrupt input: each format's magic bytes followed by invalid data.
    for magic in (b"\x1f\x8b\x08", b"BZh", b"\xfd7zXZ\x00", b"\x28\xb5\x2f\xfd"):
        assert detected_secrets(encode_base64(magic + bytes(range(200, 240)))) == []


def test_bomb_span_for_deeply_nested_escapes_excludes_surrounding_text():
    nested_escapes = "%" + "25" * 50_000
    spans = [
        secret[:3]
        for secret in find_secrets(f"see {nested_escapes} here", max_decoded=0)
    ]
    assert spans == [
        ("bomb", 4, 4 + len(nested_escapes)),
        ("hex", 5, 4 + len(nested_escapes)),
    ]


def test_scans_edge_case_rows_without_truncation(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} {ACCESS_KEY}")])
    rows = scan_secrets(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert {
        doc_id: [span[:3] for span in spans] for doc_id, spans in rows if spans
    } == {
        904: [("hex", 0, 20_000)],
        1: [("access", len(LONG_TEXT) + 1, len(LONG_TEXT) + 21)],
    }
    assert scan_secrets(documents(spark, [])).count() == 0


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    docs = documents(
        spark,
        [
            (1, f'token="{HEX}" and {encode_base64(PASSWORD_ASSIGNMENT)}.'),
            (2, "clean"),
            (3, None),
        ],
    )
    redacted = [row["redacted"] for row in redact_secrets(docs).collect()]
    assert redacted == ['token="[SECRET]" and [SECRET].', None, None]
    assert detected_secrets(redacted[0]) == []
