"""Credential detection in text, including under nested escaping, base64 and compression.

A worklist starts with the original text. Each layer is scanned, and any decodable content is
added as a new layer, until no new layers appear. Each layer maps its offsets back to its
parent, so every finding is reported as a span of the original text.
"""

import binascii
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from headroom.llm.batches import map_each_text

# Maps each kind to a regex whose last group captures the secret, the minimum secret length, and
# prefilter substrings. The regex only runs if the text contains at least one of them.
DETECTORS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
        (":", "="),
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20, ("AKIA",)),
    "hex": (re.compile("([0-9a-f][0-9a-f]{23,})"), 24, ("",)),
}
# Content that would exceed the decoded size limit is reported under this kind rather than skipped.
DECOMPRESSION_BOMB = "bomb"
SECRET_KINDS = (*DETECTORS, DECOMPRESSION_BOMB)
MAX_DECODED = 32 << 20

_ESCAPE = re.compile(
    r"(?P<url>%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|%[0-9A-Fa-f]{2})"
    r"|(?P<point>[\\%]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\})"
    r"|(?P<form_space>\+(?=%3[ADad])|(?<=%3[ADad])\+)"
    r"""|(?P<quoted>\\[\\/"'nrt])"""
    r"|(?P<entity>&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});)"
    r"|(?P<wide>[\uff01-\uff5e])"
    r"|(?P<invisible>[\u00ad\u200b-\u200d\u2060\ufeff])"
)
_ESCAPE_START = re.compile(r"[%\\&\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]")
_ESCAPED_RUN = re.compile(r"(?<!\S)[^\s%\\&]*+[%\\&]\S+")
_UNESCAPE = {
    "url": lambda seq: _as_text(bytes.fromhex(seq.replace("%", ""))),
    "point": lambda seq: chr(int(seq[2:].strip("{}"), 16)),
    "form_space": lambda seq: " ",
    "quoted": lambda seq: {"n": "\n", "r": "\r", "t": "\t"}.get(seq[1], seq[1]),
    "entity": html.unescape,
    "wide": lambda seq: unicodedata.normalize("NFKC", seq),
    "invisible": lambda seq: "",
}
# The shortest secret encodes to 16 characters. Lines of 60 or more may wrap, as in MIME, PEM and YAML.
_BASE64 = re.compile(
    r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[ \t]*[\w+/-]+)*={0,2}", re.ASCII
)
_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n \t")
_PRINTABLE_RUN = re.compile(rb"[\x20-\x7e]{12}")
# Matches ASCII text encoded as UTF-16 or UTF-32, in either byte order.
_ZERO_PADDED = re.compile(rb"\0(?:[\x20-\x7e]\0{1,3}){10}")

_DECOMPRESS_CHUNK_BYTES = 256
# A zlib header is a multiple of 31. Accept those specifying deflate, any window size and no preset dictionary.
_ZLIB_HEADERS = tuple(
    n.to_bytes(2) for n in range(0, 0x8000, 31) if n & 0x0F20 == 0x0800
)
# Maps the magic bytes of gzip, zlib, bzip2, xz and Zstandard to a factory for a single-member decompressor.
_DECOMPRESSORS = {
    (b"\x1f\x8b\x08", *_ZLIB_HEADERS): lambda: zlib.decompressobj(32 + zlib.MAX_WBITS),
    (b"BZh",): bz2.BZ2Decompressor,
    (b"\xfd7zXZ\x00",): lzma.LZMADecompressor,
    (zstandard.FRAME_HEADER,): lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_COMPRESSION_MAGIC_BYTES = tuple(magic for magics in _DECOMPRESSORS for magic in magics)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, layers: array<string>>>"
)


class Secret(NamedTuple):
    """A detected secret: its span in code points (end exclusive) and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _Layer(NamedTuple):
    """One decoding layer, holding either text or compressed bytes.

    ``locate`` maps a span in this layer to a span in its parent. ``origin`` is the span of the
    outermost enclosing base64 run, if any.
    """

    content: str | bytes
    parent: "_Layer | None" = None
    encoding: str = ""
    locate: Callable[[int, int], tuple[int, int]] | None = None
    origin: tuple[int, int] | None = None

    def traced(self, start: int, end: int) -> tuple[int, int, tuple[str, ...]]:
        layer, encodings = self, []
        while layer.parent is not None:
            start, end = layer.locate(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return start, end, tuple(reversed(encodings))


def scan_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    whole_match: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and ``spans``, the ``Secret`` spans in each full text, sorted by start and then kind.

    Plaintext secrets have empty ``layers``. Null or empty text has no spans. The output has one row per input row,
    including duplicates, so empty input gives empty output. Other columns are ignored regardless of name.
    For assignments, the span covers only the value; with ``whole_match`` it starts at the keyword.
    """
    return map_each_text(
        docs,
        lambda doc_text: (find_secrets(doc_text, whole_match=whole_match),),
        _SPANS_SCHEMA,
        text,
        keep,
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``redacted``, the text with each group of overlapping secrets replaced by ``marker``.

    ``redacted`` is null when no secrets are found, including for null or empty text.
    """

    def redact(doc_text: str) -> tuple:
        parts, offset = [], 0
        for secret in find_secrets(doc_text):
            if secret.start >= offset:
                parts += doc_text[offset : secret.start], marker
            offset = max(offset, secret.end)
        return ("".join([*parts, doc_text[offset:]]) if parts else None,)

    return map_each_text(docs, redact, "redacted string", text, keep)


def find_secrets(
    text: str, max_decoded: int = MAX_DECODED, whole_match: bool = False
) -> list[Secret]:
    """Scan a text and all of its decodable layers for secrets.

    Layers are deduplicated by origin and content, which prevents cycles. All layers with the same
    origin share a size budget of ``max_decoded + 16 * len(text)``. Once it is exceeded, any
    remaining encoded content from that origin is reported as a ``bomb``.
    """
    findings: list[Secret] = []
    seen = set()
    size_budget = defaultdict(lambda: max_decoded + 16 * len(text))
    worklist = [iter([_Layer(text)])]
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
            continue
        content, origin = layer.content, layer.origin
        if layer.parent is not None:
            if (dedup_key := (origin, _digest(content))) in seen:
                continue
            seen.add(dedup_key)
        size_budget[origin] -= len(content)
        if isinstance(content, str):
            findings += (
                Secret(kind, *layer.traced(*span))
                for kind, span in _find_plaintext_secrets(content, whole_match)
            )
        if size_budget[origin] < 0:
            undecoded_spans = (
                [(0, len(content))]
                if origin
                else [match.span() for match in _ESCAPED_RUN.finditer(content)]
            )
            findings += (
                Secret(DECOMPRESSION_BOMB, *layer.traced(start, end))
                for start, end in undecoded_spans
            )
        elif isinstance(content, str):
            worklist.append(_decode_layers(layer))
        elif data := _unpack(content, size_budget[origin] + 1):
            worklist.append(
                iter([_make_opaque_layer(data, layer, "compressed", (0, len(content)))])
            )
    return sorted(
        _drop_nested_duplicates(findings),
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def _drop_nested_duplicates(findings: list[Secret]) -> Iterator[Secret]:
    """Drop findings from decoded layers whose span is contained in another finding of the same kind."""
    max_end_by_kind = dict.fromkeys(SECRET_KINDS, 0)
    for secret in sorted(
        findings, key=lambda secret: (secret.start, -secret.end, len(secret.layers))
    ):
        if secret.end > max_end_by_kind[secret.kind] or not secret.layers:
            max_end_by_kind[secret.kind] = max(secret.end, max_end_by_kind[secret.kind])
            yield secret


def _find_plaintext_secrets(
    text: str, whole_match: bool
) -> Iterator[tuple[str, tuple[int, int]]]:
    group = 0 if whole_match else 1
    for kind, (pattern, min_length, prefilters) in DETECTORS.items():
        if any(substring in text for substring in prefilters):
            yield from (
                (kind, match.span(group))
                for match in pattern.finditer(text)
                if len(match[1]) >= min_length
            )


def _decode_layers(layer: _Layer) -> Iterator[_Layer]:
    """Yield layers for the decoded base64 runs, then for the text with one level of escaping removed."""
    for match in _BASE64.finditer(layer.content):
        encoded = match[0].translate(_STANDARD_BASE64)
        # The payload may be prefixed by a name or path, so try all four base64 alignments.
        for offset in range(min(4, len(encoded) - 15)):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            data = binascii.a2b_base64(aligned + "==")
            if data.startswith(_COMPRESSION_MAGIC_BYTES) or _contains_text(data):
                yield _make_opaque_layer(data, layer, "base64", match.span())
    if _ESCAPE_START.search(layer.content) and (unescaped := _unescape_layer(layer)):
        yield unescaped


def _contains_text(data: bytes) -> bool:
    is_utf8 = data.decode(errors="ignore").encode() == data
    return is_utf8 or bool(_PRINTABLE_RUN.search(data) or _ZERO_PADDED.search(data))


def _make_opaque_layer(
    data: bytes, parent: _Layer, encoding: str, span: tuple[int, int]
) -> _Layer:
    """Create a layer that can only be redacted as a whole, so all its spans map to ``span`` in the parent."""
    if data.startswith(_COMPRESSION_MAGIC_BYTES):
        content = data
    else:
        content = _as_text(
            data.replace(b"\0", b"") if _ZERO_PADDED.search(data) else data
        )
    return _Layer(
        content,
        parent,
        encoding,
        lambda start, end: span,
        parent.origin or parent.traced(*span)[:2],
    )


def _unescape_layer(layer: _Layer) -> _Layer | None:
    """Decode escape sequences inline, so that partially escaped secrets can be matched."""
    text = layer.content
    parts = []
    offset = 0
    output_length = 0
    starts, replacements = [0], [(0, 0, 0)]
    for match in _ESCAPE.finditer(text):
        unescaped = _UNESCAPE[match.lastgroup](match[0])
        if unescaped != match[0]:
            parts += text[offset : match.start()], unescaped
            starts.append(output_length + match.start() - offset)
            output_length = starts[-1] + len(unescaped)
            offset = match.end()
            replacements.append((output_length, *match.span()))

    def get_source_span(position: int) -> tuple[int, int]:
        new_end, old_start, old_end = replacements[bisect_right(starts, position) - 1]
        shifted = old_end + position - new_end
        return (old_start, old_end) if position < new_end else (shifted, shifted + 1)

    content = "".join([*parts, text[offset:]])
    if not parts or not content:
        return None
    return _Layer(
        content,
        layer,
        "escaped",
        lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        layer.origin,
    )


def _unpack(data: bytes, limit: int) -> bytes:
    """Decompress the leading members of ``data``, append any trailing bytes, and truncate to ``limit`` bytes.

    A corrupt member or false magic-byte match contributes its partial output, then its raw bytes except the first.
    """
    output, offset = bytearray(), 0
    while len(output) < limit and data.startswith(_COMPRESSION_MAGIC_BYTES, offset):
        member, end = _decompress_member(data, offset, limit - len(output))
        output += member
        offset = end or offset + 1
    return bytes(output + data[offset:])[:limit]


def _decompress_member(
    data: bytes, start: int, limit: int, step: int = _DECOMPRESS_CHUNK_BYTES
) -> tuple[bytearray, int | None]:
    """Decompress the member at ``start``, up to a soft ``limit`` in bytes. Return the output and its end offset, if reached."""
    decompressor = next(
        factory()
        for magics, factory in _DECOMPRESSORS.items()
        if data.startswith(magics, start)
    )
    # Zstandard accepts no output limit, but a single chunk expands to at most about 8 MiB.
    limit_args = () if data.startswith(zstandard.FRAME_HEADER, start) else (limit,)
    output = bytearray()
    for offset in range(start, len(data), step):
        chunk = data[offset : offset + step]
        try:
            output += decompressor.decompress(chunk, *limit_args)
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            # An error discards the whole chunk's output, so retry byte by byte to recover data up to the corruption.
            return (
                _decompress_member(data, start, limit, step=1)
                if step > 1
                else (output, None)
            )
        if decompressor.eof:
            return output, offset + len(chunk) - len(decompressor.unused_data)
        if len(output) >= limit:
            break
    return output, None


def _as_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _digest(content: str | bytes) -> bytes:
    return hashlib.sha256(
        content
        if isinstance(content, bytes)
        else content.encode(errors="surrogatepass")
    ).digest()
