"""Text extraction for simple PDF files. This runs on executors; Spark then assembles the fragments into lines.

Supports uncompressed objects, raw or Flate-encoded content streams, and simple fonts, which are decoded as
WinAnsi. Other files raise an error naming the unsupported feature.
"""

import re
import zlib
from collections.abc import Container, Iterator
from typing import Any, NamedTuple

import numpy as np

# Exceptions that reading a corrupt or non-PDF file can raise.
READ_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
    OverflowError,
    RecursionError,
    zlib.error,
)

_TOKEN = re.compile(
    rb"(?:\s|%[^\r\n]*+)*+(<<|>>|<[^>]*+>|[\[\](]|\d++\s++\d++\s++R\b|/?[^\s/%()<>\[\]]++|\S)"
)
_NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")
_STRING_PART = re.compile(rb"\\([0-7]{1,3})|\\(\r\n|.)|([()])|[^\\()]+", re.DOTALL)
_OBJECT_START = re.compile(rb"\b(\d++)\s++\d++\s++obj\b")
_STREAM_START = re.compile(rb"\s*+stream\r?\n")

# PDF string escape sequences. A backslash before a line break is a line continuation.
_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


class _IndirectReference(NamedTuple):
    object_no: int


def extract_text_fragments(
    data: bytes, page_numbers: Container[int] | None
) -> Iterator[tuple[int, float, float, str]]:
    """Yield (page_no, y, x, text) for each text fragment on the given zero-based pages, or on all pages if None."""
    if b"%PDF-" not in data[:1024]:
        raise ValueError("not a PDF file")
    if b"%%EOF" not in data[-1024:]:
        raise ValueError("the file is cut short")
    objects = dict(_parse_objects(data))
    dictionaries = [value for value in objects.values() if isinstance(value, dict)]
    if b"trailer" not in data or any(
        entry.get("/Subtype") == "/Type0" for entry in dictionaries
    ):
        raise ValueError("compressed objects and composite fonts are not supported")
    trailer, _ = _parse(data, data.rindex(b"trailer") + len(b"trailer"))
    if "/Encrypt" in trailer:
        raise ValueError("the file is encrypted")

    def resolve(value: Any) -> Any:
        return (
            objects[value.object_no] if isinstance(value, _IndirectReference) else value
        )

    def collect_pages(reference: _IndirectReference) -> list[dict]:
        # Pop each visited node so that a cycle or duplicate branch in the page tree raises an error.
        node = objects.pop(reference.object_no)
        return (
            [page for child in resolve(node["/Kids"]) for page in collect_pages(child)]
            if "/Kids" in node
            else [node]
        )

    for page_no, page in enumerate(collect_pages(resolve(trailer["/Root"])["/Pages"])):
        if page_numbers is None or page_no in page_numbers:
            contents = resolve(page.get("/Contents", []))
            streams = map(
                resolve, contents if isinstance(contents, list) else [contents]
            )
            for fragment in _extract_page_text(b"\n".join(map(_inflate, streams))):
                yield page_no, *fragment


def _parse_objects(data: bytes) -> Iterator[tuple[int, Any]]:
    """Yield (object number, value) in file order. A stream's bytes are stored in its dictionary under ``stream``."""
    offset = 0
    while object_start := _OBJECT_START.search(data, offset):
        value, offset = _parse(data, object_start.end())
        if stream_start := _STREAM_START.match(data, offset):
            length = value["/Length"]
            offset = (
                data.index(b"endstream", offset)
                if isinstance(length, _IndirectReference)
                else stream_start.end() + max(int(length), 0)
            )
            value["stream"] = data[stream_start.end() : offset]
        yield int(object_start[1]), value


def _inflate(stream: dict) -> bytes:
    encoding = stream.get("/Filter")
    if encoding not in (None, [], "/FlateDecode", ["/FlateDecode"]):
        raise ValueError(f"the stream filter {encoding} is not supported")
    return zlib.decompress(stream["stream"]) if encoding else stream["stream"]


def _parse(data: bytes, offset: int) -> tuple[Any, int]:
    """Parse the next value and return it with its end offset. Strings are bytes; names and operators are str."""
    match = _TOKEN.match(data, offset)
    if not match:
        raise ValueError("unexpected end of data")
    token, offset = match[1], match.end()
    if token in (b"[", b"<<"):
        items = []
        while (parsed := _parse(data, offset))[0] not in ("]", ">>"):
            items.append(parsed[0])
            offset = parsed[1]
        return (items if token == b"[" else dict(zip(items[::2], items[1::2]))), parsed[
            1
        ]
    if token == b"(":
        return _parse_string(data, offset)
    if token.startswith(b"<"):
        digits = b"".join(token[1:-1].split()).decode()
        return bytes.fromhex(digits + "0" * (len(digits) % 2)), offset
    if len(parts := token.split()) == 3:
        return _IndirectReference(int(parts[0])), offset
    return (
        float(token) if _NUMBER.fullmatch(token) else token.decode("latin-1")
    ), offset


def _parse_string(data: bytes, offset: int) -> tuple[bytes, int]:
    text, depth = bytearray(), 1
    for part in _STRING_PART.finditer(data, offset):
        octal, escaped, bracket = part.groups()
        depth += (bracket == b"(") - (bracket == b")")
        if depth == 0:
            return bytes(text), part.end()
        text += (
            bytes([int(octal, 8) % 256])
            if octal
            else _ESCAPES.get(escaped, escaped or part[0])
        )
    raise ValueError("unexpected end of data")


def _extract_page_text(content: bytes) -> Iterator[tuple[float, float, str]]:
    """Interpret a page's positioning operators and yield (y, x, text) per fragment, using its line's origin."""

    def build_matrix(
        a: float, b: float, c: float, d: float, x: float, y: float
    ) -> np.ndarray:
        return np.array([[a, b, 0], [c, d, 0], [x, y, 1]], dtype=float)

    transform_stack, line_matrix, leading, operands, offset = (
        [np.eye(3)],
        np.eye(3),
        0.0,
        [],
        0,
    )
    while _TOKEN.match(content, offset):
        token, offset = _parse(content, offset)
        if not isinstance(token, str) or token.startswith("/"):
            operands.append(token)
            continue
        match token:
            case "q":
                transform_stack.append(transform_stack[-1])
            case "Q":
                transform_stack.pop()
            case "cm":
                transform_stack[-1] = build_matrix(*operands) @ transform_stack[-1]
            case "BT":
                line_matrix = np.eye(3)
            case "Tm":
                line_matrix = build_matrix(*operands)
            case "TL":
                leading = operands[0]
            case "Td" | "TD":
                line_matrix = build_matrix(1, 0, 0, 1, *operands) @ line_matrix
                leading = -operands[1] if token == "TD" else leading
            case "T*" | "'" | '"':
                line_matrix = build_matrix(1, 0, 0, 1, 0, -leading) @ line_matrix
        if token in ("Tj", "TJ", "'", '"'):
            strings = (
                [part for part in operands[-1] if isinstance(part, bytes)]
                if token == "TJ"
                else operands[-1:]
            )
            x, y, _ = (line_matrix @ transform_stack[-1])[2].tolist()
            yield y, x, b"".join(strings).decode("cp1252", errors="replace")
        operands = []
