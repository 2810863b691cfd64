"""Build and parse WARC 1.1 (ISO 28500) records, each stored as an independent gzip member.

Two extension fields make the round trip lossless: ``Page-ID``, and ``Page-URL``, which holds the
JSON-encoded URL if it is null or had to be escaped to form the target URI.
"""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
MAX_HEADER_BYTES = 16 << 20

HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})(?:;[^\r\n]*)? *\r\n")
CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")

# Exceptions raised when a record is truncated, corrupt or read at the wrong offset.
CORRUPT_RECORD_ERRORS = (KeyError, ValueError, zlib.error)


class Capture(NamedTuple):
    """A record's page metadata. For a revisit, ``original`` is the id of the payload's record."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    original: str | None
    payload_bytes: int | None
    payload_digest: str | None


class Page(NamedTuple):
    """A ``capture`` and, for responses, its ``payload``. ``is_sound`` is False on digest mismatch."""

    capture: Capture
    payload: bytes | None
    is_sound: bool


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the encoding used by web archives."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def build_warcinfo_record(record_id: str, date: str) -> bytes:
    """Build the warcinfo record that starts a file."""
    headers = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    block = b"software: standpipe\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    capture: Capture, date: str, payload: bytes, original_url: str | None
) -> bytes:
    """Build a response record with its payload, or a revisit record with only the HTTP headers."""
    headers = {
        "WARC-Type": capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if capture.record_type == REVISIT:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": capture.original,
            "WARC-Refers-To-Target-URI": _encode_target_uri(original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    if capture.page_id is not None:
        headers["Page-ID"] = capture.page_id
    if headers["WARC-Target-URI"] != capture.url:
        headers["Page-URL"] = json.dumps(capture.url)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.payload_bytes,
    }
    return _build_gzip_member(
        headers, _serialize_headers("HTTP/1.1 200 OK", http_headers) + payload
    )


def parse_page_record(member: bytes) -> tuple[Capture, bytes | None]:
    """Parse a gzip member into its capture and, for a response, its digest-verified payload."""
    page = extract_page(zlib.decompress(member, GZIP_WBITS))
    if page is None:
        raise ValueError("the record is no page")
    if not page.is_sound:
        raise ValueError("the payload doesn't match its digest")
    return page.capture, page.payload


def extract_page(record: bytes) -> Page | None:
    """Extract the page from any crawler's decompressed record; None for requests, metadata, etc.

    Chunked transfer encoding is decoded, but content encoding is preserved. If a response declares
    no SHA-1, it is computed from the payload. For a revisit, a missing digest or size is null.
    """
    headers, rest = _split_headers(record)
    length = int(headers["content-length"])
    if rest[length:] != BLANK_LINE:
        raise ValueError("the record doesn't have its stated length")
    record_type = headers["warc-type"]
    body = rest[:length]
    http_headers = {}
    if record_type not in (RESPONSE, REVISIT):
        return None
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, body = _split_headers(body)

    payload_digest = _parse_sha1(headers.get("warc-payload-digest", ""))
    payload = None
    is_valid = True
    if record_type == REVISIT:
        size = (
            int(raw_size)
            if CONTENT_LENGTH_PATTERN.fullmatch(
                raw_size := http_headers.get("content-length", "")
            )
            else None
        )
    else:
        is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
        payload = _decode_chunked_body(body) if is_chunked else body
        size = len(payload)
        computed_digest = digest(payload)
        # Crawlers disagree on whether the digest includes the chunk framing.
        is_valid = payload_digest in (
            None,
            computed_digest,
        ) or payload_digest == digest(body)
        payload_digest = payload_digest or computed_digest

    url = headers["warc-target-uri"]
    if record.startswith(b"WARC/1.0"):
        url = url.removeprefix("<").removesuffix(">")
    capture = Capture(
        page_id=int(headers["page-id"]) if "page-id" in headers else None,
        url=json.loads(headers["page-url"]) if "page-url" in headers else url,
        record_id=headers["warc-record-id"],
        record_type=record_type,
        original=headers.get("warc-refers-to"),
        payload_bytes=size,
        payload_digest=payload_digest,
    )
    return Page(capture, payload, is_valid)


def parse_record_size(prefix: bytes) -> int | None:
    """Return a record's expected size in bytes, or None if the header in ``prefix`` is incomplete."""
    separator = HEADER_END_PATTERN.search(prefix, 0, MAX_HEADER_BYTES)
    if not b"WARC/".startswith(prefix[:5]) or (
        separator is None and len(prefix) > MAX_HEADER_BYTES
    ):
        raise ValueError("these bytes are no record")
    if separator is None:
        return None
    headers, _ = _split_headers(prefix[: separator.end()])
    return separator.end() + int(headers["content-length"]) + len(BLANK_LINE)


def _parse_sha1(digest_header: str) -> str | None:
    algorithm, _, value = digest_header.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return (
        base64.b32encode(bytes.fromhex(value)).decode() if len(value) == 40 else value
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it is already decoded or is truncated."""
    chunks, offset = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, offset):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
        offset = chunk_header.end() + size + 2
    return body


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URL


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    record = (
        _serialize_headers(WARC_VERSION, {**headers, **block_headers})
        + block
        + BLANK_LINE
    )
    return zlib.compress(record, wbits=GZIP_WBITS)


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and the remaining bytes."""
    separator = HEADER_END_PATTERN.search(message)
    raw_headers, rest = (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, rest
