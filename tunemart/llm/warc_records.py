"""Serialisation and parsing of WARC 1.1 response and revisit records for HTML pages."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

from tunemart.errors import DataError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string, "
    "payload_digest string, refers_to string, payload binary"
)

_BLANK_LINE = b"\r\n\r\n"


def record_id(page_id: int | None, sha1: bytes) -> str:
    """Derive a deterministic id from the page id and digest, so a revisit can reference another task's record."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{sha1.hex()}").urn


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original_id: int | None,
    captured_at: str,
) -> bytes:
    """Serialise a response record or, if `original_id` is set, a revisit of that page that omits the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    is_revisit = original_id is not None
    block += _BLANK_LINE if is_revisit else _BLANK_LINE + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id(page_id, sha1)}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{record_id(original_id, sha1)}>" if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(content: bytes, offset: int) -> dict:
    """Parse the record at `offset` into a `RECORD_SCHEMA` row, verifying any payload against its digest."""
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise DataError(f"no record begins at offset {offset}")
    headers = dict(line.split(": ", 1) for line in lines)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        block_start = header_end + len(_BLANK_LINE)
        payload = content[
            block_start : block_start + int(headers["Content-Length"])
        ].partition(_BLANK_LINE)[2]
        if hashlib.sha1(payload).digest() != base64.b32decode(digest):
            raise DataError(
                f"the payload of {headers['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "captured_at": headers["WARC-Date"],
        "payload_digest": digest,
        "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }
