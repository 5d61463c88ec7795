"""Serialise and parse WARC 1.1 records of HTTP responses, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"

_DOUBLE_CRLF = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class PageRef(NamedTuple):
    """The id and URL that identify a page in an archive."""

    id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has no payload, but carries the original's size and digest."""

    record_id: str
    record_type: str
    id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other characters that are not valid in a header."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URI


def _build_gzip_member(fields: dict[str, object], block: bytes, level: int) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF, level, mtime=0
    )


def build_warcinfo_member(file_name: str, date: str, level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: wardlight\r\nformat: WARC File Format 1.1\r\n", level
    )


def build_page_member(
    page: PageRef,
    occurrence: int,
    payload: bytes,
    original: PageRef | None,
    date: str,
    level: int,
) -> bytes:
    """Build a response record, or a revisit of an `original` with the same payload. Headers are deterministic."""
    digest = _digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _DOUBLE_CRLF
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*page, occurrence, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page.url),
        "WARC-Page-ID": page.id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, 0, digest, date),
            "WARC-Refers-To-Target-URI": _encode_uri(original.url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.id,
            "WARC-Truncated": "length",
        }
    return _build_gzip_member(
        fields, http_header if original else http_header + payload, level
    )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    if fields.get(name, "").startswith("sha1:") and fields[name] != _digest(content):
        raise ValueError(
            f"record {fields.get('warc-record-id')} does not match its {name}"
        )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records of a compressed archive. Raises on truncated or corrupt records."""
    stream = gzip.GzipFile(fileobj=archive, mode="rb")
    for version in iter(stream.readline, b""):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _parse_headers(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        _verify_digest(fields, "warc-block-digest", block)
        if fields["warc-type"] in ("response", "revisit"):
            yield _record(fields, block)


def _record(fields: dict[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_DOUBLE_CRLF)
    if fields["warc-type"] == "response":
        _verify_digest(fields, "warc-payload-digest", payload)
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    else:
        size = int(_parse_headers(http_header.splitlines()[1:])["content-length"])
        payload = None
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    raw_ids = fields.get("warc-page-id"), fields.get("warc-refers-to-page-id")
    page_id, original_id = (int(raw_id) if raw_id else None for raw_id in raw_ids)
    url = (
        None if fields["warc-target-uri"] == UNKNOWN_URI else fields["warc-target-uri"]
    )
    identity = fields["warc-record-id"], fields["warc-type"], page_id, url
    return Record(
        *identity,
        size,
        digest.hex(),
        original_id,
        fields.get("warc-refers-to"),
        payload,
    )
