"""Serialise and parse WARC 1.1 response and revisit records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
# Extension fields, which other readers ignore.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identity of a captured page. ``copy`` distinguishes rows with the same ID and payload."""

    page_id: int | None
    url: str | None
    copy: int = 1

    def record_id(self, payload_digest: bytes) -> str:
        name = f"{self.page_id} {payload_digest.hex()} {self.copy}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def target(self) -> str:
        """Return the URL, percent-encoding any characters that could break a header line."""
        return quote(self.url, safe=string.punctuation) if self.url else NO_URL


class Record(NamedTuple):
    """A parsed record. Revisits have no ``payload`` but carry the original's size and digest."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    refers_to_record: str | None


def format_record(
    capture: Capture, payload: bytes, digest: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialise a response record, or a revisit if ``original`` is set. Headers are deterministic."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _format_headers(http_headers)
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        PAGE_ID: capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original.page_id,
            "WARC-Truncated": "length",
        }
    fields |= {
        "WARC-Payload-Digest": _format_digest(digest),
        "WARC-Block-Digest": _format_digest(hashlib.sha256(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([VERSION, _format_headers(fields), block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield response and revisit records from an uncompressed stream.

    Raises ``ValueError`` if a record is truncated or does not match its SHA-256 digests.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        fields = _fields(b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n")))
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {fields.get('warc-record-id')} is truncated.")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _build_record(fields, block)


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    _verify_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] == "response":
        size = len(payload)
        digest = _verify_digest(fields, "warc-payload-digest", payload).hex()
    else:
        algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        digest = (
            base64.b32decode(encoded_digest).hex() if algorithm == "sha256" else None
        )
        payload = None
        size = _parse_optional_int(_fields(http_headers).get("content-length"))
    url = fields.get("warc-target-uri")
    return Record(
        page_id=_parse_optional_int(fields.get(PAGE_ID.lower())),
        url=None if url == NO_URL else url,
        record_id=fields["warc-record-id"],
        record_type=fields["warc-type"],
        payload=payload,
        payload_bytes=size,
        payload_digest=digest,
        refers_to=_parse_optional_int(fields.get(REFERS_TO_PAGE_ID.lower())),
        refers_to_record=fields.get("warc-refers-to"),
    )


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> bytes:
    digest = hashlib.sha256(content).digest()
    expected = fields.get(name, "")
    if expected.startswith("sha256:") and expected not in (
        _format_digest(digest),
        f"sha256:{digest.hex()}",
    ):
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not match its {name}."
        )
    return digest


def _format_digest(digest: bytes) -> str:
    return f"sha256:{base64.b32encode(digest).decode()}"


def _format_headers(fields: dict[str, object]) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join([*lines, "\r\n"]).encode()


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
