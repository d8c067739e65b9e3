"""Build and parse WARC 1.1 (ISO 28500) records for web pages, one gzip member per record."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from scorelake.errors import DataQualityError

_VERSION = b"WARC/1.1\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class Capture(NamedTuple):
    """A single page capture. ``copy`` counts earlier rows with the same ID, URL and payload."""

    page_id: int | None
    url: str | None
    copy: int = 0

    def record_id(self, digest: str) -> str:
        """Return a deterministic ID, so a revisit can reference the record without reading it."""
        return _urn(f"{self.page_id} {self.url!r} {digest} {self.copy}")

    def target(self) -> str:
        """Return the URL, percent-encoded for use in a header."""
        return quote(self.url or "about:blank", safe=string.punctuation)


class Record(NamedTuple):
    """A parsed page record. Revisits have the payload's size and digest, but not its bytes."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: scorelake\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        "warcinfo", _urn(f"{file_name} {date}"), date, headers, block
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture, date: str
) -> bytes:
    """Build a response record if ``page`` is the ``original``, or else a revisit referencing it."""
    digest = _sha1_digest(payload)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + _DOUBLE_CRLF
    headers = {
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page == original:
        return _build_gzip_member(
            "response", page.record_id(digest), date, headers, block + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member("revisit", page.record_id(digest), date, headers, block)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield page records from an uncompressed stream, raising on truncated or corrupt records."""
    while version := stream.readline():
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = (
            version == _VERSION and stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
        )
        if not has_valid_framing or _sha1_digest(block) != headers.get(
            "WARC-Block-Digest"
        ):
            raise DataQualityError(
                f"The WARC record {headers.get('WARC-Record-ID')} is damaged."
            )
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_header, _, payload = block.partition(_DOUBLE_CRLF)
        is_response = headers["WARC-Type"] == "response"
        if is_response and _sha1_digest(payload) != headers["WARC-Payload-Digest"]:
            raise DataQualityError(
                f"The payload of {headers['WARC-Record-ID']} is damaged."
            )
        page_id, refers_to = (
            int(headers[name]) if name in headers else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield Record(
            page_id,
            headers["WARC-Target-URI"],
            headers["WARC-Record-ID"],
            headers["WARC-Type"],
            int(_fields(http_header.split(b"\r\n")[1:])["Content-Length"]),
            headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            refers_to,
            headers.get("WARC-Refers-To"),
            payload if is_response else None,
        )


def _build_gzip_member(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    headers = (
        {"WARC-Type": record_type, "WARC-Record-ID": record_id, "WARC-Date": date}
        | headers
        | {"WARC-Block-Digest": _sha1_digest(block), "Content-Length": len(block)}
    )
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"".join([_VERSION, header_text.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]),
        6,
        mtime=0,
    )


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode(errors="replace").partition(": ")[::2] for line in lines)


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
