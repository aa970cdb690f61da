"""Serialize and parse WARC 1.1 records. Each record is a separate gzip member, allowing random access by offset."""

import base64
import hashlib
import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A WARC record. A response stores its payload; a revisit stores only the referenced payload's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> Record:
    """Build a revisit record if ``refers_to`` is set, otherwise a response record."""
    record_type, stored_payload = (
        ("response", payload) if refers_to is None else ("revisit", None)
    )
    return Record(
        page_id,
        url,
        record_type,
        refers_to,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        stored_payload,
    )


def serialize_record(record: Record, date: str) -> bytes:
    """Serialize a record as a gzip member, percent-encoding spaces and control characters in its URL."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}"
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(f"{record.page_id} {record.payload_digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), record.url or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record.payload_digest)).decode()}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if record.record_type == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            f"{record.refers_to} {record.payload_digest}"
        )
        fields["Refers-To-Page-ID"] = record.refers_to
    return _build_gzip_member(
        fields, http_header.encode() + _BLANK_LINE + (record.payload or b"")
    )


def serialize_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that starts each archive file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: tablework\r\nformat: WARC File Format 1.1\r\n"
    )


def unpack(member: bytes) -> Record:
    """Parse a record from a gzip member. Raise ``ValueError`` if the payload does not match its digest."""
    warc_header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = _parse_header_fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = fields["WARC-Target-URI"]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2]).hex()
    if fields["WARC-Type"] == "revisit":
        return Record(
            page_id,
            url,
            "revisit",
            refers_to,
            int(_parse_header_fields(http_header)["Content-Length"]),
            digest,
            None,
        )
    record = build_record(page_id, url, payload, None)
    if record.payload_digest != digest:
        raise ValueError(
            f"The payload of {url} does not have the digest that its record states."
        )
    return record


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
