"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import json
import string
import uuid
from urllib.parse import quote

from staypipe.llm.records import Record

RESPONSE = "response"
REVISIT = "revisit"

_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_COMPRESSION_LEVEL = 4


def _encode_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _encode_record(headers: dict[str, object], block: bytes) -> bytes:
    header_bytes = _encode_headers("WARC/1.1", headers | {"Content-Length": len(block)})
    return gzip.compress(
        header_bytes + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:invalid"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _encode_record(
        headers, b"software: staypipe\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Record, date: str) -> bytes:
    """Build a WARC record from (page_id, url, payload, payload_digest, record_type, refers_to, refers_to_url).

    Page ids are stored in extension fields. So is the exact URL, as JSON, if a header cannot hold it verbatim.
    """
    url, digest = page["url"], page["payload_digest"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(date, page["page_id"], url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Page-URL": None if _target_uri(url) == url else json.dumps(url),
    }
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": len(page["payload"])},
    )
    if page["record_type"] == RESPONSE:
        return _encode_record(headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            date, page["refers_to"], page["refers_to_url"], digest
        ),
        "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _encode_record(headers | revisit_headers, http_headers)


def parse_record(gzip_member: bytes) -> Record:
    """Parse a page record into (page_id, url, record_type, refers_to, payload_digest, payload). Revisits have no payload."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(headers["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError(f"not one whole WARC record: {header_bytes[:80]!r}")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    payload = body.partition(_BLANK_LINE)[2][: -len(_BLANK_LINE)]
    return {
        "page_id": page_id,
        "url": (
            json.loads(headers["page-url"])
            if "page-url" in headers
            else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_digest": base64.b32decode(
            headers["warc-payload-digest"].removeprefix("sha1:")
        ).hex(),
        "payload": payload if headers["warc-type"] == RESPONSE else None,
    }
