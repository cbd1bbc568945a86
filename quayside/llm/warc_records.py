"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

COMPRESSION_LEVEL = 4
PLACEHOLDER_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A parsed page record. A revisit has no ``payload`` but carries the original payload's size and digest."""

    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint,
    payload binary
"""


def target_uri(url: str | None) -> str:
    """Percent-encode a URL to visible ASCII so it cannot contain a header or index field delimiter."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URI


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: quayside\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member("warcinfo", _record_id(file_name), date, headers, block)


def page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str | None] | None = None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` (page ID, URL) is given.

    Page IDs are stored in WARC extension fields.
    """
    digest = _sha1(payload)
    headers = {
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original is None:
        return _build_gzip_member(
            "response",
            _record_id(page_id, url, date, digest),
            date,
            headers,
            http_header + payload,
        )
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original, date, digest),
        "WARC-Refers-To-Target-URI": target_uri(original[1]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original[0],
    }
    return _build_gzip_member(
        "revisit", _record_id(page_id, url, date, digest), date, headers, http_header
    )


def parse_record(member: bytes) -> Record:
    """Parse a gzip member written by ``page_record``, raising an error on a length or digest mismatch."""
    warc_header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = _fields(warc_header)
    block = body[: int(headers["content-length"])]
    http_header, _, payload = block.partition(b"\r\n\r\n")
    is_revisit = headers["warc-type"] == "revisit"
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-block-digest"] != f"sha1:{_sha1(block)}" or not (
        is_revisit or digest == _sha1(payload)
    ):
        raise ValueError(
            f"record {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    size, payload = (
        (int(_fields(http_header)["content-length"]), None)
        if is_revisit
        else (len(payload), payload)
    )
    return Record(
        page_id,
        headers["warc-target-uri"],
        headers["warc-type"],
        size,
        digest,
        refers_to,
        payload,
    )


def _build_gzip_member(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    block_headers = {
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Length": len(block),
    }
    record = (
        _encode_headers("WARC/1.1", required_headers | headers | block_headers)
        + block
        + b"\r\n\r\n"
    )
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _fields(raw_header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in raw_header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
