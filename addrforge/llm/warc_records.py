"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI without percent-encoding.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = 31


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target(page_id: int | None, url: str | None) -> str:
    return (
        quote(url, safe=_URI_SAFE_CHARS)
        if url
        else f"urn:page:{'' if page_id is None else page_id}"
    )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, adding the block digest and length and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        _VERSION + lines.encode() + b"\r\n" + block + _RECORD_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date}/{file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: addrforge\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a page's response record, or a revisit with no payload if it has an ``original``."""
    digest = page["digest"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            f"{date}/{page['page_id']}/{digest.hex()}/{page['copy']}"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["page_id"], page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                f"{date}/{original['page_id']}/{digest.hex()}/1"
            ),
            "WARC-Refers-To-Target-URI": _target(original["page_id"], original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return _build_gzip_member(
        headers, http_headers.encode() + (b"" if original else page["payload"])
    )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from a decompressed stream; raise ``ValueError`` if corrupt."""
    while version := stream.readline():
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        digest_ok = headers.get("warc-block-digest") == _format_digest(
            hashlib.sha1(block).digest()
        )
        if (
            version != _VERSION
            or not digest_ok
            or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        ):
            raise ValueError(f"the record {headers.get('warc-record-id')} is damaged")
        if headers["warc-type"] in ("response", "revisit"):
            http_headers, _, payload = block.partition(_RECORD_TERMINATOR)
            digest = base64.b32decode(
                headers["warc-payload-digest"].removeprefix("sha1:")
            )
            yield {
                "page_id": _parse_optional_int(headers.get("warc-page-id")),
                "url": headers["warc-target-uri"],
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
                "refers_to_record": headers.get("warc-refers-to"),
                "declared_bytes": int(
                    _parse_headers(http_headers.split(b"\r\n"))["content-length"]
                ),
                "declared_digest": digest.hex(),
                "payload": payload if headers["warc-type"] == "response" else None,
            }
