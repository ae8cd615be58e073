"""WARC 1.1 records of web pages, each compressed as a gzip member so that it can be read independently."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import Any, BinaryIO
from urllib.parse import quote

# The standard WARC profile for a revisit whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 14


def format_record(page: dict[str, Any], compression_level: int) -> bytes:
    """Serialize a page as a gzip member: a revisit without payload if it has an ``original``, else a response."""
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"]),
        "WARC-Date": _format_warc_date(page["seconds"]),
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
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
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse an uncompressed record. Raise ``ValueError`` if a response's payload does not match its digest."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of the record {fields['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": _number(fields.get("Page-ID")),
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": _number(fields.get("Refers-To-Page-ID")),
        "payload_bytes": int(_parse_header_fields(http_header)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, holding one in memory at a time."""
    offset, unread = 0, b""
    while unread := unread or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = unread or archive.read(_READ_BYTES)
            if not chunk:
                raise EOFError(
                    f"The archive ends inside the record at offset {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            unread = decompressor.unused_data
            length += len(chunk) - len(unread)
        yield offset, length, b"".join(parts)
        offset += length


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode everything in ``url`` except visible ASCII, to prevent header injection."""
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _format_warc_date(seconds: int) -> str:
    return f"{(datetime(1970, 1, 1) + timedelta(seconds=seconds)).isoformat()}Z"


def _make_record_id(page: dict[str, Any], digest: str) -> str:
    """Build a deterministic record id, so a revisit can derive its original's id wherever that is written."""
    name = f"{page['page_id']} {page['seconds']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
