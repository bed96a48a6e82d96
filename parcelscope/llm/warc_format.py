"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The id and URL of the page captured in a record."""

    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the URL, percent-encoding any characters that could break a header line."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, payload_digest: str, date: str) -> str:
        name = f"{self.page_id} {self.target()} {date} {payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialize a response record, or a revisit with only the HTTP headers if ``original`` is set."""
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}"
    )
    block = http_head.encode() + _BLANK_LINE + (b"" if original else payload)
    payload_digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": original.record_id(payload_digest, date),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records in a stream. Raise ``ValueError`` if one is corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != _BLANK_LINE or headers["warc-block-digest"] != _digest(
            block
        ):
            raise ValueError(f"Record {headers['warc-record-id']} is damaged.")
        http_head, _, payload = block.partition(_BLANK_LINE)
        page_id = headers.get("page-id")
        refers_to = headers.get("refers-to-page-id")
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        yield {
            "page_id": page_id and int(page_id),
            "url": headers["warc-target-uri"],
            "record_type": headers["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(
                _parse_headers(http_head.split(b"\r\n")[1:])["content-length"]
            ),
            "payload_digest": base64.b32decode(digest).hex(),
            "payload": payload if headers["warc-type"] == "response" else None,
        }


def _parse_headers(lines) -> dict[str, str]:
    pairs = (line.decode().split(":", 1) for line in lines)
    return {name.lower(): value.strip() for name, value in pairs}


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
