"""Parse and serialise WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Header fields that this package reads or writes. WARC-Page-ID is a custom extension.
TYPE = "WARC-Type"
RECORD_ID = "WARC-Record-ID"
DATE = "WARC-Date"
TARGET_URI = "WARC-Target-URI"
PAYLOAD_DIGEST = "WARC-Payload-Digest"
BLOCK_DIGEST = "WARC-Block-Digest"
PROFILE = "WARC-Profile"
REFERS_TO = "WARC-Refers-To"
REFERS_TO_URI = "WARC-Refers-To-Target-URI"
REFERS_TO_DATE = "WARC-Refers-To-Date"
CONCURRENT_TO = "WARC-Concurrent-To"
WARCINFO_ID = "WARC-Warcinfo-ID"
PAGE_ID = "WARC-Page-ID"
CONTENT_TYPE = "Content-Type"
CONTENT_LENGTH = "Content-Length"

_UPPERCASE_WORDS = {"warc", "id", "uri", "ip"}
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields and a content block (optional HTTP header plus payload)."""

    fields: dict[str, str]
    http_header: bytes
    payload: bytes

    def digest(self) -> str | None:
        """Return the payload's hex SHA-1, or for a revisit, its declared payload SHA-1, if any."""
        if self.fields.get(TYPE) != "revisit":
            return hashlib.sha1(self.payload).hexdigest()
        algorithm, _, value = self.fields.get(PAYLOAD_DIGEST, "").lower().partition(":")
        if algorithm != "sha1":
            return None
        return (
            base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
        )

    def compressed(self, gzip_level: int) -> bytes:
        block = self.http_header + self.payload
        fields = self.fields | {CONTENT_LENGTH: str(len(block))}
        lines = [
            f"{name}: {value}"
            for name, values in fields.items()
            for value in values.split("\n")
        ]
        header = "\r\n".join(["WARC/1.1", *lines]).encode()
        return zlib.compress(
            header + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR,
            gzip_level,
            _GZIP_WBITS,
        )


def format_digest(hex_digest: str) -> str:
    """Convert a hex SHA-1 digest to the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def sanitise_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe in a header line."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising ``ValueError`` on a malformed record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _parse_header_fields(stream)
        length = int(fields.pop(CONTENT_LENGTH, ""))
        block = stream.read(length)
        if (
            len(block) != length
            or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        ):
            raise ValueError(
                f"record {fields.get(RECORD_ID)} does not have its stated length"
            )
        payload_offset = 0
        if fields.get(CONTENT_TYPE, "").lower().startswith("application/http"):
            payload_offset = (
                separator.end() if (separator := _BLANK_LINE.search(block)) else length
            )
        yield Record(fields, block[:payload_offset], block[payload_offset:])


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields, normalising name case and joining repeated fields with newlines."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
            continue
        raw_name, _, value = line.partition(":")
        parts = raw_name.lower().split("-")
        name = "-".join(
            part.upper() if part in _UPPERCASE_WORDS else part.title() for part in parts
        )
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields
