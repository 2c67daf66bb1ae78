"""Serialize and parse WARC 1.1 records, stored as one Zstandard frame per record."""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# The format reserves a skippable frame for the dictionary. Its header is magic number, then size.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_READ_BYTES = 1 << 17

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


class Page(NamedTuple):
    """The id and URL of a payload's source page."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded so that it is safe to use in a header line."""
        return quote(self.url, safe=_URI_SAFE_CHARS) if self.url else "about:blank"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: gaugeflow\r\nformat: WARC File Format 1.1\r\n"
    return _record("warcinfo", _record_id(date, file_name), date, fields, block)


def build_response_record(page: Page, payload: bytes, date: str) -> bytes:
    """Build a response record. Its id is derived from the payload so revisits can reference it."""
    digest = payload_digest(payload)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + payload
    return _record(
        "response", _record_id(date, digest), date, _page_fields(page, digest), block
    )


def build_revisit_record(
    page: Page, payload: bytes, date: str, original: Page, location: str
) -> bytes:
    """Build a revisit record referencing ``original``'s response; ``location`` makes its id unique."""
    digest = payload_digest(payload)
    fields = _page_fields(page, digest) | {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _record(
        "revisit",
        _record_id(date, location),
        date,
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload),
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream records one at a time as ``(fields, block)`` pairs, with lowercase field names."""
    for frame in _read_frames(file):
        record = io.BytesIO(frame)
        version = record.readline()
        fields = read_fields(record)
        block = record.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or record.read() != b"\r\n\r\n":
            raise ValueError(
                f"The frame that begins {frame[:40]!r} isn't one WARC record"
            )
        yield fields, block


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``name: value`` header lines up to the next blank line."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read_frames(file: BinaryIO) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(file))
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        decompressed_chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError("The last record is cut off")
            decompressed_chunks.append(frame_decoder.decompress(chunk))
        yield b"".join(decompressed_chunks)
        buffer = frame_decoder.unused_data


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return None
    content = file.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _page_fields(page: Page, digest: str) -> dict[str, object]:
    return {
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }


def _record_id(date: str, name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}')}>"


def _record(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    headers["Content-Length"] = len(block)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)
