"""Serialize and parse WARC 1.1 records and archives compressed with a Zstandard dictionary.

An archive starts with a skippable frame that contains the dictionary. Each record follows in its own
frame, so a reader that has the dictionary can fetch one record without decompressing the others.
"""

import base64
import hashlib
import io
import math
import string
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import zstandard

from rotorlens.errors import UnusableDataError

# Constants defined by the WARC standard and its Zstandard annex.
_VERSION_LINE = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_SKIPPABLE_FRAME = struct.pack(_SKIPPABLE_HEADER, 0x184D2A50, 0)

_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 1 << 16
_SAMPLE_BYTES = 50 * _DICTIONARY_BYTES


@dataclass(frozen=True)
class Capture:
    """One fetch of a page. Its record id is derived from these fields alone, so any task can reference it."""

    page_id: int | None
    url: str | None
    date: str
    digest: str

    @property
    def record_id(self) -> str:
        """The value of `WARC-Record-ID`."""
        return _make_record_id(
            f"{self.page_id} {self.target} {self.date} {self.digest}"
        )

    @property
    def target(self) -> str:
        """The target URI, with characters that are not allowed in a header percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def payload_digest(payload: bytes) -> str:
    """Compute the `WARC-Payload-Digest` header value."""
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            _VERSION_LINE,
            f"{lines}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit record that omits the payload if an `original` already stores it."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": capture.digest,
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and original.record_id,
        "WARC-Refers-To-Target-URI": original and original.target,
        "WARC-Refers-To-Date": original and original.date,
        "Page-ID": capture.page_id,
        "Content-Type": _HTTP_RESPONSE,
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return _serialize_record(
        headers, b"".join([http_head, _BLANK_LINE, b"" if original else payload])
    )


def _train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a dictionary on evenly sampled records. Return None if there are too few to train or need one."""
    n_bytes = sum(map(len, records))
    samples = list(records[:: math.ceil(n_bytes / _SAMPLE_BYTES)])
    try:
        return zstandard.train_dictionary(
            min(_DICTIONARY_BYTES, n_bytes // 10), samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return None


def pack_archive(records: Sequence[bytes], date: str, level: int) -> bytes:
    """Build the content of a `.warc.zst` file: a `warcinfo` record followed by `records`."""
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            f"{payload_digest(records[0])} {len(records)}"
        ),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    records = [
        _serialize_record(
            warcinfo_headers, b"software: rotorlens\r\nformat: WARC File Format 1.1\r\n"
        ),
        *records,
    ]
    dictionary = _train_dictionary(records, level)
    frames = []
    if dictionary is not None:
        stored_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        frames.append(
            struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(stored_dict))
            + stored_dict
        )
    frames.extend(
        map(
            zstandard.ZstdCompressor(level, dictionary, write_checksum=True).compress,
            records,
        )
    )
    return b"".join(frames)


def split_archive(content: bytes) -> tuple[zstandard.ZstdDecompressor, memoryview]:
    """Return a decompressor that uses the archive's dictionary, if any, and the record frames."""
    magic, length = struct.unpack_from(
        _SKIPPABLE_HEADER, content.ljust(_SKIPPABLE_HEADER_BYTES)
    )
    if magic != _DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor(), memoryview(content)
    end = _SKIPPABLE_HEADER_BYTES + length
    stored_dict = content[_SKIPPABLE_HEADER_BYTES:end]
    dictionary = (
        zstandard.decompress(stored_dict)
        if stored_dict.startswith(zstandard.FRAME_HEADER)
        else stored_dict
    )
    return (
        zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)),
        memoryview(content)[end:],
    )


def _decompress_frames(content: bytes) -> io.BytesIO:
    """Decompress all frames one at a time, because a stream reader does not detect truncated files."""
    decompressor, frames = split_archive(content)
    records = io.BytesIO()
    while frames:
        frame_decoder = decompressor.decompressobj()
        bytes_read = 0
        while not frame_decoder.eof:
            if not (chunk := frames[bytes_read : bytes_read + io.DEFAULT_BUFFER_SIZE]):
                raise UnusableDataError("The archive ends within a frame.")
            records.write(frame_decoder.decompress(chunk))
            bytes_read += len(chunk)
        frames = frames[bytes_read - len(frame_decoder.unused_data) :]
    records.seek(0)
    return records


def unpack_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and HTTP payload. Raise if the archive is corrupt."""
    stream = _decompress_frames(content)
    while version_line := stream.readline():
        headers = {}
        while line := stream.readline().decode().strip():
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if (
            not version_line.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise UnusableDataError(
                "The archive holds something other than whole WARC records."
            )
        yield headers, block.partition(_BLANK_LINE)[2]
