"""Read and write WARC records (ISO 28500) in Zstandard-compressed archives.

An archive may begin with a skippable frame containing a dictionary. Each record is stored in its
own frame, compressed with that dictionary, so records can be read independently.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a compressed frame, a dictionary, and the skippable dictionary frame.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")

_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Headers required on every record, with their value patterns, then those required by record type.
_REQUIRED_HEADER_PATTERNS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"\d{1,18}", re.ASCII),
}
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "response": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 8192
_MIN_DICTIONARY_SAMPLES = 16


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with a record's lowercased headers and payload, or an error."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    problem: str | None = None


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record, adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    header_text = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its WARC headers and payload, without HTTP headers."""
    header_bytes, separator, rest = record.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS or not separator:
        raise ArchiveError("no WARC header")
    headers = _parse_headers(lines)

    length = int(headers["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"content-length is {length}, but {len(rest)} bytes follow the header"
        )
    block = payload = rest[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]

    _check_digest(headers, "warc-block-digest", block)
    is_partial = {"warc-truncated", "warc-segment-number"} & headers.keys()
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


class ArchiveEncoder:
    """Compresses records, using a dictionary trained on ``samples`` if there are enough of them."""

    def __init__(self, samples: Sequence[bytes], dictionary_bytes: int, level: int):
        dictionary, self.opening = None, b""
        if len(samples) >= _MIN_DICTIONARY_SAMPLES:
            dictionary = zstandard.train_dictionary(
                dictionary_bytes, list(samples), k=256, d=8, level=level
            )
            compressed = zstandard.compress(dictionary.as_bytes())
            self.opening = (
                _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed))
                + compressed
            )
        self._compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        )

    def frame(self, record: bytes) -> bytes:
        """Compress a record into a frame. An archive is ``opening`` plus any number of frames."""
        return self._compressor.compress(record)


def read_frames(archive: BinaryIO) -> Iterator[Frame]:
    """Yield the records of a seekable archive.

    A corrupt record or frame is reported in ``Frame.problem``, and reading resumes at the next
    frame. A corrupt dictionary yields a single error, since nothing can be read without it.
    """
    size = archive.seek(0, 2)
    try:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=_read_dictionary(archive, size)
        )
    except (ArchiveError, zstandard.ZstdError) as error:
        yield Frame(0, size, problem=f"unusable dictionary: {error}")
        return

    offset = 0
    while offset < size:
        try:
            record, end = _read_frame(archive, offset, size, decompressor)
        except (ArchiveError, zstandard.ZstdError) as error:
            record, end = None, _find_next_frame(archive, offset + 1, size)
            yield Frame(offset, end - offset, problem=str(error))
        if record is not None:
            try:
                yield Frame(offset, end - offset, *parse_record(record))
            except ArchiveError as error:
                yield Frame(offset, end - offset, problem=str(error))
        offset = end


def _parse_headers(lines: list[str]) -> dict[str, str]:
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if (
            not colon
            or not name
            or (name in headers and name in _REQUIRED_HEADER_PATTERNS)
        ):
            raise ArchiveError(f"malformed or repeated header line {line[:80]!r}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _REQUIRED_HEADER_PATTERNS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise ArchiveError(f"{name} is missing or malformed")
    for name in _REQUIRED_HEADERS_BY_TYPE.get(headers["warc-type"], ()):
        if not headers.get(name):
            raise ArchiveError(
                f"{name} is missing from a {headers['warc-type']} record"
            )
    return headers


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().rstrip("=").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ArchiveError(f"{name} doesn't match")


def _peek_skippable_frame(
    archive: BinaryIO, offset: int, size: int
) -> tuple[int, int] | None:
    """Return the magic number and end offset of the skippable frame at ``offset``, if any."""
    archive.seek(offset)
    magic, length = _SKIPPABLE_HEADER.unpack(archive.read(8).ljust(8, b"\0"))
    if magic not in _SKIPPABLE_MAGIC_RANGE:
        return None
    if (end := offset + _SKIPPABLE_HEADER.size + length) > size:
        raise ArchiveError("the archive ends within a skippable frame")
    return magic, end


def _read_dictionary(
    archive: BinaryIO, size: int
) -> zstandard.ZstdCompressionDict | None:
    magic, end = _peek_skippable_frame(archive, 0, size) or (None, 0)
    if magic != _DICTIONARY_FRAME_MAGIC:
        return None
    content = archive.read(end - _SKIPPABLE_HEADER.size)
    if content.startswith(_FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    if not content.startswith(_DICTIONARY_MAGIC):
        raise ArchiveError("the first frame holds something else")
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)


def _read_frame(
    archive: BinaryIO, offset: int, size: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes | None, int]:
    """Return the content (None if skippable) and end offset of the frame at ``offset``."""
    if skippable := _peek_skippable_frame(archive, offset, size):
        return None, skippable[1]
    archive.seek(offset)
    decoder, chunks = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (compressed := archive.read(_READ_BYTES)):
            raise ArchiveError("the archive ends within a frame")
        chunks.append(decoder.decompress(compressed))
        offset += len(compressed)
    return b"".join(chunks), offset - len(decoder.unused_data)


def _find_next_frame(archive: BinaryIO, start: int, size: int) -> int:
    for offset in range(start, size, _READ_BYTES):
        archive.seek(offset)
        if (
            index := archive.read(_READ_BYTES + len(_FRAME_MAGIC)).find(_FRAME_MAGIC)
        ) >= 0:
            return offset + index
    return size
