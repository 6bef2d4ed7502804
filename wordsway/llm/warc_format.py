"""Encode and decode Zstandard WARC archives: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers: data frames, the range for skippable frames, and the skippable frame
# that the WARC-Zstandard specification reserves for the dictionary.
DATA_FRAME_MAGIC = 0xFD2FB528
FIRST_SKIPPABLE = 0x184D2A50
LAST_SKIPPABLE = 0x184D2A5F
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
# Supported WARC versions and the fields that the standard requires in every record.
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_SKIPPABLE_HEAD_BYTES = 8
_MAX_FRAME_HEAD_BYTES = 18
_WINDOW_BYTES = 4 * 1024**2
_FRAME_START_PATTERN = re.compile(re.escape(DATA_FRAME_MAGIC.to_bytes(4, "little")))
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_DICTIONARY_BYTES = 64 * 1024
_SAMPLE_BYTES = 8 * 1024
_SAMPLE_RECORDS = 500


class WarcError(ValueError):
    """Raised when part of an archive is malformed."""


class Record(NamedTuple):
    """A parsed frame: either a record with lowercase field names or an ``error``."""

    offset: int
    fields: dict[str, str] | None = None
    block: bytes | None = None
    error: str | None = None


class FileBytes:
    """Provides bytes-style slicing over a seekable file, buffering one window at a time."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._start, self._window = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice) -> memoryview:
        start, stop, _ = key.indices(self._size)
        if start < self._start or stop > self._start + len(self._window):
            self._start = self._file.seek(start)
            self._window = memoryview(self._file.read(stop - start + _WINDOW_BYTES))
        return self._window[start - self._start : stop - self._start]


Archive = bytes | memoryview | FileBytes


class _Frame(NamedTuple):
    """A frame's byte range. If ``error`` is set, it spans the corrupt bytes up to the next frame."""

    start: int
    stop: int
    magic: int
    error: str | None = None


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to ``fields``."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_skippable_header(size: int, magic: int = FIRST_SKIPPABLE) -> bytes:
    """Build a frame header that tells decoders to skip the next ``size`` bytes."""
    return struct.pack("<II", magic, size)


def start_archive(samples: Iterable[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's dictionary frame (empty with too few samples) and its compressor."""
    samples = [
        sample[:_SAMPLE_BYTES] for sample, _ in zip(samples, range(_SAMPLE_RECORDS))
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    dictionary_frame = (
        build_skippable_header(len(compressed), DICTIONARY_FRAME_MAGIC) + compressed
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    )


def _check_digest(labelled_digest: str, block: bytes) -> None:
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise WarcError("the block doesn't match WARC-Block-Digest")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its fields and block. Repeated fields are joined by commas."""
    header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise WarcError("the frame doesn't start with a WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcError("a header line is not a field")
        name, value = match[1].lower(), match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("WARC-Date is not a UTC date")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or (fields["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise WarcError("the record doesn't end where Content-Length says")
    _check_digest(fields.get("warc-block-digest", ""), block)
    return fields, block


def _read_uint_le(archive: Archive, offset: int, size: int) -> int:
    return int.from_bytes(archive[offset : offset + size], "little")


def _find_frame_end(archive: Archive, start: int, magic: int) -> int:
    """Find a frame's end offset from headers alone, so that corrupt content can be skipped."""
    if FIRST_SKIPPABLE <= magic <= LAST_SKIPPABLE:
        end = start + _SKIPPABLE_HEAD_BYTES + _read_uint_le(archive, start + 4, 4)
    elif magic == DATA_FRAME_MAGIC:
        frame_header = archive[start : start + _MAX_FRAME_HEAD_BYTES]
        end = start + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = _read_uint_le(archive, end, 3)
            is_last = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise WarcError("no Zstandard frame starts here")
    if end > len(archive):
        raise WarcError("the archive ends inside a frame")
    return end


def _find_next_data_frame(archive: Archive, offset: int) -> int:
    for start in range(offset, len(archive), _WINDOW_BYTES):
        if match := _FRAME_START_PATTERN.search(
            archive[start : start + _WINDOW_BYTES + 3]
        ):
            return start + match.start()
    return len(archive)


def _iter_frames(archive: Archive, start: int, stop: int) -> Iterator[_Frame]:
    """Yield the frames that begin in a byte range. ``start`` must be a frame boundary."""
    while start < stop:
        magic = _read_uint_le(archive, start, 4)
        try:
            frame = _Frame(start, _find_frame_end(archive, start, magic), magic)
        except (WarcError, zstandard.ZstdError) as error:
            frame = _Frame(
                start, _find_next_data_frame(archive, start + 1), magic, str(error)
            )
        yield frame
        start = frame.stop


def split_archive(archive: Archive, split_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield frame-aligned byte ranges, ending each once it reaches ``split_bytes``.

    Nothing is decompressed. Walking the headers gives exact boundaries, whereas scanning for magic
    numbers would also match inside payloads.
    """
    start = 0
    for frame in _iter_frames(archive, 0, len(archive)):
        if frame.stop - start >= split_bytes or frame.stop == len(archive):
            yield start, frame.stop
            start = frame.stop


def _decompress_frame(
    decoder: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    content = io.BytesIO()
    for chunk in decoder.read_to_iter(frame):
        content.write(chunk)
        if content.tell() > max_bytes:
            raise WarcError(f"the frame holds more than {max_bytes:,} bytes")
    return content.getvalue()


def _load_dictionary(content: memoryview, max_bytes: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == DATA_FRAME_MAGIC:
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(bytes(content))
    )


def read_archive(
    archive: Archive, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield the records of an archive, or of one range from :func:`split_archive`, in order.

    After corrupt data, reading resumes at the next frame.
    """
    decoder = zstandard.ZstdDecompressor()
    frames = _iter_frames(archive, start, len(archive) if stop is None else stop)
    if start and _read_uint_le(archive, 0, 4) == DICTIONARY_FRAME_MAGIC:
        frames = chain(_iter_frames(archive, 0, 1), frames)
    for offset, end, magic, frame_error in frames:
        try:
            if frame_error:
                raise WarcError(frame_error)
            if magic == DATA_FRAME_MAGIC:
                content = _decompress_frame(
                    decoder, archive[offset:end], max_record_bytes
                )
                yield Record(offset, *parse_record(content))
            elif magic == DICTIONARY_FRAME_MAGIC and offset == 0:
                decoder = _load_dictionary(
                    archive[_SKIPPABLE_HEAD_BYTES:end], max_record_bytes
                )
            elif magic == DICTIONARY_FRAME_MAGIC:
                raise WarcError("a dictionary must be the first frame")
        except (WarcError, zstandard.ZstdError) as error:
            if offset >= start:
                yield Record(offset, error=str(error))
