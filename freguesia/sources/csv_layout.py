"""Find record-aligned split boundaries in a CSV file of any size, in one pass with bounded memory."""

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from freguesia.sources.blobs import (
    file_exists,
    get_size_and_mtime,
    read_blocks,
    write_file,
)

SPLIT_BYTES = 4 << 20
# A record is parsed as one value in one task. Exceeding this limit is reported as an error, not truncated.
MAX_PIECE_BYTES = 256 << 20
UTF_8, LATIN_1 = "utf-8", "latin-1"
UNCLOSED_QUOTE = "unclosed_quote"
RECORD_TOO_LONG = "record_too_long"

# Matches up to the end of a record, or up to an unclosed opening quote.
_WITHIN_RECORD = re.compile(rb'(?:[^"\n]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')
_RECORD_PATTERN = re.compile(_WITHIN_RECORD.pattern + rb"\n")
_COMPLETE_RECORDS_PATTERN = re.compile(rb'(?:[^"]*\n|%s)*+' % _RECORD_PATTERN.pattern)
_BLANK_LINES_PATTERN = re.compile(rb"(?:[ \t]*+\r?\n)*+")
_PARTIAL_BLANK_LINE_PATTERN = re.compile(rb"[ \t]*+\r?")
_AT_FIELD_START = b""
_IN_BARE_FIELD = b"x"
_IN_QUOTES = b'"'


class SplitRange(NamedTuple):
    """A split's byte ranges, ``[0, header_end)`` and ``[start, end)``, or an error if ``fault`` is set."""

    encoding: str
    header_end: int
    start: int
    end: int
    fault: str | None = None


class SplitBoundaryFinder:
    """Scans a file's blocks in order and marks a split boundary after the last complete record of each."""

    def __init__(self) -> None:
        self._decoder = codecs.getincrementaldecoder(UTF_8)()
        self._encoding = UTF_8
        self._size = 0
        self._cuts = [0]
        self._header_begun, self._header_end = False, 0
        # A short prefix for the next block that restores the parser state of the incomplete record.
        self._carry = _AT_FIELD_START

    def _decode(self, block: bytes) -> None:
        try:
            self._decoder.decode(block, final=not block)
        except UnicodeDecodeError:
            self._encoding = LATIN_1

    def feed(self, block: bytes) -> None:
        self._decode(block)
        text = (
            self._carry + block if self._size else block.removeprefix(codecs.BOM_UTF8)
        )
        self._size += len(block)
        if not self._header_begun:
            text = text[_BLANK_LINES_PATTERN.match(text).end() :]
            if _PARTIAL_BLANK_LINE_PATTERN.fullmatch(text):
                self._carry = text[-2:]
                return
            self._header_begun = True
        if not self._header_end and (header := _RECORD_PATTERN.match(text)):
            self._header_end = self._size - len(text) + header.end()

        remainder = text[_COMPLETE_RECORDS_PATTERN.match(text).end() :]
        if len(remainder) < len(text):
            self._cuts.append(self._size - len(remainder))
        if not _WITHIN_RECORD.fullmatch(remainder):
            self._carry = _IN_QUOTES
        else:
            # Right after a closing quote, as at the start of a field, another quote enters the quoted state.
            self._carry = (
                _IN_BARE_FIELD
                if _WITHIN_RECORD.fullmatch(remainder + b'"')
                else _AT_FIELD_START
            )

    def ranges(self) -> Iterator[SplitRange]:
        """Yield the split ranges. Call this only after passing every block to :meth:`feed`."""
        self._decode(b"")
        for start, end in pairwise([*self._cuts, self._size]):
            if end == self._size and self._carry == _IN_QUOTES:
                yield SplitRange(self._encoding, 0, 0, 0, UNCLOSED_QUOTE)
            elif end - start > MAX_PIECE_BYTES or self._header_end > MAX_PIECE_BYTES:
                yield SplitRange(self._encoding, 0, 0, 0, RECORD_TOO_LONG)
            elif end > start:
                yield SplitRange(
                    self._encoding, self._header_end if start else 0, start, end
                )


def get_block_size(piece_bytes: int) -> int:
    """Return the read block size. The first block must be large enough for a complete byte order mark."""
    return max(piece_bytes, len(codecs.BOM_UTF8))


def find_ranges(blocks: Iterable[bytes]) -> Iterator[SplitRange]:
    finder = SplitBoundaryFinder()
    for block in blocks:
        finder.feed(block)
    return finder.ranges()


def _get_sidecar_uri(uri: str) -> str:
    folder, _, name = uri.rpartition("/")
    return f"{folder}/.pieces-{hashlib.sha256(name.encode()).hexdigest()}.json"


def write_split_ranges(
    uri: str, piece_bytes: int, ranges: Iterable[SplitRange]
) -> None:
    """Cache a file's split ranges in a hidden sidecar file, so that later readers can skip the scan."""
    sidecar = {
        "valid_for": [*get_size_and_mtime(uri), piece_bytes],
        "ranges": list(ranges),
    }
    write_file(_get_sidecar_uri(uri), [json.dumps(sidecar).encode()])


def ranges_of_file(uri: str, piece_bytes: int) -> Iterator[SplitRange]:
    """Return a file's cached split ranges, or recompute them if the sidecar is missing or stale."""
    if file_exists(_get_sidecar_uri(uri)):
        sidecar = json.loads(b"".join(read_blocks(_get_sidecar_uri(uri))))
        if sidecar["valid_for"] == [*get_size_and_mtime(uri), piece_bytes]:
            return map(SplitRange._make, sidecar["ranges"])
    return find_ranges(read_blocks(uri, get_block_size(piece_bytes)))
