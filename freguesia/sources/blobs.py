"""Byte-level file I/O within tasks, for operations that Spark's readers and writers do not support:
listing empty files, reading byte ranges, and writing raw bytes to an exact file name.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs

BLOCK_BYTES = 8 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, f"{root.rstrip('/')}/{path}"


def list_folder(folder_uri: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size (None for subfolders) of each direct child; a missing folder yields nothing.

    Names that start with a dot or an underscore are skipped, following Spark's hidden file convention.
    """
    filesystem, folder = _resolve_uri(folder_uri)
    for entry in filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True)
    ):
        if entry.base_name[0] not in "._":
            yield entry.base_name, entry.size if entry.is_file else None


def get_size_and_mtime(uri: str) -> tuple[int | None, int | None]:
    """Return the size and modification time (in nanoseconds) of a file or folder, or None where unknown."""
    filesystem, path = _resolve_uri(uri)
    entry = filesystem.get_file_info(path)
    return entry.size, entry.mtime_ns


def read_blocks(uri: str, block_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Read a file sequentially in blocks of ``block_bytes``."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(block_bytes):
            yield block


def file_exists(uri: str) -> bool:
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(path).is_file


def read_ranges(uri: str, *ranges: tuple[int, int]) -> bytes:
    """Read and concatenate the given ``(start, end)`` byte ranges."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        return b"".join(
            file.read_at(end - start, start) for start, end in ranges if end > start
        )


def write_file(uri: str, blocks: Iterable[bytes]) -> None:
    """Write a file atomically via a temporary file, so that tasks can safely be retried."""
    filesystem, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    filesystem.move(temp_path, path)
