"""File I/O that works on both the driver and executors, for any file system PyArrow supports.

Locations use Spark's format: a path, with or without ``scheme://authority``,
and without percent-encoding.
"""

from __future__ import annotations

import errno
import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyarrow import fs

_TEMP_FILE_PATTERN = re.compile(r"\.draft-[0-9a-f]{32}")
_NON_RETRYABLE_ERRNOS = {
    errno.EACCES,
    errno.EPERM,
    errno.EINVAL,
    errno.ELOOP,
    errno.ENAMETOOLONG,
}
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)"
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for ``location`` and the path within it."""
    uri_match = _URI_PATTERN.fullmatch(location)
    if uri_match is None:
        return fs.LocalFileSystem(), posixpath.abspath(location)
    if uri_match["scheme"] == "file":
        return fs.LocalFileSystem(), uri_match["path"]
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['authority'] or ''}/"
    )
    return filesystem, root.rstrip("/") + uri_match["path"]


def normalize_location(location: str) -> str:
    """Return the canonical form of a path or URI."""
    uri_match = _URI_PATTERN.fullmatch(location)
    if uri_match is None or uri_match["scheme"] == "file":
        return posixpath.abspath(uri_match["path"] if uri_match else location)
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    return f"{scheme}://{uri_match['authority'] or ''}{posixpath.normpath(uri_match['path'])}"


def classify_permanent_error(error: OSError | ValueError) -> str | None:
    """Return ``missing`` or ``unreadable`` for a non-retryable error, or ``None`` if it may be transient."""
    if isinstance(error, (FileNotFoundError, NotADirectoryError, IsADirectoryError)):
        return "missing"
    is_unreadable = (
        isinstance(error, ValueError)
        or error.errno in _NON_RETRYABLE_ERRNOS
        or "ACCESS_DENIED" in str(error)
    )
    return "unreadable" if is_unreadable else None


def get_file_size(location: str) -> int:
    """Return the file size in bytes. Raise ``FileNotFoundError`` for a folder or a missing path."""
    filesystem, path = resolve_filesystem(location)
    if not (file_info := filesystem.get_file_info(path)).is_file:
        raise FileNotFoundError(location)
    return file_info.size


def exists(location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def is_file(location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).is_file


def list_names(folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if there is no such folder."""
    filesystem, path = resolve_filesystem(folder)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return []
    return sorted(
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
    )


def read_bytes(location: str, offset: int = 0, length: int | None = None) -> bytes:
    """Read up to ``length`` bytes from ``offset``; by default, read the whole file."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as stream:
        stream.seek(offset)
        return stream.read(length)


def read_chunks(
    location: str, start: int = 0, end: int | None = None, chunk_size: int = 1 << 20
) -> Iterator[bytes]:
    """Stream a file, or a byte range of it, in chunks of up to ``chunk_size`` bytes."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as stream:
        end = stream.size() if end is None else end
        yield from (
            stream.read_at(min(chunk_size, end - offset), offset)
            for offset in range(start, end, chunk_size)
        )


def tap_chunks(
    chunks: Iterable[bytes], callback: Callable[[bytes], None]
) -> Iterator[bytes]:
    """Yield each chunk unchanged after passing it to ``callback``, e.g. to compute a checksum."""
    for chunk in chunks:
        callback(chunk)
        yield chunk


def list_entries(folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each direct child of a folder, skipping temp files of unfinished writes.

    Listings of locally mounted folders are streamed, so they may have any number of entries.
    """
    filesystem, path = resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        entries = (
            (entry.name.encode(errors="replace").decode(), os.path.isdir(entry))
            for entry in os.scandir(path)
        )
    else:
        entries = (
            (entry.base_name, not entry.is_file)
            for entry in filesystem.get_file_info(fs.FileSelector(path))
        )
    return (entry for entry in entries if not _TEMP_FILE_PATTERN.fullmatch(entry[0]))


def _new_temp_path(filesystem: fs.FileSystem, path: str) -> str:
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    return f"{folder}/.draft-{uuid.uuid4().hex}"


def write_file(location: str, chunks: Iterable[bytes]) -> int:
    """Stream ``chunks`` into one file and return its size.

    The data is written to a hidden temp file and then renamed, so failed or speculative
    task attempts never expose a partial file.
    """
    filesystem, path = resolve_filesystem(location)
    temp_path = _new_temp_path(filesystem, path)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        size = sum(stream.write(chunk) for chunk in chunks)
    filesystem.move(temp_path, path)
    return size


def is_mounted(location: str) -> bool:
    """Return whether ``location`` is on a locally mounted file system rather than, say, an object store."""
    return isinstance(resolve_filesystem(location)[0], fs.LocalFileSystem)


@contextmanager
def local_read_path(location: str) -> Iterator[str]:
    """Yield a local path for libraries that need one. Remote files get a temp copy that is deleted on exit."""
    if is_mounted(location):
        yield resolve_filesystem(location)[1]
        return
    with tempfile.NamedTemporaryFile() as temp_file:
        temp_file.writelines(read_chunks(location))
        temp_file.flush()
        yield temp_file.name


@contextmanager
def local_write_path(location: str) -> Iterator[str]:
    """Yield a local temp path for a library to write to, and publish the file at ``location`` on success."""
    if is_mounted(location):
        filesystem, path = resolve_filesystem(location)
        yield (temp_path := _new_temp_path(filesystem, path))
        filesystem.move(temp_path, path)
        return
    with tempfile.NamedTemporaryFile() as temp_file:
        yield temp_file.name
        write_file(location, read_chunks(temp_file.name))


def move_files(source: str, target: str, names: Iterable[str]) -> None:
    """Move the named files between two folders on the same file system."""
    (filesystem, source_path), (_, target_path) = resolve_filesystem(
        source
    ), resolve_filesystem(target)
    filesystem.create_dir(target_path)
    for name in names:
        filesystem.move(f"{source_path}/{name}", f"{target_path}/{name}")


def write_text(location: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""
    write_file(location, [text.encode()])
