"""File I/O for Spark tasks: incremental listing, byte-range reads and atomic writes.

A file's *location* is its percent-encoded URI, so names may contain arbitrary bytes. Mounted
folders are accessed through the operating system, and all other stores through PyArrow.

A permanent, file-specific failure raises ``UnusableFileError``, so a job can quarantine the file.
A possibly transient failure raises ``StorageError``, which fails the task so that Spark retries it.
"""

import errno
import os
import re
import stat
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO, NamedTuple, Self
from urllib.parse import quote, unquote, unquote_to_bytes, urlsplit

from pyarrow.fs import FileSelector, FileSystem, FileType

MISSING = "missing"
UNREADABLE = "unreadable"
CHANGED = "changed"

# Non-retryable OS errors, mapped to the reason to report.
PERMANENT_ERRORS = {
    errno.ENOENT: MISSING,
    errno.ENOTDIR: MISSING,
    errno.EACCES: UNREADABLE,
    errno.EPERM: UNREADABLE,
    errno.EISDIR: UNREADABLE,
    errno.ELOOP: UNREADABLE,
    errno.ENAMETOOLONG: UNREADABLE,
}

# Separates the listing root from the relative path within a location.
ROOT_MARKER = "/./"

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class UnusableFileError(Exception):
    """A permanent failure specific to one file. The message gives the reason."""


class StorageError(Exception):
    """A storage failure that does not imply a problem with the file itself."""


class Status(NamedTuple):
    """File size in bytes, mtime in microseconds, and a version ``stamp`` that any write changes."""

    size: int
    modified: int
    stamp: str


def join_location(folder: str, name: bytes | str) -> str:
    """Percent-encode a name or relative path and append it to a folder's location."""
    return f"{folder.rstrip('/')}/{quote(name)}"


def join_under_root(root: str, path: bytes | str) -> str:
    """Like ``join_location``, but mark where a mounted ``root`` ends if the path is nested.

    Files in a deleted subfolder are then reported as missing. Only losing ``root`` fails a task.
    """
    encoded = quote(path)
    return (
        root.rstrip("/")
        + (ROOT_MARKER if "/" in encoded and is_mounted(root) else "/")
        + encoded
    )


def is_mounted(location: str) -> bool:
    """Return whether a location is on a local or mounted file system."""
    return location.startswith("file:")


def iter_names(folder: str) -> Iterator[bytes]:
    """Yield the names in a folder. Mounted folders are streamed rather than listed in memory."""
    return (name for name, _ in iter_entries(folder))


def iter_entries(folder: str) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(name, is_dir)`` for each entry in a folder, without following symlinks."""
    with _translate_os_errors(folder):
        if is_mounted(folder):
            with os.scandir(_path(folder)) as entries:
                yield from (
                    (entry.name, entry.is_dir(follow_symlinks=False))
                    for entry in entries
                )
        else:
            fs, path = _resolve_filesystem(folder)
            for entry in fs.get_file_info(FileSelector(path.rstrip("/"))):
                yield entry.base_name.encode(), entry.type == FileType.Directory


def status(location: str) -> Status | None:
    """Return a file's status, or None if it is not a regular file (e.g. a folder or pipe)."""
    with _translate_os_errors(location):
        if is_mounted(location):
            info = os.stat(_path(location))
            # Include ctime because, unlike mtime, it can't be preserved by a copy.
            stamp = f"{info.st_size}-{info.st_mtime_ns}-{info.st_ctime_ns}"
            is_file = stat.S_ISREG(info.st_mode)
            return (
                Status(info.st_size, info.st_mtime_ns // 1000, stamp)
                if is_file
                else None
            )
        fs, path = _resolve_filesystem(location)
        info = fs.get_file_info(path)
    if info.type == FileType.NotFound:
        raise UnusableFileError(MISSING)
    stamp = f"{info.size}-{info.mtime_ns}"
    return Status(info.size, info.mtime_ns // 1000, stamp) if info.is_file else None


class OpenFile:
    """A file reader that supports byte-range reads and acts as a seekable stream."""

    def __init__(self, location: str, stream: BinaryIO):
        self._location = location
        self._stream = stream
        self._position = 0
        self.size = stream.seek(0, os.SEEK_END)

    def read_at(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes starting at ``offset``, returning fewer only at end of file."""
        if offset >= self.size:
            return b""
        with _translate_os_errors(self._location):
            self._stream.seek(offset)
            return self._stream.read(min(length, self.size - offset))

    def read(self, length: int = -1) -> bytes:
        data = self.read_at(self._position, self.size if length < 0 else length)
        self._position += len(data)
        return data

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        position = offset + (0, self._position, self.size)[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "position before the start of the file")
        self._position = position
        return position

    def tell(self) -> int:
        return self._position

    def seekable(self) -> bool:
        return True


@contextmanager
def reading(location: str, stamp: str | None = None) -> Iterator[OpenFile]:
    """Open a file for reading. If ``stamp`` is given, raise on exit if it no longer matches.

    This guarantees that tasks reading parts of the same file saw the same version.
    """
    with _translate_os_errors(location):
        if is_mounted(location):
            stream = open(_path(location), "rb")
        else:
            fs, path = _resolve_filesystem(location)
            stream = fs.open_input_file(path)
    with stream:
        yield OpenFile(location, stream)
    if stamp is not None and (
        (current := status(location)) is None or current.stamp != stamp
    ):
        raise UnusableFileError(CHANGED)


class AtomicFile:
    """A hidden temporary file that is either published atomically or discarded.

    Each task attempt has its own temporary file, so a lost executor never leaves a partial file
    under a final name. Attempts that write identical bytes may publish the same name in any order.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._location = join_location(folder, f".draft-{uuid.uuid4().hex}")
        self._published, self.size = False, 0
        if is_mounted(folder):
            self._stream = open(_path(self._location), "xb")
        else:
            fs, path = _resolve_filesystem(self._location)
            self._stream = fs.open_output_stream(path, compression=None)

    def write(self, data: bytes | memoryview) -> None:
        """Append bytes."""
        self._stream.write(data)
        self.size += len(data)

    def publish(self, name: str) -> None:
        """Close the file and rename it to ``name``, overwriting any existing file."""
        target = join_location(self._folder, name)
        self._stream.close()
        if is_mounted(target):
            os.replace(_path(self._location), _path(target))
        else:
            fs, path = _resolve_filesystem(self._location)
            fs.move(path, _resolve_filesystem(target)[1])
        self._published = True

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._published:
            return
        with suppress(OSError):
            self._stream.close()
        with suppress(OSError):
            if is_mounted(self._location):
                os.remove(_path(self._location))
            else:
                fs, path = _resolve_filesystem(self._location)
                fs.delete_file(path)


def point_link(folder: str, name: str, target: str) -> None:
    """Atomically make ``name`` a symlink to ``target``, if the file system supports symlinks."""
    if not is_mounted(folder):
        return
    temp_link = _path(join_location(folder, f".draft-{uuid.uuid4().hex}"))
    try:
        os.symlink(target, temp_link)
    except OSError as error:
        if error.errno not in (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP):
            raise
    else:
        os.replace(temp_link, _path(join_location(folder, name)))


@contextmanager
def _translate_os_errors(location: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        # Check the folder too, or a node that lost access to it would mark every file unusable.
        root, has_marker, _ = location.rpartition(ROOT_MARKER)
        folder = _path(root) if has_marker else os.path.dirname(_path(location))
        folder_accessible = not is_mounted(location) or os.access(folder, os.X_OK)
        if folder_accessible and error.errno in PERMANENT_ERRORS:
            raise UnusableFileError(PERMANENT_ERRORS[error.errno]) from error
        raise StorageError(f"{location}: {error}") from error


def _path(location: str) -> bytes:
    return unquote_to_bytes(urlsplit(location).path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    parts = urlsplit(re.sub(r"\As3[an]:", "s3:", location))
    base_uri = f"{parts.scheme}://{parts.netloc}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = FileSystem.from_uri(base_uri)
    fs, root = _filesystem_cache[base_uri]
    return fs, root.rstrip("/") + unquote(parts.path)
