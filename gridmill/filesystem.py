"""Read and write individual files by path, from any task.

Spark's readers skip empty files and names that start with ``_``, and its writers generate their own
file names. Neither behavior suits reports and exports, so they use Arrow's file systems instead.
"""

import os
import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Object stores do not require parent directories to exist.
_OBJECT_STORES = ("s3", "gcs")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location as a URI. As in Spark, plain paths resolve against the session's default file system."""
    if _URI.fullmatch(location):
        return location
    default = _URI.fullmatch(spark.sql("SET fs.defaultFS").first()["value"])
    if default["scheme"] != "file" and not posixpath.isabs(location):
        raise ValueError(f"{location!r} must be an absolute path or a URI")
    return f"{default['scheme']}://{default['authority'] or ''}{posixpath.abspath(location)}"


class Folder:
    """A folder on a local, HDFS or object-store file system. Paths are relative to it and separated by ``/``."""

    def __init__(self, uri: str):
        scheme, authority, path = _URI.fullmatch(uri).groups(default="")
        # Parse only the scheme and authority as a URI, so that names may contain "%", "#" and "?".
        self._filesystem, bucket = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        self._root = re.sub("/+", "/", bucket + path).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Return the folder at a URI or a plain path."""
        return cls(qualify_path(spark, location))

    def subfolder(self, path: str) -> "Folder":
        """Return the folder at a relative path."""
        return self._rooted_at(self._full(path))

    def parent(self) -> "Folder":
        """Return the parent folder."""
        return self._rooted_at(posixpath.dirname(self._root))

    def entries(self, path: str = "") -> Iterator[tuple[str, bool]]:
        """Yield ``(relative_path, is_dir)`` for each entry in a subfolder.

        Local and mounted folders are listed lazily. For other stores, Arrow fetches the full listing at once.
        """
        if self._filesystem.type_name == "local":
            with os.scandir(self._full(path)) as listing:
                yield from (
                    (posixpath.join(path, entry.name), entry.is_dir())
                    for entry in listing
                )
        else:
            listing = self._filesystem.get_file_info(fs.FileSelector(self._full(path)))
            yield from (
                (
                    posixpath.join(path, entry.base_name),
                    entry.type == fs.FileType.Directory,
                )
                for entry in listing
            )

    def exists(self, path: str = "") -> bool:
        """Check whether a file or folder exists at ``path``."""
        return (
            self._filesystem.get_file_info(self._full(path)).type
            != fs.FileType.NotFound
        )

    def read(self, path: str) -> bytes:
        """Read the full contents of a file."""
        with self.open_seekable(path) as source:
            return source.read()

    def open_seekable(self, path: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self._filesystem.open_input_file(self._full(path))

    def open(self, path: str, compression: str | None = None) -> NativeFile:
        """Open a file as a stream, for content that does not fit in memory."""
        return self._filesystem.open_input_stream(
            self._full(path), compression=compression
        )

    def write(self, path: str, chunks: Iterable[bytes], staging_dir: "Folder") -> int:
        """Write a file atomically and return its size in bytes.

        The file is staged under a unique name in ``staging_dir``, which must be on the same file system, and moved
        only after all ``chunks`` are written. Retried and speculative tasks can therefore safely write the same path.
        """
        target = self._full(path)
        staging_path = staging_dir._full(uuid4().hex)
        if self._filesystem.type_name not in _OBJECT_STORES:
            for file_path in (staging_path, target):
                self._filesystem.create_dir(posixpath.dirname(file_path))
        with self._filesystem.open_output_stream(
            staging_path, compression=None
        ) as sink:
            size = sum(sink.write(chunk) for chunk in chunks)
        self._filesystem.move(staging_path, target)
        return size

    def create(self, path: str) -> None:
        """Create a subfolder and its parents if they do not exist."""
        self._filesystem.create_dir(self._full(path))

    def move(self, path: str, target: str) -> None:
        """Rename a subfolder. Raise ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(self._full(target))
        self._filesystem.move(self._full(path), self._full(target))

    def remove(self, path: str) -> None:
        """Recursively delete a subfolder. Use only on folders the caller created."""
        self._filesystem.delete_dir(self._full(path))

    @contextmanager
    def drafts(self) -> Iterator["Folder"]:
        """Yield a ``temporary_subfolder`` to use as the staging directory for ``write``."""
        with self.temporary_subfolder() as name:
            yield self.subfolder(name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a unique hidden subfolder, yield its name, and delete it on exit."""
        name = f"_scratch-{uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self.remove(name)

    def _rooted_at(self, root: str) -> "Folder":
        folder = copy(self)
        folder._root = root.rstrip("/")
        return folder

    def _full(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the folder")
        return f"{self._root}/{path}" if path else self._root or "/"
