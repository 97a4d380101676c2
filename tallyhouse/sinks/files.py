"""Individual files written from Spark tasks, such as raw copies and converted workbooks."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.sinks.storage import Storage

_MAX_NAME_BYTES = 240

# Subfolder that holds files while they are being written.
STAGING_FOLDER = "_incoming"


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class SharedFolder:
    """A folder, created before the job starts, in which tasks read and write whole files.

    A task that can't find the folder fails instead of writing to its executor's local disk:
    a ``file:`` path works only if it is mounted on every node.
    """

    def __init__(self, spark: SparkSession, folder: str):
        storage = Storage(spark, folder)
        storage.make_folder(STAGING_FOLDER)
        self.uri = storage.uri()
        self._opened: tuple[fs.FileSystem, str] | None = None

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        if self._opened is None:
            filesystem, root = open_file_system(self.uri)
            if (
                filesystem.get_file_info(posixpath.join(root, STAGING_FOLDER)).type
                == fs.FileType.NotFound
            ):
                raise TallyhouseError(
                    f"{self.uri} is not shared by all machines of the cluster"
                )
            self._opened = filesystem, root
        return self._opened[0], posixpath.join(self._opened[1], name)

    def exists(self, name: str) -> bool:
        """Return whether the named file exists."""
        filesystem, path = self._locate(name)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, memory-mapping it on a mounted file system."""
        filesystem, path = self._locate(name)
        return filesystem.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Stage a file under ``_incoming``, which readers ignore, then move it into place."""
        filesystem, target_path = self._locate(name)
        _, staging_path = self._locate(f"{STAGING_FOLDER}/{uuid.uuid4().hex}")
        filesystem.create_dir(posixpath.dirname(staging_path))
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            yield stream
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(staging_path, target_path)


class FileDrop(SharedFolder):
    """A sink that stores each file exactly once across task retries and job reruns.

    Files are written to ``<id>-<checksum>/<name>``, which avoids name collisions and preserves the
    name for jobs that parse a date or store from it.
    """

    def put(self, file_id: int, name: str | None, content: bytes) -> str:
        """Write the file unless it already exists, and return its path relative to the folder."""
        relative_path = f"{file_id}-{hashlib.sha256(content).hexdigest()[:12]}/{_sanitize_file_name(name)}"
        if not self.exists(relative_path):
            with self.create(relative_path) as stream:
                stream.write(content)
        return relative_path


def _sanitize_file_name(name: str | None) -> str:
    """Return a portable file name that prevents path traversal and isn't hidden from Spark."""
    stem, extension = posixpath.splitext(re.sub(r"[\x00-\x1f/\\:]", "-", name or ""))
    stem = stem.lstrip("._") or "unnamed"
    extension = extension[:10]
    max_stem_bytes = _MAX_NAME_BYTES - len(extension.encode())
    return stem.encode()[:max_stem_bytes].decode(errors="ignore") + extension
