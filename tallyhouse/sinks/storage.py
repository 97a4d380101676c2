"""Access to small text files on the cluster's configured file system."""

import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop FileSystem API, scoped to one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._folder = self._new_path(folder)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str) -> JavaObject:
        return self._new_path(self._folder, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves identically on every node."""
        return self._files.makeQualified(self._folder).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether a relative path exists; defaults to the folder itself."""
        return self._files.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the folder path points to a regular file."""
        return self._files.isFile(self._folder)

    def size_bytes(self) -> int:
        """Return the total size of all files under the folder, or 0 if it doesn't exist."""
        if not self._files.exists(self._folder):
            return 0
        return self._files.getContentSummary(self._folder).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern))
        ]

    def parent_names(self, pattern: str) -> list[str]:
        """Return the parent folder name of each path that matches a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern))
        return [status.getPath().getParent().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            raise OSError(f"can't read {name}") from error
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Create a text file atomically; return False if it already exists."""
        staging_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            staging_path, target_path
        )

    def make_folder(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._files.mkdirs(self._path(name))

    def copy_to(self, target_path: str) -> None:
        """Recursively copy the folder to a new path on the same file system."""
        filesystem = self._files
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            filesystem,
            self._folder,
            filesystem,
            self._new_path(target_path),
            False,
            filesystem.getConf(),
        )

    def remove(self) -> None:
        """Recursively delete the folder. Use only for temporary folders created by this job."""
        self._files.delete(self._folder, True)
