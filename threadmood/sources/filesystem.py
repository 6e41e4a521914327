"""Small-file I/O and directory listings on any Hadoop file system (HDFS, S3, local)."""

import hashlib
import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of `path`, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path_class(path))

    def names(self, folder: str) -> list[str]:
        """List a directory's non-hidden entries, sorted. A missing directory is treated as empty."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path_class(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path_class(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path_class(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._path_class(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path_class(source), self._path_class(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path_class(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path_class(temp_dir))
        return temp_dir

    def signature(self, pattern: str) -> str | None:
        """Hash the names, sizes and mtimes for a path or glob. Return None if nothing matches."""
        statuses = self._fs.globStatus(self._path_class(pattern))
        if not statuses:
            return None
        return hashlib.sha256(
            repr([self._describe(status) for status in statuses]).encode()
        ).hexdigest()

    def _describe(self, status: JavaObject) -> tuple[str, int, int, int]:
        path = status.getPath()
        summary = self._fs.getContentSummary(path)
        return (
            path.getName(),
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
