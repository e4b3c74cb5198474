"""File system operations that Spark's readers and writers do not provide."""

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, for use with Spark's readers."""
        return re.sub(r"[\[\]{}*?]", r"\\\g<0>", self.uri)

    @property
    def qualified_uri(self) -> str:
        """The absolute, percent-encoded URI, including its scheme."""
        path, fs = self._open()
        return fs.makeQualified(path).toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of segments in the absolute path."""
        path, fs = self._open()
        return fs.makeQualified(path).depth()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        path, fs = self._open()
        return fs.exists(path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        path, fs = self._open()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        path, fs = self._open()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        path, fs = (self / name)._open()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically. Return False without overwriting if it already exists."""
        temp_file = self / f"_draft-{uuid4().hex}"
        path, fs = temp_file._open()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_file.move_to(self / name)

    def move_to(self, target: "Folder") -> bool:
        """Rename to ``target``. Return False without overwriting if it already exists."""
        path, fs = self._open()
        target_path, _ = target._open()
        fs.mkdirs(target_path.getParent())
        return not fs.exists(target_path) and fs.rename(path, target_path)

    def _open(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid4().hex}")
        path, fs = self._open()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        path, fs = self._open()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
