"""File utilities built on the session's configured Hadoop file system."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._system.makeQualified(self._at(name)).toString()

    def mounted_path(self) -> str | None:
        """Return the directory's local path, or None if it is not on a locally mounted file system."""
        uri = self._system.makeQualified(self._at("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has(self, name: str = "") -> bool:
        """Check whether an entry exists."""
        return self._system.exists(self._at(name))

    def make(self, name: str = "") -> None:
        """Create a subdirectory, or this directory by default, if it does not exist."""
        self._system.mkdirs(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subdir))
        )

    def sizes(self, subdir: str = "") -> dict[str, int]:
        """Return the size in bytes of each entry in a subdirectory, using a single listing call."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._system.listStatus(self._at(subdir))
        }

    def first_bytes(self, name: str, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of a file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file. The file must not already exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file. The file must not already exist."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
