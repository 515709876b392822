"""Small-file operations on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        # Concatenate the paths in the JVM to avoid two Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._at(name))
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("//\n")
        entries = (path.rpartition("/")[2] for path in listing.split("//\n") if path)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of an entry or this directory, which resolves the same on every node."""
        return self._fs.makeQualified(self._at(name)).toUri().toASCIIString()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if self.exists(target) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"{self.path}/{target} was written by another job")

    def touch(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._at(name), epoch_millis, -1)

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry or this directory. Callers must only pass paths they created in this run."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
