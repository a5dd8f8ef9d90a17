"""File system operations that Spark's readers and writers do not provide."""

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shelfrank.errors import StorageError


def unique_name() -> str:
    """Generate a unique file name that sorts by timestamp."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Location:
    """A path on the session's Hadoop file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def total_bytes(self) -> int:
        """Sum the file sizes in this folder recursively, excluding hidden files such as checksums."""
        files = self._fs.listFiles(self._path, True)
        total = 0
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith((".", "_")):
                total += status.getLen()
        return total

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob, or ``None``."""
        matches = self._fs.globStatus(
            self._hadoop.fs.Path(f"{escape_glob(str(self))}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self}.{unique_name()}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StorageError(
                f"cannot rename {self} to {target}; is another run writing there?"
            )


class ManagedFolder(Location):
    """A new folder with a unique name. It is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{unique_name()}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class VersionLog:
    """A log of numbered JSON manifests for a folder. Publishing a manifest commits that version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = Location(spark, folder) / "versions"
        self._seen = 0

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its manifest, or ``(0, {})`` if the log is empty.

        The folder is listed once; later calls only probe for subsequent version numbers.
        """
        if not self._seen:
            self._seen = int(
                (self._files.last_match("*.json") or "0").removesuffix(".json")
            )
        while self._file(self._seen + 1).exists():
            self._seen += 1
        return self._seen, (
            json.loads(self._file(self._seen).read_text()) if self._seen else {}
        )

    def publish(self, version: int, manifest: dict) -> None:
        self._file(version).create_text(json.dumps(manifest))

    def _file(self, version: int) -> Location:
        return self._files / f"{version:012d}.json"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
