"""File operations missing from the DataFrame API, for any file system that Spark can read."""

import itertools
import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exact_path_glob(path: str) -> str:
    """Return a glob that matches only this path. Streaming sources accept a single file only as a glob."""
    return re.sub(r"[A-Za-z0-9](?=[^A-Za-z0-9]*$)", r"[\g<0>]", escape_glob(path))


class Folder:
    """A folder accessed through the session's Hadoop configuration. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(self.root)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the absolute, percent-encoded URI of an entry."""
        return self._system.makeQualified(self._entry(name)).toUri().toString()

    def exists(self) -> bool:
        """Return whether the root path exists."""
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the root path is a file."""
        return self._system.isFile(self._location)

    def qualified(self) -> str:
        """Return the fully qualified root path, including the file system's scheme and host."""
        return self._system.makeQualified(self._location).toString().rstrip("/")

    def _entry(self, name: str):
        return self._new_path(self.path(name))

    def _matches(self, pattern: str):
        return (
            self._system.globStatus(
                self._new_path(f"{escape_glob(self.root)}/{pattern}")
            )
            or []
        )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of ``names`` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def find(self, pattern: str) -> list[str]:
        """Recursively list the relative paths of the entries whose names match a glob pattern."""
        relative_paths = []
        for depth in itertools.takewhile(
            lambda depth: self._matches("*/" * depth + "*"), itertools.count()
        ):
            paths = (
                status.getPath().toString()
                for status in self._matches("*/" * depth + pattern)
            )
            relative_paths += [
                "/".join(path.split("/")[-1 - depth :]) for path in paths
            ]
        return relative_paths

    def make_folder(self, name: str = "") -> None:
        """Create the folder or a subfolder, including any missing parents."""
        self._system.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> "OwnFile | None":
        """Atomically create a small UTF-8 file. Return None if it already exists."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.move(temp_name, name):
            return OwnFile(self._system, self._entry(name))
        OwnFile(self._system, self._entry(temp_name)).remove()
        return None

    def move(self, name: str, new_name: str) -> bool:
        """Rename an entry unless the target exists, and return whether the rename succeeded."""
        target = self._entry(new_name)
        return not self._system.exists(target) and self._system.rename(
            self._entry(name), target
        )


class OwnFile:
    """A file created by ``Folder.add_text`` in this run. The library deletes only these and run-scoped folders."""

    def __init__(self, file_system, hadoop_path):
        self._system = file_system
        self._location = hadoop_path

    def remove(self) -> None:
        """Delete the file."""
        self._system.delete(self._location, False)


class RunScopedFolder(Folder):
    """A folder with a randomly generated name, which guarantees that its contents were written by this run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder or one of its entries."""
        self._system.delete(self._entry(name), True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._system.deleteOnExit(self._location)
