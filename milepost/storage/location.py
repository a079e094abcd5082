"""Path utilities for any Hadoop-compatible file system."""

import time
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_FILE_UTIL = "org.apache.hadoop.fs.FileUtil"


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        paths = self._java(_FILE_UTIL).stat2Paths(fs.listStatus(path))
        if not paths:
            return []
        # Fetch one "{a,b}" string: a Py4J call per entry would take seconds on a long-lived log.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]

    def numbered(self, prefix: str = "") -> list[int]:
        """Return the numbers of entries named ``<prefix><number>`` in ascending order."""
        suffixes = [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]
        return sorted(
            int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdigit()
        )

    def make_folder(self) -> "Location":
        """Create this directory and its parents if they do not exist."""
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def create_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = self.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def try_rename_to(self, target: "Location") -> "Location":
        """Rename this directory unless ``target`` exists, and return its resulting location.

        If a concurrent writer creates ``target`` between the check and the rename, the file
        system moves this directory inside it.
        """
        if target.exists():
            return self
        fs, path = self.hadoop()
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        nested_dir = target / path.getName()
        return nested_dir if nested_dir.exists() else target

    def date_files_by_name(self) -> None:
        """Set modification times so that a file stream reads the files in name order."""
        names = sorted(self.names())
        for mtime_ms, name in enumerate(names, time.time_ns() // 10**6 - len(names)):
            fs, path = (self / name).hadoop()
            fs.setTimes(path, mtime_ms, -1)

    def copy_to(self, target: "Location") -> None:
        """Copy this directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        fs, path = self.hadoop()
        self._java(_FILE_UTIL).copy(fs, path, *target.hadoop(), False, fs.getConf())

    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark.sparkContext._jvm, class_name)


def require_input(spark: SparkSession, path: str | None, description: str) -> str:
    """Return a job's input path, or raise a descriptive error if it is unset or missing."""
    if not path:
        raise ValueError(f"no {description} was given")
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"the {description} does not exist: {path}")
    return path
