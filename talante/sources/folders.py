"""Atomic writes on any file system with atomic renames, which Spark checkpoints also require.

Output is written to a staging folder next to the target and then renamed. Published output is never
modified or deleted, so readers never see partial results and a job can safely stop at any time.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

_METADATA_FILE = "_note.json"


class ConcurrentUpdateError(RuntimeError):
    """Another job published the same version first. Nothing was changed, so it is safe to retry."""


class Folder:
    """A path on a file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory and default file system."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names of published entries, or an empty list for a missing folder."""
        if not self.exists():
            return []
        # Fetch the listing as one string to avoid several JVM calls per entry.
        jvm = self.spark._jvm
        entries = self._files.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(name for name in names if name and not name.startswith("."))

    def publish(self, name: str, write_fn: Callable[["Folder"], object]) -> bool:
        """Atomically create the child `name` with `write_fn` if absent. Return True if created."""
        return not (self / name).exists() and self._create(name, write_fn)

    def republish(
        self, name: str, write_fn: Callable[["Folder"], object], archive: "Folder"
    ) -> None:
        """Publish to a stable path, moving any existing output to `archive`.

        The path is missing between the two renames, or until the next run if the job stops there.
        """

        def write_and_archive(staging: Folder) -> None:
            write_fn(staging)
            if (self / name).exists():
                self._files.mkdirs(archive._hadoop_path)
                (self / name)._rename(archive / f"{time.time_ns()}")

        if not self._create(name, write_and_archive):
            raise ConcurrentUpdateError(
                f"another job has just published {(self / name).path}"
            )

    def write_file(self, name: str, content: bytes) -> None:
        """Create a small file in the folder."""
        stream = self._files.create((self / name)._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, metadata: dict) -> None:
        """Write a small JSON metadata file, using a name that Spark's readers ignore."""
        self.write_file(_METADATA_FILE, json.dumps(metadata).encode())

    def read_note(self) -> dict:
        """Read the metadata written by `write_note`."""
        stream = self._files.open((self / _METADATA_FILE)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _create(self, name: str, write_fn: Callable[["Folder"], object]) -> bool:
        target = self / name
        staging_name = f".draft-{uuid.uuid4().hex}"
        staging = self / staging_name
        try:
            write_fn(staging)
            staging._rename(target)
            # If another writer created the target first, Hadoop moved the staging folder into it.
            staging = target / staging_name
            return not staging.exists()
        finally:
            self._files.delete(staging._hadoop_path, True)

    def _rename(self, target: "Folder") -> None:
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class Version:
    """A published snapshot of a `VersionedFolder`."""

    number: int
    folder: Folder
    note: dict


class VersionedFolder:
    """A folder whose content is replaced by publishing the next numbered subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        number = self.next_number() - 1
        if not number:
            return None
        return Version(number, self.folder(number), self.folder(number).read_note())

    def next_number(self) -> int:
        """Return the next version number without reading any metadata files."""
        return max(self._numbers(), default=0) + 1

    def folder(self, number: int) -> Folder:
        """Return the folder for a version number."""
        return self._root / _format_version_name(number)

    def publish(
        self, write_fn: Callable[[Folder], object], metadata: dict | None = None
    ) -> Version:
        """Publish a new version that supersedes whichever version is current."""
        return self.succeed(self.latest(), write_fn, metadata)

    def succeed(
        self,
        previous: Version | None,
        write_fn: Callable[[Folder], object],
        metadata: dict | None = None,
    ) -> Version:
        """Publish a version derived from `previous`, failing if that is no longer current."""
        number, metadata = self.number_after(previous), metadata or {}

        def write_with_metadata(staging: Folder) -> None:
            write_fn(staging)
            staging.write_note(metadata)

        if not self._root.publish(_format_version_name(number), write_with_metadata):
            raise ConcurrentUpdateError(
                f"version {number} of {self._root.path} already exists"
            )
        return Version(number, self.folder(number), metadata)

    def before(self, version: Version | None, keep: Collection[int] = ()) -> list[str]:
        """Return the paths of versions older than `version`, excluding those in `keep`."""
        earlier = (
            number for number in self._numbers() if version and number < version.number
        )
        return [self.folder(number).path for number in earlier if number not in keep]

    def superseded(self) -> list[str]:
        """Return the paths of all versions except the current one."""
        return self.before(self.latest())

    @staticmethod
    def number_after(version: Version | None) -> int:
        """Return the version number that follows `version`, or 1 if it is None."""
        return version.number + 1 if version else 1

    def _numbers(self) -> list[int]:
        return [int(name) for name in self._root.children() if name.isdigit()]


def _format_version_name(number: int) -> str:
    return f"{number:010d}"
