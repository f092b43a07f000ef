"""Atomic, versioned writes on a plain file system.

Every write goes to a new numbered folder and is committed by creating a marker file next to it. Readers see the state
either before or after a write, incomplete writes are ignored, and nothing is ever overwritten, renamed or deleted.
Only one job at a time may write to a folder.
"""

import re
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

# A version of this kind supersedes all earlier ones; all other kinds are incremental.
REPLACE = "replace"

_COMMIT_MARKER = ".done"
_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{9})-(?P<kind>[a-z]+)(?:-(?P<batch>[A-Za-z0-9_-]+))?"
)


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    batch: str | None
    path: str


class StoragePath:
    """A path on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether the path matches anything when treated as a glob pattern."""
        return bool(self._system.globStatus(self._path))

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """List the names in a folder, fetched from the JVM as a single string because there can be many thousands."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )  # "{path,path,...}"
        return sorted(re.findall(r"/([^/,]+)(?:,|}$)", listing))

    def touch(self) -> None:
        self._system.createNewFile(self._path)

    def write(self, text: str) -> None:
        """Create a small text file."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )


class VersionStore:
    """Lists and commits the versions stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def current(self) -> list[Version]:
        """Return the committed versions starting at the latest replacement, oldest first."""
        committed = self._finished(StoragePath(self._spark, self._folder).children())
        start = max(
            (
                index
                for index, version in enumerate(committed)
                if version.kind == REPLACE
            ),
            default=0,
        )
        return committed[start:]

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` has ever been committed, even if a later version has replaced it."""
        return any(
            version.batch == batch
            for version in self._finished(
                StoragePath(self._spark, self._folder).children()
            )
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        current = self.current()
        if not current:
            raise FileNotFoundError(f"nothing has been published in {self._folder}")
        return current[-1].path

    def publish(
        self,
        write_fn: Callable[[str], object],
        kind: str = REPLACE,
        batch: str | None = None,
    ) -> str:
        """Call ``write_fn`` to populate the next version's folder, commit the version and return its path.

        A ``batch`` that is already committed is not written again, which makes replays idempotent.
        """
        names = StoragePath(self._spark, self._folder).children()
        for version in self._finished(names):
            if batch is not None and version.batch == batch:
                return version.path
        number = 1 + max(
            (
                int(match["number"])
                for match in map(_VERSION_NAME_PATTERN.match, names)
                if match
            ),
            default=0,
        )
        name = f"{number:09d}-{kind}" + ("" if batch is None else f"-{batch}")
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a batch name consists of letters, digits, '_' and '-', unlike {batch!r}"
            )
        path = f"{self._folder}/{name}"
        write_fn(path)
        StoragePath(self._spark, path + _COMMIT_MARKER).touch()
        return path

    def _finished(self, names: list[str]) -> list[Version]:
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(name.removesuffix(_COMMIT_MARKER))
            for name in names
            if name.endswith(_COMMIT_MARKER)
        )
        return [
            Version(
                int(match["number"]),
                match["kind"],
                match["batch"],
                f"{self._folder}/{match.string}",
            )
            for match in matches
            if match
        ]
