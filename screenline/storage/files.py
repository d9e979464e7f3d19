"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
from bisect import bisect_left
from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

_MANIFEST_FILE = "manifest.json"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same table first."""


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a path's modification time in epoch milliseconds, or ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, pattern = resolve_hadoop_path(spark, f"{directory}/*")
    return [entry.getPath().getName() for entry in fs.globStatus(pattern) or ()]


@dataclass(frozen=True)
class Manifest:
    """One version of a small JSON document, stored in sequentially numbered directories.

    Each version is committed atomically by renaming a directory. Unlike a file rename, this never
    overwrites the target, so exactly one concurrent writer can commit a given version.
    """

    spark: SparkSession
    folder: str
    version: int
    content: dict

    @classmethod
    def latest(cls, spark: SparkSession, directory: str) -> "Manifest":
        """Find the latest version by binary search; return an empty version 0 if none exists."""
        fs, root = resolve_hadoop_path(spark, directory)

        def is_missing(version: int) -> bool:
            return not fs.exists(root.suffix(f"/{version:010d}"))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if version == 0:
            return cls(spark, directory, 0, {})
        with closing(
            fs.open(root.suffix(f"/{version:010d}/{_MANIFEST_FILE}"))
        ) as stream:
            return cls(
                spark, directory, version, json.loads(bytes(stream.readAllBytes()))
            )

    def advance(self, content: dict) -> "Manifest":
        """Commit the next version, or raise :class:`ConcurrentWriteError` if it already exists."""
        fs, root = resolve_hadoop_path(self.spark, self.folder)
        temp_dir = f"/draft-{uuid4().hex}"
        target = root.suffix(f"/{self.version + 1:010d}")
        with closing(fs.create(root.suffix(f"{temp_dir}/{_MANIFEST_FILE}"))) as stream:
            stream.write(json.dumps(content).encode())
        # If the target exists, file systems either reject the rename or move the source inside it.
        if not fs.rename(root.suffix(temp_dir), target) or fs.exists(
            target.suffix(temp_dir)
        ):
            raise ConcurrentWriteError(
                f"{self.folder} has moved past version {self.version}"
            )
        return Manifest(self.spark, self.folder, self.version + 1, content)

    def update(self, **entries) -> "Manifest":
        """Commit the next version with ``entries`` merged into the current content."""
        return self.advance({**self.content, **entries})
