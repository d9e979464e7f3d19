"""A versioned Parquet table with atomic commits.

Plain Parquet has no ``MERGE``, and overwriting a directory exposes partial writes. Here Spark
writes every change to a new directory, a *part*, and a manifest then lists the parts that make up
each *bucket* of the table. A merge rewrites only the affected buckets, so reading is a plain scan.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenline.operators.membership import bloom_semi_join, bloom_anti_join
from screenline.storage.copying import get_copy_session
from screenline.storage.files import ConcurrentWriteError, Manifest, list_directory

BUCKETS_SETTING = "spark.screenline.buckets"
# Compaction interval: every Nth commit also compacts the small files in the buckets it touches.
COMMITS_PER_TIDYING = 16
_PART, _BUCKET = "stored_part", "stored_bucket"


class CommitId(NamedTuple):
    """Idempotency key for a commit. ``number`` increases monotonically for each ``writer``."""

    writer: str
    number: int


class Layout(NamedTuple):
    """Physical layout: the hash bucketing column, partition SQL expressions and sort order.

    Unless the session sets the bucket count, there is one bucket per ``cores_per_bucket`` cores.
    """

    bucket_by: str | None = None
    partitions: Mapping[str, str] = {}
    order: Sequence[str] = ()
    cores_per_bucket: int = 1


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored in ``folder``.

    With a ``key``, rows are upserted within their bucket, and only one writer may run at a time.
    Without one, the table is append-only and supports concurrent writers.
    Files are never deleted, so a reader's snapshot stays valid for as long as it is needed.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str] = ()
    layout: Layout = Layout()

    def version(self) -> int:
        """Return the current version number, or 0 if none has been published."""
        return self._manifest().version

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.version() > 0

    def was_reset_after(self, version: int) -> bool:
        """Return whether the table has been fully overwritten since the given version."""
        return self._manifest().content.get("reset", 0) > version

    def read(self) -> DataFrame:
        """Read the current version. The result is empty if the table does not exist yet."""
        return self._scan(self._paths(self._manifest()))

    def buckets_with(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the bucket column values in ``keys_df`` hash to."""
        manifest = self._manifest()
        return self._scan(self._paths(manifest, self._buckets_of(keys_df, manifest)))

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on the bucket column, pruning other buckets."""
        matched_df = bloom_semi_join(
            self.buckets_with(keys_df), keys_df, self.layout.bucket_by
        )
        return matched_df.selectExpr(*self.schema.names)

    def stage(self, df: DataFrame) -> str:
        """Write rows without making them visible to readers. Return the part to :meth:`commit`."""
        return self._write(df, self._bucket_count(self._manifest()))

    def read_staged(self, *parts: str) -> DataFrame:
        """Read parts written by :meth:`stage`, whether or not they have been committed."""
        return self._scan([self._path(part) for part in parts])

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, unless it exists or a concurrent writer creates it first."""
        if not self.exists():
            with suppress(ConcurrentWriteError):
                self.reset_to(self.stage(df), base=0)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, using the session's current bucket count."""
        self.reset_to(self._write(df, self._bucket_count()))

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Overwrite the table with a transformation of its rows, retrying on write conflicts."""
        while True:
            manifest = self._manifest()
            transformed_df = transform(self._scan_to_copy(self._paths(manifest)))
            part = self._write(transformed_df, self._bucket_count())
            with suppress(ConcurrentWriteError):
                return self.reset_to(part, manifest.version)

    def reset_to(self, part: str, base: int | None = None) -> None:
        """Replace the table with a staged part. If given, ``base`` must be the current version."""
        buckets = {bucket: [part] for bucket in self._buckets_in(part)}
        manifest = self._manifest(base)
        self._publish(
            manifest,
            buckets=buckets,
            count=_get_bucket_count(part),
            reset=manifest.version + 1,
        )

    def clear(self, base: int | None = None) -> None:
        """Publish an empty version. If given, ``base`` must be the current version."""
        self._publish(self._manifest(base), buckets={})

    def merge(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        commit_id: CommitId | None = None,
    ) -> None:
        """Stage rows and :meth:`commit` them."""
        if not self.has_applied(commit_id):
            self.commit([self.stage(df)], deleted, commit_id)

    def commit(
        self,
        parts: Sequence[str],
        deleted: DataFrame | None = None,
        commit_id: CommitId | None = None,
        base: int | None = None,
    ) -> None:
        """Atomically remove the ``deleted`` rows and add the staged ones.

        ``deleted`` must contain the key and the bucket column. Commits with a ``commit_id`` are
        idempotent, so a job that cannot tell whether its commit succeeded can safely retry.
        """
        while not _includes_commit(manifest := self._manifest(base), commit_id):
            try:
                return self._merge_into(manifest, parts, deleted, commit_id)
            except ConcurrentWriteError:
                if self.key:
                    raise
        self._refresh_view(manifest)

    def has_applied(self, commit_id: CommitId | None) -> bool:
        """Return whether this commit, or a later one from the same writer, has been applied."""
        return _includes_commit(self._manifest(), commit_id)

    def serve_as(self, view: str) -> None:
        """Expose the table and its partition columns as a SQL view, refreshed on each commit."""
        self._refresh_view(self._manifest().update(view=view))

    def unused_folders(self) -> list[str]:
        """List directories outside the current version: old versions, staged or abandoned writes.

        Before deleting them, the caller must ensure that no job is running or waiting to resume.
        """
        parts = (
            name.partition("=")[2]
            for name in list_directory(self.spark, f"{self.folder}/parts")
        )
        all_paths = (
            self._path(part, bucket)
            for part in parts
            for bucket in self._buckets_in(part)
        )
        return sorted(set(all_paths) - set(self._paths(self._manifest())))

    def _merge_into(
        self,
        manifest: Manifest,
        parts: Sequence[str],
        deleted: DataFrame | None,
        commit_id: CommitId | None,
    ) -> None:
        count, buckets = self._bucket_count(manifest), dict(
            manifest.content.get("buckets", {})
        )
        parts = [
            (
                part
                if _get_bucket_count(part) == count
                else self._write(self.read_staged(part), count)
            )
            for part in parts
        ]
        affected_buckets = {
            bucket for part in parts for bucket in self._buckets_in(part)
        }
        changed_keys_df = self.read_staged(*parts).select(*self.key)
        if deleted is not None:
            changed_keys_df = changed_keys_df.union(deleted.select(*self.key))
            if buckets.keys() - affected_buckets:
                affected_buckets |= self._buckets_of(deleted, manifest)
        affected_buckets &= buckets.keys()
        should_compact = manifest.version % COMMITS_PER_TIDYING == 0
        if (paths := self._paths(manifest, affected_buckets)) and (
            self.key or should_compact
        ):
            retained_df = self._scan_to_copy(paths)
            if self.key:
                retained_df = bloom_anti_join(
                    retained_df, changed_keys_df, *self.key, keys_first=True
                )
            parts.append(self._write(retained_df, count, gather=should_compact))
            buckets = {
                bucket: part_ids
                for bucket, part_ids in buckets.items()
                if bucket not in affected_buckets
            }
        for part in parts:
            for bucket in self._buckets_in(part):
                buckets[bucket] = [*buckets.get(bucket, ()), part]
        commits = manifest.content.get("commits", {}) | dict(
            [commit_id] if commit_id else []
        )
        self._publish(manifest, buckets=buckets, count=count, commits=commits)

    def _manifest(self, base: int | None = None) -> Manifest:
        manifest = Manifest.latest(self.spark, f"{self.folder}/versions")
        if base not in (None, manifest.version):
            raise ConcurrentWriteError(f"{self.folder} has moved past version {base}")
        return manifest

    def _publish(self, manifest: Manifest, **entries) -> None:
        self._refresh_view(
            manifest.update(columns=self.schema.simpleString(), **entries)
        )

    def _refresh_view(self, manifest: Manifest) -> None:
        if "view" not in manifest.content:
            return
        if paths := self._paths(manifest):
            base_path = f"{self.folder}/parts/"
            pattern = ",".join(path.removeprefix(base_path) for path in paths)
            columns = ", ".join([*self.schema.names, *self.layout.partitions])
            relation = (
                f"parquet.`{base_path}{{{pattern}}}` WITH (basePath = '{base_path}')"
            )
            query = f"SELECT {columns} FROM {relation}"
        else:
            partition_exprs = (
                f"{sql} AS {name}" for name, sql in self.layout.partitions.items()
            )
            query = (
                f"SELECT {', '.join([*self._nulls(), *partition_exprs])} WHERE false"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {manifest.content['view']} AS {query}")

    def _bucket_count(self, manifest: Manifest | None = None) -> int:
        if manifest and "count" in manifest.content:
            return manifest.content["count"]
        default = math.ceil(
            self.spark.sparkContext.defaultParallelism / self.layout.cores_per_bucket
        )
        return (
            int(self.spark.conf.get(BUCKETS_SETTING, str(default)))
            if self.layout.bucket_by
            else 1
        )

    def _bucket(self, count: int) -> Column:
        if self.layout.bucket_by is None:
            return F.lit(0)
        bucket_key = F.col(self.layout.bucket_by).cast(
            self.schema[self.layout.bucket_by].dataType
        )
        return F.pmod(F.hash(bucket_key), F.lit(count))

    def _buckets_of(self, df: DataFrame, manifest: Manifest) -> set[str]:
        bucket_ids_df = df.select(self._bucket(self._bucket_count(manifest))).distinct()
        return {str(bucket_id) for (bucket_id,) in bucket_ids_df.collect()}

    def _buckets_in(self, part: str) -> list[str]:
        names = list_directory(self.spark, self._path(part))
        return [name.partition("=")[2] for name in names if name.startswith(_BUCKET)]

    def _path(self, part: str, bucket: str | None = None) -> str:
        return f"{self.folder}/parts/{_PART}={part}" + (
            f"/{_BUCKET}={bucket}" if bucket else ""
        )

    def _paths(
        self, manifest: Manifest, bucket_ids: Iterable[str] | None = None
    ) -> list[str]:
        buckets = manifest.content.get("buckets", {})
        if buckets and manifest.content["columns"] != self.schema.simpleString():
            raise TypeError(f"{self.folder} holds other columns than expected")
        selected = buckets if bucket_ids is None else bucket_ids
        return [
            self._path(part, bucket)
            for bucket in selected
            for part in buckets.get(bucket, ())
        ]

    def _write(self, df: DataFrame, count: int, gather: bool = True) -> str:
        """Write ``df`` as a new part with ``count`` buckets and return the part ID.

        ``gather`` shuffles rows by bucket, which rows read from the table's own files do not need.
        """
        if df.columns != self.schema.names:
            df = df.selectExpr(*self.schema.names)
        mismatched_cols = [
            f.name for f in df.schema if f.dataType != self.schema[f.name].dataType
        ]
        if mismatched_cols:
            raise TypeError(
                f"{self.folder} holds {', '.join(mismatched_cols)} with another type"
            )
        partition_cols = {
            name: F.expr(sql) for name, sql in self.layout.partitions.items()
        }
        df = df.withColumns({_BUCKET: self._bucket(count), **partition_cols})
        if gather and self.layout.bucket_by:
            rebalanced_df = df.hint("rebalance", _BUCKET, *partition_cols)
            df = rebalanced_df.sortWithinPartitions(
                _BUCKET, *partition_cols, *self.layout.order
            )
        part = f"{uuid4().hex}_{count}"
        df.write.partitionBy(_BUCKET, *partition_cols).parquet(self._path(part))
        return part

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        # The optimizer knows this relation is empty, unlike a DataFrame built from an empty list.
        return self.spark.sql(f"SELECT {', '.join(self._nulls())} WHERE false")

    def _scan_to_copy(self, paths: Sequence[str]) -> DataFrame:
        return replace(self, spark=get_copy_session(self.spark))._scan(paths)

    def _nulls(self) -> list[str]:
        return [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]


def _get_bucket_count(part: str) -> int:
    """Return the bucket count that a part was written with."""
    return int(part.rpartition("_")[2])


def _includes_commit(manifest: Manifest, commit_id: CommitId | None) -> bool:
    commits = manifest.content.get("commits", {})
    return (
        commit_id is not None and commits.get(commit_id.writer, -1) >= commit_id.number
    )
