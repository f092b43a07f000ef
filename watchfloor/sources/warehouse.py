"""Named Parquet tables with masked reads and atomic writes."""

from __future__ import annotations

import dataclasses
import threading
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchfloor.functions.sql import create_literal_df
from watchfloor.governance.classification import create_tagged_view
from watchfloor.governance.masks import masked
from watchfloor.governance.policy import GUEST, SERVICE, Identity
from watchfloor.operators.joins import (
    lookup_join,
    lookup_join_null_safe,
    build_key_prefilter,
)
from watchfloor.operators.reduce import last_per_key
from watchfloor.session import new_scratch_dir
from watchfloor.sources.layout import (
    APPEND,
    REWRITE,
    TableSnapshot,
    repartition_by_key_range,
    write_files,
)
from watchfloor.sources.schemas import TABLES, TableSpec
from watchfloor.sources.versions import REPLACE, StoragePath, Version, VersionStore

# Where the input changes are staged in a rewrite's folder. Table scans skip names with a leading underscore.
_CHANGES_PATH = "_changes/rows"

# Spark replaces a view by dropping and recreating it, which fails if two threads do so concurrently.
_VIEW_LOCK = threading.Lock()


def new_batch_name() -> str:
    """Generate a unique name for a batch of writes."""
    return uuid.uuid4().hex


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """A team's tables, masked according to the caller's privileges.

    ``root`` holds all job output. ``source`` is an optional read-only folder of ``<table>.parquet`` inputs;
    changes to those tables are also stored under ``root``. Files added to a source table later, under new
    names, are picked up until the table is replaced or compacted. ``source_paths`` overrides the location
    of individual source tables, such as a queue with its own landing folder.
    """

    spark: SparkSession
    root: str | None = None
    source: str | None = None
    caller: Identity = GUEST
    source_paths: Mapping[str, str] = dataclasses.field(
        default_factory=dict, hash=False
    )

    @classmethod
    def reading(
        cls, spark: SparkSession, source: str, caller: Identity = SERVICE
    ) -> Warehouse:
        """Open a folder of tables as a read-only warehouse."""
        return cls(spark, None, source, caller)

    @classmethod
    def trial(
        cls, spark: SparkSession, source: str | None = None, caller: Identity = SERVICE
    ) -> Warehouse:
        """Create a private sandbox over a folder of tables. Writes go to the session's shared scratch space."""
        return cls(spark, new_scratch_dir(spark, "warehouse"), source, caller)

    def as_caller(self, caller: Identity) -> Warehouse:
        return dataclasses.replace(self, caller=caller)

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's current snapshot, masked for the caller. Later writes do not affect the DataFrame."""
        return masked(self._stored(name), name, self.caller)

    def __contains__(self, name: str) -> bool:
        return bool(self.versions(name)) or self._in_source(name)

    def open_rows(self, name: str) -> DataFrame:
        """Return the rows awaiting processing, such as new incidents. Partition pruning skips the files of other rows."""
        return masked(self._stored(name, open_only=True), name, self.caller)

    def around(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Prefilter the table to the keys in ``keys_df`` before any shuffle. A few false positives may remain."""
        return build_key_prefilter(keys_df, TABLES[name].key)(self[name])

    def replace(self, name: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df``.

        Like every write, this is atomic, is idempotent for a named ``batch``, and returns the
        written rows as stored.
        """
        return self._write(name, df, REPLACE, batch)

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        return self._write(name, df, APPEND, batch)

    def upsert(self, name: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Insert ``df``, replacing existing rows with the same keys. Only files containing those keys are rewritten."""
        table = TABLES[name]
        if not table.key or table.mutable:
            raise ValueError(f"{name} does not take upserts")

        def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return lookup_join_null_safe(
                existing_df, updates_df.select(*table.key), table.key, "left_anti"
            ).unionByName(updates_df)

        return self._rewrite(name, table, df, merge, batch)

    def update(
        self, name: str, changes_df: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Update the table's mutable columns for the keys in ``changes_df``. Unmatched keys are ignored.

        Only files containing those keys are rewritten, so the cost scales with the changes rather than the table size.
        """
        table = TABLES[name]
        if not table.mutable:
            raise ValueError(f"{name} has no mutable columns")

        def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            new_values_df = updates_df.selectExpr(
                *table.key, f"struct({', '.join(table.mutable)}) AS _new"
            )
            assignments = {
                column: expr(f"if(_new IS NULL, {column}, _new.{column})")
                for column in table.mutable
            }
            return lookup_join(existing_df, new_values_df, table.key).withColumns(
                assignments
            )

        return self._rewrite(name, table.changes, changes_df, merge, batch)

    def clear(self, name: str) -> None:
        """Truncate the table, preserving its schema."""
        self.replace(name, create_literal_df(self.spark, [], TABLES[name].columns))

    def create_if_absent(self, name: str) -> None:
        if name not in self:
            self.clear(name)

    def compact(self, name: str, files: int | None = None) -> None:
        """Compact a table's source files and incremental writes into a single version with one key range per file."""
        self.replace(
            name, repartition_by_key_range(self._stored(name), TABLES[name], files)
        )

    def versions(self, name: str) -> list[Version]:
        """Return the versions that make up the table's current state, oldest first."""
        return (
            VersionStore(self.spark, self.folder(name)).current() if self.root else []
        )

    def has_batch(self, name: str, batch: str) -> bool:
        """Return whether a write with this batch name has ever been committed."""
        return VersionStore(self.spark, self.folder(name)).has_batch(batch)

    def publish(self, name: str, namespace: str, view: str) -> None:
        """Create a catalog view of the unmasked table, and register it to be refreshed after every write.

        The view reads the table's folders in place, so it also picks up source files that arrive later.
        """
        self._define_view(name, f"`{namespace}`.{view}")
        StoragePath(self.spark, self.folder(f"views/{name}/{namespace}.{view}")).touch()

    def folder(self, name: str) -> str:
        """Return the storage path for a table, export, model or streaming checkpoint."""
        if self.root is None:
            raise PermissionError(
                "this warehouse is read-only; give it a root folder to write to"
            )
        return f"{self.root.rstrip('/')}/{name}"

    def _write(
        self, name: str, df: DataFrame, kind: str, batch: str | None
    ) -> DataFrame:
        path = self._add_version(
            name, partial(write_files, df, TABLES[name]), kind, batch
        )
        return masked(
            TableSnapshot(self.spark, TABLES[name], None, [path], []).rows(),
            name,
            self.caller,
        )

    def _rewrite(
        self,
        name: str,
        changes_spec: TableSpec,
        changes_df: DataFrame,
        merge_fn: Callable[..., DataFrame],
        batch: str | None,
    ) -> DataFrame:
        """Materialize ``changes_df``, deduplicate to the greatest row per key, and merge it into the affected files."""

        def read_staged_changes(path: str) -> DataFrame:
            return self.spark.read.schema(changes_spec.columns).parquet(
                f"{path}/{_CHANGES_PATH}"
            )

        def write_version(path: str) -> None:
            changes_df.selectExpr(
                *changes_spec.casts(changes_spec.schema.names)
            ).write.parquet(f"{path}/{_CHANGES_PATH}")
            snapshot = self._layout(name)
            staged_df = read_staged_changes(path)
            files = snapshot.files_holding(staged_df)
            deduplicated_df = last_per_key(
                staged_df,
                changes_spec.key,
                [
                    column
                    for column in staged_df.columns
                    if column not in changes_spec.key
                ],
            )
            write_files(
                merge_fn(snapshot.rows_in(files), deduplicated_df), TABLES[name], path
            )
            snapshot.hand_over(files, path)

        return masked(
            read_staged_changes(self._add_version(name, write_version, REWRITE, batch)),
            name,
            self.caller,
        )

    def _add_version(
        self, name: str, write_fn: Callable[[str], None], kind: str, batch: str | None
    ) -> str:
        path = VersionStore(self.spark, self.folder(name)).publish(
            write_fn, kind, batch
        )
        for view_marker in StoragePath(
            self.spark, self.folder(f"views/{name}")
        ).children():
            view = "`{}`.{}".format(*view_marker.split("."))
            with _VIEW_LOCK:
                if self.spark.catalog.tableExists(
                    view
                ):  # an in-memory catalog does not survive a restart
                    self._define_view(name, view)
        return path

    def _layout(self, name: str) -> TableSnapshot:
        source = self._source_path(name) if self._in_source(name) else None
        return TableSnapshot.of(self.spark, TABLES[name], source, self.versions(name))

    def _stored(self, name: str, open_only: bool = False) -> DataFrame:
        snapshot = self._layout(name)
        if not (TABLES[name].derived or snapshot.source or snapshot.folders):
            raise FileNotFoundError(
                f"table {name} is neither in the source ({self.source}) nor under {self.root}"
            )
        return snapshot.rows(open_only)

    def _define_view(self, name: str, view: str) -> None:
        create_tagged_view(self.spark, view, name, self._layout(name).statement())

    def _source_path(self, name: str) -> str:
        return self.source_paths.get(name, f"{self.source}/{name}.parquet")

    def _in_source(self, name: str) -> bool:
        has_path = self.source is not None or name in self.source_paths
        return has_path and StoragePath(self.spark, self._source_path(name)).exists()
