"""Parquet file layout for data skipping, and tracking of a table's active files.

* Work queue tables are partitioned into open and closed rows, so consumers never read the historical files.
* Files are sorted by the primary lookup column and have a Bloom filter for every lookup column. A point lookup skips
  the row groups that lack its key, and reads only a page or so of a row group that has it. Sorting is done within
  partitions, so writes do not shuffle. Compaction does shuffle, to give each file its own key range.
* Changes are copy-on-write: the files containing the changed keys are rewritten into a new version, which records the
  files it supersedes. A read is therefore a plain scan, and every filter can be pushed down to it.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from watchfloor.functions.sql import create_literal_df, sql_string_list
from watchfloor.operators.joins import (
    lookup_join_null_safe,
    build_key_prefilter,
    filter_by_keys,
)
from watchfloor.sources.schemas import TableSpec
from watchfloor.sources.versions import REPLACE, StoragePath, Version

APPEND, REWRITE = "append", "rewrite"

# At this many keys, Parquet's largest Bloom filter (1 MB) has a false positive rate of about 0.1%.
ROW_GROUP_ROWS = 500_000

# Partition column for tables that define ``open_when``.
_IS_OPEN_COLUMN = "is_open"

# Manifest in a rewrite's folder. Lists the earlier folders still active, and superseded files in them and the source.
_SUCCESSION_FILE = "_succession.json"

_SOURCE_FILE_COLUMN = "_metadata.file_name"


def write_files(rows: DataFrame, table: TableSpec, path: str) -> None:
    """Write ``rows`` with the table's schema, partitioning, sort order and Bloom filters."""
    typed_df = rows.selectExpr(*table.casts(table.schema.names))
    partition_columns = []
    if table.open_when:
        typed_df = typed_df.selectExpr(
            "*", f"({table.open_when}) IS TRUE AS {_IS_OPEN_COLUMN}"
        )
        partition_columns = [_IS_OPEN_COLUMN]
    options = {
        f"parquet.bloom.filter.enabled#{column}": True for column in table.lookups
    }
    if table.lookups:
        typed_df = typed_df.sortWithinPartitions(*partition_columns, table.lookups[0])
        options |= {
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        }
    typed_df.write.options(**options).parquet(
        path, mode="append", partitionBy=partition_columns or None
    )


def repartition_by_key_range(
    rows: DataFrame, table: TableSpec, files: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` by lookup key into about ``files`` partitions, or a number based on the data size.

    A lookup then reads one file, and a change to adjacent keys rewrites one file. Rows are salted with a hash so that
    a hot key is spread over several normally sized files.
    """
    num_partitions_args = [files] if files else []
    if not table.lookups:
        return rows.hint("rebalance", *num_partitions_args)
    is_open = expr(f"({table.open_when or 'false'}) IS TRUE")
    return rows.repartitionByRange(
        *num_partitions_args, is_open, table.lookups[0], xxhash64(*rows.columns)
    )


@dataclass(frozen=True)
class TableSnapshot:
    """A point-in-time view of a table: its ``source`` and version ``folders``, excluding the ``rewritten`` files.

    Source files are identified by file name, and version files by their path starting at the version folder's name.
    """

    spark: SparkSession
    table: TableSpec
    source: str | None
    folders: Sequence[str]
    rewritten: Collection[str]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        table: TableSpec,
        source: str | None,
        versions: Sequence[Version],
    ) -> TableSnapshot:
        if unsupported_paths := [
            version.path
            for version in versions
            if version.kind not in (REPLACE, APPEND, REWRITE)
        ]:
            raise ValueError(
                f"{unsupported_paths[0]} has another format; compact the table with the release that wrote it"
            )
        is_replaced = any(version.kind == REPLACE for version in versions)
        rewritten = []
        if rewrites := [version for version in versions if version.kind == REWRITE]:
            manifest = json.loads(
                StoragePath(spark, f"{rewrites[-1].path}/{_SUCCESSION_FILE}").read()
            )
            active_folders = set(manifest["kept"])
            rewritten = manifest["rewritten"]
            versions = [
                version
                for version in versions
                if version.number >= rewrites[-1].number
                or _basename(version.path) in active_folders
            ]
        return cls(
            spark,
            table,
            None if is_replaced else source,
            [version.path for version in versions],
            rewritten,
        )

    def rows(self, open_only: bool = False) -> DataFrame:
        return self._scan(open_only, with_files=False)

    def rows_in(self, files: Sequence[str]) -> DataFrame:
        """Return the rows in ``files``. Spark prunes all other files from its listing without opening them."""
        return filter_by_keys(self._scan(), "_file", files).drop("_file")

    def files_holding(self, changes_df: DataFrame) -> list[str]:
        """Return the files containing the keys in ``changes_df``. Scans closed rows only if a key has no open row."""
        key = self.table.key
        keys_df = changes_df.select(*key)
        prefilter = build_key_prefilter(changes_df, key)
        for open_only in (True, False) if self.table.open_when else (False,):
            key_files_df = lookup_join_null_safe(
                keys_df, prefilter(self._scan(open_only)).select(*key, "_file"), key
            )
            files = {
                row[0] for row in key_files_df.select("_file").distinct().collect()
            }  # bounded by Spark's file listing
            if None not in files:
                break
        return sorted(files - {None})

    def hand_over(self, files: Collection[str], version_path: str) -> None:
        """Write a manifest to ``version_path`` marking ``files`` as superseded. Fully superseded folders are omitted."""
        superseded_files = {*self.rewritten, *files}
        affected_folders = {file.partition("/")[0] for file in files}
        folders = {_basename(path): path for path in self.folders}
        superseded_folders = {
            name
            for name in affected_folders & folders.keys()
            if superseded_files.issuperset(self._files_of(folders[name]))
        }
        manifest = {
            "kept": [name for name in folders if name not in superseded_folders],
            "rewritten": sorted(
                file
                for file in superseded_files
                if file.partition("/")[0] not in superseded_folders
            ),
        }
        StoragePath(self.spark, f"{version_path}/{_SUCCESSION_FILE}").write(
            json.dumps(manifest)
        )

    def statement(self) -> str:
        """Return view SQL equivalent to :meth:`rows`. It references folders, which Spark lists again on every query."""
        scan_specs = []
        if self.source:
            available_columns = self.spark.read.parquet(self.source).columns
            scan_specs.append(
                (
                    available_columns,
                    StoragePath(self.spark, self.source).absolute(),
                    _SOURCE_FILE_COLUMN,
                )
            )
        if self.folders:
            table_root = (
                StoragePath(self.spark, self.folders[0]).absolute().rpartition("/")[0]
            )
            pattern = (
                f"{table_root}/{{{','.join(map(_basename, self.folders))}}}"
                + f"/{_IS_OPEN_COLUMN}=*" * bool(self.table.open_when)
            )
            if StoragePath(self.spark, pattern).matches_any():
                scan_specs.append((self.table.schema.names, pattern, self._own_file))
        selects = (
            f"""SELECT {", ".join(self.table.casts(available_columns))} FROM parquet.`{path.replace("`", "``")}`
                WHERE {self._in_force(file_expr) or "true"}"""
            for available_columns, path, file_expr in scan_specs
        )
        return (
            " UNION ALL ".join(selects)
            or f"SELECT {', '.join(self.table.casts(()))} LIMIT 0"
        )

    @property
    def _own_file(self) -> str:
        return f"substring_index(_metadata.file_path, '/', {-3 if self.table.open_when else -2})"

    def _in_force(self, file_expr: str) -> str | None:
        superseded_files = [
            name
            for name in self.rewritten
            if ("/" in name) == (file_expr == self._own_file)
        ]
        return (
            f"{file_expr} NOT IN ({sql_string_list(superseded_files)})"
            if superseded_files
            else None
        )

    def _scan(self, open_only: bool = False, with_files: bool = True) -> DataFrame:
        def prepare_scan(
            rows: DataFrame, file_expr: str, open_predicate: str | None
        ) -> DataFrame:
            for condition in filter(
                None, (self._in_force(file_expr), open_only and open_predicate)
            ):
                rows = rows.where(condition)
            return rows.selectExpr("*", f"{file_expr} AS _file") if with_files else rows

        schema_ddl, scans = self.table.columns, []
        if self.source:
            scans.append(
                prepare_scan(
                    self.spark.read.schema(schema_ddl).parquet(self.source),
                    _SOURCE_FILE_COLUMN,
                    self.table.open_when,
                )
            )
        if self.folders and self.table.open_when:
            # Each version folder is a partition root, and Spark accepts multiple roots only with this option.
            reader = self.spark.read.schema(
                f"{schema_ddl}, {_IS_OPEN_COLUMN} boolean"
            ).option("ignoreInvalidPartitionPaths", True)
            scans.append(
                prepare_scan(
                    reader.parquet(*self.folders), self._own_file, _IS_OPEN_COLUMN
                ).drop(_IS_OPEN_COLUMN)
            )
        elif self.folders:
            scans.append(
                prepare_scan(
                    self.spark.read.schema(schema_ddl).parquet(*self.folders),
                    self._own_file,
                    None,
                )
            )
        if not scans:
            return create_literal_df(
                self.spark, [], schema_ddl + ", _file string" * with_files
            )
        return reduce(DataFrame.union, scans)

    def _files_of(self, folder: str) -> list[str]:
        partitions = (
            (f"/{_IS_OPEN_COLUMN}=true", f"/{_IS_OPEN_COLUMN}=false")
            if self.table.open_when
            else ("",)
        )
        return [
            f"{_basename(folder)}{partition}/{name}"
            for partition in partitions
            for name in StoragePath(self.spark, folder + partition).children()
            if name.endswith(".parquet")
        ]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
