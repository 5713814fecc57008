"""A Parquet table store with atomic multi-table commits.

Spark's plain Parquet writes are not atomic, so every write goes to a new folder, and a small manifest lists
the committed folders. A job that stops before writing its manifest has no visible effect. Nothing is ever
overwritten, and only erasure deletes folders, so readers are isolated from all other jobs. A store supports a
single writer at a time.

Large writes to a table with a layout are partitioned by user bucket or by date, so that a batch reads only the
partitions containing its keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from touchledger.operators.bloom import apply_bloom_filter
from touchledger.operators.skew import lookup_join
from touchledger.session import overriding, get_shuffle_partitions
from touchledger.sources.files import Folder, UniqueFolder
from touchledger.sources.scratch import materialize_if_large, new_scratch_path
from touchledger.sources.tables import is_small, get_row_group_bytes, create_local_df

_MAX_PARTS = 16
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 32
_PARTITION_COL = "partition_key"


class TableLayout(NamedTuple):
    """The SQL expression for a row's partition number, and the sort order within each partition."""

    partition: str
    order: Sequence[str]

    @classmethod
    def by_user(cls, spark: SparkSession) -> TableLayout:
        """Hash-partition by user, with as many buckets as the session has shuffle partitions."""
        return cls(
            f"pmod(xxhash64(user_id), {get_shuffle_partitions(spark)})", ("user_id",)
        )

    @classmethod
    def by_date(cls, date_expr: str, *order: str) -> TableLayout:
        """Partition by ``date_expr`` and sort each partition by ``order``."""
        return cls(f"unix_date({date_expr})", order)


class TablePart(NamedTuple):
    """One write to a table. If ``key_folder`` is set, it supersedes earlier rows with the keys stored there."""

    commit: int
    folder: str
    key_folder: str | None = None
    is_partitioned: bool = False


@dataclass(frozen=True)
class WriteResult:
    """The rows written to a store folder, and the part that describes the write."""

    rows: DataFrame
    part: TablePart


class Store:
    """A set of tables under one folder, with ``notes`` that track the progress of the jobs writing them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        on_commit: Callable[[], None] | None = None,
    ):
        """Open the store at ``path``, or a temporary store in scratch space if no path is given."""
        self.spark, self._on_commit = spark, on_commit
        self.path = Folder(spark, path or new_scratch_path(spark, "store")).path
        self._manifests = self._folder("_manifests")
        self._own_folders: dict[str, UniqueFolder] = {}
        latest_manifest = max(
            (name for name in self._manifests.names() if name.endswith(".json")),
            default=None,
        )
        self._restore(
            self._manifests.read_text(latest_manifest) if latest_manifest else "{}"
        )

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        """Return whether a store exists at ``path``."""
        return Folder(spark, f"{path}/_manifests").exists()

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _restore(self, manifest: str) -> None:
        state = json.loads(manifest)
        self.commits: int = state.get("commits", 0)
        self.notes: dict[str, str | int] = state.get("notes", {})
        self._keys: dict[str, list[str]] = state.get("keys", {})
        self._layouts = {
            table: TableLayout(*layout)
            for table, layout in state.get("layouts", {}).items()
        }
        self._schemas = {
            table: StructType.fromJson(schema)
            for table, schema in state.get("schemas", {}).items()
        }
        self._parts = {
            table: [TablePart(*part) for part in parts]
            for table, parts in state.get("parts", {}).items()
        }

    def _manifest(self) -> str:
        schemas = {table: schema.jsonValue() for table, schema in self._schemas.items()}
        table_metadata = {
            "keys": self._keys,
            "layouts": self._layouts,
            "schemas": schemas,
            "parts": self._parts,
        }
        return json.dumps(
            {"commits": self.commits, "notes": self.notes, **table_metadata}
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit the block's writes and changes to ``notes``. Each table may be written at most once."""
        previous_manifest = self._manifest()
        self.commits += 1
        try:
            yield
            self._manifests.create_text(f"{self.commits:012d}.json", self._manifest())
        except BaseException:
            self._restore(previous_manifest)
            raise
        if self._on_commit:
            self._on_commit()

    def __contains__(self, table: str) -> bool:
        return table in self._parts

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return list(self._parts)

    def parts(self, table: str) -> list[TablePart]:
        """Return the table's parts, oldest first."""
        return list(self._parts.get(table, []))

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return self._schemas[table]

    def key_schema(self, table: str) -> StructType:
        """Return the schema of the table's upsert key."""
        return StructType(
            [self._schemas[table][name] for name in self._keys.get(table, [])]
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the folders, adding a ``commit`` column derived from their paths."""
        read_schema = StructType(list(schema)).add("commit", "long")
        if not folders:
            return create_local_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).drop(
            "table", "write"
        )

    def _written_rows(
        self, table: str, parts: Sequence[TablePart], near: DataFrame | None = None
    ) -> DataFrame:
        """Read the parts. If ``near`` is given, collect its partition numbers to the driver for partition pruning."""
        schema = self._schemas[table]
        unpartitioned, partitioned = (
            [part.folder for part in parts if part.is_partitioned == flag]
            for flag in (False, True)
        )
        scans = (
            [self._scan(unpartitioned, schema)]
            if unpartitioned or not partitioned
            else []
        )
        if partitioned:
            df = self._scan(
                partitioned, StructType(list(schema)).add(_PARTITION_COL, "long")
            )
            if near is not None:
                partition_values = [
                    row[0]
                    for row in near.selectExpr(self._layouts[table].partition)
                    .distinct()
                    .collect()
                ]
                df = df.where(
                    col(_PARTITION_COL).isin(partition_values) | isnull(_PARTITION_COL)
                )
            scans.append(df.drop(_PARTITION_COL))
        return reduce(DataFrame.unionByName, scans)

    def _replaced_keys(
        self, table: str, parts: Sequence[TablePart]
    ) -> DataFrame | None:
        folders = [part.key_folder for part in parts if part.key_folder]
        key_schema = self.key_schema(table)
        return (
            self._scan(folders, key_schema).withColumnRenamed("commit", "replaced_in")
            if folders
            else None
        )

    def _unreplaced(
        self, table: str, df: DataFrame, replaced_keys: DataFrame | None
    ) -> DataFrame:
        if replaced_keys is not None:
            df = lookup_join(
                df,
                replaced_keys,
                self._keys[table],
                "left_anti",
                expr("commit < replaced_in"),
            )
        return df.drop("commit")

    def _rows(self, table: str, parts: Sequence[TablePart]) -> DataFrame:
        return self._unreplaced(
            table,
            self._written_rows(table, parts),
            self._replaced_keys(table, parts[1:]),
        )

    def read(self, table: str) -> DataFrame:
        """Return the table's current snapshot. Later writes do not affect the DataFrame."""
        return self._rows(table, self._parts[table])

    def matching(
        self,
        table: str,
        lookup_df: DataFrame,
        *key_cols: str,
        condition: Column | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on ``key_cols`` (null-safe) and the optional ``condition``.

        ``lookup_df`` should be materialized. Only the partitions containing its rows are read, or those of ``near``
        if given. The full table is never shuffled or probed: if ``lookup_df`` is too large to broadcast, the table
        is prefiltered with a Bloom filter.
        """
        parts = self._parts[table]
        df = self._written_rows(table, parts, lookup_df if near is None else near)
        replaced_keys = self._replaced_keys(table, parts[1:])
        if not is_small(lookup_df) or (
            replaced_keys is not None and not is_small(replaced_keys)
        ):
            df = materialize_if_large(apply_bloom_filter(df, lookup_df, key_cols))
        lookup_df = lookup_df.select(*key_cols) if condition is None else lookup_df
        return self._unreplaced(
            table,
            lookup_join(df, lookup_df, key_cols, "left_semi", condition),
            replaced_keys,
        )

    def history(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows plus any superseded versions still in the table's parts. No join is needed.

        If ``near`` is given, rows outside its partitions may be pruned.
        """
        return self._written_rows(table, self._parts[table], near).drop("commit")

    def lay_out(self, table: str, layout: TableLayout) -> None:
        """Set the partition layout for future large writes, unless the table already has one."""
        self._layouts.setdefault(table, layout)

    def new_folder(self, name: str) -> str:
        """Allocate a unique folder for this transaction and return its path relative to the store."""
        parent = f"table={name}/commit={self.commits}"
        unique_folder = UniqueFolder(self.spark, f"{self.path}/{parent}", "write=w")
        relative_path = f"{parent}/{unique_folder.name}"
        self._own_folders[relative_path] = unique_folder
        return relative_path

    def _write_partitions(
        self, df: DataFrame, path: str, layout: TableLayout, is_clustered: bool
    ) -> None:
        output_df = df.withColumn(_PARTITION_COL, expr(layout.partition))
        options = {
            "compression": "zstd",
            "parquet.block.size": get_row_group_bytes(self.spark),
        }
        if is_clustered:
            with overriding(
                self.spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
            ):
                output_df.write.options(**options).parquet(
                    path, partitionBy=_PARTITION_COL
                )
        else:
            # Rebalancing co-locates each partition's rows, but splits partitions that are oversized due to key skew.
            output_df = output_df.hint(
                "rebalance", _PARTITION_COL
            ).sortWithinPartitions(_PARTITION_COL, *layout.order)
            output_df.write.options(**options).parquet(path, partitionBy=_PARTITION_COL)

    def write(
        self, name: str, df: DataFrame, is_clustered: bool = False
    ) -> WriteResult:
        """Write ``df`` without adding it to a table, for example to stage the keys for :meth:`upsert`.

        To avoid small files, rows from small inputs stay unpartitioned until compaction.
        ``is_clustered`` means the rows come directly from the table's partitions and need no shuffle or sort.
        """
        layout = self._layouts.get(name)
        part = TablePart(
            self.commits,
            self.new_folder(name),
            is_partitioned=layout is not None and not is_small(df),
        )
        path = f"{self.path}/{part.folder}"
        if part.is_partitioned:
            self._write_partitions(df, path, layout, is_clustered)
        else:
            df.write.parquet(path)
        return WriteResult(
            self.spark.read.schema(df.schema).parquet(path, recursiveFileLookup=True),
            part,
        )

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. An existing table must have the same column names."""
        self._parts.setdefault(table, [])
        if set(self._schemas.setdefault(table, schema).names) != set(schema.names):
            raise ValueError(
                f"{self.path} holds {table} with other columns. Give each job a store of its own."
            )

    def replace(
        self, table: str, df: DataFrame, is_clustered: bool = False
    ) -> WriteResult:
        """Replace the table's contents with ``df``."""
        result = self.write(table, df, is_clustered)
        self._schemas[table], self._parts[table] = result.rows.schema, [result.part]
        return result

    def rewrite_without(
        self, table: str, delete_keys: DataFrame, *key_cols: str
    ) -> WriteResult:
        """Rewrite the table without the rows matching the materialized ``delete_keys`` on ``key_cols`` (null-safe).

        If the keys are small enough to broadcast, each task rewrites the files it reads without a shuffle.
        """
        replaced_keys = self._replaced_keys(table, self._parts[table][1:])
        is_clustered = is_small(delete_keys) and (
            replaced_keys is None or is_small(replaced_keys)
        )
        return self.replace(
            table,
            lookup_join(self.read(table), delete_keys, key_cols, "left_anti"),
            is_clustered,
        )

    def append(self, table: str, df: DataFrame) -> WriteResult:
        """Append ``df`` to the table, creating the table if it does not exist."""
        result = self.write(table, df)
        self.declare(table, result.rows.schema)
        self._parts[table].append(result.part)
        return result

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_cols: Sequence[str],
        replacing: WriteResult | None = None,
    ) -> WriteResult:
        """Upsert ``df``, replacing all rows that match on ``key_cols`` (null-safe). Existing data is not rewritten.

        If ``replacing`` is given, its keys select the rows to replace, so a key with no new rows is deleted.
        """
        if self._keys.setdefault(table, list(key_cols)) != list(key_cols):
            raise ValueError(
                f"The key of {table} is {self._keys[table]}, not {list(key_cols)}."
            )
        result = self.append(table, df)
        if len(self._parts[table]) > 1:
            keys_result = replacing or result
            if keys_result.part.is_partitioned:
                keys_result = self.write(
                    f"{table}_keys", keys_result.rows.select(*key_cols)
                )
            self._parts[table][-1] = result.part._replace(
                key_folder=keys_result.part.folder
            )
        return result

    def compact(self, max_parts: int = _MAX_PARTS) -> None:
        """Merge the newest parts of each table that has more than ``max_parts``.

        Older parts are skipped while each is larger than all later ones combined, so small batches never cause a
        large rewrite.
        """
        for table, parts in list(self._parts.items()):
            if len(parts) <= max_parts:
                continue
            sizes = [self._folder(part.folder).size() for part in parts]
            merge_start = 0
            while merge_start < max_parts - 1 and sizes[merge_start] > sum(
                sizes[merge_start + 1 :]
            ):
                merge_start += 1
            with self.transaction():
                merged_part = self.write(
                    table, self._rows(table, parts[merge_start:])
                ).part
                replaced_keys = (
                    self._replaced_keys(table, parts[merge_start:])
                    if merge_start
                    else None
                )
                if replaced_keys is not None:
                    keys_result = self.write(
                        f"{table}_keys", replaced_keys.drop("replaced_in").distinct()
                    )
                    merged_part = merged_part._replace(
                        key_folder=keys_result.part.folder
                    )
                self._parts[table] = [*parts[:merge_start], merged_part]

    def _used_folders(self) -> set[str]:
        parts = [part for table_parts in self._parts.values() for part in table_parts]
        return (
            {part.folder for part in parts}
            | {part.key_folder for part in parts}
            | set(self.notes.values())
        )

    def remove_own_unused(self) -> None:
        """Delete superseded or uncommitted writes, but only those made by this instance."""
        for folder in self._own_folders.keys() - self._used_folders():
            self._own_folders.pop(folder).remove()

    def unused_folders(self, except_of: Collection[str] = ()) -> list[str]:
        """List folders of superseded or uncommitted writes. A retention job may delete them while no job is running."""
        used_folders = self._used_folders()
        excluded_folders = {f"table={table}" for table in except_of}
        names = Folder(self.spark, self.path).names()
        folders = [
            name
            for name in names
            if name.startswith("table=") and name not in excluded_folders
        ]
        for _ in ("commit", "write"):
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder(parent).names()
            ]
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in used_folders
        ]
