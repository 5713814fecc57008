"""Publish views and stored tables to the Spark catalog, with one namespace per layer."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchledger.functions.columns import string_literals_sql
from touchledger.sources.files import Folder
from touchledger.sources.glossary import COLUMN_DESCRIPTIONS, add_column_comments
from touchledger.sources.store import TablePart, Store

RAW = "raw"
STAGING = "staging"
MARTS = "marts"

_PARTS = "parts"
_OWNER_PROPERTY = "touchledger.warehouse"


@dataclass(frozen=True)
class Publication:
    """Catalog entry for a stored ``table``, with an optional projection (``columns``) and filter (``condition``)."""

    table: str
    layer: str
    name: str
    description: str
    columns: tuple[str, ...] = ()
    condition: str = "true"


class Warehouse:
    """A store whose tables are registered in the catalog as ``<layer>.<table>``.

    Without a ``path`` the warehouse is temporary: files go to scratch space and namespaces get a unique prefix. Every
    catalog entry records the warehouse that owns it, and no other warehouse will read, alter or drop it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, prefix: str = ""):
        self.spark = spark
        self.store = Store(spark, path, on_commit=self._republish)
        self.prefix = prefix if path else f"trial_{uuid.uuid4().hex[:8]}_"
        self._followed: dict[Publication, list[TablePart] | None] = {}

    @classmethod
    def of(cls, spark: SparkSession, warehouse: Warehouse | str | None) -> Warehouse:
        """Return an existing instance as is, open the warehouse at a path, or create a temporary one for None."""
        return warehouse if isinstance(warehouse, Warehouse) else cls(spark, warehouse)

    def name(self, layer: str, table: str) -> str:
        """Return the table's qualified catalog name."""
        return f"`{self.prefix}{layer}`.`{table}`"

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a published table or view."""
        return self.spark.table(self.name(layer, table))

    def _labels(self, description: str) -> str:
        return f"COMMENT {string_literals_sql(description)} TBLPROPERTIES ({string_literals_sql(_OWNER_PROPERTY)} = {string_literals_sql(self.store.path)})"

    def _claim(
        self, layer: str, table: str, table_type: str, columns: list[str] | None = None
    ) -> bool:
        """Check that the name is unused or owned by this warehouse, and return whether its entry can be reused.

        An entry with a different type or columns is dropped. Only views and external tables are ever created, so
        dropping one deletes no data files.
        """
        qualified_name = self.name(layer, table)
        if not self.spark.catalog.tableExists(qualified_name):
            location = string_literals_sql(f"{self.store.path}/_layers/{layer}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{self.prefix}{layer}` LOCATION {location}"
            )
            return False
        self.check_names(layer, table)
        existing_type = self.spark.catalog.getTable(qualified_name).tableType
        if existing_type == table_type and (
            columns is None or self.spark.table(qualified_name).columns == columns
        ):
            return True
        self.spark.sql(
            f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {qualified_name}"
        )
        return False

    def check_names(self, layer: str, *tables: str) -> None:
        """Fail fast with ``ValueError`` if any of the tables exists and is not owned by this warehouse."""
        for name in (self.name(layer, table) for table in tables):
            if not self.spark.catalog.tableExists(name):
                continue
            if (
                self.spark.sql(
                    f"SHOW TBLPROPERTIES {name} ({string_literals_sql(_OWNER_PROPERTY)})"
                )
                .collect()[0]
                .value
                != self.store.path
            ):
                raise ValueError(
                    f"{name} is another table. Drop it, or give the warehouse another prefix."
                )

    def publish_view(
        self, layer: str, view: str, query: str, description: str
    ) -> DataFrame:
        """Create or replace a view."""
        column_names = self.spark.sql(query).columns
        self._claim(layer, view, "VIEW")
        columns_sql = ", ".join(
            f"{name} COMMENT {string_literals_sql(COLUMN_DESCRIPTIONS.get(name, ''))}"
            for name in column_names
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, view)} ({columns_sql}) {self._labels(description)} AS {query}"
        )
        return self.table(layer, view)

    def publish_files(
        self,
        layer: str,
        table: str,
        path: str,
        schema: StructType,
        description: str,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Create an external table or update its location. Readers see either the old files or the new ones."""
        qualified_name = self.name(layer, table)
        location = Folder(self.spark, path).path
        if self._claim(layer, table, "EXTERNAL", schema.names):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {string_literals_sql(location)}"
            )
            return
        # Disable partition discovery for store directories: their partitions are physical layout, not table columns.
        options = {
            "recursiveFileLookup": location.startswith(f"{self.store.path}/table="),
            **(options or {}),
        }
        options_sql = ", ".join(
            f"{option} = {string_literals_sql(str(value))}"
            for option, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({add_column_comments(schema).toDDL()}) USING {file_format} OPTIONS ({options_sql})"
            f" {self._labels(description)} LOCATION {string_literals_sql(location)}"
        )

    def publish_rebuilt(self, layer: str, table: str, description: str) -> DataFrame:
        """Publish a stored table under its own name and return it."""
        self.publish(Publication(table, layer, table, description))
        return self.table(layer, table)

    def save(
        self, layer: str, table: str, df: DataFrame, description: str
    ) -> DataFrame:
        """Overwrite a table with ``df`` and publish it."""
        with self.store.transaction():
            self.store.replace(table, df)
        return self.publish_rebuilt(layer, table, description)

    def publish_appended(self, layer: str, table: str, description: str) -> None:
        """Publish an append-only table, registering each committed write as a ``load_no`` partition."""
        qualified_name = self.name(layer, table)
        root = self.store.path
        schema = add_column_comments(self.store.schema(table)).add("load_no", "long")
        if not self._claim(layer, table, "EXTERNAL", schema.names):
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet PARTITIONED BY (load_no)"
                f" {self._labels(description)} LOCATION {string_literals_sql(f'{root}/table={table}')}"
            )
        partition_specs = [
            f"PARTITION (load_no = {part.commit}) LOCATION {string_literals_sql(f'{root}/{part.folder}')}"
            for part in self.store.parts(table)
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def _part_names(self, table: str) -> set[str]:
        namespace = f"`{self.prefix}{_PARTS}`"
        if not self.spark.catalog.databaseExists(namespace):
            return set()
        return {
            row.tableName
            for row in self.spark.sql(
                f"SHOW TABLES IN {namespace} LIKE '{table}__*'"
            ).collect()
        }

    def publish(self, publication: Publication) -> None:
        """Publish the current snapshot of a stored table.

        A single-part table with no filter or projection becomes an external table. Anything else becomes a view that
        unions one external table per part and excludes rows superseded by later parts.
        """
        table, store = publication.table, self.store
        target = (publication.layer, publication.name)
        parts = store.parts(table)
        schema = store.schema(table)
        if (
            len(parts) == 1
            and publication.condition == "true"
            and publication.columns in ((), tuple(schema.names))
        ):
            self.publish_files(
                *target,
                f"{store.path}/{parts[0].folder}",
                schema,
                publication.description,
            )
            return
        stale_parts = self._part_names(table)

        def publish_and_union_parts(
            kind: str, folders: dict[int, str], part_schema: StructType
        ) -> str:
            for commit, folder in folders.items():
                if (part_name := f"{table}__{kind}_{commit}") in stale_parts:
                    stale_parts.remove(part_name)
                else:
                    self.publish_files(
                        _PARTS,
                        part_name,
                        f"{store.path}/{folder}",
                        part_schema,
                        f"Read through {target[1]}",
                    )
            return " UNION ALL ".join(
                f"SELECT *, {commit} AS commit FROM {self.name(_PARTS, f'{table}__{kind}_{commit}')}"
                for commit in folders
            )

        rows_sql = publish_and_union_parts(
            "rows", {part.commit: part.folder for part in parts}, schema
        )
        query = f"SELECT {', '.join(publication.columns or schema.names)} FROM ({rows_sql}) AS stored"
        if key_folders := {
            part.commit: part.key_folder for part in parts[1:] if part.key_folder
        }:
            key_schema = store.key_schema(table)
            join_condition = " AND ".join(
                f"stored.{name} <=> later.{name}" for name in key_schema.names
            )
            query += f" ANTI JOIN ({publish_and_union_parts('keys', key_folders, key_schema)}) AS later"
            query += f" ON {join_condition} AND stored.commit < later.commit"
        self.publish_view(
            *target, f"{query} WHERE {publication.condition}", publication.description
        )
        for part_name in stale_parts:
            self.check_names(_PARTS, part_name)
            self.spark.sql(f"DROP TABLE {self.name(_PARTS, part_name)}")

    def follow(self, *publications: Publication) -> None:
        """Publish tables as soon as they exist, and republish after every commit that changes them."""
        for publication in publications:
            self.check_names(publication.layer, publication.name)
            self._followed.setdefault(publication)
        self._republish()

    def _republish(self) -> None:
        for publication, published_parts in self._followed.items():
            if (
                publication.table in self.store
                and self.store.parts(publication.table) != published_parts
            ):
                self.publish(publication)
                self._followed[publication] = self.store.parts(publication.table)


def job_store(
    spark: SparkSession,
    store_dir: str | None,
    warehouse: Warehouse | str | None,
    *publications: Publication,
) -> Store:
    """Return a job's output store: a standalone one, or a warehouse's, which republishes its tables on commit."""
    if warehouse is None:
        return Store(spark, store_dir)
    if store_dir is not None:
        raise ValueError("Give a store_dir or a warehouse, not both.")
    warehouse = Warehouse.of(spark, warehouse)
    warehouse.follow(*publications)
    return warehouse.store
