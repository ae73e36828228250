"""Data lake with one directory per layer, and tables and views registered in the Spark catalog."""

import logging
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property
from pathlib import PurePosixPath
from typing import Literal, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civiclake import storage
from civiclake.functions.quoting import literal, quote
from civiclake.operators.cleaning import nans_to_nulls
from civiclake.sources.versions import PARQUET, FileFormat, VersionedDataset

LoadMode = Literal["replace", "append", "fail"]
LOAD_MODES = get_args(LoadMode)

logger = logging.getLogger(__name__)

# An empty schema whose comment stores the root of the lake that owns the unprefixed schema names.
OWNER_SCHEMA = "civiclake"


class TableExistsError(RuntimeError):
    """Raised when a load in ``fail`` mode targets an existing table."""


def check_load_mode(mode: LoadMode, table: str, exists: bool) -> None:
    """Raise if the mode is unknown, or if it is ``fail`` and the table exists."""
    if mode not in LOAD_MODES:
        raise ValueError(f"Unknown load mode {mode!r}")
    if mode == "fail" and exists:
        raise TableExistsError(f"Table {table} already exists")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the form in which the lake stores it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def add_load_metadata(
    df: DataFrame, loaded_at: datetime, file_name: str | None = None
) -> DataFrame:
    """Add lineage columns: the source file's base name, if given, and a single load timestamp."""
    lineage_columns = (
        {"arquivo_origem": F.lit(PurePosixPath(file_name).name)} if file_name else {}
    )
    lineage_columns["data_carga"] = F.expr(f"TIMESTAMP_NTZ '{loaded_at.isoformat()}'")
    return df.withColumns(lineage_columns)


def prepare_for_load(
    df: DataFrame, loaded_at: datetime | None, file_name: str | None
) -> DataFrame:
    """Replace NaN with null and add the lineage columns that every load stores."""
    return add_load_metadata(nans_to_nulls(df), loaded_at or utc_now(), file_name)


@dataclass(frozen=True)
class TableMetadata:
    """Catalog comments for a table or view and for its columns, in column order."""

    summary: str
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Lake:
    """Storage for all job outputs, laid out as ``root/<layer>/<name>``.

    Each layer is also a catalog schema. Tables are external: the directories are the source of
    truth, and a session with an empty catalog can register them again.

    Unprefixed schema names, such as ``gold``, belong to the first ``lasting`` lake that publishes.
    Other lakes use prefixed names so they cannot affect its readers. A ``scratch`` lake uses the
    unprefixed names only while they have no owner, and a ``private`` lake never uses them.
    """

    spark: SparkSession
    root: str
    kind: Literal["lasting", "scratch", "private"] = "lasting"

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None = None, private: bool = False
    ) -> "Lake":
        """Return the lake at ``root``, or a new, empty one in the cluster's shared scratch space."""
        if root:
            return cls(spark, storage.qualify_path(spark, root))
        scratch_root = storage.qualify_path(
            spark, storage.new_scratch_path(spark, "lake")
        )
        return cls(spark, scratch_root, "private" if private else "scratch")

    def take_over_names(self) -> None:
        """Take ownership of the unprefixed schemas; later publishes repoint their tables and views."""
        # Ownership requires the root directory to exist, even if only views are published.
        storage.make_folder(self.spark, self.root)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {OWNER_SCHEMA}")
        self.spark.sql(f"COMMENT ON SCHEMA {OWNER_SCHEMA} IS {literal(self.root)}")
        vars(self).pop("_schema_prefix", None)

    def qualified(self, layer: str, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view in this lake."""
        return f"{quote(self._schema_prefix + layer)}.{quote(name)}"

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def folder(
        self,
        layer: str,
        name: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path(layer, name), schema, file_format)

    def obsolete_paths(self) -> list[str]:
        """List the superseded and incomplete versions of all datasets; the lake never deletes them."""
        dataset_paths = storage.glob(self.spark, self.path("*", "*"))
        datasets = (
            VersionedDataset(self.spark, dataset_path) for dataset_path in dataset_paths
        )
        return [path for dataset in datasets for path in dataset.obsolete_paths()]

    def has_table(self, layer: str, name: str) -> bool:
        return bool(self.folder(layer, name).current_paths())

    def scan(self, layer: str, name: str) -> DataFrame:
        """Read a published table or view by name."""
        return self.spark.table(self.qualified(layer, name))

    def publish_view(
        self, layer: str, name: str, query: str, metadata: TableMetadata | None = None
    ) -> None:
        """Create or replace a view from a query over published tables and views."""
        view_spec = self.qualified(layer, name)
        if self._claim_name(layer, name) == "TABLE":
            self.spark.sql(f"DROP TABLE {view_spec}")
        if metadata:
            columns = metadata.columns.items()
            columns_ddl = ", ".join(
                f"{quote(name)} COMMENT {literal(comment)}" for name, comment in columns
            )
            view_spec += f" {columns_ddl and f'({columns_ddl})'} COMMENT {literal(metadata.summary)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def publish_table(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        label: str = "",
        metadata: TableMetadata | None = None,
    ) -> DataFrame:
        """Replace a table and read it back; the catalog is updated only after the write completes."""
        location = self.folder(layer, name).replace(df, label)
        self.declare_table(layer, name, location, df.schema, metadata)
        return self.scan(layer, name)

    def declare_table(
        self,
        layer: str,
        name: str,
        location: str,
        schema: StructType | str,
        metadata: TableMetadata | None = None,
    ) -> None:
        """Register existing Parquet data as an external table, without copying it.

        Unless its schema or comments change, an existing table is repointed atomically, so it stays
        available to readers and keeps its comments.
        """
        schema = _with_column_comments(schema, metadata.columns if metadata else {})
        qualified_name = self.qualified(layer, name)
        path = storage.qualify_path(self.spark, location)
        existing_type = self._claim_name(layer, name)
        if existing_type == "TABLE" and self._is_declared_as(
            qualified_name, schema, metadata
        ):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {literal(path)}")
            return
        if existing_type:
            self.spark.sql(f"DROP {existing_type} {qualified_name}")
        table_comment = metadata and metadata.summary
        self.spark.catalog.createTable(
            qualified_name, path, "parquet", schema, table_comment
        )

    def reopen_table(self, layer: str, name: str) -> DataFrame:
        """Register and read a table written by an earlier run."""
        dataset = self.folder(layer, name)
        schema = dataset.read().schema
        self.declare_table(layer, name, dataset.current_paths()[-1], schema)
        return self.scan(layer, name)

    def append_to_table(
        self, layer: str, name: str, df: DataFrame, label: str = ""
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and read it back.

        Columns are matched by name, and missing ones become null. The files are staged and then
        moved in, so retrying an interrupted append with the same label completes it exactly once.
        """
        if not self.has_table(layer, name):
            self.folder(layer, name).replace(df.filter("false"))
        table_schema = self.reopen_table(layer, name).schema
        if unknown_columns := sorted(set(df.columns) - set(table_schema.names)):
            raise ValueError(
                f"Table {layer}.{name} has no columns {unknown_columns}; replace it instead"
            )
        missing_columns = {
            column: F.lit(None)
            for column in table_schema.names
            if column not in df.columns
        }
        staging_path = self.folder("appends", f"{layer}.{name}").append(
            df.withColumns(missing_columns).to(table_schema), label
        )
        location = self.folder(layer, name).current_paths()[-1]
        storage.move_files(self.spark, f"{staging_path}/part-*", location)
        self.spark.catalog.refreshTable(self.qualified(layer, name))
        return self.scan(layer, name)

    def load_table(
        self,
        name: str,
        df: DataFrame,
        mode: LoadMode = "replace",
        file_name: str | None = None,
        loaded_at: datetime | None = None,
    ) -> DataFrame:
        """Add lineage columns, write the rows to the raw layer, and read the table back."""
        check_load_mode(mode, f"raw.{name}", self.has_table("raw", name))
        write_table = self.append_to_table if mode == "append" else self.publish_table
        return write_table("raw", name, prepare_for_load(df, loaded_at, file_name))

    @cached_property
    def _schema_prefix(self) -> str:
        has_owner_schema = self.spark.catalog.databaseExists(OWNER_SCHEMA)
        owner_root = (
            has_owner_schema
            and self.spark.catalog.getDatabase(OWNER_SCHEMA).description
        )
        if owner_root == self.root:
            return ""
        if self.kind != "private" and not (
            owner_root and storage.exists(self.spark, owner_root)
        ):
            if self.kind == "lasting":
                self.take_over_names()
            return ""
        prefix = f"lake_{zlib.crc32(self.root.encode()):08x}_"
        logger.info("The lake at %s publishes in the schemas %s*", self.root, prefix)
        return prefix

    def _claim_name(self, layer: str, name: str) -> Literal["TABLE", "VIEW"] | None:
        """Return the type of the catalog object with this name, or None if there is none.

        Creates the layer's schema if needed, and raises if the object is a managed table.
        """
        qualified_name = self.qualified(layer, name)
        if not self.spark.catalog.tableExists(qualified_name):
            schema_name = quote(self._schema_prefix + layer)
            location = literal(self.path(layer))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {location}"
            )
            return None
        table_type = self.spark.catalog.getTable(qualified_name).tableType
        if table_type == "MANAGED":
            raise TableExistsError(
                f"{qualified_name} is a managed table; dropping it would lose data"
            )
        return "VIEW" if table_type == "VIEW" else "TABLE"

    def _is_declared_as(
        self, table: str, schema: StructType, metadata: TableMetadata | None
    ) -> bool:
        try:
            catalog_schema = self.spark.table(table).schema
        except AnalysisException:
            # The table's data files no longer exist.
            return False
        if catalog_schema.simpleString() != schema.simpleString():
            return False
        return not metadata or (
            [column.metadata for column in catalog_schema]
            == [column.metadata for column in schema]
            and self.spark.catalog.getTable(table).description == metadata.summary
        )


def _with_column_comments(
    schema: StructType | str, comments: Mapping[str, str]
) -> StructType:
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_metadata = {name: {"comment": comment} for name, comment in comments.items()}
    return StructType(
        [
            StructField(c.name, c.dataType, True, column_metadata.get(c.name))
            for c in columns
        ]
    )
