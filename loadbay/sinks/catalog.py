"""Tables registered in the Spark catalog so they can be queried by name in SQL."""

from __future__ import annotations

import json
from contextlib import AbstractContextManager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadbay.functions.text import quoted
from loadbay.operators.conform import normalize_column_names, with_generated_columns
from loadbay.session import default_settings, get_file_listing_settings
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.sinks.versions import Partitioning, TableState
from loadbay.storage import SharedPath

DEFAULT_NAMESPACE = "mdm"


class Namespace:
    """A namespace in the session catalog whose tables are stored under ``warehouse/name``."""

    def __init__(self, warehouse: SharedPath, name: str = DEFAULT_NAMESPACE):
        self.spark = warehouse.spark
        self.name = _normalize_identifier(name)
        self.folder = warehouse / self.name

    def provision(self) -> None:
        """Create the namespace if it does not exist."""
        location = _sql_string_literal(self.folder)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
        )

    def table(self, name: str) -> CatalogTable:
        """Return a table that stores rows unchanged. It need not exist yet."""
        return CatalogTable(self, name)

    def target(self, name: str) -> CatalogTarget:
        """Return a table that adds a surrogate key and load timestamp. It need not exist yet."""
        return CatalogTarget(self, name)

    def register_stored_tables(self) -> None:
        """Register the tables in the namespace folder. A catalog with no metastore starts empty."""
        self.provision()
        for folder in self.folder.glob("[!_.]*"):
            table = self.table(folder.name)
            if (state := table.state()).schema is not None:
                table.register(state)

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def read(self, table_name: str) -> DataFrame:
        """Read any table in the namespace, including tables created by other tools."""
        return self.spark.table(f"{quoted(self.name)}.{quoted(table_name)}")


class CatalogTable(FolderTable):
    """A ``FolderTable`` with a catalog entry that always points at its current folders.

    The partition column is also visible in SQL, unless its name starts with '_'.
    """

    def __init__(self, namespace: Namespace, name: str):
        name = _normalize_identifier(name)
        super().__init__(namespace.folder / name)
        self.namespace = namespace
        self.identifier = f"{quoted(namespace.name)}.{quoted(name)}"
        self._entry: _CatalogEntry | None = None

    def provision(
        self, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        super().provision(schema, partitioning)
        if self._entry is None:
            self.register(self.state())

    def register(self, state: TableState) -> None:
        """Create or update the catalog entry, creating the namespace if needed."""
        is_hidden = state.partitioning and state.partitioning.name.startswith("_")
        partitioning = None if is_hidden else state.partitioning
        schema = state.schema_with(partitioning)
        paths = ",".join(map(self.versions.name_of, self.versions.folders(state)))
        desired = _CatalogEntry(
            str(self.root / (f"{{{paths}}}" if state.kept else paths)), schema.toDDL()
        )
        existing = self._entry or self._stored_entry()
        if existing and existing.columns != desired.columns:
            # The table is external, so dropping it does not delete the data files.
            self.spark.sql(f"DROP TABLE {self.identifier}")
            existing = None
        if existing is None:
            self.namespace.provision()
            # Column names come from input files, so avoid interpolating them into SQL.
            options = self.versions.read_options(partitioning)
            with default_settings(self.spark, get_file_listing_settings(self.spark)):
                self.spark.catalog.createTable(
                    self.identifier, desired.location, "parquet", schema, **options
                )
        elif existing.location != desired.location:
            location = _sql_string_literal(desired.location)
            self.spark.sql(f"ALTER TABLE {self.identifier} SET LOCATION {location}")
        else:
            self.spark.catalog.refreshTable(self.identifier)
        self._entry = desired

    def _stored_entry(self) -> _CatalogEntry | None:
        """Return the existing catalog entry, if any. Raise if an unrelated table has this name."""
        if not self.spark.catalog.tableExists(self.identifier):
            return None
        row = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
        ).first()
        metadata = json.loads(row[0])
        if metadata["type"] == "EXTERNAL":
            location = SharedPath(self.spark, metadata["location"])
            if str(location).startswith(f"{self.root}/"):
                schema_ddl = self.spark.table(self.identifier).schema.toDDL()
                return _CatalogEntry(str(location), schema_ddl)
        raise ValueError(f"{self.identifier} exists, but is not stored in {self.root}")

    def _change(
        self, base_state: TableState, version: int, load: int
    ) -> AbstractContextManager:
        self._entry = self._entry or self._stored_entry()
        return super()._change(base_state, version, load)

    def _changed(self, state: TableState) -> None:
        self.register(state)


class CatalogTarget(CatalogTable):
    """A catalog table that adds an increasing ``id`` and a ``date_created`` to every loaded row."""

    def provision(
        self, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        """Create the table with the generated columns plus ``schema`` if it does not exist."""
        generated_schema = (
            StructType().add("id", "long").add("date_created", "timestamp")
        )
        data_fields = [
            column for column in schema if column.name not in generated_schema.names
        ]
        super().provision(StructType([*generated_schema, *data_fields]), partitioning)

    def load(
        self,
        df: DataFrame,
        load_key: IdempotencyKey | None = None,
        load_time: datetime | None = None,
        *,
        order_by: str | None = None,
        widen: bool = False,
    ) -> int:
        """Append rows with IDs above all existing ones. With ``order_by``, IDs are consecutive."""
        state = self.state()
        keyed_df = with_generated_columns(
            normalize_column_names(df), state.last_id, load_time, order_by
        )
        return self._append(state, keyed_df, load_key, widen)


class _CatalogEntry(NamedTuple):
    location: str
    columns: str


def _normalize_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()) or name.startswith("_"):
        raise ValueError(
            f"expected a letter and then letters, digits or '_', not {name!r}"
        )
    return name.lower()


def _sql_string_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
