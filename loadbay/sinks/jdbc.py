"""JDBC database access for DDL, metadata and transactions. Spark handles the data transfer."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadbay.operators.conform import SINK_TYPES, ColumnError
from loadbay.storage import SharedPath, unique_name

# Stored unchanged for callers that skip the sink's type mapping, e.g. for message offsets.
_PRESERVED_TYPES = {"bigint": "bigint", "boolean": "boolean", "date": "date"}


@dataclass(frozen=True)
class Dialect:
    """Database-specific types, capabilities and connection properties."""

    text_type: str
    compares_text: bool
    has_nan_and_infinity: bool
    properties: Mapping[str, str] = field(default_factory=dict)


_DIALECTS = {
    "postgresql": Dialect(
        text_type="text",
        compares_text=True,
        has_nan_and_infinity=True,
        # Without this, the JDBC driver sends each row of a batch as a separate statement.
        properties={"reWriteBatchedInserts": "true"},
    ),
    "derby": Dialect(text_type="clob", compares_text=False, has_nan_and_infinity=False),
}

_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.language.sequence.preallocator": 100_000,
    "derby.storage.logBufferSize": 2**20,
    "derby.storage.checkpointInterval": 128 * 2**20,
}


def sql_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any embedded double quotes."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """Connection settings for both direct SQL and Spark I/O. Credentials go in ``properties``.

    ``staging_tuning`` is an ``ALTER TABLE`` action for each staging table, e.g. to set a tablespace.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000
    staging_tuning: str = ""

    @classmethod
    def embedded(cls, folder: SharedPath) -> Database:
        """Open or create an embedded Derby database for local testing.

        Executors in other processes cannot connect to it. Derby can only persist to a mounted file
        system, so other locations fall back to an in-memory database.
        """
        system_properties = folder.spark._jvm.java.lang.System.getProperties()
        for name, value in _DERBY_SETTINGS.items():
            system_properties.putIfAbsent(name, str(value))
        scheme, _, path = str(folder).partition(":")
        location = path if scheme == "file" else f"memory:{unique_name()}"
        if scheme != "file":
            warnings.warn(
                f"Derby cannot use {folder} and keeps its tables in memory",
                stacklevel=2,
            )
        # In Derby, serializing writers with a table lock is faster than row-level locking.
        url = f"jdbc:derby:{location};create=true"
        database = cls(
            folder.spark, url, batch_size=1000, staging_tuning="LOCKSIZE TABLE"
        )
        with database.transaction() as transaction:
            transaction.execute(
                "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
            )
        return database

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in _DIALECTS:
            raise ValueError(
                f"supported databases are {sorted(_DIALECTS)}, not {subprotocol!r}"
            )
        return _DIALECTS[subprotocol]

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC reader and writer options for ``table``."""
        return {
            **self.dialect.properties,
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "batchsize": str(self.batch_size),
            "fetchsize": str(self.batch_size),
            "numPartitions": str(self.max_connections),
            "pushDownPredicate": str(self.dialect.compares_text).lower(),
        }

    def column_definitions(self, schema: StructType) -> str:
        """Return the column definitions for a ``CREATE TABLE`` statement."""
        sql_types = {**SINK_TYPES, **_PRESERVED_TYPES, "string": self.dialect.text_type}
        dtypes = {column.name: column.dataType.simpleString() for column in schema}
        if unsupported := [
            name for name, dtype in dtypes.items() if dtype not in sql_types
        ]:
            raise ColumnError(
                f"the database has no type for {unsupported}; apply to_sink_types first"
            )
        return ", ".join(
            f"{sql_name(name)} {sql_types[dtype]}" for name, dtype in dtypes.items()
        )

    def table_names(self, schema_name: str) -> list[str]:
        with self.transaction() as transaction:
            return transaction.table_names(schema_name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class Transaction:
    """Runs statements that Spark's JDBC source cannot issue. Not used for data transfer."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *params: str) -> int:
        """Execute a parameterized statement and return the number of affected rows."""
        with closing(self._prepare(sql, params)) as statement:
            return statement.executeLargeUpdate()

    def first_row(self, sql: str, *params: str) -> list:
        with closing(self._prepare(sql, params)) as statement:
            result = statement.executeQuery()
            result.next()
            return [
                result.getObject(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def schema_names(self) -> list[str]:
        result = self._connection.getMetaData().getSchemas()
        return [name for (name,) in _texts(result, "TABLE_SCHEM")]

    def table_names(self, schema_name: str) -> list[str]:
        result = self._connection.getMetaData().getTables(None, schema_name, "%", None)
        # JDBC treats the schema name as a pattern where '_' is a wildcard, so filter by exact match.
        tables = _texts(result, "TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE")
        return sorted(
            name
            for schema, name, table_type in tables
            if schema == schema_name and "TABLE" in (table_type or "")
        )

    def _prepare(self, sql: str, params: tuple[str, ...]):
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        return statement


def _texts(result, *columns: str) -> Iterator[tuple[str, ...]]:
    with closing(result):
        while result.next():
            yield tuple(result.getString(column) for column in columns)
