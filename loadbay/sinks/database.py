"""Target tables in a relational database."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from operator import itemgetter

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.text import quoted
from loadbay.operators.conform import align_columns, normalize_column_names
from loadbay.schemas import GENERATED_COLUMNS
from loadbay.sinks.jdbc import Database, Transaction, sql_name
from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import unique_name

_MAX_STAGING_ATTEMPTS = 3
# Loaded column names are lowercase, so this name cannot collide with them.
_TASK_MARKER_COLUMN = "STAGING_TASK"
_LEDGER_COLUMNS = (
    '"writer" varchar(1000), "batch" varchar(200), PRIMARY KEY ("writer", "batch")'
)

log = logging.getLogger(__name__)


class _DuplicateTaskCommitError(Exception):
    """A task was lost just after committing, and its retry staged duplicate rows."""


class DatabaseTarget:
    """A database table that is created on demand and generates ``id`` and ``date_created``.

    Spark tasks commit independently, so they write to a staging table. A single transaction then
    copies the rows to the target and records the idempotency key in the ledger ``<table>_loads``.

    With ``direct``, loads without a key skip the staging table. This avoids the extra copy, but a
    failed load may leave partial data and a retried task may insert duplicates.
    """

    def __init__(
        self,
        database: Database,
        schema_name: str,
        table_name: str,
        direct: bool = False,
    ):
        self.database = database
        self.direct = direct
        self.schema_name = schema_name.lower()
        self.table_name = table_name.lower()
        self.identifier = self._qualified(self.table_name)
        self._ledger_name = f"{self.table_name}_loads"
        self._ledger = self._qualified(self._ledger_name)
        self._schema: StructType | None = None
        self._provisioned = False

    @property
    def schema(self) -> StructType | None:
        """The table schema, or None if the table does not exist."""
        if self._schema is None and self.table_name in self.database.table_names(
            self.schema_name
        ):
            self._schema = self._reader().load().schema
        return self._schema

    def create_statement(self, schema: StructType) -> str:
        return (
            f"CREATE TABLE {self.identifier} ("
            '"id" bigint GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, '
            '"date_created" timestamp DEFAULT CURRENT_TIMESTAMP, '
            f"{self.database.column_definitions(schema)})"
        )

    def provision(self, schema: StructType) -> None:
        """Create the database schema, the table and its ledger if they do not exist."""
        if self._provisioned:
            return
        data_schema = StructType(
            [column for column in schema if column.name not in GENERATED_COLUMNS]
        )
        with self.database.transaction() as transaction:
            if self.schema_name not in transaction.schema_names():
                transaction.execute(f"CREATE SCHEMA {sql_name(self.schema_name)}")
            existing_tables = transaction.table_names(self.schema_name)
            if self.table_name not in existing_tables:
                transaction.execute(self.create_statement(data_schema))
            if self._ledger_name not in existing_tables:
                transaction.execute(f"CREATE TABLE {self._ledger} ({_LEDGER_COLUMNS})")
        self._provisioned = True

    def has_load(self, load_key: IdempotencyKey) -> bool:
        """Return whether the batch identified by ``load_key`` has been committed."""
        query = (
            f'SELECT count(*) FROM {self._ledger} WHERE "writer" = ? AND "batch" = ?'
        )
        with self.database.transaction() as transaction:
            if self._ledger_name not in transaction.table_names(self.schema_name):
                return False
            return transaction.first_row(query, *load_key)[0] > 0

    def load(
        self,
        df: DataFrame,
        load_key: IdempotencyKey | None = None,
        load_time: datetime | None = None,
    ) -> int:
        """Append rows atomically, skipping the load if ``load_key`` is already committed."""
        df = normalize_column_names(df)
        if load_time is not None:
            df = df.withColumn("date_created", F.lit(load_time))
        return self._insert(df, load_key)

    def restore(self, df: DataFrame) -> int:
        """Insert rows with explicit ``id`` values. Later loads generate IDs above the maximum."""
        return self._insert(df, load_key=None)

    def read(self) -> DataFrame:
        """Read all rows over parallel JDBC connections, partitioned by ``id`` range."""
        with self.database.transaction() as transaction:
            min_id, max_id = self._key_bounds(transaction)
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        return self._reader().options(**partition_options).load()

    def _insert(self, df: DataFrame, load_key: IdempotencyKey | None) -> int:
        self.provision(df.schema)
        if load_key is not None and self.has_load(load_key):
            return 0
        insert_schema = StructType(
            [column for column in self.schema if column.name in df.columns]
        )
        df = align_columns(df, insert_schema)
        if not self.database.dialect.has_nan_and_infinity:
            df = _nullify_non_finite(df)
        if self.direct and load_key is None and "id" not in insert_schema.names:
            self._send(df, self.identifier)
            return df.count()
        df = df.withColumn(_TASK_MARKER_COLUMN, _task_marker())
        for _ in range(_MAX_STAGING_ATTEMPTS):
            with suppress(_DuplicateTaskCommitError), self._staging_table(
                df.schema
            ) as staging:
                self._send(df, staging)
                return self._take_over(staging, insert_schema.names, load_key)
        raise RuntimeError(
            f"tasks kept committing twice; nothing was added to {self.identifier}"
        )

    @contextmanager
    def _staging_table(self, schema: StructType) -> Iterator[str]:
        name = self._qualified(f"staging_{unique_name()}")
        columns_ddl = self.database.column_definitions(schema)
        with self.database.transaction() as transaction:
            transaction.execute(f"CREATE TABLE {name} ({columns_ddl})")
            if self.database.staging_tuning:
                transaction.execute(
                    f"ALTER TABLE {name} {self.database.staging_tuning}"
                )
        try:
            yield name
        finally:
            with self.database.transaction() as transaction:
                transaction.execute(f"DROP TABLE {name}")

    def _send(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(**self.database.options(table)).mode(
            "append"
        ).save()

    def _take_over(
        self, staging: str, columns: list[str], load_key: IdempotencyKey | None
    ) -> int:
        column_list = ", ".join(map(sql_name, columns))
        marker = sql_name(_TASK_MARKER_COLUMN)
        with self.database.transaction() as transaction:
            if load_key is not None:
                transaction.execute(
                    f"INSERT INTO {self._ledger} VALUES (?, ?)", *load_key
                )
            row_count = transaction.execute(
                f"INSERT INTO {self.identifier} ({column_list}) SELECT {column_list} FROM {staging}"
            )
            # Check for duplicate commits after the copy, since a zombie task may still be running.
            commit_count, task_count = transaction.first_row(
                f"SELECT count({marker}), count(DISTINCT {marker}) FROM {staging}"
            )
            if commit_count != task_count:
                raise _DuplicateTaskCommitError
            if "id" in columns:
                next_id = self._key_bounds(transaction)[1] + 1
                transaction.execute(
                    f'ALTER TABLE {self.identifier} ALTER COLUMN "id" RESTART WITH {next_id}'
                )
        log.info("appended %d rows to %s", row_count, self.identifier)
        return row_count

    def _key_bounds(self, transaction: Transaction) -> list[int]:
        """Return the minimum and maximum ``id``, queried separately so each is an index lookup."""
        return [
            transaction.first_row(f'SELECT {aggregate}("id") FROM {self.identifier}')[0]
            or 0
            for aggregate in ("min", "max")
        ]

    def _reader(self) -> DataFrameReader:
        options = self.database.options(self.identifier)
        return self.database.spark.read.format("jdbc").options(**options)

    def _qualified(self, table_name: str) -> str:
        return f"{sql_name(self.schema_name)}.{sql_name(table_name)}"


def _task_marker() -> Column:
    """Return the partition ID for the first row of each task, and null for all other rows."""
    # The lower 33 bits of this ID hold the row number within the partition.
    return F.expr(
        "IF(monotonically_increasing_id() % (1L << 33) = 0, spark_partition_id(), NULL)"
    )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    float_cols = {
        name: F.col(quoted(name))
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    # Spark treats NaN as greater than infinity, so this comparison excludes both.
    finite_cols = {
        name: F.when(F.abs(col) < float("inf"), col) for name, col in float_cols.items()
    }
    if float_cols:
        nullified_counts = df.agg(
            *(
                F.count(float_cols[name]) - F.count(finite_cols[name])
                for name in float_cols
            )
        ).first()
        for name, count in filter(itemgetter(1), zip(float_cols, nullified_counts)):
            log.warning(
                "%d values of %s are NaN or infinite, and are stored as null",
                count,
                name,
            )
    return df.withColumns(finite_cols)
