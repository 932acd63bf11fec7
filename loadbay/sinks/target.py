"""The interface that load jobs require of a target table."""

from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class IdempotencyKey(NamedTuple):
    """Identifies a ``batch`` from a ``writer``, such as a stream, so it can be retried safely.

    A writer starts a batch only after the previous one is committed. Only the latest batch can be
    in doubt after a failure, so a table only needs to track the latest key per writer.
    """

    writer: str
    batch: str


class Target(Protocol):
    """An append-only table whose first columns, ``id`` and ``date_created``, are auto-generated.

    Implemented by ``CatalogTarget`` for Parquet and ``DatabaseTarget`` for relational databases.
    """

    @property
    def schema(self) -> StructType | None:
        """The table schema, or None if the table does not exist."""

    def provision(self, schema: StructType) -> None:
        """Create the table with the generated columns plus ``schema`` if it does not exist."""

    def has_load(self, load_key: IdempotencyKey) -> bool:
        """Return whether the batch identified by ``load_key`` has been committed."""

    def load(
        self,
        df: DataFrame,
        load_key: IdempotencyKey | None = None,
        load_time: datetime | None = None,
    ) -> int:
        """Append rows atomically, creating the table if needed, and return the number written.

        Columns are matched by lowercase name. The load is skipped if ``load_key`` is already
        committed, so a job can safely retry a load whose outcome is unknown.
        """

    def read(self) -> DataFrame:
        """Read all rows in the table."""
