"""Isolated output locations for each run of a named query."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loadbay.jobs.topic_load import MessageLoader, ScheduledConsumer
from loadbay.schemas import CONTACT_TABLE
from loadbay.sinks.catalog import DEFAULT_NAMESPACE, CatalogTarget, Namespace
from loadbay.sinks.database import DatabaseTarget
from loadbay.sinks.jdbc import Database
from loadbay.sources.datasets import read_table
from loadbay.sources.topics import Topic
from loadbay.storage import SharedPath, new_run_folder, unique_name
from loadbay.streaming.runner import StreamRunner

# The day after the recorded data ends. A fixed load time keeps results reproducible.
LOAD_TIME = datetime(2024, 4, 2, tzinfo=UTC)

# Spark config key for the named queries' JDBC URL. All executors must be able to reach it.
DATABASE_SETTING = "spark.loadbay.jdbcUrl"


@dataclass(frozen=True)
class Workspace:
    """A new folder below ``spark.checkpoint.dir`` and a new namespace, for one run of a query."""

    folder: SharedPath
    namespace: Namespace

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> "Workspace":
        folder = new_run_folder(spark, label)
        return cls(folder, Namespace(folder, f"{DEFAULT_NAMESPACE}_{unique_name()}"))

    def copy_of(self, data_dir: str, table_name: str) -> CatalogTarget:
        """Create a target seeded with the rows and keys of the recorded table ``table_name``."""
        target = self.namespace.target(table_name)
        target.append(read_table(self.folder.spark, data_dir, table_name))
        return target

    def database_target(self, table_name: str) -> DatabaseTarget:
        """Return a target in a new schema of the configured database, or else an embedded one."""
        spark = self.folder.spark
        if jdbc_url := spark.conf.get(DATABASE_SETTING, None):
            return DatabaseTarget(
                Database(spark, jdbc_url), self.namespace.name, table_name
            )
        embedded_db = Database.embedded(self.folder / "database")
        return DatabaseTarget(embedded_db, DEFAULT_NAMESPACE, table_name)

    def contact_loader(
        self, table_name: str = CONTACT_TABLE, extra_columns: tuple[str, ...] = ()
    ) -> MessageLoader:
        quarantine = self.namespace.table(f"{table_name}_quarantine")
        return MessageLoader(
            self.namespace.target(table_name), quarantine, kept=extra_columns
        )

    def consumer(
        self, topic: Topic, group: str = CONTACT_TABLE, **settings
    ) -> ScheduledConsumer:
        """Create a consumer with per-``group`` tables and offsets, using only persisted state."""
        state_dir = self.folder / f"consumers/{group}"
        return ScheduledConsumer(
            topic, self.contact_loader(group), state_dir, **settings
        )

    def runner(self, name: str = "stream") -> StreamRunner:
        """Create a runner that processes all available input. Reuse ``name`` to resume a stream."""
        return StreamRunner(self.folder / name, interval=None)
