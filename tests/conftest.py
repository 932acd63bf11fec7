import os
import re
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from loadbay.session import build_session
from loadbay.sinks.catalog import Namespace
from loadbay.sinks.folder import FolderTable
from loadbay.storage import SharedPath, unique_name
from tests.odd_rows import copy_with_edge_cases


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a half-hour UTC offset with DST to check that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("loadbay-tests", settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the test dataset, at a scale factor large enough to be meaningful."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the recorded tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data_dir(data_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the test dataset with valid edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_cases(Path(data_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path)


@pytest.fixture
def namespace(folder) -> Namespace:
    return Namespace(folder / "warehouse", f"test_{unique_name()}")


@pytest.fixture
def configure(spark, request):
    """Override a Spark config for one test. Only for configs the session leaves at the default."""

    def set_conf(name: str, value: object) -> None:
        request.addfinalizer(lambda: spark.conf.unset(name))
        spark.conf.set(name, str(value))

    return set_conf


@pytest.fixture
def scans_of(spark, monkeypatch, configure):
    """Count file scans under a path in the writes and actions run since the previous count."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    scans = []

    def patch_action(cls, action: str, get_df=lambda df: df) -> None:
        original_method = getattr(cls, action)

        def record_scans(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            # Deduplicate scans: a cached plan appears once per consumer but runs only once.
            scans.extend(set(re.findall("FileScan .*", plan)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, record_scans)

    def count_scans(path: SharedPath) -> int:
        scan_count = sum(str(path) in scan for scan in scans)
        scans.clear()
        return scan_count

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "count", "toArrow"):
        patch_action(type(spark.range(0)), action)
    return count_scans


@pytest.fixture
def frequent_consolidation(monkeypatch):
    """Make jobs compact their state after two loads instead of a day's worth."""
    consolidate_early = partialmethod(FolderTable.consolidate, max_loads=2)
    monkeypatch.setattr(FolderTable, "consolidate", consolidate_early)
