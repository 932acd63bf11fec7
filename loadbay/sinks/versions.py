"""Versioned table folders: tracking the current state and expiring superseded versions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import (
    SharedPath,
    register_owned_folder,
    list_owned_folders,
    delete_owned_path,
)

# Retain the previous version for queries that were running when the latest was committed.
RETAINED_VERSIONS = 2

_DIGITS = 8
_NUMBER_GLOB = "[0-9]" * _DIGITS
_LOAD_GLOB = f"v{_NUMBER_GLOB}/{_NUMBER_GLOB}"

# Each load records the resulting table state, so the next need not scan data or older loads.
_LOAD_METADATA_FILE = "_load.json"
# Lets readers avoid listing all versions. It is only a hint and may be stale or missing.
_VERSION_HINT_FILE = "_newest"


class Partitioning(NamedTuple):
    """A partition column derived from a SQL ``expression`` over the stored columns."""

    name: str
    type_name: str
    expression: str


@dataclass(frozen=True)
class TableState:
    """Table metadata as of the latest commit. The defaults describe a nonexistent table."""

    version: int = 0
    load_count: int = 0
    schema: StructType | None = None
    last_id: int = 0
    load_keys: tuple[IdempotencyKey, ...] = ()
    partitioning: Partitioning | None = None
    kept: tuple[SharedPath, ...] = ()

    def after(
        self, version: int, load: int, max_id: int, key: IdempotencyKey | None
    ) -> TableState:
        keys = self.load_keys
        if key is not None:
            keys = (
                *(existing for existing in keys if existing.writer != key.writer),
                key,
            )
        new_state = replace(
            self, version=version, kept=self.kept if version == self.version else ()
        )
        last_id = max(self.last_id, max_id)
        return replace(new_state, load_count=load, last_id=last_id, load_keys=keys)

    def schema_with(self, partitioning: Partitioning | None) -> StructType:
        if partitioning is None:
            return self.schema
        return StructType([*self.schema]).add(partitioning.name, partitioning.type_name)


@dataclass(frozen=True)
class VersionStore:
    root: SharedPath

    @staticmethod
    def load_name(number: int) -> str:
        return f"{number:0{_DIGITS}d}"

    def folder(self, version: int) -> SharedPath:
        return self.root / f"v{self.load_name(version)}"

    def load_folder(self, state: TableState) -> SharedPath:
        return self.folder(state.version) / self.load_name(state.load_count)

    def folders(self, state: TableState) -> list[SharedPath]:
        """Return the folders that contain the table's data."""
        if state.schema is None:
            raise FileNotFoundError(f"there is no table at {self.root}")
        return [self.folder(state.version), *state.kept]

    def partition_folders(self, state: TableState) -> list[SharedPath]:
        return [*self.folder(state.version).glob(f"{_NUMBER_GLOB}/*=*"), *state.kept]

    def all_loads(self) -> list[SharedPath]:
        """List the load folders of all stored versions."""
        return self.root.glob(_LOAD_GLOB)

    def read_options(self, partitioning: Partitioning | None) -> dict[str, str]:
        """Return the Spark reader options for file or partition discovery under load folders."""
        if partitioning is None:
            return {"recursiveFileLookup": "true"}
        return {"basePath": str(self.root), "ignoreInvalidPartitionPaths": "true"}

    def state(self, version: int | None = None) -> TableState:
        """Read the table state as of a version's last load. Defaults to the latest version."""
        version = self._newest() if version is None else version
        last_load = self.folder(version).last_match(_NUMBER_GLOB)
        if last_load is None:
            return TableState()
        metadata = json.loads((last_load / _LOAD_METADATA_FILE).read_text())
        return TableState(
            version=version,
            load_count=int(last_load.name),
            schema=StructType.fromJson(metadata["schema"]),
            last_id=metadata["last_id"],
            load_keys=tuple(IdempotencyKey(*key) for key in metadata["load_keys"]),
            partitioning=metadata.get("partitioning")
            and Partitioning(*metadata["partitioning"]),
            kept=tuple(self.root / name for name in metadata.get("kept", ())),
        )

    def publish(self, staging_folder: SharedPath, state: TableState) -> None:
        """Rename a staged load into place. For a new version, its parent folder is moved too."""
        metadata = {
            "schema": state.schema.jsonValue(),
            "last_id": state.last_id,
            "load_keys": state.load_keys,
            "partitioning": state.partitioning,
            "kept": [self.name_of(folder) for folder in state.kept],
        }
        (staging_folder / _LOAD_METADATA_FILE).write_text(json.dumps(metadata))
        version_folder = self.folder(state.version)
        if version_folder.exists():
            staging_folder.move_to(self.load_folder(state))
        else:
            staging_folder.parent.move_to(version_folder)
            if state.version > RETAINED_VERSIONS:
                (self.root / _VERSION_HINT_FILE).write_text(
                    str(state.version), update=True
                )
        register_owned_folder(self.load_folder(state))

    def name_of(self, folder: SharedPath) -> str:
        return str(folder).removeprefix(f"{self.root}/")

    def superseded(self, keep: int = RETAINED_VERSIONS) -> list[SharedPath]:
        """List the folders not referenced by any of the latest ``keep`` versions."""
        return list(self._unused(self.all_loads(), keep))

    def expire(self, keep: int = RETAINED_VERSIONS) -> None:
        """Delete only the ``superseded`` folders written by the current run."""
        for folder in self._unused(list_owned_folders(self.root, _LOAD_GLOB), keep):
            # A version folder is created together with its first load.
            first_load = self.load_name(0 if folder.parent == self.folder(0) else 1)
            delete_owned_path(folder, with_empty_parent=folder.name == first_load)

    def _unused(self, loads: Sequence[SharedPath], keep: int) -> Iterator[SharedPath]:
        if keep < 1:
            raise ValueError("the current version cannot be given up")
        latest_version = self._newest()
        oldest_retained = self.folder(max(latest_version - keep + 1, 0))
        if not (loads := [load for load in loads if str(load) < str(oldest_retained)]):
            return
        retained_versions = range(latest_version, latest_version - keep, -1)
        referenced = {
            folder
            for version in retained_versions
            for folder in self.state(version).kept
        }
        partially_referenced = {folder.parent for folder in referenced}
        for load in reversed(loads):
            folders = load.glob("*=*") if load in partially_referenced else [load]
            yield from (folder for folder in folders if folder not in referenced)

    def _newest(self) -> int:
        version = self._hint()
        if version is None or not self.folder(version).count_matches(_NUMBER_GLOB):
            latest_folder = self.root.last_match(f"v{_NUMBER_GLOB}")
            return int(latest_folder.name.removeprefix("v")) if latest_folder else 0
        while self.folder(version + 1).exists():
            version += 1
        return version

    def _hint(self) -> int | None:
        hint_file = self.root / _VERSION_HINT_FILE
        try:
            return int(hint_file.read_text()) if hint_file.exists() else None
        except (ValueError, Py4JJavaError):
            return None
