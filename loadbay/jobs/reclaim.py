"""Reclaim storage used by superseded downloads, offset commits and table versions.

A run deletes only files that it wrote. Paths left by earlier runs are returned for the storage
owner to delete. Current data and in-progress writes are never deleted or returned.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loadbay.operators.downloads import current_downloads
from loadbay.operators.joins import skew_safe_join, materialize_with_join_hint
from loadbay.operators.ordering import latest_per_key
from loadbay.schemas import PARTITION_KEY_COLUMNS
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.versions import RETAINED_VERSIONS
from loadbay.storage import SharedPath, temporary_results


def reclaim_versions(
    table: FolderTable, keep: int = RETAINED_VERSIONS
) -> list[SharedPath]:
    """Expire all but the latest ``keep`` versions of a table."""
    table.versions.expire(keep)
    return table.versions.superseded(keep)


def reclaim_downloads(lines: FolderTable, downloads: DataFrame) -> list[SharedPath]:
    """Retain only lines from each URI's latest successful download or downloads not yet logged."""
    with temporary_results():
        outdated = downloads.join(
            current_downloads(downloads), "download_id", "left_anti"
        )
        outdated_ids = materialize_with_join_hint(outdated.select("download_id"))
        return _prune_table(
            lines,
            lambda rows: skew_safe_join(
                rows, outdated_ids, ["download_id"], "left_anti"
            ),
        )


def reclaim_progress(offset_commits: FolderTable) -> list[SharedPath]:
    """Retain only the commit with the highest offset for each partition."""
    return _prune_table(
        offset_commits,
        lambda rows: latest_per_key(rows, PARTITION_KEY_COLUMNS, ["last_offset"]),
    )


def _prune_table(
    table: FolderTable, filter_rows: Callable[[DataFrame], DataFrame]
) -> list[SharedPath]:
    with table.rewrite() as rewrite:
        retained = filter_rows(rewrite.rows)
        if retained.count() < rewrite.rows.count():
            rewrite.write(retained)
            rewrite.commit()
    return reclaim_versions(table, keep=1)
