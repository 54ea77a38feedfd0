"""Table maintenance: compact small files and find unreferenced data folders."""

from __future__ import annotations

from tillgate.sources.store import Store


def compact(store: Store, table: str) -> int:
    """Rewrite a table into evenly sized files with its upserts merged in, and return its row count."""
    with store.transaction() as txn:
        return txn.replace(table, txn.base.read(table).hint("rebalance")).count


def find_unreferenced_folders(store: Store, keep_versions: int = 1) -> list[str]:
    """List data folders that no retained version references, left by overwrites and rejected or aborted loads.

    Nothing is deleted. Folders from in-progress writes are also listed, so delete them only when no job
    is running.
    """
    latest_version = store.snapshot().version
    retained_versions = range(
        max(latest_version - max(keep_versions, 1), 0) + 1, latest_version + 1
    )
    referenced_paths = {
        path
        for version in retained_versions
        for table in store.snapshot(version).tables.values()
        for path in (*table["paths"], *table.get("changes", ()))
    }
    return [
        store.data_path(f"{table}/{folder}")
        for table in store.files.names(store.data_path(""))
        for folder in store.files.names(store.data_path(table))
        if f"{table}/{folder}" not in referenced_paths
    ]
