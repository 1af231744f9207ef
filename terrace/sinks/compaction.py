"""Merge the small files that frequent appends leave behind."""

from __future__ import annotations

from terrace.sinks.versions import VersionedTables

TARGET_BYTES = 128 << 20


def compact(store: VersionedTables, table: str, target_bytes: int = TARGET_BYTES) -> int | None:
    """Rewrite the folders of ``table`` whose files are small on average as few large files.

    Afterwards the table has at most 1 + 2 * size / ``target_bytes`` files and the same rows.
    Folders of large files stay as they are. Files are joined without a shuffle, so rows that
    were loaded together stay together. The old files are read until the new ones are complete,
    and a stopped run changes nothing. Returns the new version, or None if nothing was small.
    """
    version = None
    while True:
        sizes = {folder: store.file_sizes(folder) for folder in store.folders(table)}
        small = [folder for folder, files in sizes.items() if 2 * sum(files) < target_bytes * len(files)]
        wanted = max(1, -(-sum(sum(sizes[folder]) for folder in small) // target_bytes))
        if sum(len(sizes[folder]) for folder in small) <= wanted:
            return version
        # Large files compress better, so the result can be small again; each pass has fewer files.
        rows = store.spark.read.parquet(*small).coalesce(wanted)
        version = store.commit(replace={table: rows}, keep={table: [folder for folder in sizes if folder not in small]})
