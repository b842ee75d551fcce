"""List directory trees breadth-first on the executors, processing each level's directories in parallel."""

import time
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.operators.expand import expand_rows
from freguesia.runtime import checkpoint_with_metrics, estimate_task_count
from freguesia.sources.blobs import get_size_and_mtime, list_folder

FILE = "file"
FOLDER = "folder"
_SUBFOLDER = "subfolder"
ENTRY_SCHEMA = "kind string, path string, n_bytes bigint, changed_at bigint"

_FOLDERS_PER_TASK = 50
# File system mtimes are coarse, so a directory modified this recently may change again without a new mtime.
_MTIME_GRACE_PERIOD_NS = 5 * 10**9


def _iter_entries(folder: str, listed_at: int | None) -> Iterator[tuple]:
    _, mtime = get_size_and_mtime(folder)
    is_mtime_reliable = (
        mtime is not None and mtime < time.time_ns() - _MTIME_GRACE_PERIOD_NS
    )
    yield FOLDER, folder, None, mtime if is_mtime_reliable else None
    if listed_at is None or listed_at != mtime:
        for name, n_bytes in list_folder(folder):
            yield (
                _SUBFOLDER if n_bytes is None else FILE
            ), f"{folder}/{name}", n_bytes, None


def walk(folders_df: DataFrame, n_folders: int) -> DataFrame:
    """Return ``kind``, ``path``, ``n_bytes`` and ``changed_at`` for the given directories and their descendants.

    ``folders_df`` holds each ``path`` and its ``changed_at`` from a previous walk, or null. Unchanged directories
    are returned without listing their contents. On stores without directory mtimes, every directory is listed.
    """
    level_dfs, pending_df = [], folders_df
    while n_folders or not level_dfs:
        n_tasks = min(
            estimate_task_count(folders_df.sparkSession, n_folders, _FOLDERS_PER_TASK),
            max(n_folders, 1),
        )
        level_df = (
            pending_df.select("path", "changed_at")
            .toDF("folder", "listed_at")
            .repartition(n_tasks)
        )
        entries_df, metrics = checkpoint_with_metrics(
            expand_rows(
                level_df, _iter_entries, level_df.columns, ENTRY_SCHEMA, carry=[]
            ),
            n_subfolders=F.count_if(F.col("kind") == _SUBFOLDER),
        )
        level_dfs.append(entries_df.filter(F.col("kind") != _SUBFOLDER))
        pending_df = entries_df.filter(F.col("kind") == _SUBFOLDER).join(
            folders_df.select("path"), "path", "left_anti"
        )
        n_folders = metrics["n_subfolders"]
    return reduce(DataFrame.unionByName, level_dfs)
