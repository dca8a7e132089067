"""Incrementally upsert a feed into a keyed table, applying each source file exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from burstwatch.operators.hot_keys import null_safe_join
from burstwatch.sources.feeds import Feed
from burstwatch.sources.tables import Table
from burstwatch.sources.versioned import VersionedTable


def merge_new_files(
    target: Table,
    feed: Feed,
    data_dir: str,
    output: str,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``compute_changes(existing_rows, new_rows)`` into the target's copy in ``output``.

    The rows and their source file names are committed atomically. The copy keeps its declared
    schema. Any extra columns are change metadata and are written to the ``<name>_changes`` table.

    Returns the updated copy, joined with the change metadata from the latest run that found new
    files. The metadata is null for rows that run did not upsert.
    """
    table = target.copy_in(feed.spark, data_dir, output)
    changes_table = VersionedTable(feed.spark, f"{output}/{target.name}_changes")
    new_rows, new_files = feed.read_new(table.received_files())
    if new_files or not changes_table.commits():
        changes = changes_table.replace(
            compute_changes(table.read().select(*target.columns), new_rows)
        )
        table.upsert(changes.select(*target.columns), files=new_files)
    change_metadata = changes_table.read().drop(*set(target.columns) - set(target.keys))
    return null_safe_join(
        table.read().select(*target.columns), change_metadata, target.keys
    )
