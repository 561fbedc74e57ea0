"""The end-to-end pipeline: load new files, update the current and published tables, and run quality checks."""

from __future__ import annotations

import logging

from citelake.functions.articles import DEFAULT_LANGUAGE
from citelake.plans.build import BuildOptions, update_warehouse
from citelake.plans.ingest import (
    load_feed,
    load_late_files,
    pending_files,
    pending_late_files,
    start_new_release,
)
from citelake.sources.feed import (
    BASELINE,
    resolve_feeds,
    list_files_after,
    select_feeds,
)
from citelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_mirror(
    base_path: str,
    warehouse: Warehouse,
    target: str = "all",
    language: str | None = DEFAULT_LANGUAGE,
    *,
    dry_run: bool = False,
    new_release: bool = False,
    late_files: bool = False,
    full_refresh: bool = False,
    fail_fast: bool = True,
    strict_dates: bool = False,
    files_per_load: int | None = None,
) -> dict[str, list[str]]:
    """Sync a mirror with the publisher's folders, and return the files loaded per feed.

    Each run resumes from the warehouse's persisted state alone, so an interrupted run is safe to
    retry. A corrupt file raises ``UnreadableFile``, and a failed check raises ``QualityGateError``.
    Afterwards the session can query the warehouse's tables by name; see :meth:`Warehouse.register`.

    Args:
        base_path: The folder containing ``baseline`` and ``updatefiles``, on any file system that Spark supports.
        warehouse: The warehouse that stores the mirror.
        target: ``baseline``, ``updates`` or ``all``. Any other value makes the run a no-op.
        language: The language of the knowledge table; None or an empty string means all languages.
        dry_run: Only return the files that a run with these options would load.
        new_release: Replace the stored baseline with the currently published one, retaining the updates. To resume
            after an interruption, rerun without this option.
        late_files: Also load late-arriving files, whose names sort before the cursor.
        full_refresh: Rebuild all tables from the raw tables. A new release implies this.
        fail_fast: Stop at the first model that fails a check, rather than only reporting it.
        strict_dates: Fail on an invalid publication date, rather than storing null.
        files_per_load: Commit each feed in batches of this many files, rather than all at once.
    """
    feeds = resolve_feeds(target)
    if not feeds:
        log.warning("The target %r names no feed, so nothing is loaded", target)
        return {}
    if dry_run:
        return {
            feed: _list_files_to_load(
                warehouse, base_path, feed, new_release, late_files
            )
            for feed in feeds
        }

    if new_release and BASELINE in feeds:
        start_new_release(warehouse)
    loaded_files = {}
    for feed in feeds:
        late_file_names = (
            load_late_files(warehouse, base_path, feed) if late_files else []
        )
        loaded_files[feed] = late_file_names + load_feed(
            warehouse, base_path, feed, files_per_load=files_per_load
        )
    update_warehouse(
        warehouse, BuildOptions(language, fail_fast, strict_dates), full_refresh
    )
    warehouse.register()
    return loaded_files


def _list_files_to_load(
    warehouse: Warehouse, base_path: str, feed: str, new_release: bool, late_files: bool
) -> list[str]:
    if new_release and feed == BASELINE:
        return list_files_after(
            select_feeds(warehouse.spark, base_path, BASELINE), None
        )
    return (
        pending_late_files(warehouse, base_path, feed) if late_files else []
    ) + pending_files(warehouse, base_path, feed)
