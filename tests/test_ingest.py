"""Tests for cursor-based incremental feed ingestion."""

import pytest

from citelake.plans.ingest import (
    read_feed_state,
    load_feed,
    load_late_files,
    pending_files,
    start_new_release,
)
from citelake.sources.feed import BASELINE, UPDATES, scan_feed, select_feeds
from citelake.sources.filesystem import Journal
from citelake.sources.xml import UnreadableFile
from tests.support.builders import FeedPublisher, citation_xml, delete_xml
from tests.support.compare import assert_same_rows, column

ARTICLE_XML = citation_xml("1")

# Deliberately invalid gzip content, so any job that opens the file fails.
CORRUPT_CONTENT = b"not gzip"


def test_targets_select_feed_files_only(spark, publisher):
    publisher.baseline("b", ARTICLE_XML)
    publisher.update("u", ARTICLE_XML)
    for ignored_path in (
        "baseline/b.xml.gz.md5",
        "baseline/c.xml.gz.tmp",
        "baseline/D.XML.GZ",
        "archive/a.xml.gz",
    ):
        publisher.put(ignored_path, CORRUPT_CONTENT)

    def list_files(target):
        return select_feeds(spark, publisher.base + "//", target).drop("content")

    assert_same_rows(
        list_files("all"), [("baseline", "b.xml.gz"), ("updates", "u.xml.gz")]
    )
    assert_same_rows(list_files("updates"), [("updates", "u.xml.gz")])
    assert_same_rows(list_files("everything"), [])


def test_missing_feed_dir_is_empty_but_missing_base_path_raises(spark, publisher):
    assert scan_feed(spark, publisher.base, UPDATES).count() == 0
    with pytest.raises(FileNotFoundError):
        scan_feed(spark, publisher.base + "/misspelt", UPDATES)


def test_load_raises_on_file_spark_treats_as_hidden(warehouse, publisher):
    publisher.update("_a", ARTICLE_XML)
    with pytest.raises(UnreadableFile, match="_a.xml.gz"):
        load_feed(warehouse, publisher.base, UPDATES)


def test_cursor_advances_past_empty_files_and_skips_earlier_file_names(
    warehouse, publisher
):
    publisher.update("n1", ARTICLE_XML, delete_xml("1"))
    publisher.put("updatefiles/n3.xml.gz", b"")
    assert load_feed(warehouse, publisher.base, UPDATES, now=100.0) == [
        "n1.xml.gz",
        "n3.xml.gz",
    ]

    publisher.put("updatefiles/n2.xml.gz", CORRUPT_CONTENT)
    publisher.update("n4", ARTICLE_XML)
    assert load_feed(warehouse, publisher.base, UPDATES, now=50.0) == ["n4.xml.gz"]
    assert load_feed(warehouse, publisher.base, UPDATES) == []

    raw_df = warehouse.raw(UPDATES).select("file_name", "record_index", "ingestion_ts")
    assert_same_rows(
        raw_df,
        [("n1.xml.gz", 0, 100.0), ("n1.xml.gz", 1, 100.0), ("n4.xml.gz", 0, 100.001)],
    )


def test_failed_load_leaves_rows_and_cursor_unchanged(warehouse, publisher):
    publisher.update("n1", ARTICLE_XML)
    load_feed(warehouse, publisher.base, UPDATES)
    publisher.update("n2", ARTICLE_XML)
    publisher.put("updatefiles/n3.xml.gz", CORRUPT_CONTENT)

    with pytest.raises(UnreadableFile, match="^Cannot read n3.xml.gz"):
        load_feed(warehouse, publisher.base, UPDATES)
    assert read_feed_state(warehouse, UPDATES).cursor == "n1.xml.gz"
    assert column(warehouse.raw(UPDATES), "file_name") == ["n1.xml.gz"]

    publisher.update("n3", ARTICLE_XML)
    load_feed(warehouse, publisher.base, UPDATES)
    assert column(warehouse.raw(UPDATES), "file_name") == [
        "n1.xml.gz",
        "n2.xml.gz",
        "n3.xml.gz",
    ]


def test_load_keeps_batches_committed_before_corrupt_file(warehouse, publisher):
    for name in ("n1", "n2", "n3", "n5"):
        publisher.baseline(name, ARTICLE_XML)
    publisher.put("baseline/n4.xml.gz", CORRUPT_CONTENT)
    with pytest.raises(UnreadableFile, match="^Cannot read n4.xml.gz"):
        load_feed(warehouse, publisher.base, BASELINE, files_per_load=2)

    publisher.baseline("n4", ARTICLE_XML)
    resumed_files = load_feed(warehouse, publisher.base, BASELINE, files_per_load=2)

    assert resumed_files == ["n3.xml.gz", "n4.xml.gz", "n5.xml.gz"]
    assert column(warehouse.raw(BASELINE), "file_name") == [
        "n1.xml.gz",
        "n2.xml.gz",
        *resumed_files,
    ]


def test_interrupt_between_commit_and_cursor_update_leaves_no_duplicates(
    warehouse, publisher, monkeypatch
):
    original_append = Journal.append

    def interrupt_before_cursor_update(journal, entry):
        if isinstance(entry, dict) and entry.get("cursor"):
            raise KeyboardInterrupt
        original_append(journal, entry)

    publisher.update("n2", ARTICLE_XML)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", interrupt_before_cursor_update)
        load_feed(warehouse, publisher.base, UPDATES)
    publisher.update("n1", ARTICLE_XML)
    load_feed(warehouse, publisher.base, UPDATES)

    assert column(warehouse.raw(UPDATES), "file_name") == ["n1.xml.gz", "n2.xml.gz"]


def test_only_baseline_without_cursor_is_truncated(warehouse, publisher, tmp_path):
    publisher.baseline("old", ARTICLE_XML)
    publisher.update("old-update", ARTICLE_XML)
    for feed in (BASELINE, UPDATES):
        load_feed(warehouse, publisher.base, feed)

    release = FeedPublisher(tmp_path / "next-year")
    for name in ("new1", "new2"):
        release.baseline(name, ARTICLE_XML)
    release.update("new-update", ARTICLE_XML)
    start_new_release(warehouse)
    warehouse.journal("updates_cursor").append({})

    assert load_feed(warehouse, release.base, BASELINE, max_files=1) == ["new1.xml.gz"]
    assert column(warehouse.raw(BASELINE), "file_name") == ["new1.xml.gz"]
    assert pending_files(warehouse, release.base, BASELINE) == ["new2.xml.gz"]
    for feed in (BASELINE, UPDATES):
        load_feed(warehouse, release.base, feed)
    assert column(warehouse.raw(BASELINE), "file_name") == [
        "new1.xml.gz",
        "new2.xml.gz",
    ]
    assert column(warehouse.raw(UPDATES), "file_name") == [
        "new-update.xml.gz",
        "old-update.xml.gz",
    ]


def test_late_files_are_loaded_on_request_and_only_once(warehouse, publisher):
    publisher.update("n3", ARTICLE_XML)
    assert load_late_files(warehouse, publisher.base, UPDATES) == []
    load_feed(warehouse, publisher.base, UPDATES)
    publisher.update("n1", ARTICLE_XML)
    publisher.update("n2 [empty]")
    publisher.update("n4", ARTICLE_XML)

    assert load_late_files(warehouse, publisher.base, UPDATES) == [
        "n1.xml.gz",
        "n2 [empty].xml.gz",
    ]
    assert load_late_files(warehouse, publisher.base, UPDATES) == []
    assert column(warehouse.raw(UPDATES), "file_name") == ["n1.xml.gz", "n3.xml.gz"]
