"""Filter feed files archived as table rows and restore them to the file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citelake.sources.feed import (
    FEED_FOLDERS,
    FILE_SUFFIX,
    feed_for_folder,
    resolve_feeds,
)


def filter_archived_feeds(archive: DataFrame, target: str = "all") -> DataFrame:
    """Filter ``archive`` to the data files of the ``target`` feeds and add a ``feed`` column."""
    folders = [FEED_FOLDERS[feed] for feed in resolve_feeds(target)]
    files = archive.filter(
        col("folder").isin(folders) & col("file_name").endswith(FILE_SUFFIX)
    )
    return files.withColumn("feed", feed_for_folder(col("folder")))


def restore_files(files: DataFrame, base_uri: str) -> None:
    """Write each (folder, file_name, content) row to ``base_uri/folder/file_name``, from the executors."""
    rows = files.select("folder", "file_name", "content")
    written_files = rows.mapInArrow(partial(_write_files, base_uri), "file_name string")
    written_files.write.format("noop").mode("append").save()


def _write_files(
    base_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temp path, then rename it, so task retries and streaming readers never see a partial file."""
    file_system, base_path = FileSystem.from_uri(
        quote(base_uri, safe=":/@").replace("s3a://", "s3://")
    )
    for batch in batches:
        for folder in batch["folder"].unique().to_pylist():
            file_system.create_dir(_child_path(base_path, folder))
        for folder, name, content in zip(*batch.columns):
            parent = _child_path(base_path, folder.as_py())
            final_path = _child_path(parent, name.as_py())
            temp_path = _child_path(parent, f"_{uuid.uuid4().hex}.draft")
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, final_path)
        yield batch.select(["file_name"])


def _child_path(parent: str, name: str) -> str:
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"Not a plain file or folder name: {name!r}")
    return posixpath.join(parent, name)
