"""Helpers for folder listings and small state files on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base: str, *names: str) -> str:
    """Join ``base`` and ``names`` with single slashes."""
    return "/".join([str(base).rstrip("/"), *(name.strip("/") for name in names)])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching(spark: SparkSession, folder: str, *patterns: str) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match ``patterns`` (one glob per folder level)."""
    file_system, glob_path = resolve_path(spark, join(escape_glob(folder), *patterns))
    matches = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(glob_path)
    )
    return [
        "/".join(path.toString().split("/")[-len(patterns) :]) for path in matches or []
    ]


def disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


@dataclass(frozen=True)
class Journal:
    """An append-only log of small job state, such as a cursor, stored as numbered JSON files.

    The latest entry is the current state, and earlier entries are retained as job history. Each entry is written
    to a temporary file and then renamed, so an interrupted job never leaves partial state.
    """

    spark: SparkSession
    folder: str

    def latest_path(self) -> str | None:
        """Return the path of the latest entry, or None if the journal is empty."""
        entry_number = self.last_number()
        return self._path(entry_number) if entry_number else None

    def latest(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        path = self.latest_path()
        if path is None:
            return None
        file_system, hadoop_path = resolve_path(self.spark, path)
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, entry: Any) -> None:
        """Append ``entry``, making it the current state."""
        file_system, temp_path = resolve_path(
            self.spark, join(self.folder, f"_{uuid.uuid4().hex}.draft")
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        _, final_path = resolve_path(self.spark, self._path(self.last_number() + 1))
        if not file_system.rename(temp_path, final_path):
            raise OSError(
                f"Could not add an entry to {self.folder}; is another run using it?"
            )

    def last_number(self) -> int:
        """Return the sequence number of the latest entry, or 0 if the journal is empty."""
        file_system, glob_path = resolve_path(
            self.spark, join(escape_glob(self.folder), "[0-9]*.json")
        )
        entries = file_system.globStatus(glob_path)
        return (
            int(entries[-1].getPath().getName().removesuffix(".json")) if entries else 0
        )

    def _path(self, entry_number: int) -> str:
        return join(self.folder, f"{entry_number:010d}.json")
