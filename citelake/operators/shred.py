"""Parse and validate a DataFrame of gzipped XML files whose bytes are in the ``content`` column.

Spark's built-in XML source supports only one row tag per read and preserves neither record order nor mixed content,
so each task parses its files with the standard library. All columns except ``content`` pass through to the output.
Files are streamed to the Python worker in chunks, so its memory usage is independent of file size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citelake.functions.identifiers import canonical_json
from citelake.session import limit_arrow_batches
from citelake.sources import xml
from citelake.sources.xml import UnreadableFile, XmlOptions

FileParser = Callable[[xml.Content], Iterator[tuple]]

_PIECE_BYTES = 1 << 18

# A task flushes its output batch once it reaches this many rows or this many characters.
_BATCH_ROWS = 10_000
_BATCH_CHARS = 1 << 20


class _Piece(NamedTuple):
    """A chunk of the file that starts at ``row`` of a batch. ``copied`` holds that batch's passthrough columns."""

    batch_number: int
    copied: pa.RecordBatch
    row: int
    data: bytes | None


def shred_xml(files: DataFrame, options: XmlOptions = XmlOptions()) -> DataFrame:
    """Return one row per record, with its index in the file, its type and its document as canonical JSON.

    An empty file produces no rows. An unreadable file fails the job with an error that includes the file name.
    """

    def parse_documents(content: xml.Content) -> Iterator[tuple]:
        for index, record in enumerate(xml.read_records(content, options)):
            document = xml.to_document(record, options)
            yield index, document["_record_type"], canonical_json(document)

    return _expand_files(
        files,
        parse_documents,
        "record_index bigint, record_type string, document string",
    )


def flatten_markup(files: DataFrame, options: XmlOptions = XmlOptions()) -> DataFrame:
    """Return one row per title, abstract section and affiliation, with its plain text and stripped tag count."""

    def extract_passages(content: xml.Content) -> Iterator[tuple]:
        for index, record in enumerate(xml.read_records(content, options)):
            for position, element in enumerate(
                xml.iter_flattened_elements(record, options), 1
            ):
                inline_tags = len(element.findall(".//*")) if len(element) else 0
                yield index, position, xml.local_name(element.tag), xml.flat_text(
                    element
                ) or None, inline_tags

    columns = (
        "record_index bigint, position int, tag string, text string, inline_tags int"
    )
    return _expand_files(files, extract_passages, columns)


def validate_files(files: DataFrame, options: XmlOptions = XmlOptions()) -> DataFrame:
    """Return one row per file, with status ``ok``, ``empty`` or ``rejected``. Invalid files never fail the job.

    A file is rejected, with a ``reason``, if and only if it is missing or ``shred_xml`` would fail on it.
    """

    def validate_file(content: xml.Content | None) -> Iterator[tuple]:
        if content is None:
            yield "rejected", None, None, "nothing was received"
            return
        try:
            tags = (
                xml.local_name(record.tag)
                for record in xml.read_records(content, options)
            )
            type_counts = Counter(options.record_types[tag] for tag in tags)
        except UnreadableFile as error:
            yield "rejected", None, None, str(error)
        else:
            yield "ok" if type_counts else "empty", type_counts[
                "citation"
            ], type_counts["delete"], None

    columns = (
        "status string, citation_records bigint, delete_records bigint, reason string"
    )
    return _expand_files(files, validate_file, columns)


@contextmanager
def reading_files() -> Iterator[None]:
    """Wrap an action on shredded files to re-raise a task's ``UnreadableFile`` instead of the Spark job failure."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(
            rf"{UnreadableFile.__name__}: (Cannot read .*)", str(error)
        ):
            raise UnreadableFile(error_match[1]) from error
        raise


def _expand_files(
    files: DataFrame, rows_of_file: FileParser, columns: str
) -> DataFrame:
    limit_arrow_batches(files.sparkSession)
    passthrough_schema = files.drop("content").schema
    added_schema = StructType.fromDDL(columns)
    parse_batches = partial(
        _expand_batches, rows_of_file, to_arrow_schema(added_schema)
    )
    chunks = files.select(
        *passthrough_schema.names,
        explode(_split_into_chunks(col("content"))).alias("content"),
    )
    return chunks.mapInArrow(
        parse_batches, StructType([*passthrough_schema, *added_schema])
    )


def _split_into_chunks(content: Column) -> Column:
    """Split a file into an ordered array of (is_first, data) chunks. An empty or missing file has one chunk."""

    def build_chunks(file_bytes: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            return struct(
                (start == 1).alias("is_first"),
                substring(file_bytes, start, _PIECE_BYTES).alias("data"),
            )

        return transform(
            sequence(lit(1), greatest(length(file_bytes), lit(1)), lit(_PIECE_BYTES)),
            build_chunk,
        )

    # Bind the content to a lambda variable so it is copied out of its row once rather than once per chunk.
    return transform(array(content), build_chunks)[0]


def _expand_batches(
    rows_of_file: FileParser, added: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, passthrough), chunks in groupby(
        _pieces(batches), attrgetter("batch_number", "copied")
    ):
        for rows in _batch_rows(_parse_indexed_rows(rows_of_file, passthrough, chunks)):
            file_indices, *values = zip(*rows)
            arrays = [
                pa.array(column, field.type) for column, field in zip(values, added)
            ]
            yield pa.record_batch(
                passthrough.take(list(file_indices)).columns + arrays,
                names=passthrough.schema.names + added.names,
            )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
    """Yield file chunks. No shuffle follows the split, so a file's chunks are contiguous within and across batches."""
    for batch_number, batch in enumerate(batches):
        passthrough = batch.drop_columns("content")
        for row_index, (is_first, data) in enumerate(zip(*batch["content"].flatten())):
            if is_first.as_py():
                file_start = batch_number, passthrough, row_index
            yield _Piece(*file_start, data.as_py())


def _parse_indexed_rows(
    rows_of_file: FileParser, files: pa.RecordBatch, chunks: Iterator[_Piece]
) -> Iterator[tuple]:
    for file_index, file_chunks in groupby(chunks, attrgetter("row")):
        data = map(attrgetter("data"), file_chunks)
        first_chunk = next(data)
        content = None if first_chunk is None else chain([first_chunk], data)
        try:
            yield from ((file_index, *row) for row in rows_of_file(content))
        except UnreadableFile as error:
            raise UnreadableFile(
                f"Cannot read {files['file_name'][file_index]}: {error}"
            ) from error


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, num_chars = [], 0
    for row in rows:
        batch.append(row)
        num_chars += sum(len(value) for value in row if isinstance(value, str))
        if len(batch) >= _BATCH_ROWS or num_chars >= _BATCH_CHARS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch
