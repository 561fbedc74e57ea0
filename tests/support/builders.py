"""Test builders for feed files, raw records, articles and data folders. All content is synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT = pa.string()
TEXTS = pa.list_(pa.string())
TIME = pa.timestamp("us")
_LINEAGE_FIELDS = {
    "file_name": TEXT,
    "record_index": pa.int64(),
    "ingestion_ts": pa.float64(),
}
_FILE_FIELDS = {
    "file_name": TEXT,
    "folder": TEXT,
    "modified_at": TIME,
    "content": pa.binary(),
}
_RAW_FIELDS = {**_LINEAGE_FIELDS, "content_hash": TEXT, "raw_data": TEXT}
_AUTHOR_NAME_FIELDS = dict.fromkeys(
    ["last_name", "fore_name", "initials", "collective_name", "person_id"], TEXT
)
_DESCRIPTOR_FIELDS = dict.fromkeys(["descriptor_ui", "descriptor_name"], TEXT)

TABLE_SCHEMAS = {
    "feed_files": _FILE_FIELDS,
    "next_release_files": _FILE_FIELDS,
    "feed_downloads": {
        "download_id": pa.int64(),
        "file_name": TEXT,
        "fetched_at": TIME,
        "content": pa.binary(),
    },
    "bronze_baseline": _RAW_FIELDS,
    "bronze_updates": _RAW_FIELDS,
    "stored_citations": {
        **dict.fromkeys(
            ["source_id", "title", "doi", "abstract_text", "pub_year"], TEXT
        ),
        "publication_date": pa.date32(),
        "authors": pa.list_(pa.struct({**_AUTHOR_NAME_FIELDS, "affiliations": TEXTS})),
        "mesh_terms": pa.list_(
            pa.struct({**_DESCRIPTOR_FIELDS, "major_topic": TEXT, "qualifiers": TEXTS})
        ),
        "languages": TEXTS,
        "file_name": TEXT,
        "ingestion_ts": pa.float64(),
    },
    "change_events": {
        "pmid": TEXT,
        "operation": TEXT,
        **_LINEAGE_FIELDS,
        "title": TEXT,
    },
    "subject_tree": {**_DESCRIPTOR_FIELDS, "parent_ui": TEXT},
}


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table to ``folder``; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def create_duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def citation_xml(
    pmid: str,
    title: str = "A title",
    year: str = "2020",
    language: str = "eng",
    article: str = "",
    extra: str = "",
) -> str:
    """Build citation XML with an abstract and one author; ``article`` adds XML inside Article, ``extra`` after it."""
    return (
        f"<MedlineCitation><PMID Version='1'>{pmid}</PMID><Article>"
        f"<Journal><JournalIssue><PubDate><Year>{year}</Year></PubDate></JournalIssue></Journal>"
        f"<ArticleTitle>{title}</ArticleTitle><Abstract><AbstractText>Some text.</AbstractText></Abstract>"
        f"<AuthorList><Author><LastName>Okafor</LastName></Author></AuthorList>"
        f"<Language>{language}</Language>{article}</Article>{extra}</MedlineCitation>"
    )


def headings_xml(*codes: str) -> str:
    headings = (
        f"<MeshHeading><DescriptorName UI='{code}'>Name</DescriptorName></MeshHeading>"
        for code in codes
    )
    return f"<MeshHeadingList>{''.join(headings)}</MeshHeadingList>"


def delete_xml(*pmids: str) -> str:
    return (
        "<DeleteCitation>"
        + "".join(f"<PMID>{pmid}</PMID>" for pmid in pmids)
        + "</DeleteCitation>"
    )


def build_gzipped_xml(*records: str) -> bytes:
    return gzip.compress(f"<ArticleSet>{''.join(records)}</ArticleSet>".encode())


class FeedPublisher:
    """Simulate the upstream feed by writing files under a base folder."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir(parents=True)
        self.folder = folder
        self.base = str(folder)

    def put(self, path: str, content: bytes) -> None:
        (self.folder / path).parent.mkdir(exist_ok=True)
        (self.folder / path).write_bytes(content)

    def baseline(self, name: str, *records: str) -> None:
        self.put(f"baseline/{name}.xml.gz", build_gzipped_xml(*records))

    def update(self, name: str, *records: str) -> None:
        self.put(f"updatefiles/{name}.xml.gz", build_gzipped_xml(*records))


def upsert_document(pmid: str | None, **article: Any) -> dict:
    return {
        "MedlineCitation": {"PMID": [pmid], "Article": article},
        "_record_type": "citation",
    }


def delete_document(*pmids: Any) -> dict:
    return {"DeleteCitation": [{"PMID": list(pmids)}], "_record_type": "delete"}


def compute_content_hash(document: Any) -> str:
    return hashlib.md5(json.dumps(document, sort_keys=True).encode()).hexdigest()


def raw_row(
    document: Any,
    file_name: str = "f1",
    ingestion_ts: float = 1.0,
    record_index: int = 0,
) -> dict:
    return {
        "file_name": file_name,
        "record_index": record_index,
        "ingestion_ts": ingestion_ts,
        "content_hash": compute_content_hash(document),
        "raw_data": json.dumps(document, ensure_ascii=False),
    }


def event_row(
    pmid: str | None,
    operation: str | None,
    file_name: str,
    ingestion_ts: float,
    record_index: int = 0,
) -> dict:
    lineage = {
        "file_name": file_name,
        "record_index": record_index,
        "ingestion_ts": ingestion_ts,
    }
    return {
        "pmid": pmid,
        "operation": operation,
        **lineage,
        "title": f"{pmid} in {file_name}",
    }


def article_row(
    source_id: str,
    names: Iterable[str] = (),
    headings: Iterable[str] = (),
    **columns: Any,
) -> dict:
    return {
        "source_id": source_id,
        "authors": [{"last_name": name} for name in names],
        "mesh_terms": [{"descriptor_ui": code} for code in headings],
        "file_name": "f1",
        "ingestion_ts": 1.0,
        **columns,
    }
