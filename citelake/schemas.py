"""Spark DDL schemas for the tables that the library reads and writes."""

from functools import cache

from pyspark.sql.types import StructType

FEED_FILES = (
    "file_name string, folder string, modified_at timestamp_ntz, content binary"
)

FEED_DOWNLOADS = (
    "download_id bigint, file_name string, fetched_at timestamp_ntz, content binary"
)

RAW_RECORDS = "file_name string, record_index bigint, ingestion_ts double, content_hash string, raw_data string"

# For a compacted record, `copies` is the number of loaded rows that were deduplicated into it.
STORED_RECORDS = f"{RAW_RECORDS}, copies bigint, feed string, load string"

CHANGE_EVENTS = "pmid string, operation string, file_name string, record_index bigint, ingestion_ts double, title string"

SUBJECT_TREE = "descriptor_ui string, descriptor_name string, parent_ui string"

_AUTHORS = (
    "authors array<struct<last_name string, fore_name string, initials string, collective_name string, "
    "person_id string, affiliations array<string>>>"
)
_HEADING_FIELDS = "descriptor_ui string, descriptor_name string, major_topic string, qualifiers array<string>"
_MESH_TERMS = f"mesh_terms array<struct<{_HEADING_FIELDS}, qualifier_json string>>"

STORED_CITATIONS = (
    "source_id string, title string, doi string, abstract_text string, pub_year string, "
    f"publication_date date, {_AUTHORS}, mesh_terms array<struct<{_HEADING_FIELDS}>>, "
    "languages array<string>, file_name string, ingestion_ts double"
)

CURRENT = (
    "source_id string, record_uuid string, title string, doi string, abstract_text string, pub_year string, "
    f"publication_date date, {_AUTHORS}, {_MESH_TERMS}, languages array<string>, raw_data string, "
    "file_name string, ingestion_ts double"
)

KNOWLEDGE = (
    "source_id string, record_uuid string, title string, doi string, abstract_text string, "
    f"publication_year int, publication_date date, {_AUTHORS}, {_MESH_TERMS}, languages array<string>, "
    "file_name string, ingestion_ts double"
)

AUTHORS = (
    "record_uuid string, source_id string, author_rank bigint, author_id string, last_name string, "
    "fore_name string, initials string, affiliation string"
)

MESH = (
    "record_uuid string, source_id string, mesh_id string, descriptor_name string, descriptor_ui string, "
    "qualifier_json string"
)

CHECK_REPORT = "model string, check_name string, column_name string, violations bigint, passed boolean"


@cache
def parsed(schema: str) -> StructType:
    """Parse a DDL schema string into a ``StructType``."""
    return StructType.fromDDL(schema)
