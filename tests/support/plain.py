"""Single-process Python reference implementation of the jobs. Shares only the tag lists with the library."""

from __future__ import annotations

import calendar
import datetime as dt
import gzip
import json
import re
import unicodedata
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from citelake.sources.xml import FLATTEN_TAGS, LIST_TAGS, RECORD_TYPES
from tests.support.builders import compute_content_hash, read_rows

FEEDS = {"baseline": "baseline", "updatefiles": "updates"}
MONTH_NUMBERS = {
    name.lower(): n
    for names in (calendar.month_name, calendar.month_abbr)
    for n, name in enumerate(names)
    if n
}


def feed_files(data_dir: str, *feeds: str, table: str = "feed_files") -> list[dict]:
    files = (
        {**row, "feed": FEEDS.get(row["folder"])} for row in read_rows(data_dir, table)
    )
    return [
        row
        for row in files
        if row["feed"] in (feeds or FEEDS.values())
        and row["file_name"].endswith(".xml.gz")
    ]


def is_late(file: dict, files: list[dict]) -> bool:
    return any(
        other["folder"] == file["folder"]
        and other["file_name"] > file["file_name"]
        and other["modified_at"].date() < file["modified_at"].date()
        for other in files
    )


def parse_record_elements(content: bytes) -> list[minidom.Element]:
    xml = gzip.decompress(content)
    elements = minidom.parseString(xml).getElementsByTagName("*") if xml else []
    return [element for element in elements if element.localName in RECORD_TYPES]


def is_valid_feed_file(content: bytes | None) -> bool:
    if content is None:
        return False
    try:
        chunks = (
            chunk
            for record in parse_record_elements(content)
            for chunk in iter_character_data(record)
        )
        return all(len(chunk.encode()) <= 10_000_000 for chunk in chunks)
    except (OSError, EOFError, zlib.error, ExpatError):
        return False


def iter_character_data(element: minidom.Element, deep: bool = True) -> Iterator[str]:
    for child in element.childNodes:
        if isinstance(child, minidom.Text):
            yield child.data
        elif deep:
            yield from iter_character_data(child)


def _element_value(element: minidom.Element) -> Any:
    flatten = element.localName in FLATTEN_TAGS
    value = {
        f"@{name}": item
        for name, item in element.attributes.items()
        if name.split(":")[0] != "xmlns"
    }
    if not flatten:
        value |= _group_by_tag(
            child for child in element.childNodes if isinstance(child, minidom.Element)
        )
    element_text = "".join(iter_character_data(element, deep=flatten)).strip()
    return (
        {**value, "#text": element_text}
        if value and element_text
        else value or element_text or None
    )


def _group_by_tag(elements: Iterable[minidom.Element]) -> dict:
    groups = defaultdict(list)
    for element in elements:
        groups[element.localName].append(_element_value(element))
    return {
        name: items if len(items) > 1 or name in LIST_TAGS else items[0]
        for name, items in groups.items()
    }


def records(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        for index, element in enumerate(parse_record_elements(file["content"])):
            document = {
                **_group_by_tag([element]),
                "_record_type": RECORD_TYPES[element.localName],
            }
            canonical_json = json.dumps(document, sort_keys=True)
            yield {
                **file,
                "record_index": index,
                "ingestion_ts": 0.0,
                "record_type": document["_record_type"],
                "content_hash": compute_content_hash(document),
                "document": canonical_json,
                "raw_data": canonical_json,
            }


def get_path(node: Any, path: str) -> Any:
    for key in path.split("."):
        node = node.get(key) if isinstance(node, dict) else None
    return node


def text(node: Any) -> str | None:
    return node if isinstance(node, str) else get_path(node, "#text")


def list_or_empty(node: Any) -> list:
    return node if isinstance(node, list) else []


def ensure_list(node: Any) -> list:
    return node if isinstance(node, list) else [node]


def parse_int(digits: str | None) -> int | None:
    return int(digits) if re.fullmatch("[0-9]+", digits or "") else None


def parse_year(pub_year: str | None) -> int | None:
    year = parse_int(pub_year)
    return year if year is not None and year < 2**31 else None


def _parse_date(year: str | None, month: str | None, day: str | None) -> dt.date | None:
    month_number = (
        MONTH_NUMBERS.get((month or "").lower(), 1)
        if parse_int(month) is None
        else parse_int(month)
    )
    try:
        return dt.date(
            1900 if year is None else parse_int(year),
            month_number,
            1 if parse_int(day) is None else parse_int(day),
        )
    except (TypeError, ValueError, OverflowError):
        return None


def _build_article(pmid: str, citation: dict, record: dict) -> dict:
    pub_date = get_path(citation, "Article.Journal.JournalIssue.PubDate")
    year_match = re.search("[0-9]{4}", text(get_path(pub_date, "MedlineDate")) or "")
    pub_year = text(get_path(pub_date, "Year")) or (year_match and year_match[0])
    sections = [
        text(node)
        for node in ensure_list(get_path(citation, "Article.Abstract.AbstractText"))
        if text(node)
    ]
    languages = [
        text(node)
        for node in list_or_empty(get_path(citation, "Article.Language"))
        if text(node)
    ]
    dois = [
        text(node)
        for node in list_or_empty(get_path(citation, "Article.ELocationID"))
        if get_path(node, "@EIdType") == "doi"
    ]
    author_count = len(list_or_empty(get_path(citation, "Article.AuthorList.Author")))
    heading_count = len(
        list_or_empty(get_path(citation, "MeshHeadingList.MeshHeading"))
    )
    return {
        **record,
        "citation": citation,
        "source_id": pmid,
        "record_uuid": str(uuid.uuid5(uuid.NAMESPACE_DNS, pmid)),
        "title": text(get_path(citation, "Article.ArticleTitle")),
        "doi": dois[0] if dois else None,
        "abstract_text": " ".join(sections) or None,
        "pub_year": pub_year,
        "publication_year": parse_year(pub_year),
        "publication_date": _parse_date(
            pub_year, text(get_path(pub_date, "Month")), text(get_path(pub_date, "Day"))
        ),
        "languages": ",".join(languages) or None,
        "in_knowledge": bool(sections) and "eng" in languages,
        **dict.fromkeys(["author_count", "author_rows"], author_count),
        **dict.fromkeys(["mesh_count", "mesh_rows"], heading_count),
    }


def replay(
    raw_records: Iterable[dict], articles: dict[str, dict] | None = None
) -> dict[str, dict]:
    """Apply upserts and deletes in feed order to a copy of ``articles`` (empty by default)."""
    articles = dict(articles or {})
    for record in sorted(
        raw_records,
        key=lambda row: (row["file_name"], row["ingestion_ts"], row["record_index"]),
    ):
        document = json.loads(record["raw_data"])
        if get_path(document, "_record_type") == "citation":
            pmid = text(
                next(
                    iter(list_or_empty(get_path(document, "MedlineCitation.PMID"))),
                    None,
                )
            )
            if pmid is not None:
                articles[pmid] = _build_article(
                    pmid, document["MedlineCitation"], record
                )
        elif (
            get_path(document, "_record_type") == "delete"
            and record["feed"] == "updates"
        ):
            for block in list_or_empty(get_path(document, "DeleteCitation")):
                for node in list_or_empty(get_path(block, "PMID")):
                    articles.pop(text(node), None)
    return articles


def read_raw_records(data_dir: str) -> list[dict]:
    return [
        {**row, "feed": feed}
        for feed in FEEDS.values()
        for row in read_rows(data_dir, f"bronze_{feed}")
    ]


def name_key(author: dict | None) -> str:
    return "|".join(
        get_path(author, field) or ""
        for field in ("last_name", "fore_name", "initials")
    )


def names_of(article: dict) -> set[str]:
    return {name_key(author) for author in list_or_empty(article["authors"])} - {"||"}


def get_heading_codes(article: dict) -> set[str]:
    return {
        get_path(term, "descriptor_ui") for term in list_or_empty(article["mesh_terms"])
    } - {None, ""}


def tokenize_article(article: dict) -> list[str]:
    def is_word_char(char: str) -> bool:
        return char.isalpha() or unicodedata.category(char) == "Nd"

    combined_text = f"{article['title'] or ''} {article['abstract_text'] or ''}"
    return [
        "".join(chars).lower()
        for is_word, chars in groupby(combined_text, is_word_char)
        if is_word
    ]


def is_held_out(source_id: str) -> bool:
    return source_id.endswith(("0", "1"))


def shortest_path_lengths(groups: Iterable[set], source: Any) -> dict[Any, int]:
    """Return the BFS distance from ``source`` to each reachable node. Nodes that share a group are adjacent."""
    distances, frontier, depth, groups = {}, {source}, 0, list(groups)
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            node for group in groups if group & frontier for node in group
        } - distances.keys()
        depth += 1
    return distances


def find_connected_components(groups: list[set]) -> list[set]:
    unvisited, components = set().union(*groups), []
    while unvisited:
        components.append(set(shortest_path_lengths(groups, unvisited.pop())))
        unvisited -= components[-1]
    return components
