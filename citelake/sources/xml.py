"""Streaming parser that converts the records of one gzipped XML file to documents within a single task."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NoReturn
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

# A file's bytes, either in full or as an iterator of consecutive chunks.
Content = bytes | Iterator[bytes]

# Maps each record element's tag to its record type.
RECORD_TYPES = {"MedlineCitation": "citation", "DeleteCitation": "delete"}

# Text elements whose inline markup is stripped.
FLATTEN_TAGS = frozenset(
    {"AbstractText", "Affiliation", "ArticleTitle", "VernacularTitle"}
)

# Elements that become arrays even if they occur only once.
LIST_TAGS = frozenset(
    {
        "ArticleId",
        "Author",
        "Chemical",
        "DataBank",
        "DeleteCitation",
        "ELocationID",
        "GeneralNote",
        "GeneSymbol",
        "Grant",
        "Investigator",
        "Keyword",
        "Language",
        "MeshHeading",
        "NameOfSubstance",
        "Object",
        "OtherAbstract",
        "OtherID",
        "PersonalNameSubject",
        "PMID",
        "PublicationType",
        "Reference",
        "SpaceFlightMission",
        "SupplMeshName",
    }
)

_CHUNK_BYTES = 1 << 16
_NAME_SEPARATOR = "\x1f"
_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)""")
_BUILT_IN_ENCODINGS = {b"utf-8", b"utf-16", b"iso-8859-1", b"us-ascii"}


@dataclass(frozen=True)
class XmlOptions:
    """Options for record detection, document structure and the maximum text node size."""

    record_types: Mapping[str, str] = field(default_factory=RECORD_TYPES.copy)
    flatten_tags: frozenset[str] = FLATTEN_TAGS
    list_tags: frozenset[str] = LIST_TAGS
    max_text_bytes: int = 10_000_000


class UnreadableFile(Exception):
    """Raised when a file has corrupt or truncated gzip data, malformed XML, or an oversized text node."""


def local_name(tag: str) -> str:
    """Return an element's name without its namespace."""
    return tag.split(_NAME_SEPARATOR)[1] if _NAME_SEPARATOR in tag else tag


def read_records(content: Content, options: XmlOptions) -> Iterator[Element]:
    """Yield the records of a gzipped XML file, at any depth, in document order. An empty file yields none.

    The file is decompressed and parsed incrementally, and external resources are never fetched.
    """
    try:
        for subtree in _iter_closed_subtrees(content, options):
            elements = list(subtree.iter())
            _check_text_sizes([*subtree.itertext(), subtree.tail or ""], options)
            record_tags = {
                tag
                for tag in {e.tag for e in elements}
                if local_name(tag) in options.record_types
            }
            yield from [element for element in elements if element.tag in record_tags]
    except (OSError, EOFError, zlib.error) as error:
        raise UnreadableFile(f"damaged gzip: {error}") from error
    except (expat.ExpatError, LookupError, ValueError) as error:
        raise UnreadableFile(f"malformed XML: {error}") from error


def to_document(record: Element, options: XmlOptions) -> dict[str, Any]:
    """Convert a record to nested strings, lists and dicts, tagged with its ``_record_type``."""
    name = local_name(record.tag)
    values: dict[Element, Any] = {}
    for element in reversed(_list_structural_elements(record, options)):
        values[element] = _element_value(element, values, options)
    value = values[record]
    return {
        name: [value] if name in options.list_tags else value,
        "_record_type": options.record_types[name],
    }


def iter_flattened_elements(parent: Element, options: XmlOptions) -> Iterator[Element]:
    """Yield the outermost elements under ``parent`` whose markup is flattened, in document order."""
    return (
        element
        for element in _list_structural_elements(parent, options)
        if local_name(element.tag) in options.flatten_tags
    )


def flat_text(element: Element) -> str:
    """Return all text inside ``element``, with tags and surrounding whitespace stripped."""
    return "".join(element.itertext()).strip()


def _list_structural_elements(root: Element, options: XmlOptions) -> list[Element]:
    """List ``root`` and its descendants in document order, skipping those inside a flattened element."""
    elements, stack = [], [root]
    while stack:
        elements.append(element := stack.pop())
        if len(element) and local_name(element.tag) not in options.flatten_tags:
            stack += element[::-1]
    return elements


def _element_value(
    element: Element, child_values: dict[Element, Any], options: XmlOptions
) -> Any:
    fields: dict[str, Any] = {
        _attribute_key(key): value for key, value in element.items()
    }
    if local_name(element.tag) in options.flatten_tags:
        text = flat_text(element)
    else:
        text = element.text or ""
        for child in element:
            key = local_name(child.tag)
            value = child_values.pop(child)
            if key not in fields:
                fields[key] = [value] if key in options.list_tags else value
            elif isinstance(fields[key], list):
                fields[key].append(value)
            else:
                fields[key] = [fields[key], value]
            text += child.tail or ""
        text = text.strip()
    if not fields:
        return text or None
    if text:
        fields["#text"] = text
    return fields


def _attribute_key(name: str) -> str:
    if _NAME_SEPARATOR not in name:
        return "@" + name
    _, local_part, prefix = name.split(_NAME_SEPARATOR)
    return f"@{prefix}:{local_part}"


def _iter_closed_subtrees(content: Content, options: XmlOptions) -> Iterator[Element]:
    """Yield and detach fully parsed subtrees, limiting memory use to roughly one record."""
    builder = TreeBuilder()
    root = builder.start("", {})
    parser = _create_parser(builder)
    is_empty = True
    for chunk in _iter_decompressed_chunks(content):
        parser.Parse(chunk, False)
        is_empty = False
        node = root
        while len(node) and local_name(node.tag) not in options.record_types:
            if len(node) > 1:
                yield from node[:-1]
                del node[:-1]
            node = node[-1]
    if not is_empty:
        parser.Parse(b"", True)
        yield from root


def _create_parser(builder: TreeBuilder) -> expat.XMLParserType:
    parser = expat.ParserCreate(namespace_separator=_NAME_SEPARATOR)
    parser.namespace_prefixes = True
    parser.buffer_text = True
    parser.specified_attributes = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.SkippedEntityHandler = _reject_entity
    parser.ExternalEntityRefHandler = _reject_entity
    return parser


def _reject_entity(*_: object) -> NoReturn:
    raise UnreadableFile("malformed XML: an entity is not defined in the file itself")


class _ChunkStream(io.RawIOBase):
    """A readable stream over byte chunks that fetches the next chunk only when the current one is exhausted."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(chunk)
        return bytes_read


def _iter_decompressed_chunks(content: Content) -> Iterator[bytes | str]:
    """Yield decompressed XML chunks, decoding them if the parser does not support the declared encoding."""
    compressed = (
        io.BufferedReader(_ChunkStream(content))
        if isinstance(content, Iterator)
        else io.BytesIO(content)
    )
    stream = io.BufferedReader(gzip.GzipFile(fileobj=compressed))
    encoding_match = _DECLARED_ENCODING.match(stream.peek()[:256])
    if encoding_match and encoding_match[1].lower() not in _BUILT_IN_ENCODINGS:
        stream = io.TextIOWrapper(
            stream, encoding=encoding_match[1].decode(), newline=""
        )
    while chunk := stream.read(_CHUNK_BYTES):
        yield chunk


def _check_text_sizes(texts: list[str], options: XmlOptions) -> None:
    limit = options.max_text_bytes
    could_exceed = 4 * max(map(len, texts)) > limit
    if could_exceed and any(len(text.encode()) > limit for text in texts):
        raise UnreadableFile(f"a text is larger than {limit} bytes")
