"""Extract typed citation fields from ``document``, the parsed ``MedlineCitation`` element."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from citelake.functions.dates import year_text
from citelake.functions.documents import (
    attribute,
    entries_at,
    json_at,
    list_at,
    text_at,
    text_of,
)
from citelake.functions.text import distinct_non_empty, join_non_null

ARTICLE = "$.Article"
JOURNAL = f"{ARTICLE}.Journal"
PUB_DATE = f"{JOURNAL}.JournalIssue.PubDate"


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each item and flatten the resulting arrays, skipping null arrays."""
    return flatten(array_compact(transform(items, func)))


def pmid(document: Column) -> Column:
    """Extract the article's key: its first PMID, regardless of version."""
    return text_at(document, "$.PMID[0]")


def deleted_pmids(blocks: Column) -> Column:
    """Extract all PMIDs from a delete record's ``DeleteCitation`` blocks. Empty entries become null."""
    return _flat_map(
        list_at(blocks, "$"), lambda block: transform(list_at(block, "$.PMID"), text_of)
    )


def title(document: Column) -> Column:
    """Extract the article title."""
    return text_at(document, f"{ARTICLE}.ArticleTitle")


def section_nodes(document: Column) -> Column:
    """Return the abstract section nodes in order, including empty ones."""
    return entries_at(document, f"{ARTICLE}.Abstract.AbstractText")


def abstract_text(document: Column) -> Column:
    """Concatenate the abstract sections with single spaces, returning null if there is no text."""
    return join_non_null(transform(section_nodes(document), text_of), " ")


def sections(document: Column) -> Column:
    """Extract the abstract as an array of (label, category, text) structs."""
    return transform(
        section_nodes(document),
        lambda section: struct(
            attribute(section, "Label").alias("label"),
            attribute(section, "NlmCategory").alias("category"),
            text_of(section).alias("text"),
        ),
    )


def date_part(document: Column, name: str) -> Column:
    """Extract the journal issue's raw ``Year``, ``Month``, ``Day`` or free-text ``MedlineDate``."""
    return text_at(document, f"{PUB_DATE}.{name}")


def pub_year(document: Column) -> Column:
    """Extract the publication year as a string, falling back to the free-text date."""
    return year_text(date_part(document, "Year"), date_part(document, "MedlineDate"))


def doi(document: Column) -> Column:
    """Extract the text of the first ``ELocationID`` marked as a DOI."""
    locations = list_at(document, f"{ARTICLE}.ELocationID")
    doi_locations = F.filter(
        locations, lambda location: attribute(location, "EIdType") == "doi"
    )
    return get(transform(doi_locations, text_of), 0)


def languages(document: Column) -> Column:
    """Extract the language codes in document order."""
    return transform(list_at(document, f"{ARTICLE}.Language"), text_of)


def author_nodes(document: Column) -> Column:
    """Return the raw author nodes."""
    return list_at(document, f"{ARTICLE}.AuthorList.Author")


def _author_affiliations(author: Column) -> Column:
    return transform(
        entries_at(author, "$.AffiliationInfo"),
        lambda info: text_at(info, "$.Affiliation"),
    )


def _author_name_fields(author: Column) -> list[Column]:
    return [
        text_at(author, "$.LastName").alias("last_name"),
        text_at(author, "$.ForeName").alias("fore_name"),
        text_at(author, "$.Initials").alias("initials"),
    ]


def authors(document: Column) -> Column:
    """Extract the authors as an array of structs. Empty entries keep their position, with null fields."""
    return transform(
        author_nodes(document),
        lambda author: struct(
            *_author_name_fields(author),
            text_at(author, "$.CollectiveName").alias("collective_name"),
            text_at(author, "$.Identifier").alias("person_id"),
            _author_affiliations(author).alias("affiliations"),
        ),
    )


def author_names(document: Column) -> Column:
    """Extract the authors as an array of (last_name, fore_name, initials) structs."""
    return transform(
        author_nodes(document), lambda author: struct(*_author_name_fields(author))
    )


def affiliations(document: Column) -> Column:
    """Extract the distinct affiliations across all authors."""
    return distinct_non_empty(_flat_map(author_nodes(document), _author_affiliations))


def heading_nodes(document: Column) -> Column:
    """Return the raw subject heading nodes."""
    return list_at(document, "$.MeshHeadingList.MeshHeading")


def descriptor_attribute(heading: Column, name: str) -> Column:
    """Extract an attribute of a heading's descriptor, such as its ``UI`` code."""
    return attribute(heading, name, "$.DescriptorName")


def qualifier_nodes(heading: Column) -> Column:
    """Return a heading's qualifier nodes in order, including empty ones."""
    return entries_at(heading, "$.QualifierName")


def mesh_terms(document: Column) -> Column:
    """Extract the subject headings as structs. ``qualifier_json`` preserves the qualifiers' original structure."""
    return transform(
        heading_nodes(document),
        lambda heading: struct(
            descriptor_attribute(heading, "UI").alias("descriptor_ui"),
            text_at(heading, "$.DescriptorName").alias("descriptor_name"),
            descriptor_attribute(heading, "MajorTopicYN").alias("major_topic"),
            transform(qualifier_nodes(heading), text_of).alias("qualifiers"),
            json_at(heading, "$.QualifierName").alias("qualifier_json"),
        ),
    )


def heading_codes(document: Column) -> Column:
    """Extract the distinct descriptor codes of the subject headings."""
    codes = transform(
        heading_nodes(document), lambda heading: descriptor_attribute(heading, "UI")
    )
    return distinct_non_empty(codes)


def substance_codes(document: Column) -> Column:
    """Extract the distinct chemical substance codes the article is indexed with."""
    chemicals = list_at(document, "$.ChemicalList.Chemical")
    names = _flat_map(
        chemicals, lambda chemical: list_at(chemical, "$.NameOfSubstance")
    )
    return distinct_non_empty(transform(names, lambda name: attribute(name, "UI")))


def journal_field(document: Column, name: str) -> Column:
    """Extract the journal's ``ISSN`` or ``Title``."""
    return text_at(document, f"{JOURNAL}.{name}")


def grants(document: Column) -> Column:
    """Extract the article's grants as an array of (agency, grant_id) structs."""
    return transform(
        list_at(document, f"{ARTICLE}.GrantList.Grant"),
        lambda grant: struct(
            text_at(grant, "$.Agency").alias("agency"),
            text_at(grant, "$.GrantID").alias("grant_id"),
        ),
    )


def publication_types(document: Column) -> Column:
    """Extract the article's publication type names, such as ``Review``."""
    types = list_at(document, f"{ARTICLE}.PublicationTypeList.PublicationType")
    return array_compact(transform(types, text_of))


def linked_pmids(document: Column, *link_types: str) -> Column:
    """Extract the distinct PMIDs referenced through any of ``link_types``, excluding self-references."""
    links = entries_at(document, "$.CommentsCorrectionsList.CommentsCorrections")
    targets = transform(
        links,
        lambda link: when(
            attribute(link, "RefType").isin(*link_types), text_at(link, "$.PMID[0]")
        ),
    )
    return array_except(targets, array(lit(None), pmid(document)))
