"""Generate small tables from edge-case values. All content is synthetic, and some is intentionally malformed."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
from random import Random
from typing import Any

from tests.support.builders import (
    citation_xml,
    delete_document,
    delete_xml,
    event_row,
    headings_xml,
    build_gzipped_xml,
    raw_row,
)

ABSENT = object()
SECONDS_PER_DAY = 86_400
START_TS = 1_746_835_200.0

PMIDS = ["7", "007", "é", "😀", "～", *map(str, range(10, 40))]
YEARS = [
    "2016",
    "2019",
    "2021",
    "2024",
    "2024",
    "1809",
    "0000",
    "19x7",
    "-2000",
    "20171",
    "99999999999",
    "0999",
]
MONTHS = ["AUG", "08", "february", "Sept", "13", "0", "99999999999"]
DAYS = ["9", "9th", "29", "31", "00"]
DESCRIPTOR_CODES = ["D1", "D1", "D2", "D3", "D4", "D5", "D6", "D9", ""]
LANGUAGES = [
    ["eng"],
    ["eng"],
    ["ger", "eng", "eng"],
    ["ger"],
    ["ENG"],
    [None, "eng"],
    [None],
    [],
]
AFFILIATIONS = [
    "Dept A, North University, X.",
    "Dept B,  NORTH university ",
    "South Institute",
    "Dept C, , Y",
    "Lab, East",
]
PUBLICATION_TYPES = ["Review", "Clinical Trial"]
WORDS = [
    "Chronic",
    "receptor",
    "resistance,",
    "cell-line",
    "Ångström",
    "β2",
    "x²",
    "12%",
    "the",
    "the",
    "null",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "feed_files": _build_feed_files(),
        "next_release_files": _build_next_release_files(),
        "feed_downloads": _build_feed_downloads(),
        "bronze_baseline": _random_raw_rows(rng, {"b1": 0, "b2": 0, "b3": 2}),
        "bronze_updates": _random_raw_rows(rng, {"u1": 1, "u10": 3, "u2": 2, "u3": 2}),
        "stored_citations": [
            _random_stored_article(rng, pmid)
            for pmid in [*PMIDS, *map(str, range(100, 160))]
        ],
        "change_events": _random_change_events(rng),
        "subject_tree": _build_subject_tree(),
    }


def _one_of(rng: Random, *values: Any) -> Any:
    return rng.choice(values)


def _build_element(**children: Any) -> dict:
    return {name: value for name, value in children.items() if value is not ABSENT}


def _random_text_node(rng: Random, texts: list[str]) -> Any:
    text = rng.choice(texts)
    return _one_of(
        rng, *[text] * 8, *[{"@A": "1", "#text": text}] * 4, {"@A": "1"}, None, ABSENT
    )


def _random_items(rng: Random, factory: Any, most: int = 4) -> list:
    items = (
        None if rng.random() < 0.1 else factory(rng)
        for _ in range(rng.randint(1, most))
    )
    return [None if item is ABSENT else item for item in items]


def _random_list_node(rng: Random, factory: Any) -> Any:
    """Generate a value for an array field: usually a list, but occasionally a single item, None or ``ABSENT``."""
    return (
        _random_items(rng, factory)
        if rng.random() < 0.85
        else _one_of(rng, factory(rng), None, ABSENT)
    )


def _random_repeatable_node(rng: Random, factory: Any, most: int = 4) -> Any:
    return _one_of(
        rng,
        *[_random_items(rng, factory, most)] * 3,
        factory(rng),
        factory(rng),
        None,
        ABSENT,
    )


def _random_text(rng: Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 8)))


def _random_abstract_section(rng: Random) -> Any:
    label_attrs = {
        "@Label": "AIM",
        "@NlmCategory": _one_of(rng, "METHODS", "RESULTS", "other"),
    }
    return _one_of(
        rng,
        _random_text(rng),
        {**label_attrs, "#text": _random_text(rng)},
        {**label_attrs, "#text": "{}"},
        label_attrs,
    )


def _random_author(rng: Random) -> dict:
    return _build_element(
        LastName=_random_text_node(rng, ["Okafor", "Lind", "Öz", "A|B"]),
        ForeName=_one_of(rng, "Ada", ABSENT),
        AffiliationInfo=_random_repeatable_node(
            rng,
            lambda r: _one_of(
                r, *[{"Affiliation": r.choice(AFFILIATIONS)}] * 5, "text"
            ),
        ),
    )


def _random_heading(rng: Random) -> dict:
    def random_term(r: Random) -> Any:
        term_with_attrs = {
            "@UI": r.choice(DESCRIPTOR_CODES),
            "@MajorTopicYN": r.choice("YN"),
            "#text": 'Näme "q"',
        }
        return _one_of(r, *[term_with_attrs] * 6, "Bare name", {})

    return _build_element(
        DescriptorName=random_term(rng),
        QualifierName=_random_repeatable_node(rng, random_term),
    )


def _random_elocation_id(rng: Random) -> dict:
    return {
        "@EIdType": _one_of(rng, "doi", "pii", "DOI"),
        **_one_of(rng, {}, {"#text": "10.5555/x"}),
    }


def _random_grant(rng: Random) -> dict:
    return _build_element(
        Agency=_random_text_node(rng, ["A", "B", "a"]),
        GrantID=_random_text_node(rng, ["1", "2"]),
    )


def _random_citation_link(rng: Random) -> dict:
    ref_type = _one_of(
        rng,
        *["Cites"] * 9,
        "cites",
        "RetractionOf",
        "UpdateOf",
        "ErratumFor",
        "CommentOn",
    )
    return {
        "@RefType": ref_type,
        **_build_element(
            PMID=_random_list_node(
                rng, lambda r: _random_text_node(r, [*PMIDS[:20], "404"])
            )
        ),
    }


def _random_citation(rng: Random) -> dict:
    pub_date = _build_element(
        Year=_random_text_node(rng, YEARS),
        Month=_random_text_node(rng, MONTHS),
        Day=_random_text_node(rng, DAYS),
        MedlineDate=_random_text_node(
            rng, ["1987 Nov-1988 Feb", "undated", "no. 123456"]
        ),
    )
    article = _build_element(
        Journal=_build_element(
            ISSN=_random_text_node(rng, ["1-1", "2-2"]),
            Title=_random_text_node(rng, ["Acta", "acta"]),
            JournalIssue={"PubDate": pub_date},
        ),
        ArticleTitle=_random_text_node(rng, ["[A title]", "null", "Another"]),
        ELocationID=_random_list_node(rng, _random_elocation_id),
        Abstract=_build_element(
            AbstractText=_random_repeatable_node(rng, _random_abstract_section)
        ),
        AuthorList=_build_element(Author=_random_list_node(rng, _random_author)),
        Language=_one_of(rng, *LANGUAGES, "eng", ABSENT),
        GrantList=_build_element(Grant=_random_list_node(rng, _random_grant)),
        PublicationTypeList=_build_element(
            PublicationType=_random_list_node(
                rng, lambda r: _random_text_node(r, PUBLICATION_TYPES)
            )
        ),
    )
    citation = _build_element(
        PMID=_random_list_node(rng, lambda r: _random_text_node(r, PMIDS)),
        Article=_one_of(rng, *[article] * 15, None),
        MeshHeadingList=_build_element(
            MeshHeading=_random_list_node(rng, _random_heading)
        ),
        ChemicalList=_build_element(
            Chemical=_random_list_node(
                rng,
                lambda r: {"NameOfSubstance": [{"@UI": r.choice(DESCRIPTOR_CODES)}]},
            )
        ),
        CommentsCorrectionsList=_build_element(
            CommentsCorrections=_random_repeatable_node(
                rng, _random_citation_link, most=12
            )
        ),
        Unknown=_one_of(rng, ABSENT, [[1.5, True], {"a.b": None}]),
    )
    return {"_record_type": "citation", "MedlineCitation": citation}


def _random_document(rng: Random) -> Any:
    deletion = delete_document(
        *_random_items(rng, lambda r: _random_text_node(r, [*PMIDS, "404"]))
    )
    deletion["DeleteCitation"] += [None, {}]
    untyped_record = {"MedlineCitation": {"PMID": ["7"]}}
    return (
        _random_citation(rng)
        if rng.random() < 0.85
        else _one_of(rng, deletion, deletion, deletion, untyped_record, ["a list"])
    )


def _random_raw_rows(rng: Random, ingestion_day_by_file: dict[str, int]) -> list[dict]:
    rows = [
        raw_row(
            _random_document(rng),
            file_name,
            START_TS + day * SECONDS_PER_DAY + index // 3,
            index,
        )
        for file_name, day in ingestion_day_by_file.items()
        for index in range(16)
    ]
    rows[0]["content_hash"] = "0" * 32
    reingested_rows = [
        {**row, "ingestion_ts": row["ingestion_ts"] + SECONDS_PER_DAY}
        for row in rng.sample(rows, 6)
    ]
    return rows + reingested_rows + rows[:1] + rng.sample(rows, 4)


def _random_stored_author(rng: Random) -> dict:
    return {
        "last_name": _one_of(
            rng,
            "Okafor",
            "Okafor",
            "OKAFOR",
            "Öz",
            "😀",
            "～",
            None,
            f"Solo{rng.randrange(30)}",
        ),
        "fore_name": _one_of(rng, "Ada", "", None),
        "person_id": _one_of(rng, "P1", "P2", None),
        "affiliations": _one_of(
            rng,
            None,
            [],
            [None, AFFILIATIONS[0]],
            *([affiliation] for affiliation in AFFILIATIONS),
        ),
    }


def _random_stored_heading(rng: Random) -> dict:
    return {
        "descriptor_ui": _one_of(rng, *DESCRIPTOR_CODES, None),
        "descriptor_name": _one_of(rng, "Name", "D1", None),
        "major_topic": _one_of(rng, "Y", "N", "y", None),
        "qualifiers": _one_of(rng, None, ["q"]),
    }


def _random_stored_article(rng: Random, pmid: str) -> dict:
    return {
        "source_id": pmid,
        "title": _one_of(rng, _random_text(rng), "Same", None),
        "doi": _one_of(
            rng, "10.5555/A", " 10.5555/a ", "10.5555/b", f"10.5555/{pmid}", " ", None
        ),
        "abstract_text": _one_of(
            rng, _random_text(rng), _random_text(rng), _random_text(rng), "", None
        ),
        "pub_year": _one_of(rng, *YEARS, None),
        "publication_date": _one_of(
            rng, dt.date(999, 1, 1), dt.date(2020, 2, 29), dt.date(2024, 1, 1), None
        ),
        "authors": _one_of(
            rng, *[_random_items(rng, _random_stored_author, 3)] * 8, [], None
        ),
        "mesh_terms": _one_of(
            rng, *[_random_items(rng, _random_stored_heading, 9)] * 8, [], None
        ),
        "languages": _one_of(rng, *LANGUAGES, None),
        "file_name": f"u{rng.randint(1, 9)}",
        "ingestion_ts": START_TS + rng.randint(0, 6) * SECONDS_PER_DAY,
    }


def _random_change_events(rng: Random) -> list[dict]:
    rows = []
    for index in range(240):
        pmid = _one_of(
            rng, "7", rng.choice(PMIDS), rng.choice([*map(str, range(140, 180)), None])
        )
        operation = _one_of(rng, *["upsert"] * 8, *["delete"] * 4, "UPSERT", "", None)
        ingestion_ts = (
            START_TS
            + rng.randint(0, 12) * SECONDS_PER_DAY
            + _one_of(rng, 0, 0, 1e-6, -1e-6)
        )
        row = event_row(pmid, operation, f"u{rng.randint(1, 12)}", ingestion_ts, index)
        rows.append({**row, "title": _one_of(rng, row["title"], row["title"], None)})
    reingested_rows = [
        {**row, "ingestion_ts": row["ingestion_ts"] + 3 * SECONDS_PER_DAY}
        for row in rng.sample(rows, 15)
    ]
    return rows + reingested_rows + rng.sample(rows, 15)


def _build_subject_tree() -> list[dict]:
    """Build a hierarchy with a diamond below D1, a D5-D6 cycle, a self-loop on D7, and a dangling parent reference."""
    edges = "D1: D2:D1 D3:D1 D4:D2 D4:D3 D5:D6 D6:D5 D6:D4 D7:D7 D8:D9".split()
    pairs = (edge.split(":") for edge in edges)
    return [
        {"descriptor_ui": ui, "descriptor_name": ui, "parent_ui": parent or None}
        for ui, parent in pairs
    ]


def _build_feed_files() -> list[dict]:
    title = "Salt <i>in</i> H<sub>2</sub>O<!-- c --> <![CDATA[<b>]]>"
    citation_with_markup = citation_xml("2", title, extra=headings_xml("D1", "D2"))
    late_arriving_content = build_gzipped_xml(
        citation_xml("5"),
        citation_xml("1", "Late"),
        citation_xml("8"),
        delete_xml("007"),
    )
    latin1_xml = f"<?xml version='1.0' encoding='ISO-8859-1'?><Set>{citation_xml('3', 'Ångström', '19x7')}</Set>"
    namespaced_citation = citation_xml(
        "4",
        language="ger",
        article="<VernacularTitle xml:lang='de'> </VernacularTitle>",
    )
    files = [
        (
            "baseline",
            "n01.xml.gz",
            1,
            build_gzipped_xml(
                citation_xml("1"),
                citation_with_markup,
                delete_xml("1"),
                citation_xml("007"),
            ),
        ),
        ("baseline", "n02.xml.gz", 1, gzip.compress(latin1_xml.encode("latin-1"))),
        (
            "baseline",
            "n03 +%41.xml.gz",
            1,
            build_gzipped_xml(
                f"<a:Set xmlns:a='urn:a' xmlns='urn:b'>{namespaced_citation}</a:Set>"
            ),
        ),
        ("baseline", "n04.xml.gz", 1, gzip.compress(b"")),
        ("baseline", "n05.xml.gz.tmp", 1, b"half a file"),
        ("archive", "n06.xml.gz", 1, b"never read"),
        (
            "updatefiles",
            "n11.xml.gz",
            2,
            build_gzipped_xml(
                delete_xml("2", "404"), citation_xml("2", "Back"), citation_xml("5")
            ),
        ),
        ("updatefiles", "n14.xml.gz", 2, b""),
        (
            "updatefiles",
            "n15.xml.gz",
            3,
            build_gzipped_xml(citation_xml("6", year=""), delete_xml("5")),
        ),
        ("updatefiles", "n13.xml.gz", 4, late_arriving_content),
    ]
    checksum = hashlib.md5(files[0][3]).hexdigest().upper()
    files += [
        ("baseline", "n01.xml.gz.md5", 1, f"MD5(n01.xml.gz)= {checksum}\n".encode()),
        ("baseline", "n02.xml.gz.md5", 1, b"MD5(n02.xml.gz)= \xff"),
        ("archive", "n04.xml.gz.md5", 1, b""),
    ]
    return [
        {
            "folder": folder,
            "file_name": name,
            "modified_at": dt.datetime(2026, 1, day, 23),
            "content": content,
        }
        for folder, name, day, content in files
    ]


def _build_next_release_files() -> list[dict]:
    files = [
        (
            "baseline",
            "p01.xml.gz",
            build_gzipped_xml(
                citation_xml("1", "Reissued"), citation_xml("4"), delete_xml("4")
            ),
        ),
        (
            "baseline",
            "p02.xml.gz",
            build_gzipped_xml(
                citation_xml("5", "Deleted last year"), citation_xml("9")
            ),
        ),
        (
            "updatefiles",
            "p11.xml.gz",
            build_gzipped_xml(delete_xml("6", "9"), citation_xml("10")),
        ),
    ]
    modified_at = dt.datetime(2027, 1, 1)
    return [
        dict(folder=folder, file_name=name, modified_at=modified_at, content=content)
        for folder, name, content in files
    ]


def _build_feed_downloads() -> list[dict]:
    valid_content = build_gzipped_xml(citation_xml("1"), delete_xml(""))
    other_content = build_gzipped_xml(citation_xml("2"))
    attempts = [
        ("a", None),
        ("a", other_content[:-5]),
        ("a", valid_content),
        ("a", other_content),
        ("b", b"<html>Not found</html>"),
        ("c", b""),
        ("c", valid_content),
        ("d", build_gzipped_xml(citation_xml("3"), "<Open>")),
        ("d", other_content),
    ]
    return [
        {
            "download_id": download_id,
            "file_name": f"{name}.xml.gz",
            "fetched_at": dt.datetime(2026, 2, 1 + download_id // 2),
            "content": content,
        }
        for download_id, (name, content) in enumerate(attempts)
    ]
