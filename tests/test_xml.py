"""Tests for reading gzipped XML. All files are synthetic, and some are intentionally corrupt or oversized."""

import gzip
import json
import tracemalloc

import pytest
from pyspark.errors import PythonException

from citelake.analytics.files import articles_per_year
from citelake.functions.identifiers import canonical_json
from citelake.operators import shred
from citelake.operators.shred import shred_xml, validate_files
from citelake.operators.staging import keyed_events, to_raw_records, stage
from citelake.sources.xml import UnreadableFile, XmlOptions, read_records, to_document
from tests.support.builders import (
    citation_xml,
    delete_xml,
    create_df,
    build_gzipped_xml,
)
from tests.support.compare import assert_same_rows, column

FILE_SCHEMA = "file_name string, content binary"


def parse_documents(content, options=XmlOptions()):
    return [to_document(record, options) for record in read_records(content, options)]


def build_gzipped_citation(inner_xml, prolog="", encoding="utf-8"):
    return gzip.compress(
        f"{prolog}<Set><MedlineCitation>{inner_xml}</MedlineCitation></Set>".encode(
            encoding
        )
    )


@pytest.mark.parametrize(
    "inner, expected",
    [
        ("<A> x  y </A><B/>", {"A": "x  y", "B": None}),
        (
            "<C K='v'/><D K='v'>t</D>",
            {"C": {"@K": "v"}, "D": {"@K": "v", "#text": "t"}},
        ),
        (
            "<PMID>007</PMID><A>1</A><B/><A/><A>3</A>",
            {"PMID": ["007"], "A": ["1", None, "3"], "B": None},
        ),
        ("<A K='1'><K>2</K></A>", {"A": {"@K": "1", "K": "2"}}),
        ("<A>x <b>y</b> z</A>", {"A": {"b": "y", "#text": "x  z"}}),
        (
            "<ArticleTitle>Salt <i>in</i> H<sub>2</sub>O.</ArticleTitle>",
            {"ArticleTitle": "Salt in H2O."},
        ),
        (
            "<AbstractText L='a'><b K='v'><i>x</i></b></AbstractText>",
            {"AbstractText": {"@L": "a", "#text": "x"}},
        ),
        (
            "<Affiliation>x <![CDATA[<y>]]><!-- no --> z<?pi no?></Affiliation>",
            {"Affiliation": "x <y> z"},
        ),
        ("<A>&amp; &#x1F600;</A>", {"A": "& 😀"}),
        ("<a:A xmlns:a='urn:a b'>1</a:A><A xmlns='urn:b'>2</A>", {"A": ["1", "2"]}),
        (
            "<A xmlns:p='urn:p' p:k='1' xml:lang='de'/>",
            {"A": {"@p:k": "1", "@xml:lang": "de"}},
        ),
        ("", None),
    ],
)
def test_converts_xml_to_document(inner, expected):
    assert parse_documents(build_gzipped_citation(inner)) == [
        {"MedlineCitation": expected, "_record_type": "citation"}
    ]


def test_records_are_read_in_document_order_at_any_depth():
    entry_template = "<Entry><Other/><Deep>{}</Deep>{}</Entry>"
    entries = [
        entry_template.format(citation_xml(str(n)), delete_xml(str(n), ""))
        for n in range(900)
    ]
    documents = parse_documents(
        build_gzipped_xml("<Section>", *entries[:500], "</Section>", *entries[500:])
    )
    assert [
        document["MedlineCitation"]["PMID"][0]["#text"] for document in documents[::2]
    ] == [str(n) for n in range(900)]
    assert [document["DeleteCitation"] for document in documents[1::2]] == [
        [{"PMID": [str(n), None]}] for n in range(900)
    ]


def test_record_can_be_root_element():
    assert len(parse_documents(gzip.compress(citation_xml("1").encode()))) == 1


def test_tag_names_are_configurable():
    options = XmlOptions(
        {"Book": "book"},
        flatten_tags=frozenset({"Blurb"}),
        list_tags=frozenset({"Tag"}),
    )
    content = build_gzipped_xml(
        "<Book><Blurb>a <b>b</b></Blurb><Tag>t</Tag><PMID>1</PMID></Book>",
        citation_xml("2"),
    )
    expected_book = {"Blurb": "a b", "Tag": ["t"], "PMID": "1"}
    assert parse_documents(content, options) == [
        {"Book": expected_book, "_record_type": "book"}
    ]


@pytest.mark.parametrize(
    "declared, codec, text",
    [
        ("ISO-8859-1", "latin-1", "Å"),
        ("UTF-8", "utf-8-sig", "Å"),
        ("UTF-16", "utf-16", "😀"),
        ("windows-1252", "cp1252", "€"),
        ("Shift_JIS", "sjis", "医"),
    ],
)
def test_declared_encodings(declared, codec, text):
    content = build_gzipped_citation(
        f"<A>{text}</A>", f"<?xml version='1.0' encoding='{declared}'?>", codec
    )
    assert parse_documents(content)[0]["MedlineCitation"] == {"A": text}


def test_gzip_members_are_read_as_one_file():
    xml = gzip.decompress(build_gzipped_xml(citation_xml("1")))
    assert parse_documents(
        gzip.compress(xml[:30]) + gzip.compress(xml[30:])
    ) == parse_documents(build_gzipped_xml(citation_xml("1")))


@pytest.mark.parametrize(
    "content",
    [
        b"",
        gzip.compress(b""),
        build_gzipped_xml(),
        build_gzipped_xml("<Book/><!-- <MedlineCitation/> -->"),
    ],
    ids=range(4),
)
def test_files_without_records(content):
    assert parse_documents(content) == []


UNREACHABLE_DTD = "<!DOCTYPE Set SYSTEM 'https://dtd.invalid/set.dtd'>"
NESTED_ENTITIES = "".join(
    "<!ENTITY e{} '{}'>".format(n + 1, f"&e{n};" * 10) for n in range(9)
)
ENTITY_BOMB = f"<!DOCTYPE Set [<!ENTITY e0 'x'>{NESTED_ENTITIES}]>"

VALID_FILES = {
    "small entity": lambda: build_gzipped_citation(
        "<A>&e;</A>", "<!DOCTYPE Set [<!ENTITY e 'x'>]>"
    ),
    "unreachable DTD": lambda: build_gzipped_citation("<A>x</A>", UNREACHABLE_DTD),
    "longest text": lambda: build_gzipped_citation(f"<A>{'x' * 10_000_000}</A>"),
    "deep nesting": lambda: build_gzipped_citation("<A>" * 20_000 + "</A>" * 20_000),
    "deep inline markup": lambda: build_gzipped_xml(
        citation_xml("1", "<i>" * 20_000 + "x" + "</i>" * 20_000)
    ),
    "deep wrappers": lambda: build_gzipped_xml(
        "<A>" * 2000, citation_xml("1"), "</A>" * 2000
    ),
    "deep content beside a record": lambda: build_gzipped_xml(
        "<A>" * 2000, "</A>" * 2000, citation_xml("1")
    ),
}
CORRUPT_FILES = {
    "not gzip": lambda: b"<Set/>",
    "cut-off gzip": lambda: build_gzipped_xml(citation_xml("1"))[:-1],
    "wrong checksum": lambda: build_gzipped_xml(citation_xml("1"))[:-8] + bytes(8),
    "cut-off XML": lambda: gzip.compress(f"<Set>{citation_xml('1')}".encode()),
    "only white space": lambda: gzip.compress(b"\n"),
    "mismatched tags": lambda: build_gzipped_citation("<A></B>"),
    "bad bytes": lambda: build_gzipped_citation("<A>Å</A>", encoding="latin-1"),
    "unknown encoding": lambda: build_gzipped_citation(
        "", "<?xml version='1.0' encoding='none'?>"
    ),
    "unknown entity": lambda: build_gzipped_citation("<A>&nbsp;</A>"),
    "entity of an unread DTD": lambda: build_gzipped_citation(
        "<A>&nbsp;</A>", UNREACHABLE_DTD
    ),
    "external entity": lambda: build_gzipped_citation(
        "<A>&e;</A>", f"<!DOCTYPE Set [<!ENTITY e SYSTEM 'file://{__file__}'>]>"
    ),
    "entity bomb": lambda: build_gzipped_citation("<A>&e9;</A>", ENTITY_BOMB),
    "too many bytes of text": lambda: build_gzipped_citation(
        f"<A>{'é' * 5_000_001}</A>"
    ),
    "long text between records": lambda: build_gzipped_xml(
        "<A/>", "x" * 10_000_001, "<B/>"
    ),
}


@pytest.mark.parametrize("case", VALID_FILES)
def test_parses_valid_edge_case_files(case):
    assert len(parse_documents(VALID_FILES[case]())) == 1


@pytest.mark.parametrize("case", CORRUPT_FILES)
def test_rejects_corrupt_files(case):
    with pytest.raises(UnreadableFile):
        parse_documents(CORRUPT_FILES[case]())


def test_canonical_json_handles_deeply_nested_documents():
    document = inner = {"b": ["é", None, {}], "a": []}
    for _ in range(50_000):
        document = {"k": [document]}
    assert (
        canonical_json(document)
        == '{"k": [' * 50_000 + json.dumps(inner, sort_keys=True) + "]}" * 50_000
    )


def test_memory_does_not_grow_with_file_size():
    content = build_gzipped_xml(
        *(f"<Entry>{citation_xml(str(n), 'x' * 2000)}</Entry>" for n in range(5000))
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in read_records(content, XmlOptions())) == 5000
        assert tracemalloc.get_traced_memory()[1] < 3_000_000
    finally:
        tracemalloc.stop()


def enforce_batch_size_limits(monkeypatch):
    """Fail a task if an input batch of files exceeds 6 MB or an output batch of rows exceeds 2 MB."""
    original_expand = shred._expand_batches

    def check_batch_sizes(max_bytes, batches):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise ValueError(f"A batch holds {batch.nbytes} bytes")
            yield batch

    def expand_with_limits(parse_file, added_fields, batches):
        return check_batch_sizes(
            2_000_000,
            original_expand(
                parse_file, added_fields, check_batch_sizes(6_000_000, batches)
            ),
        )

    monkeypatch.setattr(shred, "_expand_batches", expand_with_limits)


def test_input_batch_size_is_bounded_for_many_files(spark, monkeypatch):
    enforce_batch_size_limits(monkeypatch)
    padded_files = (
        f"<Set>{citation_xml(str(n))}{' ' * 500_000}</Set>".encode() for n in range(20)
    )
    rows = [
        ("baseline", f"{n}.xml.gz", gzip.compress(xml, compresslevel=0))
        for n, xml in enumerate(padded_files)
    ]
    files_df = create_df(spark.newSession(), f"feed string, {FILE_SCHEMA}", rows)
    assert_same_rows(articles_per_year(files_df.coalesce(1)), [(2020, 20)])


def test_output_batch_size_is_bounded(spark, monkeypatch):
    enforce_batch_size_limits(monkeypatch)
    content = build_gzipped_xml(
        *(citation_xml(str(n), "x" * 50_000) for n in range(100))
    )
    expected = [
        ("a", n, "citation", canonical_json(document))
        for n, document in enumerate(parse_documents(content))
    ]
    assert_same_rows(
        shred_xml(create_df(spark, FILE_SCHEMA, [("a", content)])), expected
    )


def test_input_batch_size_is_bounded_for_large_file(spark, monkeypatch):
    enforce_batch_size_limits(monkeypatch)
    xml = gzip.decompress(
        build_gzipped_xml(*(citation_xml(str(n), "x" * 50_000) for n in range(250)))
    )
    content = gzip.compress(xml, compresslevel=0)
    expected = [
        ("a", n, "citation", canonical_json(document))
        for n, document in enumerate(parse_documents(content))
    ]
    assert_same_rows(
        shred_xml(create_df(spark.newSession(), FILE_SCHEMA, [("a", content)])),
        expected,
    )


@pytest.mark.parametrize("piece_bytes, batch_rows", [(1, 50), (64, 1), (100, 3)])
def test_chunks_are_reassembled_per_file(spark, monkeypatch, piece_bytes, batch_rows):
    monkeypatch.setattr(shred, "_PIECE_BYTES", piece_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    two_record_content = build_gzipped_xml(citation_xml("1"), delete_xml("2"))
    shift_jis_content = build_gzipped_citation(
        "<A>医</A>", "<?xml version='1.0' encoding='Shift_JIS'?>", "sjis"
    )
    file_rows = [
        ("a", two_record_content),
        ("a", two_record_content),
        ("b", b""),
        ("c", None),
        (None, shift_jis_content),
    ]
    expected = [
        (file_name, n, document["_record_type"], canonical_json(document))
        for file_name, content in file_rows
        for n, document in enumerate(parse_documents(content or b""))
    ]
    assert_same_rows(
        shred_xml(create_df(session, FILE_SCHEMA, file_rows).coalesce(1)), expected
    )

    files_df = create_df(
        session,
        FILE_SCHEMA,
        [("given up at its first bytes", b"<Set/>" * 100), *file_rows],
    ).coalesce(1)
    expected_statuses = [
        ("a", "ok", 1),
        ("a", "ok", 1),
        ("b", "empty", 0),
        ("c", "rejected", None),
        (None, "ok", 1),
    ]
    assert_same_rows(
        validate_files(files_df).select("file_name", "status", "citation_records"),
        [("given up at its first bytes", "rejected", None), *expected_statuses],
    )


def test_record_index_is_continuous_across_output_batches(spark):
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [
            ("a", build_gzipped_xml(*[delete_xml("1")] * 12_000)),
            ("b", build_gzipped_xml(citation_xml("1"))),
        ],
    )
    indexes_df = shred_xml(files_df.coalesce(1)).select("file_name", "record_index")
    assert_same_rows(indexes_df, [("a", n) for n in range(12_000)] + [("b", 0)])


def test_deeply_nested_record_is_staged_or_reported_in_error(spark):
    def build_raw_df(depth):
        content = build_gzipped_citation(
            "<PMID>1</PMID>" + "<A>" * depth + "[" + "</A>" * depth
        )
        files_df = create_df(
            spark, f"feed string, {FILE_SCHEMA}", [("baseline", "deep.xml.gz", content)]
        )
        return to_raw_records(shred_xml(files_df), 1.0)

    assert column(stage(build_raw_df(600)), "pmid") == ["1"]
    for extract_events in (stage, keyed_events):
        with pytest.raises(Exception, match="Record 0 of deep.xml.gz is too deep"):
            extract_events(build_raw_df(2000)).collect()


def test_corrupt_file_raises_in_shredding_and_is_flagged_in_validation(spark):
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [
            ("good.xml.gz", build_gzipped_xml(citation_xml("1"))),
            ("bad.xml.gz", CORRUPT_FILES["cut-off XML"]()),
        ],
    )
    with pytest.raises(PythonException, match="Cannot read bad.xml.gz: malformed XML"):
        shred_xml(files_df).collect()
    statuses_df = validate_files(files_df).select("file_name", "status")
    assert_same_rows(statuses_df, [("good.xml.gz", "ok"), ("bad.xml.gz", "rejected")])
