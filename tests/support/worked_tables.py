"""A synthetic test dataset small enough to compute every expected result by hand."""

from __future__ import annotations

import datetime as dt

from tests.support.builders import (
    article_row,
    delete_document,
    event_row,
    raw_row,
    upsert_document,
)

# As-of timestamp for point-in-time snapshots of the mirror (2025-05-15 00:00 UTC), and one day before and after.
T = 1747267200.0
BEFORE, AFTER = T - 86400, T + 86400


def build_example_tables() -> dict[str, list[dict]]:
    return {
        "change_events": _build_change_events(),
        "stored_citations": _articles(),
        **_build_bronze_tables(),
        "subject_tree": [
            {"descriptor_ui": "D1", "descriptor_name": "Kept", "parent_ui": "D0"},
            {"descriptor_ui": "D3", "descriptor_name": "Root", "parent_ui": None},
        ],
    }


def _build_change_events() -> list[dict]:
    return [
        *[event_row("7", "upsert", "f1", BEFORE)] * 2,
        event_row("7", "delete", "f2", T, 0),
        event_row("7", "upsert", "f2", T, 1),
        event_row("007", "delete", "f2", T),
        event_row("007", "upsert", "f10", AFTER),
        event_row("8", "upsert", "f1", BEFORE),
        event_row("8", "delete", "f3", T + 1),
        event_row("8", "delete", "f3", AFTER),
        event_row("9", "upsert", "f1", BEFORE),
        event_row("9", "UPSERT", "f3", AFTER),
        event_row("10", "upsert", "f3", AFTER),
        event_row(None, "delete", "f3", AFTER),
    ]


def _articles() -> list[dict]:
    def build_author(last_name: str, person_id: str | None, *affiliations: str) -> dict:
        return {
            "last_name": last_name,
            "person_id": person_id,
            "affiliations": list(affiliations),
        }

    def build_heading(descriptor_ui: str, major_topic: str) -> dict:
        return {"descriptor_ui": descriptor_ui, "major_topic": major_topic}

    english_fields = {"languages": ["eng"]}
    return [
        article_row(
            "7",
            **english_fields,
            abstract_text="Chronic pain",
            doi=" 10.1/A ",
            pub_year="2001",
            publication_date=dt.date(2001, 1, 1),
            authors=[
                build_author("Lind", "P1", "North", "Second"),
                build_author("Okafor", None),
                build_author("Lind", "P1"),
            ],
            mesh_terms=[
                build_heading("D1", "Y"),
                build_heading("D1", "Y"),
                build_heading("D2", "N"),
            ],
        ),
        article_row(
            "007",
            **english_fields,
            abstract_text="chronic, CHRONIC",
            doi="10.1/a",
            pub_year="2005",
            authors=[None, build_author("Lind", "P2", "South")],
            mesh_terms=[build_heading("D1", "Y")],
            ingestion_ts=T,
        ),
        article_row(
            "8",
            ["Okafor"],
            title="Chronic",
            doi="10.1/a",
            pub_year="19x7",
            file_name="f0",
        ),
    ]


def _build_bronze_tables() -> dict[str, list[dict]]:
    unchanged_doc = upsert_document("1", ArticleTitle="Same")
    stale_doc = upsert_document("2", ArticleTitle="Old")
    baseline = [unchanged_doc, stale_doc, upsert_document("3")]
    updates = [
        unchanged_doc,
        upsert_document("2", Language=["eng"]),
        delete_document("3", "4"),
        upsert_document("4"),
    ]
    return {
        "bronze_baseline": [
            raw_row(record, "b", BEFORE, index) for index, record in enumerate(baseline)
        ],
        "bronze_updates": [
            *(raw_row(record, "u1", T, index) for index, record in enumerate(updates)),
            *[raw_row(upsert_document("5"), "u2", T, 2)] * 2,
            raw_row(upsert_document("5", ArticleTitle="Edited"), "u2", AFTER, 2),
        ],
    }
