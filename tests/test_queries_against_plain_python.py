"""Test exact queries that cannot be expressed in SQL against pure Python reference implementations."""

import hashlib
import json
from collections import Counter

import numpy as np
import pytest

from citelake.queries import feeds, history, literature, models, streams
from citelake.queries.sql import load_statement
from citelake.sources.xml import FLATTEN_TAGS
from tests.support import plain
from tests.support.builders import create_duckdb_views, compute_content_hash, read_rows
from tests.support.catalog import QUERIES, QUERIES_WITH_SQL, parametrize_queries
from tests.support.compare import assert_same_rows

EMPTY_INPUT_QUERIES = [*QUERIES_WITH_SQL, models.quality_gate_fail_fast]


def exclude_late_files(files):
    return [file for file in files if not plain.is_late(file, files)]


def replay_files(files):
    return plain.replay(plain.records(files))


@parametrize_queries(feeds.xml_shred_documents, streams.stream_feed_to_bronze)
def test_every_record_is_read_exactly_once(result, data_dir):
    assert_same_rows(result, plain.records(plain.feed_files(data_dir)))


@parametrize_queries(feeds.mirror_refresh_all, streams.stream_mirror_refresh)
def test_mirror_matches_replay_of_all_files(result, data_dir):
    assert_same_rows(result, replay_files(plain.feed_files(data_dir)).values())


@parametrize_queries(feeds.mirror_refresh_baseline)
def test_baseline_mirror_returns_knowledge_eligible_articles(result, data_dir):
    articles = replay_files(plain.feed_files(data_dir, "baseline")).values()
    assert_same_rows(result, [row for row in articles if row["in_knowledge"]])


@parametrize_queries(feeds.mirror_refresh_daily)
def test_daily_mirror_excludes_late_files(result, data_dir):
    assert_same_rows(
        result, replay_files(exclude_late_files(plain.feed_files(data_dir))).values()
    )


@parametrize_queries(feeds.late_file_backfill)
def test_backfill_applies_changes_from_late_files(result, data_dir):
    files = plain.feed_files(data_dir)
    before = {
        pmid: row["file_name"]
        for pmid, row in replay_files(exclude_late_files(files)).items()
    }
    after = {pmid: row["file_name"] for pmid, row in replay_files(files).items()}
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "replaced",
    }
    expected = [
        (
            pmid,
            change_types[pmid in before, pmid in after],
            before.get(pmid),
            after.get(pmid),
        )
        for pmid in before | after
        if before.get(pmid) != after.get(pmid)
    ]
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries(feeds.mirror_new_release)
def test_new_release_replaces_baseline_and_keeps_old_updates(result, data_dir):
    old_updates = plain.feed_files(data_dir, "updates")
    before = {
        pmid: row["file_name"]
        for pmid, row in replay_files(plain.feed_files(data_dir)).items()
    }
    after = replay_files(
        old_updates + plain.feed_files(data_dir, table="next_release_files")
    )
    removed_defaults = dict.fromkeys(result.columns) | {
        "in_knowledge": False,
        "author_rows": 0,
        "mesh_rows": 0,
    }
    expected = [
        {**removed_defaults, "source_id": pmid, "status": "removed"}
        for pmid in before.keys() - after
    ]
    for pmid, row in after.items():
        is_carried_over = any(
            file["file_name"] == row["file_name"] for file in old_updates
        )
        expected.append(
            {
                **row,
                "status": (
                    "added"
                    if pmid not in before
                    else "carried" if is_carried_over else "replaced"
                ),
            }
        )
    assert len({row["status"] for row in expected}) == 4
    assert_same_rows(
        result,
        [{**row, "before_file": before.get(row["source_id"])} for row in expected],
    )


@parametrize_queries(feeds.articles_per_year)
def test_articles_per_year(result, data_dir):
    articles = replay_files(plain.feed_files(data_dir)).values()
    year_counts = Counter(
        row["publication_year"] for row in articles if row["in_knowledge"]
    )
    assert_same_rows(result, year_counts.items())


@parametrize_queries(feeds.ingest_baseline_resumable)
def test_resumed_baseline_contains_only_new_release(result, data_dir):
    assert_same_rows(result, plain.records(plain.feed_files(data_dir, "baseline")))


@parametrize_queries(feeds.ingest_updates_by_cursor)
def test_updates_are_loaded_on_arrival_date(result, data_dir):
    records = plain.records(exclude_late_files(plain.feed_files(data_dir, "updates")))
    expected = [
        {**record, "loaded_on": record["modified_at"].date()} for record in records
    ]
    assert_same_rows(result, expected)


@parametrize_queries(feeds.ingest_failed_load_recovery)
def test_recovery_loads_first_valid_download(result, data_dir):
    first_valid_by_file = {}
    downloads = read_rows(data_dir, "feed_downloads")
    for download in sorted(
        downloads, key=lambda row: (row["fetched_at"], row["download_id"])
    ):
        if plain.is_valid_feed_file(download["content"]):
            first_valid_by_file.setdefault(download["file_name"], download)
    assert_same_rows(result, plain.records(first_valid_by_file.values()))


@parametrize_queries(feeds.xml_validate_downloads)
def test_download_validation(result, data_dir):
    def validate_download(download):
        if not plain.is_valid_feed_file(download["content"]):
            return "rejected", None, None, True
        type_counts = Counter(
            record["record_type"] for record in plain.records([download])
        )
        return (
            "ok" if type_counts else "empty",
            type_counts["citation"],
            type_counts["delete"],
            False,
        )

    expected = [
        (row["download_id"], row["file_name"], *validate_download(row))
        for row in read_rows(data_dir, "feed_downloads")
    ]
    assert_same_rows(
        result.withColumn("reason", result["reason"].isNotNull()), expected
    )


@parametrize_queries(feeds.xml_flatten_markup)
def test_flattened_passages(result, data_dir):
    expected = []
    for file in plain.feed_files(data_dir):
        for index, record in enumerate(plain.parse_record_elements(file["content"])):
            passages = [
                element
                for element in record.getElementsByTagName("*")
                if element.localName in FLATTEN_TAGS
            ]
            descendants = {
                element
                for passage in passages
                for element in passage.getElementsByTagName("*")
            }
            for position, passage in enumerate(
                (element for element in passages if element not in descendants), 1
            ):
                text = "".join(plain.iter_character_data(passage)).strip() or None
                tag_count = len(passage.getElementsByTagName("*"))
                expected.append(
                    (
                        file["file_name"],
                        index,
                        position,
                        passage.localName,
                        text,
                        tag_count,
                    )
                )
    assert_same_rows(result, expected)


@parametrize_queries(feeds.feed_file_manifest)
def test_file_manifest(result, data_dir):
    contents = {
        (row["folder"], row["file_name"]): row["content"]
        for row in read_rows(data_dir, "feed_files")
    }

    def get_checksum_status(file):
        md5_sidecar = contents.get((file["folder"], file["file_name"] + ".md5"))
        if md5_sidecar is None:
            return "missing"
        actual_md5 = hashlib.md5(file["content"]).hexdigest().encode()
        return (
            "ok"
            if md5_sidecar.split(b"=")[-1].strip().lower() == actual_md5
            else "mismatch"
        )

    files = plain.feed_files(data_dir)
    expected = [
        (
            f["file_name"],
            f["feed"],
            len(f["content"]),
            plain.is_late(f, files),
            get_checksum_status(f),
        )
        for f in files
    ]
    assert_same_rows(result, expected)


@parametrize_queries(models.silver_incremental_refresh)
def test_daily_incremental_refresh_respects_watermark(result, data_dir):
    raw_records, articles = plain.read_raw_records(data_dir), {}
    for day in sorted({row["ingestion_ts"] // 86_400 for row in raw_records}):
        watermark = max((row["ingestion_ts"] for row in articles.values()), default=0)
        articles = plain.replay(
            [
                row
                for row in raw_records
                if watermark < row["ingestion_ts"] < (day + 1) * 86_400
            ],
            articles,
        )
    assert_same_rows(result, articles.values())


@parametrize_queries(history.content_hash_audit)
def test_hash_audit(result, data_dir):
    hashed_rows = (
        {**row, "actual_hash": compute_content_hash(json.loads(row["raw_data"]))}
        for row in plain.read_raw_records(data_dir)
    )
    mismatches = {
        tuple(row.values()): row
        for row in hashed_rows
        if row["actual_hash"] != row["content_hash"]
    }
    assert mismatches
    assert_same_rows(result, mismatches.values())


@parametrize_queries(literature.coauthor_components)
def test_coauthor_components(result, data_dir):
    components = plain.find_connected_components(
        [plain.names_of(row) for row in read_rows(data_dir, "stored_citations")]
    )
    expected = [
        (name, min(component), len(component))
        for component in components
        for name in component
    ]
    assert_same_rows(result, expected)


@parametrize_queries(literature.collaboration_distance)
def test_collaboration_distance(result, data_dir):
    article_authors = [
        plain.names_of(row) for row in read_rows(data_dir, "stored_citations")
    ]
    article_counts = Counter(name for authors in article_authors for name in authors)
    distances = plain.shortest_path_lengths(
        article_authors,
        min(article_counts, key=lambda name: (-article_counts[name], name)),
    )
    assert_same_rows(result, [(name, distances.get(name)) for name in article_counts])


@parametrize_queries(literature.citation_pagerank)
def test_pagerank_matches_closed_form_solution(result, data_dir):
    articles = plain.replay(plain.read_raw_records(data_dir))
    node_index = {pmid: n for n, pmid in enumerate(articles)}
    size = len(articles)
    adjacency = np.zeros((size, size))
    for pmid, article in articles.items():
        for link in plain.ensure_list(
            plain.get_path(
                article["citation"], "CommentsCorrectionsList.CommentsCorrections"
            )
        ):
            target = plain.text(
                next(iter(plain.list_or_empty(plain.get_path(link, "PMID"))), None)
            )
            if (
                plain.get_path(link, "@RefType") == "Cites"
                and target in node_index
                and target != pmid
            ):
                adjacency[node_index[target], node_index[pmid]] = 1
    transitions = np.where(adjacency.any(axis=0), adjacency, 1.0)
    expected_scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(size, 0.15 / size),
    )

    rows = sorted(result.collect(), key=lambda row: node_index[row.source_id])

    assert [row.citers for row in rows] == list(adjacency.sum(axis=1))
    assert [row.score for row in rows] == pytest.approx(expected_scores, rel=1e-3)


@parametrize_queries(
    models.quality_gate_fail_fast, on=("odd_dir", "sample_dir", "empty_dir")
)
def test_quality_gate_fails_fast_on_null_keys_then_on_mesh_violations(result, data_dir):
    with create_duckdb_views(data_dir) as connection:
        totals_sql = f"SELECT model, sum(violations) FROM ({load_statement('quality_check_report')}) GROUP BY model"
        violations = dict(connection.sql(totals_sql).fetchall())
    model_order = [
        "stage_baseline",
        "stage_updates",
        "change_log",
        "silver",
        "authors",
        "mesh",
        "knowledge",
    ]
    expected = []
    for build, counts in [
        ("raw", violations),
        ("keyed", violations | dict.fromkeys(model_order[:3], 0)),
    ]:
        has_failed = False
        for model in model_order:
            outcome = (
                ("skipped", None)
                if has_failed
                else ("failed" if counts[model] else "passed", counts[model])
            )
            expected.append((build, model, *outcome))
            has_failed = has_failed or counts[model] > 0
    assert_same_rows(result, expected)


@parametrize_queries(
    *(query for query in QUERIES.values() if query not in EMPTY_INPUT_QUERIES),
    on=["empty_dir"],
)
def test_empty_input_returns_no_rows(result):
    assert result.count() == 0
