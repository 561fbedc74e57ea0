"""Test that models score the expected rows, beat naive baselines on holdout articles and avoid label leakage."""

from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from citelake.learning import classify, indexing, neighbours, people, topics
from citelake.queries import literature, predictions
from citelake.sources.dataset import Dataset
from tests.support import plain
from tests.support.builders import article_row, create_df, read_rows, create_table_df
from tests.support.catalog import parametrize_queries
from tests.support.compare import assert_same_rows, column

SAMPLE_FIXTURES = ["sample_dir"]


def read_stored_articles(data_dir):
    return {row["source_id"]: row for row in read_rows(data_dir, "stored_citations")}


def read_articles_with_abstract(data_dir):
    return [
        row
        for row in read_stored_articles(data_dir).values()
        if row["abstract_text"] is not None
    ]


def count_training_headings(articles):
    training_rows = (
        row for pmid, row in articles.items() if not plain.is_held_out(pmid)
    )
    return Counter(
        code for row in training_rows for code in plain.get_heading_codes(row)
    )


@parametrize_queries(predictions.suggest_headings)
def test_every_unindexed_or_holdout_article_gets_five_known_headings(result, data_dir):
    articles = read_stored_articles(data_dir)
    suggestions = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: row.suggestion_rank):
        suggestions[row.source_id].append(row)

    expected_pmids = {
        pmid
        for pmid, row in articles.items()
        if plain.is_held_out(pmid) or not plain.get_heading_codes(row)
    }
    assert set(suggestions) == expected_pmids
    training_headings = set(count_training_headings(articles))
    for rows in suggestions.values():
        assert [row.suggestion_rank for row in rows] == [1, 2, 3, 4, 5]
        assert len({row.descriptor_ui for row in rows} & training_headings) == 5
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@parametrize_queries(predictions.suggest_headings, on=SAMPLE_FIXTURES)
def test_suggested_headings_beat_most_frequent_baseline(result, data_dir):
    articles = read_stored_articles(data_dir)
    top_headings = {
        code for code, _ in count_training_headings(articles).most_common(5)
    }
    baseline_hits = sum(
        len(top_headings & plain.get_heading_codes(row))
        for pmid, row in articles.items()
        if plain.is_held_out(pmid)
    )
    model_hits = sum(
        row.descriptor_ui in plain.get_heading_codes(articles[row.source_id])
        for row in result.collect()
    )
    assert model_hits >= 2 * baseline_hits


@parametrize_queries(predictions.label_abstract_sections)
def test_every_uncategorised_or_holdout_section_gets_a_role(result, data_dir):
    expected = []
    for pmid, article in plain.replay(plain.read_raw_records(data_dir)).items():
        sections = plain.ensure_list(
            plain.get_path(article["citation"], "Article.Abstract.AbstractText")
        )
        for rank, section in enumerate(sections, 1):
            category = plain.get_path(section, "@NlmCategory")
            known_category = category if category in classify.SECTION_ROLES else None
            if plain.text(section) is not None and (
                known_category is None or plain.is_held_out(pmid)
            ):
                expected.append((pmid, rank, known_category))
    assert_same_rows(result.drop("predicted_category"), expected)
    assert {row.predicted_category for row in result.collect()} <= set(
        classify.SECTION_ROLES
    )


@parametrize_queries(predictions.label_abstract_sections, on=SAMPLE_FIXTURES)
def test_section_roles_beat_majority_class_baseline(result):
    rows = result.dropna().collect()
    majority_count = max(Counter(row.known_category for row in rows).values())
    assert sum(
        row.known_category == row.predicted_category for row in rows
    ) >= majority_count + 0.3 * len(rows)


@parametrize_queries(predictions.screen_clinical_trials)
def test_every_untyped_or_holdout_article_gets_a_trial_score(result, data_dir):
    expected = []
    for pmid, article in plain.replay(plain.read_raw_records(data_dir)).items():
        nodes = plain.list_or_empty(
            plain.get_path(
                article["citation"], "Article.PublicationTypeList.PublicationType"
            )
        )
        publication_types = {plain.text(node) for node in nodes} - {None}
        if not publication_types or plain.is_held_out(pmid):
            expected.append(
                (
                    pmid,
                    (
                        "Clinical Trial" in publication_types
                        if publication_types
                        else None
                    ),
                )
            )
    assert_same_rows(result.drop("trial_score"), expected)
    assert all(0 <= row.trial_score <= 1 for row in result.collect())


@parametrize_queries(predictions.screen_clinical_trials, on=SAMPLE_FIXTURES)
def test_trial_scores_meet_auc_threshold(result):
    rows = result.collect()
    trial_scores, other_scores = (
        np.array([row.trial_score for row in rows if row.is_trial is label])
        for label in (True, False)
    )
    assert np.mean(trial_scores[:, None] > other_scores) >= 0.75


@parametrize_queries(predictions.abstract_topics)
def test_every_abstract_has_a_topic_and_duplicates_share_it(result, data_dir):
    rows = result.collect()
    topic_by_pmid = {row.source_id: row.topic for row in rows}
    topic_sizes = Counter(row.topic for row in rows)
    articles = read_articles_with_abstract(data_dir)
    distinct_texts = {(row["title"], row["abstract_text"]) for row in articles}

    assert len(rows) == len(articles)
    assert all(
        row.topic in range(20) and row.topic_size == topic_sizes[row.topic]
        for row in rows
    )
    assert len(
        {
            (row["title"], row["abstract_text"], topic_by_pmid[row["source_id"]])
            for row in articles
        }
    ) == len(distinct_texts)


@parametrize_queries(predictions.abstract_topics, on=SAMPLE_FIXTURES)
def test_topics_correlate_with_mesh_headings(result, data_dir):
    articles = read_stored_articles(data_dir)
    rows = result.collect()
    topic_headings = [
        (row.topic, codes)
        for row in rows
        if (codes := plain.get_heading_codes(articles[row.source_id]))
    ]
    pairs = [
        (a[0] == b[0], len(a[1] & b[1])) for a, b in combinations(topic_headings, 2)
    ]

    assert max(row.topic_size for row in rows) <= len(rows) / 2
    assert np.mean(
        [overlap for same_topic, overlap in pairs if same_topic]
    ) >= 1.5 * np.mean([overlap for _, overlap in pairs])


def check_neighbours_and_get_similarity_ratio(rows, articles):
    """Validate neighbours against exact TF-IDF cosines and return their total similarity relative to the exact top 5."""
    term_freqs = [Counter(plain.tokenize_article(article)) for article in articles]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    idf = np.log(len(term_freqs) / np.array([*doc_freqs.values()]))
    vectors = (
        np.array([[counts[term] for term in doc_freqs] for counts in term_freqs]) * idf
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    index_by_pmid = {article["source_id"]: n for n, article in enumerate(articles)}
    neighbours_by_pmid = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.neighbour_rank):
        assert (
            0
            < row.similarity
            == pytest.approx(
                cosines[index_by_pmid[row.source_id], index_by_pmid[row.neighbour_id]],
                rel=1e-9,
            )
        )
        neighbours_by_pmid[row.source_id].append(row)
    for matches in neighbours_by_pmid.values():
        assert [row.neighbour_rank for row in matches] == [1, 2, 3, 4, 5][
            : len({row.neighbour_id for row in matches})
        ]
        assert [row.similarity for row in matches] == sorted(
            (row.similarity for row in matches), reverse=True
        )
    return sum(row.similarity for row in rows) / np.sort(cosines)[:, -5:].sum()


@parametrize_queries(predictions.approx_similar_abstracts)
def test_similar_abstracts_approximate_exact_nearest_neighbours(result, data_dir):
    assert (
        check_neighbours_and_get_similarity_ratio(
            result.collect(), read_articles_with_abstract(data_dir)
        )
        >= 0.95
    )


def test_similar_abstracts_are_found_with_small_block_size(spark, sample_dir):
    rows = neighbours.similar_abstracts(
        Dataset(spark, sample_dir).citations(), block=12
    ).collect()
    assert (
        check_neighbours_and_get_similarity_ratio(
            rows, read_articles_with_abstract(sample_dir)
        )
        >= 0.8
    )


def generate_low_similarity_articles():
    """Generate random abstracts with no topic structure, so a few orderings rarely put nearest neighbours together."""
    rng = np.random.default_rng(0)
    texts = (
        " ".join(f"w{word}" for word in rng.integers(2_000, size=30))
        for _ in range(700)
    )
    return [
        article_row(str(n), title=None, abstract_text=text)
        for n, text in enumerate(texts)
    ]


def test_similar_abstracts_adds_orderings_until_quality_threshold_is_met(spark):
    articles = generate_low_similarity_articles()
    rows = neighbours.similar_abstracts(
        create_table_df(spark, "stored_citations", articles), block=3
    ).collect()
    assert 0.8 <= check_neighbours_and_get_similarity_ratio(rows, articles) < 0.99


def test_similar_abstracts_falls_back_to_exact_search_when_orderings_cost_as_much(
    spark,
):
    articles = generate_low_similarity_articles()
    citations_df = create_table_df(spark, "stored_citations", articles)
    rows = neighbours.similar_abstracts(
        citations_df, orderings=1, block=350, floor=1
    ).collect()
    assert check_neighbours_and_get_similarity_ratio(rows, articles) == pytest.approx(1)


@parametrize_queries(predictions.disambiguate_authors)
def test_every_named_author_resolves_to_a_person(result, data_dir):
    expected = [
        (pmid, rank, plain.name_key(author))
        for pmid, article in read_stored_articles(data_dir).items()
        for rank, author in enumerate(plain.list_or_empty(article["authors"]), 1)
        if plain.name_key(author) != "||"
    ]
    assert_same_rows(result.dropna().drop("person"), expected)


@parametrize_queries(predictions.disambiguate_authors, on=SAMPLE_FIXTURES)
def test_disambiguates_authors_with_same_name(result, data_dir):
    articles = read_stored_articles(data_dir)
    mentions_by_name = defaultdict(list)
    correct_by_label = defaultdict(list)
    for row in result.collect():
        if registry_id := articles[row.source_id]["authors"][row.author_rank - 1][
            "person_id"
        ]:
            mentions_by_name[row.name_key].append((row, registry_id))
    for mentions in mentions_by_name.values():
        for (a, id_a), (b, id_b) in combinations(mentions, 2):
            if plain.is_held_out(a.source_id) or plain.is_held_out(b.source_id):
                correct_by_label[id_a == id_b].append(
                    (a.person == b.person) == (id_a == id_b)
                )
    assert (
        min(np.mean(correct_by_label[True]), np.mean(correct_by_label[False])) >= 0.85
    )


@parametrize_queries(literature.coauthor_communities)
def test_every_author_is_in_one_community(result, data_dir):
    members = defaultdict(set)
    for row in result.collect():
        members[row.community].add(row.name_key)
    assert_same_rows(
        result,
        [
            (name, min(names), len(names))
            for names in members.values()
            for name in names
        ],
    )
    authors = {
        name
        for row in read_stored_articles(data_dir).values()
        for name in plain.names_of(row)
    }
    assert column(result, "name_key") == sorted(authors)


@parametrize_queries(literature.coauthor_communities, on=SAMPLE_FIXTURES)
def test_communities_have_high_modularity(result, data_dir):
    community_by_author = {row.name_key: row.community for row in result.collect()}
    bylines = map(plain.names_of, read_stored_articles(data_dir).values())
    community_counts = [
        Counter(map(community_by_author.get, names))
        for names in bylines
        if len(names) > 1
    ]
    volumes = sum(community_counts, Counter())
    coverage = (
        sum(
            n * (n - 1) / (counts.total() - 1)
            for counts in community_counts
            for n in counts.values()
        )
        / volumes.total()
    )
    assert (
        coverage - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        >= 0.75
    )


def without_held_out_labels(article):
    if not plain.is_held_out(article["source_id"]):
        return article
    authors = article["authors"] and [
        author and {**author, "person_id": "P9"} for author in article["authors"]
    ]
    return {**article, "authors": authors, "mesh_terms": [{"descriptor_ui": "D99"}]}


@pytest.mark.parametrize(
    "job",
    [
        indexing.suggest_headings,
        topics.abstract_topics,
        people.disambiguate_authors,
        neighbours.similar_abstracts,
    ],
)
def test_model_is_invariant_to_holdout_labels_and_row_order(spark, odd_dir, job):
    if job in (indexing.suggest_headings, people.disambiguate_authors):
        job = partial(job, held_out=predictions.is_holdout())
    articles = list(read_stored_articles(odd_dir).values())
    masked_df = create_table_df(
        spark, "stored_citations", [*map(without_held_out_labels, reversed(articles))]
    )
    assert_same_rows(
        job(masked_df.repartition(3)),
        job(create_table_df(spark, "stored_citations", articles)),
    )


def test_classifier_excludes_holdout_labels_from_training(spark):
    rows = [
        ("2", "a", [1]),
        ("3", "b", [2]),
        ("10", "b", [1]),
        ("11", "b", [1]),
        ("21", "b", [1]),
        ("4", None, []),
    ]
    features_df = create_df(
        spark, "source_id string, label string, features array<int>", rows
    )
    assert column(classify.naive_bayes(features_df, ["a", "b"]), "source_id") == ["4"]
    scores = dict(
        classify.naive_bayes(features_df, ["a", "b"], predictions.is_holdout())
        .drop("label")
        .collect()
    )
    assert set(scores) == {"10", "11", "21", "4"}
    assert scores["10"][0] > scores["10"][1]
    assert scores["4"][0] == scores["4"][1]


def test_author_matches_are_transitive_and_registry_id_links_name_variants(spark):
    def build_author(last_name, affiliation=None, person_id=None):
        return {
            "last_name": last_name,
            "affiliations": [affiliation],
            "person_id": person_id,
        }

    bylines = {
        "2": [build_author("Lind", "North University"), build_author("Okafor")],
        "3": [build_author("Lind", "South Institute", "P1"), build_author("Okafor")],
        "4": [build_author("LIND", "East Lab", "P1")],
        "5": [build_author("Lind", "north university.")],
        "6": [build_author("Lind", "West Clinic")],
        "7": [build_author("Lind")],
    }
    rows = [article_row(pmid, authors=authors) for pmid, authors in bylines.items()]
    citations_df = create_table_df(spark, "stored_citations", rows)
    pmids_by_person = defaultdict(set)
    for row in (
        people.disambiguate_authors(citations_df).filter("author_rank = 1").collect()
    ):
        pmids_by_person[row.person].add(row.source_id)
    assert sorted(map(sorted, pmids_by_person.values())) == [
        ["2", "3", "4", "5"],
        ["6"],
        ["7"],
    ]


def test_high_frequency_coauthor_does_not_merge_authors_with_same_name(spark):
    rows = [article_row(f"{n}5", ["Everywhere", f"Other{n}"]) for n in range(120)]
    rows += [article_row(pmid, ["Everywhere", "Lind"]) for pmid in ("a", "b")]
    resolved_df = people.disambiguate_authors(
        create_table_df(spark, "stored_citations", rows)
    )
    assert len(set(column(resolved_df.filter("name_key = 'Lind||'"), "person"))) == 2


def test_disambiguation_uses_long_bylines_and_all_affiliations_without_merging_registry_ids(
    spark,
):
    def build_byline(affiliations, person_id=None):
        return [
            {"last_name": "Lind", "affiliations": affiliations, "person_id": person_id}
        ]

    bylines = [[f"{size}-{n}" for n in range(size)] for size in (30, 31, 500)] * 2
    rows = [article_row(str(index), names) for index, names in enumerate(bylines)]
    lind_bylines = {
        "p": build_byline(["North"], "P1"),
        "q": build_byline(["North", "South"], "P2"),
        "r": build_byline(["East", "South"]),
    }
    rows += [
        article_row(pmid, authors=authors) for pmid, authors in lind_bylines.items()
    ]
    resolved_df = people.disambiguate_authors(
        create_table_df(spark, "stored_citations", rows)
    )

    assert (
        len(set(column(resolved_df.filter("name_key != 'Lind||'"), "person")))
        == 30 + 31 + 500
    )
    person_by_pmid = dict(
        resolved_df.filter("name_key = 'Lind||'")
        .select("source_id", "person")
        .collect()
    )
    assert person_by_pmid["p"] != person_by_pmid["q"] == person_by_pmid["r"]


def test_term_with_high_document_frequency_still_suggests_its_heading(spark):
    training_examples = [("A", "heart"), ("B", "soil"), ("B", "soil")] * 30
    rows = [
        article_row(str(n), headings=[code], title=title)
        for n, (code, title) in enumerate(training_examples)
    ]
    rows.append(article_row("x", title="heart"))
    suggestions_df = indexing.suggest_headings(
        create_table_df(spark, "stored_citations", rows)
    )
    assert_same_rows(suggestions_df.drop("score"), [("x", 1, "A"), ("x", 2, "B")])
