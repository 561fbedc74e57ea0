import zlib
from random import Random

import numpy as np
import pytest

from citelake.llm import language, queries
from citelake.llm.training import bounded_sample, softmax
from tests.llm.corpus import make_documents, table, with_conflicting_columns, words

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}


def make_labelled_documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def identify(spark, model, texts):
    return [
        row[0]
        for row in make_documents(spark, enumerate(texts))
        .select(model.identify("text"))
        .collect()
    ]


def test_identify_uses_full_text_and_rejects_unknown_scripts(spark):
    rng = Random(0)

    def generate_text(lang, num_words):
        return " ".join(words(rng, num_words, ALPHABETS[lang]))

    rows = [
        (doc_id, generate_text(lang, 2), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 200)
    ]
    rows += [
        *rows[:5],
        (900, None, "aa"),
        (901, "123", "dd"),
        (902, "abc", None),
        (None, "abc", "aa"),
    ]
    model = language.fit_language_model(make_labelled_documents(spark, rows))
    assert model.languages == tuple(ALPHABETS)

    texts = [
        generate_text("aa", 9),
        generate_text("cc", 9).upper(),
        generate_text("aa", 20_000) + generate_text("bb", 80_000),
        "a" * 200_000,
    ]
    predictions = identify(
        spark, model, [*texts, "漢字文章 東京大阪", None, "", "12 ?! 😀"]
    )
    assert [row.lang for row in predictions[:4]] == [
        "aa",
        "cc",
        "bb",
        "aa",
    ] and not predictions[0].rejected
    assert predictions[4].rejected and predictions[4].lang in ALPHABETS
    assert predictions[5:] == [("und", 0.0, True)] * 3


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0, True)), ([(1, "abc", "aa")], ("aa", 1.0, False))],
)
def test_handles_empty_or_single_row_training_data(spark, rows, expected):
    assert identify(
        spark,
        language.fit_language_model(make_labelled_documents(spark, rows)),
        ["text"],
    ) == [expected]


def test_calibration_recovers_temperature_and_meets_target_precision():
    rng = np.random.default_rng(0)
    true_logits = 3 * rng.normal(size=(20_000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    temperature, min_confidence = language.calibrate(
        4 * true_logits, labels, precision=0.95
    )
    accepted = softmax(4 * true_logits / temperature).max(axis=1) >= min_confidence
    assert temperature == pytest.approx(4, rel=0.1)
    assert (true_logits.argmax(axis=1) == labels)[accepted].mean() == pytest.approx(
        0.95, abs=0.002
    )


def test_bounded_sample_respects_limit_when_population_is_underestimated(spark):
    assert (
        50 <= bounded_sample(spark.range(5000), 100, "id", population=10).count <= 100
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
