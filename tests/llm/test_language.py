import zlib

import numpy as np
import pytest

from tastegrid.llm import jobs
from tastegrid.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tastegrid.llm.mixtures import Evidence, select_mixtures
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, prose, stored
from tests.support.compare import assert_rows_equal
from tests.support.spark import collect_rows

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "the an re ing ou st er nd",
    "bb": "sch ung ei ber \u00fc keit en ge",
    "cc": "\u0434\u0430 \u043d\u0435 \u0442\u043e \u0440\u0443 \u0441\u043a",
}
LABELLED_SCHEMA = "lang STRING, text STRING"


def generate_text(lang: str, n_words: int, seed: int = 9) -> str:
    return prose(n_words, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in range(4)
    ]
    edge_cases = [(None, generate_text("bb", 5000)), ("dd", None), ("aa", "")]
    return train_language_model(make_docs_df(spark, rows + edge_cases, LABELLED_SCHEMA))


def test_detects_languages_and_proportions_in_multilingual_text(spark, model):
    word_counts = [{"bb": 200}, {"aa": 300, "bb": 80}, {"cc": 250, "bb": 150, "aa": 70}]
    doc_segments = [
        {lang: generate_text(lang, n_words) for lang, n_words in counts.items()}
        for counts in word_counts
    ]
    docs = [
        (doc_id, "".join(segments.values()))
        for doc_id, segments in enumerate(doc_segments)
    ]
    predictions = (
        identify_languages(make_docs_df(spark, docs), model).sort("doc_id").collect()
    )
    for prediction, segments in zip(predictions, doc_segments, strict=True):
        sizes = np.array([len(text.encode()) for text in segments.values()])
        assert (
            prediction.languages == list(segments)
            and prediction.lang_pred == prediction.languages[0]
        )
        assert prediction.proportions == pytest.approx(sizes / sizes.sum(), abs=0.02)
        assert prediction.score == pytest.approx(prediction.proportions[0])


def test_second_language_requires_likelihood_gain_above_penalty():
    log_likelihoods = np.array([[0.0] * 8 + [-10.0] * 2, [-10.0] * 8 + [0.0] * 2])
    evidence = Evidence.of(log_likelihoods, np.ones(10), np.array([10]))
    assert select_mixtures(evidence, penalty=10)[0].ravel() == pytest.approx(
        [0.8, 0.2], abs=1e-3
    )
    assert select_mixtures(evidence, penalty=15)[0].ravel().tolist() == [1, 0]


def test_edge_case_rows_are_classified_independently(spark, model):
    predictions = collect_rows(
        identify_languages(make_docs_df(spark, EDGE_CASE_DOCS), model)
    )
    assert model.languages == list(SYLLABLES) and len(predictions) == len(
        EDGE_CASE_DOCS
    )
    assert {row[0] for row in predictions if row[1:] == ("und", 0, 0, [], [])} == {
        1,
        2,
        3,
        6,
    }
    assert all(0 <= row[2] <= 1 for row in predictions)
    assert {row[1] for row in predictions if row[0] in (9, 10, None, 2**63 - 1)} == {
        "aa"
    }
    reordered = identify_languages(make_docs_df(spark, EDGE_CASE_DOCS[::-1]), model)
    assert_rows_equal(
        reordered.select("doc_id", "lang_pred", "score"),
        [row[:3] for row in predictions],
    )


def test_filter_keeps_multilingual_docs_and_all_columns(spark, model):
    docs = make_docs_df(
        spark,
        [
            (0, generate_text("aa", 90) + generate_text("bb", 70)),
            (1, "1234"),
            (2, None),
        ],
    )
    assert_rows_equal(
        filter_by_language_confidence(docs, model),
        collect_rows(docs.filter("doc_id = 0")),
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [
        ([], ("und", 0.0)),
        ([("xx", "some words")], ("xx", 1.0)),
        ([("yy", "some words"), ("xx", "some words")], ("xx", 0.5)),
    ],
)
def test_prediction_with_zero_one_or_tied_languages(spark, labelled, verdict):
    model = train_language_model(make_docs_df(spark, labelled, LABELLED_SCHEMA))
    predictions = identify_languages(make_docs_df(spark, [(0, "words")]), model)
    assert_rows_equal(predictions.select("lang_pred", "score"), [verdict])


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(stored(medium_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(jobs.identify_languages(spark, medium_dir))
    assert sorted(row[:2] for row in predictions) == [
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in labels
    ]
    assert (
        np.mean(
            [lang == labels[i] for i, held_out, lang, *_ in predictions if held_out]
        )
        >= 0.99
    )
