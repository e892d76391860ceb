import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import jobs, lattice
from tastegrid.llm.lattice import Vocabulary
from tastegrid.llm.likelihood import score_documents
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, stored
from tests.support.compare import assert_rows_equal
from tests.support.spark import collect_rows

SCORES = {
    b" a": -1.0,
    b"a": -2.0,
    b"ab": -1.5,
    b"b": -2.5,
    b"bab": -3.0,
    b"\xc3\xa9": -6.0,
}
VOCABULARY = Vocabulary.of(SCORES)
WEIGHTS = {
    piece: -6.0 for piece in [b"", *(bytes([byte]) for byte in range(256))]
} | SCORES
PROBABILITIES = {
    piece: math.exp(weight) / sum(map(math.exp, WEIGHTS.values()))
    for piece, weight in WEIGHTS.items()
}


def weighed_cuts(
    word: str, probabilities=PROBABILITIES
) -> list[tuple[list[bytes], float]]:
    segmentations = (
        brute_force.enumerate_segmentations(f" {word}".encode(), probabilities)
        if word
        else [[b""]]
    )
    return [
        (pieces, math.prod(map(probabilities.get, pieces))) for pieces in segmentations
    ]


def expected_uses(words) -> Counter:
    counts = Counter()
    for segmentations in map(weighed_cuts, words):
        for pieces, weight in segmentations:
            for piece in pieces:
                counts[piece] += weight / sum(weight for _, weight in segmentations)
    return counts


def log10_likelihood(text: str, probabilities=PROBABILITIES) -> float:
    word_segmentations = (
        weighed_cuts(word, probabilities) for word in [*text.split(), ""]
    )
    return sum(
        math.log10(sum(weight for _, weight in segmentations))
        for segmentations in word_segmentations
    )


@pytest.mark.parametrize("strip_size", [1, 1 << 17])
def test_forward_backward_matches_sum_over_all_segmentations(monkeypatch, strip_size):
    monkeypatch.setattr(lattice, "_STRIP_SIZE", strip_size)
    words = ["a", "", "abab", "b\u00e9\u65e5", "z", "babababababab", "aababbabaababbab"]
    scores = VOCABULARY.log_likelihoods(pa.array(words), VOCABULARY.log_probs[:, None])
    assert np.allclose(
        scores[:, 0], [np.log(sum(w for _, w in weighed_cuts(x))) for x in words]
    )
    counts = VOCABULARY.expected_uses(
        pa.array(words), np.full(len(words), 2), VOCABULARY.log_probs
    )
    expected = expected_uses(2 * words)
    assert np.allclose(counts, [expected[piece] for piece in WEIGHTS])


def test_model_uses_only_vocabulary_and_training_documents(spark):
    docs = [(0, "abab ab"), (1, "bab a ab"), (2, "bbbb abz")]
    counts = expected_uses(["abab", "ab", "", "bab", "a", "ab", ""])
    adapted_probs = {
        k: (counts[k] + 1000 * p) / (counts.total() + 1000)
        for k, p in PROBABILITIES.items()
    }
    scored = score_documents(
        make_docs_df(spark, docs), VOCABULARY, "doc_id = 2", frequent_words=2
    )
    expected = [
        (doc_id, log10_likelihood(text, adapted_probs), log10_likelihood(text))
        for doc_id, text in docs
    ]
    assert_rows_equal(scored.select("doc_id", "score", "vocabulary_score"), expected)


def test_scores_all_edge_case_rows(spark):
    scored = score_documents(
        make_docs_df(spark, EDGE_CASE_DOCS),
        VOCABULARY,
        "doc_id = 10",
        frequent_words=50,
    )
    expected = brute_force.base_scores(EDGE_CASE_DOCS, lambda doc_id: doc_id == 10)
    assert_rows_equal(scored.drop("score", "vocabulary_score"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scored.select("score"))
    )


@pytest.mark.parametrize("docs", [[], [(1, "abab")]])
def test_falls_back_to_vocabulary_without_training_documents(spark, docs):
    scored = score_documents(make_docs_df(spark, docs), VOCABULARY, held_out="true")
    assert_rows_equal(
        scored,
        [
            (i, True, 2, 0, 0, 0.0, log10_likelihood(t), log10_likelihood(t))
            for i, t in docs
        ],
    )


def test_job_outperforms_vocabulary_baseline_on_held_out_documents(spark, small_dir):
    scored = jobs.score_likelihood(spark, small_dir)
    docs = stored(small_dir, "documents", "doc_id", "text")
    expected = brute_force.base_scores(
        docs, lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    )
    assert_rows_equal(scored.drop("score", "vocabulary_score"), expected)
    totals = (
        scored.filter("held_out")
        .selectExpr("sum(score)", "sum(vocabulary_score)")
        .first()
    )
    assert totals[0] > 0.8 * totals[1]
