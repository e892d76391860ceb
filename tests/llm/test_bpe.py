import hashlib
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegrid.llm import bpe, jobs
from tastegrid.llm.tokenizer import BroadcastTokenizer
from tastegrid.llm.word_bpe import PLAIN_CHARACTERS
from tastegrid.scaling.scratch import create_small_dataframe
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, prose, stored
from tests.support.compare import assert_rows_equal

# Fragments whose encoding changes when split, either near the boundary or far from it.
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        "a",
        "ab",
        "the ",
        " ",
        "\n ",
        "'s",
        "!'",
        "7",
        "\u0301",
        "\u0323",
        "\u1100\u1161",
        "\u03a3",
    ]
    + ["\U0001f600", "<|endoftext|>", "\u0130", "\u00bd", prose(30, seed=1)]
)
TEXTS = st.lists(
    st.builds(str.__mul__, EDGE_CASE_FRAGMENTS, st.sampled_from([1, 2, 3, 300, 701])),
    max_size=8,
)


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def any_tokenizer(spark, request):
    return BroadcastTokenizer(spark, jobs.resolve_tokenizer_path(request.param))


def assert_batch_matches_reference(tokenizer, texts):
    ids, offsets = tokenizer.encode_all(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert np.array_equal(ids[start:end], tokenizer.encode(text))


@settings(deadline=None, derandomize=True)
@given(TEXTS.map("".join), st.lists(st.floats(0, 1), max_size=6))
def test_merged_spans_match_full_encoding_for_any_split(
    any_tokenizer, text, split_fractions
):
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    chunks = [text[start:end] for start, end in pairwise(offsets)]
    spans = [bpe.EncodedSpan(chunk, any_tokenizer.encode(chunk)) for chunk in chunks]
    merged = bpe.merge_encodings(spans, any_tokenizer.encode)
    assert np.array_equal(merged.ids, any_tokenizer.encode(text))


def test_merging_prose_reencodes_only_a_small_window(tokenizer):
    text, chunk_lengths = prose(10_000, seed=2), []

    def encode(chunk: str) -> np.ndarray:
        chunk_lengths.append(len(chunk))
        return tokenizer.encode(chunk)

    halves = text[:30_001], text[30_001:]
    bpe.merge_encodings(
        [bpe.EncodedSpan(half, tokenizer.encode(half)) for half in halves], encode
    )
    assert sum(chunk_lengths) < len(text) / 20


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aeThÉ,!'s1 ") | EDGE_CASE_FRAGMENTS, min_size=1, max_size=4
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, texts):
    assert_batch_matches_reference(tokenizer, texts)


def test_all_plain_characters_match_reference_encoding(tokenizer):
    plain_chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0xD800))))
    assert_batch_matches_reference(
        tokenizer, [" ".join(f"a{c}{c}!{c}1" for c in plain_chars)]
    )


def test_encode_and_decode_match_reference_on_edge_cases(spark, any_tokenizer):
    docs = [
        *EDGE_CASE_DOCS,
        (11, "a\U0001f600" * 3_000),
        *[(None, prose(900, seed=5))] * 2,
    ]
    encoded = bpe.encode_documents(
        make_docs_df(spark, docs), any_tokenizer, leaf_chars=1_000
    )
    ids = [any_tokenizer.encode(text or "").tolist() for _, text in docs]
    decoded = any_tokenizer.library.decode_batch(ids, skip_special_tokens=False)
    expected = zip([doc_id for doc_id, _ in docs], ids, decoded)
    assert_rows_equal(
        encoded.withColumn("text", bpe.decode(F.col("ids"), any_tokenizer)), expected
    )


def test_decode_skips_unknown_ids(spark, any_tokenizer):
    df = create_small_dataframe(
        spark, [([-1, 70, None, 999_999, 71],), (None,)], "ids ARRAY<INT>"
    )
    expected = [(any_tokenizer.library.decode([70, 71]),), (None,)]
    assert_rows_equal(df.select(bpe.decode(F.col("ids"), any_tokenizer)), expected)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode_documents(make_docs_df(spark, []), tokenizer).isEmpty()


def test_job_returns_expected_document_digests(spark, small_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    docs = stored(small_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        jobs.encode_and_decode(spark, small_dir),
        [(i, *compute_digests(text)) for i, text in docs],
    )
