import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import jobs
from tastegrid.llm.packing import (
    PackingConfig,
    Piece,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
    explode_pieces,
)
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, stored
from tests.support.compare import assert_rows_equal
from tests.support.spark import get_final_plan, collect_rows


def check_and_get_sequence_lengths(
    pieces, docs, reference_tokenizer, capacity: int
) -> list[int]:
    """Assert that every token is packed exactly once with no gaps, and return sequence lengths."""
    token_ids_by_doc = defaultdict(list)
    unpacked_tokens = Counter()
    sequence_lengths = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        token_ids_by_doc[doc_id, len(ids)].append(ids)
        unpacked_tokens.update(
            (doc_id, len(ids), position) for position in range(len(ids))
        )
    sorted_pieces = sorted(pieces, key=lambda piece: piece[6])
    for doc_id, start, length, crc, n_ids, sequence_id, offset, *_ in sorted_pieces:
        assert crc in [
            zlib.crc32(ids[start : start + length])
            for ids in token_ids_by_doc[doc_id, n_ids]
        ]
        assert length > 0 and offset == sequence_lengths[sequence_id]
        unpacked_tokens.subtract(
            (doc_id, n_ids, position) for position in range(start, start + length)
        )
        sequence_lengths[sequence_id] += length
    assert (
        not any(unpacked_tokens.values()) and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


def packed_lengths(lengths, config: PackingConfig) -> list[list[int]]:
    documents = (
        Piece(n, length, 0, np.zeros(length)) for n, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in fill_sequences(documents, config)
    ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5),
    st.integers(1, 60),
)
def test_subset_sum_finds_largest_total_within_capacity(length_counts, capacity):
    choices = product(*(range(available + 1) for available in length_counts.values()))
    totals = (
        sum(length * n for length, n in zip(length_counts, choice))
        for choice in choices
    )
    solution = solve_subset_sum(length_counts.items(), capacity)
    assert all(n <= length_counts[length] for length, n in solution.items())
    best_total = max(total for total in totals if total <= capacity)
    assert sum(length * n for length, n in solution.items()) == best_total


def test_finds_exact_fit_where_greedy_packing_leaves_gaps():
    sequences = packed_lengths(
        [5, 4, 3, 3, 3, 2], PackingConfig(capacity=10, max_slack=10)
    )
    assert sorted(map(sorted, sequences)) == [[2, 3, 5], [3, 3, 4]]


def test_splits_documents_only_when_max_slack_is_exceeded():
    lengths = [2100] * 1000
    assert packed_lengths(lengths, PackingConfig(max_slack=4096)) == [[2100]] * 1000
    assert len(packed_lengths(lengths, PackingConfig())) <= 1.01 * sum(lengths) / 4096


def test_edge_case_docs_are_fully_packed_regardless_of_input_order(
    spark, tokenizer, library
):
    def pack(docs):
        return explode_pieces(
            pack_documents(
                make_docs_df(spark, docs), tokenizer, PackingConfig(64, 2, 1, 3)
            )
        )

    pieces = collect_rows(pack(EDGE_CASE_DOCS))
    assert (
        sorted(
            check_and_get_sequence_lengths(pieces, EDGE_CASE_DOCS, library, capacity=64)
        )[1]
        >= 63
    )
    assert_rows_equal(pack(EDGE_CASE_DOCS[::-1]), pieces)


def test_sequence_ids_are_unique_across_partitions(
    spark, tokenizer, library, tight_limits
):
    docs = [(n, "word " * n) for n in range(40)]
    pieces = collect_rows(
        explode_pieces(
            pack_documents(make_docs_df(spark, docs), tokenizer, PackingConfig(32))
        )
    )
    check_and_get_sequence_lengths(pieces, docs, library, capacity=32)
    assert len({piece[5] >> 32 for piece in pieces}) == 2


def test_pack_sequences_job_minimizes_sequence_count_without_shuffle(
    spark, small_dir, library
):
    pieces_df = jobs.pack_sequences(spark, small_dir)
    docs = stored(small_dir, "documents", "doc_id", "text")
    lengths = check_and_get_sequence_lengths(
        collect_rows(pieces_df), docs, library, capacity=4096
    )
    assert len(lengths) == -(-sum(lengths) // 4096)
    assert "Exchange" not in get_final_plan(pieces_df)
