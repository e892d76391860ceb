"""License detection using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains a minimum percentage of the
template's tokens. Tokens are ordered by ascending frequency across all blocks, and the prefix,
length and positional filters of Xiao, Wang, Lin and Yu (WWW 2008) prune the candidate pairs before
verification.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.license_templates import PHRASES, TEMPLATES
from tastegrid.llm.texts import (
    Words,
    chunk_batches,
    flatten_bytes,
    select_id_and_text,
    build_list_array,
    split_words,
)
from tastegrid.scaling.limits import BROADCAST_BYTES, limit, repartition_if_needed
from tastegrid.scaling.scratch import materialize, create_small_dataframe

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Split on a newline only after a sentence or before a blank line, so wrapped lines stay together.
_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")

_SCAN_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, places ARRAY<STRUCT<word: BIGINT, label: STRING>>, "
    "blocks ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT, tokens: ARRAY<INT>>>"
)
_CHUNK_BYTES = 4 << 20
_INDEX_ROW_BYTES = 128


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Return the license labels and match positions for each document.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Word
    positions are zero-based. The output columns are `doc_id, n_words` and:

    - `n_base, first_word, last_word, base_labels`: the number of exact phrase matches, the start
      positions of the first and last match (null if there are none), and their labels.
    - `labels`: the union of phrase and template labels. Both label columns are sorted and
      comma-separated.
    - `score`: the highest containment of a matched template in a single block, or 0.
    - `matches`: one entry per matching (block, template) pair.

    Null or empty text has no words and no labels. Each row is scanned in full and independently,
    regardless of its id. Other columns are ignored.

    Args:
        templates: (label, text) pairs. Each text must have at least two words.
        phrases: Mapping from exact-match phrase to label.
        percent: Minimum percentage of a template's tokens that a block must contain.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    scanner = _LicenseScanner([text for _, text in templates], phrases)
    n_tokens = sum(map(len, scanner.template_tokens))
    if n_tokens * _INDEX_ROW_BYTES > limit(docs.sparkSession, BROADCAST_BYTES):
        raise ValueError(f"the templates do not fit in {BROADCAST_BYTES}")

    scanned = repartition_if_needed(select_id_and_text(docs), "doc_id").mapInArrow(
        scanner.scan, _SCAN_SCHEMA
    )
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    blocks = scanned.selectExpr("row", "inline(blocks)")
    labels = enumerate(label for label, _ in templates)
    labels = create_small_dataframe(
        docs.sparkSession, labels, "template INT, label STRING"
    )
    matches = containment_join(blocks, scanner.template_tokens, percent)
    matches = matches.join(F.broadcast(labels), "template")
    match = F.struct("first_word", "n_words", "label", "containment")
    matches = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("found")
    )

    def format_labels(labels_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({labels_expr})), ',')"

    joined = scanned.join(matches, "row", "left")
    return joined.withColumn("matches", F.coalesce("found", F.array())).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        f"{format_labels('places.label')} AS base_labels",
        f"{format_labels('concat(places.label, matches.label)')} AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
        "matches",
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[set[int]], percent: int
) -> DataFrame:
    """Join blocks to templates where the block contains at least `percent`% of the template tokens.

    Adds the columns `template` (an index into `templates`) and `containment`.

    Args:
        blocks: Rows with a `tokens` array of distinct ids, each of which occurs in some template.
        templates: Sets of token ids. Ids must be contiguous and start at 0.
    """
    tokens = sorted(set().union(*templates))
    token_counts = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    sorted_tokens = sorted(tokens, key=lambda token: frequency.get(token, 0))
    token_ranks = np.argsort(sorted_tokens).tolist()
    ranked = enumerate(
        sorted(token_ranks[token] for token in template) for template in templates
    )
    ranked = create_small_dataframe(
        blocks.sparkSession, ranked, "template INT, wanted ARRAY<INT>"
    )

    # Prefix filter: a block with none of a template's rarest tokens cannot reach the threshold.
    index = ranked.selectExpr(
        "*", f"int(ceil({percent} * size(wanted) / 100)) AS needed"
    )
    prefix = "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS rank"
    index = index.selectExpr("template", "needed", prefix)

    # Length filter: drop blocks with too few tokens to match even the shortest template.
    min_template_size = min(map(len, templates), default=0)
    probes = blocks.filter(f"100 * size(tokens) >= {percent * min_template_size}")
    ranks = F.split(F.lit(" ".join(map(str, token_ranks))), " ").try_cast("array<int>")
    probes = probes.withColumn(
        "ranks", F.sort_array(F.transform("tokens", lambda t: ranks[t]))
    )
    probes = probes.selectExpr("*", "posexplode(ranks) AS (position, rank)")

    # Positional filter: enough tokens must remain from the first shared one to reach the threshold.
    candidates = probes.join(F.broadcast(index), "rank").filter(
        "size(ranks) - position >= needed"
    )
    return (
        candidates.join(F.broadcast(ranked), "template")
        .selectExpr("*", "array_intersect(ranks, wanted) AS shared")
        .filter("rank = array_min(shared) AND size(shared) >= needed")
        .selectExpr(
            *blocks.columns, "template", "size(shared) / size(wanted) AS containment"
        )
    )


class _LicenseScanner:
    """Extracts exact phrase matches and per-block template tokens from texts."""

    def __init__(self, templates: Sequence[str], phrases: Mapping[str, str]) -> None:
        words = split_words(pa.array([*templates, *phrases], pa.string()), _SEPARATORS)
        self._vocabulary, ids = words.distinct()
        sequences = [
            ids[start:end].astype(np.int64) for start, end in pairwise(words.bounds)
        ]
        bigrams = [self._pair(seq[:-1], seq[1:]) for seq in sequences[: len(templates)]]
        self._phrases = sequences[len(templates) :]
        if not all(len(seq) for seq in [*bigrams, *self._phrases]):
            raise ValueError("a template needs two words and a phrase one")
        self._phrase_labels = pa.array(phrases.values(), pa.string())
        self._pairs = np.unique(np.concatenate([[-1], *bigrams]))[1:]
        self.template_tokens = [
            set(np.searchsorted(self._pairs, seq).tolist()) for seq in bigrams
        ]

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            words = split_words(chunk["text"], _SEPARATORS)
            ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "places": self._places(ids, words.bounds),
                    "blocks": self._blocks(
                        ids, words.bounds, _block_bounds(chunk["text"], words)
                    ),
                }
            )

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def _places(self, ids: np.ndarray, text_bounds: np.ndarray) -> pa.ListArray:
        matches = [np.zeros((0, 2), np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(ids == phrase[0])
            starts = starts[
                starts + len(phrase)
                <= text_bounds[_find_segment_indices(text_bounds, starts) + 1]
            ]
            for offset, word_id in enumerate(phrase):
                starts = starts[ids[starts + offset] == word_id]
            matches.append(np.column_stack([starts, np.full_like(starts, phrase_id)]))
        starts, phrase_ids = np.unique(np.concatenate(matches), axis=0).T
        return _group_matches_by_text(
            text_bounds, "word", starts, label=self._phrase_labels.take(phrase_ids)
        )

    def _blocks(
        self, ids: np.ndarray, text_bounds: np.ndarray, bounds: np.ndarray
    ) -> pa.ListArray:
        starts = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        block_ids = _find_segment_indices(bounds, starts)
        bigrams = self._pair(ids[starts], ids[starts + 1])
        is_token = np.isin(bigrams, self._pairs) & (starts + 1 < bounds[block_ids + 1])
        n_tokens = max(1, len(self._pairs))
        keys = block_ids[is_token] * n_tokens + np.searchsorted(
            self._pairs, bigrams[is_token]
        )
        block_ids, token_ids = np.divmod(np.unique(keys), n_tokens)
        blocks, token_offsets = np.unique(block_ids, return_index=True)
        tokens = build_list_array(
            token_ids.astype(np.int32), np.append(token_offsets, len(token_ids))
        )
        n_words = np.diff(bounds)[blocks]
        return _group_matches_by_text(
            text_bounds, "first_word", bounds[blocks], n_words=n_words, tokens=tokens
        )


def _block_bounds(texts: pa.Array, words: Words) -> np.ndarray:
    """Return the word offset at which each block starts, followed by the total word count."""
    breaks = [match.start() for match in _BLOCK_END.finditer(flatten_bytes(texts)[0])]
    return np.union1d(
        words.bounds, np.searchsorted(words.starts, np.array(breaks, np.int64))
    )


def _find_segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, side="right") - 1


def _group_matches_by_text(
    text_bounds: np.ndarray, position_field: str, positions: np.ndarray, **fields
) -> pa.ListArray:
    """Group matches by text, making their word positions relative to the start of that text.

    `positions` must be sorted in ascending order.
    """
    relative_positions = (
        positions - text_bounds[_find_segment_indices(text_bounds, positions)]
    )
    matches = pa.record_batch(
        {position_field: relative_positions, **fields}
    ).to_struct_array()
    return build_list_array(matches, np.searchsorted(positions, text_bounds))
