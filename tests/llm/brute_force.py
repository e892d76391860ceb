"""Brute-force reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(edges) -> dict:
    """Map each node in `edges` to the smallest ID in its connected component."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def _with_components(ids, counts, edges) -> list[tuple]:
    roots = components(edges)
    return [(i, n, roots.get(i, i), roots.get(i, i) == i) for i, n in zip(ids, counts)]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicates(docs, width: int, threshold_pct: int = 80) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        and 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return _with_components(
        [i for i, _ in doc_shingles],
        [len(shingle_set) for _, shingle_set in doc_shingles],
        edges,
    )


def near_duplicate_vectors(rows, threshold: float = 0.98) -> list[tuple]:
    unit_vectors = {}
    for index, (vec_id, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [], float)
        if None not in (vec_id, label) and np.isfinite(vector).all() and vector.any():
            unit_vectors[index] = (label, len(vector)), vector / np.linalg.norm(vector)
    pairs = [
        (a, b)
        for (a, (left_key, left)), (b, (right_key, right)) in combinations(
            unit_vectors.items(), 2
        )
        if left_key == right_key and left @ right >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(index for pair in pairs for index in pair)
    counts = [degrees[index] for index in range(len(rows))]
    return _with_components(ids, counts, [(ids[a], ids[b]) for a, b in pairs])


def enumerate_segmentations(data: bytes, pieces) -> list[list[bytes]]:
    if not data:
        return [[]]
    prefixes = (
        data[:size] for size in range(1, len(data) + 1) if data[:size] in pieces
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(data[len(prefix) :], pieces)
    ]


def base_scores(docs, is_held_out) -> list[tuple]:
    """Return `(doc_id, held_out, n_tokens, n_known, train_tokens, base_score)` per document."""
    tokenized = [
        (i, is_held_out(i), [*split_words(lower(text)), None]) for i, text in docs
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, held_out, tokens in tokenized
    ]


def split_license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def license_scan(
    text: str | None, templates, phrases, threshold_pct: int = 80
) -> tuple:
    """Return the license scan columns from `n_words` onward, ending with the match count."""

    def get_bigrams(passage: str) -> set:
        words = split_license_words(passage)
        return set(zip(words, words[1:]))

    words = split_license_words(text)
    phrase_hits = [
        (start, label)
        for phrase, label in phrases.items()
        for phrase_words in [phrase.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    template_bigrams = [(label, get_bigrams(template)) for label, template in templates]
    matches = [
        (label, len(block_bigrams & bigrams) / len(bigrams))
        for block_bigrams in map(
            get_bigrams, re.split(r"[.!?]\r?\n|\n(?=[ \t\r]*\n)", text or "")
        )
        for label, bigrams in template_bigrams
        if 100 * len(block_bigrams & bigrams) >= threshold_pct * len(bigrams)
    ]
    starts = [start for start, _ in phrase_hits]
    base_labels = {label for _, label in phrase_hits}
    return (
        len(words),
        len(phrase_hits),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {label for label, _ in matches})),
        max((containment for _, containment in matches), default=0.0),
        len(matches),
    )


def base_measurements(text: str | None) -> tuple:
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )
