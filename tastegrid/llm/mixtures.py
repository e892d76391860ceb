"""Vectorized estimation of the languages in each document and their mixture proportions."""

from dataclasses import dataclass

import numpy as np

from tastegrid.llm.texts import sizes_to_offsets

_ITERATIONS = 8

# Cap each span's likelihood ratio against a language at a million to one, so that a single name or
# quoted word cannot outweigh the penalty for adding a language.
_MIN_LIKELIHOOD = 1e-6


@dataclass(frozen=True)
class Evidence:
    """Per-span language likelihoods for a batch of documents. Each span is assumed monolingual.

    Attributes:
        likelihoods: Shape (languages, spans), relative to each span's most likely language.
        weights: The fraction of each span that is text, from 0 to 1.
        n_spans: The number of spans in each document, at least 1.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    n_spans: np.ndarray

    @classmethod
    def of(
        cls, log_likelihoods: np.ndarray, weights: np.ndarray, n_spans: np.ndarray
    ) -> "Evidence":
        relative = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return cls(
            np.maximum(relative, _MIN_LIKELIHOOD), weights + _MIN_LIKELIHOOD, n_spans
        )

    def only(self, doc_mask: np.ndarray) -> "Evidence":
        """Return the evidence for the documents selected by a boolean mask."""
        span_mask = np.repeat(doc_mask, self.n_spans)
        likelihoods = self.likelihoods.compress(span_mask, axis=1)
        return Evidence(likelihoods, self.weights[span_mask], self.n_spans[doc_mask])

    def total(self, span_values: np.ndarray) -> np.ndarray:
        """Sum per-span values by document along the last axis."""
        return np.add.reduceat(
            span_values, sizes_to_offsets(self.n_spans)[:-1], axis=-1
        )

    def fit(self, initial_proportions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return proportions of shape (languages, documents) and log likelihoods.

        A language whose initial proportion is zero is excluded from that document's mixture.
        """
        proportions = initial_proportions
        for _ in range(_ITERATIONS):
            joint = self._joint(proportions)
            joint *= self.weights / joint.sum(axis=0)
            proportions = self.total(joint)
            proportions /= proportions.sum(axis=0)
        return proportions, self.total(np.log(self._joint(proportions).sum(axis=0)))

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return np.repeat(proportions, self.n_spans, axis=1) * self.likelihoods


def select_mixtures(
    evidence: Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return proportions of shape (languages, documents) and each primary language's confidence.

    Uses greedy forward selection, starting from each document's most likely single language.
    Candidates are tried in descending order of their proportion in the full mixture, and are added
    as long as each improves the log likelihood by more than `penalty + log(n_spans) / 2`. The
    confidence is the posterior of the primary language against all excluded languages.
    """
    monolingual_ll = evidence.total(np.log(evidence.likelihoods))
    doc_indices = np.arange(monolingual_ll.shape[1])
    best_ll = monolingual_ll.max(axis=0)
    proportions = np.zeros_like(monolingual_ll)
    proportions[monolingual_ll.argmax(axis=0), doc_indices] = 1
    full_mixture, _ = evidence.fit(np.ones_like(monolingual_ll))
    min_gain = penalty + np.log(evidence.n_spans) / 2

    active = np.ones(len(doc_indices), bool)
    for candidate in np.argsort(2 * proportions - full_mixture, axis=0, kind="stable")[
        :-1
    ]:
        allowed = proportions > 0
        allowed[candidate, doc_indices] = True
        trial, trial_ll = evidence.only(active).fit(allowed[:, active])
        accepted = trial_ll - best_ll[active] > min_gain[active]
        active[active] = accepted
        if not active.any():
            break
        proportions[:, active], best_ll[active] = trial[:, accepted], trial_ll[accepted]

    primary_ll = monolingual_ll[proportions.argmax(axis=0), doc_indices]
    excluded_ll = np.logaddexp.reduce(
        np.where(proportions > 0, -np.inf, monolingual_ll), axis=0
    )
    return proportions, np.exp(primary_ll - np.logaddexp(primary_ll, excluded_ll))
