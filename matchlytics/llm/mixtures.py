"""Select mixture components and estimate their weights per document, from word likelihoods.

Likelihoods have one row per component and one column per word. ``word_counts`` gives the number of
consecutive words in each document, which must be at least 1. Results have one column per document.
"""

import numpy as np

from matchlytics.llm.arrays import sizes_to_offsets

# A fit has converged once an iteration improves a document's log-likelihood by less than this.
_TOLERANCE = 0.01


def select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights from greedy forward selection, with 0 for unselected components.

    Each document starts with its best single component. The others are tried in descending order
    of their weight in the full mixture, and added if they improve the log-likelihood by more than
    ``penalty`` times the logarithm of the document's length.
    """
    doc_indices = np.arange(len(word_counts))
    component_loglik = sum_by_document(np.log(likelihoods), word_counts)
    selected = np.arange(len(component_loglik))[:, None] == component_loglik.argmax(
        axis=0
    )
    weights = selected.astype(float)
    loglik = component_loglik.max(axis=0)
    full_weights, full_loglik = fit_mixtures(
        likelihoods, word_counts, np.ones_like(selected)
    )
    min_gain = penalty * np.log1p(word_counts)
    for candidates in np.argsort(-full_weights, axis=0, kind="stable"):
        can_improve = (full_loglik - loglik > min_gain) & ~selected[
            candidates, doc_indices
        ]
        if not can_improve.any():
            continue
        trial_docs = doc_indices[can_improve]
        component_mask = selected[:, trial_docs] | (
            np.arange(len(component_loglik))[:, None] == candidates[trial_docs]
        )
        trial_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        trial_weights, trial_loglik = fit_mixtures(
            trial_likelihoods, word_counts[trial_docs], component_mask
        )
        improved = trial_loglik - loglik[trial_docs] > min_gain[trial_docs]
        selected[:, trial_docs[improved]] = component_mask[:, improved]
        weights[:, trial_docs[improved]] = trial_weights[:, improved]
        loglik[trial_docs[improved]] = trial_loglik[improved]
    return weights


def fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the components in ``component_mask`` by EM and return the weights and log-likelihoods.

    Convergence is checked per document, so results do not depend on the rest of the batch.
    """
    weights = component_mask / component_mask.sum(axis=0)
    loglik = np.full(len(word_counts), -np.inf)
    active_docs = np.arange(len(word_counts))
    while len(active_docs):
        responsibilities = np.repeat(
            weights[:, active_docs].astype(np.float32), word_counts, axis=1
        )
        responsibilities *= likelihoods
        evidence = responsibilities.sum(axis=0)
        responsibilities /= evidence
        weights[:, active_docs] = (
            sum_by_document(responsibilities, word_counts) / word_counts
        )
        new_loglik = sum_by_document(np.log(evidence), word_counts)
        improved = new_loglik - loglik[active_docs] >= _TOLERANCE
        loglik[active_docs] = new_loglik
        if not improved.all():
            likelihoods = likelihoods.compress(np.repeat(improved, word_counts), axis=1)
            active_docs = active_docs[improved]
            word_counts = word_counts[improved]
    return weights / weights.sum(axis=0), loglik


def sum_by_document(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Sum per-word values by document along the last axis."""
    return np.add.reduceat(values, sizes_to_offsets(word_counts)[:-1], axis=-1).astype(
        float
    )
