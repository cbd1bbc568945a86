"""A semi-Markov conditional random field over hashed span-level features.

See Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction" (2004). A token sequence
is split into segments: single non-entity tokens, which have label 0, and candidate spans of bounded length, which
have an entity label. A segmentation's score is the sum of its span feature weights and label transition scores.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from quayside.llm.learning import log_sum_exp, sum_rows_by_group

IMPOSSIBLE_SCORE = -1e9
EPOCHS = 3
BATCH_SEQUENCES = 48
LEARNING_RATE = 0.4
# Fraction of features dropped in each training step, so that the model generalises to unseen span shapes.
DROPOUT = 0.2

Segment = tuple[int, int, int]


class Lattice(NamedTuple):
    """The candidate spans of a sequence, as end-exclusive token offsets, with a row of feature indices per span."""

    tokens: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class SemiCrf(NamedTuple):
    """Model parameters: ``weights`` indexed by (feature, entity label), ``transitions`` by (previous, next) label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, blocks: Iterable[Lattice]) -> list[Segment]:
        """Return the (start, end, label) entities of the best segmentation, chosen jointly by Viterbi decoding.

        The candidates of one sequence may be split across several ``blocks`` to limit memory use on long sequences.
        """
        transitions = self.transitions
        spans_by_end = defaultdict(list)
        # Prune spans whose tokens score higher as non-entities regardless of the neighbouring labels.
        max_gains = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[:1]
        ).max(axis=1)
        for n_tokens, starts, ends, features in blocks:
            scores = self.weights[features].sum(axis=1)
            for span, entity_type in np.argwhere(
                scores + max_gains > (ends - starts - 1)[:, None] * transitions[0, 0]
            ).tolist():
                spans_by_end[ends[span]].append(
                    (int(starts[span]), entity_type + 1, scores[span, entity_type])
                )
        if not spans_by_end:
            return []

        best_scores = np.full((n_tokens + 1, len(transitions)), IMPOSSIBLE_SCORE)
        best_scores[0, 0] = 0
        entry_scores, backpointers = [transitions[0]], {}
        for end in range(1, n_tokens + 1):
            for start, label, score in [(end - 1, 0, 0.0), *spans_by_end.get(end, ())]:
                if entry_scores[start][label] + score > best_scores[end, label]:
                    best_scores[end, label], backpointers[end, label] = (
                        entry_scores[start][label] + score,
                        start,
                    )
            entry_scores.append((best_scores[end][:, None] + transitions).max(axis=0))
        segments, end, label = [], n_tokens, 0
        while end:
            label = int(np.argmax(best_scores[end] + transitions[:, label]))
            segments.append((backpointers[end, label], end, label))
            end = backpointers[end, label]
        return [segment for segment in reversed(segments) if segment[2]]


def train(
    examples: Sequence[tuple[Lattice, Sequence[Segment]]],
    n_features: int,
    n_entity_types: int,
) -> SemiCrf:
    """Maximise the likelihood of the given entities with AdaGrad. Entities with no candidate span get label 0."""
    model = SemiCrf(
        np.zeros((n_features, n_entity_types), np.float32),
        np.zeros((n_entity_types + 1, n_entity_types + 1)),
    )
    squared_grads = SemiCrf(*(np.full_like(params, 0.1) for params in model))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for batch_indices in batched(rng.permutation(len(examples)), BATCH_SEQUENCES):
            lattices, entities = zip(*(examples[index] for index in batch_indices))
            feature_ids = np.concatenate([lattice.features for lattice in lattices])
            dropout_mask = (
                rng.random(feature_ids.shape, np.float32) >= DROPOUT
            ) / np.float32(1 - DROPOUT)
            scores = np.einsum("sfk,sf->sk", model.weights[feature_ids], dropout_mask)
            expected = compute_marginals(lattices, scores, model.transitions)
            observed = _counts(lattices, entities, n_entity_types)
            span_errors = expected[0] - observed[0]
            transition_errors = expected[1] - observed[1]

            spans, columns = np.nonzero(
                dropout_mask * (np.abs(span_errors).max(axis=1, keepdims=True) > 1e-4)
            )
            active_features, groups = np.unique(
                feature_ids[spans, columns], return_inverse=True
            )
            gradient = sum_rows_by_group(
                groups, span_errors[spans], len(active_features)
            )
            squared_grads.weights[active_features] += gradient**2
            model.weights[active_features] -= (
                LEARNING_RATE
                * gradient
                / np.sqrt(squared_grads.weights[active_features])
            )
            squared_grads.transitions[:] += transition_errors**2
            model.transitions[:] -= (
                LEARNING_RATE * transition_errors / np.sqrt(squared_grads.transitions)
            )
    return model


def compute_marginals(
    lattices: Sequence[Lattice], scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each span's probability per entity label and the expected transition counts.

    Sequences are padded with non-entity tokens to the maximum sequence length plus one.
    """
    padded_length = max(lattice.tokens for lattice in lattices) + 1
    seq_ids = np.repeat(
        np.arange(len(lattices)), [len(lattice.starts) for lattice in lattices]
    )
    starts, ends = (
        np.concatenate([lattice[field] for lattice in lattices]) for field in (1, 2)
    )
    # Log scores indexed by (position, sequence, label). Forward: prefixes that end with the label (alpha) or
    # transition into it (alpha_start). Backward: suffixes that start with the label (beta_start) or follow it (beta).
    alpha, alpha_start, beta_start, beta = np.full(
        (4, padded_length + 1, len(lattices), len(transitions)), IMPOSSIBLE_SCORE
    )
    alpha[0, :, 0] = beta[padded_length, :, 0] = 0
    for end in range(1, padded_length + 1):
        alpha_start[end - 1] = log_sum_exp(alpha[end - 1][:, :, None] + transitions, 1)
        alpha[end, :, 0] = alpha_start[end - 1, :, 0]
        spans = np.flatnonzero(ends == end)
        np.logaddexp.at(
            alpha[end, :, 1:],
            seq_ids[spans],
            alpha_start[starts[spans], seq_ids[spans], 1:] + scores[spans],
        )
    for start in reversed(range(padded_length)):
        beta_start[start, :, 0] = beta[start + 1, :, 0]
        spans = np.flatnonzero(starts == start)
        suffix_scores = beta[ends[spans], seq_ids[spans], 1:] + scores[spans]
        np.logaddexp.at(beta_start[start, :, 1:], seq_ids[spans], suffix_scores)
        beta[start] = log_sum_exp(beta_start[start][:, None, :] + transitions, 2)
    log_z = alpha[padded_length, :, :1]
    marginals = np.exp(
        alpha_start[starts, seq_ids, 1:]
        + scores
        + beta[ends, seq_ids, 1:]
        - log_z[seq_ids]
    )
    return marginals, np.exp(
        (alpha - log_z)[..., None] + transitions + beta_start[:, :, None, :]
    ).sum(axis=(0, 1))


def _counts(
    lattices: Sequence[Lattice],
    entities: Sequence[Sequence[Segment]],
    n_entity_types: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed span labels and transition counts, in the same format as ``compute_marginals``."""
    padded_length = max(lattice.tokens for lattice in lattices) + 1
    span_indicators = []
    transition_counts = np.zeros((n_entity_types + 1, n_entity_types + 1))
    for lattice, segments in zip(lattices, entities):
        span_indicators.append(np.zeros((len(lattice.starts), n_entity_types)))
        labels, position = [0], 0
        for start, end, label in sorted(segments):
            is_match = (lattice.starts == start) & (lattice.ends == end)
            if start >= position and is_match.any():
                span_indicators[-1][is_match, label - 1] = 1
                labels = [*labels, *[0] * (start - position), label]
                position = end
        for transition in pairwise(labels + [0] * (padded_length - position)):
            transition_counts[transition] += 1
    return np.concatenate(span_indicators), transition_counts
