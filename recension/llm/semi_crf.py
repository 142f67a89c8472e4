"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

It labels segments rather than tokens, so features can describe a whole candidate, such as its shape, length or checksum.
Label 0 (`OUTSIDE`) means "no entity" and covers a single token. Every sequence is implicitly padded with it at both ends.

A lattice has one array per token, listing the candidate segments that end at that token. Row d holds the feature
indices of the candidate of length d + 1. Segment length is bounded, so the runtime is linear in the number of tokens.
"""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE = 0

_logsumexp = np.logaddexp.reduce


class Segment(NamedTuple):
    """A labelled segment over the half-open token range [`first`, `stop`)."""

    first: int
    stop: int
    label: int


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with emission scores `weights[feature, label]` and transition scores `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Iterable[np.ndarray]) -> list[Segment]:
        """Return the entities of the Viterbi segmentation. Boundaries and labels are decoded jointly in one pass."""
        prefix_scores = self.transitions[OUTSIDE][None]
        length_backpointers = []
        label_backpointers = []
        for candidates in lattice:
            prefix_scores = prefix_scores[: len(candidates)]
            scores = prefix_scores + self.scores(candidates)
            next_scores = scores.max(axis=0)[:, None] + self.transitions
            length_backpointers.append(bytes(scores.argmax(axis=0).tolist()))
            label_backpointers.append(bytes(next_scores.argmax(axis=0).tolist()))
            prefix_scores = np.concatenate(
                [next_scores.max(axis=0)[None], prefix_scores]
            )

        segments = []
        stop = len(length_backpointers)
        label = OUTSIDE
        while stop:
            label = label_backpointers[stop - 1][label]
            segments.append(
                Segment(stop - 1 - length_backpointers[stop - 1][label], stop, label)
            )
            stop = segments[-1].first
        return [segment for segment in reversed(segments) if segment.label != OUTSIDE]

    def scores(self, candidates: np.ndarray) -> np.ndarray:
        """Return the emission score of each candidate for each label."""
        scores = self.weights[candidates].sum(axis=1, dtype=np.float64)
        scores[1:, OUTSIDE] = -np.inf
        return scores

    def expectations(
        self, lattice: Sequence[np.ndarray]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Run forward-backward and return the (candidate, label) marginals and the expected transition counts."""
        scores = [self.scores(candidates) for candidates in lattice]
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, len(lattice) + 1, len(self.transitions)), -np.inf
        )
        alpha_end[0, OUTSIDE] = beta_start[-1, OUTSIDE] = 0
        alpha_start[0] = self.transitions[OUTSIDE]
        for stop, score in enumerate(scores, 1):
            alpha_end[stop] = _logsumexp(
                alpha_start[stop - len(score) : stop][::-1] + score
            )
            alpha_start[stop] = _logsumexp(alpha_end[stop][:, None] + self.transitions)

        log_z, marginals = alpha_start[-1, OUTSIDE], []
        for stop, score in reversed(list(enumerate(scores, 1))):
            starts = slice(stop - len(score), stop)
            beta_end[stop] = _logsumexp(self.transitions + beta_start[stop], axis=1)
            beta_start[starts] = np.logaddexp(
                beta_start[starts], score[::-1] + beta_end[stop]
            )
            marginals.append(
                np.exp(alpha_start[starts][::-1] + score + beta_end[stop] - log_z)
            )
        expected_transitions = np.exp(
            alpha_end[:, :, None] + self.transitions + beta_start[:, None, :] - log_z
        ).sum(axis=0)
        return marginals[::-1], expected_transitions


def fit_semi_crf(
    examples: Sequence[tuple[Sequence[np.ndarray], Sequence[Segment]]],
    num_features: int,
    num_labels: int,
    epochs: int = 2,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> SemiCrf:
    """Maximise the conditional likelihood with AdaGrad. Each example is a lattice and its complete gold segmentation."""
    model = SemiCrf(
        np.zeros((num_features, num_labels), np.float32),
        np.zeros((num_labels, num_labels)),
    )
    weight_accumulator = np.full(model.weights.shape, 0.1)
    transition_accumulator = np.full(model.transitions.shape, 0.1)
    rng = random.Random(seed)
    for _ in range(epochs):
        for lattice, gold_segments in rng.sample(examples, len(examples)):
            score_gradients, transition_gradient = model.expectations(lattice)
            prev_label = OUTSIDE
            for first, stop, label in gold_segments:
                score_gradients[stop - 1][stop - 1 - first, label] -= 1
                transition_gradient[prev_label, label] -= 1
                prev_label = label
            transition_gradient[prev_label, OUTSIDE] -= 1

            active_features, inverse_indices = np.unique(
                np.concatenate(lattice), return_inverse=True
            )
            gradient = np.zeros((len(active_features), num_labels))
            np.add.at(
                gradient, inverse_indices, np.concatenate(score_gradients)[:, None, :]
            )
            weight_accumulator[active_features] += gradient**2
            model.weights[active_features] -= (
                learning_rate * gradient / np.sqrt(weight_accumulator[active_features])
            )
            transition_accumulator += transition_gradient**2
            model.transitions[:] -= (
                learning_rate * transition_gradient / np.sqrt(transition_accumulator)
            )
    return model
