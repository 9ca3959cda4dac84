"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments of a token sequence.

A labelling is a set of non-overlapping typed segments. Its score is the sum of their feature weights, plus a
transition weight for each pair of adjacent segments. Tokens outside all segments score 0.
"""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

_LEARNING_RATE = 0.4
_ROUNDING_MARGIN = 0.01


class Segments(NamedTuple):
    """Candidate segments with token offsets `starts` and `ends` (exclusive), each with a row of hashed `features`.

    Features that depend only on a boundary token are stored once in `edges`: one table for first tokens and one
    for last tokens, each with a row per token counted from the minimum start offset.
    """

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    edges: tuple[np.ndarray, ...] = ()

    def edge_rows(self) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Pair each table in `edges` with the candidates' row indices into it."""
        min_start = self.starts.min()
        return zip(self.edges, (self.starts - min_start, self.ends - (min_start + 1)))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each candidate's features, including its boundary features."""
        sums = weights.take(self.features.T, axis=0).sum(axis=0)
        for table, rows in self.edge_rows():
            sums += weights.take(table.T, axis=0).sum(axis=0).take(rows, axis=0)
        return sums

    def standalone(self, indices: np.ndarray | slice = slice(None)) -> "Segments":
        """Return the selected candidates with their boundary features inlined into `features`."""
        features = np.hstack(
            [
                self.features[indices],
                *(table[rows[indices]] for table, rows in self.edge_rows()),
            ]
        )
        return Segments(self.starts[indices], self.ends[indices], features)


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. `weights` has a column per type, and a row per feature followed by a row per previous type."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, n_types: int) -> "SemiCrf":
        return cls(np.zeros((2**FEATURE_BITS + n_types, n_types), np.float32))

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[2**FEATURE_BITS :]

    @cached_property
    def _best_weights(self) -> np.ndarray:
        """Each feature's maximum weight across types. Summing these gives an upper bound on any type's score."""
        return self.weights.max(axis=1)

    def scores(self, segments: Segments) -> np.ndarray:
        return segments.sums(self.weights)

    def best_labelling(self, blocks: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Viterbi-decode the highest-scoring labelling and return its (start, end, type) segments in order."""
        # Prune segments that score negative even with the best transition on both sides, as they cannot be optimal.
        threshold = -2 * max(self.transitions.max(), 0)
        candidates = []
        for block in blocks:
            viable_indices = np.flatnonzero(
                block.sums(self._best_weights) > threshold - _ROUNDING_MARGIN
            )
            if not len(viable_indices):
                continue
            viable = block.standalone(viable_indices)
            scores = self.scores(viable)
            rows, types = np.divmod(np.flatnonzero(scores > threshold), scores.shape[1])
            columns = (
                viable.ends[rows],
                viable.starts[rows],
                types,
                scores[rows, types],
            )
            candidates += zip(*(column.tolist() for column in columns))

        # A path is (score, last segment, previous path). `best_paths[i]` is the best path up to `ends[i]`.
        transitions = self.transitions.tolist()
        ends = [-1]
        best_paths = [(0.0, None, None)]
        paths_by_end = {}
        for end, start, kind, score in sorted(candidates):
            prev_path = best_paths[bisect_left(ends, start) - 1]
            prefix_score = prev_path[0]
            for adjacent_path in paths_by_end.get(start, ()):
                if (
                    adjacent_score := adjacent_path[0]
                    + transitions[adjacent_path[1][2]][kind]
                ) > prefix_score:
                    prev_path = adjacent_path
                    prefix_score = adjacent_score
            path = (prefix_score + score, (start, end, kind), prev_path)
            paths_by_end.setdefault(end, []).append(path)
            if path[0] > best_paths[-1][0]:
                ends.append(end)
                best_paths.append(path)

        labelling, (_, segment, prev_path) = [], best_paths[-1]
        while segment:
            labelling.append(segment)
            _, segment, prev_path = prev_path
        return labelling[::-1]

    def marginals(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Compute (candidate, type) marginal probabilities and expected transition counts using forward-backward."""
        scores = self.scores(segments)
        length = segments.ends.max()
        alpha_start, alpha_end = _forward(
            segments.starts, segments.ends, scores, self.transitions, length
        )
        backward = _forward(
            length - segments.ends,
            length - segments.starts,
            scores,
            self.transitions.T,
            length,
        )
        beta_end, beta_start = (table[::-1] for table in backward)
        log_z = np.logaddexp.reduce(alpha_end[-1])
        probs = np.exp(
            alpha_start[segments.starts, :-1]
            + scores
            + beta_end[segments.ends, :-1]
            - log_z
        )
        return probs, np.exp(
            alpha_end[:, :-1, None]
            + self.transitions
            + beta_start[:, None, :-1]
            - log_z
        ).sum(axis=0)

    def improved(self, examples: Iterable[tuple[Segments, np.ndarray]]) -> "SemiCrf":
        """Return a new model after one AdaGrad step on the log-likelihood of each example.

        An example pairs candidates with a target matrix that is 1 at each true (candidate, type).
        """
        model = SemiCrf(self.weights.copy())
        grad_sq_sums = np.ones_like(self.weights)
        n_types = self.weights.shape[1]
        for block, targets in examples:
            starts, ends, all_features, _ = block.standalone()
            segments = Segments(
                starts - starts.min(), ends - starts.min(), all_features
            )
            probs, expected_transitions = model.marginals(segments)
            features, inverse_indices = np.unique(
                segments.features.ravel(), return_inverse=True
            )
            errors = np.repeat(targets - probs, segments.features.shape[1], axis=0)
            is_gold = targets.any(axis=1)
            gold_transitions = (
                targets[is_gold].T
                @ (segments.ends[is_gold, None] == segments.starts[is_gold])
                @ targets[is_gold]
            )

            rows = np.append(features, 2**FEATURE_BITS + np.arange(n_types))
            feature_gradient = np.column_stack(
                [np.bincount(inverse_indices, column) for column in errors.T]
            )
            gradient = np.vstack(
                [feature_gradient, gold_transitions - expected_transitions]
            )
            grad_sq_sums[rows] += gradient**2
            model.weights[rows] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[rows])
            )
        return model


def _forward(
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass, returning the log-sum-exp over each prefix's labellings by next type and by final type.

    The last type index represents a token outside all segments.
    """
    transitions = np.pad(transitions, (0, 1))
    alpha_start = np.zeros((length + 1, len(transitions)))
    alpha_end = np.full((length + 1, len(transitions)), -np.inf)
    alpha_end[0, -1] = 0
    for end in range(1, length + 1):
        ends_here = ends == end
        alpha_end[end, :-1] = np.logaddexp.reduce(
            alpha_start[starts[ends_here], :-1] + scores[ends_here], axis=0
        )
        alpha_end[end, -1] = alpha_start[end - 1, -1]
        alpha_start[end] = np.logaddexp.reduce(
            alpha_end[end, :, None] + transitions, axis=0
        )
    return alpha_start, alpha_end
