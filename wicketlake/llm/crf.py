"""A linear-chain conditional random field, vectorized over a batch of sequences.

Tokens of all sequences are stored in one flat array. ``features`` has shape (templates, tokens) and
holds row indices into the weight matrix.
"""

from dataclasses import dataclass

import numpy as np

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.batches import lengths_to_offsets

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    """Emission weights of shape (features, tags)."""
    transitions: np.ndarray
    """Transition scores indexed by (from tag, to tag). The last row holds the start scores."""

    @classmethod
    def untrained(cls, n_features: int, n_tags: int) -> "Crf":
        return cls(
            np.zeros((n_features, n_tags), np.float32),
            np.zeros((n_tags + 1, n_tags), np.float32),
        )

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's tag on the highest-scoring path through its sequence."""
        emissions, lengths = self._cut_at_certain_tags(
            self._emissions(features), lengths
        )
        steps = _token_indices_by_step(lengths)
        trellis = []
        for tokens in steps:
            if trellis:
                path_scores = (
                    trellis[-1][:, None, : len(tokens)] + self.transitions[:-1, :, None]
                )
                incoming_scores = path_scores.max(axis=0)
            else:
                incoming_scores = self.transitions[-1, :, None].astype(float)
            trellis.append(incoming_scores + emissions.take(tokens, axis=0).T)

        tags = np.zeros(len(emissions), np.int8)
        next_tags = np.zeros(0, int)
        for tokens, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_tags)] += self.transitions[:-1, next_tags]
            tags[tokens] = next_tags = scores.argmax(axis=0)
        return tags

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the negative log-likelihood.

        Each is the expected counts, from forward-backward, minus the observed counts.
        """
        emissions = self._emissions(features).astype(float)
        steps = _token_indices_by_step(lengths)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        *exp_trans, exp_start = np.exp(self.transitions.astype(float))
        exp_trans = np.array(exp_trans)

        forward = np.empty_like(exp_emissions)
        scale = np.empty((len(exp_emissions), 1))
        for step, tokens in enumerate(steps):
            alpha = exp_emissions[tokens] * (
                forward[tokens - 1] @ exp_trans if step else exp_start
            )
            scale[tokens] = total = alpha.sum(axis=1, keepdims=True)
            forward[tokens] = alpha / total

        backward = np.ones_like(exp_emissions)
        d_transitions = np.zeros(self.transitions.shape)
        for tokens in steps[:0:-1]:
            weighted_beta = exp_emissions[tokens] * backward[tokens] / scale[tokens]
            backward[tokens - 1] = weighted_beta @ exp_trans.T
            d_transitions[:-1] += exp_trans * (forward[tokens - 1].T @ weighted_beta)

        d_emissions = forward * backward
        prev_tags = np.roll(tags, 1)
        d_transitions[-1] = d_emissions[steps[0]].sum(axis=0)
        prev_tags[steps[0]] = -1
        np.subtract.at(d_transitions, (prev_tags, tags), 1)
        d_emissions[np.arange(len(tags)), tags] -= 1
        d_weights = [
            np.bincount(
                features.ravel(), np.tile(tag_grad, len(features)), len(self.weights)
            )
            for tag_grad in d_emissions.T
        ]
        return [np.transpose(d_weights), d_transitions]

    def _cut_at_certain_tags(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split sequences without changing their best paths, so long ones decode in fewer steps.

        A tag whose emission margin exceeds any possible transition gain must be on the best path.
        The sequence is split after it, and its outgoing transition scores are folded into the next
        token's emissions.
        """
        trans = self.transitions[:-1]
        start = self.transitions[-1]
        incoming_gain = (
            self.transitions[:, None, :] - self.transitions[:, :, None]
        ).max(axis=0)
        outgoing_gain = (trans[None] - trans[:, None]).max(axis=2).clip(min=0)
        best = emissions.argmax(axis=1)
        upper_bounds = emissions + (incoming_gain + outgoing_gain).take(best, axis=0)
        is_certain = upper_bounds.argmax(axis=1) == best

        is_last = np.zeros(len(emissions), bool)
        is_last[lengths_to_offsets(lengths)[1:] - 1] = True
        adjusted = emissions.copy()
        adjusted[1:] += (
            (is_certain & ~is_last)[:, None] * (trans - start).take(best, axis=0)
        )[:-1]
        return adjusted, np.diff(np.flatnonzero(is_certain | is_last), prepend=-1)

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (features.shape[1], self.weights.shape[1]), self.weights.dtype
        )
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores


def _token_indices_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of the active sequences at each step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)]
