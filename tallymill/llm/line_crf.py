"""A linear-chain conditional random field that labels lines as boilerplate (0) or content (1).

A label sequence scores ``features @ weights`` for each content line, plus ``transitions[a, b]``
wherever label ``b`` follows label ``a`` (Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True, eq=False)
class LineCrf:
    """A CRF with one weight per line feature and a 2x2 matrix of transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the content lines, using Viterbi decoding.

        Lines from several texts may be concatenated; no transition score applies going into a line
        flagged in ``is_text_start``. Ties resolve to content.
        """
        transitions = self.transitions.ravel().tolist()
        no_transitions = [0.0] * 4
        boilerplate = content = 0.0
        backpointers = []
        for emission, is_first in zip(
            (features @ self.weights).tolist(), is_text_start.tolist()
        ):
            t00, t01, t10, t11 = no_transitions if is_first else transitions
            # Only the difference between the two path scores matters, which keeps the values small.
            margin = content - boilerplate
            backpointers.append((margin + t10 >= t00, margin + t11 >= t01))
            boilerplate = max(t00, margin + t10)
            content = max(t01, margin + t11) + emission

        labels, label = [], content >= boilerplate
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return np.array(labels[::-1], bool)

    def fitted(
        self,
        sequences: Sequence[np.ndarray],
        l2_penalty: float = 0.5,
        num_steps: int = 200,
    ) -> LineCrf:
        """Return the maximum a posteriori model for ``sequences``, fitted with AdaGrad.

        Each sequence has one row per line: its features followed by its label. The current model is
        the mean of a Gaussian prior with precision ``l2_penalty``, so parameters keep their current
        values where the data is uninformative.
        """
        by_length = (
            np.array(list(group))
            for _, group in groupby(sorted(sequences, key=len), len)
        )
        batches = [
            (batch[..., :-1].copy(), batch[..., -1].astype(int)) for batch in by_length
        ]
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        params, squared_grad_sum, model = prior, np.full(len(prior), 1e-12), self
        for _ in range(num_steps):
            grad = sum(model.gradient(*batch) for batch in batches) - l2_penalty * (
                params - prior
            )
            squared_grad_sum += grad**2
            params = params + grad / np.sqrt(squared_grad_sum)
            model = LineCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights, then the transitions.

        This is the observed minus the expected counts, computed by the forward-backward algorithm.
        ``labels`` has one row per sequence, all of equal length; ``features`` adds a feature axis.
        """
        emissions = (features @ self.weights)[..., None] * np.array([0.0, 1.0])
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for line in range(1, labels.shape[1]):
            incoming = forward[:, line - 1, :, None] + edge_scores[:, line - 1]
            forward[:, line] = np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = edge_scores[:, -line] + backward[:, -line, None, :]
            backward[:, -line - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]

        content_probs = np.exp(forward + backward)[..., 1]
        expected = np.exp(
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        ).sum(axis=(0, 1))
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        return np.concatenate(
            [
                np.tensordot(labels - content_probs, features),
                observed - expected.ravel(),
            ]
        )
