"""A multiple instance learning classifier trained on bag-level labels only.

Encoded instances are pooled with gated attention, following M. Ilse, J. Tomczak and M. Welling,
"Attention-based deep multiple instance learning" (2018). A batch of bags is passed as a matrix with
one row per instance, plus an array of bag sizes. Each bag must have at least one instance.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallybook.llm.tasks import sizes_to_offsets

_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SECOND_MOMENTUM = 0.9, 0.999


class Activations(NamedTuple):
    """Forward pass outputs: ``pooled`` and ``probability`` are per bag, the rest per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttentionNetwork:
    """Classifier that scores each bag from the attention-weighted mean of its encoded instances."""

    def __init__(self, features: int, hidden: int = 32, attention: int = 16):
        rng = np.random.default_rng(0)
        shapes = {
            "encoder": (features, hidden),
            "content": (hidden, attention),
            "gate": (hidden, attention),
            "attention": (attention,),
        }
        self.weights = {
            name: rng.normal(0, s[0] ** -0.5, s) for name, s in shapes.items()
        }
        self.weights.update(
            offset=np.zeros(hidden), output=np.zeros(hidden), bias=np.zeros(1)
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run the forward pass. An unfitted network predicts a probability of 0.5 for every bag."""
        weights = self.weights
        bag_offsets = sizes_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(instances @ weights["encoder"] + weights["offset"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        # exp() cannot overflow because the logits are bounded by the sum of a few small weights.
        exp_logits = np.exp((content * gate) @ weights["attention"])
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, bag_offsets), bag_sizes
        )
        pooled = np.add.reduceat(encoded * attention[:, None], bag_offsets)
        probability = _sigmoid(pooled @ weights["output"] + weights["bias"])
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss over bags with respect to each weight."""
        weights = self.weights
        encoded, content, gate, attention, pooled, probability = self.forward(
            instances, bag_sizes
        )
        error = (probability - labels) / len(labels)
        weighted_error = attention * np.repeat(error, bag_sizes)
        d_logit = weighted_error * (
            (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
        )
        d_gated = np.outer(d_logit, weights["attention"]) * gate
        d_content = d_gated * (1 - content**2)
        d_gate = d_gated * content * (1 - gate)
        d_encoded = np.outer(weighted_error, weights["output"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - encoded**2
        return {
            "encoder": instances.T @ d_encoded,
            "offset": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_logit @ (content * gate),
            "output": error @ pooled,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: Sequence[np.ndarray], labels: np.ndarray, steps: int) -> None:
        """Run ``steps`` Adam updates on random mini-batches, with linear learning rate decay."""
        rng = np.random.default_rng(0)
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            indices = rng.integers(len(bags), size=_BAGS_PER_BATCH)
            batch = [bags[index] for index in indices]
            bag_sizes = np.array([len(bag) for bag in batch])
            bias_correction = (1 - _SECOND_MOMENTUM**step) ** 0.5 / (
                1 - _MOMENTUM**step
            )
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
            for name, grad in self.gradients(
                np.concatenate(batch), bag_sizes, labels[indices]
            ).items():
                grad = grad + _WEIGHT_DECAY * self.weights[name]
                moment1[name] = _MOMENTUM * moment1[name] + (1 - _MOMENTUM) * grad
                moment2[name] = (
                    _SECOND_MOMENTUM * moment2[name] + (1 - _SECOND_MOMENTUM) * grad**2
                )
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
