"""Gated-attention pooling for multiple instance learning, trained on bag-level labels.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", ICML 2018.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillroll.llm.texts import sizes_to_offsets, concat_ranges


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Bags:
    """A batch of non-empty bags, with their instances concatenated row-wise."""

    instances: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        """Return the bags at the given indices."""
        row_indices = concat_ranges(
            sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return Bags(self.instances[row_indices], self.sizes[indices])

    def per_bag(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Reduce instance-level values to one value per bag."""
        return reducer.reduceat(values, sizes_to_offsets(self.sizes)[:-1])

    def per_instance(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag-level value for every instance in the bag."""
        return np.repeat(values, self.sizes, axis=0)


class Activations(NamedTuple):
    """Intermediate activations and per-bag probabilities from a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """The weights of the network, or the gradient of a loss with respect to them."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, hidden: int, rng: np.random.RandomState
    ) -> GatedAttention:
        """Initialize a network with small random weights and zero biases."""

        def sample(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) / np.sqrt(2 * shape[0])

        attention = (
            sample(hidden, hidden // 2),
            sample(hidden, hidden // 2),
            sample(hidden // 2),
        )
        encoder = sample(input_dim, hidden), np.zeros(hidden)
        return cls(*encoder, *attention, sample(hidden), np.zeros(1))

    def forward(self, bags: Bags) -> Activations:
        """Encode the instances, apply attention pooling and predict a probability per bag."""
        encoded = np.tanh(bags.instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.relevance
        attention = np.exp(scores - bags.per_instance(bags.per_bag(scores, np.maximum)))
        attention /= bags.per_instance(bags.per_bag(attention))
        pooled = bags.per_bag(attention[:, None] * encoded)
        probability = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradient(self, bags: Bags, labels: np.ndarray) -> GatedAttention:
        """Compute the gradient of the mean log loss with respect to the weights."""
        encoded, content, gate, attention, pooled, probability = self.forward(bags)
        grad_logits = (probability - labels) / len(labels)
        weighted_grad = attention * bags.per_instance(grad_logits)
        grad_scores = weighted_grad * (
            (encoded - bags.per_instance(pooled)) @ self.output
        )
        grad_product = np.outer(grad_scores, self.relevance)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoded = np.outer(weighted_grad, self.output) + grad_via_attention
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=bags.instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            relevance=grad_scores @ (content * gate),
            output=grad_logits @ pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )


def fit_attention(
    bags: Bags,
    labels: np.ndarray,
    *,
    hidden: int = 32,
    steps: int = 600,
    batch_size: int = 64,
    lr: float = 0.01,
    l2_penalty: float = 1e-3,
    seed: int = 0,
) -> GatedAttention:
    """Train the network with Adam, minimizing log loss with L2 regularization."""
    rng = np.random.RandomState(seed)
    network = GatedAttention.untrained(bags.instances.shape[1], hidden, rng)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.randint(len(labels), size=batch_size)
        step_size = (
            lr * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        grads = network.gradient(bags.take(batch_indices), labels[batch_indices])
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            grad += l2_penalty * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
