"""Gated attention over bags of instances (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance
Learning", 2018).

Bag i consists of rows ``bounds[i]:bounds[i + 1]`` of the feature matrix. Bags must be non-empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fundtrail.llm.batches import (
    lengths_to_bounds,
    expand_ranges,
    bounds_to_segment_ids,
)


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` have one row per bag; the rest have one row per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Bag classifier that standardizes and encodes instances, applies attention pooling, and scores the result."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> Activations:
        weights = self.weights
        bag_ids = bounds_to_segment_ids(bounds)
        starts = bounds[:-1]
        inputs = (features - self.centre) / self.spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["salience"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_ids]
        )
        attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["classifier"] + weights["classifier_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean bag-level cross-entropy loss with respect to `weights`."""
        weights = self.weights
        bag_ids = bounds_to_segment_ids(bounds)
        acts = self.forward(features, bounds)
        d_logit = (acts.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["classifier"])[bag_ids]
        d_attn_logits = acts.attention * (
            d_pooled * (acts.encoded - acts.pooled[bag_ids])
        ).sum(axis=1)
        d_gated = np.outer(d_attn_logits, weights["salience"])
        d_content = d_gated * acts.gate * (1 - acts.content**2)
        d_gate = d_gated * acts.content * acts.gate * (1 - acts.gate)
        d_encoded = (
            acts.attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_linear = d_encoded * (1 - acts.encoded**2)
        return {
            "encoder": acts.inputs.T @ d_linear,
            "encoder_bias": d_linear.sum(axis=0),
            "content": acts.encoded.T @ d_content,
            "gate": acts.encoded.T @ d_gate,
            "salience": (acts.content * acts.gate).T @ d_attn_logits,
            "classifier": acts.pooled.T @ d_logit,
            "classifier_bias": d_logit.sum(keepdims=True),
        }


def train(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    width: int = 24,
    steps: int = 1500,
    batch_size: int = 64,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-3,
) -> GatedAttention:
    """Train on one binary label per bag using Adam, with seeded random mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    weights = {
        "encoder": init_weights(features.shape[1], width),
        "encoder_bias": np.zeros(width),
        "content": init_weights(width, width // 2),
        "gate": init_weights(width, width // 2),
        "salience": init_weights(width // 2),
        "classifier": init_weights(width),
        "classifier_bias": np.zeros(1),
    }
    # Add a constant to the standard deviation so near-constant training features can't dominate at inference.
    model = GatedAttention(features.mean(axis=0), features.std(axis=0) + 0.05, weights)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        bag_ids = rng.integers(len(labels), size=batch_size)
        _, rows = expand_ranges(bounds[bag_ids], bounds[bag_ids + 1])
        batch_bounds = lengths_to_bounds(bounds[bag_ids + 1] - bounds[bag_ids])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(
            features[rows], batch_bounds, labels[bag_ids]
        ).items():
            gradient = gradient + weight_decay * weights[name]
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
