"""Multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Each passage is encoded independently and gets a gated attention weight within its bag. The bag is
classified from the weighted mean of the encodings, so only bag-level labels are needed.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets, sizes_to_segment_ids

ENCODING_DIM = 32
ATTENTION_DIM = 16
_TRAINING_STEPS = 1500
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Forward pass activations. `pooled` and `scores` are per bag; the rest are per passage."""

    codes: np.ndarray
    relevance: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Fitted `weights`, with the mean (`centre`) and scale (`spread`) that standardise inputs."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def apply(self, passages: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Standardise the passages and run a forward pass over contiguous, non-empty bags."""
        return forward(self.weights, (passages - self.centre) / self.spread, bag_sizes)

    @classmethod
    def fit(
        cls,
        passages: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        num_scaled: int,
        seed: int,
    ) -> "AttentionModel":
        """Minimise log loss with Adam. Only the first `num_scaled` features get unit variance.

        Unless both classes are present, training is skipped and every bag scores the smoothed
        mean label.
        """
        rng = np.random.default_rng(seed)
        num_features = passages.shape[1]
        weights = init_weights(num_features, rng)
        weights["score_bias"] += np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        model = cls(weights, np.zeros(num_features), np.ones(num_features))
        if 0 < labels.sum() < len(labels):
            model.centre[:] = passages.mean(axis=0, dtype=float)
            model.spread[:num_scaled] = np.maximum(
                passages[:, :num_scaled].std(axis=0, dtype=float), 0.05
            )
            model._descend(passages, bag_sizes, labels, rng)
        return model

    def _descend(
        self,
        passages: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        bags = np.split(passages, sizes_to_offsets(bag_sizes)[1:-1])
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step in range(1, _TRAINING_STEPS + 1):
            batch_ids = rng.integers(len(bags), size=_BAGS_PER_STEP)
            inputs = (
                np.concatenate([bags[i] for i in batch_ids]) - self.centre
            ) / self.spread
            lr = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in gradients(
                self.weights, inputs, bag_sizes[batch_ids], labels[batch_ids]
            ).items():
                grad = grad + _WEIGHT_DECAY * self.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                self.weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                )


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialise random hidden layers and a zero output layer, so all bags start with one score."""

    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    return {
        "code": init_layer(num_features, ENCODING_DIM),
        "code_bias": np.zeros(ENCODING_DIM),
        "relevance": init_layer(ENCODING_DIM, ATTENTION_DIM),
        "gate": init_layer(ENCODING_DIM, ATTENTION_DIM),
        "attention": init_layer(ATTENTION_DIM),
        "score": np.zeros(ENCODING_DIM),
        "score_bias": np.zeros(1),
    }


def forward(weights: Weights, inputs: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
    """Encode passages, softmax their gated attention logits per bag, then pool and score."""
    offsets = sizes_to_offsets(bag_sizes)[:-1]
    bag_ids = sizes_to_segment_ids(bag_sizes)
    encodings = np.maximum(inputs @ weights["code"] + weights["code_bias"], 0)
    relevance = np.tanh(encodings @ weights["relevance"])
    gates = sigmoid(encodings @ weights["gate"])
    logits = (relevance * gates) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, offsets)[bag_ids])
    attention /= np.add.reduceat(attention, offsets)[bag_ids]
    pooled = np.add.reduceat(encodings * attention[:, None], offsets)
    scores = sigmoid(pooled @ weights["score"] + weights["score_bias"])
    return ForwardPass(encodings, relevance, gates, attention, pooled, scores)


def gradients(
    weights: Weights, inputs: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss over bags by backpropagation."""
    encodings, relevance, gates, attention, pooled, scores = forward(
        weights, inputs, bag_sizes
    )
    bag_ids = sizes_to_segment_ids(bag_sizes)
    errors = (scores - labels) / len(labels)
    weighted_errors = errors[bag_ids] * attention
    grad_logits = weighted_errors * ((encodings - pooled[bag_ids]) @ weights["score"])
    grad_gated = np.outer(grad_logits, weights["attention"])
    grad_relevance = grad_gated * gates * (1 - relevance**2)
    grad_gates = grad_gated * relevance * gates * (1 - gates)
    grad_encodings = (encodings > 0) * (
        np.outer(weighted_errors, weights["score"])
        + grad_relevance @ weights["relevance"].T
        + grad_gates @ weights["gate"].T
    )
    return {
        "code": inputs.T @ grad_encodings,
        "code_bias": grad_encodings.sum(axis=0),
        "relevance": encodings.T @ grad_relevance,
        "gate": encodings.T @ grad_gates,
        "attention": grad_logits @ (relevance * gates),
        "score": errors @ pooled,
        "score_bias": errors.sum(keepdims=True),
    }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
