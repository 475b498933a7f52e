"""A network that scores a bag of passages using gated attention pooling (Ilse, Tomczak and Welling, 2018).

h = tanh(encoder(passage))
a = softmax over the document's passages of w . (tanh(V h) * sigmoid(U h))
score = sigmoid(c . sum(a h) + b)
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import sizes_to_offsets, parent_indices
from forecourt.llm.passages import SHAPE_SIZE, WORD_BUCKETS, Bags

HIDDEN, ATTENTION = 24, 12
BATCH_DOCUMENTS = 64
LEARNING_RATE, WEIGHT_DECAY = 0.02, 1e-4
# Word weights use plain SGD, so a word gains weight only if its gradient is consistent across many documents.
WORD_LEARNING_RATE = 3.0
# Clip shape features at this many standard deviations so that all extreme outliers are treated the same.
SHAPE_LIMIT = 8.0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Forward pass activations. The first five fields are per passage and the last two are per document."""

    inputs: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class AttentionNetwork:
    """Gated attention network with named ``weights``. ``centre`` and ``scale`` standardise the shape features."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def untrained(
        cls, shapes: np.ndarray, rng: np.random.Generator
    ) -> "AttentionNetwork":
        """Initialise a network that scores every document 0.5, with feature scaling fitted on ``shapes``."""
        sizes = {
            "encoder": (SHAPE_SIZE + 1, HIDDEN),
            "content": (HIDDEN, ATTENTION),
            "gate": (HIDDEN, ATTENTION),
            "attention": (ATTENTION,),
        }
        weights = {
            name: rng.normal(0, 0.5 * size[0] ** -0.5, size)
            for name, size in sizes.items()
        }
        zero_init_sizes = {
            "words": WORD_BUCKETS,
            "encoder_bias": HIDDEN,
            "output": HIDDEN,
            "output_bias": 1,
        }
        weights |= {name: np.zeros(size) for name, size in zero_init_sizes.items()}
        shapes = shapes.astype(np.float64) if len(shapes) else np.zeros((1, SHAPE_SIZE))
        return cls(weights, shapes.mean(axis=0), shapes.std(axis=0) + 0.01)

    def forward(self, bags: Bags) -> Activations:
        """Encode each passage, apply attention pooling per document, and score the pooled vectors."""
        weights = self.weights
        doc_starts = sizes_to_offsets(bags.passages)[:-1]
        doc_indices = parent_indices(bags.passages)
        shapes = np.clip(
            (bags.shapes - self.centre) / self.scale, -SHAPE_LIMIT, SHAPE_LIMIT
        )
        word_scores = np.bincount(
            parent_indices(bags.words), weights["words"][bags.buckets], len(shapes)
        )
        inputs = np.column_stack([shapes, word_scores / np.sqrt(bags.words + 1)])
        hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(
            energy - np.maximum.reduceat(energy, doc_starts)[doc_indices]
        )
        attention /= np.add.reduceat(attention, doc_starts)[doc_indices]
        pooled = np.add.reduceat(attention[:, None] * hidden, doc_starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, hidden, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        doc_indices = parent_indices(bags.passages)
        inputs, hidden, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"])[doc_indices]
        d_energy = attention * (d_pooled * (hidden - pooled[doc_indices])).sum(axis=1)
        d_gated = np.outer(d_energy, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded = d_hidden * (1 - hidden**2)
        d_word_scores = d_encoded @ weights["encoder"][-1] / np.sqrt(bags.words + 1)
        return {
            "words": np.bincount(
                bags.buckets, np.repeat(d_word_scores, bags.words), WORD_BUCKETS
            ),
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attention": d_energy @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def train(bags: Bags, labels: np.ndarray, steps: int, seed: int) -> AttentionNetwork:
    """Train a network on document-level labels using mini-batch Adam, with plain SGD for the word weights."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(bags.shapes, rng)
    first_moment = dict.fromkeys(network.weights, 0.0)
    second_moment = dict.fromkeys(network.weights, 0.0)
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_DOCUMENTS)
        lr_decay = 1 - (step - 1) / steps
        gradients = network.gradients(bags.take(batch_indices), labels[batch_indices])
        network.weights["words"] -= (
            lr_decay * WORD_LEARNING_RATE * gradients.pop("words")
        )
        for name, gradient in gradients.items():
            gradient = gradient + WEIGHT_DECAY * network.weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            update = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8)
            )
            network.weights[name] -= lr_decay * LEARNING_RATE * update
    return network
