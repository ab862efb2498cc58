"""NumPy implementation of a convolutional neural network for text classification.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
word embeddings, filters of several widths, max-over-time pooling, and a logistic output. Feature
hashing replaces the vocabulary. A word's embedding is the sum of the hashed embeddings of the word
and its prefixes, so inflected forms share parameters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.texts import (
    Words,
    sizes_to_offsets,
    hash_spans,
    concat_ranges,
    text_slices,
)

_WORD_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_SLICE_BYTES = 1 << 16

# Embedding row 0 is fixed at zero. It is used for padding and for words rare or unseen in training.
_PADDING = 0


@dataclass(frozen=True)
class Architecture:
    """Model and training hyperparameters. ``stems`` are prefix lengths in bytes."""

    bucket_bits: int = 22
    stems: tuple[int, ...] = (4, 5, 6)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_docs: int = 3
    epochs: int = 4
    min_steps: int = 200
    batch_docs: int = 32
    learning_rate: float = 0.05
    seed: int = 0

    @property
    def reach(self) -> int:
        """The maximum filter width, in words."""
        return max(self.widths)

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets, one column per word, and the column offsets of each text.

        Padding columns separate the texts so that no filter window spans two of them.
        """
        words = Words(pc.ascii_lower(texts), _WORD_BYTES)
        offsets = sizes_to_offsets(words.counts + self.reach)
        columns = concat_ranges(offsets[:-1] + self.reach - 1, words.counts)
        buckets = np.full((1 + len(self.stems), offsets[-1]), _PADDING, dtype=np.int32)
        for seed, max_bytes in enumerate((len(words.data), *self.stems)):
            hashes = hash_spans(
                words.data, words.starts, np.minimum(words.sizes, max_bytes), seed
            )
            buckets[seed, columns] = np.maximum(hashes >> (64 - self.bucket_bits), 1)
        return buckets, offsets


@dataclass
class TextNetwork:
    """Trained model weights. ``rows`` maps each hash bucket to its row in ``embeddings``.

    Narrower filters are right-padded with zeros to the maximum filter width.
    """

    architecture: Architecture
    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def windows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of the sliding window starting at each word."""
        width = self.architecture.reach
        dimensions = self.architecture.dimensions
        num_words = token_ids.shape[1]
        embedded = np.zeros(
            (num_words + width - 1, dimensions), dtype=self.embeddings.dtype
        )
        for ids in token_ids:
            embedded[:num_words] += self.embeddings.take(ids, axis=0)
        view = np.lib.stride_tricks.sliding_window_view(
            embedded.ravel(), width * dimensions
        )
        return np.ascontiguousarray(view[::dimensions])

    def pooled(self, feature_maps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply max-over-time pooling, bias and ReLU, returning one row per text."""
        maxima = np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T
        return np.maximum(maxima + self.filter_biases, 0)

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of label 1 for each text, without truncation."""
        logits = np.zeros(len(texts))
        for chunk in text_slices(texts, _SLICE_BYTES):
            buckets, offsets = self.architecture.buckets(texts[chunk])
            feature_maps = self.filters @ self.windows(self.rows.take(buckets)).T
            weighted = self.pooled(feature_maps, offsets) * self.output
            logits[chunk] = weighted.sum(axis=1, dtype=np.float64) + self.output_bias
        return logits

    def gradients(
        self, token_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return the row indices to update and the mean log-loss gradient for each weight array."""
        windows = self.windows(token_ids)
        feature_maps = self.filters @ windows.T
        pooled = self.pooled(feature_maps, offsets)
        odds = np.exp(np.clip(pooled @ self.output + self.output_bias, -30, 30))
        grad_logits = (odds / (1 + odds) - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, self.output) * (pooled > 0)

        # Max pooling backpropagates only through each filter's argmax window.
        argmax = np.array(
            [
                a + feature_maps[:, a:b].argmax(axis=1)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        word_positions = argmax[:, :, None] + np.arange(self.architecture.reach)
        grad_words = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, self.architecture.dimensions
        )
        active_ids = token_ids.take(word_positions.ravel(), axis=1, mode="clip")
        unique_ids, inverse = np.unique(active_ids.ravel(), return_inverse=True)
        grad_embeddings = np.column_stack(
            [
                np.bincount(inverse, np.tile(column, len(token_ids)))
                for column in grad_words.T
            ]
        )
        grad_embeddings[unique_ids == _PADDING] = 0

        all_rows = slice(None)
        grad_filters = np.einsum("tf,tfw->fw", grad_pooled, windows[argmax])
        return {
            "embeddings": (unique_ids, grad_embeddings),
            "filters": (all_rows, grad_filters * _filter_mask(self.architecture)),
            "filter_biases": (all_rows, grad_pooled.sum(axis=0)),
            "output": (all_rows, grad_logits @ pooled),
            "output_bias": (all_rows, grad_logits.sum(keepdims=True)),
        }


def _filter_mask(architecture: Architecture) -> np.ndarray:
    widths = np.repeat(architecture.widths, architecture.filters_per_width)
    input_indices = np.arange(architecture.reach * architecture.dimensions)
    return input_indices < widths[:, None] * architecture.dimensions


def _log_ratio_lower_bound(doc_freqs: np.ndarray) -> np.ndarray:
    """Return a lower confidence bound on each bucket's log frequency ratio of label 1 to 0."""
    counts = doc_freqs + 1.0
    rates = counts / counts.sum(axis=1, keepdims=True)
    return np.maximum(
        np.log(rates[1] / rates[0]) - 2 * np.sqrt((1 / counts).sum(axis=0)), 0
    )


def _init_network(architecture: Architecture, doc_freqs: np.ndarray) -> TextNetwork:
    """Initialize small random weights, seeding one embedding dimension with log frequency ratios.

    With max pooling, each filter learns from only one window per text. Under purely random
    initialization, it would rarely select the few discriminative words in a long text.
    """
    rng = np.random.default_rng(architecture.seed)
    frequent_buckets = np.flatnonzero(
        doc_freqs[0] + doc_freqs[1] >= architecture.min_docs
    )
    frequent_buckets = frequent_buckets[frequent_buckets != _PADDING]
    bucket_to_row = np.zeros(1 << architecture.bucket_bits, dtype=np.int32)
    bucket_to_row[frequent_buckets] = np.arange(1, len(frequent_buckets) + 1)

    embeddings = rng.normal(
        0, 0.01, (len(frequent_buckets) + 1, architecture.dimensions)
    )
    embeddings[1:, 0] = _log_ratio_lower_bound(doc_freqs[:, frequent_buckets]) / (
        1 + len(architecture.stems)
    )
    embeddings[_PADDING] = 0
    mask = _filter_mask(architecture)
    filters = rng.normal(0, 0.1, mask.shape) * mask
    output = rng.normal(0, 0.1, len(filters))
    first_per_width = slice(None, None, architecture.filters_per_width)
    filters[first_per_width, 0] = output[first_per_width] = 1.0
    weights = (embeddings, filters, np.zeros(len(filters)), output, np.array([-3.0]))
    return TextNetwork(
        architecture, bucket_to_row, *(array.astype(np.float32) for array in weights)
    )


def fit_network(
    texts: pa.Array, labels: np.ndarray, architecture: Architecture
) -> TextNetwork:
    """Train the network with AdaGrad on full texts labelled 0 or 1.

    Return a constant classifier if only one class is present.
    """
    examples = []
    for chunk in text_slices(texts):
        buckets, offsets = architecture.buckets(texts[chunk])
        examples.extend(np.split(buckets, offsets[1:-1], axis=1))
    doc_freqs = np.zeros((2, 1 << architecture.bucket_bits), dtype=np.int32)
    for buckets, label in zip(examples, labels):
        doc_freqs[label, buckets] += 1

    network = _init_network(architecture, doc_freqs)
    if len(set(labels)) < 2:
        network.output[:] = 0
        network.output_bias *= -1 if labels.any() else 1
        return network

    for buckets in examples:
        buckets[:] = network.rows[buckets]
    rng = np.random.default_rng(architecture.seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    num_steps = architecture.epochs * len(labels) // architecture.batch_docs
    grad_sq_sums: dict[str, np.ndarray] = {}
    for _ in range(max(num_steps, architecture.min_steps)):
        docs_per_class = architecture.batch_docs // 2
        batch = np.unique(
            [rng.choice(indices, docs_per_class) for indices in class_indices]
        )
        token_ids = np.concatenate([examples[i] for i in batch], axis=1)
        offsets = sizes_to_offsets([examples[i].shape[1] for i in batch])
        for name, (rows, grad) in network.gradients(
            token_ids, offsets, labels[batch]
        ).items():
            weights = getattr(network, name)
            if name not in grad_sq_sums:
                # A positive initial accumulator dampens the first update for a rare word.
                grad_sq_sums[name] = np.full_like(weights, 0.1)
            grad_sq_sums[name][rows] += grad**2
            weights[rows] -= (
                architecture.learning_rate * grad / np.sqrt(grad_sq_sums[name][rows])
            )
    return network
