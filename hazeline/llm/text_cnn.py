"""A small convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification").

Each word vector concatenates three hashed embeddings: two of the whole word, so that a single hash collision cannot
make two words identical, and one of its stem, which generalizes across inflections. Convolution filters of several
widths are max-pooled over the text and fed to a logistic output unit. The output weights are non-negative, so
appending benign text cannot lower a score, and the empty text has the minimum score.
"""

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hazeline.llm.batches import iter_slices_by_size

HASHES_PER_WORD = 3
STEM_BYTES = 5
SLICE_BYTES = 1 << 20
# Number of words convolved at a time, regardless of text length.
WORDS_PER_CHUNK = 1 << 13
# Pseudocount, split by the class base rate, that smooths the initial values of rare hashes.
PRIOR_PSEUDOCOUNT = 10

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class NetworkSettings:
    hash_buckets: int = 1 << 20
    hash_dimensions: int = 4
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 200
    negatives_per_step: int = 24
    positives_per_step: int = 8
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    word_dropout: float = 0.2
    seed: int = 0


class Network(NamedTuple):
    """Model parameters. Row 0 of `embeddings` is the zero padding vector. Narrow `filters` are zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return self.filters.shape[1] // (HASHES_PER_WORD * self.embeddings.shape[1])

    def to_bytes(self) -> bytes:
        """Serialize the parameters to a compressed `.npz` archive."""
        np.savez_compressed(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()


def network_from_bytes(archive: bytes) -> Network:
    return Network(**np.load(io.BytesIO(archive)))


def predict(network: Network, texts: pa.Array) -> np.ndarray:
    """Return the positive-class probability of each text, without truncating it."""
    pooled = np.zeros((len(network.filters), len(texts)), np.float32)
    for text_slice in iter_slices_by_size(texts, SLICE_BYTES):
        words, text_ids = _pad_texts(
            *hash_words(texts[text_slice], len(network.embeddings)), network.width
        )
        for start in range(0, len(text_ids), WORDS_PER_CHUNK):
            chunk = words[start : start + WORDS_PER_CHUNK + network.width - 1]
            activations = _convolve(
                network,
                _sliding_windows(network.embeddings.take(chunk, axis=0), network.width),
                chunk,
            )
            chunk_text_ids = (
                text_ids[start : start + WORDS_PER_CHUNK] + text_slice.start
            )
            offsets = np.flatnonzero(np.diff(chunk_text_ids, prepend=-1))
            pooled[:, chunk_text_ids[offsets]] = np.maximum(
                pooled[:, chunk_text_ids[offsets]],
                np.maximum.reduceat(activations, offsets, axis=1),
            )
    return _sigmoid(
        (network.weights[:, None].astype(float) * pooled).sum(axis=0) + network.bias
    )


def train(texts: pa.Array, labels: np.ndarray, settings: NetworkSettings) -> Network:
    """Train on mini-batches with a fixed class ratio. Given only one class, the network always predicts that class."""
    rng = np.random.default_rng(settings.seed)
    network, filter_mask = _init_network(settings, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network._replace(
            bias=-network.bias if len(class_indices[1]) else network.bias
        )
    examples = []
    for text_slice in iter_slices_by_size(texts, SLICE_BYTES):
        words, word_counts = hash_words(texts[text_slice], settings.hash_buckets)
        examples += np.split(words, np.cumsum(word_counts)[:-1])
    network.embeddings[:, 0], leave_one_out_deltas = _log_count_ratios(
        examples, labels, settings.hash_buckets
    )
    dense_params = network[1:]
    samples_per_class = (settings.negatives_per_step, settings.positives_per_step)
    first_moments = [np.zeros_like(param) for param in dense_params]
    second_moments = [np.zeros_like(param) for param in dense_params]
    for step in range(1, settings.steps + 1):
        batch_indices = np.concatenate(
            list(map(rng.choice, class_indices, samples_per_class))
        )
        grad_sums = [np.zeros_like(param) for param in dense_params]
        for index in batch_indices:
            words = examples[index][
                rng.random(len(examples[index])) >= settings.word_dropout
            ]
            embedding_ids, embedding_grads, dense_grads = _backpropagate(
                network, words, labels[index], leave_one_out_deltas[labels[index]]
            )
            np.subtract.at(
                network.embeddings,
                embedding_ids,
                settings.embedding_rate / len(batch_indices) * embedding_grads,
            )
            network.embeddings[0] = 0
            for grad_sum, grad in zip(grad_sums, dense_grads, strict=True):
                grad_sum += grad
        grad_sums[0] *= filter_mask
        # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
        step_size = (
            settings.learning_rate
            * (1 - step / settings.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad_sum, first_moment, second_moment in zip(
            dense_params, grad_sums, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad_sum - first_moment)
            second_moment += 0.001 * (grad_sum * grad_sum - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.maximum(network.weights, 0, out=network.weights)
    return network


def hash_words(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into lowercase alphanumeric words and return their embedding indices and each text's word count."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    encoded_texts = normalized.cast(pa.binary()).to_pylist()
    data = b" ".join([b"", *encoded_texts, bytes(8)])
    starts, stops = (
        (np.flatnonzero(np.diff(_IS_WORD_BYTE.take(np.frombuffer(data, np.uint8)))) + 1)
        .reshape(-1, 2)
        .T
    )
    # A word's hash covers only its length and the eight bytes at its start, middle and end.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = stops - starts
    byte_masks = _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    tail_offsets = np.maximum(lengths - 8, 0)
    head, middle, tail = (
        uint64_view[starts + offset] & byte_masks
        for offset in (0, tail_offsets // 2, tail_offsets)
    )
    word_hash = _mix_hash_bits(
        _mix_hash_bits(_mix_hash_bits(head) + middle) + tail + lengths.astype(np.uint64)
    )
    hashes = np.stack(
        [
            word_hash >> 32,
            word_hash & 0xFFFFFFFF,
            _mix_hash_bits(head & _BYTE_PREFIX_MASKS[STEM_BYTES]) >> 32,
        ],
        axis=1,
    )
    word_counts = np.diff(
        np.searchsorted(
            starts, np.cumsum([0, *(len(encoded) + 1 for encoded in encoded_texts)])
        )
    )
    return (hashes * np.uint64(n_buckets - 1) >> 32).astype(np.int32) + 1, word_counts


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    # Fibonacci hashing (multiply by 2 ** 64 over the golden ratio), with an xorshift before and after.
    values = (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29


def _pad_texts(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text so that no filter spans two. Return the padded words and the text index of each window's start."""
    padded = np.zeros(
        (len(words) + (len(word_counts) + 1) * (width - 1), HASHES_PER_WORD),
        words.dtype,
    )
    padded[
        np.arange(len(words))
        + np.repeat(np.arange(len(word_counts)) * (width - 1), word_counts)
    ] = words
    return padded, np.repeat(np.arange(len(word_counts)), word_counts + width - 1)


def _sliding_windows(vectors: np.ndarray, width: int) -> np.ndarray:
    """Return one row per window of `width` consecutive words, with their vectors concatenated."""
    word_dim = vectors[0].size
    return np.ascontiguousarray(
        sliding_window_view(vectors.ravel(), width * word_dim)[::word_dim]
    )


def _convolve(network: Network, windows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each filter's activation for each window, masked to zero where the window starts on padding."""
    activations = network.filters @ windows.T
    activations += network.filter_bias[:, None]
    activations[:, words[: len(windows), 0] == 0] = 0
    return activations


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _init_network(
    settings: NetworkSettings, rng: np.random.Generator
) -> tuple[Network, np.ndarray]:
    """Return a network that always predicts the negative class, and a mask of the weights within each filter's width."""
    widths = np.repeat(settings.filter_widths, settings.filters_per_width)
    word_dim = HASHES_PER_WORD * settings.hash_dimensions
    filter_mask = np.arange(widths.max() * word_dim) < widths[:, None] * word_dim
    filters = rng.normal(0, 0.1, filter_mask.shape)
    filters[:, :: settings.hash_dimensions] = np.abs(
        filters[:, :: settings.hash_dimensions]
    )
    dense_params = (
        filters * filter_mask,
        np.zeros(len(widths)),
        np.full(len(widths), 0.1),
        np.array([-3.0]),
    )
    embeddings = np.zeros((settings.hash_buckets, settings.hash_dimensions), np.float32)
    return (
        Network(embeddings, *(param.astype(np.float32) for param in dense_params)),
        filter_mask,
    )


def _log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, list]:
    """Return each hash's positive-to-negative log-count ratio, and the leave-one-out corrections for each class.

    Max pooling only propagates gradients to the most active words, so from a random initialization it rarely finds the
    few discriminative ones in a long text. These ratios (Wang and Manning, 2012) initialize the first embedding
    dimension. The corrections remove a training text's own contribution, so it is scored like an unseen text.
    """
    doc_freqs = np.zeros((2, n_buckets), np.float32)
    for words, label in zip(examples, labels, strict=True):
        doc_freqs[label, words.ravel()] += 1
    prior = PRIOR_PSEUDOCOUNT * (doc_freqs.sum(axis=1) + 1) / (doc_freqs.sum() + 2)
    log_neg, log_pos = np.log1p(doc_freqs / prior[:, None])
    held_out_log_neg, held_out_log_pos = np.log1p(
        np.maximum(doc_freqs - 1, 0) / prior[:, None]
    )
    return log_pos - log_neg, [log_neg - held_out_log_neg, held_out_log_pos - log_pos]


def _backpropagate(
    network: Network, words: np.ndarray, label: int, leave_one_out_delta: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Backpropagate one text's log loss. Return embedding indices, their gradients, and the dense gradients."""
    words = np.concatenate(
        [words, np.zeros((network.width, HASHES_PER_WORD), words.dtype)]
    )
    vectors = network.embeddings.take(words, axis=0)
    vectors[..., 0] += leave_one_out_delta.take(words)
    windows = _sliding_windows(vectors, network.width)
    activations = _convolve(network, windows, words)
    max_positions = activations.argmax(axis=1)
    pooled = activations[np.arange(len(activations)), max_positions]
    error = _sigmoid(network.weights @ pooled + network.bias) - int(label)
    activation_grads = error * network.weights * (pooled > 0)
    embedding_ids = words[max_positions[:, None] + np.arange(network.width)].ravel()
    embedding_grads = (activation_grads[:, None] * network.filters).reshape(
        len(embedding_ids), -1
    )
    return (
        embedding_ids,
        embedding_grads,
        [
            activation_grads[:, None] * windows[max_positions],
            activation_grads,
            error * pooled,
            error,
        ],
    )
