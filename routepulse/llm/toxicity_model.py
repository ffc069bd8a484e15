"""Toxicity classifier: splits texts into windows, runs the network, and returns one score per text.

Each word is represented by its hashed embedding concatenated with the pooled embeddings of its
character n-grams, so unseen spellings still resemble known ones. The network outputs one logit per
window, and windows overlap by 50%. A text's logit is linear in the log-sum-exp of its window logits
and in the log of its window count. This output layer is refitted on examples padded with clean
texts, so it tolerates random false positives in long texts while still detecting a toxic passage.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from routepulse.llm.gru import Adam, Weights, init_weights, sigmoid, window_logits
from routepulse.llm.texts import (
    to_code_points,
    sizes_to_offsets,
    batch_texts,
    split_words,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 16
NGRAM_LENGTHS = (4, 6, 8)

_BUCKET_BITS = 19
_WINDOW_BATCH_SIZE = 512
_NEWTON_STEPS = 25
_TRUSTED_SHARE = 0.99
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters. Each step uses `batch` texts per class.

    The output layer is then fitted on `padded` texts per class for each padding count in
    `paddings`. In that fit, clean texts have class weight `clean_weight` and toxic texts have 1.
    """

    embedding: int = 4
    hidden: int = 8
    steps: int = 480
    batch: int = 8
    rate: float = 0.03
    embedding_rate: float = 0.05
    padded: int = 1000
    paddings: tuple[int, ...] = (0, 0, 2, 8, 32, 128, 512)
    clean_weight: float = 2
    seed: int = 0


class EncodedTexts:
    """A batch of texts encoded as overlapping word windows, with a hashed vocabulary."""

    def __init__(self, texts: Sequence[bytes]):
        words = split_words(texts)
        vocabulary: dict[str, int] = {}
        normalized_ids = [
            vocabulary.setdefault(word.strip(string.punctuation), len(vocabulary))
            for word in b" ".join(words.vocabulary.to_pylist())
            .decode(errors="replace")
            .lower()
            .split(" ")
        ]
        self.ids = np.array(normalized_ids)[words.ids]
        self.offsets = words.offsets
        checksums = np.array([zlib.crc32(word.encode()) for word in vocabulary])
        self.word_buckets = checksums % (1 << _BUCKET_BITS)
        self._hash_grams(list(vocabulary))

        # A text without words still has one window.
        extra_words = np.maximum(np.diff(self.offsets) - WINDOW_WORDS, 0)
        self.window_counts = 1 + (extra_words + STRIDE_WORDS - 1) // STRIDE_WORDS
        self.first_windows = sizes_to_offsets(self.window_counts)[:-1]
        self.owners = np.repeat(np.arange(len(texts)), self.window_counts)
        self.window_starts = (
            np.arange(len(self.owners)) - self.first_windows[self.owners]
        )
        self.window_starts *= STRIDE_WORDS

    def _hash_grams(self, vocabulary: list[str]) -> None:
        code_points = to_code_points(" " + "  ".join(vocabulary) + " ").astype(
            np.uint64
        )
        word_ids = np.repeat(
            np.arange(len(vocabulary)), [len(word) + 2 for word in vocabulary]
        )
        hashes = code_points * _HASH_MULTIPLIER
        buckets = []
        ngram_word_ids = []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[length - 1 :]
                )
                buckets.append(hashes[valid_starts] >> np.uint64(64 - _BUCKET_BITS))
                ngram_word_ids.append(word_ids[valid_starts])
        self.gram_buckets = np.concatenate(buckets).astype(np.int64)
        self.gram_words = np.concatenate(ngram_word_ids)
        ngrams_per_word = np.bincount(self.gram_words, minlength=len(vocabulary))
        self.gram_shares = (np.maximum(ngrams_per_word, 1) ** -0.5).astype(np.float32)[
            :, None
        ]

    def windows(self, window_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word IDs by (position, window), padded with -1, and the attention mask."""
        text_ids = self.owners[window_slice]
        positions = self.offsets[text_ids] + self.window_starts[window_slice]
        positions = positions + np.arange(WINDOW_WORDS)[:, None]
        mask = positions < self.offsets[text_ids + 1]
        ids = np.full(positions.shape, -1)
        ids[mask] = self.ids[positions[mask]]
        mask[0] = True
        return ids, mask

    def pool(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three output-layer features per text and the softmax weight per window."""
        max_logits = np.maximum.reduceat(logits, self.first_windows)
        exp_logits = np.exp(logits - max_logits[self.owners])
        totals = np.add.reduceat(exp_logits, self.first_windows)
        features = [
            max_logits + np.log(totals),
            np.log(self.window_counts),
            np.ones(len(totals)),
        ]
        return np.column_stack(features), exp_logits / totals[self.owners]


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = [np.bincount(group_ids, column, num_groups) for column in rows.T]
    return np.column_stack(sums).astype(rows.dtype)


@dataclass
class ToxicityModel:
    """Fixed-size embedding tables, plus the `weights` of the network and the output layer."""

    words: np.ndarray
    grams: np.ndarray
    weights: Weights

    def _vectors(self, encoded: EncodedTexts) -> np.ndarray:
        """Return one embedding per distinct word, followed by a row of zeros for padding."""
        word_vectors = self.words.take(encoded.word_buckets, axis=0)
        ngram_sums = _sum_by_group(
            encoded.gram_words,
            self.grams.take(encoded.gram_buckets, axis=0),
            len(word_vectors),
        )
        return np.pad(
            np.hstack([word_vectors, ngram_sums * encoded.gram_shares]),
            ((0, 1), (0, 0)),
        )

    def window_logits(self, encoded: EncodedTexts) -> np.ndarray:
        vectors = self._vectors(encoded)
        logits = np.empty(len(encoded.owners))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            ids, mask = encoded.windows(
                window_slice := slice(start, start + _WINDOW_BATCH_SIZE)
            )
            logits[window_slice] = window_logits(
                self.weights, vectors.take(ids, axis=0), mask
            )[0]
        return logits

    def score(self, texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        """Return each text's `score`, `n_windows`, and the word offset of its `worst_window`."""
        logits = self.window_logits(encoded := EncodedTexts(texts))
        worst_windows = np.lexsort([-logits, encoded.owners])[encoded.first_windows]
        scores = sigmoid(encoded.pool(logits)[0] @ self.weights["text"])
        return {
            "score": np.where(np.diff(encoded.offsets) > 0, scores, 0.0),
            "n_windows": encoded.window_counts,
            "worst_window": encoded.window_starts[worst_windows],
        }

    def gradients(
        self, encoded: EncodedTexts, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return mean cross-entropy gradients for the weights and each distinct word's vector."""
        vectors = self._vectors(encoded)
        ids, mask = encoded.windows(slice(None))
        logits, backward = window_logits(self.weights, vectors.take(ids, axis=0), mask)
        features, softmax_weights = encoded.pool(logits)
        errors = (sigmoid(features @ self.weights["text"]) - labels) / len(labels)
        d_logits = errors[encoded.owners] * self.weights["text"][0] * softmax_weights
        gradients, d_inputs = backward(d_logits.astype(vectors.dtype))
        d_vectors = _sum_by_group(ids[ids >= 0], d_inputs[ids >= 0], len(vectors) - 1)
        return gradients | {"text": errors @ features}, d_vectors


def _count_buckets(texts: Sequence[bytes]) -> np.ndarray:
    """Count occurrences per word bucket and n-gram bucket, counting each word once per text."""
    counts = np.zeros((2, 1 << _BUCKET_BITS))
    for batch in batch_texts(texts):
        encoded = EncodedTexts(batch)
        vocab_size = len(encoded.word_buckets)
        text_ids = np.repeat(np.arange(len(batch)), np.diff(encoded.offsets))
        doc_freq = np.bincount(
            np.unique(text_ids * vocab_size + encoded.ids) % vocab_size,
            minlength=vocab_size,
        )
        counts[0] += np.bincount(encoded.word_buckets, doc_freq, counts.shape[1])
        counts[1] += np.bincount(
            encoded.gram_buckets, doc_freq[encoded.gram_words], counts.shape[1]
        )
    return counts


def _shrunk_log_ratios(clean: Sequence[bytes], toxic: Sequence[bytes]) -> np.ndarray:
    """Return each bucket's toxic-to-clean log frequency ratio, shrunk to discount sampling noise.

    Initializing one embedding dimension this way lets a few hundred steps replace many epochs.
    """
    clean_counts = _count_buckets(clean)
    toxic_counts = _count_buckets(toxic)
    totals = clean_counts + toxic_counts
    prior = (toxic_counts.sum(axis=1, keepdims=True) + 1) / (
        totals.sum(axis=1, keepdims=True) + 2
    )
    noise_threshold = totals * prior + 2.5 * np.sqrt(totals * prior * (1 - prior)) + 1
    return np.log1p(
        np.maximum(toxic_counts - noise_threshold, 0)
        / (clean_counts * prior / (1 - prior) + 1)
    )


def _fit_output_layer(
    model: ToxicityModel,
    texts_by_class: Sequence[Sequence[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit the output layer by logistic regression.

    Text concatenation is simulated by summing exponentiated logits and window counts.
    """

    def pool_features(texts: Sequence[bytes]) -> np.ndarray:
        batches = map(EncodedTexts, batch_texts(texts[: config.padded]))
        return np.vstack(
            [batch.pool(model.window_logits(batch))[0][:, :2] for batch in batches]
        )

    def sample_padded(features: np.ndarray, padding_count: int) -> np.ndarray:
        sources = ((features, 1), (padding_features, padding_count))
        samples = [rng.choice(rows, (config.padded, n)) for rows, n in sources]
        return np.logaddexp.reduce(np.hstack(samples), axis=1)

    clean, toxic = map(pool_features, texts_by_class)
    # Don't pad with the highest-scoring clean texts: one bad label would corrupt every long example.
    clean_logits = clean @ model.weights["text"][:2]
    padding_features = clean[clean_logits <= np.quantile(clean_logits, _TRUSTED_SHARE)]
    inputs = np.vstack(
        [
            sample_padded(features, n)
            for features in (clean, toxic)
            for n in config.paddings
        ]
    )
    inputs, labels = np.insert(inputs, 2, 1, axis=1), np.repeat(
        [0, 1], len(inputs) // 2
    )
    coefficients = np.zeros(3)
    weighted_inputs = inputs.T * np.where(labels, 1, config.clean_weight)
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(inputs @ coefficients)
        hessian = weighted_inputs * (scores * (1 - scores)) @ inputs + np.eye(3)
        coefficients -= np.linalg.solve(
            hessian, weighted_inputs @ (scores - labels) + coefficients
        )
    return coefficients


def train(
    clean: Sequence[bytes],
    toxic: Sequence[bytes],
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit all weights by backpropagation on class-balanced batches of whole texts.

    If either class is empty, training is skipped: every text with at least one word then scores
    near 1 if there were only toxic examples, and near 0 otherwise.
    """
    rng = np.random.default_rng(config.seed)
    word_table, ngram_table = np.zeros(
        (2, 1 << _BUCKET_BITS, config.embedding), np.float32
    )
    weights = init_weights(2 * config.embedding, config.hidden, rng)
    if not clean or not toxic:
        return ToxicityModel(
            word_table,
            ngram_table,
            weights | {"text": np.array([0, 0, 5 if toxic else -5])},
        )

    word_table[:, 0], ngram_table[:, 0] = _shrunk_log_ratios(clean, toxic)
    output_signs = np.sign(weights["output"]).reshape(2, -1, 1)
    weights["input"][:, 2 * config.hidden :, :: config.embedding] = 0.3 * output_signs
    weights["text"] = np.array([1.0, -1.0, -2.0])
    model = ToxicityModel(word_table, ngram_table, weights)
    optimizer = Adam(weights)

    labels = np.repeat([0.0, 1.0], config.batch)
    shape = (config.steps, config.batch)
    batch_indices = [
        np.resize(rng.permutation(len(texts)), shape) for texts in (clean, toxic)
    ]
    for step, (clean_indices, toxic_indices) in enumerate(zip(*batch_indices)):
        encoded = EncodedTexts(
            [clean[i] for i in clean_indices] + [toxic[i] for i in toxic_indices]
        )
        gradients, d_vectors = model.gradients(encoded, labels)
        decay = 1 - step / config.steps
        optimizer.step(gradients, config.rate * decay)
        word_updates, ngram_updates = np.hsplit(
            d_vectors * (-config.embedding_rate * decay), 2
        )
        np.add.at(word_table, encoded.word_buckets, word_updates)
        np.add.at(
            ngram_table,
            encoded.gram_buckets,
            (ngram_updates * encoded.gram_shares)[encoded.gram_words],
        )
    weights["text"] = _fit_output_layer(model, (clean, toxic), config, rng)
    return model
