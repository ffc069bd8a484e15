"""A fastText-style text classifier using averaged subword embeddings (Joulin et al., 2017).

Features are words, word bigrams and character n-grams within words. Each feature is hashed to a
learned embedding, and the mean embedding is passed through a linear layer and a softmax. Case and
punctuation are preserved because they are strong signals of text quality.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from routepulse.llm.texts import (
    to_code_points,
    sizes_to_offsets,
    batch_texts,
    split_words,
)

PART_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NEXT_WORD_PATTERN = re.compile(rb"\s(\S+)")


@dataclass(frozen=True)
class SubwordConfig:
    """Feature extraction, model size and training hyperparameters.

    Word bigrams are weighted by `pair_weight` so the more numerous character n-grams do not
    dominate. Training runs for `steps` steps or `epochs` full passes, whichever is longer.
    """

    shortest_gram: int = 2
    longest_gram: int = 4
    pair_weight: int = 8
    bucket_bits: int = 18
    dimensions: int = 8
    steps: int = 6000
    epochs: int = 2
    rate: float = 0.05
    seed: int = 0

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * _HASH_MULTIPLIER >> np.uint64(64 - self.bucket_bits)).astype(
            np.int32
        )


class FeatureBag(NamedTuple):
    """A sparse feature vector: distinct hash `buckets` and their normalized weights (`shares`)."""

    buckets: np.ndarray
    shares: np.ndarray


class SubwordFeatures:
    """Hashed features for a batch of texts. N-grams are extracted once per distinct word.

    Feature `buckets[i]` belongs to vocabulary word `spelled[i]`, and bigram feature `pairs[i]`
    belongs to text `pair_owners[i]`.
    """

    def __init__(self, texts: Sequence[bytes], config: SubwordConfig):
        self.ids, offsets, vocabulary = split_words(texts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(offsets))
        self.texts = len(texts)
        words = vocabulary.to_pylist()
        word_hashes = np.array([zlib.crc32(word) for word in words], np.uint64)

        # Pad each word with a space on both sides so it has its own boundary markers.
        code_points = to_code_points(
            b"".join(b" %b " % word for word in words).decode(errors="replace")
        )
        char_to_word = (sizes_to_offsets(code_points == ord(" "))[1:] - 1).astype(
            np.int32
        ) // 2
        hashes = code_points.astype(np.uint64)
        buckets = [config.bucket(word_hashes)]
        word_ids = [np.arange(len(words), dtype=np.int32)]
        for length in range(1, config.longest_gram + 1):
            if length >= config.shortest_gram:
                ngram_starts = np.flatnonzero(
                    char_to_word[: len(hashes)] == char_to_word[length - 1 :]
                )
                buckets.append(config.bucket(hashes[ngram_starts]))
                word_ids.append(char_to_word[ngram_starts])
            hashes = (hashes[:-1] + np.uint64(1)) * _HASH_MULTIPLIER + code_points[
                length:
            ]
        self.buckets = np.concatenate(buckets)
        self.spelled = np.concatenate(word_ids)

        # Hash each bigram by the difference of its word hashes, so all immediate word repetitions
        # (such as "the the") map to the same feature.
        same_text = self.owners[1:] == self.owners[:-1]
        self.pairs = config.bucket(np.diff(word_hashes[self.ids])[same_text])
        self.pair_owners = self.owners[1:][same_text]
        self._pair_weight = config.pair_weight

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the per-bucket `values` over each text's features."""
        word_sums = np.bincount(self.spelled, values.take(self.buckets))
        unigram_totals = np.bincount(self.owners, word_sums.take(self.ids), self.texts)
        bigram_totals = np.bincount(
            self.pair_owners, values.take(self.pairs), self.texts
        )
        return unigram_totals + self._pair_weight * bigram_totals


def build_feature_bag(text: bytes, config: SubwordConfig) -> FeatureBag:
    features = SubwordFeatures([text], config)
    bigram_weights = np.full(len(features.pairs), config.pair_weight)
    weights = np.append(np.bincount(features.ids)[features.spelled], bigram_weights)
    buckets, inverse = np.unique(
        np.append(features.buckets, features.pairs), return_inverse=True
    )
    return FeatureBag(
        buckets,
        (np.bincount(inverse, weights) / max(weights.sum(), 1)).astype(np.float32),
    )


def split_signed_chunks(text: bytes, chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split `text` into (sign, chunk) pairs, with about `chunk_bytes` bytes per chunk.

    The signed feature counts of the chunks sum to those of the full text. Adjacent chunks overlap
    by one word so no bigram is lost, and that word is also yielded with sign -1 to avoid counting
    it twice.
    """
    start = 0
    while overlap := _NEXT_WORD_PATTERN.search(text, start + chunk_bytes):
        yield from ((1, text[start : overlap.end()]), (-1, overlap[1]))
        start = overlap.start(1)
    yield 1, text[start:]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained classifier. Mean pooling is linear, so weights reduce to class `logits` per bucket."""

    subwords: SubwordConfig
    logits: np.ndarray
    bias: np.ndarray

    def _totals(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one row per text: its weighted feature count, then each class's summed logits."""
        features = SubwordFeatures(texts, self.subwords)
        ones = np.ones(self.logits.shape[1], np.float32)
        return np.column_stack(
            [features.sums(values) for values in (ones, *self.logits)]
        )

    def probabilities(
        self, texts: Sequence[bytes], part_bytes: int = PART_BYTES
    ) -> np.ndarray:
        """Return the class probabilities of each text, or all zeros for a text with no words.

        Texts are not truncated. To bound memory use, features are extracted for about `part_bytes`
        of text at a time, or for a single word if it is longer than that.
        """
        chunks = [
            (i, *chunk)
            for i, text in enumerate(texts)
            for chunk in split_signed_chunks(text, part_bytes)
        ]
        totals = np.zeros((len(texts), 1 + len(self.logits)))
        if chunks:
            text_ids, signs, chunk_texts = zip(*chunks)
            chunk_totals = np.concatenate(
                [self._totals(batch) for batch in batch_texts(chunk_texts, part_bytes)]
            )
            np.add.at(totals, list(text_ids), np.array(signs)[:, None] * chunk_totals)
        counts, logit_sums = totals[:, :1], totals[:, 1:]
        return softmax(logit_sums / np.maximum(counts, 1) + self.bias) * (counts > 0)


class SubwordNetwork:
    """The trainable embedding table and output layer."""

    def __init__(
        self, num_classes: int, config: SubwordConfig, rng: np.random.Generator
    ):
        self.embeddings = np.zeros(
            (1 << config.bucket_bits, config.dimensions), np.float32
        )
        self.output = rng.normal(0, 1, (config.dimensions, num_classes)).astype(
            np.float32
        )
        self.bias = np.zeros(num_classes, np.float32)

    def learn(self, bag: FeatureBag, label: int, rate: float) -> None:
        """Take one SGD step on the cross-entropy loss of a single example.

        Mean pooling shrinks the gradient of each embedding. The embedding updates are rescaled so
        the mean has an effective learning rate of `rate`, regardless of the number of features.
        """
        vectors = self.embeddings.take(bag.buckets, axis=0)
        mean = bag.shares @ vectors
        grad_logits = softmax(mean @ self.output + self.bias)
        grad_logits[label] -= 1
        update_scales = bag.shares / (bag.shares @ bag.shares)
        self.embeddings[bag.buckets] = vectors - np.outer(
            update_scales, rate * self.output @ grad_logits
        )
        self.output -= rate * np.outer(mean, grad_logits)
        self.bias -= rate * grad_logits


def train(
    texts_by_class: Sequence[Sequence[bytes]], config: SubwordConfig = SubwordConfig()
) -> SubwordClassifier:
    """Train a classifier by stochastic gradient descent, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(config.seed)
    network = SubwordNetwork(len(texts_by_class), config, rng)
    examples = [
        (build_feature_bag(text, config), i)
        for i, texts in enumerate(texts_by_class)
        for text in texts
    ]
    num_steps = max(config.steps, config.epochs * len(examples)) if examples else 0
    for step, example_idx in enumerate(
        np.resize(rng.permutation(len(examples)), num_steps)
    ):
        network.learn(*examples[example_idx], config.rate * (1 - step / num_steps))
    return SubwordClassifier(
        config, network.output.T @ network.embeddings.T, network.bias
    )
