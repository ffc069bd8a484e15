import copy
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from routepulse.llm import quality_classifier
from routepulse.llm.quality_classifier import fit_quality_classifier, score_quality
from routepulse.llm.queries import quality_scores
from routepulse.llm.subwords import (
    SubwordNetwork,
    SubwordClassifier,
    SubwordConfig,
    build_feature_bag,
    softmax,
    train,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import make_documents, prose, add_conflicting_columns, words

SMALL_SUBWORDS = SubwordConfig(bucket_bits=10, dimensions=3)
SAMPLES = ["a", "one two  one\ttwo\n", "żółć 😀😀😀 x\0y", "long" * 50]


def reference_buckets(text: str, config: SubwordConfig) -> list[int]:
    multiplier = 0x9E3779B97F4A7C15
    checksums = [zlib.crc32(w.encode()) for w in words(text)]
    hashes = checksums + [b - a for a, b in pairwise(checksums)] * config.pair_weight
    for word in (f" {word} " for word in words(text)):
        for length in range(config.shortest_gram, config.longest_gram + 1):
            for start in range(len(word) - length + 1):
                value = ord(word[start])
                for char in word[start + 1 : start + length]:
                    value = (value + 1) * multiplier + ord(char)
                hashes.append(value)
    return [value * multiplier % 2**64 >> 64 - config.bucket_bits for value in hashes]


def junk(seed: int, count: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, count).split()
    return ("!! ".join(tokens).upper(), " | ".join(tokens), f"{tokens[0]} " * count)[
        seed % 3
    ]


def texts(make_text, seeds) -> list[bytes]:
    return [make_text(seed, 20 + seed % 7 * 30).encode() for seed in seeds]


@pytest.fixture(scope="module")
def model():
    return train([texts(junk, range(60)), texts(prose, range(60, 260))])


def test_probabilities_match_softmax_of_mean_pooled_features():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(1024, 3))
    output = rng.normal(size=(3, 4))
    bias = np.arange(4)
    classifier = SubwordClassifier(SMALL_SUBWORDS, (embeddings @ output).T, bias)
    actual = classifier.probabilities([text.encode() for text in SAMPLES])
    for text, probabilities in zip(SAMPLES, actual):
        buckets = reference_buckets(text, SMALL_SUBWORDS)
        assert probabilities == pytest.approx(
            softmax(embeddings[buckets].mean(0) @ output + bias)
        )
        frequencies = {
            bucket: count / len(buckets) for bucket, count in Counter(buckets).items()
        }
        assert dict(
            zip(*build_feature_bag(text.encode(), SMALL_SUBWORDS))
        ) == pytest.approx(frequencies)


@pytest.mark.parametrize("part_bytes", [1, 7, 300])
def test_scores_are_independent_of_chunk_size(model, part_bytes):
    edge_cases = [
        text.encode() for text in [*SAMPLES, "", " \n\t ", "  a  a  ", "x\x1cy\x85z w"]
    ]
    inputs = edge_cases + texts(junk, range(3)) + texts(prose, range(3))
    assert model.probabilities(inputs, part_bytes) == pytest.approx(
        model.probabilities(inputs)
    )


def test_scoring_long_text_has_bounded_peak_memory(model):
    text = b" ".join(b"%x" % (n * 2654435761) for n in range(300_000))
    tracemalloc.start()
    try:
        model.probabilities([text], part_bytes=1 << 16)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * len(text)


def test_training_uses_every_example_even_with_few_steps():
    config = SubwordConfig(steps=3)
    texts_by_class = [[b"%d" % n for n in range(label, 40, 2)] for label in (0, 1)]
    trained_mask = train(texts_by_class, config).logits.any(axis=0)
    assert all(
        trained_mask[build_feature_bag(text, config).buckets].all()
        for examples in texts_by_class
        for text in examples
    )


def test_training_step_follows_cross_entropy_gradient():
    rng = np.random.default_rng(1)
    bag = build_feature_bag(b"to be to", SMALL_SUBWORDS)
    before = SubwordNetwork(2, SMALL_SUBWORDS, rng)
    for name, values in vars(before).items():
        setattr(before, name, rng.normal(size=values.shape))
    (after := copy.deepcopy(before)).learn(bag, 1, rate=1.0)

    def compute_loss() -> float:
        mean = bag.shares @ before.embeddings[bag.buckets]
        return -np.log(softmax(mean @ before.output + before.bias)[1])

    for name, values in vars(before).items():
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            step = values[index] - getattr(after, name)[index]
            step *= bag.shares @ bag.shares if name == "embeddings" else 1
            values[index] += 1e-7
            assert step == pytest.approx((compute_loss() - base_loss) / 1e-7, abs=1e-5)
            values[index] -= 1e-7


def test_classifies_unseen_texts(model):
    assert (
        model.probabilities(texts(prose, range(1000, 1150)))[:, 1] > 0.5
    ).mean() > 0.98
    assert (
        model.probabilities(texts(junk, range(1000, 1150)))[:, 1] < 0.5
    ).mean() > 0.98


def test_scores_edge_case_rows(spark, model):
    good_text = prose(1, 50)
    junk_tail_text = f"{prose(2, 20_000)} {junk(3, 400_000)}"
    edge_cases = [
        (1, good_text),
        (1, good_text),
        (2, junk_tail_text),
        (3, ""),
        (4, " \n"),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, edge_cases), "score", "predicted"
    )
    good_row, duplicate_row, junk_tail_row, *blank_rows = collect_sorted_tuples(
        score_quality(docs_df, model), "doc_id", "score", "predicted"
    )
    assert good_row == duplicate_row and (good_row[2], junk_tail_row[2]) == (1, 0)
    assert [row[1:] for row in blank_rows] == [(0.0, 0)] * 3
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_trains_on_bounded_sample_of_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "train", lambda classes, _: classes)
    docs_df = make_documents(
        spark, [(n, f"text {n:03}") for n in range(50)] * 2 + [(50, None)]
    )
    label_rows = [(n, int(n > 1)) for n in range(40)] + [(45, None), (50, 0), (None, 0)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    bad_texts, good_texts = fit_quality_classifier(
        add_conflicting_columns(docs_df, "quality", "mark"), labels_df, max_examples=7
    )
    assert sorted(bad_texts) == [b"text 000", b"text 001"] and len(set(good_texts)) == 7


def test_score_is_one_half_without_labels(spark):
    docs_df = make_documents(spark, [(1, "some words")])
    model = fit_quality_classifier(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_sorted_tuples(
        score_quality(docs_df, model), "score", "predicted"
    ) == [(0.5, 1)]


def test_classifies_held_out_documents(spark, data):
    labels_df = spark.read.parquet(f"{data}/labels.parquet")
    held_out_df = (
        quality_scores(spark, data).filter("held_out").join(labels_df, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_tuples(
        held_out_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.2 and recall > 0.95
