import random

import numpy as np
import pytest

from routepulse.llm import toxicity
from routepulse.llm.gru import init_weights, window_logits
from routepulse.llm.queries import toxicity_scores
from routepulse.llm.toxicity import fit_toxicity_model, score_toxicity
from routepulse.llm.toxicity_model import (
    WINDOW_WORDS,
    EncodedTexts,
    TrainingConfig,
    train,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import make_documents, prose, add_conflicting_columns

# Made-up words used as placeholders for real insults.
INSULTS = ("grumplewick", "snortfangle", "blatherwort")


def insulting(seed: int, count: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, count).split()
    for _ in range(2 + count // 50):
        tokens.insert(rng.randrange(count), rng.choice(insults))
    return " ".join(tokens)


def texts(make_text, seeds) -> list[bytes]:
    return [make_text(seed, 10 + seed % 7 * 30).encode() for seed in seeds]


@pytest.fixture(scope="module")
def model():
    return train(
        texts(prose, range(200)),
        texts(insulting, range(200, 260)),
        TrainingConfig(steps=120),
    )


def test_forward_pass_matches_reference_loop():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    lengths = [5, 3, 1, 4]

    def run_gru(words: np.ndarray, direction: int):
        state = np.zeros(2)
        for word in words:
            input_proj = np.split(
                weights["input"][direction] @ word + weights["bias"][direction, :, 0], 3
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            yield (
                state := (1 - update) * state
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )

    logits, _ = window_logits(weights, inputs, np.arange(5)[:, None] < lengths)
    for words, length, logit in zip(inputs.swapaxes(0, 1), lengths, logits):
        hidden_states = np.hstack(
            [list(run_gru(words, 0)), list(run_gru(words[::-1], 1))[::-1]]
        )[:length]
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
        )
        assert logit == pytest.approx(pooled @ weights["output"])


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 5])
    gradients, d_inputs = window_logits(weights, inputs, mask)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6):
                values[index] += step
                losses.append(window_logits(weights, inputs, mask)[0] @ d_logits)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("count", [1, 31, 32, 33, 48, 49, 500])
def test_overlapping_windows_cover_every_word(count):
    encoded = EncodedTexts(
        [b"before", " ".join(f"w{n}" for n in range(count)).encode(), b"after"]
    )
    ids, _ = encoded.windows(slice(1, -1))
    assert set(ids.ravel()) - {-1} == set(range(1, count + 1))
    assert (ids[WINDOW_WORDS // 2 :, :-1] == ids[: WINDOW_WORDS // 2, 1:]).all()


def test_classifies_unseen_texts_and_spelling_variants(model):
    def make_variant_text(seed: int, count: int) -> str:
        return insulting(seed, count, ["GRUMPLEWICKS!", "(snortfangles)"])

    assert (model.score(texts(prose, range(1000, 1100)))["score"] < 0.5).mean() > 0.97
    assert (
        model.score(texts(insulting, range(1000, 1100)))["score"] > 0.5
    ).mean() > 0.97
    assert (
        model.score(texts(make_variant_text, range(1000, 1100)))["score"] > 0.5
    ).mean() > 0.8


def test_long_texts_are_flagged_only_when_they_contain_a_toxic_passage(model):
    clean_texts = [prose(seed, 20_000).encode() for seed in range(2000, 2030)]
    toxic_texts = [
        b" ".join(pair)
        for pair in zip(clean_texts, texts(insulting, range(1000, 1030)))
    ]
    assert (model.score(toxic_texts)["score"] >= 0.5).mean() >= 0.9
    assert (model.score(clean_texts)["score"] >= 0.5).mean() < 0.05


def test_scores_edge_case_rows(spark, model):
    long_text = prose(1, 400_000)
    toxic_text = insulting(2, 40)
    edge_cases = [
        (1, toxic_text),
        (1, toxic_text),
        (2, long_text),
        (3, f"{long_text} {' '.join(INSULTS * 5)}"),
    ]
    edge_cases += [(4, ""), (5, " \n"), (None, None)]
    docs_df = add_conflicting_columns(
        make_documents(spark, edge_cases), "score", "predicted"
    )
    columns = ("doc_id", "score", "predicted", "n_windows", "worst_window")
    toxic_row, duplicate_row, clean_row, toxic_tail_row, *blank_rows = (
        collect_sorted_tuples(score_toxicity(docs_df, model), *columns)
    )
    assert toxic_row == pytest.approx(duplicate_row) and toxic_row[2] == 1
    assert (
        clean_row[2:4] == (0, 24_999)
        and toxic_tail_row[2] == 1
        and toxic_tail_row[4] >= 400_000 - WINDOW_WORDS
    )
    assert [row[1:3] for row in blank_rows] == [(0.0, 0)] * 3
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_trains_on_bounded_sample_of_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda clean, toxic, _: (clean, toxic))
    doc_rows = [(n, f"text {n:03}") for n in range(100)] + [
        (1, "text 001"),
        (100, "x" * 99),
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, [*doc_rows, (101, None), (None, "no id")]), "toxic"
    )
    label_rows = [(n, int(n < 3)) for n in range(90)]
    label_rows += [(1, 0), (100, 1), (101, 1), (95, None), (None, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    clean_texts, toxic_texts = fit_toxicity_model(
        docs_df, labels_df, max_examples=20, max_bytes=80
    )
    assert sorted(toxic_texts) == [b"text 000", b"text 001", b"text 002"]
    assert len(set(clean_texts)) == 10 and all(
        3 <= int(text[5:]) < 90 for text in clean_texts
    )


def test_predicts_non_toxic_without_labels(spark):
    docs_df = make_documents(spark, [(1, "some words")])
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert collect_sorted_tuples(score_toxicity(docs_df, model), "predicted") == [(0,)]


def test_classifies_held_out_documents(spark, data):
    labels_df = spark.read.parquet(f"{data}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, data).filter("held_out").join(labels_df, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_tuples(
        held_out_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.05 and recall > 0.8
