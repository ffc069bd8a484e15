import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse.llm.language import (
    DEFAULT_ORDER,
    LanguageModel,
    count_contexts,
    fit_language_model,
    identify_language,
    sample_training_texts,
)
from routepulse.llm.ppm import ContextTree, iter_ngram_blocks
from routepulse.llm.queries import document_languages
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import make_documents, prose, add_conflicting_columns

SYLLABLES = {
    "north": "sk ør fj ell av ik",
    "south": "ña lo ci ón es ta",
    "east": "ка ли шо ну да",
}


def count_ngrams(texts: list[bytes], order: int) -> Counter:
    padded = [b"\xff" * order + text for text in texts]
    return Counter(
        text[end - n : end + 1]
        for text in padded
        for end in range(order, len(text))
        for n in range(order + 1)
    )


def packed(node: bytes) -> int:
    return int.from_bytes(b"\x01" + node)


def reference_code_length(counts: dict[bytes, int], text: bytes, order: int) -> float:
    successors = defaultdict(dict)
    for node, count in counts.items():
        successors[node[:-1]][node[-1]] = count
    text, bits = b"\xff" * order + text, 0.0
    for end in range(order, len(text)):
        excluded = set()
        for byte_counts in filter(
            None, (successors[text[end - n : end]] for n in range(order, -1, -1))
        ):
            total = len(byte_counts) + sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            )
            bits -= math.log2(byte_counts.get(text[end], len(byte_counts)) / total)
            if text[end] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


TEXTS = st.lists(
    st.text("aab \0é", max_size=30).map(str.encode), min_size=1, max_size=4
)


@given(TEXTS, TEXTS, st.integers(0, 6), st.integers(1, 3))
@settings(deadline=None, max_examples=300)
def test_code_lengths_match_reference_for_full_and_pruned_trees(
    training_texts, texts, order, min_count
):
    counts = {
        node: n
        for node, n in count_ngrams(training_texts, order).items()
        if n >= min_count
    }
    tree = ContextTree(
        np.array([*map(packed, counts)], np.int64), np.array([*counts.values()])
    )
    actual = LanguageModel(order, {"only": tree}).code_lengths(texts)[:, 0]
    assert actual == pytest.approx(
        [reference_code_length(counts, text, order) for text in texts]
    )
    context = int.from_bytes((b"\xff" * order + texts[0])[len(texts[0]) :])
    assert np.exp2(
        -tree.bits(context << 8 | np.arange(256), order)
    ).sum() == pytest.approx(1)


@given(TEXTS, st.integers(0, 4), st.integers(1, 9))
@settings(deadline=None)
def test_ngram_blocks_preserve_context_across_boundaries(texts, order, block_size):
    actual = [
        (text_index, ngram)
        for ngrams, starts, text_indices in iter_ngram_blocks(texts, order, block_size)
        for text_index, segment in zip(text_indices, np.split(ngrams, starts[1:]))
        for ngram in segment
    ]
    assert actual == [
        (
            text_index,
            int.from_bytes((b"\xff" * order + text)[offset : offset + order + 1]),
        )
        for text_index, text in enumerate(texts)
        for offset in range(len(text))
    ]


def test_context_counts_include_all_labelled_texts(spark):
    records = [
        (1, "abab", None, "x"),
        (1, "abab", None, "x"),
        (2, "é", None, "x"),
        (3, "zz"),
    ]
    docs = make_documents(spark, [*records, (4, None, None, "y"), (5, "", None, "y")])
    counts = count_ngrams([b"abab", b"abab", "é".encode()], 2)
    assert collect_sorted_tuples(count_contexts(docs, 2)) == sorted(
        ("x", packed(k), n) for k, n in counts.items()
    )


def test_accuracy_on_held_out_stored_documents(spark, data):
    docs = spark.read.parquet(f"{data}/documents.parquet")
    held_out = document_languages(spark, data).filter("held_out").join(docs, "doc_id")
    ((count, accuracy),) = collect_sorted_tuples(
        held_out, "count(*)", "avg(int(lang = lang_pred))"
    )
    assert 280 < count < 390 and accuracy > 0.99


def test_max_bytes_limits_training_sample_without_pruning_contexts(spark):
    common_rows = [(n, prose(n, 30), None, "common") for n in range(400)] * 2
    rare_rows = [
        (500, "sk ør", None, "rare"),
        (501, "fj ell", None, "rare"),
        (502, "no language"),
    ]
    docs = make_documents(
        spark, [*common_rows, *rare_rows, (503, "giant " * 9000, None, "common")]
    )
    sample = collect_sorted_tuples(sample_training_texts(docs, max_bytes=20_000))
    trees = fit_language_model(docs, max_bytes=20_000).trees
    for lang, min_bytes in (("common", 9000), ("rare", 12)):
        texts = [text.encode() for text_lang, text in sample if text_lang == lang]
        assert min_bytes <= sum(map(len, texts)) <= 10_000
        expected_counts = {
            packed(node): n for node, n in count_ngrams(texts, DEFAULT_ORDER).items()
        }
        assert dict(zip(trees[lang].nodes, trees[lang].counts)) == expected_counts


def test_small_model_classifies_edge_case_rows(spark):
    training_rows = [
        (n, prose(n, 300, SYLLABLES[lang]), None, lang)
        for lang in SYLLABLES
        for n in (1, 2)
    ]
    relabelled_rows = [(*row[:3], "twin") for row in training_rows if row[3] == "south"]
    model = fit_language_model(
        add_conflicting_columns(
            make_documents(spark, training_rows + relabelled_rows), "uses"
        )
    )

    mixed_language_text = f"{prose(5, 200_000, SYLLABLES['north'])} {prose(6, 400_000, SYLLABLES['east'])}"
    edge_cases = [
        (1, "skør"),
        (1, "skør"),
        (2, mixed_language_text),
        (3, prose(7, 20, SYLLABLES["south"])),
    ]
    edge_cases += [(4, ""), (5, "12 + ½ 😀"), (None, None)]
    result_df = identify_language(
        add_conflicting_columns(make_documents(spark, edge_cases), "score"), model
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "lang_pred", "round(score, 3)"
    ) == [
        *[(1, "north", 1), (1, "north", 1), (2, "east", 1), (3, "south", 0.5)],
        *[(4, "und", 0), (5, "und", 0), (None, "und", 0)],
    ]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark, []))
    result_df = identify_language(make_documents(spark, [(1, "abc")]), model)
    assert collect_sorted_tuples(result_df, "lang_pred") == [("und",)]
    assert identify_language(make_documents(spark, []), model).count() == 0
