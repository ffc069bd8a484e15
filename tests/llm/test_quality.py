import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse.llm.quality import (
    QualityRules,
    evaluate_quality,
    filter_by_quality,
    measure_texts,
)
from routepulse.llm.queries import quality_verdicts
from routepulse.llm.suffixes import build_lcp_array, build_suffix_array
from tests.helpers import rows, collect_sorted_tuples
from tests.llm.corpus import make_documents, prose, add_conflicting_columns, words

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def find_repeated_ngram_positions(items, width: int) -> set[int]:
    ngrams = [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]
    counts = Counter(ngrams)
    return {
        i + j
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for j in range(width)
    }


def reference_base_metrics(text: str | None, width: int = 5) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_repeat_words = len(find_repeated_ngram_positions(tokens, width))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    suffix_array = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *lcp_lengths,
    ]


@given(
    st.lists(st.text("aab😀#  \n\r\x1c\xa0", max_size=50), min_size=1, max_size=5),
    st.integers(1, 6),
    st.integers(1, 3),
)
@settings(deadline=None, max_examples=400)
def test_metrics_match_brute_force(texts, min_repeat, window):
    texts = [*texts, texts[-1]]
    rules = QualityRules(window_words=window, min_repeat=min_repeat)
    metrics = measure_texts([text.encode() for text in texts], rules)
    for i, text in enumerate(texts):
        assert tuple(
            metrics[name][i] for name in BASE_METRIC_COLUMNS
        ) == reference_base_metrics(text, window)
        repeated_positions = sorted(find_repeated_ngram_positions(text, min_repeat))
        spans = metrics["repeated_spans"][i].as_py()
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == repeated_positions
        assert metrics["repeated_chars"][i] == len(repeated_positions)
        repeat_lengths = [
            n
            for n in range(min_repeat, len(text))
            if find_repeated_ngram_positions(text, n)
        ]
        assert metrics["longest_repeat"][i] == max(repeat_lengths, default=0)


def test_quality_rules_reject_only_low_quality_documents(spark):
    repeated_passage = prose(3, 400)
    texts = {
        "clean": prose(1, 300),
        "with a refrain": f"{prose(1, 200)} {prose(2, 12)} {prose(4, 200)} {prose(2, 12)}",
        "ten words": prose(1, 10),
        "very long": prose(
            5, 300_000, "ba de ki lo mu na pe ri so tu va ze cho fli gru"
        ),
        "nine words": prose(1, 9),
        "looping": f"{prose(1, 8)} " * 5000,
        "without spaces": prose(1, 40) + "ha" * 200,
        "pasted twice": f"{prose(1, 5000)} {repeated_passage} {repeated_passage}",
        "empty": "",
        "null": None,
    }
    evaluated_df = evaluate_quality(
        make_documents(spark, [(None, text, name) for name, text in texts.items()])
    )
    results = {
        name: flags
        for name, *flags in collect_sorted_tuples(
            evaluated_df, "source", "base_failed", "kept"
        )
    }
    assert results == {
        **dict.fromkeys(
            ["clean", "with a refrain", "ten words", "very long"], [False, True]
        ),
        **dict.fromkeys(["nine words", "looping", "empty", "null"], [True, False]),
        **dict.fromkeys(["without spaces", "pasted twice"], [False, False]),
    }


def test_filter_preserves_rows_and_evaluation_overwrites_conflicting_columns(spark):
    docs_df = make_documents(
        spark, [(1, prose(1, 30)), (1, prose(1, 30)), (2, "short")]
    )
    docs_df = add_conflicting_columns(docs_df, "kept", "N_WORDS")
    assert rows(filter_by_quality(docs_df)) == rows(docs_df.filter("doc_id = 1"))
    assert collect_sorted_tuples(evaluate_quality(docs_df), "n_words", "kept") == [
        (1, False),
        (30, True),
        (30, True),
    ]
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_quality_query_matches_brute_force_and_keeps_good_documents(spark, data):
    result_df = quality_verdicts(spark, data)
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{data}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(result_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (i, *reference_base_metrics(text)) for i, text in texts
    ]
    labels_df = spark.read.parquet(f"{data}/labels.parquet")
    good_df = result_df.join(labels_df, "doc_id").filter("quality = 1")
    assert (
        collect_sorted_tuples(good_df.filter("NOT base_failed"), "avg(int(kept))")[0][0]
        > 0.99
    )
