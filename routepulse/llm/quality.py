"""Quality filters that reject short or repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routepulse.llm.rows import unwrap_columns, wrap_columns
from routepulse.llm.suffixes import find_maximal_repeats, merge_spans
from routepulse.llm.texts import (
    WHITESPACE,
    annotate_documents,
    to_code_points,
    sizes_to_offsets,
    split_words,
)

SYMBOLS = b"#*$%&|<>"

_BATCH_BYTES = 1 << 18
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeated_chars long, repeated_fraction double, longest_repeat long,
    repeated_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds. Lengths are in code points.

    The base rules require at least `min_words` words, of which at most `max_repeat_word_percent`
    may fall in repeated n-grams of `window_words` words. The repetition rules apply to repeated
    substrings of length `min_repeat` or more: they may cover at most `max_repeated_fraction` of the
    text, and none may be longer than `max_longest_repeat`. This allows a refrain or a quotation,
    but rejects a copy-pasted page.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_word_percent: int = 20
    min_repeat: int = 32
    max_repeated_fraction: float = 0.3
    max_longest_repeat: int = 2000

    def __post_init__(self):
        if min(self.window_words, self.min_repeat) < 1:
            raise ValueError("A repeat needs a length of at least 1")


def _count_characters(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _sum_span_lengths(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: int
) -> np.ndarray:
    return np.bincount(text_indices, ends - starts, texts).astype(np.int64)


def _compute_substring_metrics(texts: list[str], min_repeat: int) -> dict:
    offsets = sizes_to_offsets([len(text) for text in texts])
    text_indices, starts, ends = find_maximal_repeats(
        to_code_points("".join(texts)), offsets, min_repeat
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, ends - starts)
    text_indices, starts, ends = merge_spans(text_indices, starts, ends)
    repeated_chars = _sum_span_lengths(text_indices, starts, ends, len(texts))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    span_offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    ).astype(np.int32)
    return {
        "repeated_chars": repeated_chars,
        "repeated_fraction": repeated_chars / np.maximum(np.diff(offsets), 1),
        "longest_repeat": longest_repeat,
        "repeated_spans": pa.ListArray.from_arrays(span_offsets, spans),
    }


def measure_texts(texts: list[bytes], rules: QualityRules) -> dict:
    """Compute the metrics that `evaluate_quality` adds, for a batch of UTF-8 texts."""
    decoded = [text.decode(errors="replace") for text in texts]
    words = split_words(texts)
    repeated_word_spans = merge_spans(
        *find_maximal_repeats(words.ids, words.offsets, rules.window_words)
    )
    whitespace_counts = [_count_characters(text, WHITESPACE.encode()) for text in texts]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": [
            len(text) - num_whitespace
            for text, num_whitespace in zip(decoded, whitespace_counts)
        ],
        "n_symbols": [_count_characters(text, SYMBOLS) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _sum_span_lengths(*repeated_word_spans, len(texts)),
    } | _compute_substring_metrics(decoded, rules.min_repeat)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each full `text`, plus the `base_failed` and `kept` flags.

    Words are delimited by ASCII whitespace. The base metrics are `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words`. Maximal repeated substrings are found with a suffix array: `longest_repeat` is
    the length of the longest, and `repeated_spans` (end exclusive), `repeated_chars` and
    `repeated_fraction` describe their union. First and overlapping occurrences both count.

    A null or empty text has all-zero metrics and fails. A value equal to its threshold passes. Rows
    are evaluated independently, so duplicates get the same result. Empty input returns an empty
    DataFrame, and existing columns with the same names are overwritten. A task's memory usage
    scales with its longest text.
    """
    with_metrics = annotate_documents(
        docs, lambda: partial(measure_texts, rules=rules), _METRICS_SCHEMA, _BATCH_BYTES
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * col("n_words")
    )
    is_repetitive = (col("repeated_fraction") > rules.max_repeated_fraction) | (
        col("longest_repeat") > rules.max_longest_repeat
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    return unwrap_columns(
        evaluate_quality(wrap_columns(docs, text=col("text")), rules).filter("kept")
    )
