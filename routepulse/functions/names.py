"""Fuzzy matching of stop names across publishers."""

import unicodedata

from routepulse.functions.expressions import let

# Unicode does not decompose letters with a stroke, so map them to ASCII explicitly.
_STROKED_TO_ASCII = {"đ": "d", "ħ": "h", "ł": "l", "ø": "o"}
_LATIN_CHARS = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
_ACCENT_FOLDING_MAP = _STROKED_TO_ASCII | {
    letter: base
    for letter in _LATIN_CHARS
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}

_ACCENT_PATTERN = r"\p{InCombiningDiacriticalMarks}"
_WORD_PATTERN = r"[\p{L}\p{M}]+|\p{N}+"
_SPELLING_VARIANT_SCORE = 0.95


def tokenize_name(name: str) -> str:
    """Split a name into lowercase word and number tokens, stripping accents and punctuation."""
    accented = "".join(_ACCENT_FOLDING_MAP)
    bases = "".join(_ACCENT_FOLDING_MAP.values())
    folded = f"translate(replace(lower({name}), 'ß', 'ss'), '{accented}', '{bases}')"
    return f"regexp_extract_all(regexp_replace({folded}, r'{_ACCENT_PATTERN}', ''), r'{_WORD_PATTERN}', 0)"


def _is_spelling_variant(shorter: str, longer: str) -> str:
    """Check whether `shorter` equals `longer`, differs from it by a typo, or abbreviates it."""
    shorter_chars, longer_chars = (f"split({text}, '')" for text in (shorter, longer))
    return f"""({shorter} = {longer}
        OR length({longer}) >= 4 AND levenshtein({shorter}, {longer}, 1) >= 0
        OR length({longer}) >= 5 AND sort_array({shorter_chars}) = sort_array({longer_chars})
        OR length({shorter}) >= 2 AND startswith({longer}, {shorter})
        OR length({shorter}) BETWEEN 2 AND 4 AND {longer} LIKE array_join({shorter_chars}, '%') || '%')"""


def _matched_words(tokens: str, other_tokens: str) -> str:
    is_match = f"IF(length(w) <= length(o), {_is_spelling_variant('w', 'o')}, {_is_spelling_variant('o', 'w')})"
    return f"filter({tokens}, w -> exists({other_tokens}, o -> {is_match}))"


def name_similarity(a: str, b: str) -> str:
    """Score the similarity of two non-empty token arrays from `tokenize_name`, from 0 to 1.

    If one name extends the other, for example with a town name, the score is their overlap by
    tokens or by characters. Conflicting names score 0, such as `North` and `South`, or `Gate 1` and
    `Gate 2`. Spacing, word order and a single-character typo incur a small penalty, and an
    abbreviation is penalized for the characters it omits.
    """
    text_a, text_b = (f"array_join({tokens}, '')" for tokens in (a, b))
    lengths = f"length({text_a}), length({text_b})"
    min_length = f"least({lengths})"
    max_length = f"greatest({lengths})"
    char_score = f"""CASE
        WHEN contains({text_a}, {text_b}) OR contains({text_b}, {text_a}) THEN {min_length} / {max_length}
        WHEN size({a}) <> size({b}) AND levenshtein({text_a}, {text_b}, 1) = 1
            THEN {_SPELLING_VARIANT_SCORE}D - 1 / {max_length}
        ELSE 0D END"""
    matched_lengths = (
        "length(array_join(found[0], '')), length(array_join(found[1], ''))"
    )
    token_score = let(
        "found",
        f"array({_matched_words(a, b)}, {_matched_words(b, a)})",
        f"""IF(size(found[0]) = size({a}) OR size(found[1]) = size({b}),
            {_SPELLING_VARIANT_SCORE}D * 2 * least(size(found[0]), size(found[1])) / (size({a}) + size({b}))
                * least({matched_lengths}) / greatest({matched_lengths}), 0D)""",
    )
    numbers_a, numbers_b = (
        rf"sort_array(filter({tokens}, w -> w RLIKE r'\p{{N}}'))" for tokens in (a, b)
    )
    numbers_conflict = f"least(size({numbers_a}), size({numbers_b})) > 0 AND {numbers_a} <> {numbers_b}"
    return f"IF({numbers_conflict}, 0D, greatest({char_score}, {token_score}))"
