"""Detect secrets in text: known formats by regex, and random strings by characters per token.

A vocabulary trained on real text encodes words, names and paths in few tokens. It has no long
tokens for a random key, which therefore splits into tokens of one or two characters.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from routepulse.llm.texts import annotate_documents

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

# High-entropy but not secret: MD5 and SHA digests, integrity hashes, UUIDs, ULIDs and content ids.
_PUBLIC_ID_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,}=*
      | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
      | (?i:(?:0x)?(?:[0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56}
                    | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}))
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# Identifier parts that tokenize poorly but are harmless: numbers, timestamps and abbreviations.
_SEPARATOR_PATTERN = re.compile(r"[+/_=-]+")
_IDENTIFIER_PART_PATTERN = re.compile(
    r"[0-9]*+(?:[A-Z]{1,6}|[A-Z]?[a-z]{1,5})?[0-9]*+Z?"
)


@dataclass(frozen=True)
class SecretRules:
    """Thresholds for classifying a string of letters, digits and `+/_-` as random.

    The string must have at least `min_length` characters and at most `max_chars_per_token` under
    `vocabulary`, the path of a tiktoken rank file. By default the file is read from
    `$TOKENIZER_DIR`. Purely alphanumeric strings have no separators, which cost one token each, so
    they use the higher `max_unbroken_chars_per_token` limit.
    """

    vocabulary: str | None = None
    min_length: int = 20
    max_chars_per_token: float = 1.9
    max_unbroken_chars_per_token: float = 2.0

    def ranks(self) -> dict[bytes, int]:
        tokenizer_dir = os.environ.get("TOKENIZER_DIR")
        if not self.vocabulary and not tokenizer_dir:
            raise ValueError(
                "Name a tiktoken rank file as the vocabulary, or set TOKENIZER_DIR"
            )
        lines = (
            Path(self.vocabulary or f"{tokenizer_dir}/{VOCABULARY_FILE}")
            .read_bytes()
            .splitlines()
        )
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def _mask_match(match: re.Match) -> str:
    return " " * len(match[0])


class SecretScanner:
    """Finds secret spans in one text at a time."""

    def __init__(self, rules: SecretRules, ranks: dict[bytes, int]):
        self._rules = rules
        self._run = re.compile(rf"[A-Za-z0-9+/_-]{{{rules.min_length},}}={{0,2}}")
        self._inner_runs = [
            re.compile(rf"[A-Za-z0-9{separators}]{{{rules.min_length},}}")
            for separators in ("_-", "")
        ]
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _is_random(self, candidate: str) -> bool:
        candidate = _PUBLIC_ID_PATTERN.sub("", candidate).strip("+/_-=")
        long_enough = len(candidate) >= self._rules.min_length
        return (
            long_enough
            and self._tokenizes_badly(candidate)
            and not self._is_identifier(candidate)
        )

    def _is_identifier(self, candidate: str) -> bool:
        """Return whether every part is a number, an abbreviation or a word that tokenizes well."""
        parts = _SEPARATOR_PATTERN.split(candidate)
        return all(
            _IDENTIFIER_PART_PATTERN.fullmatch(part) or not self._tokenizes_badly(part)
            for part in parts
        )

    def _tokenizes_badly(self, candidate: str) -> bool:
        # BPE merging is quadratic in input length, so very long strings are tokenized in chunks.
        chunks = (
            candidate[start : start + 1024] for start in range(0, len(candidate), 1024)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        if candidate.isalnum():
            return len(candidate) <= self._rules.max_unbroken_chars_per_token * n_tokens
        return len(candidate) <= self._rules.max_chars_per_token * n_tokens

    def _random_within(self, match: re.Match) -> Iterator[tuple[int, int]]:
        """Yield the span of the whole match if it is random, otherwise those of its random parts.

        Parts are checked separately because surrounding words can hide a random substring.
        """
        if self._is_random(match[0]):
            yield match.span()
            return
        masked = _PUBLIC_ID_PATTERN.sub(_mask_match, match[0])
        for pattern in self._inner_runs:
            random_spans = {
                m.span() for m in pattern.finditer(masked) if self._is_random(m[0])
            }
            yield from (
                (match.start() + start, match.start() + end)
                for start, end in random_spans
            )
            masked = pattern.sub(
                lambda m: _mask_match(m) if m.span() in random_spans else m[0], masked
            )

    def _matches(self, text: str) -> Iterator[tuple[str, re.Match]]:
        yield from (
            ("assign", m)
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        )
        yield from (("access", m) for m in _ACCESS_KEY_PATTERN.finditer(text))
        yield from (("hex", m) for m in _HEX_PATTERN.finditer(text))

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) spans sorted by start, then in the order of `KINDS`."""
        findings = [(kind, *match.span()) for kind, match in self._matches(text)]
        for candidate in self._run.finditer(text):
            findings += [("random", *span) for span in self._random_within(candidate)]
        return sorted(findings, key=lambda span: span[1])

    def __call__(self, texts: list[bytes]) -> dict[str, list]:
        return {
            "secrets": [self.spans(text.decode(errors="replace")) for text in texts]
        }


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add the `secrets` found in each full `text`: (kind, start, end) in code points, end exclusive.

    - `assign`: a password, secret, token or API key assigned a value of 12 or more characters. The
      span runs from its name to the end of the value.
    - `access`: `AKIA` followed by 14 or more uppercase letters or digits.
    - `hex`: 16 or more lowercase hex digits.
    - `random`: a string that tokenizes poorly, excluding known digests and identifiers. A string
      that tokenizes well, such as a path, is split on `/+` and then `_-`, and its parts are tested.

    Spans are sorted by start, then by kind in the order above. Spans of the same kind never
    overlap; spans of different kinds may. Null and empty texts have no spans. Rows are scanned
    independently, empty input produces empty output, and an existing `secrets` column is replaced.
    """
    ranks = rules.ranks()
    output_schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return annotate_documents(docs, lambda: SecretScanner(rules, ranks), output_schema)
