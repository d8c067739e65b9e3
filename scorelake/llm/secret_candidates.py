"""Candidate detection and feature extraction for the secret classifier.

The patterns are tuned for recall: most matches are hashes, identifiers or long words.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

_CONTEXT_LENGTH = 80
_TOKEN_BYTES = (string.ascii_letters + string.digits + "_+/.-").encode()
_TOKEN_SHAPE_TABLE = bytes(
    ord("x") if byte in _TOKEN_BYTES else byte for byte in range(256)
)
# A literal 16-character prefix lets the regex engine skip non-matching text quickly.
_TOKEN_RE = re.compile(b"(" + b"x" * 16 + b"x*={0,2})")
# In order of precedence: text matched by one pattern is masked for the later ones.
_PATTERNS = {
    "private_key": re.compile(
        rb"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[\w+/=]{16,})++"
        rb"(?:[\w\s+/=]{0,20}-----END [A-Z ]{0,20}PRIVATE KEY-----)?)"
    ),
    "url_password": re.compile(rb"://[^\s:/@]{1,64}:([^\s/@]{3,128})@"),
    "assignment": re.compile(rb"""[=:](?!//) {0,3}["']?([^\s"'`<>,;?(){}\[\]]{8,})"""),
}
# Publicly documented credential prefixes of well-known services.
_VENDOR_PREFIX_RE = re.compile(
    r"(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|sk[-_]|eyJ)"
)
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_lowercase + string.ascii_uppercase + string.digits,
    "a" * 26 + "A" * 26 + "0" * 10,
)
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Candidate(NamedTuple):
    """A potential secret and its surrounding context. Offsets are in code points."""

    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str


class Finding(NamedTuple):
    """A candidate with its context and its file or source ``path``, as shown to a reviewer."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str) -> list[Candidate]:
    """Find non-overlapping private key blocks, URL passwords, assigned values and long tokens."""
    masked_text = bytearray(text.encode("ascii", "replace"))
    candidates = []

    def record_and_mask(kind: str, spans: list[tuple[int, int]]) -> None:
        for start, end in spans:
            if value := text[start:end].rstrip("."):
                end = start + len(value)
                context = (
                    text[max(0, start - _CONTEXT_LENGTH) : start],
                    text[end : end + _CONTEXT_LENGTH],
                )
                candidates.append(Candidate(start, end, kind, value, *context))
                masked_text[start:end] = b" " * len(value)

    for kind, pattern in _PATTERNS.items():
        record_and_mask(
            kind, [match.span(1) for match in pattern.finditer(masked_text)]
        )
    record_and_mask(
        "token",
        [
            match.span(1)
            for match in _TOKEN_RE.finditer(masked_text.translate(_TOKEN_SHAPE_TABLE))
        ],
    )
    return sorted(candidates)


@dataclass(frozen=True)
class Lexicon:
    """Word statistics learned from labelled findings.

    Attributes:
        dictionary: Ordinary words, taken from the findings' context and from non-secret values.
        surprise: Surprisal (negative log probability) of each letter bigram in those words.
        neighbour_odds: Log-odds of a secret, given a context word next to the candidate.
        path_odds: Log-odds of a secret, given a word in the path.
    """

    dictionary: frozenset[str]
    surprise: dict[tuple[str, str], float]
    neighbour_odds: dict[str, float]
    path_odds: dict[str, float]

    @classmethod
    def learn(cls, findings: Sequence[Finding], labels: Sequence[bool]) -> Self:
        """Fit a lexicon to ``findings``, whose ``labels`` are true for real secrets."""
        context_words = (
            word
            for finding in findings
            for word in _words(f"{finding.before} {finding.after}")
        )
        negatives = (
            finding.value
            for finding, is_secret in zip(findings, labels)
            if not is_secret
        )
        negative_word_counts = Counter(
            word for value in negatives for word in _words(value) if len(word) > 3
        )
        vocabulary = {
            *context_words,
            *(word for word, count in negative_word_counts.items() if count >= 3),
        }
        bigram_counts = Counter(
            bigram for word in vocabulary for bigram in pairwise(word)
        )
        total = bigram_counts.total()
        return cls(
            frozenset(word for word in vocabulary if len(word) >= 3),
            {
                bigram: math.log(total / count)
                for bigram, count in bigram_counts.items()
            },
            _log_odds(
                (sum(_get_context_words(finding), []) for finding in findings), labels
            ),
            _log_odds((_words(finding.path) for finding in findings), labels),
        )

    def features(self, finding: Finding) -> list[float]:
        """Extract length, character, bigram, dictionary coverage, path and context features."""
        value = finding.value
        size = max(1, len(finding.value))
        shape = value.translate(_CHAR_CLASS_TABLE)
        bigrams = list(pairwise(value.lower()))
        surprisals = [
            self.surprise.get(bigram, 12.0)
            for bigram in bigrams
            if "".join(bigram).isalpha()
        ]
        before_odds, after_odds = (
            [self.neighbour_odds.get(word, 0.0) for word in words] or [0.0]
            for words in _get_context_words(finding)
        )
        path_odds = [self.path_odds.get(word, 0.0) for word in _words(finding.path)]
        return [
            len(value),
            *(shape.count(char_class) / size for char_class in "aA0"),
            sum(map(str.isalnum, value)) / size,
            sum(map(string.hexdigits.__contains__, value)) / size,
            sum(
                count / size * math.log2(size / count)
                for count in Counter(value).values()
            ),
            sum(left != right for left, right in pairwise(shape)) / size,
            sum(0 <= ord(right) - ord(left) <= 1 for left, right in bigrams) / size,
            sum(surprisals) / max(1, len(surprisals)),
            self._covered(value.lower()) / size,
            bool(_VENDOR_PREFIX_RE.match(value)),
            sum(path_odds),
            before_odds[-1],
            max(before_odds),
            min(before_odds),
            sum(after_odds),
            finding.before.rstrip(" \"'").endswith(("=", ":")),
            finding.before.endswith(":") and finding.after.startswith("@"),
        ]

    def _covered(self, value: str) -> int:
        """Count the characters covered by dictionary words, using greedy longest match."""
        covered = pos = 0
        while pos < len(value):
            prefixes = (value[pos : pos + size] for size in range(12, 2, -1))
            word = next(filter(self.dictionary.__contains__, prefixes), "")
            covered, pos = covered + len(word), pos + max(1, len(word))
        return covered


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_RE.findall(text)]


def _get_context_words(finding: Finding) -> tuple[list[str], list[str]]:
    return _words(finding.before)[-3:], _words(finding.after)[:2]


def _log_odds(
    word_lists: Iterable[list[str]], labels: Sequence[bool]
) -> dict[str, float]:
    """Compute smoothed log-odds per word, excluding rare words to avoid label leakage."""
    counts = Counter(
        (word, label) for words, label in zip(word_lists, labels) for word in set(words)
    )
    prior = (sum(labels) + 1) / (len(labels) + 2)
    return {
        word: math.log(
            (counts[word, True] / prior + 10) / (counts[word, False] / (1 - prior) + 10)
        )
        for word, _ in counts
        if counts[word, True] + counts[word, False] >= 15
    }
