"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

from tests.llm.corpus import Rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Lowercase A-Z and split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def compute_contamination(
    docs: Rows, benchmark_items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, contaminated word count and matched item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(_LETTERS_AND_DIGITS.findall((text or "").translate(_LOWER)))

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        size = min(ngram_size, len(words := tokenize(text)))
        for start in range(len(words) - size + 1 if size else 0):
            items_by_ngram[words[start : start + size]].add(item_id)
    sizes, results = set(map(len, items_by_ngram)), []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_items |= items_by_ngram[words[start : start + size]]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_items - {None})),
            )
        )
    return results


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint of ``text`` from three-word shingles."""
    words = tokenize_on_whitespace(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def connected_components(
    fingerprints: list[int], max_distance: int
) -> set[frozenset[int]]:
    """Find connected components, linking fingerprints within Hamming distance ``max_distance``."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components.add(frozenset(component))
    return components


def remove_repeated_spans(docs: Rows, min_length: int) -> list[tuple]:
    """Return each document's ID, original byte length, removed spans and remaining bytes."""
    ranked_docs = [
        (math.inf if i is None else i, i, (text or "").encode()) for i, text in docs
    ]
    first_rank, results = {}, []
    for rank, doc_id, content in sorted(ranked_docs, key=lambda doc: doc[0]):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if first_rank.setdefault(content[start : start + min_length], rank) < rank:
                removal_mask[start : start + min_length] = b"x" * min_length
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append((doc_id, len(content), spans, remaining))
    return results


class KneserNey:
    """Modified Kneser-Ney language model using the textbook recursion over in-memory counts."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        self.seen = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self._discounts(counts) for length, counts in self.counts.items()
        }
        self.total, self.reserved = Counter(), Counter()
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = ["< s>"] * (self.order - 1) + tokenize_on_whitespace(text) + ["< /s>"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.seen) + 1)
        lower_order_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.total[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.reserved[context] * lower_order_prob
        ) / self.total[context]

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts and unigram and model log10 probabilities."""
        ngrams = self.ngrams(text)
        unigram_counts = [self.seen[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.seen.total() + 0.5 * (len(self.seen) + 1)
        unigram_log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in unigram_counts
        )
        return (
            len(ngrams),
            sum(map(bool, unigram_counts)),
            unigram_log_prob,
            sum(map(math.log10, map(self.chance, ngrams))),
        )

    @staticmethod
    def _discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]
