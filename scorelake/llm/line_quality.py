"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is either good or bad. Its unary potential comes from its own features and those of the
adjacent lines, and pairwise potentials encourage adjacent labels to agree. Forward-backward gives
each line's marginal probability of being good, and their length-weighted mean is the document
score.

Labels are available only for documents, and a bad document may well have good lines. Line labels
are therefore latent, and the weights are fitted so that the mean predicts the document label.
"""

import math
import operator
import string
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import sizes_to_offsets, concat_ranges
from scorelake.llm.batches import map_texts
from scorelake.llm.lbfgs import minimize
from scorelake.llm.sampling import bounded_sample, limit_by_bytes

_PROSE_PUNCTUATION = ".,;:'\"()?-"
_CHAR_CLASSES = {
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
    ".": _PROSE_PUNCTUATION,
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
}
# Maps each byte to the symbol for its character class, or to "#" if it has none.
_CHAR_CLASS_TABLE = "".join(
    next(
        (
            char_class
            for char_class, chars in _CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        "#",
    )
    for byte in range(256)
).encode()
_LABEL_NOISE = 0.01
_EPSILON = 1e-6


class _LineFeatures(NamedTuple):
    """Features of one line. Ratios are square-root transformed to amplify small values."""

    log_bytes: float
    log_word_bytes: float
    capitals: float
    digits: float
    prose_marks: float
    symbols: float
    short_words: float
    doubled_words: float
    reused_words: float
    opens_with_capital: bool
    ends_sentence: bool
    seen_before: bool


_NUM_LINE_FEATURES = len(_LineFeatures._fields)


@dataclass(frozen=True)
class QualityModel:
    """Trained CRF weights.

    Attributes:
        evidence: Feature weights for the log-odds of a good line, including the intercept.
        attraction: Pairwise log-potentials for the bad-bad and good-good transitions.
    """

    evidence: np.ndarray
    attraction: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5000,
    max_feature_bytes: int = 2**24,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Train the CRF on text features to predict ``labels.quality`` (1 or 0 per ``doc_id``).

    Null labels and blank texts are ignored, and multiple labels for one id are averaged. With no
    labels, every non-blank text scores 0.5.

    Args:
        max_documents: Maximum number of labelled documents to train on, sampled by id hash.
        max_feature_bytes: Size limit for features collected to the driver, about 100 bytes a line.
    """
    targets_df = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("target"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_df = F.broadcast(bounded_sample(targets_df, "doc_id", max_documents))
    features = map_texts(
        lambda texts: [_extract_line_features(text).tobytes() for text in texts],
        "binary",
        "text",
    )
    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    examples = labelled_df.select(
        "doc_id", features.alias("traits"), "target"
    ).distinct()
    examples = (
        limit_by_bytes(examples, "traits", max_feature_bytes).drop("doc_id").collect()
    )
    examples = sorted(example for example in examples if example.traits)
    chains = _LineChains(
        [
            np.frombuffer(example.traits).reshape(-1, _NUM_LINE_FEATURES)
            for example in examples
        ]
    )
    return _fit(chains, np.array([example.target for example in examples]), l2_penalty)


def quality(text: Column | str, model: QualityModel) -> Column:
    """Return a struct column of ``line_scores`` and their weighted mean ``score``, from 0 to 1.

    Lines are split on line feeds. A blank line's score is null, and a blank or null text
    scores 0.
    """
    return_type = "struct<score: double, line_scores: array<double>>"
    return map_texts(partial(_score_texts, model), return_type, text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the :func:`quality` fields and ``good_lines``, keeping duplicate rows."""
    good_lines = F.transform("judged.line_scores", lambda prob: prob >= 0.5)
    scored_df = docs.select("doc_id", quality("text", model).alias("judged"))
    return scored_df.select("doc_id", "judged.*", good_lines.alias("good_lines"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float
) -> DataFrame:
    """Keep rows that score at least ``threshold``, with all their columns. Does not shuffle."""
    return docs.filter(quality("text", model)["score"] >= threshold)


def forward_backward(
    logits: np.ndarray, chain_lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal P(good) and the expected bad-bad and good-good transition counts.

    ``logits`` holds the concatenated unary log-odds of chains with the given ``chain_lengths``.
    The computation is vectorized across chains, one line position at a time.
    """
    both_bad, both_good = transitions
    positions = concat_ranges(0, chain_lengths)
    order = np.argsort(positions)
    offsets = sizes_to_offsets(np.bincount(positions, minlength=1))[1:]

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, log_odds + both_good) - np.logaddexp(both_bad, log_odds)

    forward, backward = logits.copy(), logits.copy()
    for start, end in pairwise(offsets):
        forward[order[start:end]] += compute_message(forward[order[start:end] - 1])
    for end, start in pairwise(offsets[::-1]):
        backward[order[start:end] - 1] += compute_message(backward[order[start:end]])

    pair_ends = np.flatnonzero(positions)
    left = forward[pair_ends - 1]
    right = backward[pair_ends]
    pair_scores = np.stack(
        [np.full(len(pair_ends), both_bad), left + right + both_good, left, right]
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    marginals = (1 + np.tanh((forward + backward - logits) / 2)) / 2
    return marginals, (pair_scores[:2] / pair_scores.sum(axis=0)).sum(axis=1)


class _LineChains:
    """Concatenated line features for a batch of documents, with one chain per document."""

    def __init__(self, doc_features: list[np.ndarray]):
        self.sizes = np.array([len(lines) for lines in doc_features], np.int64)
        self.document = np.repeat(np.arange(len(doc_features)), self.sizes)
        line_features = np.concatenate(
            [np.zeros((0, _NUM_LINE_FEATURES)), *doc_features]
        )
        lengths = np.exp(line_features[:, 0])
        self.shares = lengths / np.bincount(self.document, lengths)[self.document]
        # A document's first and last lines use their own features for the missing neighbour.
        indices = np.arange(len(line_features))
        has_previous = concat_ranges(0, self.sizes) > 0
        neighbours = (
            line_features[indices - has_previous],
            line_features[indices + np.roll(has_previous, -1)],
        )
        self.features = np.column_stack(
            [line_features, *neighbours, np.ones(len(line_features))]
        )

    def scores(self, marginals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.document, self.shares * marginals, len(self.sizes)
        ).clip(0.0, 1.0)


def _fit(chains: _LineChains, targets: np.ndarray, l2_penalty: float) -> QualityModel:
    num_features = chains.features.shape[1]
    if not len(targets):
        return QualityModel(np.zeros(num_features), np.zeros(2))
    # Fit on standardized features. Neighbour features are scaled down, and so regularized more
    # strongly, because a line's label should depend mostly on its own features.
    scales = np.repeat([1, 0.25, 0.25], _NUM_LINE_FEATURES) / (
        chains.features.std(axis=0)[:-1] + 0.05
    )
    to_raw = np.diag([*scales, 1.0])
    to_raw[-1, :-1] = -chains.features.mean(axis=0)[:-1] * scales

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = chains.features @ (to_raw @ weights[:num_features])
        transitions = weights[num_features:]
        marginals, pair_counts = forward_backward(logits, chains.sizes, transitions)
        p_good = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chains.scores(marginals)
        loss = -(targets @ np.log(p_good) + (1 - targets) @ np.log(1 - p_good))
        # Marginals are derivatives of the log-partition function, so the gradient is their finite
        # difference when the logits are perturbed along the loss gradient (Domke, 2010).
        score_gradient = (
            (1 - 2 * _LABEL_NOISE) * (p_good - targets) / (p_good * (1 - p_good))
        )
        perturbed_logits = (
            logits + _EPSILON * score_gradient[chains.document] * chains.shares
        )
        perturbed_marginals, perturbed_counts = forward_backward(
            perturbed_logits, chains.sizes, transitions
        )
        feature_diffs = (perturbed_marginals - marginals) @ chains.features @ to_raw
        return (
            loss,
            np.concatenate([feature_diffs, perturbed_counts - pair_counts]) / _EPSILON,
        )

    weights = minimize(objective, num_features + 2, l2_penalty, max_steps=60)
    return QualityModel(to_raw @ weights[:num_features], weights[num_features:])


def _score_texts(model: QualityModel, texts: list[bytes]) -> list[tuple]:
    chains = _LineChains([_extract_line_features(text) for text in texts])
    logits = (chains.features * model.evidence).sum(axis=1)
    marginals, _ = forward_backward(logits, chains.sizes, model.attraction)
    line_scores = iter(marginals.tolist())
    return [
        (
            score,
            [next(line_scores) if line.strip() else None for line in text.split(b"\n")],
        )
        for score, text in zip(chains.scores(marginals).tolist(), texts)
    ]


def _extract_line_features(text: bytes) -> np.ndarray:
    """Return a feature matrix with one row per non-blank line."""
    rows, seen_lines = [], set()
    for line in filter(None, map(bytes.strip, text.split(b"\n"))):
        words, char_classes = line.split(), line.translate(_CHAR_CLASS_TABLE)
        char_ratios = (
            math.sqrt(char_classes.count(symbol) / len(line)) for symbol in b"A0.#"
        )
        num_short = char_classes.count(b" aa ") + char_classes.count(b" aaa ")
        num_doubled, num_reused = sum(map(operator.eq, words, words[1:])), len(
            words
        ) - len(set(words))
        word_ratios = (
            math.sqrt(n / len(words)) for n in (num_short, num_doubled, num_reused)
        )
        log_lengths = math.log(len(line)), math.log(len(line) / len(words))
        flags = (
            char_classes.startswith(b"A"),
            char_classes.endswith(b"."),
            line in seen_lines,
        )
        rows.append(_LineFeatures(*log_lengths, *char_ratios, *word_ratios, *flags))
        seen_lines.add(line)
    return np.array(rows, np.float64).reshape(-1, _NUM_LINE_FEATURES)
