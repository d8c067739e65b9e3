"""Detect and redact secrets: regexes find candidates and a random forest drops false positives."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.batches import map_texts, utf8
from scorelake.llm.forest import Forest, train_forest
from scorelake.llm.sampling import bounded_sample, limit_by_bytes
from scorelake.llm.secret_candidates import Finding, Lexicon, find_candidates
from scorelake.operators.scratch import ScratchDir

REDACTION_PLACEHOLDER = "[REDACTED]"
_SCAN_SCHEMA = """struct<n_candidates: bigint,
    secrets: array<struct<start: bigint, end: bigint, kind: string, score: double>>,
    redacted: string>"""


@dataclass(frozen=True)
class SecretModel:
    """Classifier for secret candidates. Without a forest, every candidate counts as a secret."""

    lexicon: Lexicon
    forest: Forest | None

    def chances(self, findings: list[Finding]) -> list[float]:
        """Predict the probability that each finding is a real secret."""
        if not (self.forest and findings):
            return [1.0] * len(findings)
        return self.forest.chances(
            np.array(list(map(self.lexicon.features, findings)))
        ).tolist()


def train_secret_model(
    findings: DataFrame,
    *,
    max_findings: int = 20_000,
    max_bytes: int = 2**24,
    trees: int = 40,
    depth: int = 10,
) -> SecretModel:
    """Train a model on the ``value``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

    Unlabelled and duplicate rows are dropped, and other nulls are treated as empty strings.
    With no training rows, the model classifies every candidate as a secret.

    Args:
        max_findings: Maximum number of findings to train on, sampled by hash.
        max_bytes: Maximum total size of the sample, since it is collected to the driver.
    """
    text_cols = [
        F.make_valid_utf8(utf8(name).cast("string")).alias(name)
        for name in Finding._fields
    ]
    labelled = (
        findings.select(*text_cols, F.col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    with ScratchDir(findings.sparkSession) as scratch:
        with_sample_key = scratch.keep(labelled).withColumn(
            "whole", F.concat(*Finding._fields)
        )
        sample = limit_by_bytes(
            bounded_sample(with_sample_key, "whole", max_findings), "whole", max_bytes
        )
        rows = sorted(sample.drop("whole").collect())
    examples = [Finding(*row[:-1]) for row in rows]
    labels = [row.is_secret for row in rows]
    lexicon = Lexicon.learn(examples, labels)
    if not rows:
        return SecretModel(lexicon, None)
    features = np.array(list(map(lexicon.features, examples)))
    forest = train_forest(
        findings.sparkSession, features, labels, trees=trees, depth=depth
    )
    return SecretModel(lexicon, forest)


def scan_for_secrets(
    text: Column | str, path: Column | str, model: SecretModel, threshold: float
) -> Column:
    """Return a struct of ``n_candidates``, the detected ``secrets`` and the ``redacted`` text.

    A secret is a candidate whose ``score`` is at least ``threshold``. It is reported with its
    ``kind`` and its zero-based, end-exclusive code point offsets, never with its value. A null
    text or path is treated as empty.
    """
    return map_texts(partial(_scan_texts, model, threshold), _SCAN_SCHEMA, text, path)


def find_secrets(
    docs: DataFrame, model: SecretModel, *, path: Column | str, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the :func:`scan_for_secrets` fields per row, including duplicates."""
    scan_result = scan_for_secrets("text", path, model, threshold).alias("scanned")
    return docs.select("doc_id", scan_result).select("doc_id", "scanned.*")


def redact_secrets(
    docs: DataFrame, model: SecretModel, *, path: Column | str, threshold: float = 0.5
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Null text stays null."""
    redacted = scan_for_secrets("text", path, model, threshold)["redacted"]
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _scan_texts(
    model: SecretModel, threshold: float, contents: list[bytes], paths: list[bytes]
) -> list[tuple]:
    texts = [content.decode(errors="replace") for content in contents]
    candidates_per_text = [find_candidates(text) for text in texts]
    findings = [
        Finding(
            candidate.value,
            candidate.before,
            candidate.after,
            path.decode(errors="replace"),
        )
        for candidates, path in zip(candidates_per_text, paths)
        for candidate in candidates
    ]
    scores = iter(model.chances(findings))
    results = []
    for text, candidates in zip(texts, candidates_per_text):
        scored = [
            (candidate.start, candidate.end, candidate.kind, next(scores))
            for candidate in candidates
        ]
        secrets = [secret for secret in scored if secret[-1] >= threshold]
        offsets = [
            0,
            *(offset for start, end, *_ in secrets for offset in (start, end)),
            len(text),
        ]
        redacted = REDACTION_PLACEHOLDER.join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        results.append((len(candidates), secrets, redacted))
    return results
