"""Tests for line-level quality scoring with a conditional random field (CRF)."""

from itertools import pairwise, product

import numpy as np
import pytest

from scorelake.llm.line_quality import (
    drop_low_quality,
    forward_backward,
    score_quality,
    train_quality_model,
)
from scorelake.llm.queries import quality_scores
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import create_df, sample_dir


def generate_corrupted_prose(seed: int) -> str:
    """Prose that is deliberately corrupted for the test."""
    corrupt_word = ("{}$$$", "{0} {0} {0}", "{} |")[seed % 3].format
    return "\n".join(
        " ".join(map(corrupt_word, line.split()))
        for line in generate_prose(seed).split("\n")
    )


def labels(spark, *rows):
    return create_df(spark, "doc_id long, quality int", *rows)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (i, generate_prose(i) if i % 2 else generate_corrupted_prose(i))
        for i in range(120)
    ] + edge_case_rows()
    label_rows = [(i, i % 2) for i in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (901, 1),
        (5000, 0),
    ]
    return train_quality_model(documents(spark, docs), labels(spark, *label_rows))


def test_forward_backward_matches_brute_force():
    sizes = np.array([4, 0, 1, 6])
    transition_weights = np.array([0.7, 1.9])
    emission_scores = np.random.default_rng(0).normal(size=sizes.sum()) * 2
    expected_marginals = []
    expected_transitions = np.zeros(2)
    for chain in np.split(emission_scores, np.cumsum(sizes)[:-1]):
        states = np.array(list(product([0, 1], repeat=len(chain))))
        self_transitions = np.array(
            [[list(pairwise(row)).count((y, y)) for y in (0, 1)] for row in states]
        )
        weights = np.exp(states @ chain + self_transitions @ transition_weights)
        expected_marginals.extend(weights @ states / weights.sum())
        expected_transitions += weights @ self_transitions / weights.sum()
    actual = forward_backward(emission_scores, sizes, transition_weights)
    assert actual[0] == pytest.approx(expected_marginals) and actual[
        1
    ] == pytest.approx(expected_transitions)


def test_labels_lines_and_weights_scores_by_length(spark, model):
    clean_text = generate_prose(500, 300)
    corrupted_text = generate_corrupted_prose(501)
    (result,) = score_quality(
        documents(spark, [(1, f"{clean_text}\n\n{corrupted_text}")]), model
    ).collect()
    lines = f"{clean_text}\n\n{corrupted_text}".split("\n")
    blank_index = lines.index("")
    assert all(result.good_lines[: blank_index - 1]) and not any(
        result.good_lines[blank_index + 2 :]
    )
    assert result.line_scores[blank_index] is None
    weights = [len(line.encode()) for line in lines]
    scores = [score or 0 for score in result.line_scores]
    assert result.score == pytest.approx(np.average(scores, weights=weights))


def test_edge_cases_score_in_range_and_blank_texts_score_zero(spark, model):
    results = score_quality(documents(spark, edge_case_rows()), model).collect()
    assert len(results) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in results
    )
    assert {row.score for row in results if row.doc_id in (901, 902, 903)} == {0}


def test_drops_unseen_corrupted_documents_and_keeps_clean_rows_unchanged(spark, model):
    docs_df = documents(
        spark,
        [
            (i, generate_prose(i) if i % 2 else generate_corrupted_prose(i))
            for i in range(200, 260)
        ],
    )
    filtered_df = drop_low_quality(docs_df, model, threshold=0.3)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        docs_df.filter("doc_id % 2 = 1")
    )


def test_handles_empty_inputs(spark):
    untrained_model = train_quality_model(documents(spark, []), labels(spark))
    assert score_quality(documents(spark, []), untrained_model).count() == 0
    (result,) = score_quality(
        documents(spark, [(1, generate_prose(1))]), untrained_model
    ).collect()
    assert result.score == pytest.approx(0.5)


def test_accuracy_on_held_out_sample_labels(spark):
    labels_by_id = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    rows = quality_scores(spark, sample_dir("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    is_correct = [row.predicted == labels_by_id[row.doc_id] for row in held_out]
    assert len(rows) == 1000 and len(is_correct) > 50 and np.mean(is_correct) > 0.97
