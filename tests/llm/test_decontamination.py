"""Tests for detecting and dropping documents contaminated with benchmark text."""

from hashlib import sha256

import pytest

from scorelake.llm.decontamination import drop_contaminated, find_contamination
from scorelake.llm.queries import benchmark_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import create_df, sample_dir

BENCHMARK_ITEMS = [
    (9, generate_prose(1, 30)),
    (10, generate_prose(1, 30)),
    (10, generate_prose(1, 30)),
    (11, "Café, au LAIT?"),
    (12, None),
    (13, " ?! "),
    (14, "ha " * 12),
    (None, "nameless item"),
]
DOCS = [
    (
        1,
        f"{generate_prose(5)} {generate_prose(1, 30).replace(' ', ' -- ')} {generate_prose(6)}",
    ),
    (2, " ".join(generate_prose(1, 30).split()[3:12])),
    (3, " ".join(generate_prose(1, 30).split()[3:13])),
    (
        4,
        "\U0001f600 ... CAFé_au\nlait! Then cafÉ au lait, decafé au lait, and (café au lait)",
    ),
    (5, "ha " * 500),
    (6, "A nameless item."),
    *edge_case_rows(),
]


@pytest.fixture
def benchmark(spark):
    return create_df(spark, "item_id long, text string", *BENCHMARK_ITEMS)


@pytest.mark.parametrize("options", [{}, {"max_automaton_bytes": 200}])
def test_contamination_matches_brute_force(spark, benchmark, options):
    result_df = find_contamination(documents(spark, DOCS), benchmark, **options).drop(
        "spans"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force.compute_contamination(DOCS, BENCHMARK_ITEMS)
    )


def test_span_offsets_refer_to_original_text(spark, benchmark):
    (result,) = find_contamination(documents(spark, [DOCS[3]]), benchmark).collect()
    matched_texts = [DOCS[3][1][start:end] for start, end in result.spans]
    assert matched_texts == ["CAFé_au\nlait", "café au lait"]


def test_windows_do_not_cross_field_boundaries(spark):
    items_df = create_df(
        spark, "item_id string, question string, answer string", ("q", "a b c", "d e f")
    )
    docs_df = documents(spark, [(1, "c d"), (2, "b c"), (3, "e f")])
    result_df = find_contamination(
        docs_df, items_df, fields=("question", "answer"), window=2
    )
    assert to_sorted_tuples(result_df.select("doc_id", "n_hit")) == [
        (1, 0),
        (2, 2),
        (3, 2),
    ]


def test_matches_do_not_cross_document_boundaries_within_batch(spark):
    items_df = create_df(spark, "item_id long, text string", (1, "b c"), (2, "c"))
    docs_df = documents(
        spark, [(1, "é b"), (2, None), (3, "c ü"), (4, "ö b, c")]
    ).coalesce(1)
    results = find_contamination(
        docs_df.sortWithinPartitions("doc_id"), items_df
    ).collect()
    assert [(row.item_ids, list(map(tuple, row.spans))) for row in results] == [
        ([], []),
        ([], []),
        (["2"], [(0, 1)]),
        (["1", "2"], [(2, 6)]),
    ]


def test_benchmark_without_words_matches_nothing(spark, benchmark):
    no_words_df = benchmark.filter("item_id IN (12, 13)")
    assert drop_contaminated(documents(spark, DOCS), no_words_df).count() == len(DOCS)


def test_keeps_uncontaminated_rows_unchanged(spark, benchmark):
    docs_df = documents(spark, DOCS)
    clean_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 3, 4, 5, 6)")
    assert to_sorted_tuples(drop_contaminated(docs_df, benchmark)) == to_sorted_tuples(
        clean_df
    )


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert drop_contaminated(documents(spark, DOCS), benchmark.limit(0)).count() == len(
        DOCS
    )


def test_sample_corpus_report_matches_brute_force(spark):
    tables = sample_rows("documents", "doc_id", "text"), sample_rows(
        "benchmark", "item_id", "text"
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.compute_contamination(
            *tables
        )
    ]
    result_df = benchmark_contamination(spark, sample_dir("sf0.001")).drop("spans")
    assert any(row[-1] for row in expected) and to_sorted_tuples(
        result_df
    ) == to_sorted_tuples(expected)
