"""Tests for the Kneser-Ney n-gram model against a recursive reference, and for its hash arrays."""

import zlib

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from scorelake.llm import kneser_ney
from scorelake.llm.arrays import ascending
from scorelake.llm.hash_arrays import HashArrays, MappedArrays
from scorelake.llm.kneser_ney import (
    load_language_model,
    score_documents,
    train_language_model,
)
from scorelake.llm.queries import perplexities
from tests.llm.brute_force import KneserNey
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import sample_dir

TRAINING_DOCS = [
    *((i, "the same old phrase " * 5 + generate_prose(i % 20)) for i in range(30)),
    *edge_case_rows(),
]
HELD_OUT_DOCS = [
    (1000, generate_prose(1000)),
    (1001, "The SAME old tune of unknown words"),
    (1002, None),
]


def assert_scores(actual, expected):
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert actual_row[:-2] == expected_row[:-2] and actual_row[
            -2:
        ] == pytest.approx(expected_row[-2:], rel=1e-9)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_model(spark, order):
    model = train_language_model(documents(spark, TRAINING_DOCS), order=order)
    reference = KneserNey([text for _, text in TRAINING_DOCS], order)
    scores_df = score_documents(
        documents(spark, TRAINING_DOCS + HELD_OUT_DOCS), model
    ).drop("perplexity")
    assert_scores(
        scores_df,
        [(i, *reference.score(text)) for i, text in TRAINING_DOCS + HELD_OUT_DOCS],
    )


def test_reference_model_probabilities_sum_to_one():
    reference = KneserNey([text for _, text in TRAINING_DOCS[:30]], order=3)
    for context in [
        ("same", "old"),
        ("< s>", "< s>"),
        ("never", "old"),
        ("never", "seen"),
    ]:
        total = sum(
            reference.chance((*context, word)) for word in [*reference.seen, "unknown"]
        )
        assert total == pytest.approx(1)


def test_sample_corpus_excludes_held_out_split_from_training(spark):
    rows = sample_rows("documents", "doc_id", "text")
    docs = [(i, zlib.crc32(b"%d" % i) % 5 == 1, text) for i, text in rows]
    reference = KneserNey([text for _, held_out, text in docs if not held_out], order=3)
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    expected = [
        (i, held_out, reference.seen.total(), *reference.score(text))
        for i, held_out, text in docs
    ]
    assert_scores(perplexities(spark, sample_dir("sf0.001")).select(*columns), expected)


def test_saved_empty_model_can_be_loaded_but_not_overwritten(spark, tmp_path):
    empty_df = documents(spark, [])
    model_dir = str(tmp_path / "model")
    model = train_language_model(empty_df, order=2, folder=model_dir)
    assert load_language_model(spark, model_dir) == model
    scores_df = score_documents(documents(spark, HELD_OUT_DOCS), model)
    assert set(
        to_sorted_tuples(scores_df.select("n_known", "score", "perplexity"))
    ) == {(0, 0.0, 1.0)}
    assert score_documents(empty_df, model).count() == 0
    with pytest.raises(FileExistsError):
        train_language_model(empty_df, folder=model_dir)


@pytest.mark.parametrize(
    ("size", "stored_bits"), [(0, 32), (3, 64), (50_000, 32), (50_000, 64)]
)
def test_hash_arrays_round_trip(tmp_path, size, stored_bits):
    hashes = np.random.default_rng(size).integers(
        2**64, size=size + 1000, dtype=np.uint64
    )
    rows = np.column_stack([hashes % 5, hashes % 2**40]).astype(np.int64)
    rows[size:] = 0
    layout = HashArrays(str(tmp_path), "test", 2, stored_bits)
    sort_indices = np.argsort(hashes[:size])
    for shard in range(4):
        shard_indices = sort_indices[layout.shard_of(hashes[sort_indices]) == shard]
        layout.write(shard, hashes[shard_indices], rows[shard_indices])
    assert (MappedArrays(layout).look_up(hashes) == rows).all()


def test_token_hashes_are_deduplicated_and_compatible_with_saved_models():
    # The control and non-ASCII bytes are synthetic test data.
    texts = [
        b"",
        b" E s\x0bS\x0ce\r\n" * 100,
        b"\x1c\xff \x00 \xc2\xa0\xc2\x85",
        b" \t",
    ]
    for num_start_tokens in (0, 2):
        padded = (
            [b"\t"] * num_start_tokens + text.lower().split() + [b"\n"]
            for text in texts
        )
        expected = [xxh3_64_intdigest(word) for words in padded for word in words]
        hashes, indices = kneser_ney._tokenize(texts, num_start_tokens)
        assert hashes[indices].tolist() == expected and len(hashes) == len(
            set(expected)
        )


@pytest.mark.parametrize("kind", [np.uint8, np.int32, np.int64, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 4096])
def test_sorts_values_differing_only_in_low_bits(kind, size):
    low, high = np.iinfo(kind).min, np.iinfo(kind).max
    boundary_values = np.array([low, low + 1, 0, 1, 2, high - 1, high], kind)
    values = np.random.default_rng(size).choice(boundary_values, size)
    sorted_values, sort_indices = ascending(values)
    assert sorted_values.tolist() == sorted(values.tolist())
    assert sort_indices.tolist() == np.argsort(values, kind="stable").tolist()
